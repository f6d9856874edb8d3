"""Pack unsigned integers into the minimum byte width to reduce shuffle size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from grantcast.functions.arrow import group_indices_by_key

PACKED_LIST_TYPE = "struct<first: bigint, width: bigint, content: binary>"


def pack_lists(
    values: np.ndarray, starts: np.ndarray, rising: bool = False
) -> pa.StructArray:
    """Pack the non-empty lists that begin at ``starts`` into a column, using vectorized operations.

    With ``rising``, ascending lists are delta-encoded, since deltas are smaller than the values.
    """
    values = values.astype(np.uint64)
    first_values = np.zeros(len(starts), np.uint64)
    if rising:
        first_values = values[starts]
        values = np.diff(values, prepend=np.uint64(0))
        values[starts] = 0
    byte_matrix = _to_byte_matrix(values)
    width = byte_matrix.shape[1]
    offsets = (np.append(starts, len(values)) * width).astype(np.int32)
    buffers = None, pa.py_buffer(offsets), pa.py_buffer(byte_matrix.tobytes())
    content = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    columns = first_values.view(np.int64), pa.repeat(width, len(starts)), content
    return pa.StructArray.from_arrays(columns, ["first", "width", "content"])


def unpack_lists(
    column: pa.ChunkedArray, rising: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a ``pack_lists`` column into flattened values and the row index of each value."""
    first_values, widths, content = column.combine_chunks().flatten()
    widths = widths.to_numpy()
    lengths = pc.binary_length(content).to_numpy() // widths
    rows = np.repeat(np.arange(len(lengths)), lengths)
    values = np.empty(len(rows), np.uint64)
    for width, list_indices in group_indices_by_key(widths):
        data_buffer = content.take(list_indices).buffers()[2]
        raw_bytes = np.frombuffer(
            data_buffer, np.uint8, lengths[list_indices].sum() * width
        )
        values[widths[rows] == width] = _from_byte_matrix(raw_bytes.reshape(-1, width))
    if rising:
        values = values.cumsum()
        values += (
            first_values.to_numpy().view(np.uint64)
            - values[np.cumsum(lengths) - lengths]
        )[rows]
    return values, rows


def compress(values: np.ndarray) -> bytes:
    """Compress an array with Zstandard, grouping bytes by significance to improve the ratio."""
    byte_matrix = _to_byte_matrix(values)
    return bytes([byte_matrix.shape[1]]) + zstandard.compress(
        byte_matrix.T.tobytes(), 1
    )


def decompress(compressed: bytes) -> np.ndarray:
    """Restore an array from the output of ``compress``."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8)
    return _from_byte_matrix(byte_planes.reshape(compressed[0], -1).T)


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    values = values.astype("<u8", copy=False)
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return np.stack(
        [values.view(np.uint8)[byte_index::8] for byte_index in range(width)], axis=1
    )


def _from_byte_matrix(byte_matrix: np.ndarray) -> np.ndarray:
    values = np.zeros((len(byte_matrix), 8), np.uint8)
    for byte_index, byte_plane in enumerate(byte_matrix.T):
        values[:, byte_index] = byte_plane
    return values.view("<u8").ravel()
