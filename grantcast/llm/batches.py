"""Helpers for the operators that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def limit_batch_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``limit`` bytes or elements, plus one row."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_fn(values).to_numpy().astype(np.int64)
        chunk_ids = (np.cumsum(sizes) - sizes) // limit
        for start, end in pairwise([*run_starts(chunk_ids), len(batch)]):
            yield batch.slice(start, end - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_lists(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list column with one row per array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(offsets, values)


def from_lists(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert an Arrow list column to one NumPy array per row. The column must have no nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.values.to_numpy()
    return [values[start:end] for start, end in pairwise(column.offsets.to_pylist())]
