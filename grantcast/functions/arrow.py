"""NumPy helpers for dense linear algebra on feature arrays in Arrow batches.

Expressing a matrix product in SQL makes Spark generate methods too large for the JVM to compile,
and runs about fifty times slower than this implementation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix. Null elements become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // len(column))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def replace_column(
    batch: pa.RecordBatch, name: str, values: pa.Array
) -> pa.RecordBatch:
    """Return a new batch with the named column replaced by ``values``."""
    return batch.set_column(batch.schema.get_field_index(name), name, values)


def row_dot_products(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``points @ weights.T``, guaranteeing identical results for identical rows."""
    return sum(
        np.multiply.outer(*columns) for columns in zip(weights.T, points.T.copy())
    ).T


def enable_allocator_reuse() -> None:
    """Make the C allocator reuse the memory of large temporary arrays instead of remapping it.

    glibc raises its mmap threshold to the size of the largest block freed so far. Without this,
    code that allocates many arrays of a few megabytes spends half of its time on page faults.
    """
    np.empty(30 << 20, dtype=np.uint8)


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct integer key with its indices, both in ascending order."""
    order = np.argsort(keys, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        if len(indices):
            yield int(keys[indices[0]]), indices


def split_batch(
    batch: pa.RecordBatch, key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Group a batch by an integer column and yield each key with its sub-batch."""
    for key, indices in group_indices_by_key(batch[key_col].to_numpy()):
        yield key, batch if len(indices) == len(batch) else batch.take(indices)


def map_batches_by_split(func: Callable[..., np.ndarray], *columns: str) -> Column:
    """Build an array column by calling ``func(split, *columns)`` per split in each Arrow batch."""

    def process_batch(splits, *arrays):
        keys, index_groups = zip(*group_indices_by_key(splits.to_numpy()))
        results = [
            from_matrix(func(split, *(column.take(indices) for column in arrays)))
            for split, indices in zip(keys, index_groups)
        ]
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate(index_groups), kind="stable")
        )

    return arrow_udf(process_batch, "array<double>")("split", *columns)


def map_features(func: Callable[[int, np.ndarray], np.ndarray]) -> Column:
    """Apply ``func(split, matrix)`` to the ``features`` column using ``map_batches_by_split``."""
    return map_batches_by_split(
        lambda split, features: func(split, to_matrix(features)), "features"
    )
