"""Lossless dictionary encoding for low-cardinality features, such as encoded categories.

General-purpose compression needs many rows to discover repeated values. A codebook is built once
and shared by all tasks, so small batches compress nearly as well as large ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from grantcast.functions.arrow import split_batch, to_matrix

REPEATED_VALUES_SCHEMA = "split bigint, feature bigint, bits bigint"
CODE_BYTES = 2

_MAX_VALUES = 256**CODE_BYTES
_SLOT_BITS = 18
_SAMPLE_ROWS = 8192
_MIN_REPEATS = 8


def repeated_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct values if a sample shows low cardinality. Runs on executors."""
    for split, sub_batch in (
        pair for batch in batches for pair in split_batch(batch, "split")
    ):
        bits = _float_to_bits(to_matrix(sub_batch["features"]))
        sample = bits[:: 1 + len(bits) // _SAMPLE_ROWS]
        if 0 < len(np.unique(sample)) * _MIN_REPEATS <= sample.size:
            distinct = [pa.array(column).unique().to_numpy() for column in bits.T]
            counts = list(map(len, distinct))
            yield pa.record_batch(
                {
                    "split": np.full(sum(counts), split),
                    "feature": np.arange(len(counts)).repeat(counts),
                    "bits": np.concatenate(distinct),
                }
            )


@dataclass(frozen=True)
class Codebook:
    """Maps up to 65,536 values, stored as bit patterns, to codes. It need not cover every value."""

    values: np.ndarray
    rising: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, values_df: DataFrame) -> Codebook | None:
        """Build a codebook from ``repeated_values`` output, with adjacent codes per feature."""
        distinct_df = (
            values_df.distinct().orderBy(*values_df.columns).limit(_MAX_VALUES)
        )
        values = distinct_df.toArrow()["bits"].to_numpy()
        sorted_values, codes = np.unique(values, return_index=True)
        return cls(values, sorted_values, codes.astype("<u2")) if len(values) else None

    def encode(self, points: np.ndarray) -> bytes | None:
        """Return the codes in column-major order, low bytes first, or None if a value is unknown."""
        bits = _float_to_bits(points).T.ravel()
        codes = self._code_by_slot.take(_hash_to_slots(bits))
        misses = np.flatnonzero(self.values.take(codes) != bits)
        # Unknown values rarely occur alone, so check a few misses first to fail fast.
        for idx in (misses[:16], misses[16:]):
            codes[idx] = self.codes.take(
                self.rising.searchsorted(bits[idx]), mode="clip"
            )
            if (self.values.take(codes[idx]) != bits[idx]).any():
                return None
        return codes.view(np.uint8).reshape(-1, CODE_BYTES).T.tobytes()

    def decode(self, encoded: pa.Buffer, width: int) -> np.ndarray:
        low, high = np.frombuffer(encoded, np.uint8).reshape(CODE_BYTES, width, -1)
        return self.values.take((high.astype(np.intp) << 8 | low).T).view(float)

    @cached_property
    def _code_by_slot(self) -> np.ndarray:
        """Hash table of codes. A lookup of a known value is wrong only on a hash collision."""
        table = np.zeros(1 << _SLOT_BITS, self.codes.dtype)
        table[_hash_to_slots(self.rising)] = self.codes
        return table


def _hash_to_slots(bits: np.ndarray) -> np.ndarray:
    hashes = bits.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _float_to_bits(points: np.ndarray) -> np.ndarray:
    return points.astype(float, copy=False).view(np.int64)
