"""Reduce each feature to a small number, by cuts at its quantiles, and pack rows into blocks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx

from grantcast.functions.arrow import split_batch, to_matrix

BIN_BITS = 12
BLOCK_ROWS = 100_000

_BLOCK_SCHEMA = "split bigint, width bigint, rows binary"


@dataclass(frozen=True)
class Bins:
    """By split and feature, rising cuts. A value's bin is the number of cuts below it."""

    cuts: dict[int, list[np.ndarray]]

    @classmethod
    def fit(cls, rows: DataFrame) -> Bins:
        """Find the cuts with one quantile sketch per split and feature, over all rows."""
        steps = 2**BIN_BITS - 2
        # One text is planned much faster than thousands of literals.
        listed = lit(" ".join(str(step / steps) for step in range(steps + 1)))
        levels = F.split(listed, " ").cast("array<double>")
        sketches = (
            rows.selectExpr("split", "posexplode(features) AS (feature, x)")
            .groupBy("split", "feature")
            .agg(percentile_approx("x", levels).alias("quantiles"))
            .toArrow()
            .sort_by("feature")
        )
        cuts = defaultdict(list)
        splits = sketches["split"].to_pylist()
        for split, quantiles in zip(splits, to_matrix(sketches["quantiles"])):
            values, repeats = np.unique(quantiles, return_counts=True)
            # A frequent value gets a bin to itself.
            cuts[split].append(
                np.union1d(values, np.nextafter(values[repeats > 1], -np.inf))
            )
        return cls(dict(cuts))

    def pack(self, rows: DataFrame, tag: Column) -> DataFrame:
        """Blocks of ``rows`` of one ``split``, each row as its bins and a 64-bit ``tag``."""

        def block(split: int, parts: list[np.ndarray]) -> pa.RecordBatch:
            packed = b"".join(part.tobytes() for part in parts)
            width = len(self.cuts[split])
            return pa.record_batch(
                {"split": [split], "width": [width], "rows": [packed]}
            )

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pending = defaultdict(list)
            for batch in batches:
                for start in range(0, len(batch), BLOCK_ROWS):
                    for split, part in split_batch(
                        batch.slice(start, BLOCK_ROWS), "split"
                    ):
                        pending[split].append(self._binned(split, part))
                        if sum(map(len, pending[split])) >= BLOCK_ROWS:
                            yield block(split, pending.pop(split))
            yield from map(block, pending, pending.values())

        return rows.select("split", "features", tag.alias("tag")).mapInArrow(
            to_blocks, _BLOCK_SCHEMA
        )

    def _binned(self, split: int, batch: pa.RecordBatch) -> np.ndarray:
        rows = np.empty(len(batch), _row_type(len(self.cuts[split])))
        rows["tag"] = batch["tag"].to_numpy()
        for feature, values in enumerate(to_matrix(batch["features"]).T):
            rows["bins"][:, feature] = self.cuts[split][feature].searchsorted(values)
        return rows


def unpack_rows(blocks: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Inside a task: the ``tag`` and ``bins`` of the rows of some blocks of one split."""
    packed = b"".join(blocks["rows"].to_pylist())
    return np.frombuffer(packed, _row_type(blocks["width"][0].as_py()))


def _row_type(width: int) -> np.dtype:
    return np.dtype([("tag", np.int64), ("bins", np.uint16, (width,))])
