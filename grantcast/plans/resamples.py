"""Training data and its resampling splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from grantcast.conventions import DEFAULT_SEED, FULL_SPLIT
from grantcast.functions.state import quoted
from grantcast.operators.classes import SplitCounts, compute_split_counts
from grantcast.operators.folds import (
    assign_validation_split,
    assign_round_robin_folds,
    assign_random_folds,
)
from grantcast.operators.parcels import PackedBatches
from grantcast.operators.partitioning import repartition_for_parallelism
from grantcast.operators.roles import get_predictors


@dataclass(frozen=True)
class Resamples:
    """Labelled rows, with a ``fold`` column when cross-validating, and their per-split counts.

    Every column other than ``row_id`` and ``outcome`` is a predictor.
    """

    rows: DataFrame
    census: SplitCounts

    @classmethod
    def whole(cls, df: DataFrame) -> Resamples:
        """Create only the full split, for fitting without tuning."""
        return cls.of(df, [FULL_SPLIT])

    @classmethod
    def dealt(cls, df: DataFrame, folds: int) -> Resamples:
        """Create deterministic round-robin folds in ``row_id`` order, without the full split."""
        return cls.of(assign_round_robin_folds(df, folds), range(1, folds + 1))

    @classmethod
    def random(cls, df: DataFrame, folds: int, seed: int = DEFAULT_SEED) -> Resamples:
        """Create random folds for tuning, plus the full split for refitting the best candidate."""
        folds_df = assign_random_folds(df, folds, seed=seed)
        return cls.of(folds_df, [FULL_SPLIT, *range(1, folds + 1)])

    @classmethod
    def of(cls, df: DataFrame, splits: Sequence[int]) -> Resamples:
        counts = compute_split_counts(df, get_predictors(df), splits)
        return cls(
            repartition_for_parallelism(df, counts.size, len(counts.splits)), counts
        )

    def coded(self) -> DataFrame:
        """Return each row with its codes as ``features`` and its validation ``split`` (or -1)."""
        fold = col("fold") if self.census.folds else lit(-1)
        codes = struct(*map(quoted, self.census.predictors)).alias("features")
        id_and_label = col("row_id").cast("bigint"), col("outcome").cast("int")
        return self.rows.select(fold.cast("int").alias("split"), *id_and_label, codes)

    @cached_property
    def packed(self) -> PackedBatches:
        """The ``coded`` rows, materialised once as packed batches to speed up later passes."""
        coded_df = self.coded()
        return PackedBatches.of(coded_df, enumerate, coded_df.schema).stored()

    def assessment(self) -> DataFrame:
        """Return the validation rows of each split."""
        return assign_validation_split(self.rows)
