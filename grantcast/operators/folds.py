"""Assign cross-validation folds and derive the training and validation splits from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from grantcast.conventions import DEFAULT_SEED, FULL_SPLIT
from grantcast.functions.numeric import random_bits
from grantcast.operators.ranking import number_rows_by_hash, number_rows


def assign_round_robin_folds(
    df: DataFrame,
    num_folds: int,
    order_by: Sequence[str | Column] = ("row_id",),
    fold_col: str = "fold",
) -> DataFrame:
    """Assign rows round-robin to folds 1 through ``num_folds``, ordered by ``order_by``."""
    return _row_number_to_fold(
        number_rows(df, order_by, fold_col, df.count()), num_folds, fold_col
    )


def assign_random_folds(
    df: DataFrame,
    num_folds: int,
    fold_col: str = "fold",
    seed: int = DEFAULT_SEED,
    key: Sequence[str] = ("row_id",),
    size: int | None = None,
) -> DataFrame:
    """Assign rows to random folds whose sizes differ by at most one. Requires a sort.

    Triggers a count unless the row count is passed as ``size``.
    """
    size = df.count() if size is None else size
    row_hash = random_bits(seed, fold_col, *key)
    return _row_number_to_fold(
        number_rows_by_hash(df, size, row_hash, key, fold_col), num_folds, fold_col
    )


def _row_number_to_fold(
    numbered_df: DataFrame, num_folds: int, fold_col: str
) -> DataFrame:
    return numbered_df.withColumn(
        fold_col, expr(f"CAST(({fold_col} - 1) % {num_folds} + 1 AS INT)")
    )


def expand_to_training_splits(df: DataFrame, splits: Sequence[int]) -> DataFrame:
    """Replicate each row into every training split except the one that holds out its fold."""
    if list(splits) == [FULL_SPLIT]:
        return assign_full_split(df).drop("fold")
    split_expr = expr(f"explode(array({', '.join(map(str, splits))}))")
    return df.withColumn("split", split_expr).filter("split != fold").drop("fold")


def assign_validation_split(df: DataFrame) -> DataFrame:
    """Assign each row to the split that held it out from training."""
    return df.withColumnRenamed("fold", "split")


def assign_full_split(df: DataFrame) -> DataFrame:
    """Assign all rows to the split that is fitted on the full training set."""
    return df.withColumn("split", lit(FULL_SPLIT))
