"""Measure how well the codes seen in training cover new requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from grantcast.operators.levels import count_codes, unpivot_codes
from grantcast.operators.pooling import mark_kept

ROW_COUNT_COLUMNS = ("null_rows", "kept_rows", "rare_rows", "unseen_rows")


def get_known_codes(
    training_df: DataFrame, predictors: Sequence[str], threshold: float
) -> DataFrame:
    """Return each training (``predictor``, ``code``), with ``kept`` true unless pooled as rare."""
    flagged_df = mark_kept(count_codes(training_df, predictors), threshold)
    return flagged_df.select("predictor", "code", "kept")


def measure_coverage(
    requests_df: DataFrame,
    known_codes_df: DataFrame,
    predictors: Sequence[str],
    *group_cols: str,
) -> DataFrame:
    """Count requests with a null, kept, rare or unseen code by ``group_cols`` and predictor.

    The known codes grow with the training data, so the join has no broadcast hint. Requests are
    pre-aggregated by code to avoid skewed join keys.
    """
    return (
        unpivot_codes(requests_df, predictors, *group_cols)
        .groupBy(*group_cols, "predictor", "code")
        .agg(expr("count(*) AS n"))
        .join(known_codes_df, ["predictor", "code"], "left")
        .groupBy(*group_cols, "predictor")
        .agg(
            expr("sum(IF(code IS NULL, n, 0)) AS null_rows"),
            expr("sum(IF(kept, n, 0)) AS kept_rows"),
            expr("sum(IF(NOT kept, n, 0)) AS rare_rows"),
            expr("sum(IF(code IS NOT NULL AND kept IS NULL, n, 0)) AS unseen_rows"),
            expr("count_if(code IS NOT NULL AND kept IS NULL) AS unseen_codes"),
        )
    )
