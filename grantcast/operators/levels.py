"""Count categorical codes for multiple predictors in a single scan."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from grantcast.functions.outcomes import count_granted
from grantcast.functions.state import quoted, create_small_df
from grantcast.operators.ranking import number_rows_within
from grantcast.storage import checkpoint


def unpivot_codes(df: DataFrame, predictors: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot the predictor columns into ``predictor`` and ``code``, keeping ``id_cols``."""
    return df.unpivot(list(id_cols), list(map(quoted, predictors)), "predictor", "code")


def count_codes(
    df: DataFrame, predictors: Sequence[str], *group_cols: str
) -> DataFrame:
    """Count rows (``n``) and grants (``granted``) per group, predictor and non-null code."""
    return (
        unpivot_codes(df, predictors, "outcome", *group_cols)
        .filter("code IS NOT NULL")
        .groupBy(*group_cols, "predictor", "code")
        .agg(expr("count(*) AS n"), count_granted().alias("granted"))
    )


def with_share(counts_df: DataFrame) -> DataFrame:
    """Add each code's ``share`` of its predictor's non-null rows."""
    predictor_totals_df = counts_df.groupBy("predictor").agg(expr("sum(n) AS _total"))
    return (
        counts_df.join(broadcast(predictor_totals_df), "predictor")
        .withColumn("share", expr("n / _total"))
        .drop("_total")
    )


def list_levels(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Return each code as a level with its index in code order, row and grant counts, and share."""
    counts_df = checkpoint(count_codes(df, predictors))
    numbered_df = number_rows_within(counts_df, ["predictor"], ["code"], "level_index")
    return with_share(numbered_df).selectExpr(
        "predictor",
        "CAST(code AS STRING) AS level",
        "level_index",
        "n",
        "granted",
        "share",
    )


def fill_missing_predictors(
    counts_df: DataFrame, predictors: Sequence[str]
) -> DataFrame:
    """Add zero-filled rows for predictors that are missing from ``counts_df``."""
    predictors_df = create_small_df(
        counts_df.sparkSession, [(name,) for name in predictors], "predictor string"
    )
    return predictors_df.join(broadcast(counts_df), "predictor", "left").fillna(0)


def sketch_frequent_codes(
    df: DataFrame, predictors: Sequence[str], threshold: float
) -> DataFrame:
    """Find frequent codes using a fixed-size sketch per predictor instead of exact counts.

    Returns every code whose share of the non-null rows is at least ``threshold``, and none below
    ``threshold / 2``. The sketch is sized to keep the error below ``threshold / 4``.
    """
    top_k = math.ceil(2 / threshold)
    max_tracked = math.ceil(12 / threshold)
    return (
        unpivot_codes(df, predictors)
        .filter("code IS NOT NULL")
        .groupBy("predictor")
        .agg(
            expr(f"approx_top_k(code, {top_k}, {max_tracked}) top"),
            expr("count(*) total"),
        )
        .selectExpr("predictor", "inline(top) AS (code, n_estimate)", "total")
        .filter(f"n_estimate / total >= {0.75 * threshold!r}D")
    )


def sketch_cardinality(
    training_df: DataFrame, scoring_df: DataFrame, predictors: Sequence[str]
) -> DataFrame:
    """Estimate each predictor's cardinality in the training data, scoring data and their union.

    Theta sketches of 2^14 entries are exact up to that size and within about 1% beyond it.
    """
    codes_df = (
        unpivot_codes(training_df, predictors)
        .withColumnRenamed("code", "train")
        .unionByName(
            unpivot_codes(scoring_df, predictors).withColumnRenamed("code", "score"),
            allowMissingColumns=True,
        )
    )
    sketches_df = codes_df.groupBy("predictor").agg(
        expr("theta_sketch_agg(train, 14) AS train"),
        expr("theta_sketch_agg(score, 14) AS score"),
    )
    estimates_df = sketches_df.selectExpr(
        "predictor",
        "theta_sketch_estimate(train) AS train_levels",
        "theta_sketch_estimate(score) AS score_levels",
        "theta_sketch_estimate(theta_union(train, score, 14)) AS all_levels",
    )
    return fill_missing_predictors(estimates_df, predictors)
