"""Target-encode categorical levels as shrunken log-odds of denial.

A separate random-intercept model is fitted for each predictor, shrinking the estimates for rare
levels towards the overall rate. Spark first aggregates the rows into counts per level.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, expr

from grantcast.functions.state import create_small_df
from grantcast.operators.iteration import (
    PARTIAL_SCHEMA,
    TASK_ROWS,
    emit_partials,
    solve_on_block,
    solve_per_group,
    reduce_partials,
)
from grantcast.operators.pooling import LevelLookup, Pool
from grantcast.operators.random_intercept import (
    level_log_odds,
    likelihood_sums,
    maximise_likelihood,
)
from grantcast.storage import checkpoint

ENCODING_SCHEMA = (
    "predictor string, level string, n bigint, granted bigint, mu double, sigma double, "
    "encoding double, fallback double"
)


@dataclass(frozen=True)
class Encoding:
    """Fitted target encoding for one predictor, with one value per pooled level."""

    mu: float
    sigma: float
    values: list[float]

    @classmethod
    def fit(cls, pool: Pool) -> Encoding:
        """Fit the model to a pool's counts. The pooling threshold bounds the number of levels."""
        row_counts, grant_counts = np.array([pool.rows, pool.granted], dtype=float)
        block = np.column_stack([row_counts, grant_counts, np.ones_like(row_counts)])
        mu, sigma = solve_on_block(
            block, likelihood_sums, maximise_likelihood()
        ).tolist()
        return cls(
            mu,
            sigma,
            (0.0 - level_log_odds(row_counts, grant_counts, mu, sigma**2)).tolist(),
        )

    @property
    def fallback(self) -> float:
        """Default for codes with no level: the mean encoding, trimmed by 10% at each end."""
        if self.sigma == 0:
            return 0.0 - self.mu
        trim_count = len(self.values) // 10
        return float(
            np.mean(sorted(self.values)[trim_count : len(self.values) - trim_count])
        )


def fit_encodings(pools: Mapping[str, Pool]) -> dict[str, Encoding]:
    """Fit an encoding to each predictor's pool."""
    return {name: Encoding.fit(pool) for name, pool in pools.items()}


def fit_encodings_by_split(
    spark: SparkSession, pools: Mapping[int, Mapping[str, Pool]]
) -> dict[int, dict[str, Encoding]]:
    """Fit encodings for every split, using parallel Spark tasks if there are multiple splits."""
    if len(pools) == 1:
        return {
            split: fit_encodings(by_predictor) for split, by_predictor in pools.items()
        }
    flat_pools = [
        pool for by_predictor in pools.values() for pool in by_predictor.values()
    ]

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool_indices = (i for batch in batches for i in batch["id"].to_pylist())
        return emit_partials(
            (i, vars(Encoding.fit(flat_pools[i]))) for i in pool_indices
        )

    num_partitions = min(len(flat_pools), spark.sparkContext.defaultParallelism)
    partials_df = spark.range(len(flat_pools), numPartitions=num_partitions).mapInArrow(
        fit_partition, PARTIAL_SCHEMA
    )
    fitted = (
        Encoding(**fields)
        for _, fields in sorted(reduce_partials(partials_df, num_partitions).items())
    )
    return {split: {name: next(fitted) for name in pools[split]} for split in pools}


def build_encoding_lookups(
    pools: Mapping[str, Pool], encodings: Mapping[str, Encoding]
) -> dict[str, LevelLookup]:
    """Build lookups that map each code to its level's encoding, defaulting to the fallback."""
    return {
        name: pools[name].assign(encoding.values, encoding.fallback)
        for name, encoding in encodings.items()
    }


def build_encoding_table(spark: SparkSession, pools: Mapping[str, Pool]) -> DataFrame:
    """Fit encodings for the pools and return one row per predictor and level."""
    rows = []
    for name, encoding in fit_encodings(pools).items():
        pool, fallback = pools[name], encoding.fallback
        for level, n, granted, value in zip(
            pool.levels, pool.rows, pool.granted, encoding.values
        ):
            rows.append(
                (name, level, n, granted, encoding.mu, encoding.sigma, value, fallback)
            )
    return create_small_df(spark, rows, ENCODING_SCHEMA)


def encode_unpooled_codes(
    counts_df: DataFrame, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Add ``sigma`` and ``encoding`` to unpooled code counts without collecting them.

    Codes with equal counts contribute equally, so the fit uses one weighted row per distinct pair.
    """
    counts_df = checkpoint(counts_df)
    weighted_counts_df = counts_df.groupBy("predictor", "n", "granted").agg(
        expr("CAST(array(n, granted, count(*)) AS array<double>) AS values")
    )
    model_params_df = solve_per_group(
        weighted_counts_df,
        ["predictor"],
        likelihood_sums,
        maximise_likelihood,
        task_rows,
    ).selectExpr("predictor", "solution[0] AS mu", "solution[1] AS sigma")

    @arrow_udf("double")
    def denial_log_odds(
        n: pa.Array, granted: pa.Array, mu: pa.Array, sigma: pa.Array
    ) -> pa.Array:
        n, granted, mu, sigma = (
            column.to_numpy() for column in (n, granted, mu, sigma)
        )
        return pa.array(0.0 - level_log_odds(n, granted, mu, sigma**2))

    return (
        counts_df.join(broadcast(model_params_df), "predictor")
        .withColumn("encoding", denial_log_odds("n", "granted", "mu", "sigma"))
        .drop("mu")
    )
