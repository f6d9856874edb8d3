"""Skew-resistant group aggregates and running totals that never need a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    ifnull,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from grantcast.storage import checkpoint

BROADCAST_ROWS = 500_000
# Salts are hash-partitioned, so several per partition are needed for an even distribution.
SALTS_PER_PARTITION = 8


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_salt(rows: DataFrame, *salt_columns: str) -> DataFrame:
    """Add a ``_salt`` column that spreads any key over all partitions and is stable on retries."""
    n_salts = SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    return rows.withColumn("_salt", pmod(xxhash64(*salt_columns), n_salts))


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Checkpoint and count a narrow DataFrame, adding a broadcast hint if within ``max_rows``."""
    rows = checkpoint(rows)
    return broadcast(rows) if rows.count() <= max_rows else rows


def with_group_totals(
    rows: DataFrame,
    group_key: str,
    salt_column: str,
    /,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add per-group aggregates to each row. Rows with a null ``group_key`` are dropped.

    Each aggregation is a pair of ``F.sum``, ``F.min`` or ``F.max`` and its argument. Rows are salted
    by ``salt_column``, so the final merge for a key sees only one partial aggregate per salt.
    """
    salted = with_salt(rows, salt_column)
    partial_aggs = salted.groupBy(group_key, "_salt").agg(
        *(
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        )
    )
    group_window = Window.partitionBy(group_key)
    final_aggs = {
        name: agg_func(name).over(group_window)
        for name, (agg_func, _) in aggregations.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [group_key, "_salt"]).drop(
        "_salt"
    )


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Add an inclusive cumulative sum of each value, computed per ``within`` group.

    Rows are range-partitioned. Each partition computes local running totals and adds an offset from
    the preceding partitions. Only a partition's first group can start in an earlier partition, so
    the broadcast offsets have at most one row per partition. Group keys and values must not be null.
    """
    n_partitions = shuffle_partitions(rows.sparkSession)
    partitioned = rows.repartitionByRange(*within, *order_by)
    partitioned = checkpoint(partitioned.withColumn("_range", spark_partition_id()))

    group_window = Window.partitionBy(*within).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in values)
    )
    offsets = (
        partitioned.groupBy(*within, "_range")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .withColumns({"_shift": offset, "_place": row_number().over(group_window)})
        .filter("_place > 1")
        .select(*within, "_range", "_shift")
    )

    running_window = Window.partitionBy("_range", *within).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.sum(value).over(running_window) + ifnull(col("_shift")[name], lit(0))
        for name, value in values.items()
    }
    with_offsets = partitioned.join(broadcast(offsets), [*within, "_range"], "left")
    return (
        with_offsets.repartitionById(n_partitions, "_range")
        .withColumns(running_totals)
        .drop("_range", "_shift")
    )
