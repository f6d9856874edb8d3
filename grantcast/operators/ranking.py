"""Distributed row numbering without a single-partition window.

``row_number()`` processes each group in a single task. This module range-partitions and sorts the
rows instead, so a group can span any number of partitions. Each partition's row numbers are then
offset by the row count of the preceding partitions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright

from grantcast.conventions import FULL_SPLIT
from grantcast.functions.state import with_split_state
from grantcast.operators.partitioning import sort_task_count
from grantcast.storage import checkpoint


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    num_rows: int | None = None,
) -> DataFrame:
    """Add 1-based row numbers in the given order. Pass ``num_rows`` to bound the partition size."""
    partition_args = (
        [] if num_rows is None else [sort_task_count(df.sparkSession, num_rows)]
    )
    return _number_rows_globally(
        _sort_and_checkpoint(
            df.repartitionByRange(*partition_args, *order_by), order_by
        ),
        output_col,
    )


def number_rows_by_hash(
    df: DataFrame,
    num_rows: int,
    hash_col: Column,
    key_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Number rows by a uniform 64-bit hash, breaking ties by key. Range bounds need no sampling."""
    num_partitions = sort_task_count(df.sparkSession, num_rows)
    partition_id = shiftright(
        (shiftright(hash_col, 32) + 2**31) * num_partitions, 32
    ).cast("int")
    return _number_rows_globally(
        _sort_and_checkpoint(
            df.repartitionById(num_partitions, partition_id), [hash_col, *key_cols]
        ),
        output_col,
    )


def number_rows_randomly(
    df: DataFrame, num_rows: int, random_col: Column, output_col: str
) -> DataFrame:
    """Number each split's rows by a uniform random value, which is also the range partition key."""
    num_partitions = sort_task_count(df.sparkSession, num_rows)
    keyed_df = df.withColumn(output_col, random_col)
    partitioned_df = keyed_df.repartitionById(
        num_partitions, expr(f"int({output_col} * {num_partitions})")
    )
    return _number_rows_by_split(
        _sort_and_checkpoint(partitioned_df, ["split", output_col, "row_id"]),
        output_col,
    )


def number_rows_within(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group, for any group size or count. Keys must be non-null."""
    sort_cols = [*group_cols, *order_by]
    sorted_df = _sort_and_checkpoint(df.repartitionByRange(*sort_cols), sort_cols)
    running_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets_df = _range_sizes(sorted_df, group_cols).select(
        *group_cols,
        "_range",
        (running_count - expr("_size + _first - 1")).alias("_shift"),
    )
    return (
        sorted_df.join(offsets_df, [*group_cols, "_range"])
        .withColumn(output_col, expr("_serial + _shift"))
        .drop("_range", "_serial", "_shift")
    )


def _sort_and_checkpoint(
    partitioned_df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep them stable before counting rows.
    sorted_df = partitioned_df.sortWithinPartitions(*order_by)
    position_exprs = (
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    )
    return checkpoint(sorted_df.selectExpr("*", *position_exprs))


def _range_sizes(sorted_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return sorted_df.groupBy(*group_cols, "_range").agg(
        expr("count(*) AS _size"), expr("min(_serial) AS _first")
    )


def _number_rows_globally(sorted_df: DataFrame, output_col: str) -> DataFrame:
    return _number_rows_by_split(
        sorted_df.withColumn("split", lit(FULL_SPLIT)), output_col
    ).drop("split")


def _number_rows_by_split(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Number rows per split. With few splits, offsets are computed on the driver to avoid a join."""
    partition_sizes = sorted(_range_sizes(sorted_df, ["split"]).collect())
    num_partitions = 1 + max((row["_range"] for row in partition_sizes), default=0)
    offsets = defaultdict(lambda: [0] * num_partitions)
    running_counts = Counter()
    for split, partition_id, size, first_id in partition_sizes:
        offsets[split][partition_id] = running_counts[split] + 1 - first_id
        running_counts[split] += size
    numbered_df = with_split_state(
        sorted_df, offsets, "array<bigint>", {output_col: "_serial + _state[_range]"}
    )
    return numbered_df.drop("_range", "_serial")
