"""Heuristics for choosing a task count from a known row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from grantcast.storage import checkpoint

MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 2_000_000
MOST_SORTED_ROWS = 1_000_000


def task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count of one per core, adjusted to avoid very small or very large tasks."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // MIN_TASK_ROWS)
    return max(1, parallelism, math.ceil(rows / MAX_TASK_ROWS))


def sort_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for a sort, whose tasks hold their rows in memory.

    Counts above the number of cores are rounded up to a multiple of it to balance the load.
    """
    cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(rows / MOST_SORTED_ROWS)
    return (
        cores * math.ceil(min_tasks / cores)
        if min_tasks > cores
        else max(2, task_count(spark, rows))
    )


def repartition_for_parallelism(
    rows: DataFrame, size: int, work_per_row: float = 1
) -> DataFrame:
    """Repartition a DataFrame of medium ``size`` that would otherwise use only a few cores.

    Small inputs are not worth the shuffle, and large ones already have enough partitions. In
    between, a file scan's partition count is unreliable because all rows may be in one row group.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(cores, int(size * work_per_row) // MIN_TASK_ROWS)
    if num_tasks < 4 or size > cores * MAX_TASK_ROWS:
        return rows
    if not rows.inputFiles() and 2 * rows.rdd.getNumPartitions() >= num_tasks:
        return rows
    return checkpoint(rows.repartition(num_tasks))
