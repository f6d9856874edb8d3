"""Joins that keep partitions balanced when the join keys are skewed."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from grantcast.operators.ranking import number_rows_within
from grantcast.storage import checkpoint

MAX_BROADCAST_ROWS = 200_000


def join_details(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join ``df`` to a narrow lookup table with one row per join key.

    The lookup table is counted, and broadcast if it has at most ``broadcast_rows`` rows. Otherwise
    only the hot keys, those with over ``1 / broadcast_rows`` of the input rows, are broadcast.
    There are at most ``broadcast_rows`` of these, and the remaining keys are safe to shuffle.
    """
    lookup_df = checkpoint(lookup_df)
    if lookup_df.count() <= broadcast_rows:
        return df.join(broadcast(lookup_df), join_keys)
    hot_keys_df = (
        df.groupBy(*join_keys).count().filter(f"count > {df.count() // broadcast_rows}")
    )
    hot_lookup_df = broadcast(
        checkpoint(lookup_df.join(hot_keys_df, join_keys, "left_semi"))
    )
    shuffle_joined_df = df.join(hot_lookup_df, join_keys, "left_anti").join(
        lookup_df, join_keys
    )
    return df.join(hot_lookup_df, join_keys).unionByName(shuffle_joined_df)


class PositionalJoinResult(NamedTuple):
    """Joined record-value pairs, and the rejected files with their record and value counts."""

    pairs: DataFrame
    refused: DataFrame


def join_by_position(
    records_df: DataFrame, values_df: DataFrame, order_by: str
) -> PositionalJoinResult:
    """Join each file's i-th record to its i-th value, rejecting files with mismatched counts.

    Both inputs need ``file_id``. Records need a gapless ``record_no``; values need any sort key.
    """
    tagged_df = records_df.selectExpr("file_id", "true AS is_record").union(
        values_df.selectExpr("file_id", "false")
    )
    counts_df = checkpoint(
        tagged_df.groupBy("file_id").agg(
            expr("count_if(is_record) AS records"),
            expr("count_if(NOT is_record) AS values"),
        )
    )
    valid_files_df = counts_df.filter("records = values").select("file_id")
    valid_values_df = join_details(values_df, valid_files_df, ["file_id"])
    numbered_df = number_rows_within(
        valid_values_df, ["file_id"], [order_by], "record_no"
    ).drop(order_by)
    return PositionalJoinResult(
        records_df.join(numbered_df, ["file_id", "record_no"]),
        counts_df.filter("records != values"),
    )
