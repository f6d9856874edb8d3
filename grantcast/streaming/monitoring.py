"""Streaming aggregations of code counts, code coverage by the trained recipe, and decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from grantcast.conventions import FINE_POOLING_THRESHOLD, PREDICTORS
from grantcast.functions.outcomes import count_denied, count_granted, is_labelled
from grantcast.functions.timestamps import utc_day
from grantcast.operators.coverage import (
    ROW_COUNT_COLUMNS,
    get_known_codes,
    measure_coverage,
)
from grantcast.operators.levels import count_codes, with_share
from grantcast.operators.messages import (
    first_deliveries,
    timed_decisions,
    timed_requests,
)
from grantcast.sources.change_tables import AppendTable, KeyedTable
from grantcast.sources.tables import (
    FILES_PER_BATCH,
    read_labelled_requests,
    stream_table,
)
from grantcast.storage import is_complete, resolve_output_folder, publish_table
from grantcast.streaming.runner import run_available_now


def stream_level_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain row and grant counts per code, so that pooling and encoding avoid a full rescan."""
    folder = f"{resolve_output_folder(spark, output_dir)}/level_counts"
    schema = "predictor string, code bigint, n bigint, granted bigint"
    table = KeyedTable(spark, folder, schema, key=["predictor", "code"])
    labelled = stream_table(spark, data_dir, "access_train", files_per_batch).filter(
        is_labelled()
    )
    writer = count_codes(labelled, PREDICTORS).writeStream.outputMode("update")
    run_available_now(spark, writer.foreachBatch(table.merge), folder, state_partitions)
    is_frequent = col("share") >= FINE_POOLING_THRESHOLD
    return with_share(table.read()).withColumn("frequent", is_frequent).drop("share")


def stream_daily_class_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Count denials and grants per UTC day, deduplicating messages and including late arrivals."""
    folder = f"{resolve_output_folder(spark, output_dir)}/daily_class_balance"
    schema = "decision_day date, denied bigint, granted bigint"
    table = KeyedTable(spark, folder, schema, key=["decision_day"])
    feed = stream_table(spark, data_dir, "decision_feed", files_per_batch)
    daily_counts = (
        timed_decisions(first_deliveries(feed.filter(is_labelled())))
        .groupBy(utc_day("event_time").alias("decision_day"))
        .agg(count_denied().alias("denied"), count_granted().alias("granted"))
    )
    writer = daily_counts.writeStream.outputMode("update")
    run_available_now(spark, writer.foreachBatch(table.merge), folder, state_partitions)
    return table.read().withColumn(
        "granted_share", expr("granted / (denied + granted)")
    )


def stream_level_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Count, per UTC day, the live requests with codes that were pooled or unseen in training.

    The first run saves a snapshot of the training codes, which later runs reuse unchanged.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/level_coverage"
    if not is_complete(spark, f"{folder}/known_codes"):
        training = read_labelled_requests(spark, data_dir)
        publish_table(
            get_known_codes(training, PREDICTORS, FINE_POOLING_THRESHOLD),
            f"{folder}/known_codes",
        )
    known_codes = spark.read.parquet(f"{folder}/known_codes")
    count_ddl = ", ".join(f"{name} bigint" for name in ROW_COUNT_COLUMNS)
    table = AppendTable(
        spark, f"{folder}/counts", f"request_day date, predictor string, {count_ddl}"
    )

    def write_batch_coverage(requests: DataFrame, batch_id: int) -> None:
        table.write(
            measure_coverage(requests, known_codes, PREDICTORS, "request_day"), batch_id
        )

    feed = first_deliveries(
        stream_table(spark, data_dir, "request_feed", files_per_batch)
    )
    dated_feed = timed_requests(feed).withColumn("request_day", utc_day("event_time"))
    run_available_now(
        spark,
        dated_feed.writeStream.foreachBatch(write_batch_coverage),
        folder,
        state_partitions,
    )
    totals = [F.sum(name).alias(name) for name in ROW_COUNT_COLUMNS]
    return table.read().groupBy("request_day", "predictor").agg(*totals)
