"""Score live requests on arrival, and label them when their decisions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, pmod, sequence, unix_micros

from grantcast.conventions import PREDICTORS
from grantcast.functions.outcomes import is_labelled
from grantcast.functions.timestamps import MICROS_PER_HOUR, period_number
from grantcast.operators.messages import (
    MESSAGE_ORDER,
    first_deliveries,
    latest,
    timed_decisions,
    timed_requests,
)
from grantcast.plans.catalog import LIVE_WORKFLOW
from grantcast.plans.persistence import has_workflow, load_workflow, save_workflow
from grantcast.sources.change_tables import KeyedTable
from grantcast.sources.tables import (
    FILES_PER_BATCH,
    read_labelled_requests,
    stream_table,
    table_bytes,
)
from grantcast.storage import resolve_output_folder
from grantcast.streaming.runner import run_available_now

# A decision labels a request if it follows within this many hours.
DECISION_WINDOW_HOURS = 168

# Number of salt buckets per request id in the join. Must not change after a stream's first run.
REQUEST_SALTS = 8


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the grant probability for each request's latest message into a score table.

    The first run fits and saves the live workflow; every run scores from that saved copy.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/live_scores"
    if not has_workflow(spark, f"{folder}/workflow"):
        fitted = LIVE_WORKFLOW.fit(read_labelled_requests(spark, data_dir))
        save_workflow(spark, fitted, f"{folder}/workflow")
    workflow = load_workflow(spark, f"{folder}/workflow")
    schema = "id bigint, message_id bigint, event_time timestamp, action double"
    table = KeyedTable(spark, folder, schema, key=["id"], version=MESSAGE_ORDER)

    def score_batch(requests: DataFrame, batch_id: int) -> None:
        scored = workflow.predict(latest(requests, ["id"]))
        table.merge(scored.withColumnRenamed("pred_1", "action"), batch_id)

    requests = timed_requests(
        stream_table(spark, data_dir, "request_feed", files_per_batch)
    )
    run_available_now(spark, requests.writeStream.foreachBatch(score_batch), folder)
    return table.read().drop("event_time")


def stream_label_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
    salts: int = REQUEST_SALTS,
) -> DataFrame:
    """Append a labelled example for each request message and each decision in the week after it."""
    folder = f"{resolve_output_folder(spark, output_dir)}/labelled_requests"
    labelled = label_requests(
        stream_table(spark, data_dir, "request_feed", files_per_batch),
        stream_table(spark, data_dir, "decision_feed", files_per_batch),
        salts,
    )
    writer = labelled.writeStream.format("parquet").option("path", f"{folder}/pairs")
    backlog = sum(
        table_bytes(spark, data_dir, feed) for feed in ("request_feed", "decision_feed")
    )
    run_available_now(spark, writer, folder, state_partitions, backlog)
    return spark.read.schema(labelled.schema).parquet(f"{folder}/pairs")


def label_requests(
    requests: DataFrame, decisions: DataFrame, salts: int = REQUEST_SALTS
) -> DataFrame:
    """Join requests to the decisions made within the decision window.

    Both inputs are deduplicated, and either side may arrive first. The join key includes a week
    bucket, so each message is compared only with those that could fall within the window. The key
    is also salted to mitigate skew: the requests of a frequently updated id are spread over several
    tasks, and the decisions are replicated for each salt.
    """
    week = period_number("event_time", DECISION_WINDOW_HOURS)
    salted_requests = (
        timed_requests(first_deliveries(requests))
        .withColumn("week", explode(array(week, week + 1)))
        .withColumn("salt", pmod(F.hash("message_id"), salts))
        .withColumnsRenamed({"message_id": "request_message_id", "event_time": "asked"})
    )
    salted_decisions = (
        timed_decisions(first_deliveries(decisions.filter(is_labelled())))
        .withColumn("week", week)
        .withColumn("salt", explode(sequence(lit(0), lit(salts - 1))))
        .withColumnsRenamed(
            {"message_id": "decision_message_id", "event_time": "decided"}
        )
    )
    delay_micros = unix_micros("decided") - unix_micros("asked")
    return (
        salted_requests.join(salted_decisions, ["id", "week", "salt"])
        .filter(delay_micros.between(0, DECISION_WINDOW_HOURS * MICROS_PER_HOUR))
        .select(
            "request_message_id", "decision_message_id", "id", "outcome", *PREDICTORS
        )
    )
