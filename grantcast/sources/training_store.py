"""A training table maintained incrementally from the request and decision feeds."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_micros

from grantcast.operators.messages import (
    MESSAGE_ORDER,
    latest,
    pair_current,
    timed_decisions,
    timed_requests,
)
from grantcast.sources.change_tables import KeyedTable
from grantcast.sources.tables import CODE_COLUMNS
from grantcast.storage import checkpoint

_MESSAGE_SCHEMA = f"id bigint, feed string, message_id bigint, event_time timestamp, outcome int, {CODE_COLUMNS}"
_TRAINING_SCHEMA = f"id bigint, request_message_id bigint, decision_message_id bigint, outcome int, {CODE_COLUMNS}"


class TrainingStore:
    """One training row per id whose latest decision grants or denies its latest request.

    A staging table stores the latest message per id and feed. It buffers decisions that arrive
    before their request and prevents late messages from overwriting newer ones, so merges are
    idempotent and order-independent. The training table is updated after each staging commit, and
    catches up if the job is interrupted between the two writes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._messages = KeyedTable(
            spark,
            f"{folder}/current_messages",
            _MESSAGE_SCHEMA,
            ["id", "feed"],
            MESSAGE_ORDER,
        )
        self._training = KeyedTable(
            spark, f"{folder}/training", _TRAINING_SCHEMA, ["id"]
        )

    def rows(self) -> DataFrame:
        return self._training.read()

    def merge_in_increments(self, messages: DataFrame, num_batches: int) -> None:
        """Merge ``union_feeds`` output in ``num_batches`` equal-width ``logged_at`` intervals."""
        messages = checkpoint(messages.withColumn("logged", unix_micros("logged_at")))
        min_ts, max_ts = messages.agg(F.min("logged"), F.max("logged")).first()
        if min_ts is None:
            return
        upper_bounds = {
            max_ts - (max_ts - min_ts) * i // num_batches for i in range(num_batches)
        }
        for start, end in pairwise([min_ts - 1, *sorted(upper_bounds)]):
            self.merge(messages.filter(col("logged").between(start + 1, end)))

    def merge(self, messages: DataFrame) -> None:
        """Upsert or delete the training rows for the ids in a batch of ``union_feeds`` output."""
        commit_id = (self._messages.last_commit() or 0) + 1
        self._messages.merge(latest(messages, ["id", "feed"]), commit_id)
        self.catch_up()

    def catch_up(self) -> None:
        """Recompute the rows for ids whose messages changed since the last training commit."""
        last_applied = self._training.last_commit()
        commit_id = self._messages.last_commit()
        if last_applied == commit_id:
            return
        current = checkpoint(
            self._messages.look_up(self._messages.changed_keys(after=last_applied))
        )
        pairs = pair_current(
            current.filter("feed = 'request'"), current.filter("feed = 'decision'")
        )
        is_withdrawn = expr("(outcome IN (0, 1)) IS NOT TRUE")
        self._training.merge(pairs.withColumn("deleted", is_withdrawn), commit_id)


def union_feeds(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Union the two feeds (batch or streaming), adding ``feed`` and ``event_time`` columns."""
    tagged_requests = timed_requests(requests).withColumn("feed", lit("request"))
    tagged_decisions = timed_decisions(decisions).withColumn("feed", lit("decision"))
    return tagged_requests.unionByName(tagged_decisions, allowMissingColumns=True)
