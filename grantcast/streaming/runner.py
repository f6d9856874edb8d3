"""Run a streaming query to completion with the ``availableNow`` trigger."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Target backlog size per state partition, in bytes of Parquet input.
BACKLOG_BYTES_PER_PARTITION = 3 << 20


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    state_partitions: int | None = None,
    backlog_bytes: int = 0,
) -> None:
    """Process all input not yet committed to the checkpoint in ``folder``, then stop.

    State never expires, so it is stored in RocksDB rather than on the heap unless the session
    configures another provider. ``state_partitions`` cannot change after the first run, so size it
    for future growth. It defaults to the session's shuffle partitions if set, otherwise to the
    default parallelism.

    Streams that retain all input as state should pass ``backlog_bytes``. A large backlog raises the
    default partition count to bound the state per task. State stores are then unloaded after each
    task, since open stores hold memory, and row count tracking is disabled, since it requires a
    read before each write.
    """
    parallelism = spark.sparkContext.defaultParallelism
    min_partitions = math.ceil(backlog_bytes / BACKLOG_BYTES_PER_PARTITION)
    defaults = {
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        _SHUFFLE_PARTITIONS_SETTING: parallelism,
    }
    if min_partitions > 1:
        defaults |= {
            f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
            f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "false",
            f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        }
    settings = {
        name: spark.conf.get(name, None) or value for name, value in defaults.items()
    }
    settings[_SHUFFLE_PARTITIONS_SETTING] = state_partitions or max(
        int(settings[_SHUFFLE_PARTITIONS_SETTING]), min_partitions
    )
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True
    )
    with _temporary_settings(spark, settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings. A stream keeps the settings it was started with."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
