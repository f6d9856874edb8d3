"""Spark session setup and recommended configuration for this package."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Default Arrow batch sizes suit plain rows. With packed blocks, a batch could span most of a partition.
SMALL_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The recommended settings do not affect results."""
    builder = SparkSession.builder.appName("grantcast")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


class _SettingOverrides:
    """Reference count and original value of each override, keyed by session and setting name."""

    def __init__(self) -> None:
        self.lock, self.settings = threading.Lock(), {}

    def __reduce__(self) -> tuple:
        # Pickle as empty: task closures may capture this, and locks and sessions are not picklable.
        return _SettingOverrides, ()


_setting_overrides = _SettingOverrides()


@contextmanager
def held_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring it when the last thread exits the context."""
    with _setting_overrides.lock:
        ref_count, original = _setting_overrides.settings.get(
            (spark, name), (0, spark.conf.get(name))
        )
        spark.conf.set(name, value)
        _setting_overrides.settings[spark, name] = ref_count + 1, original
    try:
        yield
    finally:
        with _setting_overrides.lock:
            ref_count, original = _setting_overrides.settings.pop((spark, name))
            if ref_count > 1:
                _setting_overrides.settings[spark, name] = ref_count - 1, original
            else:
                spark.conf.set(name, original)
