"""SparkSession creation and access to the library's configuration settings."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
TASK_ROWS = "spark.chronofleet.taskRows"
DEFAULT_TASK_ROWS = 100_000
BROADCAST_ROWS = "spark.chronofleet.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000
MERGE_AFTER = "spark.chronofleet.mergeAfter"
DEFAULT_MERGE_AFTER = 100

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in a cloned session. Disable isolation to share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for running jobs. Jobs give the same results in any other session."""
    builder = SparkSession.builder.appName("chronofleet")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_task_row_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a key is processed by one task, regardless of skew."""
    return int(spark.conf.get(TASK_ROWS, str(DEFAULT_TASK_ROWS)))


def get_broadcast_row_threshold(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS, str(DEFAULT_BROADCAST_ROWS)))


def get_compaction_interval(spark: SparkSession) -> int:
    """Return the compaction interval of append-only tables in micro-batches; 0 disables it."""
    return int(spark.conf.get(MERGE_AFTER, str(DEFAULT_MERGE_AFTER)))


@contextmanager
def temporary_settings(
    spark: SparkSession, defaults: Mapping[str, str], overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``overrides``, plus any ``defaults`` not already set on the session."""
    with _settings_lock:
        previous = {key: spark.conf.get(key, None) for key in (*defaults, *overrides)}
        settings = {
            key: defaults[key] for key in defaults if previous[key] is None
        } | dict(overrides)
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in settings:
                if previous[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous[key])
