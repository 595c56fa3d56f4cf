"""Monitoring jobs for the live feed: dropped late rows, throughput and lag."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronofleet.functions.time import (
    HOUR,
    MINUTE,
    floor_time,
    millis_between,
    add_duration,
)
from chronofleet.operators.lateness import flag_late
from chronofleet.operators.sequences import MAX, MIN, SUM, aggregate_by_key
from chronofleet.sources.messages import REJECTED, decode_messages, select_records
from chronofleet.sources.records import ACTION, STATUS
from chronofleet.sources.tables import BROKER_MESSAGES, filter_with_rowtime
from chronofleet.storage.appended import AppendOnlyTable
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.scratch import materialize
from chronofleet.storage.tables import KeyedTable, SnapshotTable
from chronofleet.streaming.job import BOUNDED_FEED, FeedConfig, StreamJob
from chronofleet.streaming.operators import foreach_materialized_batch, union_with_state

log = logging.getLogger(__name__)

_DROPS_SCHEMA = (
    "batch_id bigint, arrival_period timestamp, actions bigint, counted bigint, dropped bigint, "
    "dropped_share double"
)
_INCREMENTS_SCHEMA = "window_start timestamp, window_end timestamp, counted bigint"
_LAG_KEYS = ["processing_minute", "topic"]
_LAG_AGGREGATIONS = {
    "messages": SUM,
    "rejected": SUM,
    "busy_ms": SUM,
    "timed_messages": SUM,
    "total_lag_ms": SUM,
    "min_lag_ms": MIN,
    "max_lag_ms": MAX,
    "max_wait_ms": MAX,
}


def live_late_drop_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    feed: FeedConfig = FeedConfig(),
    window: timedelta = 10 * MINUTE,
    period: timedelta = HOUR,
) -> DataFrame:
    """Run the live window counts and report how many actions they drop as late.

    An action is dropped if its window ends at or before the maximum event time of all previously
    received actions, minus the feed's out-of-order tolerance (zero by default). The watermark is
    updated on every arrival, so drops do not depend on micro-batch boundaries.

    Each micro-batch logs its drop count and appends counts per ``period`` of arrival time to the
    ``report`` table. The ``window_increments`` table holds what it added to each window's count.
    """
    folder = get_job_folder(spark, out, "live_late_drop_monitor")
    report = AppendOnlyTable(folder / "report", _DROPS_SCHEMA)
    increments = AppendOnlyTable(folder / "window_increments", _INCREMENTS_SCHEMA)
    watermark_state = SnapshotTable(
        folder / "pacesetters", "rowtime timestamp, received_at timestamp"
    )

    def process_batch(actions: DataFrame, batch_id: int) -> None:
        arrivals = actions.withColumn("is_new", F.lit(True)).unionByName(
            watermark_state.read(batch_id), allowMissingColumns=True
        )
        counts = materialize(
            flag_late(arrivals, window, {"late": feed.disorder})
            .where("is_new")
            .groupBy(
                "window_end", floor_time("received_at", period).alias("arrival_period")
            )
            .agg(
                F.count_if(~F.col("late")).alias("counted"),
                F.count_if("late").alias("dropped"),
            )
            .withColumn("actions", F.col("counted") + F.col("dropped"))
        )
        window_counts = aggregate_by_key(
            counts, ["window_end"], {"counted": SUM}
        ).where(F.col("counted") > 0)
        increments.write(
            window_counts.withColumn(
                "window_start", add_duration("window_end", -window)
            ),
            batch_id,
        )
        drop_counts = aggregate_by_key(
            counts, ["arrival_period"], dict(actions=SUM, counted=SUM, dropped=SUM)
        )
        drop_rate = F.col("dropped") / F.col("actions")
        batch_id_col = F.lit(batch_id).cast("bigint")
        report.write(
            drop_counts.withColumns(
                {"dropped_share": drop_rate, "batch_id": batch_id_col}
            ),
            batch_id,
        )
        watermark_state.write(_get_watermark_arrivals(arrivals), batch_id)
        totals = counts.agg(F.sum("dropped"), F.sum("actions")).first()
        log.info("Micro-batch %d dropped %d of %d actions.", batch_id, *totals)

    with StreamJob(folder, feed) as job:
        decoded = decode_messages(BROKER_MESSAGES.stream(job, data_dir), [ACTION])
        actions = filter_with_rowtime(select_records(decoded, ACTION, "received_at"))
        foreach_materialized_batch(
            job, actions.select("rowtime", "received_at"), "report", process_batch
        )
    return report.read()


def _get_watermark_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return up to two arrivals that are sufficient to reproduce the watermark for later rows.

    The first has the maximum event time. The second has the maximum among rows received before
    the first, and is needed when a new row ties with the first on ``received_at``.
    """
    sort_order = F.desc("rowtime"), F.asc("received_at")
    latest_event = arrivals.orderBy(*sort_order).limit(1)
    earlier_arrivals = arrivals.where(
        F.col("received_at") < latest_event.select("received_at").scalar()
    )
    return latest_event.union(earlier_arrivals.orderBy(*sort_order).limit(1))


def live_processing_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
) -> DataFrame:
    """Maintain throughput and lag metrics per topic and minute of processing time.

    A message's processing time is read from the executor clock after decoding. Lag is processing
    time minus event time. Wait is processing time minus broker arrival time, so it is unaffected
    by device clock skew. ``busy_ms`` sums each micro-batch's span from first to last processing
    timestamp within the minute, and ``messages_per_second`` is the throughput over that time.
    """
    folder = get_job_folder(spark, out, "live_processing_lag")
    empty_df = BROKER_MESSAGES.read(spark, data_dir).limit(0)
    report = KeyedTable(
        folder / "report",
        _with_rates(_aggregate_lag_metrics(empty_df)).schema,
        _LAG_KEYS,
    )

    def upsert_metrics(messages: DataFrame, batch_id: int) -> None:
        metrics = union_with_state(
            materialize(_aggregate_lag_metrics(messages), spark), report, batch_id
        )
        report.write(
            _with_rates(aggregate_by_key(metrics, _LAG_KEYS, _LAG_AGGREGATIONS)),
            batch_id,
        )

    with StreamJob(folder, feed) as job:
        messages = BROKER_MESSAGES.stream(job, data_dir)
        job.each_batch(
            messages.where(F.col("topic").isin(ACTION.topic, STATUS.topic)),
            "report",
            upsert_metrics,
        )
    return report.read().drop("timed_messages", "total_lag_ms")


def _wall_clock() -> Column:
    """Return wall-clock time. Unlike ``current_timestamp``, it advances within a micro-batch."""
    millis = F.java_method(F.lit("java.lang.System"), F.lit("currentTimeMillis"))
    return F.timestamp_millis(millis.cast("bigint"))


def _aggregate_lag_metrics(messages: DataFrame) -> DataFrame:
    lag_ms, wait_ms = (
        millis_between(time_col, "proctime") for time_col in ("rowtime", "received_at")
    )
    minute_window = Window.partitionBy("processing_minute")
    busy_ms = (
        millis_between(
            F.min("first").over(minute_window), F.max("last").over(minute_window)
        )
        + 1
    )
    return (
        decode_messages(messages, [ACTION, STATUS])
        .withColumn("proctime", _wall_clock())
        .groupBy(floor_time("proctime", MINUTE).alias("processing_minute"), "topic")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("record_kind") == REJECTED).alias("rejected"),
            F.count(lag_ms).alias("timed_messages"),
            F.sum(lag_ms.cast("double")).alias("total_lag_ms"),
            F.min(lag_ms).alias("min_lag_ms"),
            F.max(lag_ms).alias("max_lag_ms"),
            F.max(wait_ms).alias("max_wait_ms"),
            F.min("proctime").alias("first"),
            F.max("proctime").alias("last"),
        )
        .withColumn("busy_ms", busy_ms)
        .drop("first", "last")
    )


def _with_rates(minutes: DataFrame) -> DataFrame:
    return minutes.withColumns(
        {
            "messages_per_second": 1000 * F.col("messages") / F.col("busy_ms"),
            "mean_lag_ms": F.try_divide("total_lag_ms", "timed_messages"),
        }
    )
