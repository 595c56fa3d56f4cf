"""Device-level and fleet-level status history reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronofleet.fleet import ONLINE
from chronofleet.functions.time import (
    DAY,
    MICROSECOND,
    MINUTE,
    ceil_time,
    floor_time,
    millis_between,
    add_duration,
    utc_date,
)
from chronofleet.operators.timeline import status_changes, status_periods, status_spans
from chronofleet.operators.windows import explode_periods, aggregate_hopping
from chronofleet.sources.messages import subscribe
from chronofleet.sources.records import STATUS
from chronofleet.sources.tables import (
    DEVICE_STATUS,
    get_arrival_range,
    read_reports,
    filter_with_rowtime,
)
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.tables import KeyedTable
from chronofleet.streaming.job import BOUNDED_FEED, FeedConfig, StreamJob
from chronofleet.streaming.operators import union_with_state

_STATE_SCHEMA = "deviceid bigint, name string, status string, rowtime timestamp, received_at timestamp"


def device_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validity period for each run of unchanged device status."""
    return status_periods(read_reports(spark, data_dir))


def device_daily_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's daily uptime ratio, excluding time before its first report.

    Covers the days in the history's arrival range. Each status is carried forward until the
    next report, so a device also has rows for days without reports.
    """
    first_arrival, last_arrival = get_arrival_range(DEVICE_STATUS.read(spark, data_dir))
    daily_spans = explode_periods(
        status_spans(read_reports(spark, data_dir)),
        "day",
        first=floor_time(F.greatest("valid_from", first_arrival), DAY),
        last=F.least(add_duration("valid_to", -MICROSECOND), last_arrival),
        size=DAY,
    )
    duration_ms = millis_between(
        F.greatest("valid_from", "day"), F.least("valid_to", add_duration("day", DAY))
    )
    return (
        daily_spans.groupBy("deviceid", utc_date("day").alias("report_day"))
        .agg(
            F.sum(duration_ms).alias("known_ms"),
            F.sum(F.when(F.col("status") == ONLINE, duration_ms).otherwise(0)).alias(
                "online_ms"
            ),
        )
        .withColumn("uptime", F.col("online_ms") / F.col("known_ms"))
    )


def fleet_status_counts(
    spark: SparkSession, data_dir: str, *, every: timedelta = 10 * MINUTE
) -> DataFrame:
    """Count devices per status at periodic snapshots across the history's arrival range.

    To avoid a row per device and snapshot, each span emits +1 at its first snapshot and -1
    after its last. Aggregating these deltas yields at most one row per status and snapshot.
    """
    first_arrival, last_arrival = get_arrival_range(DEVICE_STATUS.read(spark, data_dir))
    deltas = F.array(
        F.struct(F.col("valid_from").alias("time"), F.lit(1).alias("change")),
        F.struct(F.col("valid_to").alias("time"), F.lit(-1).alias("change")),
    )
    status_window = Window.partitionBy("status").orderBy("since")
    running_counts = (
        status_spans(read_reports(spark, data_dir))
        .select("status", F.inline(deltas))
        .where(F.col("time") <= last_arrival)
        .groupBy(
            "status", ceil_time(F.greatest("time", first_arrival), every).alias("since")
        )
        .agg(F.sum("change").alias("change"))
        .withColumn("devices", F.sum("change").over(status_window))
        .withColumn("until", F.lead("since").over(status_window))
        .where(F.col("devices") > 0)
    )
    end_time = F.least(add_duration("until", -MICROSECOND), last_arrival)
    snapshots = explode_periods(
        running_counts, "snapshot_time", F.col("since"), end_time, every
    )
    return snapshots.select("snapshot_time", "status", "devices")


def device_flapping(
    spark: SparkSession,
    data_dir: str,
    *,
    min_changes: int = 4,
    window: timedelta = 10 * MINUTE,
    slide: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Find sliding windows in which a device changes status at least ``min_changes`` times."""
    changes = status_changes(read_reports(spark, data_dir))
    counts = aggregate_hopping(
        changes.where(F.col("previous_status").isNotNull()),
        window,
        slide,
        F.count("*").alias("status_changes"),
        keys=["deviceid"],
        time="changed_at",
    )
    flapping = counts.where(F.col("status_changes") >= min_changes)
    return flapping.select("deviceid", "window_start", "window_end", "status_changes")


def device_state_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    strict: bool = False,
    feed: FeedConfig = BOUNDED_FEED,
) -> DataFrame:
    """Upsert each device's latest status into the ``device_state`` table.

    The first run bootstraps the table from the history. A restartable stream then merges in
    live reports. An older report never overwrites a newer one.
    """
    folder = get_job_folder(spark, out, "device_state_upsert")
    state_table = KeyedTable(folder / "device_state", _STATE_SCHEMA, ["deviceid"])
    if state_table.changes.next_batch_id() == 0:
        state_table.write(_get_latest_reports(read_reports(spark, data_dir)), 0)

    def upsert_batch(reports: DataFrame, batch_id: int) -> None:
        # The initial load is batch 0 of the table, so micro-batch N is written as batch N + 1.
        candidates = union_with_state(reports, state_table, batch_id + 1)
        state_table.write(_get_latest_reports(candidates), batch_id + 1)

    with StreamJob(folder, feed) as job:
        sources = subscribe(job, data_dir, [STATUS], strict, envelope=["received_at"])
        job.each_batch(sources[STATUS].stream(), "device_state", upsert_batch)
    return state_table.read().drop("received_at")


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    latest_report = F.max(F.struct("rowtime", "received_at", "status", "name")).alias(
        "newest"
    )
    valid_reports = filter_with_rowtime(reports, "deviceid", "status")
    return (
        valid_reports.groupBy("deviceid")
        .agg(latest_report)
        .select("deviceid", "newest.*")
    )
