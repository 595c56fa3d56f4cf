"""Streaming device alerts for repeated faults, unanswered links and prolonged inactivity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.fleet import FAULT_EVENT, ONLINE, OPEN_LINK_EVENT
from chronofleet.functions.time import DAY, MINUTE, add_duration
from chronofleet.operators.sequences import MAX, KeyedSequences
from chronofleet.operators.windows import aggregate_hopping
from chronofleet.sources.tables import stream_actions, stream_reports
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.scratch import materialize
from chronofleet.storage.tables import KeyedTable
from chronofleet.streaming.event_time import EventClock
from chronofleet.streaming.job import BOUNDED_FEED, FeedConfig, StreamJob
from chronofleet.streaming.operators import stream_running_totals
from chronofleet.streaming.ordering import ReorderBuffer, ReleasedBatch

_SILENCES_SCHEMA = "deviceid bigint, silent_from timestamp, heard_again timestamp"
_LAST_SEEN_SCHEMA = "deviceid bigint, rowtime timestamp, reported boolean"


def stream_fault_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
    min_faults: int = 3,
    window: timedelta = 10 * MINUTE,
    slide: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Emit an alert when a sliding window closes with at least ``min_faults`` faults for a device.

    Redelivered faults are deduplicated before counting.
    """
    with StreamJob(get_job_folder(spark, out, "stream_fault_alerts"), feed) as job:
        clock = EventClock(job, slide)
        distinct_faults = (
            clock.enter(stream_actions(job, data_dir), keep_ties=True)
            .where((F.col("event_name") == FAULT_EVENT) & F.col("deviceid").isNotNull())
            .groupBy("deviceid", "actionid", "rowtime")
            .count()
        )
        counts = aggregate_hopping(
            distinct_faults,
            window,
            slide,
            F.count("*").alias("faults"),
            F.min("rowtime").alias("first_fault_time"),
            F.max("rowtime").alias("last_fault_time"),
            keys=["deviceid"],
        )
        alerts = clock.leave(counts.where(F.col("faults") >= min_faults))
        table = job.append(
            alerts.select("deviceid", *alerts.drop("deviceid").columns), "alerts"
        )
    return table.read()


def stream_unanswered_links(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
    within: timedelta = 2 * MINUTE,
) -> DataFrame:
    """Emit an alert when a link is opened and its device does not report online in time.

    Each link is buffered until event time passes its deadline. It is unanswered if the device's
    latest online report at the deadline is missing or predates the link, so no join is needed.
    """
    with StreamJob(get_job_folder(spark, out, "stream_unanswered_links"), feed) as job:
        deadlines = stream_actions(job, data_dir).select(
            "actionid",
            "userid",
            "deviceid",
            F.when(F.col("event_name") == OPEN_LINK_EVENT, F.col("rowtime")).alias(
                "action_time"
            ),
            add_duration("rowtime", within).alias("rowtime"),
        )
        reports = stream_reports(job, data_dir).select(
            "deviceid",
            F.when(F.col("status") == ONLINE, F.col("rowtime")).alias("last_online"),
            "rowtime",
        )
        is_relevant = (
            F.col("action_time").isNotNull() | F.col("last_online").isNotNull()
        )
        buffer = ReorderBuffer(
            job,
            [deadlines, reports],
            wanted=F.col("deviceid").isNotNull() & is_relevant,
        )
        table = stream_running_totals(
            buffer, "alerts", ["deviceid"], _find_overdue_actions, last_online=MAX
        )
    return table.read()


def _find_overdue_actions(rows: DataFrame) -> DataFrame:
    is_answered = (F.col("last_online") >= F.col("action_time")).eqNullSafe(True)
    return rows.where(F.col("action_time").isNotNull() & ~is_answered).select(
        "actionid",
        "userid",
        "deviceid",
        "action_time",
        F.col("rowtime").alias("deadline"),
    )


def stream_device_silence(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
    longer_than: timedelta = DAY,
) -> DataFrame:
    """Record gaps exceeding ``longer_than`` in which a device has no events on either stream.

    A gap is written to the ``silences`` table with a null ``heard_again`` as soon as the watermark
    confirms it. The device's next event populates that column. Each micro-batch processes only
    devices that have new events or whose ``longer_than`` timeout has just expired.
    """
    folder = get_job_folder(spark, out, "stream_device_silence")
    silences = KeyedTable(
        folder / "silences", _SILENCES_SCHEMA, ["deviceid", "silent_from"]
    )
    last_seen = KeyedTable(folder / "last_signs", _LAST_SEEN_SCHEMA, ["deviceid"])

    def process_batch(batch: ReleasedBatch) -> None:
        batch_id = batch.batch_id
        previous_state = last_seen.look_up(batch.rows.union(batch.woken), batch_id)
        events = batch.rows.unionByName(previous_state, allowMissingColumns=True)
        is_latest = F.col("heard_again").isNull()
        current_event_time = F.least(batch.reached, batch.newest)
        is_silent = F.coalesce("heard_again", current_event_time) > add_duration(
            "rowtime", longer_than
        )
        has_changed = F.when(
            is_latest, ~F.col("reported").eqNullSafe(is_silent)
        ).otherwise(is_silent)
        updates = materialize(
            KeyedSequences.of(events, ["deviceid"], ["rowtime"])
            .following(heard_again="rowtime")
            .rows()
            .where(has_changed)
            .withColumn("reported", is_silent)
        )
        silences.write(
            updates.where("reported").withColumnRenamed("rowtime", "silent_from"),
            batch_id,
        )
        if not batch.is_last:
            last_seen.write(updates.where(is_latest), batch_id)

    with StreamJob(folder, feed) as job:
        streams = [
            read_stream(job, data_dir)
            for read_stream in (stream_actions, stream_reports)
        ]
        event_streams = [stream.select("deviceid", "rowtime") for stream in streams]
        buffer = ReorderBuffer(
            job,
            event_streams,
            wanted=F.col("deviceid").isNotNull(),
            wake_after=longer_than,
        )
        buffer.each_release("silences", process_batch)
    return silences.read()
