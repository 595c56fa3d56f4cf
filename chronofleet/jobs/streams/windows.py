"""Event-time streaming jobs: sessionization, per-window rankings and interval joins."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.fleet import FAULT_EVENT
from chronofleet.functions.time import MICROSECOND, MINUTE, floor_time, add_duration
from chronofleet.operators.joins import interval_join
from chronofleet.operators.patterns import assign_sessions
from chronofleet.operators.ranking import top_n
from chronofleet.operators.sequences import MAX, MIN, SUM, aggregate_by_key
from chronofleet.operators.skew import GridSalting, lookup_join
from chronofleet.operators.windows import aggregate_tumbling
from chronofleet.plans.queries import (
    JOIN_OUTPUT_COLUMNS,
    select_action_columns,
    select_report_columns,
)
from chronofleet.sources.tables import (
    read_actions,
    read_reports,
    stream_actions,
    stream_reports,
)
from chronofleet.storage.appended import AppendOnlyTable
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.scratch import materialize
from chronofleet.storage.tables import KeyedTable
from chronofleet.streaming.event_time import EventClock
from chronofleet.streaming.job import BOUNDED_FEED, FeedConfig, StreamJob
from chronofleet.streaming.joins import append_salted_join
from chronofleet.streaming.ordering import ReorderBuffer, ReleasedBatch

_SESSIONS_SCHEMA = (
    "userid bigint, session_start timestamp, session_end timestamp, actions bigint, "
    "devices bigint, faults bigint"
)
_LAST_SESSIONS_SCHEMA = (
    "userid bigint, session_start timestamp, rowtime timestamp, actions bigint, "
    "devices bigint, faults bigint, is_over boolean"
)
_LAST_VISITS_SCHEMA = "userid bigint, deviceid bigint, last_visit timestamp"
_SESSION_AGGREGATIONS = {
    "session_start": MIN,
    "rowtime": MAX,
    "actions": SUM,
    "devices": SUM,
    "faults": SUM,
}
_VISIT_KEYS = ["userid", "deviceid"]
_RANKINGS_SCHEMA = (
    "window_start timestamp, window_end timestamp, rownum bigint, deviceid bigint, "
    "number_of_results bigint"
)


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
    idle: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Append each user session once an inactivity gap longer than ``idle`` closes it.

    A session is written as soon as the watermark passes its end. State holds each user's latest
    session and latest visit to each device, and a micro-batch reads and writes only the affected
    keys. This avoids collecting a whole session into one row or task, even for an account that
    continuously polls the entire fleet.
    """
    folder = get_job_folder(spark, out, "stream_user_sessions")
    closed_sessions = AppendOnlyTable(folder / "sessions", _SESSIONS_SCHEMA)
    last_sessions = KeyedTable(
        folder / "last_sessions", _LAST_SESSIONS_SCHEMA, ["userid"]
    )
    last_visits = KeyedTable(folder / "last_visits", _LAST_VISITS_SCHEMA, _VISIT_KEYS)

    def process_batch(batch: ReleasedBatch) -> None:
        batch_id = batch.batch_id
        previous_sessions = last_sessions.look_up(
            batch.rows.union(batch.woken), batch_id
        )
        visits = materialize(
            _visits(batch.rows, previous_sessions.where(~F.col("is_over")), idle)
        )
        sessions = aggregate_by_key(
            visits, ["session", "userid"], _SESSION_AGGREGATIONS
        )
        visits = visits.where(F.col("deviceid").isNotNull())
        if not batch.is_first:
            sessions = _exclude_repeat_visits(
                sessions, visits, last_visits.look_up(visits, batch_id)
            )
        session_end = add_duration("rowtime", idle)
        sessions = sessions.withColumns(
            {"session_end": session_end, "is_over": session_end < batch.reached}
        )
        closed_sessions.write(sessions.where("is_over"), batch_id)
        if not batch.is_last:
            latest = sessions.groupBy("userid").agg(
                F.max_by(F.struct("*"), "rowtime").alias("row")
            )
            last_sessions.write(latest.select("row.*"), batch_id)
            visits = visits.withColumnRenamed("rowtime", "last_visit")
            last_visits.write(
                aggregate_by_key(visits, _VISIT_KEYS, {"last_visit": MAX}), batch_id
            )

    with StreamJob(folder, feed) as job:
        fault_flag = (
            F.col("event_name").eqNullSafe(FAULT_EVENT).cast("bigint").alias("faults")
        )
        actions = stream_actions(job, data_dir).select(
            "userid", "deviceid", "rowtime", fault_flag
        )
        buffer = ReorderBuffer(
            job, [actions], wanted=F.col("userid").isNotNull(), wake_after=idle
        )
        buffer.each_release("sessions", process_batch)
    return closed_sessions.read()


def _visits(actions: DataFrame, open_sessions: DataFrame, idle: timedelta) -> DataFrame:
    """Aggregate by ``session`` and device, treating an open session as an action with no device."""
    new_actions = actions.withColumns(
        {"session_start": F.col("rowtime"), "actions": F.lit(1)}
    )
    combined = new_actions.unionByName(open_sessions, allowMissingColumns=True)
    sessionized = assign_sessions(combined, ["userid"], idle)
    sessionized = sessionized.withColumn("session", F.struct("userid", "session"))
    device_count = F.coalesce("devices", F.lit(0)) + F.col("deviceid").isNotNull().cast(
        "bigint"
    )
    return aggregate_by_key(
        sessionized, ["session", *_VISIT_KEYS], _SESSION_AGGREGATIONS
    ).withColumn("devices", device_count)


def _exclude_repeat_visits(
    sessions: DataFrame, visits: DataFrame, previous_visits: DataFrame
) -> DataFrame:
    """Subtract devices already counted for the same session in an earlier batch."""
    repeat_visits = lookup_join(
        visits.select("session", *_VISIT_KEYS).join(previous_visits, _VISIT_KEYS),
        sessions.select("session", "session_start"),
        "session",
    )
    repeat_counts = (
        repeat_visits.where(F.col("last_visit") >= F.col("session_start"))
        .groupBy("session")
        .count()
    )
    device_count = F.col("devices") - F.coalesce("count", F.lit(0))
    return materialize(
        sessions.join(repeat_counts, "session", "left").withColumn(
            "devices", device_count
        )
    )


def stream_window_top_devices(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
    top: int = 3,
    window: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Append the top devices by action count for each window when it closes."""
    folder = get_job_folder(spark, out, "stream_window_top_devices")
    rankings = AppendOnlyTable(folder / "rankings", _RANKINGS_SCHEMA)
    sort_order = [F.desc("number_of_results"), F.asc("deviceid")]

    def count_by_device(actions: DataFrame) -> DataFrame:
        device_actions = actions.where(F.col("deviceid").isNotNull())
        return aggregate_tumbling(
            device_actions,
            window,
            F.count("*").alias("number_of_results"),
            keys=["deviceid"],
        )

    def write_rankings(counts: DataFrame, batch_id: int) -> None:
        # All counts for a window are emitted in the same micro-batch.
        rankings.write(top_n(counts, top, sort_order, ["window_start"]), batch_id)

    with StreamJob(folder, feed) as job:
        counts = EventClock(job, window).run(
            count_by_device, stream_actions(job, data_dir)
        )
        job.each_batch(counts, "rankings", write_rankings)
    return rankings.read()


def stream_recent_status_join(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    feed: FeedConfig = BOUNDED_FEED,
    max_age: timedelta = 4 * MINUTE,
) -> DataFrame:
    """Join each action to its device's reports at most ``max_age`` older, and append the matches.

    Records that can no longer match are evicted from state, so the join can run indefinitely.
    """

    def read_backlog() -> list[DataFrame]:
        return [read_actions(spark, data_dir), read_reports(spark, data_dir)]

    def build_join(salting: GridSalting) -> DataFrame:
        actions, reports = salting.apply(
            select_action_columns(stream_actions(job, data_dir)),
            select_report_columns(stream_reports(job, data_dir)),
        )
        clock = EventClock(job)
        joined = interval_join(
            clock.enter(actions, "action_time", keep_ties=True),
            clock.enter(reports, "device_status_time", keep_ties=True),
            salting.join_keys,
            "action_time",
            "device_status_time",
            max_age,
        )
        return clock.leave(joined).select(*JOIN_OUTPUT_COLUMNS)

    with StreamJob(
        get_job_folder(spark, out, "stream_recent_status_join"), feed
    ) as job:
        time_bucket = floor_time("rowtime", max(max_age, MICROSECOND))
        table = append_salted_join(job, "pairs", build_join, read_backlog, time_bucket)
    return table.read()
