"""Event-time progress in the stored history, and the late records a watermark would drop."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofleet.functions.time import (
    MINUTE,
    SECOND,
    floor_time,
    millis_between,
    add_duration,
)
from chronofleet.operators.lateness import flag_late, with_arrival_watermark
from chronofleet.operators.ranking import mark_median
from chronofleet.operators.sequences import MAX, KeyedSequences, aggregate_by_key
from chronofleet.sources.tables import read_actions, read_reports
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.scratch import materialize, scratch_scope
from chronofleet.storage.tables import replace_table

CANDIDATE_DELAY_SECONDS = (0, 1, 10, 60, 600, 3600, 86400)


def event_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unparseable and future event times, and arrival delays, per device."""
    delay = millis_between("rowtime", "received_at").alias("delay_ms")
    is_missing = F.col("event_time").isNull().alias("missing")
    actions, reports = (
        read(spark, data_dir).select("deviceid", is_missing, delay)
        for read in (read_actions, read_reports)
    )
    return (
        mark_median(actions.unionByName(reports), ["deviceid"], "delay_ms")
        .groupBy("deviceid")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if("missing").alias("missing_times"),
            F.count_if(~F.col("missing") & F.col("delay_ms").isNull()).alias(
                "unreadable_times"
            ),
            F.count_if(F.col("delay_ms") < 0).alias("ahead_times"),
            F.max(F.when(F.col("is_median"), F.col("delay_ms"))).alias(
                "median_delay_ms"
            ),
            F.max("delay_ms").alias("max_delay_ms"),
        )
    )


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-delay watermark of each stream and their join after each arrival minute."""
    arrival_minute = floor_time("received_at", MINUTE).alias("arrival_minute")
    actions, reports = (
        read(spark, data_dir).select(arrival_minute, F.col("rowtime").alias(name))
        for read, name in (
            (read_actions, "action_watermark"),
            (read_reports, "status_watermark"),
        )
    )
    max_aggs = {"action_watermark": MAX, "status_watermark": MAX}
    arrivals = actions.unionByName(reports, allowMissingColumns=True)
    per_minute = materialize(aggregate_by_key(arrivals, ["arrival_minute"], max_aggs))
    progress = (
        KeyedSequences.of(per_minute, [], ["arrival_minute"]).running(**max_aggs).rows()
    )
    both_started = (
        F.col("action_watermark").isNotNull() & F.col("status_watermark").isNotNull()
    )
    return progress.withColumn(
        "join_watermark", F.when(both_started, F.least(*max_aggs))
    )


def on_time_window_counts(
    spark: SparkSession, data_dir: str, *, window: timedelta = 10 * MINUTE
) -> DataFrame:
    """Count on-time and dropped actions per tumbling window under a zero-delay watermark."""
    return (
        flag_late(read_actions(spark, data_dir), window, {"late": timedelta(0)})
        .groupBy("window_end")
        .agg(
            F.count_if(~F.col("late")).alias("number_of_results"),
            F.count_if("late").alias("dropped"),
        )
        .select(add_duration("window_end", -window).alias("window_start"), "*")
    )


@scratch_scope()
def late_records(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    window: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Return the records a zero-delay watermark would drop, and store them in full for replay."""

    def select_late_records(source: str, df: DataFrame) -> DataFrame:
        late = flag_late(df, window, {"late": timedelta(0)}).where("late").drop("late")
        return with_arrival_watermark(late, df).withColumn("source", F.lit(source))

    late = select_late_records("actions", read_actions(spark, data_dir)).unionByName(
        select_late_records("status", read_reports(spark, data_dir)),
        allowMissingColumns=True,
    )
    stored = replace_table(
        late.withColumn("late_by_ms", millis_between("window_end", "watermark")),
        get_job_folder(spark, out, "late_records") / "late_records",
    )
    return stored.select(
        "source",
        "actionid",
        "deviceid",
        "rowtime",
        "received_at",
        "watermark",
        "late_by_ms",
    )


def watermark_delay_tradeoff(
    spark: SparkSession,
    data_dir: str,
    *,
    delay_seconds: Sequence[int] = CANDIDATE_DELAY_SECONDS,
    window: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Count the actions that would be dropped as late under each candidate watermark delay."""
    flags = {f"late_after_{seconds}": seconds for seconds in delay_seconds}
    per_window = (
        flag_late(
            read_actions(spark, data_dir),
            window,
            {f: s * SECOND for f, s in flags.items()},
        )
        .groupBy("window_end")
        .agg(
            F.count("*").alias("actions"),
            *[F.count_if(flag).alias(flag) for flag in flags],
        )
    )
    candidates = [
        F.struct(
            F.lit(seconds).cast("bigint").alias("delay_seconds"),
            F.coalesce(F.sum("actions"), F.lit(0)).alias("actions"),
            F.coalesce(F.sum(flag), F.lit(0)).alias("dropped"),
            F.count_if(F.col(flag) > 0).alias("windows_affected"),
        )
        for flag, seconds in flags.items()
    ]
    return (
        per_window.agg(F.array(*candidates).alias("candidates"))
        .select(F.inline("candidates"))
        .withColumn("dropped_share", F.try_divide("dropped", "actions"))
    )
