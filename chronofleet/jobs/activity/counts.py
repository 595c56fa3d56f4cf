"""Action, user and device counts per event-time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronofleet.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    add_duration,
)
from chronofleet.operators.windows import (
    assign_window,
    aggregate_cumulating,
    explode_periods,
    aggregate_tumbling,
)
from chronofleet.sources.records import ACTION
from chronofleet.sources.tables import (
    DEVICE_ACTIONS,
    get_arrival_range,
    read_actions,
    filter_with_rowtime,
)
from chronofleet.storage.folders import get_job_folder
from chronofleet.storage.tables import replace_table

# Each grain is a multiple of the one before it.
_GRAINS = {"ten_minutes": 10 * MINUTE, "hour": HOUR, "day": DAY}


def window_assign(
    spark: SparkSession, data_dir: str, *, window: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return each action that has an event time, along with its window bounds."""
    return assign_window(read_actions(spark, data_dir).select(*ACTION.columns), window)


def daily_cumulative_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's cumulative action, distinct user and distinct device counts by hour.

    Each ID is counted in the first hour it appears that day, so exact distinct counts can
    be computed as running sums.
    """
    ids_by_kind = F.create_map(
        F.lit("user"), F.col("userid"), F.lit("device"), F.col("deviceid")
    )
    hourly_counts = (
        filter_with_rowtime(read_actions(spark, data_dir))
        .select(
            floor_time("rowtime", HOUR).alias("hour"),
            F.explode(ids_by_kind).alias("kind", "id"),
        )
        .groupBy("kind", "id", "hour")
        .count()
    )
    first_hour = F.min("hour").over(
        Window.partitionBy("kind", "id", floor_time("hour", DAY))
    )
    is_user = F.col("kind") == "user"
    is_new = F.col("is_new")
    hourly_increments = (
        hourly_counts.withColumn(
            "is_new", F.col("id").isNotNull() & (F.col("hour") == first_hour)
        )
        .groupBy("hour")
        .agg(
            F.sum(F.when(is_user, F.col("count"))).alias("actions"),
            F.count_if(is_new & is_user).alias("users"),
            F.count_if(is_new & ~is_user).alias("devices"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("actions", "users", "devices")]
    return aggregate_cumulating(hourly_increments, DAY, HOUR, *sum_exprs, time="hour")


def action_rollup(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write a rollup of action and active device counts per event name at three time grains.

    Each period also has a total row across all event names, flagged by ``is_total``. Devices
    are counted at their first occurrence in a period, so exact distinct counts become sums.
    First occurrences are found by sorting, so no task holds state per device and period.
    """
    bucket_start = floor_time("rowtime", min(_GRAINS.values())).alias("start")
    base_counts = (
        filter_with_rowtime(read_actions(spark, data_dir))
        .groupBy(bucket_start, "event_name", "deviceid")
        .count()
    )

    def get_previous_start(*keys: str) -> Column:
        return F.lag("start").over(
            Window.partitionBy("deviceid", "day", *keys).orderBy("start")
        )

    def build_grouping(grain: str, is_total: bool) -> Column:
        period_start = floor_time("start", _GRAINS[grain])
        last_seen = F.col("last_seen" if is_total else "last_seen_with_name")
        is_new = F.col("deviceid").isNotNull() & (
            last_seen.isNull() | (last_seen < period_start)
        )
        return F.struct(
            F.lit(grain).alias("grain"),
            period_start.alias("period_start"),
            F.lit(is_total).alias("is_total"),
            F.when(F.lit(not is_total), F.col("event_name")).alias("event_name"),
            F.count_if(is_new).alias("devices"),
        )

    groupings = [
        build_grouping(grain, is_total)
        for grain in _GRAINS
        for is_total in (False, True)
    ]
    # Pre-aggregation limits skew: each device-day has at most one row per window and event name.
    rollup = (
        base_counts.withColumn("day", floor_time("start", max(_GRAINS.values())))
        .repartition("deviceid", "day")
        .withColumn("last_seen", get_previous_start())
        .withColumn("last_seen_with_name", get_previous_start("event_name"))
        .groupBy("start", "event_name")
        .agg(F.sum("count").alias("actions"), F.array(*groupings).alias("groupings"))
        .select("actions", F.inline("groupings"))
        .groupBy("grain", "period_start", "is_total", "event_name")
        .agg(F.sum("actions").alias("actions"), F.sum("devices").alias("devices"))
    )
    return replace_table(rollup, get_job_folder(spark, out, "action_rollup") / "rollup")


def window_count_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    factor: int = 3,
    margin: int = 10,
    window: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Find windows whose action count is far above or below the time-of-day baseline.

    Evaluates all windows, including empty ones, on every day in the history's arrival range.
    The baseline is the lower median across those days. A window is anomalous if either its
    count or the baseline exceeds ``factor`` times the other by more than ``margin``.
    """
    first_arrival, last_arrival = get_arrival_range(
        DEVICE_ACTIONS.read(spark, data_dir)
    )
    days = explode_periods(
        spark.range(1), "day", floor_time(first_arrival, DAY), last_arrival, DAY
    )
    last_window_start = add_duration("day", DAY - window)
    time_spine = explode_periods(
        days, "window_start", F.col("day"), last_window_start, window
    )
    counts = aggregate_tumbling(
        read_actions(spark, data_dir), window, F.count("*").alias("actions")
    )

    time_of_day = F.pmod(F.unix_micros("window_start"), F.lit(to_micros(DAY)))
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY actions)")
    action_count = F.col("actions")
    baseline = F.col("usual_actions")
    direction = F.when(action_count > factor * baseline + margin, "surge").when(
        baseline > factor * action_count + margin, "drop"
    )
    return (
        time_spine.join(counts, "window_start", "left")
        .select("window_start", F.coalesce("actions", F.lit(0)).alias("actions"))
        .withColumn(
            "usual_actions", median.over(Window.partitionBy(time_of_day)).cast("bigint")
        )
        .withColumn("direction", direction)
        .where(F.col("direction").isNotNull())
    )
