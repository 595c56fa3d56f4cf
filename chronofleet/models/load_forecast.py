"""A seasonal forecast of hourly action counts per event name.

The forecast is the product of three factors: the event's typical share of traffic, the
typical volume for the day type (weekday or weekend), and the hour's typical share of a day.
Pooling the last two across events prevents overfitting on rare events, and medians across
days are robust to fault bursts. Days are weighted by volume, so the few outlier timestamps
caused by clock resets do not distort the forecast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofleet.fleet import REGULAR_EVENTS
from chronofleet.functions.time import (
    DAY,
    HOUR,
    floor_time,
    timestamp_literal,
    add_duration,
    to_utc_ntz,
    utc_date,
)
from chronofleet.operators.windows import explode_periods

_MIN_DAY_FRACTION = 0.1


def count_hourly_actions(actions: DataFrame, end: datetime) -> DataFrame:
    """Count actions before ``end`` per regular event name and hour, omitting empty hours."""
    return (
        actions.where(
            F.col("event_name").isin(*REGULAR_EVENTS)
            & (F.col("rowtime") < timestamp_literal(end))
        )
        .groupBy("event_name", floor_time("rowtime", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("actual"))
    )


def fill_missing_hours(counts: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Zero-fill missing hours for every day in ``counts`` or in the range ``[start, end)``."""
    one_row = counts.sparkSession.range(1, numPartitions=1)
    date_range = explode_periods(
        one_row, "day", timestamp_literal(start), timestamp_literal(end - DAY), DAY
    ).select("day")
    days = date_range.union(counts.select(floor_time("hour_start", DAY))).distinct()
    grid = explode_periods(
        days, "hour_start", F.col("day"), add_duration("day", DAY - HOUR), HOUR
    ).select(F.explode(F.lit(list(REGULAR_EVENTS))).alias("event_name"), "hour_start")
    return grid.join(counts, ["event_name", "hour_start"], "left").fillna({"actual": 0})


def with_forecast(future: DataFrame, history: DataFrame) -> DataFrame:
    """Add a ``forecast`` for each ``future`` hour, fitted only on ``history``."""
    day_total = F.sum("actual").over(Window.partitionBy("day"))
    active_history = (
        _with_calendar_features(history)
        .withColumn("day_total", day_total)
        .where("day_total > 0")
    )
    share = F.sum("actual") / F.max("day_total")
    factors = {"event_name": share, "hour_of_day": share, "is_weekend": F.sum("actual")}

    forecast = _with_calendar_features(future)
    for key, daily_value in factors.items():
        forecast = forecast.join(
            _compute_weighted_median(active_history, key, daily_value), key, "left"
        )
    # Fall back to the median of all days if the history has almost no traffic for this day type.
    overall_median = active_history.agg(
        F.percentile("day_total", 0.5, F.col("actual"))
    ).scalar()
    has_enough_data = F.col("weight_is_weekend") >= _MIN_DAY_FRACTION * overall_median
    daily_volume = F.when(has_enough_data, F.col("usual_is_weekend")).otherwise(
        overall_median
    )
    product = F.col("usual_event_name") * F.col("usual_hour_of_day") * daily_volume
    return forecast.select(
        *future.columns, F.coalesce(product, F.lit(0.0)).alias("forecast")
    )


def _with_calendar_features(df: DataFrame) -> DataFrame:
    day = utc_date("hour_start")
    hour_of_day = F.hour(to_utc_ntz("hour_start"))
    return df.withColumns(
        {"day": day, "hour_of_day": hour_of_day, "is_weekend": F.weekday(day) >= 5}
    )


def _compute_weighted_median(
    history: DataFrame, key: str, daily_value: Column
) -> DataFrame:
    daily = history.groupBy("day", key).agg(
        daily_value.alias("value"), F.max("day_total").alias("weight")
    )
    return daily.groupBy(key).agg(
        F.percentile("value", 0.5, F.col("weight")).alias(f"usual_{key}"),
        F.sum("weight").alias(f"weight_{key}"),
    )
