"""Time windows over batch and streaming DataFrames.

Windows are aligned to the epoch, with an inclusive start and an exclusive end. Rows with a null
timestamp belong to no window, and empty windows produce no output.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.functions.time import ceil_time, format_duration, floor_time, to_micros


def time_window(
    size: timedelta, slide: timedelta | None = None, time: str = "rowtime"
) -> Column:
    """Return the ``window`` struct column.

    A stream must group or join on the entire struct to preserve its watermark.
    """
    return F.window(time, format_duration(size), format_duration(slide or size))


def window_bounds() -> list[Column]:
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]


def assign_window(df: DataFrame, size: timedelta, time: str = "rowtime") -> DataFrame:
    """Add tumbling window bounds to each row."""
    windowed_df = df.select("*", time_window(size, time=time))
    return windowed_df.select(*df.columns, *window_bounds())


def aggregate_tumbling(
    df: DataFrame,
    size: timedelta,
    *aggregates: Column,
    keys: Sequence[str] = (),
    time: str = "rowtime",
) -> DataFrame:
    """Aggregate over contiguous, non-overlapping windows."""
    return aggregate_hopping(df, size, size, *aggregates, keys=keys, time=time)


def aggregate_hopping(
    df: DataFrame,
    size: timedelta,
    slide: timedelta,
    *aggregates: Column,
    keys: Sequence[str] = (),
    time: str = "rowtime",
) -> DataFrame:
    """Aggregate over windows of length ``size`` that start every ``slide``."""
    aggregated_df = df.groupBy(time_window(size, slide, time), *keys).agg(*aggregates)
    return aggregated_df.select(*window_bounds(), *aggregated_df.columns[1:])


def aggregate_cumulating(
    df: DataFrame,
    size: timedelta,
    step: timedelta,
    *aggregates: Column,
    keys: Sequence[str] = (),
    time: str = "rowtime",
) -> DataFrame:
    """Aggregate over windows that have a fixed start and grow by ``step`` up to ``size``.

    Each equals the hopping window with the same end, excluding rows from the previous cycle.
    Grouping by that window lets a stream emit each step as soon as the watermark passes its end.
    """
    if size % step:
        raise ValueError(f"The window size {size} is no multiple of the step {step}.")
    aggregated_df = (
        df.select("*", time_window(size, step, time))
        .where(F.col("window.start") <= floor_time(time, size))
        .groupBy("window", *keys)
        .agg(*aggregates)
    )
    return aggregated_df.select(
        *window_bounds(), *aggregated_df.columns[1:]
    ).withColumn("window_start", ceil_time("window_start", size))


def explode_periods(
    df: DataFrame, name: str, first: Column, last: Column, size: timedelta
) -> DataFrame:
    """Explode each row over the timestamps ``first``, ``first + size``, ... up to ``last``.

    The timestamp is added as the column ``name``. Rows with an empty range are dropped.
    """
    period_micros = F.sequence(
        F.unix_micros(first), F.unix_micros(last), F.lit(to_micros(size))
    )
    exploded_df = df.withColumn(name, F.explode(F.when(first <= last, period_micros)))
    return exploded_df.withColumn(name, F.timestamp_micros(name))
