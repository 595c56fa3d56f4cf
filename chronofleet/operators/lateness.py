"""Watermark simulation for a stored stream, without replaying it.

Rows require ``rowtime`` and ``received_at``. A row's watermark is the maximum rowtime among
the rows received strictly before it, minus a delay. The row is late if its tumbling window
ends at or before that watermark.

Equivalently, a window closes on arrival of the first row whose rowtime is at or after the
window end plus the delay. This needs only a table of windows and avoids sorting the input.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofleet.functions.time import (
    MICROSECOND,
    MINUTE,
    floor_time,
    period_end,
    add_duration,
)
from chronofleet.operators.sequences import (
    MAX,
    MIN,
    KeyedSequences,
    aggregate_by_key,
    running_totals,
)
from chronofleet.operators.skew import lookup_join
from chronofleet.storage.scratch import materialize


def flag_late(
    df: DataFrame, size: timedelta, delays: Mapping[str, timedelta]
) -> DataFrame:
    """Add ``window_end`` and a late flag per named delay, dropping rows with a null rowtime."""
    df = df.where(F.col("rowtime").isNotNull())
    close_times = _get_window_close_times(df, size, delays)
    windowed = df.withColumn("window_end", period_end("rowtime", size))
    return lookup_join(windowed, close_times, "window_end").withColumns(
        {name: (F.col("received_at") > F.col(name)).eqNullSafe(True) for name in delays}
    )


def _get_window_close_times(
    df: DataFrame, size: timedelta, delays: Mapping[str, timedelta]
) -> DataFrame:
    """Return the arrival time that closes each window for each delay, or null if it stays open."""
    row_window = F.struct(
        period_end("rowtime", size).alias("window_end"), F.lit("").alias("delay")
    )
    last_closed = [
        F.struct(
            floor_time(add_duration("rowtime", -delay), size).alias("window_end"),
            F.lit(name).alias("delay"),
        )
        for name, delay in delays.items()
    ]
    candidates = df.select(
        "received_at", F.inline(F.array(row_window, *last_closed))
    ).withColumns(
        {name: F.when(F.col("delay") == name, F.col("received_at")) for name in delays}
    )
    aggregations = dict.fromkeys(delays, MIN)
    first_arrivals = materialize(
        aggregate_by_key(candidates, ["window_end"], aggregations)
    )
    # An arrival that closes a window also closes all earlier windows.
    with_sort_key = first_arrivals.withColumn("backwards", -F.unix_micros("window_end"))
    return (
        KeyedSequences.of(with_sort_key, [], ["backwards"])
        .running(**aggregations)
        .rows()
        .drop("backwards")
    )


def with_arrival_watermark(probes: DataFrame, events: DataFrame) -> DataFrame:
    """Add the zero-delay ``watermark`` of ``events`` as of each probe row's arrival.

    Per-minute aggregates provide the watermark at the start of each arrival minute. Only minutes
    containing a probe are examined. Each is sorted independently, using only the arrivals that
    exceed its starting watermark and precede a probe.
    """
    minute = floor_time("received_at", MINUTE).alias("_minute")
    probes = materialize(probes.select("*", minute))
    arrivals = events.select(minute, "received_at", "rowtime")
    max_rowtimes = materialize(
        arrivals.groupBy("_minute").agg(F.max("rowtime").alias("opening"))
    )
    start_watermarks = (
        KeyedSequences.of(max_rowtimes, [], ["_minute"])
        .previous(opening="opening")
        .running(opening=MAX)
    )
    probe_minutes = probes.groupBy("_minute").agg(
        F.max("received_at").alias("last_asked")
    )
    probe_minutes = materialize(probe_minutes.join(start_watermarks.rows(), "_minute"))
    watermark_updates = (
        lookup_join(arrivals, probe_minutes, "_minute")
        .where(F.col("received_at") < F.col("last_asked"))
        .where(F.col("opening").isNull() | (F.col("rowtime") > F.col("opening")))
        .select("_minute", add_duration("received_at", MICROSECOND), "rowtime")
        .union(probe_minutes.select("_minute", "_minute", "opening"))
        .toDF("_minute", "received_at", "watermark")
    )
    combined = probes.withColumn("_asks", F.lit(True)).unionByName(
        watermark_updates, allowMissingColumns=True
    )
    filled = running_totals(
        materialize(combined), ["_minute"], "received_at", watermark=MAX
    )
    return filled.where("_asks").drop("_asks", "_minute")
