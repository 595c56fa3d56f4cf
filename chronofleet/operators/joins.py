"""Joins on a key and on time.

The joins that list pairs take tables or streams, and are meant to be given the two sides
and the ``join_keys`` of a ``Spread``. The other joins sort both sides into one sequence per
key and never form pairs at all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofleet.functions.columns import all_not_null
from chronofleet.functions.time import (
    DAY,
    MICROSECOND,
    floor_time,
    interval_literal,
    add_duration,
)
from chronofleet.operators.sequences import MAX, SUM, aggregate_by_key, running_totals
from chronofleet.operators.windows import time_window, window_bounds


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size: timedelta,
    time: str = "rowtime",
) -> DataFrame:
    """The pairs with equal keys whose times lie in the same tumbling window.

    The window's bounds replace the two times. A stream forgets a window's rows as it closes.
    """
    left, right = (
        side.select(*side.drop(time).columns, time_window(size, time=time))
        for side in (left, right)
    )
    return (
        left.join(right, [*keys, "window"]).select("*", *window_bounds()).drop("window")
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    max_age: timedelta | None = None,
) -> DataFrame:
    """The pairs with equal keys whose right row is not later than the left one.

    With ``max_age``, it is also no more than that much earlier. Rows then meet only within a
    time bucket of that length, and watermarked streams forget what can no longer pair.
    """
    not_later = F.col(right_time) <= F.col(left_time)
    if max_age is None:
        return left.join(right, list(keys)).where(not_later)
    size = max(max_age, MICROSECOND)
    bucket = floor_time(right_time, size)
    left = left.withColumn("_bucket", floor_time(left_time, size))
    right = right.withColumn(
        "_bucket", F.explode(F.array(bucket, add_duration(bucket, size)))
    )
    recent = F.col(left_time) <= add_duration(right_time, max_age)
    # A stream derives what it may forget only from intervals, whose days follow daylight saving.
    kept_for = interval_literal(max_age if max_age < DAY else max_age + DAY)
    still_kept = F.col(left_time) <= F.col(right_time) + kept_for
    pairs = left.join(right, [*keys, "_bucket"]).where(not_later & recent & still_kept)
    return pairs.drop("_bucket")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    name: str,
    time: str = "rowtime",
) -> DataFrame:
    """Give each left row, as the struct ``name``, its key's last right row up to its time.

    The struct is null if there is no such row, or if the left row lacks a key or its time.
    Of right rows with the same time, the greatest wins.
    """
    values = [column for column in right.columns if column not in (*keys, time)]
    entries = right.where(all_not_null(*keys, time)).select(
        *keys, time, F.struct(time, *values).alias(name)
    )
    merged = left.withColumn("_asks", F.lit(True)).unionByName(
        entries, allowMissingColumns=True
    )
    answered = (
        running_totals(merged, keys, time, **{name: MAX}).where("_asks").drop("_asks")
    )
    return answered.withColumn(name, F.when(F.col(time).isNotNull(), F.col(name)))


def aggregate_lookback(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    span: timedelta,
    sums: Mapping[str, Column],
    latest: Mapping[str, Column],
    time: str = "rowtime",
) -> DataFrame:
    """Sum up, per distinct key and time of the ``probes``, the key's events shortly before.

    The events are those from ``span`` before that time up to it, both ends included. ``sums``
    names whole numbers to add up. ``latest`` names conditions, and gives the time of the last
    of those events that meets each. Null is a key like any other.

    A sum is the difference between the running sums at the two ends of the span, so the cost
    does not depend on how many events a span holds or how far spans overlap.
    """
    marks = events.select(
        *keys,
        time,
        *[amount.cast("bigint").alias(name) for name, amount in sums.items()],
        *[
            F.when(condition, F.col(time)).alias(name)
            for name, condition in latest.items()
        ],
    )
    both_ends = F.create_map(
        F.lit(1), F.col(time), F.lit(-1), add_duration(time, -span - MICROSECOND)
    )
    ends = (
        probes.select(*keys, time)
        .distinct()
        .select(
            *keys,
            F.col(time).alias("_probe"),
            F.explode(both_ends).alias("_sign", time),
        )
    )
    merged = ends.unionByName(marks, allowMissingColumns=True).where(
        F.col(time).isNotNull()
    )
    folds = {**dict.fromkeys(sums, SUM), **dict.fromkeys(latest, MAX)}
    readings = (
        running_totals(merged, keys, time, **folds)
        .where(F.col("_sign").isNotNull())
        .withColumn(time, F.col("_probe"))
        .withColumns(
            {name: F.col("_sign") * F.coalesce(name, F.lit(0)) for name in sums}
        )
        .withColumns(
            {n: F.when(F.col(n) >= add_duration(time, -span), F.col(n)) for n in latest}
        )
    )
    return aggregate_by_key(readings, [*keys, time], folds)
