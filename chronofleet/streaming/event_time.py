"""Event-time watermarks and end-of-input handling for Spark's stateful operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from chronofleet.functions.columns import evaluate_once, nullable
from chronofleet.functions.time import (
    DAY,
    MILLISECOND,
    format_duration,
    to_micros,
    add_duration,
)
from chronofleet.streaming.job import UNBOUNDED_LATENESS, StreamJob

# Offset from the day before the earliest supported timestamp (0001-01-01) to the epoch.
_EPOCH_OFFSET = timedelta(days=719_163)
# Offset from the epoch that exceeds every supported timestamp, even after shifting it forward.
_END_OF_TIME = 2 * UNBOUNDED_LATENESS


def with_watermark(
    job: StreamJob,
    stream: DataFrame,
    time_col: str = "rowtime",
    keep_ties: bool = False,
) -> DataFrame:
    """Add an event-time watermark whose delay is the feed's allowed lateness.

    When the input ends, the watermark advances past all event times to flush remaining state.

    Args:
        keep_ties: Add one millisecond to the delay. Row-level operators need this because
            Spark treats a row as late if its event time equals the watermark.
    """
    end_time = F.timestamp_micros(F.lit(to_micros(_END_OF_TIME)))
    end_markers = job.end_of_input().select(
        evaluate_once(add_duration(end_time, _END_OF_TIME)).alias(time_col)
    )
    delay = job.feed.disorder + (MILLISECOND if keep_ties else timedelta(0))
    # End markers are null in all other columns, so the state schema must start out nullable.
    for field in stream.schema:
        if not field.nullable:
            stream = stream.withColumn(field.name, nullable(F.col(field.name)))
    return (
        stream.unionByName(end_markers, allowMissingColumns=True)
        .withWatermark(time_col, format_duration(delay))
        # observe() blocks predicate pushdown, so all rows and end markers reach the watermark.
        .observe(f"watermarked_{uuid.uuid4().hex}", F.count(F.lit(1)).alias("rows"))
        .where(F.col(time_col).isNull() | (F.col(time_col) < end_time))
    )


class EventClock:
    """Shifts event times so that Spark's stateful operators handle all supported timestamps.

    The initial watermark is the epoch, so all rows from a device whose clock is before 1970
    would be late. ``enter`` therefore shifts a stream's timestamps forward by a multiple of
    ``period``, which keeps windows of that period aligned, and ``leave`` shifts them back.
    As a result, event times in query progress reports are about 1969 years ahead.
    """

    def __init__(self, job: StreamJob, period: timedelta = DAY):
        self._job = job
        self._shift = (_EPOCH_OFFSET // period + 1) * period

    def enter(
        self, stream: DataFrame, time_col: str = "rowtime", keep_ties: bool = False
    ) -> DataFrame:
        """Drop rows with a null event time, shift timestamps and apply ``with_watermark``."""
        shifted_df = _shift_timestamps(
            stream.where(F.col(time_col).isNotNull()), self._shift
        )
        return with_watermark(self._job, shifted_df, time_col, keep_ties)

    def leave(self, result: DataFrame) -> DataFrame:
        return _shift_timestamps(result, -self._shift)

    def run(self, operator: Callable[..., DataFrame], *streams: DataFrame) -> DataFrame:
        """Apply a windowed operator to streams in event time."""
        return self.leave(operator(*[self.enter(stream) for stream in streams]))


def _shift_timestamps(df: DataFrame, offset: timedelta) -> DataFrame:
    time_cols = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    return df.withColumns({name: add_duration(name, offset) for name in time_cols})
