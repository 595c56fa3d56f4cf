"""Timestamp parsing and arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Accepted format: yyyy-MM-dd HH:mm:ss with up to nine fractional digits. Year 0 is invalid.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,9})?\z"
_MILLIS_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss.SSS")
_EPOCH_NTZ_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_instant(text: Column) -> Column:
    """Parse a string as a UTC timestamp truncated to milliseconds, or null if invalid."""
    utc_text = F.concat(F.substring(text, 1, _MILLIS_TIMESTAMP_LENGTH), F.lit("Z"))
    return F.when(text.rlike(_TIMESTAMP_PATTERN), utc_text.try_cast("timestamp"))


def parse_wall_time(text: Column) -> Column:
    """Parse a string as a ``timestamp_ntz`` truncated to milliseconds, or null if invalid."""
    truncated = F.substring(text, 1, _MILLIS_TIMESTAMP_LENGTH)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), truncated.try_cast("timestamp_ntz"))


def to_instant(wall_time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return F.timestamp_seconds(
        (wall_time - F.expr(_EPOCH_NTZ_SQL)).cast("decimal(18,6)")
    )


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return F.expr(_EPOCH_NTZ_SQL) + interval_literal(MICROSECOND) * F.unix_micros(
        instant
    )


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def interval_literal(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL {format_duration(duration)}")


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal, treating a naive datetime as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(to_micros(aware_dt - EPOCH)))


def add_duration(time: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def floor_time(time: Column | str, size: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``size`` since the epoch."""
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(size)))
    )


def ceil_time(time: Column | str, size: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``size`` since the epoch."""
    return floor_time(add_duration(time, size - MICROSECOND), size)


def period_end(time: Column | str, size: timedelta) -> Column:
    """Return the exclusive end of the epoch-aligned period containing a timestamp."""
    return add_duration(floor_time(time, size), size)


def utc_date(time: Column | str) -> Column:
    return to_utc_ntz(time).cast("date")


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return milliseconds from ``start`` to ``end``, truncating both to milliseconds first."""
    return F.unix_millis(end) - F.unix_millis(start)
