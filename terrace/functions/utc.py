"""UTC date, timestamp and duration helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    try_subtract,
    unix_micros,
    unix_seconds,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MICROSECOND = timedelta(microseconds=1)

# Longer than the interval from year 1 to the Unix epoch.
WATERMARK_SHIFT = timedelta(days=1_000_000)
_SECONDS_PER_DAY = 24 * 60 * 60


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Format the UTC year and month as a string, such as ``2025-01``."""
    return date_format(utc_date(timestamp), "yyyy-MM")


def instant(moment: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    return timestamp_micros(lit(to_micros(moment)))


def start_of_day(day: date) -> Column:
    """Return the timestamp for midnight UTC at the start of ``day``."""
    return instant(datetime.combine(day, time()))


def is_in_date_range(timestamp: str, start_date: date, end_date: date) -> Column:
    """Check for an inclusive UTC date range. Unlike a filter on ``utc_date``, this allows predicate pushdown."""
    column = col(timestamp)
    return (column >= start_of_day(start_date)) & (
        column < start_of_day(end_date + timedelta(days=1))
    )


def subtract_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Subtract elapsed time. Interval arithmetic would use local days, which have 23 or 25 hours at DST changes."""
    return timestamp_micros(unix_micros(timestamp) - to_micros(duration))


def watermark_time(timestamp: Column | str) -> Column:
    """Shift a timestamp forward by ``WATERMARK_SHIFT``. Watermarks start at the epoch and would drop earlier rows."""
    return subtract_duration(timestamp, -WATERMARK_SHIFT)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return try_subtract(unix_micros(end), unix_micros(start)) / to_micros(
        timedelta(minutes=1)
    )


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    if isinstance(value, datetime):
        value = value.replace(tzinfo=value.tzinfo or timezone.utc) - _EPOCH
    return value // _MICROSECOND


def now() -> datetime:
    return datetime.now(timezone.utc)
