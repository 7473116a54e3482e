"""Wall-clock arithmetic on `timestamp_ntz` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    expr,
    floor,
    lit,
    regexp_extract,
    trunc,
    unix_timestamp,
    when,
)

TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Bounds of the next-day arrival monitoring window, as offsets from midnight.
ARRIVAL_WINDOW_START = timedelta(hours=8)
ARRIVAL_WINDOW_END = timedelta(hours=20)

# Timestamp formats used by the feeds. Group 1 captures the wall-clock time.
FORECAST_TIME_PATTERN = r"^(?!0000)(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\z"
LOCAL_TIME_PATTERN = (
    r"^(?!0000)(\d{4}-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d)?)(?:Z|[+-]\d\d:\d\d)?\z"
)


def parse_wall_clock(text: Column, pattern: str) -> Column:
    """Parse `text` as `timestamp_ntz`, ignoring any UTC offset. Return null if invalid or not matching `pattern`."""
    return regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a wall-clock time to epoch microseconds, as integer arithmetic is much faster than on timestamps."""
    return ((timestamp - _epoch()).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of days from `start` to `end`."""
    return seconds_between(start, end) / DAY.total_seconds()


def time_bucket(timestamp: Column, interval: timedelta) -> Column:
    """Return the index of the midnight-aligned bucket containing `timestamp`. `interval` must be whole seconds."""
    # unix_timestamp is cheap, but it rounds fractional seconds up before 1970.
    unix_secs = unix_timestamp(timestamp)
    seconds = when(unix_secs > 0, unix_secs).otherwise(
        floor((timestamp - _epoch()).cast("decimal(18,6)")).cast("bigint")
    )
    return floor(seconds / interval.total_seconds())


def time_bucket_start(bucket: Column, interval: timedelta) -> Column:
    return _epoch() + lit(interval) * bucket


def round_to_interval(timestamp: Column, interval: timedelta) -> Column:
    """Round to the nearest multiple of `interval` from midnight. Ties round down."""
    return time_bucket_start(
        time_bucket(timestamp + lit(interval / 2 - TICK), interval), interval
    )


def is_on_or_after_day(timestamp: Column, day: date | None) -> Column:
    """Check whether `timestamp` is on or after `day`, in a form that allows Parquet predicate pushdown."""
    return timestamp >= lit(day).cast("timestamp_ntz")


def is_on_day(timestamp: Column, day: date) -> Column:
    return is_on_or_after_day(timestamp, day) & (
        timestamp < date_add(lit(day), 1).cast("timestamp_ntz")
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before the date of `timestamp`."""
    return trunc(timestamp.cast("date"), "week")


def next_day_window(run_date: Column) -> tuple[Column, Column]:
    """Return the start and end of the arrival monitoring window on the day after `run_date`."""
    midnight = date_add(run_date, 1).cast("timestamp_ntz")
    return midnight + lit(ARRIVAL_WINDOW_START), midnight + lit(ARRIVAL_WINDOW_END)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
