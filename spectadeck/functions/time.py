"""Timestamp arithmetic. Days and weeks are in UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of second boundaries from `start` to `end`, or null if either is null.

    Each timestamp is truncated first, so 10:00:10.9 to 10:30:10.1 is 1800 seconds. Spark's built-in
    `timestampdiff` truncates the elapsed time instead and would give 1799.
    """
    return unix_seconds(end) - unix_seconds(start)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add whole seconds to `timestamp`, preserving its fractional seconds."""
    micros = lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return timestamp_micros(unix_micros(timestamp) + micros)


def time_bucket(timestamp: Column | str, width_s: int) -> Column:
    """Return the epoch-based index of the `width_s`-second bucket containing `timestamp`."""
    return floor(unix_seconds(timestamp) / width_s)


def time_bucket_start(timestamp: Column | str, width_s: int) -> Column:
    """Return the start time of the bucket containing `timestamp`."""
    return timestamp_seconds(time_bucket(timestamp, width_s) * width_s)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week containing `timestamp`."""
    return trunc(utc_date(timestamp), "week")


def utc_midnight(day: date) -> Column:
    """Return the start of `day` in UTC as a timestamp literal, allowing predicate pushdown."""
    return lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")
