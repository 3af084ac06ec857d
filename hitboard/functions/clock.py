"""Date and time arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session time zone and
shift timestamps around daylight saving transitions. These helpers are time zone independent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    explode,
    hour,
    lit,
    minute,
    replace,
    sequence,
    transform,
    unix_date,
    weekday,
)

MICROSECOND = dt.timedelta(microseconds=1)
SECOND = dt.timedelta(seconds=1)
MINUTE = dt.timedelta(minutes=1)
HOUR = dt.timedelta(hours=1)


def timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def interval_to_units(interval: Column, unit: dt.timedelta) -> Column:
    """Return the length of an interval in whole multiples of ``unit``."""
    return call_function("div", interval, lit(unit))


def time_bucket_index(timestamp: Column, width: dt.timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` that contains ``timestamp``."""
    return interval_to_units(timestamp - timestamp_ntz_literal(dt.datetime.min), width)


def time_bucket_start(bucket_index: Column, width: dt.timedelta) -> Column:
    """Return the start timestamp of a bucket, given its ``time_bucket_index``."""
    return timestamp_ntz_literal(dt.datetime.min) + bucket_index * lit(width)


def start_of_day(date: Column) -> Column:
    """Convert a date to a timestamp at midnight."""
    return date.cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return start_of_day(timestamp.cast("date")) + hour(timestamp) * lit(HOUR)


def minute_of_day(timestamp: Column) -> Column:
    """Return the number of whole minutes since midnight."""
    return hour(timestamp) * 60 + minute(timestamp)


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def day_key(timestamp: Column) -> Column:
    """Format a date or timestamp as a ``yyyyMMdd`` string."""
    return replace(timestamp.cast("date").cast("string"), lit("-"))


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per calendar date from ``start`` to ``end``, inclusive."""
    epoch_days = sequence(unix_date(start.cast("date")), unix_date(end.cast("date")))
    return explode(transform(epoch_days, date_from_unix_date))
