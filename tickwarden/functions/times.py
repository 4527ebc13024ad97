"""Epoch arithmetic. Days and hours are in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

_LAST_SECOND_OF_9999 = 253_402_300_799


def floor_to(time: Column | str, width: Column | int) -> Column:
    """Return the start of the epoch-aligned, half-open interval of size ``width`` that contains ``time``."""
    time = col(time) if isinstance(time, str) else time
    return time - pmod(time, width)


def floor_timestamp(timestamp: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its interval of length ``seconds``."""
    return timestamp_seconds(floor_to(unix_seconds(timestamp), seconds))


def day_of_epoch(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date((floor_to(seconds, DAY) / DAY).cast("int"))


def day_of_timestamp(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return day_of_epoch(unix_seconds(timestamp))


def event_time(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, returning null beyond the year 9999."""
    return when(seconds <= _LAST_SECOND_OF_9999, timestamp_seconds(seconds))
