"""Arithmetic on timezone-naive timestamps.

Spark's ``timestampdiff``, ``unix_timestamp`` and ``date_trunc`` use the session time zone and
are off by an hour around DST transitions. These expressions are independent of the time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, trunc, when

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

# Serial day number of 1970-01-01. GPS loggers count days from 1899-12-30.
EPOCH_DAY_NUMBER = 25_569

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the signed difference ``end_col - start_col`` in whole seconds."""
    return expr(f"CAST({end_col} - {start_col} AS BIGINT)")


def whole_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes, truncating toward zero."""
    return (seconds / 60).cast("long")


def to_seconds(time_col: str) -> Column:
    """Convert a timestamp to seconds since 1970-01-01 00:00, without time zone conversion."""
    return seconds_between(_EPOCH, time_col)


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_seconds`."""
    return expr(_EPOCH) + seconds * expr("INTERVAL 1 SECOND")


def day_of(time_col: str) -> Column:
    """Return the date of a timestamp."""
    return col(time_col).cast("date")


def month_of(time_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(day_of(time_col), "month")


def speed_kmh(distance_km: Column, seconds: Column) -> Column:
    """Return the speed in km/h; null unless the elapsed time is positive."""
    return when(seconds > 0, distance_km * SECONDS_PER_HOUR / seconds)
