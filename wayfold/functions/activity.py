"""Column expressions for the activity table."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, struct

from wayfold.functions.clock import day_of, seconds_between


def normalized_mode() -> Column:
    """Lowercase the transport mode for comparison and display in reports, with no other cleanup."""
    return lower("transportation_mode").alias("transportation_mode")


def is_labeled() -> Column:
    """Check whether the transport mode is non-null. An empty string counts as labeled."""
    return col("transportation_mode").isNotNull()


def duration_s() -> Column:
    """Return the duration in seconds; negative if the GPS logger's clock jumped backwards."""
    return seconds_between("start_date_time", "end_date_time")


def ends_on_later_day() -> Column:
    """Check whether the activity's end date is after its start date."""
    return day_of("end_date_time") > day_of("start_date_time")


def registration() -> Column:
    """Return the null-safe composite key that identifies duplicate activities."""
    return struct("user_id", normalized_mode(), "start_date_time", "end_date_time")
