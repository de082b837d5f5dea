"""Column expressions for altitude, which GPS loggers record in feet."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

# Sentinel value that a GPS logger writes when it has no valid altitude.
INVALID_ALTITUDE = -777


def is_invalid(altitude: Column) -> Column:
    """Check whether the altitude equals the sentinel value; false for null."""
    return altitude.eqNullSafe(INVALID_ALTITUDE)


def rise(prev_altitude: Column, altitude: Column) -> Column:
    """Return the altitude gain between two points; 0 for a descent or if either is null."""
    return greatest(altitude.cast("long") - prev_altitude, lit(0))


def parse_altitude_feet(text: Column) -> Column:
    """Parse a decimal string to an integer, rounding half away from zero; null if invalid."""
    return text.try_cast("decimal(10, 0)").try_cast("int")
