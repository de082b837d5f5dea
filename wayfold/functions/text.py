"""Parsing helpers for raw text. Invalid input yields null or false, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, substring_index, when

PADDING = " \t\r"

# Formats for a date (year 1000 or later) and a time of day. The cast rejects nonexistent dates.
DATE_PATTERN = "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def strip_line(line: Column) -> Column:
    """Trim leading and trailing spaces, tabs and carriage returns."""
    return btrim(line, lit(PADDING))


def extract_field(text: Column | str, separator: str, position: int) -> Column:
    """Extract the field at a 1-based position, which must exist. Cheaper than a full split."""
    return substring_index(substring_index(text, separator, position), separator, -1)


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; null if invalid or before the year 1000."""
    return when(
        matches_fully(text, f"{DATE_PATTERN} {TIME_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )
