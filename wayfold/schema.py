"""Schemas and keys of the stored tables and the packed delivery tables."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MAX_TEXT_LENGTH = 255

# Parent tables are listed before their children. The primary key of each table is ``id``.
STORED_TABLES = {
    "track_users": StructType()
    .add("id", StringType(), nullable=False)
    .add("has_labels", BooleanType(), nullable=False),
    "activities": StructType()
    .add("id", LongType(), nullable=False)
    .add("user_id", StringType())
    .add("transportation_mode", StringType())
    .add("start_date_time", TimestampNTZType(), nullable=False)
    .add("end_date_time", TimestampNTZType(), nullable=False),
    "trackpoints": StructType()
    .add("id", LongType(), nullable=False)
    .add("activity_id", LongType())
    .add("seq", IntegerType(), nullable=False)
    .add("lat", DoubleType())
    .add("lon", DoubleType())
    .add("altitude", IntegerType())
    .add("date_days", DoubleType(), nullable=False)
    .add("date_time", TimestampNTZType(), nullable=False),
}

# Child table -> (foreign key column, referenced parent table).
FOREIGN_KEYS = {
    "activities": ("user_id", "track_users"),
    "trackpoints": ("activity_id", "activities"),
}

# Column -> default SQL literal, used when an insert omits the column.
COLUMN_DEFAULTS = {"has_labels": "false"}

# A delivery is a folder tree of raw text files. These tables are its packed form.
DELIVERY_TABLES = {
    "user_dirs": StructType().add("user_id", StringType(), nullable=False),
    "labeled_ids": StructType().add("line", StringType(), nullable=False),
    "track_files": StructType()
    .add("user_id", StringType(), nullable=False)
    .add("file_name", StringType(), nullable=False)
    .add("arrived_at", TimestampNTZType(), nullable=False),
    "track_lines": StructType()
    .add("user_id", StringType(), nullable=False)
    .add("file_name", StringType(), nullable=False)
    .add("line_no", LongType(), nullable=False)
    .add("line", StringType(), nullable=False),
    "label_lines": StructType()
    .add("user_id", StringType(), nullable=False)
    .add("line_no", LongType(), nullable=False)
    .add("line", StringType(), nullable=False),
}

# Log of the track files processed by the loaders. Skipped files have a null ``activity_id``.
FILE_LOG_SCHEMA = (
    StructType(list(DELIVERY_TABLES["track_files"]))
    .add("status", StringType(), nullable=False)
    .add("activity_id", LongType())
)

# Malformed lines, with their file path relative to the delivery root.
QUARANTINE_SCHEMA = (
    StructType()
    .add("path", StringType(), nullable=False)
    .add("line_no", LongType(), nullable=False)
    .add("reason", StringType(), nullable=False)
    .add("line", StringType(), nullable=False)
)

TABLES = (
    STORED_TABLES
    | DELIVERY_TABLES
    | {"file_log": FILE_LOG_SCHEMA, "quarantine": QUARANTINE_SCHEMA}
)


def column_definition(column: StructField, sql_type: str) -> str:
    """Return the column's DDL for a ``CREATE TABLE`` statement."""
    null_clause = "" if column.nullable else " NOT NULL"
    default_clause = (
        f" DEFAULT {COLUMN_DEFAULTS[column.name]}"
        if column.name in COLUMN_DEFAULTS
        else ""
    )
    return f"{column.name} {sql_type}{null_clause}{default_clause}"


def text_columns(schema: StructType) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]
