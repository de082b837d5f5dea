"""Parsers for the line formats of track files and label files.

A track file has six preamble lines, followed by one GPS fix per line::

    lat,lon,<unused>,altitude,day number,yyyy-MM-dd,HH:mm:ss

A label file has one header line, followed by tab-separated start, end and mode fields. Leading
and trailing padding and blank lines are ignored. Malformed lines never raise an error here;
they are flagged with a ``fault``, and each loader decides how to handle them.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    isnull,
    length,
    lit,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StructType

from wayfold.functions.text import (
    DATE_PATTERN,
    PADDING,
    TIME_PATTERN,
    parse_timestamp,
    matches_fully,
    strip_line,
)
from wayfold.ingest.fixes import PREAMBLE_LINES, TRACK_FIELDS, typed_lines
from wayfold.schema import MAX_TEXT_LENGTH
from wayfold.sources.delivery import FILE, label_path, track_path

_LABEL_FIELD_COUNT = 3
_LINES_PER_BATCH = 50_000

_NUMBER = r"(?:-?[0-9]{1,9}(?:\.[0-9]+)?)"
# Latitude, longitude and altitude may be empty; the day number is required.
_TRACK_NUMBERS = f"{_NUMBER}?,{_NUMBER}?,[^,]*,{_NUMBER}?,{_NUMBER}"
_TRACK_LINE = f"{_TRACK_NUMBERS},{DATE_PATTERN},{TIME_PATTERN}"
_FAULT_SCHEMA = "struct<line_no: bigint, fault: string, line: string>"
_PARSED_LINES_SCHEMA = (
    "n_data_lines bigint, faults array<struct<line_no: bigint, line: string>>, points array<struct<"
    "lat: double, lon: double, altitude: int, date_days: double, date_time: timestamp_ntz>>"
)


def parse_track_lines(track_lines: DataFrame) -> DataFrame:
    """Return every line with ``is_data``, its ``date_time``, and a ``fault`` if it is malformed.

    The stripped text is retained in ``line`` for malformed lines only.
    """
    line = col("line")
    is_malformed = col("is_data") & isnull("date_time")
    return (
        track_lines.withColumn("line", strip_line(line))
        .withColumns(
            {
                "is_data": _is_data_line(col("line_no"), line),
                "date_time": _parse_fix_time(line),
            }
        )
        .select(
            *FILE,
            "line_no",
            "is_data",
            when(is_malformed, _track_fault(line)).alias("fault"),
            when(is_malformed, line).alias("line"),
            "date_time",
        )
    )


def parse_track_chunks(
    chunks: DataFrame, max_points: int, every_fault: bool
) -> DataFrame:
    """Parse each chunk into ``n_data_lines``, ``faults`` and, if it is valid, typed ``points``.

    Lines are parsed without exploding the chunk's array. A chunk with more than ``max_points``
    data lines yields no points, and its lines are only counted unless ``every_fault`` is set.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cumulative_lines = np.cumsum(
                pc.list_value_length(batch["lines"]).to_numpy()
            )
            starts = np.flatnonzero(
                np.diff(cumulative_lines // _LINES_PER_BATCH, prepend=-1)
            )
            for start, stop in itertools.pairwise([*starts, len(batch)]):
                sub_batch = batch[start:stop]
                parsed = typed_lines(
                    sub_batch, PADDING, _TRACK_LINE, max_points, every_fault
                )
                yield pa.record_batch(
                    {name: sub_batch[name] for name in passthrough_cols} | parsed
                )

    def build_fault(malformed: Column) -> Column:
        return struct(
            malformed.line_no, _track_fault(malformed.line), malformed.line
        ).cast(_FAULT_SCHEMA)

    passthrough_cols = chunks.drop("lines").columns
    schema = StructType(
        [
            *chunks.select(*passthrough_cols).schema,
            *StructType.fromDDL(_PARSED_LINES_SCHEMA),
        ]
    )
    return chunks.mapInArrow(parse_batches, schema).withColumn(
        "faults", transform("faults", build_fault)
    )


def parse_label_lines(label_lines: DataFrame) -> DataFrame:
    """Strip and parse each label line into typed values, with a ``fault`` if it is malformed."""
    line = col("line")
    start, end, mode = (get("fields", i) for i in range(_LABEL_FIELD_COUNT))
    parsed_cols = {
        "start_date_time": parse_timestamp(translate(start, "/", "-")),
        "end_date_time": parse_timestamp(translate(end, "/", "-")),
        "transportation_mode": mode,
    }
    fault = (
        when(size("fields") != _LABEL_FIELD_COUNT, "field_count")
        .when(isnull("start_date_time") | isnull("end_date_time"), "bad_time")
        .when(length(mode) > MAX_TEXT_LENGTH, "too_long")
    )
    return (
        label_lines.withColumn("line", strip_line(line))
        .filter((col("line_no") > 1) & (line != ""))
        .withColumn("fields", split(line, "\t"))
        .withColumns(parsed_cols)
        .select("user_id", "line_no", "line", fault.alias("fault"), *parsed_cols)
    )


def malformed_lines(parsed_tracks: DataFrame, parsed_labels: DataFrame) -> DataFrame:
    """Return the malformed track and label lines as rows of the quarantine table."""
    columns = ["line_no", col("fault").alias("reason"), "line"]
    lines = parsed_tracks.select(track_path(), *columns).union(
        parsed_labels.select(label_path(), *columns)
    )
    return lines.filter(col("reason").isNotNull())


def _is_data_line(line_no: Column, line: Column) -> Column:
    return (line_no > PREAMBLE_LINES) & (line != "")


def _parse_fix_time(line: Column) -> Column:
    """Return the timestamp of a well-formed data line, or null otherwise."""
    matches_format = matches_fully(line, _TRACK_LINE)
    timestamp_str = replace(substring_index(line, ",", -2), lit(","), lit(" "))
    return when(matches_format, timestamp_str.try_cast("timestamp_ntz"))


def _track_fault(line: Column) -> Column:
    """Return the fault code for a data line that is known to be malformed."""
    return (
        when(size(split(line, ",")) != TRACK_FIELDS, "field_count")
        .when(matches_fully(line, f"{_TRACK_NUMBERS},[^,]*,[^,]*"), "bad_time")
        .otherwise("bad_number")
    )
