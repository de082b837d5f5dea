"""Test vectorized line parsing against Spark's built-in casts."""

import itertools

from pyspark.sql.functions import col, get, isnull, lit, struct, when

from tests.measuring import final_plan
from tests.rows import frame
from wayfold.functions.altitude import parse_altitude_feet
from wayfold.functions.text import extract_field, strip_line
from wayfold.ingest.parsing import parse_track_lines, parse_track_chunks

CHUNK_SCHEMA = (
    "user_id string, file_name string, lines_before bigint, lines array<string>"
)

# All test values, including the corrupt ones, are synthetic.
NUMBERS = [
    "",
    "-0",
    "007",
    "2.5",
    "-2.5",
    "0.49999999999999999999",
    "999999999.5",
    "1e3",
    "1.",
]
DAYS = [
    "2024-02-29",
    "2023-02-29",
    "1900-02-29",
    "1000-01-01",
    "1582-10-10",
    "9999-12-31",
]
DAYS += ["2024-00-10", "2024-13-01", "2024-04-31", "2024-04-00", "0999-01-01"]
VALID_LINE = "1,2,0,3,4,2024-01-01,00:00:00"


def test_chunk_parser_matches_line_parser_without_per_line_casts(spark):
    lines = [
        f" {number},{number},é\r,{number},45369.4290856481,{day},{time}\t\r"
        for number, day, time in itertools.product(
            NUMBERS, DAYS, ["23:59:59", "24:00:00"]
        )
    ]
    rows = [
        ("u", line, 6, [line])
        for line in [*lines, VALID_LINE + ",", VALID_LINE + "\n", "😀"]
    ]
    chunks = frame(spark, rows, CHUNK_SCHEMA)
    lines_df = chunks.withColumns({"line_no": lit(7), "line": col("file_name")})
    lat, lon, altitude, days = (
        extract_field(strip_line(col("file_name")), ",", n) for n in (1, 2, 4, 5)
    )
    lat, lon, days = (field.try_cast("double") for field in (lat, lon, days))
    point = struct(lat, lon, parse_altitude_feet(altitude), days, "date_time").cast(
        "string"
    )
    expected = parse_track_lines(lines_df).select(
        "file_name", "fault", when(isnull("fault"), point)
    )
    actual = parse_track_chunks(chunks, 1, every_fault=False).select(
        "file_name", get("faults.fault", 0), get("points", 0).cast("string")
    )
    assert set(map(tuple, actual.collect())) == set(map(tuple, expected.collect()))
    assert "try_cast" not in final_plan(actual)


def test_oversized_chunks_are_validated_only_on_request(spark):
    files = {
        "fits": ["head", "", VALID_LINE],
        "long": ["head", VALID_LINE, "bad", VALID_LINE],
        "none": [],
    }
    chunks = frame(
        spark, [("u", name, 5, lines) for name, lines in files.items()], CHUNK_SCHEMA
    )
    for report_all_errors, bad_line_nos in [(False, None), (True, [8])]:
        parsed = parse_track_chunks(chunks.coalesce(1), 2, report_all_errors)
        actual = parsed.select(
            "n_data_lines", "faults.line_no", "points.altitude"
        ).collect()
        assert actual == [(1, [], [3]), (3, bad_line_nos, None), (0, [], [])]
