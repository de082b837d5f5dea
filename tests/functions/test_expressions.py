"""Test column expressions against hand-computed values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tests.rows import frame
from wayfold.functions import altitude, clock, geo, text
from wayfold.functions.aggregates import top_value


def values(spark, rows, schema, column):
    return [row[0] for row in frame(spark, rows, schema).select(column).collect()]


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_distances_for_both_earth_radii(spark):
    rows = [
        (0, 0, 0, 1),
        (0, 179.9999, 0, -179.9999),
        (89.9999, 0, 89.9999, 180),
        (5, 5, 5, 5),
    ]
    schema = "from_lat double, from_lon double, lat double, lon double"
    metres = values(spark, rows, schema, geo.metres_between("from_"))
    assert metres == pytest.approx([111_194.927, 22.239, 22.239, 0], abs=1e-3)
    kilometres = values(spark, rows, schema, geo.track_km("from_"))
    assert kilometres[0] == pytest.approx(111.194682, abs=1e-6)


def test_distance_is_finite_at_extremes_and_null_for_missing_coordinates(spark):
    rows = [(12, 34, -12, -146), (100, 0, 80, 180), (None, 0, 0, 0), (0, 0, 0, None)]
    schema = "from_lat double, from_lon double, lat double, lon double"
    antipodal, pole_wrapped, *missing = values(
        spark, rows, schema, geo.metres_between("from_")
    )
    assert antipodal == pytest.approx(20_015_087, abs=1)
    assert pole_wrapped == pytest.approx(0, abs=0.1)
    assert missing == [None, None]


def test_map_cells_floor_coordinates_and_round_trip_through_key(spark):
    points = frame(
        spark,
        [(-90, 180), (-0.001, -180), (-0.001, 0.001), (0, -0.011)],
        "lat double, lon double",
    )
    keys = points.select(*geo.map_cell(100)).select(geo.cell_key().alias("key"))
    cells = keys.select(*geo.decode_cell_key("key")).collect()
    assert cells == [(-9000, 18000), (-1, -18000), (-1, 0), (0, -2)]


def test_timestamp_arithmetic_ignores_dst(spark):
    timestamps = frame(
        spark,
        [(datetime(2024, 3, 10, 1, 59), datetime(2024, 3, 10, 2, 1))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    round_trip = clock.from_seconds(clock.to_seconds("b"))
    row = timestamps.select(
        clock.seconds_between("a", "b"), round_trip, clock.month_of("b")
    ).first()
    assert row == (120, datetime(2024, 3, 10, 2, 1), date(2024, 3, 1))


def test_whole_minutes_truncates_toward_zero(spark):
    rows = [(359,), (360,), (-59,), (-61,)]
    assert values(spark, rows, "s bigint", clock.whole_minutes(col("s"))) == [
        5,
        6,
        0,
        -1,
    ]


def test_altitude_rounds_half_away_from_zero(either_ansi_mode):
    rows = [
        ("492.5",),
        ("-492.5",),
        ("-776.6",),
        ("999999999.5",),
        ("0." + "4" * 60,),
        ("",),
    ]
    feet = values(
        either_ansi_mode, rows, "t string", altitude.parse_altitude_feet(col("t"))
    )
    assert feet == [493, -493, -777, 10**9, 0, None]


def test_parse_timestamp_returns_null_for_invalid_input(either_ansi_mode):
    rows = [
        ("2024-02-29 23:59:59",),
        ("2023-02-29 00:00:00",),
        ("2024-01-01 00:00:00\n",),
        ("soon",),
    ]
    timestamps = values(
        either_ansi_mode, rows, "t string", text.parse_timestamp(col("t"))
    )
    assert timestamps == [datetime(2024, 2, 29, 23, 59, 59), None, None, None]


def test_top_value_skips_nulls_and_breaks_ties_by_code_point(spark):
    rows = [(None, 9), ("😀", 2), ("￮", 2), ("a", 1)]
    assert values(spark, rows, "v string, n int", top_value("v", "n")) == ["￮"]
