"""Tests for constraints, deduplication and the date-partitioned points table."""

from datetime import date

import pytest

from tests.rows import Fix, Tables, at, collect_sorted
from wayfold.sources.tables import read_stored_tables, read_table
from wayfold.storage.bounds import repair_activity_bounds
from wayfold.storage.by_day import PointsByDay
from wayfold.storage.duplicates import remove_duplicate_activities


def test_activity_deduplication_cascades_to_points_and_is_idempotent(spark, tmp_path):
    tables = Tables()
    for mode in ["Bus", "bus", " bus", "BUS"]:
        tables.track(None, mode, [Fix(0), Fix(9)])
    tables.points(None, [Fix(0)])
    target = str(tmp_path / "clean")
    removed = remove_duplicate_activities(
        spark, tables.write(tmp_path / "data"), target=target
    )
    assert collect_sorted(removed) == [(2, 1, 2), (4, 1, 2)]
    assert (
        collect_sorted(remove_duplicate_activities(spark, target, target=target)) == []
    )
    cleaned = {
        name: read_table(spark, target, name) for name in ("activities", "trackpoints")
    }
    assert collect_sorted(cleaned["activities"].select("id")) == [(1,), (3,)]
    assert collect_sorted(cleaned["trackpoints"].select("activity_id")) == [
        (None,),
        (1,),
        (1,),
        (3,),
        (3,),
    ]


def test_single_day_overwrite_and_read_skip_other_partitions(spark, tmp_path):
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    tables = Tables()
    tables.track("a", None, [Fix(0), Fix(43_199, lat=None), Fix(43_200), Fix(50_000)])
    points = tables.frame(spark, "trackpoints")
    table = PointsByDay(spark, str(tmp_path))
    table.replace_days(points)
    first_day_files = table.read(first_day).inputFiles()

    table.replace_days(points.filter("id = 4"))
    assert collect_sorted(table.read()) == collect_sorted(points.filter("id != 3"))
    assert table.read(first_day).inputFiles() == first_day_files
    assert all(
        f"point_date={second_day}" in file
        for file in table.read(second_day).inputFiles()
    )


def test_in_place_bounds_repair_is_idempotent(spark, tmp_path):
    tables = Tables()
    tables.points(tables.activity("a", "Bus", 0, 60), [Fix(30), Fix(0), Fix(20)])
    tables.activity("a", None, 5, 6)
    data_dir = tables.write(tmp_path)
    changes = repair_activity_bounds(spark, data_dir, target=data_dir)
    assert collect_sorted(changes) == [(1, at(0), at(60), at(30), at(20))]
    assert (
        collect_sorted(repair_activity_bounds(spark, data_dir, target=data_dir)) == []
    )
    stored = read_stored_tables(spark, data_dir)
    assert collect_sorted(stored["activities"]) == [
        (1, "a", "Bus", at(30), at(20)),
        (2, "a", None, at(5), at(6)),
    ]
    assert stored["trackpoints"].count() == 3
