"""Test the standard analyses against hand-computed results."""

import logging

import pytest

from tests.rows import Fix, Tables, collect_sorted
from wayfold.plans.activities import multi_day_durations
from wayfold.plans.distances import longest_day_by_mode
from wayfold.plans.encounters import close_user_count
from wayfold.plans.modes import bus_users, favorite_mode, mode_variety
from wayfold.plans.numbered import run_analysis_by_number
from wayfold.plans.quality import duplicate_activities, invalid_activities_per_user
from wayfold.plans.timeline import adjacent_close_user_count
from wayfold.plans.users import (
    altitude_gain_top_users,
    most_active_users,
    points_per_user_stats,
)

MIDNIGHT = 43_200


@pytest.fixture
def tables():
    return Tables()


@pytest.fixture
def run(spark, tables, tmp_path):
    return lambda job, **options: job(
        spark, tables.write(tmp_path), **options
    ).collect()


def test_point_stats_exclude_users_without_points(tables, run):
    tables.track("a", None, [Fix(0)] * 4)
    tables.track("b", None, [Fix(0)] * 2)
    tables.activity("c", None)
    assert run(points_per_user_stats) == [(3.0, 4, 2)]


def test_most_active_users_breaks_ties_by_ascending_user_id(tables, run):
    for user in ["b", "a", None, "z", "z"]:
        tables.activity(user, None)
    assert run(most_active_users, top=3) == [("z", 2), (None, 1), ("a", 1)]


def test_modes_are_case_insensitive_but_not_trimmed(tables, run):
    for mode in ["walk", "walk", "Bus", "bus", None, None, None]:
        tables.activity("a", mode)
    tables.activity("b", " bus")
    assert run(bus_users) == [("a",)]
    assert run(mode_variety) == [("a", 2), ("b", 1)]
    assert run(favorite_mode) == [("a", "bus"), ("b", " bus")]
    assert {row[:2] for row in run(duplicate_activities)} == {
        ("a", "walk"),
        ("a", "bus"),
        ("a", None),
    }


def test_activity_ending_on_later_date_is_multi_day(tables, run):
    for start, end in [
        (MIDNIGHT - 1, MIDNIGHT + 1),
        (-MIDNIGHT, MIDNIGHT - 1),
        (0, 172_800),
        (90_000, 0),
    ]:
        tables.activity("a", None, start, end)
    assert sorted(row.duration for row in run(multi_day_durations)) == [2, 172_800]


def test_adjacent_close_user_count_matches_users_kilometres_apart(tables, run):
    tables.track("a", None, [Fix(0), Fix(20)])
    tables.track("b", None, [Fix(10, lat=10.09)])
    assert (run(adjacent_close_user_count), run(close_user_count)) == ([(1,)], [(0,)])


def test_close_user_count_includes_both_users_in_contact(tables, run):
    for user, second in [("a", 0), ("b", 30), ("c", 61)]:
        tables.track(user, None, [Fix(second)])
    assert (run(adjacent_close_user_count), run(close_user_count)) == ([(0,)], [(2,)])


def test_close_user_count_includes_crowd_and_users_within_range(tables, run):
    for user in range(5000):
        tables.track(str(user), None, [Fix(0, lat=10 + user / 1e9)])
    tables.track("at the fringe", None, [Fix(30, lat=10.0004)])
    tables.track("out of reach", None, [Fix(0, lat=9.9995)])
    assert run(close_user_count) == [(5001,)]


def test_altitude_gain_spans_sentinel_values_but_not_nulls(tables, run):
    altitudes_by_user = {
        "a": [100, -777, 130, 120, 125],
        "b": [100, None, 130],
        "c": [-20, -5],
        "d": [-777],
    }
    for user, altitudes_ft in altitudes_by_user.items():
        tables.track(user, None, [Fix(0, altitude=value) for value in altitudes_ft])
    assert run(altitude_gain_top_users) == [("a", 35), ("c", 15), ("b", 0)]


def test_longest_day_assigns_segments_to_start_date_and_logs_invalid_ones(
    tables, run, caplog
):
    tables.track(
        "a", "Walk", [Fix(0, 0, 0), Fix(MIDNIGHT - 10, 0, 1), Fix(MIDNIGHT + 10, 0, 2)]
    )
    tables.track(
        "b",
        "walk",
        [Fix(0, 0, 0), Fix(9, 0, 1.5), Fix(10, 91, 0), Fix(11, 0, 9), Fix(12, None, 0)],
    )
    with caplog.at_level(logging.WARNING, "wayfold"):
        assert run(longest_day_by_mode) == [
            ("walk", "a", pytest.approx(2 * 111.194682))
        ]
    assert "Left out 2 segments" in caplog.text


def test_invalid_activity_requires_gap_of_at_least_six_minutes(tables, run):
    for gap_s in [300, 359, 360, -400]:
        tables.track("a", None, [Fix(0), Fix(gap_s)])
    tables.track("b", None, [Fix(0), Fix(900), Fix(1800)])
    tables.track("c", None, [Fix(0), Fix(900, seq=2)])
    assert sorted(run(invalid_activities_per_user)) == [("a", 1), ("b", 1)]


def test_only_selected_analysis_results_are_written(spark, tiny_data, tmp_path):
    report_df = run_analysis_by_number(
        spark, tiny_data, numbers=[7], target=str(tmp_path)
    )
    job_names = ["multi_day_durations", "multi_day_user_count"]
    assert [row[:2] for row in collect_sorted(report_df)] == [
        (name, 7) for name in job_names
    ]
    assert sorted(path.stem for path in tmp_path.iterdir()) == job_names


@pytest.mark.parametrize("numbers", [[0], [1, 13], []])
def test_invalid_analysis_numbers_raise_without_writing_output(
    spark, tiny_data, tmp_path, numbers
):
    with pytest.raises(ValueError, match="1 to 12"):
        run_analysis_by_number(spark, tiny_data, numbers=numbers, target=str(tmp_path))
    assert not list(tmp_path.iterdir())
