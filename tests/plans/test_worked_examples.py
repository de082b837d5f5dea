"""Small test cases with expected results calculated by hand from each job's intended behaviour."""

import math
from datetime import date

import pytest

from tests.rows import (
    Fix,
    Tables,
    at,
    data_line,
    label_line,
    offset_position,
    collect_sorted,
)
from wayfold.ingest.labels import label_match_report
from wayfold.plans.activities import activity_summary
from wayfold.plans.cleaning import resample_tracks, split_tracks_at_gaps
from wayfold.plans.maps import approx_busy_cells, density_grid, speed_map
from wayfold.plans.modes import mode_share_rollup, mode_transitions
from wayfold.plans.places import home_cells
from wayfold.plans.quality import (
    identical_tracks,
    track_quality_report,
    unrecorded_moves,
)
from wayfold.plans.users import user_profile

DAY = 86_400


def km(degrees):
    """Return the approximate length in kilometres of a meridian arc given in degrees."""
    return pytest.approx(6370.986 * math.radians(degrees))


@pytest.fixture
def tables():
    return Tables()


@pytest.fixture
def result_of(spark, tables, tmp_path):
    return lambda job, **options: collect_sorted(
        job(spark, tables.write(tmp_path), **options)
    )


def test_speed_map_assigns_flight_segments_to_their_start_cells(tables, result_of):
    fixes = [
        Fix(10 * step, *offset_position(10.005, 20.005, 650 / 0.36 * step, 0))
        for step in range(8)
    ]
    tables.track("a", "Airplane", fixes)
    cells = [(math.floor(100 * fix.lat), 2000) for fix in fixes[:-1]]
    assert result_of(speed_map) == [
        (*cell, "airplane", 1, 1, 10, 650.0) for cell in cells
    ]


def test_speed_map_is_robust_to_position_outliers_and_time_gaps(tables, result_of):
    north_m_by_second = {0: 0, 10: 15, 20: 30, 30: 500, 40: 60, 50: 75, 60: 90, 420: 90}
    walk = [
        Fix(second, *offset_position(10.001, 20.005, north_m, 0))
        for second, north_m in north_m_by_second.items()
    ]
    tables.track("a", "walk", [*walk, walk[-1]])
    tables.track("a", None, walk)
    assert result_of(speed_map) == [(1000, 2000, "walk", 1, 6, 60, 5.4)]


def test_unrecorded_moves_are_detected_between_recording_periods(tables, result_of):
    first_id = tables.track("a", None, [Fix(0, 10), Fix(1000, 11)])
    tables.track("a", "the same again", [Fix(0, 10), Fix(1000, 11)])
    tables.track("a", "inside the first", [Fix(100, 50), Fix(200, 51)])
    second_id = tables.track("a", None, [Fix(4600, 12), Fix(5000, 12)])
    tables.track("a", "goes on from there", [Fix(6000, 12.005), Fix(7000, 13)])
    overlapping_id = tables.track("a", None, [Fix(6500, 30), Fix(8000, 31)])
    zero_gap_id = tables.track("a", None, [Fix(8000, 33), Fix(9000, 33)])
    for user in ("b", None, None):
        tables.track(user, None, [Fix(10_000, 70), Fix(10_001, 71)])
    assert result_of(unrecorded_moves) == [
        ("a", first_id, second_id, 3600, km(1), False),
        ("a", overlapping_id, zero_gap_id, 0, km(2), True),
    ]


def test_home_cell_is_where_most_days_start_or_end(tables, result_of):
    home, work, bar = 10.005, 11.005, 12.005
    trips = [(0, home, work), (500, work, work), (900, work, home), (DAY, home, bar)]
    for second, origin, dest in trips:
        tables.track("a", None, [Fix(second, origin), Fix(second + 60, dest)])
    tables.track("tied", None, [Fix(0, bar), Fix(60, work)])
    assert result_of(home_cells) == [
        ("a", 1000, 2000, 2, 0.75),
        ("tied", 1100, 2000, 1, 0.5),
    ]


def test_resampling_interpolates_across_antimeridian_but_not_gaps(tables, result_of):
    activity_id = tables.track(
        "a", None, [Fix(15, 0, 179), Fix(75, 4, -179), Fix(450, 9, 9), Fix(480, 8, 8)]
    )
    assert result_of(resample_tracks) == [
        (activity_id, 0, at(30), 1, 179.5),
        (activity_id, 0, at(60), 3, -179.5),
        (activity_id, 2, at(450), 9, 9),
    ]


def test_tracks_split_only_at_gaps_between_adjacent_points(tables, result_of):
    fixes = [
        Fix(0, 1),
        Fix(359, 2),
        Fix(719, 3),
        Fix(100, 5),
        Fix(9000, 6, seq=7),
        Fix(9001, None),
    ]
    activity_id = tables.track("a", None, fixes)
    assert result_of(split_tracks_at_gaps) == [
        (activity_id, 1, 0, 1, 2, at(0), at(359), km(1)),
        (activity_id, 2, 2, 8, 4, at(719), at(9001), km(2)),
    ]


def test_identical_tracks_require_same_values_in_same_order(tables, result_of):
    fixes = [Fix(0, None), Fix(5, altitude=None)]
    original_id = tables.track("a", "walk", fixes)
    renumbered_id = tables.track(
        "b", None, [fixes[0]._replace(seq=3), fixes[1]._replace(seq=9000)]
    )
    for different_fixes in (fixes[::-1], fixes[:1], [fixes[0], Fix(5)]):
        tables.track("a", "walk", different_fixes)
    assert result_of(identical_tracks) == [
        (original_id, "a", original_id, 2),
        (renumbered_id, "b", original_id, 2),
    ]


def test_quality_report_counts_each_issue_type(tables, result_of):
    fixes = [
        Fix(0, None),
        Fix(9, 91),
        Fix(5, lon=None, altitude=-777),
        Fix(20, altitude=None, seq=5),
    ]
    invalid_id = tables.track("a", None, fixes)
    empty_id = tables.activity("a", None)
    date_mismatch_id = tables.activity("a", None, 0, 60)
    tables.rows["trackpoints"].append(
        (99, date_mismatch_id, 0, 1.0, 1.0, 1, 45292.5 + 2 / DAY, at(0))
    )
    assert result_of(track_quality_report) == [
        (invalid_id, 4, 2, 1, 2, 0, 1, 1, True),
        (empty_id, 0, 0, 0, 0, 0, 0, 0, None),
        (date_mismatch_id, 1, 0, 0, 0, 1, 0, 0, False),
    ]


def test_user_profile_includes_every_user(tables, result_of):
    tables.user("idle", has_labels=True)
    tables.user("polar")
    tables.track("polar", "Sled", [Fix(0, 90), Fix(1, None)])
    tables.track("polar", "sled", [Fix(DAY, -90)])
    tables.activity("polar", None)
    tables.track("unknown", "walk", [Fix(0)])
    assert result_of(user_profile) == [
        ("idle", True, 0, 0, 0, 0, None),
        ("polar", False, 3, 1, 3, 2, 6371),
    ]


def test_activity_summary_includes_every_activity(tables, result_of):
    fixes = [
        Fix(0, 1, 5, 100),
        Fix(10, 3, 5, -777),
        Fix(70, 99, 9, 130),
        Fix(500, 2, 4, 120, seq=4),
    ]
    activity_id = tables.track("a", None, fixes)
    empty_id = tables.activity(None, None, 60, 0)
    assert result_of(activity_summary) == [
        (activity_id, "a", 4, 500, km(2), 60, 30, 1, 3, 4, 5),
        (empty_id, None, 0, -60, 0, None, 0, None, None, None, None),
    ]


def test_mode_share_rollup_includes_subtotals(tables, result_of):
    tables.activity("a", "Bus", 0, 100)
    tables.activity(None, "bus", 100, 0)
    tables.activity("a", "walk", 0, 20)
    tables.activity("b", "bus", 31 * DAY, 31 * DAY + 5)
    tables.activity("c", None)
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert result_of(mode_share_rollup) == [
        ("all", None, None, 4, 2, 125, 1),
        ("mode", None, "bus", 3, 2, 105, 3 / 4),
        ("mode", None, "walk", 1, 1, 20, 1 / 4),
        ("month", january, None, 3, 1, 120, 3 / 4),
        ("month", february, None, 1, 1, 5, 1 / 4),
        ("month_mode", january, "bus", 2, 1, 100, 2 / 3),
        ("month_mode", january, "walk", 1, 1, 20, 1 / 3),
        ("month_mode", february, "bus", 1, 1, 5, 1),
    ]


def test_mode_transition_requires_next_activity_within_30_minutes(tables, result_of):
    waits = [("Bus", 0), ("bus", 1800), ("walk", 7), ("car", 1801), ("car", -1)]
    for user, (mode, wait) in zip("abcde", waits):
        tables.activity(user, "walk", 0, 60)
        tables.activity(user, mode, 60 + wait, 5000)
    for start, mode in enumerate(["walk", None, "car"]):
        tables.activity("f", mode, start, start)
    assert result_of(mode_transitions) == [
        ("walk", "bus", 2, 900, 2 / 3),
        ("walk", "walk", 1, 7, 1 / 3),
    ]


def test_label_match_report_assigns_status_to_each_label(tables, result_of):
    tables.activity("a", None, 0, 60)
    tables.activity("b", None, 500, 600)
    tables.file("a", "trip", [data_line(100), data_line(200)])
    spans = [(0, 60), (0, 60), (100, 200), (60, 0), (200, 300), (201, 300), (500, 600)]
    tables.labels("a", [label_line(*span, "bus") for span in spans])
    statuses = [
        "superseded",
        "exact",
        "exact",
        "reversed",
        "overlap",
        "no_track",
        "no_track",
    ]
    assert result_of(label_match_report) == [
        ("a", *line) for line in enumerate(statuses, start=2)
    ]


def test_density_grid_aggregates_at_three_zoom_levels(tables, result_of):
    fix = Fix(0, 0.0005, -0.0005)
    adjacent_fix = Fix(1, 0.0015, -0.0005)
    tables.track("a", None, [fix, fix, adjacent_fix, Fix(2, 91)])
    tables.track("a", None, [fix])
    tables.track(None, None, [adjacent_fix])
    tables.points(None, [Fix(0, 0.0155, -0.0005)])
    assert result_of(density_grid) == [
        (10, 0, -1, 6, 3, 1),
        (100, 0, -1, 5, 3, 1),
        (100, 1, -1, 1, 0, 0),
        (1000, 0, -1, 3, 2, 1),
        (1000, 1, -1, 2, 2, 1),
        (1000, 15, -1, 1, 0, 0),
    ]


def test_busy_cells_require_minimum_share_of_located_points(tables, result_of):
    tables.points(
        None,
        [*[Fix(0, 1.005)] * 3997, *[Fix(0, 2.005)] * 2, Fix(0, 3.005), Fix(0, None)],
    )
    assert result_of(approx_busy_cells) == [
        (100, 2000, 3997, 4000),
        (200, 2000, 2, 4000),
    ]
