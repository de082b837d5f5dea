"""Test stay detection and simplification, including piece sizes small enough to split tracks."""

import itertools
import random
from collections import Counter

import pytest

from tests import brute_force
from tests.rows import Fix, Tables, offset_position, collect_sorted
from wayfold.operators import stays as stay_passes
from wayfold.operators.pieces import split_into_pieces
from wayfold.operators.simplify import simplify_polylines
from wayfold.operators.stay_scan import StayRule
from wayfold.operators.stays import detect_stays


def random_track(rng, origin, n_points):
    """Generate a stop-and-go track with sequence gaps, invalid coordinates and clock jumps."""
    fixes = []
    second = 0
    seq = 0
    north_m = 0.0
    east_m = 0.0
    step_m = 5
    for _ in range(n_points):
        step_m = rng.choice([2, 15, 90]) if rng.random() < 0.12 else step_m
        north_m = north_m + rng.gauss(0, step_m)
        east_m = east_m + rng.gauss(step_m / 3, step_m)
        second += rng.choice([0, 30, 60, 60, 60, 120, 600, -200])
        seq += rng.choice([1] * 9 + [5000])
        is_valid = rng.random() < 0.95
        position = (
            offset_position(*origin, north_m, east_m)
            if is_valid
            else rng.choice([(None, 1), (95, 1)])
        )
        fixes.append(Fix(second, *position, seq=seq))
    return fixes


@pytest.fixture(scope="module")
def points(spark):
    rng, tables = random.Random(9), Tables()
    for origin in [(46.25, 63.75), (0, 179.995), (89.999, -90)]:
        tables.track("a", None, random_track(rng, origin, 120))
    stationary_fixes = [
        Fix(
            10 * i, *offset_position(10, 20, rng.uniform(-30, 30), rng.uniform(-30, 30))
        )
        for i in range(130)
    ]
    tables.track(
        "a",
        None,
        [
            Fix(0, lat=11),
            *stationary_fixes,
            *(Fix(2000 + 300 * i, lat=12) for i in range(3)),
        ],
    )
    same_timestamp_fixes = [fix._replace(second=0) for fix in stationary_fixes]
    tables.track("a", None, [*same_timestamp_fixes, Fix(0, lat=12), Fix(600, lat=12)])
    tables.track("a", None, [Fix(0), Fix(599)])
    tables.track("a", None, [Fix(0)])
    tables.track("a", None, [Fix(0), Fix(9, lat=10.01), Fix(700)])
    tables.points(None, [Fix(0), Fix(900)])
    return tables.frame(spark, "trackpoints")


def test_pieces_have_bounded_size_and_preserve_order(points):
    rows = collect_sorted(
        split_into_pieces(points, 16).select("activity_id", "seq", "piece")
    )
    piece_keys = [(activity_id, piece) for activity_id, _, piece in rows]
    assert piece_keys == sorted(piece_keys)
    assert max(map(piece_keys.count, piece_keys)) <= 32
    assert len(rows) == points.dropna(subset="activity_id").count()


@pytest.mark.parametrize("piece_points", [1000, 20])
def test_detect_stays_matches_brute_force(points, piece_points):
    expected = brute_force.find_stays(points.collect())
    assert collect_sorted(detect_stays(points, StayRule(), piece_points)) == expected
    assert len(expected) > 12


def test_drifting_and_stationary_tracks_converge_without_rescans(spark, monkeypatch):
    tables = Tables()
    tables.track(
        "a",
        None,
        [Fix(120 * n, *offset_position(10, 20, 15 * n, 0)) for n in range(1200)],
    )
    tables.track(
        "a", None, [Fix(120 * n, lat=10 + (n > 4) + (n > 1110)) for n in range(1200)]
    )
    points_df = tables.frame(spark, "trackpoints")
    tasks_per_pass = []
    original_update = stay_passes._updated

    def spy_on_update(state_df, *args):
        tasks_per_pass.append(
            collect_sorted(state_df.select("activity_id", "piece", "task").dropna())
        )
        return original_update(state_df, *args)

    monkeypatch.setattr(stay_passes, "_updated", spy_on_update)
    assert collect_sorted(
        detect_stays(points_df, StayRule(), 30)
    ) == brute_force.find_stays(points_df.collect())
    task_counts = Counter(itertools.chain(*tasks_per_pass))
    assert len(tasks_per_pass) <= 3
    assert max(task_counts.values()) <= 2
    # The second track has two stays that each span more than two pieces.
    assert [task[:2] for task in task_counts if task[2] == "follow"] == [
        (2, 0),
        (2, 36),
    ]


@pytest.mark.parametrize("piece_points", [1000, 60])
def test_simplification_is_within_tolerance_and_matches_reference_size(
    points, piece_points
):
    tracks = brute_force.group_located_points(points.collect())
    simplified = set(collect_sorted(simplify_polylines(points, 25, piece_points)))
    n_matched = 0
    for track in tracks.values():
        indices = [
            i
            for i, p in enumerate(track)
            if (p.activity_id, p.seq, p.lat, p.lon) in simplified
        ]
        n_matched += len(indices)
        assert (indices[0], indices[-1]) == (0, len(track) - 1)
        for start, end in itertools.pairwise(indices):
            for dropped in track[start + 1 : end]:
                assert (
                    brute_force.distance_to_arc_m(dropped, track[start], track[end])
                    <= 25.01
                )
    n_expected = sum(
        brute_force.douglas_peucker_size(track, 25) for track in tracks.values()
    )
    assert n_matched == len(simplified)
    assert len(simplified) == n_expected
    assert simplified == set(collect_sorted(simplify_polylines(points, 25)))


def test_long_straight_track_simplifies_to_endpoints(spark):
    line_df = spark.range(70_000).selectExpr(
        "1L AS activity_id", "int(id) AS seq", "id / 1e4 AS lat", "7D AS lon"
    )
    assert collect_sorted(
        simplify_polylines(line_df, 25, piece_points=16_384).select("seq")
    ) == [(0,), (69_999,)]
