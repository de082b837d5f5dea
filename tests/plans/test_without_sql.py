"""Test jobs with no SQL equivalent against brute-force references and synthetic cases."""

from collections import Counter

import pytest
from pyspark.sql.functions import array_join, collect_list, sort_array

from tests import brute_force
from tests.compare import run_sql
from tests.rows import Fix, Tables, at, offset_position, collect_sorted
from wayfold.expected import expected_sql
from wayfold.plans.cleaning import simplify_tracks, stay_points
from wayfold.plans.groups import travelling_groups
from wayfold.plans.places import fastest_connections, place_rank
from wayfold.sources.tables import read_points


@pytest.fixture(scope="module", params=["small_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def moves(data_dir):
    rows = [
        tuple(row.values())
        for row in run_sql(expected_sql("cell_moves"), data_dir).to_pylist()
    ]
    return [(row[:2], row[2:4], row[4]) for row in rows]


def test_place_rank_matches_reference_pagerank(spark, data_dir, moves):
    expected = brute_force.page_rank([(origin, dest, 1) for origin, dest, _ in moves])
    scores = {row[:2]: row.score for row in place_rank(spark, data_dir).collect()}
    assert scores == pytest.approx(expected, rel=1e-9)


def test_fastest_connections_match_reference_shortest_paths(spark, data_dir, moves):
    trips = [move for move in moves if move[2] is not None and move[2] > 0]
    departures = Counter(origin for origin, _, _ in trips)
    expected = brute_force.shortest_paths(
        trips, min(departures, key=lambda cell: (-departures[cell], cell))
    )
    assert collect_sorted(fastest_connections(spark, data_dir)) == sorted(
        cell + label for cell, label in expected.items()
    )


def test_stay_points_match_brute_force(spark, data_dir):
    assert collect_sorted(stay_points(spark, data_dir)) == brute_force.find_stays(
        read_points(spark, data_dir).collect()
    )


def test_simplified_point_counts_match_douglas_peucker(spark, tiny_data):
    tracks = brute_force.group_located_points(read_points(spark, tiny_data).collect())
    sizes = dict(
        simplify_tracks(spark, tiny_data).groupBy("activity_id").count().collect()
    )
    assert sizes == {
        key: brute_force.douglas_peucker_size(track, 25)
        for key, track in tracks.items()
    }


def test_travelling_groups_require_three_users_min_duration_and_movement(
    spark, tmp_path
):
    tables = Tables()

    def add_tracks(users, lat, seconds, metres_per_s=1.5):
        for i, user in enumerate(users):
            fixes = [
                Fix(s, *offset_position(lat, 179.998, 5 * i, s * metres_per_s))
                for s in seconds
            ]
            tables.track(user, None, fixes)

    add_tracks(["a", "b", "c"], 10, range(0, 901, 60))
    add_tracks(["joins late"], 10, range(600, 901, 60))
    add_tracks(["passes by"], 10, range(300, 361, 60))
    add_tracks(["two", "of them", "two"], 11, range(0, 901, 60))
    add_tracks(["at", "a", "table"], 12, range(0, 901, 60), metres_per_s=0)
    add_tracks(["for", "two", "minutes"], 13, range(0, 121, 60), metres_per_s=5)
    groups_df = travelling_groups(spark, tables.write(tmp_path))
    assert groups_df.select("group_id").distinct().count() == 1
    assert collect_sorted(groups_df.drop("group_id")) == [
        (user, at(joined_s), at(900), 4, at(0), at(900))
        for user, joined_s in [("a", 0), ("b", 0), ("c", 0), ("joins late", 600)]
    ]


def test_travelling_groups_require_at_least_180_seconds_of_overlap(spark, tmp_path):
    tables = Tables()
    for lat, overlap_s in [(10, 121), (11, 179), (12, 180)]:
        overlap_start, overlap_end = 599, 599 + overlap_s
        spans = {
            "guide": (0, 1500),
            "early": (0, overlap_end),
            "late": (overlap_start, 1500),
        }
        for user, (first, last) in spans.items():
            seconds = {
                overlap_start,
                overlap_end,
                *range(0, 560, 60),
                660,
                *range(840, 1501, 60),
            }
            fixes = [
                Fix(s, *offset_position(lat, 20, 0, 2 * s))
                for s in sorted(seconds)
                if first <= s <= last
            ]
            tables.track(f"{user} {overlap_s}", None, fixes)
    members_df = travelling_groups(spark, tables.write(tmp_path)).select("user_id")
    assert collect_sorted(members_df) == [("early 180",), ("guide 180",), ("late 180",)]


def test_groups_tolerate_stops_and_outliers_and_do_not_merge_when_crossing(
    spark, tmp_path
):
    tables = Tables()

    def add_tracks(users, lat, route, clock_skew_s=0):
        for user in users:
            fixes = [
                Fix(s + clock_skew_s, *offset_position(lat, 20, *route(s)))
                for s in range(0, 3001, 30)
            ]
            fixes[9] = fixes[9]._replace(lat=0) if user == "a" else fixes[9]
            tables.track(user, None, fixes)

    add_tracks("abc", 10, lambda s: (0, 2 * (min(s, 600) + max(s - 2400, 0))))
    # Riders on the same train who appear up to 750 metres apart due to clock skew.
    for user, clock_skew_s in zip("pqr", (0, 7, 25)):
        add_tracks(user, 13, lambda s: (0, 30 * s), clock_skew_s)
    # Two groups whose routes cross, and two that share a stop but arrive and leave separately.
    add_tracks("def", 11, lambda s: (0, 2 * (s - 1500)))
    add_tracks("ghi", 11, lambda s: (2 * (s - 1500), 0))
    add_tracks("jkl", 12, lambda s: (0, 5 * (min(s - 600, 0) + max(s - 2400, 0))))
    add_tracks("mno", 12, lambda s: (5 * (min(s - 600, 0) + max(s - 2400, 0)), 0))
    grouped = travelling_groups(spark, tables.write(tmp_path)).groupBy("group_id")
    members_df = grouped.agg(
        array_join(sort_array(collect_list("user_id")), "").alias("users")
    )
    group_counts = Counter(users for _, users in members_df.collect())
    assert group_counts == {"abc": 1, "def": 1, "ghi": 1, "jkl": 2, "mno": 2, "pqr": 1}
