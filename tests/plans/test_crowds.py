"""Test that jobs optimized for dense crowds match an all-pairs computation."""

import functools
import random

import pytest

from tests.compare import assert_matches_sql
from tests.measuring import sum_plan_metric, shuffled_rows
from tests.rows import Fix, Tables, at, offset_position, collect_sorted
from wayfold.expected import expected_sql
from wayfold.operators.crowds import flag_crowds
from wayfold.operators.neighbours import neighbours
from wayfold.operators.pairing import SharedBuckets
from wayfold.operators.proximity import DEFAULT_CONTACT_THRESHOLDS, user_fixes
from wayfold.plans import encounters
from wayfold.plans.companions import shared_trips
from wayfold.plans.encounters import (
    close_user_count,
    contact_chain_reach,
    contact_groups,
)
from wayfold.plans.groups import travelling_groups
from wayfold.sources.tables import read_activity_owners, read_points


@pytest.fixture(scope="module")
def station(tmp_path_factory):
    """Write tracks with none, some or all of their fixes in one crowd, diverging onto 30 routes."""
    rng, tables = random.Random(13), Tables()
    for i in range(400):
        spread_m = rng.choice([2, 2, 2, 60])
        positions = [
            offset_position(46, 63, rng.gauss(0, spread_m), 0)
            for _ in range(rng.randrange(5))
        ]
        crowd_fixes = [Fix(rng.randrange(20), *pos) for pos in positions] * rng.choice(
            [1, 2]
        )
        route_id = rng.randrange(30) if i % 9 else 100 + i
        route_fixes = [
            Fix(99 * step, 47, route_id / 10) for step in range(1, rng.randrange(1, 8))
        ]
        tables.points(
            tables.activity(f"user {i % 350}", None), crowd_fixes + route_fixes
        )
    return tables.write(tmp_path_factory.mktemp("station"))


def test_crowds_are_flagged_only_in_dense_data(spark, station, tiny_data):
    def load_flagged_fixes(data_dir):
        tables = read_points(spark, data_dir), read_activity_owners(spark, data_dir)
        return flag_crowds(user_fixes(*tables), DEFAULT_CONTACT_THRESHOLDS)

    assert load_flagged_fixes(tiny_data) is None
    assert load_flagged_fixes(station).filter("in_crowd").count() > 200


@pytest.mark.parametrize(
    "job", [shared_trips, close_user_count, contact_groups, contact_chain_reach]
)
def test_job_matches_reference_sql_on_crowd_data(spark, station, job):
    assert_matches_sql(job(spark, station), expected_sql(job.__name__), station)


@pytest.mark.parametrize("data", ["station", "awkward_data"])
def test_close_user_count_includes_users_near_crowd(request, spark, monkeypatch, data):
    small_tile_buckets = functools.partial(
        SharedBuckets, rows_per_tile=50 if data == "station" else 5
    )
    monkeypatch.setattr(encounters, "SharedBuckets", small_tile_buckets)
    data_dir = request.getfixturevalue(data)
    count_df = close_user_count(spark, data_dir)
    assert_matches_sql(count_df, expected_sql("close_user_count"), data_dir)


def test_close_user_count_avoids_all_pairs_join_within_crowd(spark, tmp_path):
    tables = Tables()
    for user in range(2000):
        tables.track(f"{user:04}", None, [Fix(0, 46, 63)])
    for user, north_m in {"at the rim": 49, "beyond it": -51}.items():
        tables.track(user, None, [Fix(0, *offset_position(46, 63, north_m, 0))])
    count_df = close_user_count(spark, tables.write(tmp_path))
    assert count_df.collect() == [(2001,)]
    assert sum_plan_metric(count_df, "SortMergeJoin", "numOutputRows") == 2000


@pytest.mark.parametrize("data, crowd_users", [("station", 9), ("awkward_data", 2)])
def test_contacts_are_deduplicated_across_tiles_and_locations(
    request, spark, monkeypatch, data, crowd_users
):
    small_tile_neighbours = functools.partial(
        neighbours, crowd_users=crowd_users, tile_fixes=100
    )
    monkeypatch.setattr(encounters, "neighbours", small_tile_neighbours)
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        contact_groups(spark, data_dir), expected_sql("contact_groups"), data_dir
    )


def test_contact_groups_shuffle_scales_linearly_with_colocated_users(spark, tmp_path):
    def count_shuffled_rows(n_users):
        rng, tables = random.Random(14), Tables()
        for user in range(n_users):
            position = offset_position(46, 63, rng.uniform(0, 20), rng.uniform(0, 20))
            tables.track(f"{user:04}", None, [Fix(rng.randrange(30), *position)])
        with shuffled_rows(spark) as get_row_count:
            groups = collect_sorted(
                contact_groups(spark, tables.write(tmp_path / str(n_users)))
            )
        assert groups == [
            (f"{user:04}", "0000", n_users, n_users - 1) for user in range(n_users)
        ]
        return get_row_count()

    assert count_shuffled_rows(2000) < 5 * count_shuffled_rows(500)


def test_neighbour_counts_span_multiple_bitmap_pages(spark):
    # One crowd's user indices cross the boundary between the first two bitmap pages.
    fixes_df = spark.range(33_000).selectExpr(
        "string(id) AS user_id",
        "id div 100 * 1000 AS second",
        "46D AS lat",
        "63D AS lon",
    )
    counts_df = neighbours(fixes_df, DEFAULT_CONTACT_THRESHOLDS).counts
    assert collect_sorted(counts_df.groupBy("n_met").count()) == [(99, 33_000)]


def test_travelling_groups_shuffle_scales_linearly_with_group_size(spark, tmp_path):
    def count_shuffled_rows(n_riders):
        rng, tables = random.Random(15), Tables()
        for rider in range(n_riders):
            offset_m, seconds = rng.uniform(0, 200), range(-rng.randrange(60), 360, 60)
            fixes = [
                Fix(s, *offset_position(46, 63, rng.gauss(0, 3), offset_m + 25 * s))
                for s in seconds
            ]
            tables.track(f"rider {rider}", None, fixes)
        with shuffled_rows(spark) as get_row_count:
            members = travelling_groups(
                spark, tables.write(tmp_path / str(n_riders))
            ).collect()
        assert [(row.n_members, row.joined_at <= at(0)) for row in members] == [
            (n_riders, True)
        ] * n_riders
        return get_row_count()

    assert count_shuffled_rows(600) < 5 * count_shuffled_rows(150)
