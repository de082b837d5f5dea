"""Test neighbour search in crowds against an all-pairs reference, and check shuffle scaling."""

import itertools
import math
import random

import pytest

from tests.measuring import shuffled_rows
from tests.rows import offset_position, collect_sorted
from wayfold.operators.neighbours import neighbours
from wayfold.operators.parties import join_nearby_cliques
from wayfold.operators.proximity import DEFAULT_CONTACT_THRESHOLDS, Closeness

FIX_SCHEMA = "user_id string, second bigint, lat double, lon double"


def haversine_m(fix_a, fix_b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, fix[2:]) for fix in (fix_a, fix_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def reference_contact_pairs(fixes, thresholds):
    return {
        (fix_a[0], fix_b[0])
        for fix_a, fix_b in itertools.permutations(fixes, 2)
        if fix_a[0] != fix_b[0]
        and abs(fix_a[1] - fix_b[1]) <= thresholds.seconds
        and haversine_m(fix_a, fix_b) <= thresholds.metres
    }


def connected_components(edges):
    component_by_user = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_user.get(user, {user}) for user in edge)
        )
        component_by_user |= dict.fromkeys(merged, merged)
    return set(component_by_user.values())


@pytest.fixture(scope="module")
def fair():
    """Generate dense and sparse clusters sharing users, scattered fixes and one isolated user."""
    rng, fixes = random.Random(21), []
    clusters = [
        (0, 0, 1, 3),
        (30, 10, 4, 8),
        (75, 0, 20, 70),
        (0, 500, 0, 1),
        (0, 531, 0, 1),
    ]
    for cluster_id, (north_m, second, spread_m, span_s) in enumerate(clusters):
        for _ in range(70):
            position = offset_position(
                46, 63, rng.gauss(north_m, spread_m), rng.gauss(0, spread_m)
            )
            user = 30 * cluster_id + rng.randrange(40 if cluster_id < 3 else 30)
            fixes.append((f"user {user}", second + rng.randrange(span_s), *position))
    for user in range(60):
        position = offset_position(
            46, 63, rng.uniform(-150, 150), rng.uniform(-150, 150)
        )
        fixes.append((f"passer {user % 50}", rng.randrange(-60, 600), *position))
    return fixes + [
        ("alone", 500 + second, *offset_position(46, 63, 0, 51)) for second in range(12)
    ]


@pytest.mark.parametrize(
    "closeness, tile_fixes",
    [(DEFAULT_CONTACT_THRESHOLDS, 40), (Closeness(metres=0, seconds=0), 16)],
)
def test_neighbour_counts_and_components_match_brute_force(
    spark, fair, closeness, tile_fixes
):
    result = neighbours(
        spark.createDataFrame(fair, FIX_SCHEMA), closeness, 8, tile_fixes
    )
    pairs = reference_contact_pairs(fair, closeness)
    users = [user for user, _ in pairs]
    assert dict(result.counts.collect()) == {
        user: users.count(user) for user in set(users)
    }
    assert connected_components(result.links.collect()) == connected_components(pairs)


def test_clique_join_distinguishes_full_partial_and_no_bounding_box_match(spark):
    clique_rows = [(1, 7, 1, 0, 0.0, 0.0, 0.0), (1, 7, 2, 10, 10.0, 0.0, 0.0)]
    probes = [
        (0, 45.0),
        (0, 55.0),
        (0, 61.0),
        (30, 5.0),
        (40, 5.0),
        (41, 5.0),
        (-30, 5.0),
    ]
    probe_rows = [
        (1, 0, number, *fix, 0.0, 0.0) for number, fix in enumerate(probes, 3)
    ]
    columns = ["bucket", "spot", "number", "second", "x", "y", "z"]
    joined_df = join_nearby_cliques(
        spark.createDataFrame(clique_rows + probe_rows, columns),
        DEFAULT_CONTACT_THRESHOLDS,
    )
    actual = dict(joined_df.filter("spot = 7").select("number", "meets_all").collect())
    assert actual == {1: True, 2: True, 3: True, 4: False, 6: True, 7: False, 9: False}


def test_shuffle_volume_scales_linearly_for_multi_tile_crowd(spark):
    def count_shuffled_rows(n_users):
        fixes_df = spark.range(n_users).selectExpr(
            "string(id) AS user_id",
            "id % 30 AS second",
            "46 + id % 101 / 1e6 AS lat",
            "63 + id % 103 / 1e6 AS lon",
        )
        with shuffled_rows(spark) as get_row_count:
            counts_df = neighbours(fixes_df, DEFAULT_CONTACT_THRESHOLDS).counts
            assert collect_sorted(counts_df.groupBy("n_met").count()) == [
                (n_users - 1, n_users)
            ]
        return get_row_count()

    assert count_shuffled_rows(80_000) < 4.2 * count_shuffled_rows(20_000)
