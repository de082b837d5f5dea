"""Test hub-based meeting edges against the full contact graph."""

import itertools
import random

from tests import brute_force
from tests.rows import frame, distance_m, offset_position, collect_sorted
from wayfold.operators.meetings import build_meeting_edges
from wayfold.operators.proximity import DEFAULT_CONTACT_THRESHOLDS

FIX_SCHEMA = "user_id string, second bigint, lat double, lon double"


def test_meeting_edges_preserve_connected_components_per_second(spark):
    rng = random.Random(20)
    fixes = [
        (
            f"u{rng.randrange(300)}",
            rng.choice([0, 0, 30, 31]),
            *offset_position(lat, 180, rng.uniform(0, 130), 0),
        )
        for lat in range(60)
        for _ in range(7)
    ]
    contacts = [
        (a[0], b[0], max(a[1], b[1]))
        for a, b in itertools.combinations(fixes, 2)
        if a[0] != b[0] and abs(a[1] - b[1]) <= 30 and distance_m(*a[2:], *b[2:]) <= 50
    ]

    def find_components(edges):
        return brute_force.components(
            [((second, a), (second, b)) for a, b, second in edges]
        )

    edges = collect_sorted(
        build_meeting_edges(
            frame(spark, fixes + fixes[:9], FIX_SCHEMA), DEFAULT_CONTACT_THRESHOLDS
        )
    )
    assert find_components(edges) == find_components(contacts)


def test_edge_count_scales_linearly_with_crowd_size(spark):
    rng = random.Random(21)
    crowd_fixes = [
        (f"u{n}", n % 2, *offset_position(46, 63, rng.uniform(0, 10), 0))
        for n in range(2000)
    ]
    assert (
        1999
        <= build_meeting_edges(
            frame(spark, crowd_fixes, FIX_SCHEMA), DEFAULT_CONTACT_THRESHOLDS
        ).count()
        <= 5 * 2000
    )
