"""Test density clustering against brute-force DBSCAN."""

import random

from pyspark.sql.functions import col

from tests import brute_force
from tests.rows import frame, offset_position, collect_sorted
from wayfold.operators.density import density_clusters


def test_matches_dbscan_for_clusters_about_eps_apart(spark):
    rng, points = random.Random(8), []
    for centre in [(46.25, 63.75), (0, 180), (90, 0)]:
        for _ in range(16):
            north, east = rng.uniform(-400, 400), rng.uniform(-400, 400)
            offsets = [
                (rng.uniform(-25, 25), rng.uniform(-25, 25))
                for _ in range(rng.choice([1, 2, 30]))
            ]
            points += [
                offset_position(*centre, north + dy, east + dx) for dy, dx in offsets
            ]
    points += [(5.0, 5.0)] * 5 + [(6.0, 6.0)] * 4
    rng.shuffle(points)
    rows = [(i, *point) for i, point in enumerate(points)]
    expected = brute_force.dbscan(rows, 100, 5)
    clusters = density_clusters(
        frame(spark, rows, "id bigint, lat double, lon double"), 100, 5
    )
    assert collect_sorted(clusters) == expected
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}


def test_clusters_dense_points_without_enumerating_pairs(spark):
    """All points are within 80 metres, so a naive self-join would yield 5 x 10^9 pairs."""
    lat = (col("id") % 300 / 6e5).alias("lat")
    lon = (col("id") / 2e8).alias("lon")
    clusters = density_clusters(spark.range(100_000).select("id", lat, lon), 100, 5)
    assert collect_sorted(clusters.groupBy("role", "cluster").count()) == [
        ("core", 0, 100_000)
    ]
