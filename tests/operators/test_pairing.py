"""Test bucketed and proximity self-joins against an all-pairs reference."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, least, lit

from tests.rows import frame, distance_m, offset_position, collect_sorted
from wayfold.operators.pairing import find_matching_pairs
from wayfold.operators.proximity import find_nearby_pairs

BOUNDARY_POSITIONS = [(46.25, 63.75), (0, 0), (12, 180), (90, 0), (-90, 0)]


@pytest.fixture(scope="module")
def bucket_rows():
    """Build four buckets: a single owner, a dominant owner, two equal owners and many owners."""
    owners = {
        "alone": "m" * 9,
        "majority": "a" + "m" * 30 + "zz",
        "halves": "ab" * 8,
        "crowd": "abcdefg" * 5,
    }
    rows = [
        (bucket, owner) for bucket, owner_ids in owners.items() for owner in owner_ids
    ]
    return [(*row, row_id) for row_id, row in enumerate(rows)]


@pytest.mark.parametrize("wanted_every", [1, 2, 13])
def test_tiled_buckets_emit_each_pair_once(spark, bucket_rows, wanted_every):
    pairs_df = find_matching_pairs(
        frame(spark, bucket_rows, "bucket string, who string, n int"),
        "who",
        (col("a.n") + col("b.n")) % 3 != 0,
        involving=col("n") % wanted_every == 0,
        rows_per_tile=4,
    )
    assert collect_sorted(pairs_df.select("a.n", "b.n")) == [
        (a, b)
        for (bucket_a, owner_a, a), (bucket_b, owner_b, b) in itertools.product(
            bucket_rows, repeat=2
        )
        if bucket_a == bucket_b and owner_a < owner_b and (a + b) % 3
        if a % wanted_every == 0 or b % wanted_every == 0
    ]


def test_merge_copies_deduplicates_rows_and_keeps_counts(spark, bucket_rows):
    df = frame(spark, bucket_rows, "bucket string, who string, n int").drop("n")
    pairs_df = find_matching_pairs(
        df, "who", lit(True), merge_copies=True, rows_per_tile=4
    )
    row_counts = Counter(row[:2] for row in bucket_rows)
    assert collect_sorted(
        pairs_df.select("bucket", "a.who", "b.who", "a.copies", "b.copies")
    ) == [
        (*a, b[1], row_counts[a], row_counts[b])
        for a, b in itertools.combinations(sorted(row_counts), 2)
        if a[0] == b[0]
    ]


def test_skewed_bucket_skips_same_owner_comparisons(spark):
    """A naive self-join of these rows would require about 10^11 comparisons."""
    df = spark.range(300_001).select(
        lit(1).alias("bucket"), least("id", lit(1)).alias("who"), "id"
    )
    assert find_matching_pairs(df, "who", lit(True)).count() == 300_000


@pytest.mark.parametrize(("metres", "seconds"), [(50, 30), (0, 0), (120, None)])
def test_finds_nearby_pairs_across_coordinate_boundaries(spark, metres, seconds):
    rng = random.Random(2)
    fixes = [
        (
            rng.randrange(-200, 200),
            *offset_position(*position, rng.uniform(-200, 200), rng.uniform(-200, 200)),
        )
        for position in BOUNDARY_POSITIONS
        for _ in range(120)
    ]
    rows = [(i, rng.randrange(6), *fix) for i, fix in enumerate(fixes + fixes[::9])]
    expected = [
        (a[0], b[0])
        for a, b in itertools.product(rows, repeat=2)
        if a[1] < b[1] and (seconds is None or abs(a[2] - b[2]) <= seconds)
        if distance_m(*a[3:], *b[3:]) <= metres
    ]
    schema = "id int, who int, second bigint, lat double, lon double"
    pairs_df = find_nearby_pairs(frame(spark, rows, schema), "who", metres, seconds)
    assert collect_sorted(pairs_df.select("a.id", "b.id")) == expected
    assert len(expected) > 40
