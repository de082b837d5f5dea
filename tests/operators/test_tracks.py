"""Test that operators on a multi-block track match a single sequential pass."""

import itertools
import random

import pytest
from pyspark.sql.functions import isnull

from tests.rows import Fix, Tables, collect_sorted
from wayfold.operators import tracks


@pytest.fixture(scope="module")
def fixes():
    """Generate fixes with small sequence gaps, one missing block and one without altitudes."""
    rng = random.Random(12)
    block_size = tracks.BLOCK_POINTS
    return [
        Fix(
            seq,
            altitude=-777 if seq // block_size == 4 else rng.choice([-777, None, seq]),
            seq=seq,
        )
        for seq in range(7 * block_size)
        if seq // block_size != 2 and rng.random() < 0.9
    ]


@pytest.fixture(scope="module")
def points(spark, fixes):
    tables = Tables()
    tables.track("fleet", None, fixes)
    return tables.frame(spark, "trackpoints")


def test_overlapping_blocks_exceed_block_size_by_at_most_one_point(points):
    sizes = tracks.assign_overlapping_blocks(points).groupBy("block").count().collect()
    assert max(size for _, size in sizes) <= tracks.BLOCK_POINTS + 1


def test_segments_cross_block_boundaries_but_not_sequence_gaps(points, fixes):
    expected = [(a.seq, 1) for a, b in itertools.pairwise(fixes) if b.seq == a.seq + 1]
    assert (
        collect_sorted(tracks.segments(points).select("seq", "elapsed_s")) == expected
    )


def test_with_neighbours_spans_sequence_gaps(points, fixes):
    seqs = [fix.seq for fix in fixes]
    neighbours_df = tracks.with_neighbours(points, []).select(
        "seq", "previous_seq", "next_seq"
    )
    assert collect_sorted(neighbours_df) == list(
        zip(seqs, [None, *seqs], [*seqs[1:], None])
    )


def test_running_count_accumulates_across_blocks(points, fixes):
    counts_df = tracks.with_running_count(
        tracks.assign_blocks(points), "n", isnull("altitude")
    )
    expected = itertools.accumulate(fix.altitude is None for fix in fixes)
    assert [n for _, n in collect_sorted(counts_df.select("seq", "n"))] == list(
        expected
    )


def test_altitude_gain_accumulates_across_block_without_altitudes(points, fixes):
    non_null_df = points.dropna(subset="altitude")
    altitudes = [fix.altitude for fix in fixes if fix.altitude not in (None, -777)]
    expected = [(1, altitudes[-1] - altitudes[0])]
    assert collect_sorted(tracks.altitude_gain(non_null_df)) == expected
    assert (
        collect_sorted(tracks.track_totals(tracks.assign_blocks(non_null_df), {}))
        == expected
    )
