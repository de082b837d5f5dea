"""Test interval operators and exact medians against brute-force references."""

import random
import statistics

from tests.rows import frame, collect_sorted
from wayfold.operators.intervals import (
    join_covering_intervals,
    count_overlaps,
    sessionize,
)
from wayfold.operators.medians import exact_median


def random_intervals(seed, lengths):
    rng = random.Random(seed)
    starts = [
        rng.randrange(-20, 20) * 128 + rng.choice([-1, 0, 0, 1]) for _ in range(150)
    ]
    return [
        (rng.choice("aab"), i, start, start + rng.choice(lengths))
        for i, start in enumerate(starts)
    ]


def test_count_overlaps_excludes_adjacent_intervals(spark):
    probes = random_intervals(5, [1, 128, 700])
    intervals = random_intervals(6, [1, 127, 128])
    schema = "who string, id int, start bigint, stop bigint"
    counts_df = count_overlaps(
        frame(spark, probes, schema), frame(spark, intervals, schema), "who"
    )
    expected = [
        (
            key,
            i,
            sum(
                key == span[0] and start < span[3] and span[2] < stop
                for span in intervals
            ),
        )
        for key, i, start, stop in probes
    ]
    assert collect_sorted(counts_df) == sorted(expected)


def test_join_covering_intervals_handles_any_interval_length(spark):
    intervals = random_intervals(7, [-5, 0, 1, 127, 511, 512, 1500, 40_000])
    intervals += [("b", -1, -(10**10), 10**11), ("b", 900, 3000, 10**6)]
    rows = [
        (key, second)
        for key in ("a", "b", "c", None)
        for second in [*range(-2700, 4200), 10**6, 10**9]
    ]
    covered_df = join_covering_intervals(
        frame(spark, rows, "who string, second bigint"),
        frame(spark, intervals, "who string, priority int, first bigint, last bigint"),
        "who",
    )
    priorities_by_row = {
        row: [
            p
            for key, p, first, last in intervals
            if key == row[0] and first <= row[1] <= last
        ]
        for row in rows
    }
    assert collect_sorted(covered_df) == sorted(
        (*row, len(matches), max(matches))
        for row, matches in priorities_by_row.items()
        if matches
    )


def test_sessionize_splits_at_exact_gap_and_handles_nested_intervals(spark):
    spans = [
        ("a", 0, 100),
        ("a", 5, 6),
        ("a", 109, 110),
        ("a", 120, 120),
        ("b", 121, 122),
    ]
    sessions_df = sessionize(
        frame(spark, spans, "who string, first int, last int"), ["who"], gap_s=10
    )
    assert [row[-1] for row in collect_sorted(sessions_df)] == [0, 0, 0, 120, 121]


def test_exact_median(spark):
    groups = {
        "one": [7],
        "odd": [-5, 1, 900],
        "even": [1, 2, 5, 9],
        "tied": [1, 3, 3, 3],
        "halves": [1, 1, 4, 4],
    }
    df = frame(
        spark,
        [(key, v) for key, values in groups.items() for v in values],
        "key string, v int",
    )
    assert dict(exact_median(df, ["key"], "v").collect()) == {
        k: statistics.median(v) for k, v in groups.items()
    }
