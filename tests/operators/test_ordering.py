"""Test global ordering operators against an in-memory sort."""

import itertools
import random

import pytest
from pyspark.sql.functions import col, lit

from tests.measuring import shuffled_rows
from tests.rows import frame, collect_sorted
from wayfold.operators.ordering import RangePartitionedRows

ORDER = ["second", "id"]


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows in which one timestamp and one user each cover about half the data.

    The remaining users are rare, and one is null.
    """
    rng = random.Random(1)
    users = ["fleet"] * 40 + [None] * 5 + [f"u{i}" for i in range(35)]
    return sorted(
        (rng.choice([50, rng.randrange(100)]), i, rng.choice(users))
        for i in range(2000)
    )


@pytest.fixture(scope="module")
def ordered(spark, rows):
    df = frame(spark, rows, "second int, id int, user string").repartition(3)
    return RangePartitionedRows(df, ORDER, rows_per_block=90)


def test_blocks_preserve_sort_order_and_split_hot_key(ordered):
    block_ids = [row[-1] for row in collect_sorted(ordered.blocks)]
    assert block_ids == sorted(block_ids)
    assert set(block_ids) == set(range(ordered.n_blocks))
    assert max(map(block_ids.count, set(block_ids))) <= 90


def test_running_totals_are_returned_in_sort_order(ordered, rows):
    amounts = {"place": lit(1), "total": col("second") - 50}
    expected = enumerate(
        itertools.accumulate(second - 50 for second, _, _ in rows), start=1
    )
    assert ordered.with_running_totals(amounts).select(*amounts).collect() == list(
        expected
    )


def test_with_previous_lags_globally_and_per_user(ordered, rows):
    lag_specs = {"overall": (col("id"), []), "own": (col("id"), ["user"])}
    expected, last_id_by_user, last_id = [], {}, None
    for second, row_id, user in rows:
        expected.append((second, row_id, last_id, last_id_by_user.get(user)))
        last_id = last_id_by_user[user] = row_id
    assert (
        collect_sorted(ordered.with_previous(lag_specs).select(*ORDER, *lag_specs))
        == expected
    )


def test_filter_applies_before_materialization_and_preserves_lag_values(spark, ordered):
    lag_specs = {"overall": (col("id"), []), "own": (col("id"), ["second"])}
    condition = (col("overall") + col("own")) % 14 == 0
    expected = collect_sorted(
        ordered.with_previous(lag_specs).filter(condition).select("user", "own")
    )
    with shuffled_rows(spark) as get_row_count:
        filtered_df = ordered.with_previous(
            lag_specs, where=condition, columns=["user", "own"]
        )
        n_shuffled_filtered = get_row_count()
        ordered.with_previous(lag_specs)
        n_shuffled_unfiltered = get_row_count() - n_shuffled_filtered
    assert collect_sorted(filtered_df) == expected
    assert n_shuffled_unfiltered - n_shuffled_filtered > 1000 and len(expected) > 100


def test_unrepresentative_boundary_sample_does_not_affect_results(spark):
    names = ["", '"', "\\", "a\nb", "é", "￮", "😀"]
    rows = frame(spark, [(name,) for name in names], "name string")
    sample_df = frame(
        spark, [("\\",), ("\\",), ("zz",), ("zzz",), ("😀😀",)], "name string"
    )
    ordered = RangePartitionedRows(
        rows, ["name"], spread_like=sample_df, rows_per_block=1
    )
    numbered_df = ordered.with_running_totals({"n": lit(1)})
    assert collect_sorted(numbered_df.select("n", "name")) == list(
        enumerate(names, start=1)
    )
    lagged_df = ordered.with_previous({"before": (col("name"), [])})
    assert collect_sorted(lagged_df) == list(zip(names, [None, *names]))
