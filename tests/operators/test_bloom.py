"""Test the Bloom filters used for file skipping and for filtering rows before a shuffle."""

import pytest

from tests.measuring import sum_plan_metric
from tests.rows import frame, collect_sorted
from wayfold.operators.bloom import MAX_BLOCKS, bloom_predicate, apply_bloom_filter
from wayfold.operators.hot_keys import MAX_BROADCAST_KEYS


@pytest.mark.parametrize("n_keys", [0, 1, 1000, 100_000])
def test_predicate_has_no_false_negatives_and_few_false_positives(spark, n_keys):
    predicate = bloom_predicate(spark.range(n_keys))
    assert spark.range(n_keys).filter(predicate).count() == n_keys
    assert spark.range(-10_000, 0).filter(predicate).count() <= min(n_keys, 20)


@pytest.mark.parametrize("n_keys", [0, 1, 1000, 1_000_000])
def test_filter_has_no_false_negatives_and_few_false_positives(spark, n_keys):
    filtered_df = apply_bloom_filter(
        spark.range(-100_000, n_keys), spark.range(n_keys), n_keys
    )
    assert filtered_df.filter("id >= 0").count() == n_keys
    assert filtered_df.filter("id < 0").count() <= min(2 * n_keys, 1500)


def test_filter_at_max_load_respects_size_limit_and_rejects_most_non_members(spark):
    n_blocks = 256
    n_keys = MAX_BROADCAST_KEYS * n_blocks // MAX_BLOCKS
    filtered_df = apply_bloom_filter(
        spark.range(-30_000, n_keys), spark.range(n_keys), n_keys, n_blocks
    )
    ids = [row.id for row in filtered_df.collect()]
    assert sum(row_id >= 0 for row_id in ids) == n_keys
    assert len(ids) - n_keys < 10_000
    assert (
        sum_plan_metric(filtered_df, "BroadcastExchange", "numOutputRows") == n_blocks
    )


def test_filter_preserves_nulls_duplicates_and_non_key_columns(spark):
    rows = [(None, None, 1), ("a", None, 2), ("a", 1, 3), ("a", 1, 3)]
    df = frame(spark, [*rows, ("b", 1, 4)], "name string, n int, other int")
    filtered_df = apply_bloom_filter(
        df, df.filter("other < 4").select("name", "n"), n_keys=0
    )
    assert collect_sorted(filtered_df.select("other")) == [(1,), (2,), (3,), (3,)]
    assert filtered_df.columns == df.columns
