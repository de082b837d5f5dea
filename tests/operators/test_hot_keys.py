"""Test skew handling in joins to per-group aggregates when one key has a third of the rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tests.measuring import shuffled_rows
from wayfold.operators import hot_keys
from wayfold.operators.hot_keys import (
    aggregate_after_join,
    join_sparse_summary,
    join_summary,
    prefilter_by_keys,
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in a session with AQE size thresholds lowered to kilobytes."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(name, value)
    ids_df = session.range(30_000, numPartitions=6)
    return ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )


def test_hot_key_triggers_skew_join(rows, capsys):
    min_df = rows.groupBy("key").agg(F.min("value").alias("least"))
    n_at_min = count_if(col("value") == col("least")).alias("n_least")
    counts_df = aggregate_after_join(
        join_summary(rows, min_df, "key"), ["key"], n_at_min
    )
    assert dict(counts_df.collect()) == dict.fromkeys(range(1000), 1)
    counts_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(("max_keys", "is_sifted"), [(10, True), (9, False)])
def test_unmatched_rows_are_filtered_before_shuffle(
    rows, monkeypatch, max_keys, is_sifted
):
    monkeypatch.setattr(hot_keys, "SHORT_SUMMARY_ROWS", 0)
    monkeypatch.setattr(hot_keys, "MAX_BROADCAST_KEYS", max_keys)
    rare_keys_df = rows.filter("key BETWEEN 1 AND 10")
    with shuffled_rows(rows.sparkSession) as count_shuffled:
        joined = join_sparse_summary(
            rows, rare_keys_df.groupBy("key").count(), "key"
        ).collect()
        assert (count_shuffled() < 1000) == is_sifted
    assert sorted(joined) == sorted((*row, 20) for row in rare_keys_df.collect())


@pytest.mark.parametrize("n_keys", [100, 50_000])
def test_prefilter_keeps_all_matches_for_small_and_large_key_sets(spark, n_keys):
    filtered_df = prefilter_by_keys(
        spark.range(-10_000, n_keys), spark.range(n_keys), "id"
    )
    assert filtered_df.filter("id >= 0").count() == n_keys
    assert filtered_df.filter("id < 0").count() < 200
