"""Helpers for joins on skewed keys.

Adaptive query execution (AQE) splits a skewed join across tasks, but only in the simplest case:
both sides come directly from a shuffle, and the next operator does not depend on the join's
partitioning. These helpers restructure common query plans to meet those conditions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from wayfold.operators.bloom import apply_bloom_filter
from wayfold.sources.scratch import materialize, materialize_with_sum

# At this key count, the largest Bloom filter still rejects two thirds of non-matching rows.
MAX_BROADCAST_KEYS = 32_000_000
# Spark auto-broadcasts a narrow summary up to this size, so a Bloom filter would only add a job.
SHORT_SUMMARY_ROWS = 200_000

# Up to this count, broadcasting the keys is faster than building a Bloom filter.
_SMALL_KEY_COUNT = 10_000


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over the same keys.

    The aggregate is materialized first so that Spark knows its size. A small one is broadcast,
    which avoids shuffling ``rows``. A large one is reshuffled, which lets AQE split hot keys.
    """
    return rows.join(materialize(summary), keys, how)


def join_sparse_summary(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Like :func:`join_summary` for mostly unmatched rows, prefiltering them before the shuffle."""
    summary, n_keys = materialize_with_sum(summary, lit(1))
    if SHORT_SUMMARY_ROWS < n_keys <= MAX_BROADCAST_KEYS:
        rows = apply_bloom_filter(rows, summary.select(key), n_keys)
    return rows.join(summary, key)


def aggregate_after_join(
    joined: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by keys that include the join keys, without disabling skew join optimization."""
    grouped = joined.groupBy(struct(*keys).alias("group")).agg(*aggregates)
    return grouped.select("group.*", *grouped.columns[1:])


def prefilter_by_keys(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Drop most rows whose keys are not in ``lookup``, ahead of a join on those keys.

    The filter does not shuffle ``rows``, so wide unmatched rows stay out of the join's shuffle.
    Returns ``rows`` unchanged if there are too many keys for a broadcast Bloom filter.
    """
    n_keys = lookup.count()
    if n_keys > MAX_BROADCAST_KEYS:
        return rows
    if n_keys > _SMALL_KEY_COUNT:
        return apply_bloom_filter(rows, lookup.select(*keys), n_keys)
    hashes = broadcast(lookup.select(xxhash64(*keys).alias("wanted_hash")))
    return rows.join(hashes, xxhash64(*keys) == col("wanted_hash"), "left_semi")
