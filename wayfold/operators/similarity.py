"""Set similarity join using MinHash LSH candidates and exact Jaccard verification."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
)

from wayfold.operators.hot_keys import join_summary
from wayfold.operators.pairing import find_matching_pairs
from wayfold.sources.scratch import materialize

# A pair with Jaccard similarity s becomes a candidate with probability 1 - (1 - s^3)^24:
# 99.7% at 0.6, but only 2.4% at 0.1.
BANDS = 24
HASHES_PER_BAND = 3

_PARITY_WORDS = range(4)


def find_similar_sets(
    members: DataFrame, min_jaccard: Fraction, min_size: int = 1, n_bands: int = BANDS
) -> DataFrame:
    """Find pairs of sets ``id_a`` < ``id_b`` whose exact ``jaccard`` is at least ``min_jaccard``.

    ``members`` has a set ``id``, an ``item`` and a ``shard``: a key derived from the item, with
    a bounded number of items per value. Sets are processed by shard, so no set has to fit in
    one row. Identical sets are deduplicated for the search and always match each other.
    """
    shards = materialize(
        members.groupBy("id", "shard").agg(collect_set("item").alias("items"))
    )
    signatures = materialize(
        _compute_signatures(shards, n_bands).filter(col("size") >= min_size)
    )
    groups = signatures.groupBy("fingerprint").agg(
        F.min("id").alias("kind"), count("*").alias("n_sets")
    )
    sets_with_group = join_summary(signatures, groups, "fingerprint")
    distinct_sets = sets_with_group.filter(col("id") == col("kind"))

    similar_pairs = _verify_candidates(
        _candidates(distinct_sets, min_jaccard), shards, min_jaccard
    )
    identical_pairs = distinct_sets.filter(col("n_sets") > 1).select(
        "kind", "kind", lit(1.0)
    )
    return _expand_to_set_pairs(
        similar_pairs.union(identical_pairs), sets_with_group.select("id", "kind")
    )


def _compute_signatures(shards: DataFrame, n_bands: int) -> DataFrame:
    """Compute each set's ``size``, 128-bit ``fingerprint``, MinHash ``bands`` and ``parity``.

    Each item flips one bit of the parity bitmap, so the Hamming distance between two bitmaps
    is a lower bound on the size of the sets' symmetric difference.
    """

    def build_band_sql(band_index: int) -> str:
        seeds = range(band_index * HASHES_PER_BAND, (band_index + 1) * HASHES_PER_BAND)
        return (
            f"xxhash64({', '.join(f'min(xxhash64({seed}, item))' for seed in seeds)})"
        )

    parity_exprs = (
        f"bit_xor(IF(bit DIV 64 = {word}, shiftleft(1L, bit % 64), 0))"
        for word in _PARITY_WORDS
    )
    return (
        shards.select("id", explode("items").alias("item"))
        .withColumn("bit", pmod(F.hash("item"), lit(64 * len(_PARITY_WORDS))))
        .groupBy("id")
        .agg(
            count("*").alias("size"),
            expr(
                "(bit_xor(xxhash64(-1, item)), bit_xor(xxhash64(-2, item))) AS fingerprint"
            ),
            expr(f"array({', '.join(map(build_band_sql, range(n_bands)))}) AS bands"),
            expr(f"array({', '.join(parity_exprs)}) AS parity"),
        )
    )


def _ratio_at_least(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _candidates(signatures: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return pairs that share a band and could meet ``min_jaccard``, with summed ``sizes``."""
    banded = signatures.select(
        "kind", "size", "parity", explode("bands").alias("bucket")
    )
    hamming_sql = " + ".join(
        f"bit_count(a.parity[{w}] ^ b.parity[{w}])" for w in _PARITY_WORDS
    )
    min_symmetric_diff = expr(f"greatest({hamming_sql}, abs(a.size - b.size))")
    total_size = col("a.size") + col("b.size")
    is_candidate = _ratio_at_least(
        total_size - min_symmetric_diff, total_size + min_symmetric_diff, min_jaccard
    )
    return (
        find_matching_pairs(banded, "kind", is_candidate)
        .select(
            col("a.kind").alias("kind_a"),
            col("b.kind").alias("kind_b"),
            total_size.alias("sizes"),
        )
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, shards: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    intersection_size = col("shared")
    union_size = col("sizes") - intersection_size
    return (
        candidates.join(shards.toDF("kind_a", "shard", "items_a"), "kind_a")
        .join(shards.toDF("kind_b", "shard", "items_b"), ["kind_b", "shard"])
        .groupBy("kind_a", "kind_b", "sizes")
        .agg(F.sum(size(array_intersect("items_a", "items_b"))).alias("shared"))
        .filter(_ratio_at_least(intersection_size, union_size, min_jaccard))
        .select("kind_a", "kind_b", (intersection_size / union_size).alias("jaccard"))
    )


def _expand_to_set_pairs(group_pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of identical-set groups (``kind``), including self-pairs, into set ID pairs."""
    side = when(col("kind_a") == col("kind_b"), col("id")).otherwise(col("kind"))
    pair_members = (
        group_pairs.withColumn(
            "kind", explode(array_distinct(array("kind_a", "kind_b")))
        )
        .join(sets, "kind")
        .select(
            struct("kind_a", "kind_b").alias("bucket"),
            side.alias("side"),
            "id",
            "jaccard",
        )
    )
    return find_matching_pairs(materialize(pair_members), "side", lit(True)).select(
        least("a.id", "b.id").alias("id_a"),
        greatest("a.id", "b.id").alias("id_b"),
        "a.jaccard",
    )
