"""Exact set membership as a column expression, using a Bloom filter cascade.

The first filter holds the members. The second holds the first filter's false positives from a
known universe of keys, the third holds the members that are false positives of the second, and so
on until a filter has no false positives (Larisch et al., 2017). Lookups are then exact for keys in
that universe.
"""

import dataclasses
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    call_function,
    col,
    explode,
    forall,
    getbit,
    lit,
    pmod,
    xxhash64,
)

from wayfold.llm.expressions import long_array
from wayfold.sources.scratch import materialize

# Each filter is sent to every task as a literal. This limit allows about 20 million keys.
MAX_FILTER_BYTES = 64 << 20
_MIN_HASHES = 4


@dataclasses.dataclass(frozen=True)
class BloomFilter:
    """A bit array stored as 64-bit words, with ``n_hashes`` bits set per key."""

    words: list[int]
    n_hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, n_others: int, seed: int
    ) -> "BloomFilter":
        """Build a filter from the ``key`` column.

        It is sized for at most about ``n_keys`` false positives among ``n_others`` non-members.
        """
        n_hashes = max(_MIN_HASHES, math.ceil(math.log2(1 + n_others / n_keys)))
        n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
        if 8 * n_words > MAX_FILTER_BYTES:
            raise ValueError(
                f"{n_keys} keys need more than {MAX_FILTER_BYTES} bytes; split the list"
            )
        bloom = cls([0] * n_words, n_hashes, seed)
        word_idx, bit_idx = bloom._position(col("key"), col("hash_no"))
        word_masks = (
            keys.select("key", explode(bloom._hash_numbers()).alias("hash_no"))
            .groupBy(word_idx)
            .agg(bit_or(call_function("shiftleft", lit(1).cast("long"), bit_idx)))
        )
        for index, mask in word_masks.collect():
            bloom.words[index] = mask
        return bloom

    def might_contain(self, key: Column) -> Column:
        """Test membership. False positives are possible, but false negatives are not."""

        def is_bit_set(hash_no: Column) -> Column:
            word_idx, bit_idx = self._position(key, hash_no)
            return getbit(long_array(self.words)[word_idx], bit_idx) == 1

        return forall(self._hash_numbers(), is_bit_set)

    def _hash_numbers(self) -> Column:
        return long_array(range(1, self.n_hashes + 1))

    def _position(self, key: Column, hash_no: Column) -> tuple[Column, Column]:
        def hash_to_bucket(salt: Column, n_buckets: int) -> Column:
            return pmod(xxhash64(lit(self.seed), salt, key), lit(n_buckets)).cast("int")

        return hash_to_bucket(hash_no, len(self.words)), hash_to_bucket(-hash_no, 64)


@dataclasses.dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternately hold members and false positives."""

    levels: list[BloomFilter]

    @classmethod
    def of(
        cls, members: DataFrame, universe: DataFrame, universe_size: int
    ) -> "BloomCascade":
        """Build a cascade that separates ``members`` from the rest of ``universe`` by ``key``.

        Duplicate keys are allowed, and ``universe_size`` may be a rough upper bound. The universe
        is scanned once, and only keys that pass the first filter are shuffled, once per task and
        key. The cascade grows with the member count, but at most logarithmically with the universe.
        """
        members = materialize(members.select("key").distinct())
        n_members = members.count()
        if not n_members:
            return cls([])
        levels = [BloomFilter.of(members, n_members, universe_size, seed=0)]
        positives = universe.select("key").filter(levels[0].might_contain(col("key")))
        false_positives = materialize(
            positives.withColumn("is_member", lit(False))
            .unionByName(members.withColumn("is_member", lit(True)))
            .groupBy("key")
            .agg(bool_or("is_member").alias("is_member"))
            .filter(~col("is_member"))
        )
        excluded, n_excluded = members, n_members
        while n_false_positives := false_positives.count():
            levels.append(
                BloomFilter.of(
                    false_positives, n_false_positives, n_excluded, seed=len(levels)
                )
            )
            positives = materialize(
                excluded.filter(levels[-1].might_contain(col("key")))
            )
            false_positives, excluded, n_excluded = (
                positives,
                false_positives,
                n_false_positives,
            )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test membership exactly for a key in the universe.

        The result is determined by the first level that does not contain the key.
        """
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member
