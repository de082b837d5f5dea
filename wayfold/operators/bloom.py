"""Bounded-size Bloom filters: a small one for file skipping and a large one for row filtering."""

import functools
import json
import math
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    from_json,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Caps the filter at 512 KB. The false positive rate climbs beyond about a million keys.
_MAX_WORDS = 2**16
_BITS_PER_KEY = 4

# Caps the bit array at 16 MB, or about 40 MB when broadcast.
MAX_BLOCKS = 2**18
_WORDS_PER_BLOCK = 8
# Gives a false positive rate of about 1%.
_KEYS_PER_BLOCK = 48


def bloom_predicate(keys: DataFrame) -> Column:
    """Build a predicate that matches every row of ``keys``, with a few false positives.

    The filter is embedded as a literal, so unlike a join it can be applied during scan planning.
    """
    key_hash = xxhash64(*keys.columns)
    bits = (_bit_mask(key_hash, i) for i in range(_BITS_PER_KEY))
    mask = functools.reduce(lambda a, b: a.bitwiseOR(b), bits)
    index_shift = 6 * _BITS_PER_KEY
    word_rows = (
        keys.groupBy(_extract_bits(key_hash, index_shift, _MAX_WORDS))
        .agg(bit_or(mask))
        .collect()
    )
    words = [0] * min(2 ** len(word_rows).bit_length(), _MAX_WORDS)
    for index, word in word_rows:
        words[index % len(words)] |= word
    bitset = from_json(lit(json.dumps(words)), "array<bigint>")
    return (
        get(bitset, _extract_bits(key_hash, index_shift, len(words))).bitwiseAND(mask)
        == mask
    )


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, n_keys: int, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Filter ``df`` to rows matching ``keys``, plus a few false positives, without shuffling it.

    Uses a split block Bloom filter, where each key sets one bit in every word of one block. The
    blocks are built on the executors and broadcast as a table of at most ``max_blocks`` rows.
    ``n_keys`` is only used to size the filter and may be an estimate.
    """
    key_hash = xxhash64(*keys.columns)
    n_blocks = min(math.ceil(max(n_keys, 1) / _KEYS_PER_BLOCK), max_blocks)
    block = pmod(xxhash64(key_hash), lit(n_blocks))
    bits = {f"filter_word_{i}": _bit_mask(key_hash, i) for i in range(_WORDS_PER_BLOCK)}
    words = (bit_or(bit).alias(word) for word, bit in bits.items())
    blocks = keys.groupBy(block.alias("filter_block")).agg(*words)
    bit_checks = (col(word).bitwiseAND(bit) != 0 for word, bit in bits.items())
    might_contain = functools.reduce(
        operator.and_, bit_checks, block == col("filter_block")
    )
    return df.join(broadcast(blocks), might_contain, "left_semi")


def _bit_mask(key_hash: Column, index: int) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), _extract_bits(key_hash, 6 * index, 64)
    )


def _extract_bits(value: Column, first_bit: int, modulus: int) -> Column:
    return shiftright(value, first_bit).bitwiseAND(modulus - 1).cast("int")
