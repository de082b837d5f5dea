"""Test source mixing against a reference allocation and for consistency across its outputs."""

import itertools
import math
import random
import statistics
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    sorted_tuples,
    edge_case_rows,
    read_rows,
    make_texts_df,
    split_words,
)
from tests.rows import collect_sorted
from wayfold.llm.mixing import (
    ShardLayout,
    cycled_weights,
    mix_sources,
    named_weights,
    permute_index,
)
from wayfold.llm.queries import source_mix, build_standard_mix

SOURCE_TEXT_SCHEMA = "doc_id bigint, text string, source string"
LAYOUT = ShardLayout(block_words=8, shard_blocks=20)


def reference_targets(sizes):
    """Compute the standard mix's targets by repeatedly capping and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = dict(zip(names, itertools.cycle([5, 2, 1]))), {}
    while weights:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        targets |= capped or shares
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_targets_are_met(usage, rows):
    sizes, sampled = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
    targets = reference_targets(sizes)
    expected = sorted_tuples(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    assert (
        sorted_tuples((row.doc_id, row.size, row.source) for row in usage) == expected
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled[row.source] - row.target) <= 0.5
        epochs = sampled[row.source] / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )


@pytest.fixture(scope="module")
def rows():
    """Build documents in which each word encodes its document ID and position."""
    rng = random.Random(10)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "\uffee", None], [12, 1, 2, 3, 2, 1, 2], k=120
    )
    return [
        (
            doc_id,
            "\n".join(f"{doc_id}.{position}" for position in range(rng.randrange(60))),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return mix_sources(
        make_texts_df(spark, rows, SOURCE_TEXT_SCHEMA),
        cycled_weights(5, 2, 1),
        1.5,
        2,
        LAYOUT,
    )


@pytest.fixture(scope="module")
def blocks(mixture):
    return mixture.blocks().collect()


def test_source_mix_meets_targets(spark, tiny_data):
    rows = read_rows(tiny_data, "documents", "doc_id", "text", "source")
    assert_targets_are_met(source_mix(spark, tiny_data).collect(), rows)


def test_meets_targets_with_edge_cases_empty_source_and_long_text(spark):
    rows = [
        (*row, source)
        for row, source in zip(edge_case_rows(), itertools.cycle(["x", "x", "x", None]))
    ]
    rows += [(1, "", "empty"), (2, "word " * 200_000, "long")]
    assert_targets_are_met(
        build_standard_mix(make_texts_df(spark, rows, SOURCE_TEXT_SCHEMA))
        .usage()
        .collect(),
        rows,
    )


def test_blocks_documents_and_usage_are_consistent(mixture, blocks, rows):
    usage = mixture.usage().collect()
    documents = mixture.documents().collect()
    assert_targets_are_met(usage, rows)
    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in documents for word in split_words(row.text)
    )
    words_per_doc = Counter(int(word.split(".")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter({row.doc_id: row.taken for row in usage})
    fully_sampled_ids = {row.doc_id for row in usage if row.taken >= 2 * row.size > 0}
    assert fully_sampled_ids and all(
        row.text == rows[row.doc_id][1]
        for row in documents
        if row.doc_id in fully_sampled_ids
    )
    assert mixture.documents().columns == mixture.docs.columns


def test_shards_are_full_and_source_counts_have_binomial_variance(blocks):
    slots = sorted(block.shard * LAYOUT.shard_blocks + block.slot for block in blocks)
    assert slots == list(range(len(blocks)))
    partial_counts = Counter(
        (b.source, b.epoch) for b in blocks if len(b.words) != LAYOUT.block_words
    )
    assert max(partial_counts.values()) == 1

    hot_counts = Counter(block.shard for block in blocks if block.source == "hot")
    hot_fraction = hot_counts.total() / len(blocks)
    variance = statistics.variance(
        hot_counts[shard] for shard in range(len(blocks) // LAYOUT.shard_blocks)
    )
    assert variance == pytest.approx(
        LAYOUT.shard_blocks * hot_fraction * (1 - hot_fraction), rel=0.6
    )


def test_mix_is_independent_of_row_order(spark, rows, blocks):
    docs = make_texts_df(spark, rows[::-1], SOURCE_TEXT_SCHEMA).repartition(3)
    rerun = mix_sources(docs, cycled_weights(5, 2, 1), 1.5, 2, LAYOUT)
    assert collect_sorted(rerun.blocks()) == sorted_tuples(blocks)


def test_mix_is_independent_of_source_partitioning(spark, rows, blocks, monkeypatch):
    monkeypatch.setattr("wayfold.llm.mixing._RUN_LENGTH", 3)
    rerun = mix_sources(
        make_texts_df(spark, rows, SOURCE_TEXT_SCHEMA),
        cycled_weights(5, 2, 1),
        1.5,
        2,
        LAYOUT,
    )
    assert collect_sorted(rerun.blocks()) == sorted_tuples(blocks)


def test_named_weights_exclude_unlisted_sources(spark):
    docs = make_texts_df(
        spark,
        [(n, "w " * 100, name) for n, name in enumerate(["a", None, "c"])],
        SOURCE_TEXT_SCHEMA,
    )
    usage = mix_sources(docs, named_weights({"a": 3, None: 1}), scale=0.5).usage()
    assert collect_sorted(usage.select("doc_id", "taken")) == [
        (0, 100),
        (1, 50),
        (2, 0),
    ]


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permute_index_is_a_keyed_bijection(spark, size):
    permuted_cols = (permute_index(col("id"), lit(size), lit(key)) for key in (1, 2))
    first, second = zip(*spark.range(size).select(*permuted_cols).collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert sum(a == b for a, b in zip(first, second)) <= 6


def test_empty_input(spark):
    mixture = build_standard_mix(make_texts_df(spark, [], SOURCE_TEXT_SCHEMA))
    assert mixture.usage().collect() == mixture.documents().collect() == []


def spark_hash(*values):
    """Reproduce Spark's xxhash64 for strings and ``(integer, byte_width)`` tuples."""
    seed = 42
    for value in values:
        if isinstance(value, tuple):
            seed = xxhash.xxh64_intdigest(
                value[0].to_bytes(value[1], "little", signed=True), seed
            )
        elif value is not None:
            seed = xxhash.xxh64_intdigest(value.encode(), seed)
    return seed - (seed >> 63 << 64)


def reference_permutation(index, size, key):
    for round_num in range(1, 25):
        partner = (spark_hash((key, 8), (round_num, 4)) - index) % size
        if spark_hash((key, 8), (round_num, 4), (max(index, partner), 8)) < 0:
            index = partner
    return index


def test_sampled_blocks_match_sequential_reference(mixture, blocks, rows):
    words_by_doc = {doc_id: split_words(text) for doc_id, text, _ in rows}
    expected = Counter()
    packed = mixture.packed.orderBy("origin", "start").collect()
    for (source, target), source_docs in itertools.groupby(
        packed, lambda r: (*r.origin, r.target)
    ):
        words = [
            word for doc in source_docs for word in words_by_doc[doc.row_key.doc_id]
        ]
        source_blocks = list(itertools.batched(words, 8))
        n_full = len(words) // 8
        remaining = math.floor(target + 0.5)
        for epoch, index in itertools.product(range(2), range(len(source_blocks))):
            key = spark_hash(source, (epoch, 8), (LAYOUT.seed, 4))
            block = source_blocks[
                reference_permutation(index, n_full, key) if index < n_full else index
            ][:remaining]
            expected[source, epoch, block] += bool(block)
            remaining -= len(block)
    assert (
        Counter((row.source, row.epoch, tuple(row.words)) for row in blocks)
        == +expected
    )
