"""Test MinHash near-duplicate detection against brute-force pairwise Jaccard similarity."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    sorted_tuples,
    lower_ascii,
    edge_case_rows,
    prose,
    read_rows,
    make_texts_df,
    split_words,
)
from tests.rows import frame, collect_sorted
from wayfold.llm import minhash
from wayfold.llm.minhash import drop_minhash_duplicates, minhash_duplicates
from wayfold.llm.queries import minhash_dedup
from wayfold.llm.shingles import MinHashConfig, ShingleSets
from wayfold.llm.stars import star_components

BIGRAM_CONFIG = MinHashConfig(shingle_words=2)


def reference_shingles(text, length):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - length + 1, bool(words)))
    return {tuple(words[start : start + length]) for start in starts}


def component_labels(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def reference_near_duplicates(rows, length=2):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [reference_shingles(text, length) for _, text in rows]
    edges = [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if left and 100 * (n := len(left & right)) >= 80 * (len(left) + len(right) - n)
    ]
    return sorted_tuples(
        (
            rows[idx][0],
            len(shingle_sets[idx]),
            rows[canonical_idx][0],
            idx == canonical_idx,
        )
        for idx, canonical_idx in enumerate(component_labels(len(rows), edges))
    )


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def edited(rng, text, n_changes):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(21)
    base_text = prose(rng, 100)
    long_text = prose(rng, 40_000)
    texts = [
        "One",
        "one\n",
        "one one",
        "one one one",
        "É x",
        "é x",
        "a b a b",
        "b a b a",
    ]
    # Bigram Jaccard similarity of exactly 0.8, just below 0.8, and a chain with disjoint endpoints.
    texts += [
        numbered_words(0, 11),
        numbered_words(0, 9),
        numbered_words(100, 201),
        numbered_words(100, 180),
    ]
    texts += [numbered_words(start, start + 60) for start in range(1000, 1150, 5)]
    # Variants too dissimilar to match each other, each with its own near-duplicate.
    variants = [edited(rng, base_text, 4) for _ in range(40)]
    texts += [*variants, *(edited(rng, variant, 3) for variant in variants)]
    texts += [
        long_text,
        edited(rng, long_text, 50),
        long_text[: len(long_text) // 2],
        *[prose(rng, 30)] * 30,
    ]
    return [*zip(rng.sample(range(5000), len(texts)), texts), *edge_case_rows()]


@pytest.mark.parametrize(
    "resemblance, tile_bytes",
    [(BIGRAM_CONFIG, 1 << 20), (BIGRAM_CONFIG, 40_000), (MinHashConfig(), 1 << 20)],
)
def test_synthetic_edge_case_and_long_texts_match_reference(
    spark, rows, monkeypatch, resemblance, tile_bytes
):
    monkeypatch.setattr(
        "wayfold.operators.hot_keys.MAX_BROADCAST_KEYS", tile_bytes - 40_000
    )
    actual = minhash_duplicates(make_texts_df(spark, rows), resemblance, tile_bytes)
    assert collect_sorted(actual.drop("row_key")) == reference_near_duplicates(
        rows, resemblance.shingle_words
    )


def test_minhash_dedup_query_matches_reference(spark, small_data):
    expected = reference_near_duplicates(
        read_rows(small_data, "documents", "doc_id", "text")
    )
    assert collect_sorted(minhash_dedup(spark, small_data)) == expected
    assert 50 < sum(not is_canonical for *_, is_canonical in expected) < 300


def test_large_near_duplicate_cluster_avoids_quadratic_edge_count(spark, monkeypatch):
    rng, edge_counts = random.Random(22), []
    base_text = prose(rng, 200)
    docs = make_texts_df(
        spark, [(doc_id, edited(rng, base_text, 2)) for doc_id in range(2000)]
    )

    def star_components_spy(edges):
        edge_counts.append(edges.count())
        return star_components(edges)

    monkeypatch.setattr(minhash, "star_components", star_components_spy)
    deduped_df = drop_minhash_duplicates(docs, BIGRAM_CONFIG)
    assert deduped_df.columns == docs.columns
    assert [row.doc_id for row in deduped_df.collect()] == [0]
    assert sum(edge_counts) < 10 * 2000


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "alone")]])
def test_tables_without_candidate_pairs(spark, rows):
    actual = minhash_duplicates(make_texts_df(spark, rows), BIGRAM_CONFIG)
    assert collect_sorted(actual.drop("row_key")) == reference_near_duplicates(rows)


def test_signature_and_band_collision_rates_match_independent_hashes():
    texts = [
        numbered_words(1000 * pair, 1000 * pair + n)
        for pair in range(500)
        for n in (41, 51)
    ]
    signatures = ShingleSets(pa.array(texts), 2).signatures(BIGRAM_CONFIG.n_minima)
    matches = signatures[::2] == signatures[1::2]
    band_matches = matches.reshape(
        500, BIGRAM_CONFIG.n_bands, BIGRAM_CONFIG.band_size
    ).all(axis=2)
    assert matches.mean() == pytest.approx(0.8, abs=0.005)
    assert matches.sum(axis=1).std() == pytest.approx(
        np.sqrt(BIGRAM_CONFIG.n_minima * 0.16), rel=0.1
    )
    assert band_matches.mean() == pytest.approx(0.8**6, abs=0.01)
    assert (
        band_matches.any(axis=1).all()
        and matches.sum(axis=1).min() > BIGRAM_CONFIG.least_agreement
    )
    assert BIGRAM_CONFIG.miss_chance < 5e-7


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="positive"):
        MinHashConfig(shingle_words=0)


def test_star_components_handles_chains_hubs_and_cycles(spark):
    rng = random.Random(23)
    nodes = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(nodes[:60]),
        *((nodes[60], node) for node in nodes[60:150]),
    ]
    edges += [tuple(rng.choices(nodes[150:], k=2)) for _ in range(90)] * 2
    expected = [
        pair for pair in enumerate(component_labels(300, edges)) if pair[0] != pair[1]
    ]
    assert (
        collect_sorted(star_components(frame(spark, edges, "src bigint, dst bigint")))
        == expected
    )
