"""Test SimHash fingerprints and their connected components against an all-pairs reference."""

import itertools
import random

import pytest
import xxhash

from tests import brute_force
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
from wayfold.llm.pivot_tables import hamming_links
from wayfold.llm.queries import simhash_dedup
from wayfold.llm.simhash import drop_near_duplicates, near_duplicates


def fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_int64(value):
    return value - 2**64 * (value >= 2**63)


def close_pairs(fingerprints, max_distance):
    pairs = itertools.combinations_with_replacement(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_near_duplicates(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [fingerprint(text) for _, text in rows]
    components = brute_force.components(close_pairs(fingerprints, 2))
    first_indices = {}
    for index, ((doc_id, _), value) in enumerate(zip(rows, fingerprints)):
        first_index = first_indices.setdefault(components[value], index)
        yield doc_id, value, rows[first_index][0], first_index == index


def test_simhash_dedup_matches_reference(spark, tiny_data):
    expected = reference_near_duplicates(
        read_rows(tiny_data, "documents", "doc_id", "text")
    )
    assert collect_sorted(simhash_dedup(spark, tiny_data)) == sorted_tuples(
        (doc_id, f"{value:016x}", *rest) for doc_id, value, *rest in expected
    )


def test_handles_near_duplicates_edge_cases_and_long_text(spark):
    rng = random.Random(8)
    original = prose(rng, 400)
    texts = [f"{original} {prose(rng, n)}" for n in range(25)]
    texts += ["A b", "a  B\n", "É b", "é b", "a b c d", prose(rng, 70_000)]
    rows = [*enumerate(texts), *edge_case_rows()]
    expected = [
        (doc_id, to_int64(value), *rest)
        for doc_id, value, *rest in reference_near_duplicates(rows)
    ]
    assert collect_sorted(
        near_duplicates(make_texts_df(spark, rows)).drop("row_key")
    ) == sorted_tuples(expected)
    assert len({row[1] for row in expected if row[2] == 0}) > 3


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"), [(0, 512), (2, 512), (2, 20), (3, 100)]
)
def test_hamming_link_components_match_all_pairs_reference(
    spark, max_distance, cell_rows
):
    rng = random.Random(9)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    cluster = [flip_random_bits(centre, rng.randrange(6)) for _ in range(500)]
    chain = itertools.accumulate(
        [2, 2, 3, 1, 4] * 20, flip_random_bits, initial=2**64 - 1
    )
    fingerprints = {to_int64(value) for value in [0, 1, 2**63, *cluster, *chain]}
    fingerprints_df = frame(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    links = collect_sorted(hamming_links(fingerprints_df, max_distance, cell_rows))
    actual = brute_force.components([*links, *zip(fingerprints, fingerprints)])
    assert actual == brute_force.components(close_pairs(fingerprints, max_distance))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_texts_df(
        spark, [(2, "a b c"), (1, "A B  C"), (1, "A B  C"), (3, None), (4, "")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == [
        (1, "A B  C"),
        (3, None),
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(make_texts_df(spark, [])).collect() == []
