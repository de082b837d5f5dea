"""Test token alignment against both tokenizer libraries, using byte offsets over whole texts."""

import bisect
import functools
import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    sorted_tuples,
    edge_case_rows,
    prose,
    read_rows,
    make_texts_df,
)
from tests.rows import collect_sorted
from wayfold.llm.alignment import Aligner, pair_counts, with_link_support
from wayfold.llm.queries import token_alignment
from wayfold.llm.sparse import Csr
from wayfold.llm.vocabularies import ByteLevelVocabulary, split_into_chunks

TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u180e\u2003\u2028\u3000\ufffd",
    *[
        "  ",
        " " * 17,
        "a",
        "the",
        "'s",
        "é",
        "e\u0301",
        "12",
        ".",
        ";",
        "地铁",
        "😀",
        "\U000e0100",
    ],
    *["<|endoftext|>", "<s>", "<unk>", "<0x41>"],
]


@functools.cache
def libraries():
    byte_level = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


@functools.cache
def aligner():
    return Aligner()


def reference_tokens(text):
    """Return a list of (id, start, end, group) tuples for each tokenizer."""
    byte_level, sentencepiece = libraries()
    a = byte_level.encode(f" {text}", add_special_tokens=False)
    b = sentencepiece.encode(text or "")
    piece_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sentencepiece.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in zip(b, map(sentencepiece.id_to_piece, b))
    ]
    if b"".join(piece_bytes) != f" {text}".encode():
        return [], []
    ends = [
        list(itertools.accumulate(map(len, tokens)))
        for tokens in (a.tokens, piece_bytes)
    ]
    boundaries = sorted(set(ends[0]) & set(ends[1]))
    return [
        [
            (i, start, end, bisect.bisect(boundaries, start))
            for i, start, end in zip(ids, [0, *e], e)
        ]
        for ids, e in zip((a.ids, b), ends)
    ]


def reference_groups(text):
    sides = [
        itertools.groupby(tokens, lambda token: token[3])
        for tokens in reference_tokens(text)
    ]
    return [([t[0] for t in a], [t[0] for t in b]) for (_, a), (_, b) in zip(*sides)]


def plain_links(groups):
    links = Counter()
    for a, b in groups:
        for (a_id, n), (b_id, m) in itertools.product(
            Counter(a).items(), Counter(b).items()
        ):
            links[a_id, b_id] += n * m
    return links


def reference_report(rows):
    doc_groups = [reference_groups(text) for _, text in rows]
    doc_links = list(map(plain_links, doc_groups))
    counts = Counter(itertools.chain(*doc_links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), groups, links in zip(rows, doc_groups, doc_links):
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(n for pair, n in links.items() if counts[pair] == max_counts[pair[0]]),
            sum(n * counts[pair] for pair, n in links.items()),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )


def run_alignment_report(spark, rows, **options):
    support_df = with_link_support(
        aligner().summaries(make_texts_df(spark, rows)), **options
    )
    count_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return collect_sorted(support_df.select("doc_id", *count_columns, "groups"))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(41)
    texts = [
        "".join(rng.choices([*TEXT_FRAGMENTS, *" " * 9], k=rng.randrange(40)))
        for _ in range(300)
    ]
    texts += [" ", "a ", " a", "a▁b c", f"{prose(rng, 50)} ▁ {prose(rng, 50)}", "▁"]
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast": 40}], ids=["broadcast", "joined"]
)
def test_edge_case_long_and_repetitive_texts_match_reference(spark, rows, options):
    long_texts = [
        prose(random.Random(42), 60_000),
        *(unit * 9001 for unit in ("a", "ab", "-", "xyz")),
    ]
    rows = [*rows, *enumerate(long_texts, 1000)]
    assert run_alignment_report(spark, rows, **options) == sorted_tuples(
        reference_report(rows)
    )


def test_token_alignment_query_matches_reference(spark, tiny_data):
    expected = reference_report(read_rows(tiny_data, "documents", "doc_id", "text"))
    assert collect_sorted(
        token_alignment(spark, tiny_data).drop("n_overlaps")
    ) == sorted_tuples(
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in expected
    )


def test_token_overlaps_match_byte_ranges(spark, rows):
    expected = []
    for doc_id, text in rows:
        sides = a, b = reference_tokens(text)
        overlaps = [
            (i, j, n_bytes)
            for (i, a_token), (j, b_token) in itertools.product(
                enumerate(a), enumerate(b)
            )
            if (n_bytes := min(a_token[2], b_token[2]) - max(a_token[1], b_token[1]))
            > 0
        ]
        columns = (
            [token[field] for token in side] for field in (0, 3) for side in sides
        )
        expected.append((doc_id, *columns, overlaps))
    docs = make_texts_df(spark, rows)
    assert collect_sorted(aligner().tokens(docs)) == sorted_tuples(expected)
    overlap_counts = aligner().summaries(docs).select("doc_id", "n_overlaps")
    assert collect_sorted(overlap_counts) == sorted_tuples(
        (row[0], len(row[-1])) for row in expected
    )


def test_token_pair_is_counted_once_per_row(spark):
    (a_id, _, _, _), (b_id, _, _, _) = (side[0] for side in reference_tokens("the"))
    docs = make_texts_df(spark, [(1, "the the the"), (1, "the the the"), (None, "the")])
    actual = pair_counts(aligner().summaries(docs)).drop("pair")
    assert collect_sorted(actual) == [(a_id, b_id, 3, True)]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "▁")]])
def test_tables_without_tokens(spark, rows):
    assert run_alignment_report(spark, rows) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]


def test_invalid_utf8_text_has_no_tokens(spark):
    # The invalid byte is synthetic test data.
    docs = spark.sql(
        "VALUES (1, string(X'6120FF')), (2, 'a') AS t(doc_id, text)"
    ).coalesce(1)
    assert collect_sorted(aligner().summaries(docs).select("doc_id", "n_links")) == [
        (1, 0),
        (2, 1),
    ]


def test_rejects_vocabulary_that_normalizes_text():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelVocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.lists(st.sampled_from([*TEXT_FRAGMENTS, *" " * 9]), min_size=1).map("".join))
def test_chunked_encoding_matches_whole_text_encoding(text):
    chunks = split_into_chunks(pa.array([text])).flatten()
    for vocabulary, tokens in zip((aligner().a, aligner().b), reference_tokens(text)):
        assert vocabulary.encode(chunks).flatten().to_pylist() == [
            token[0] for token in tokens
        ]


@pytest.mark.parametrize("shape", [(0, 0, 0), (3, 0, 2), (1, 1, 1), (90, 70, 80)])
def test_sparse_matmul_matches_dense(shape):
    def to_csr(dense):
        rows, columns = np.nonzero(dense)
        return Csr.of_entries(rows, columns, dense[rows, columns], dense.shape)

    rng, (height, inner, width) = np.random.default_rng(43), shape
    left = rng.integers(0, 3, (height, inner))
    right = rng.integers(0, 3, (width, inner))
    left[::7] = 0
    product = to_csr(left) @ to_csr(right).T
    expected = to_csr(left @ right.T)
    for name in ("bounds", "columns", "values"):
        np.testing.assert_array_equal(getattr(product, name), getattr(expected, name))
