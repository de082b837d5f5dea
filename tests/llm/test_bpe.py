"""Test byte-pair encoding against the tokenizers library."""

import hashlib
import itertools
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    sorted_tuples,
    edge_case_rows,
    prose,
    read_rows,
    make_texts_df,
)
from tests.rows import frame, collect_sorted
from wayfold.llm.bpe import DEFAULT_VOCABULARY, BpeTokenizer
from wayfold.llm.merges import SHORT_WORD_LENGTH, MergeRules
from wayfold.llm.queries import bpe_round_trip, tokenize_documents

TRICKY_TEXTS = [
    "It's THEY'RE we'Ll 'd''s o'clock 3.14 1,000",
    "e\u0301 A\u030a \u0308 \u212b ǅ ẞ ΣΑΣ ﬁ ½ ٣ 한국어 \u1112\u1161\u11ab 日本語",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <|endoftext|><|endoftext|>\u0338 <|endoftext",
    "\u00a0",
    "👩‍👩‍👧 \ufeff\u200b\u180e\u2028 </w>",
    *("a" * n for n in (2, 3, SHORT_WORD_LENGTH, SHORT_WORD_LENGTH + 1, 5000)),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@pytest.fixture(scope="module")
def tokenizer():
    return BpeTokenizer()


def reference_digests(library, doc_id, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
    return (
        doc_id,
        len(ids),
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def test_bpe_round_trip_query_matches_library(spark, library, tiny_data):
    rows = read_rows(tiny_data, "documents", "doc_id", "text")
    assert collect_sorted(bpe_round_trip(spark, tiny_data)) == sorted_tuples(
        reference_digests(library, *r) for r in rows
    )


def test_edge_case_and_long_texts_match_library(spark, library, tokenizer):
    rng = random.Random(6)
    random_texts = [
        "".join(chr(rng.randrange(0x500)) for _ in range(200)) for _ in range(50)
    ]
    long_texts = [prose(rng, 100_000), "".join(rng.choices("etaoinshr", k=30_000))]
    rows = [*edge_case_rows(), *enumerate([*TRICKY_TEXTS, *random_texts, *long_texts])]
    actual = tokenize_documents(make_texts_df(spark, rows), tokenizer).drop("ids")
    assert collect_sorted(actual) == sorted_tuples(
        reference_digests(library, *row) for row in rows
    )


def test_code_points_match_library_regardless_of_python_unicode_version(
    spark, library, tokenizer
):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 41),
    ]
    # U+0323 (dot below) triggers combining mark reordering; the letters expose word boundaries.
    words = (f"a{chr(code)}\u0323 B{chr(code)}" for code in code_points)
    rows = list(enumerate(map(" ".join, itertools.batched(words, 500))))
    actual = tokenize_documents(make_texts_df(spark, rows), tokenizer).drop("ids")
    assert collect_sorted(actual) == [reference_digests(library, *row) for row in rows]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_tables_without_tokens(spark, library, tokenizer, rows):
    actual = tokenize_documents(make_texts_df(spark, rows), tokenizer).drop("ids")
    assert collect_sorted(actual) == [reference_digests(library, *row) for row in rows]


def test_round_trip_matches_separate_encode_and_decode(spark, tokenizer):
    docs = make_texts_df(spark, edge_case_rows())
    ids = tokenizer.encode("text")
    for row in docs.select(
        tokenizer.round_trip("text"), ids, tokenizer.decode(ids)
    ).collect():
        assert row[0] == row[1:]


def test_decode_skips_invalid_token_ids(spark, tokenizer):
    ids_df = frame(
        spark, [(None,), ([],), ([0, None, -1, 49407, 49408],)], "ids array<int>"
    )
    assert collect_sorted(ids_df.select(tokenizer.decode("ids"))) == [
        ("",),
        ("",),
        ("! <|endoftext|>",),
    ]


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        BpeTokenizer(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.integers(0, 1), min_size=1, max_size=12)),
    st.sampled_from([1, 20]),
)
def test_merges_apply_by_rank_then_left_to_right(patterns, n_repeats):
    rules = [
        (0, 0, 2),
        (1, 0, 3),
        (2, 2, 4),
        (3, 1, 5),
        (0, 1, 6),
        (2, 3, 7),
        (4, 1, 8),
    ]

    def apply_merges(word):
        for left, right, merged_id in rules:
            for pos in range(len(word) - 1):
                if word[pos : pos + 2] == [left, right]:
                    return apply_merges([*word[:pos], merged_id, *word[pos + 2 :]])
        return word

    words = [pattern * n_repeats for pattern in patterns]
    actual = MergeRules(np.array(rules)).apply(pa.array(words, pa.list_(pa.int32())))
    assert actual.to_pylist() == list(map(apply_merges, words))
