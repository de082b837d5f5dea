"""Test passage deduplication against a sliding-window scan, and suffix order against ``sorted``."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    sorted_tuples,
    edge_case_rows,
    prose,
    read_rows,
    make_texts_df,
)
from tests.measuring import final_plan
from tests.rows import collect_sorted
from wayfold.llm import suffix_dedup as passages
from wayfold.llm.deep_shallow import SuffixArray
from wayfold.llm.queries import suffix_dedup
from wayfold.llm.suffix_dedup import remove_repeated_passages


def reference_suffix_dedup(rows, window=100):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(15)
    passage = "".join(rng.choices("abcdefgh ", k=300))
    line = prose(rng, 15)
    long_text = prose(rng, 30_000)
    texts = [
        passage,
        f"<{passage[:99]}>",
        f"[{passage[:100]}]",
        passage[-60:],
        passage[:60],
        passage[60:],
    ]
    texts += [
        f"{passage[:100]}{passage[150:250]}",
        f"{passage[:100]}!{passage[101:]}",
        "é" + passage,
    ]
    texts += [
        "z" * 100,
        "y" * 101,
        "ab" * 55,
        "x" * 5000,
        "é è " * 300,
        line * 9,
        long_text + long_text[500:900],
    ]
    texts += [f"{prose(rng, 3)} {line} {prose(rng, 20)}" for _ in range(80)]
    texts += [
        f"{prose(rng, 2)}{passage[rng.randrange(50) :]}{prose(rng, 2)}"
        for _ in range(80)
    ]
    texts += [line * 2] * 100
    return [*zip(rng.sample(range(1000), len(texts)), texts), *edge_case_rows()]


@pytest.mark.parametrize(
    "options",
    [{}, {"block_bytes": 2000, "crowd_bits": 2}, {"window": 13}],
    ids=["as in production", "small blocks and many crowds", "short windows"],
)
def test_handles_duplicate_periodic_edge_case_and_long_texts(spark, rows, options):
    result_df = remove_repeated_passages(make_texts_df(spark, rows), **options)
    assert collect_sorted(result_df) == sorted_tuples(
        reference_suffix_dedup(rows, options.get("window", 100))
    )


def test_hot_passage_is_salted_across_tasks(spark, rows, monkeypatch):
    captured_dfs = []
    original_repartition = passages._dealt_in_turn

    def spy_repartition(df, partition_col):
        if partition_col == "bucket":
            captured_dfs.append(
                df.filter("bytes = encode(repeat('0123456789', 10), 'utf-8')")
            )
        return original_repartition(df, partition_col)

    monkeypatch.setattr(passages, "_BLOCKS_PER_SALT", 4)
    monkeypatch.setattr(passages, "_dealt_in_turn", spy_repartition)
    rows = [*rows, *((doc_id, "0123456789" * 10) for doc_id in range(2000, 2600))]
    result_df = remove_repeated_passages(make_texts_df(spark, rows), crowd_bits=5)
    assert collect_sorted(result_df) == sorted_tuples(reference_suffix_dedup(rows))
    # 32 blocks emit the passage once each, four per bucket; each bucket forwards its earliest row.
    bucket_sizes = [
        [n for _, n in df.groupBy("bucket").count().collect()] for df in captured_dfs
    ]
    assert bucket_sizes == [[4] * 8, [8]]


def test_avoids_window_operator_when_block_reports_exceed_limit(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(passages, "_MAX_WINDOW_REPORTS", 16)
    monkeypatch.setattr(passages, "_BLOCKS_PER_SALT", 4)
    result_df = remove_repeated_passages(make_texts_df(spark, rows), crowd_bits=3)
    assert collect_sorted(result_df) == sorted_tuples(reference_suffix_dedup(rows))
    assert "Window" not in final_plan(result_df)


def test_suffix_dedup_matches_reference(spark, tiny_data):
    expected = []
    texts = read_rows(tiny_data, "documents", "doc_id", "text")
    for doc_id, spans, kept_bytes in reference_suffix_dedup(texts):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + n_removed, n_removed, len(spans), digest)
        )
    assert collect_sorted(suffix_dedup(spark, tiny_data)) == expected
    assert sum(row[3] for row in expected) > 20


def test_text_shuffle_is_reused_across_all_three_steps(spark, tiny_data, capsys):
    result_df = suffix_dedup(spark, tiny_data)
    result_df.collect()
    result_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert [
        plan.count(operator)
        for operator in ("FileScan", "ReusedExchange", "- Exchange")
    ] == [1, 2, 6]


def test_empty_input(spark):
    assert remove_repeated_passages(make_texts_df(spark, [])).collect() == []


def test_rejects_window_below_minimum(spark):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_passages(make_texts_df(spark, []), window=7)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"\xff", b"ab" * 20, b"\x00" * 30]), max_size=30
    ),
    st.integers(8, 70),
)
def test_suffixes_are_sorted_by_class_length_and_bytes(parts, length):
    data = b"".join(parts)
    starts = np.arange(max(len(data) - length, 0))
    lengths = length + (starts % 5 == 0)
    classes = starts // 200
    keys = [
        (c, n, data[start : start + n]) for start, n, c in zip(starts, lengths, classes)
    ]
    suffix_array = SuffixArray(data, starts, lengths, classes)
    assert [keys[index] for index in suffix_array.order] == sorted(keys)
    assert list(suffix_array.repeats()) == [
        key in keys[:index] for index, key in enumerate(keys)
    ]
