"""Exact deduplication against plain grouping, with colliding hashes and a hot group."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64

from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    sorted_tuples,
    edge_case_rows,
    prose,
    make_texts_df,
    split_words,
)
from tests.rows import collect_sorted
from wayfold.expected import expected_sql
from wayfold.llm.corpus import read_corpus_table
from wayfold.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from wayfold.llm.hash_directory import grow_directory, plan_directory
from wayfold.llm.queries import exact_dedup


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    hot_text = prose(rng, 30)
    long_text = prose(rng, 3000)
    texts = [prose(rng, 30) for _ in range(150)]
    texts += [hot_text + " " * rng.randrange(3) for _ in range(200)]
    texts += [
        "ab c",
        "a bc",
        "a\tb\r\nc",
        "Abc",
        "a\u00a0bc",
        "é é",
        "éé ",
        long_text,
        long_text + "!",
        long_text,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


def reference_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0)
    ):
        groups["".join(split_words(text))].append(doc_id)
    return sorted_tuples(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(key.encode()).hexdigest())
        for key, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize("hash_bits", [63, 3], ids=["full hashes", "colliding hashes"])
def test_duplicate_groups_and_canonical_rows_match_reference(spark, rows, hash_bits):
    actual = find_exact_duplicates(make_texts_df(spark, rows), hash_bits=hash_bits)
    assert collect_sorted(actual.drop("row_key")) == reference_exact_duplicates(rows)


def test_exact_dedup_query_matches_sql(spark, small_data):
    assert_matches_sql(
        exact_dedup(spark, small_data), expected_sql("exact_dedup"), small_data
    )


def test_deduplication_preserves_all_columns(spark):
    long_text = "ab " * 500_000
    rows = [
        (1, "a"),
        (2, " a"),
        (3, "b"),
        (3, "b"),
        (3, "c"),
        (None, None),
        (4, long_text),
        (5, long_text),
    ]
    docs = make_texts_df(spark, rows)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(None, None), (2, " a"), (3, "b"), (3, "c"), (4, long_text)]
    assert collect_sorted(deduped_df.select("doc_id", "text", "row_key")) == [
        (*row, "extra") for row in expected
    ]


def test_row_key_join_shuffles_each_side_once(spark, tiny_data, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    drop_exact_duplicates(read_corpus_table(session, tiny_data, "documents")).explain()
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(\S*row_key", capsys.readouterr().out
            )
        )
        == 2
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(make_texts_df(spark, [])).collect() == []


def test_only_oversized_buckets_split_and_duplicates_use_overflow_pages():
    assert grow_directory([1, 2, 3, 4], [0] * 4, capacity=10) == [range(1)]
    pages = grow_directory(
        [1, 1, 1, 1, 9, 0, 8, 30], [0, 0, 0, 0, 25, 0, 0, 0], capacity=10
    )
    assert pages == [*[range(1)] * 4, *[range(1, 4)] * 2, range(4, 5), range(5, 6)]


def test_skewed_hash_is_spread_across_pages(spark):
    skewed_hash = when(col("id") % 3 == 0, 5).otherwise(
        shiftrightunsigned(xxhash64("id"), 1)
    )
    entries = spark.range(9000).withColumns({"hash": skewed_hash, "bytes": lit(100)})
    page = plan_directory(entries, 63, 20_000).page_of(col("hash"), F.hash("id"))
    assert max(Counter(entries.select(page).collect()).values()) <= 300
