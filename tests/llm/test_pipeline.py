"""Test each corpus pipeline stage on synthetic documents and edge cases."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import edge_case_rows, prose, with_colliding_columns, split_words
from tests.rows import frame
from wayfold.sources.scratch import materialize

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int"
SHOUTING, SHORT, COPY, NEAR_COPY, LONG = range(100, 105)


def write_corpus(spark, data_dir, rows, labels):
    with_colliding_columns(frame(spark, rows, DOCUMENT_SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    frame(spark, labels, LABEL_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    rng = random.Random(19)
    texts = {n: prose(rng, 80).upper() if n < 10 else prose(rng, 80) for n in range(40)}
    long_text = prose(rng, 50_000)
    texts |= {
        SHOUTING: prose(rng, 80).upper(),
        SHORT: "too short",
        COPY: f" {texts[20]}",
    }
    texts |= {NEAR_COPY: f"{long_text} more", LONG: long_text}
    rows = [
        (*row, None, rng.choice(["a", "b", None]), None)
        for row in [*texts.items(), *edge_case_rows()]
    ]
    labels = [(n, int(n >= 10)) for n in range(40)]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def dropped_id_counts(before, after):
    return Counter(row.doc_id for row in before) - Counter(row.doc_id for row in after)


def test_each_filter_drops_only_expected_rows(stages):
    low_quality_ids = [*range(10), SHOUTING, SHORT, *range(9000, 9007), None]
    assert dropped_id_counts(stages["input"], stages["quality_rules"]) == Counter(
        low_quality_ids
    )
    assert dropped_id_counts(stages["quality_rules"], stages["exact_dedup"]) == Counter(
        [20, 9050, None]
    )
    assert dropped_id_counts(stages["exact_dedup"], stages["simhash_dedup"]) == Counter(
        [LONG]
    )
    assert all(row in stages["input"] for row in stages["simhash_dedup"])


def test_source_mix_scales_word_count_and_preserves_columns(stages):
    before, after = (
        sum(len(split_words(row.text)) for row in stages[name])
        for name in ("simhash_dedup", "source_mix")
    )
    assert after == pytest.approx(1.5 * before, abs=2)
    assert all(row.n_chars == len(row.text) for row in stages["source_mix"])
    assert stages["source_mix"][0].asDict().keys() == stages["input"][0].asDict().keys()


def test_every_mixed_row_is_encoded(stages):
    assert not dropped_id_counts(stages["source_mix"], stages["bpe_round_trip"])
    assert all(row.n_tokens == len(row.ids) > 0 for row in stages["bpe_round_trip"])


def test_end_to_end_run_encodes_only_rows_passing_all_filters(spark, tmp_path):
    rng = random.Random(25)
    texts = [prose(rng, 60) for _ in range(10)]
    rows = [
        (*row, "en", "web", 0) for row in enumerate([*texts, "short", texts[0], None])
    ]
    encoded = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows * 2, [])
    ).collect()
    assert {row.doc_id for row in encoded} == set(range(10))
    assert max(Counter(row.doc_id for row in encoded).values()) == 2


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
