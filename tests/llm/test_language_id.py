"""Test language identification on held-out texts, unseen languages and edge cases."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import edge_case_rows, prose, read_rows, make_texts_df
from tests.rows import frame, collect_sorted
from wayfold.llm.language_id import fit_language_model
from wayfold.llm.queries import language_id

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages. The first is written in two scripts.
SYLLABLES = [
    ("aa", "ka lo mi nu pe"),
    ("aa", "ка ло ми ну пе"),
    ("bb", "zor thu wex yf brr"),
]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(2)
    texts = [
        (prose(rng, rng.randrange(10, 80), syllables), lang)
        for lang, syllables in SYLLABLES * 40
    ]
    texts += [(None, "cc"), ("12 34", "cc"), ("qqq qqq", None), texts[0]]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_language_model(
        make_texts_df(spark, examples, LABELLED_SCHEMA), centroids_per_language=2
    )


def predict_languages(spark, model, texts):
    predictions = model.identify(make_texts_df(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    return predictions.select("nearest", "language", "cosine").collect()


def test_identifies_language_of_held_out_documents(spark, small_data):
    languages = dict(read_rows(small_data, "documents", "doc_id", "lang"))
    rows = language_id(spark, small_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) >= 0.97
    assert np.mean([row.rejected for row in held_out]) <= 0.05
    assert all(0 <= row.score <= 1 for row in rows)


def reference_ngram_counts(text):
    data = b" " + re.sub(rb"[^a-z\x80-\xff]", b" ", text.lower().encode()) + b"   "
    ngrams = (
        data[start : start + n] for start in range(len(data) - 3) for n in (2, 3, 4)
    )
    return Counter(
        int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 16 for ngram in ngrams
    )


def reference_cosine(left, right):
    dot_product = sum(weight * right[feature] for feature, weight in left.items())
    return dot_product / math.hypot(*left.values()) / math.hypot(*right.values())


def test_cosines_rejections_and_ties_match_reference(spark):
    rng = random.Random(6)
    texts = {
        lang: [prose(rng, 30, syllables) for _ in range(12)]
        for lang, syllables in SYLLABLES
    }
    # Give two languages identical examples so their similarities tie for every text.
    texts["ab"] = texts["bb"]
    rows = [(0, text, lang) for lang in texts for text in texts[lang]]
    n_docs = Counter(
        feature for _, text, _ in rows for feature in reference_ngram_counts(text)
    )

    def compute_tfidf(text):
        weights = {
            feature: (1 + math.log(n))
            * (1 + math.log((1 + len(rows)) / (1 + n_docs[feature])))
            for feature, n in reference_ngram_counts(text).items()
        }
        norm = math.hypot(*weights.values())
        return Counter({feature: weight / norm for feature, weight in weights.items()})

    vectors = {lang: list(map(compute_tfidf, texts[lang])) for lang in sorted(texts)}
    sums = {
        lang: sum(lang_vectors, Counter()) for lang, lang_vectors in vectors.items()
    }
    test_texts = [
        prose(rng, n, syllables)
        for _, syllables in SYLLABLES
        for n in (1, 3, 10, 30, 300)
    ]
    model = fit_language_model(make_texts_df(spark, rows, LABELLED_SCHEMA))
    predictions = predict_languages(spark, model, test_texts)
    for test_vector, row in zip(map(compute_tfidf, test_texts), predictions):
        nearest = max(sums, key=lambda lang: reference_cosine(test_vector, sums[lang]))
        cosine = reference_cosine(test_vector, sums[nearest])
        distances = [
            1 - reference_cosine(vec, sums[nearest] - vec) for vec in vectors[nearest]
        ]
        language = nearest if 1 - cosine <= np.quantile(distances, 0.99) else "und"
        assert row == (nearest, language, pytest.approx(cosine, abs=1e-5))
    assert {row.language for row in predictions} == {"aa", "ab", "und"}


def test_multi_script_language_has_one_centroid_per_script(spark, model):
    rng = random.Random(3)
    predictions = predict_languages(
        spark, model, [prose(rng, 200, syllables) for _, syllables in SYLLABLES]
    )
    assert [row.language for row in predictions] == ["aa", "aa", "bb"]
    # A single centroid for two unrelated scripts would have a cosine of about 0.7 with each.
    assert min(row.cosine for row in predictions) > 0.9
    assert set(model.languages) == {"aa", "bb"}


def test_unseen_language_is_rejected_but_reports_nearest(spark, model):
    (prediction,) = predict_languages(
        spark, model, [prose(random.Random(4), 50, "θα λο μυ ξε")]
    )
    assert prediction.language == "und"
    assert prediction.nearest in ("aa", "bb")


def test_long_text_is_not_truncated(spark, model):
    text = ". " * 600_000 + prose(random.Random(5), 200, SYLLABLES[2][1])
    assert predict_languages(spark, model, [text])[0].nearest == "bb"


def test_every_edge_case_row_has_a_prediction(spark, model):
    rows = model.identify(make_texts_df(spark, edge_case_rows())).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.nearest != "und") == has_letter
        assert 0 <= row.cosine <= has_letter


def test_training_sample_is_bounded_and_order_independent(spark, examples):
    forward_model, reversed_model = (
        fit_language_model(
            make_texts_df(spark, rows, LABELLED_SCHEMA), max_examples_per_language=25
        )
        for rows in (examples, examples[::-1])
    )
    assert forward_model.languages == ["aa", "bb"]
    assert np.array_equal(forward_model.centroids, reversed_model.centroids)


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_texts_df(spark, [], LABELLED_SCHEMA)
    model = fit_language_model(empty_df)
    assert model.identify(empty_df).collect() == []
    assert predict_languages(spark, model, ["kalo mi"]) == [("und", "und", 0.0)]


@pytest.mark.parametrize("filler", ["zuzu zazu zizo", "1234", None])
def test_learns_language_dominated_by_duplicate_or_blank_rows(spark, filler):
    rng = random.Random(20)
    rows = [(prose(rng, 50), "ka") for _ in range(5)]
    rows += [(prose(rng, 50, "zu za zi zo"), "zu") for _ in range(5)]
    filler_df = spark.range(50_000).select(lit(filler).cast("string"), lit("zu"))
    labelled_df = frame(spark, rows, "text string, lang string")
    model = fit_language_model(
        labelled_df.union(filler_df), max_examples_per_language=10
    )
    predictions = model.identify(labelled_df).select("lang", "nearest").distinct()
    assert collect_sorted(predictions) == [("ka", "ka"), ("zu", "zu")]
