"""Test language-model scores against an n-gram reference, and context tree normalization."""

import functools
import itertools
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import (
    sorted_tuples,
    lower_ascii,
    edge_case_rows,
    prose,
    read_rows,
    make_texts_df,
    split_words,
)
from tests.rows import collect_sorted
from wayfold.llm.grams import END_TOKEN, Sieve, Tokens, pack_ngram_counts
from wayfold.llm.lm_scoring import fit_word_model
from wayfold.llm.queries import lm_scores


def tokenize(text):
    return [*split_words(lower_ascii(text)), END_TOKEN]


class ReferenceModel:
    """Reference backoff language model computed from full n-gram count tables."""

    def __init__(self, texts, depth):
        self.after = defaultdict(Counter)
        for tokens in ([END_TOKEN, *tokenize(text)] for text in texts):
            for pos in range(1, len(tokens)):
                for start in range(max(0, pos - depth), pos + 1):
                    self.after[tuple(tokens[start:pos])][tokens[pos]] += 1
        self.n_tokens = self.after[()].total()

    def chance(self, context, word):
        counts = self.after[context]
        if not context:
            return (counts[word] + 0.5) / (self.n_tokens + 0.5 * (len(counts) + 1))
        discounted = {
            w: (count - 0.75) / counts.total()
            for w, count in counts.items()
            if count >= 5
        }
        if word in discounted:
            return discounted[word]
        remaining_parent_mass = 1 - sum(self.chance(context[1:], w) for w in discounted)
        return (
            (1 - sum(discounted.values()))
            / remaining_parent_mass
            * self.chance(context[1:], word)
        )

    def contexts(self):
        retained = {()}
        for context, counts in list(self.after.items()):
            frequent = [
                (n, self.chance(context[1:], w)) for w, n in counts.items() if n >= 5
            ]
            remainder = counts.total() - sum(n for n, _ in frequent), 1 - sum(
                p for _, p in frequent
            )
            log_likelihood_gain = sum(
                n * math.log(n / counts.total() / p)
                for n, p in [*frequent, remainder]
                if n
            )
            if frequent and log_likelihood_gain >= len(frequent):
                retained.update(context[start:] for start in range(len(context)))
        return retained

    def scores(self, text, contexts=((),)):
        tokens = [END_TOKEN, *tokenize(text)]
        base_score = 0
        score = 0
        for pos, word in enumerate(tokens[1:], start=1):
            suffixes = (
                tuple(tokens[start:pos]) for start in range(max(0, pos - 4), pos + 1)
            )
            base_score += math.log10(self.chance((), word))
            score += math.log10(
                self.chance(next(s for s in suffixes if s in contexts), word)
            )
        return (
            len(tokens) - 1,
            sum(word in self.after[()] for word in tokens[1:]),
            base_score,
            score,
        )


def random_phrases(rng):
    """Generate noisy text in which the word after 'of the' depends on the word before it."""
    phrases = ["Top of the hill", "end of THE road", "the cat"]
    return " ".join(
        f"{prose(rng, 2, 'u v w')} {rng.choice(phrases)}"
        for _ in range(rng.randint(1, 6))
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(12)
    return [
        *((doc_id, random_phrases(rng)) for doc_id in range(200)),
        *edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_word_model(make_texts_df(spark, training))


@pytest.fixture(scope="module")
def contexts(model):
    words = model.alphabet["word"].to_pylist()
    return {
        tuple(words[symbol] for symbol in context) for context in model.tree.contexts
    }


def test_base_scores_match_reference_and_contexts_improve_held_out_scores(
    spark, small_data
):
    texts = dict(read_rows(small_data, "documents", "doc_id", "text"))
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    reference = ReferenceModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out], depth=0
    )
    rows = lm_scores(spark, small_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            reference.n_tokens,
        )
        expected = reference.scores(texts[row.doc_id])[:3]
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected, rel=1e-9
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_scores_use_longest_matching_context(spark, model, training, contexts):
    rng = random.Random(13)
    reference = ReferenceModel([text for _, text in training], depth=4)
    texts = [
        *(random_phrases(rng) for _ in range(20)),
        "top of the road",
        "end of the unheard-of hill",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    expected = sorted_tuples(
        (doc_id, *reference.scores(text, contexts)) for doc_id, text in rows
    )
    actual = collect_sorted(model.score(make_texts_df(spark, rows)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9
    )


def assert_scores_match_reference(spark, model, training, rows):
    reference = ReferenceModel([text for _, text in training], depth=4)
    contexts = reference.contexts()
    expected = sorted_tuples(
        (doc_id, *reference.scores(text, contexts)) for doc_id, text in rows
    )
    actual = collect_sorted(model.score(make_texts_df(spark, rows)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9
    )


def test_informative_context_is_retained_despite_low_relative_frequency(spark):
    training = list(
        enumerate(["filler " * 200_000, *["hong kong"] * 5, *["los angeles"] * 4])
    )
    model = fit_word_model(make_texts_df(spark, training))
    assert_scores_match_reference(
        spark, model, training, [(1, "hong kong"), (2, "hong los angeles")]
    )


@pytest.mark.parametrize("room, is_sieve_full", [(0, False), (20, False), (40, True)])
def test_scores_match_reference_when_model_exceeds_task_limit(
    spark, training, monkeypatch, room, is_sieve_full
):
    if is_sieve_full:
        monkeypatch.setattr(Sieve, "of", lambda *_: Sieve(np.array([255], np.uint8)))
    monkeypatch.setattr("wayfold.llm.grams._TEXT_BYTES_PER_BUCKET", 3000)
    monkeypatch.setattr("wayfold.llm.grams._VALUES_PER_JOIN", 900)
    if room:
        monkeypatch.setattr("wayfold.llm.parcels._MAX_FAN_OUT", 2)
        monkeypatch.setattr("wayfold.llm.parcels._LOAD_VALUES", 100)
    training = [*training, *[(0, "")] * 5]
    model = fit_word_model(make_texts_df(spark, training), max_in_task=room)
    assert len(model.alphabet) <= room and model.common_from > 5
    rows = [*training, (-1, "top of the road"), (-2, "end of the unheard-of hill")]
    assert_scores_match_reference(spark, model, training, rows)


def test_context_is_retained_only_if_more_informative_than_its_suffix(contexts):
    assert {
        ("top", "of", "the"),
        ("end", "of", "the"),
        ("of", "the"),
        ("of",),
    } <= contexts
    assert not {("top", "of"), ("u", "top"), ("u", "top", "of", "the")} & contexts
    assert all(END_TOKEN not in context[1:] for context in contexts)


def test_conditional_probabilities_sum_to_one(model):
    counts = model.alphabet["count"].to_numpy()
    unigram_probs = (counts + 0.5) / (model.n_tokens + 0.5 * (model.n_distinct + 1))
    unigram_probs, symbols = np.append(unigram_probs, 1 - unigram_probs.sum()), [
        *range(len(unigram_probs)),
        -1,
    ]
    for context in model.tree.contexts:
        sequences = np.array(
            list(itertools.chain(*((-1, *context, symbol) for symbol in symbols)))
        )
        gains = model.tree.log_gains(sequences).reshape(len(symbols), -1)[:, -1]
        assert unigram_probs @ 10**gains == pytest.approx(1)


def test_long_text_is_not_truncated(spark, model):
    rows = [(n, "top of the hill " * n) for n in (2, 3, 200_000)]
    score_2, score_3, long_score = (
        row[-1] for row in collect_sorted(model.score(make_texts_df(spark, rows)))
    )
    assert long_score == pytest.approx(score_2 + (200_000 - 2) * (score_3 - score_2))


def test_empty_tables(spark, model):
    empty_df = make_texts_df(spark, [])
    assert model.score(empty_df).collect() == []
    empty_model = fit_word_model(empty_df)
    assert collect_sorted(empty_model.score(make_texts_df(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0, 0)
    ]


def test_table_with_single_null_text(spark):
    rows = [(1, None)]
    assert_scores_match_reference(
        spark, fit_word_model(make_texts_df(spark, rows)), rows, rows
    )


def test_partitions_with_single_null_blank_or_one_word_text(spark, training):
    singleton_rows = [(-1, None), (-2, " \n"), (-3, "the")]
    dfs = (
        make_texts_df(spark, rows)
        for rows in [training, *([row] for row in singleton_rows)]
    )
    model = fit_word_model(functools.reduce(DataFrame.union, dfs))
    assert_scores_match_reference(
        spark, model, training + singleton_rows, singleton_rows
    )


def test_shuffle_size_per_batch_does_not_grow_with_corpus_size():
    tokens = Tokens(pa.array([prose(random.Random(14), 300_000)]))
    ngram_counts = [tokens.tally(np.arange(len(tokens)), length) for length in (1, 2)]
    sizes = [
        pack_ngram_counts(ngram_counts, n).nbytes
        for n in (65, 4000, 130_000, 25_000_000)
    ]
    assert max(sizes) < 1.1 * sizes[0]
