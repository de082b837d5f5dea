"""Test the source divergence audit against exact integer sums over all terms."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    sorted_tuples,
    lower_ascii,
    edge_case_rows,
    prose,
    make_texts_df,
)
from tests.rows import frame, collect_sorted
from wayfold.expected import expected_sql
from wayfold.llm.divergence import audit_term_frequencies, audit_sources
from wayfold.llm.queries import source_divergence
from wayfold.llm.term_index import heap_merge, term_frequencies

SCHEMA = "lang string, source string, text string"


def reference_index(rows, min_docs):
    n_docs, counts = Counter(), defaultdict(Counter)
    for lang, source, text in rows:
        terms = Counter(
            re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        )
        for term, count in terms.items():
            n_docs[lang or "", term] += 1
            counts[lang or "", term][source or ""] += count
    return sorted(
        (*key, n, dict(counts[key])) for key, n in n_docs.items() if n >= min_docs
    )


def reference_reports(index, groups):
    def term_distribution(lang, source=None):
        counts = {
            term: sum(
                n
                for term_source, n in by_source.items()
                if source in (None, term_source)
            )
            for term_lang, term, _, by_source in index
            if term_lang == lang
        }
        total = sum(counts.values()) + 2 * len(counts)
        return {
            term: 1 + 10**9 * (count + 2) // total for term, count in counts.items()
        }

    def rank_items(group, values):
        order = sorted(values, key=lambda item: (-values[item], item.encode()))
        return [
            (*group, item, values[item], rank) for rank, item in enumerate(order, 1)
        ]

    def divergence(p, q):
        return (p - q) ** 2 // (p + q)

    pairs = []
    terms = []
    p = {group: term_distribution(*group) for group in groups}
    for group in groups:
        others = [other for other in groups if other[0] == group[0] and other != group]
        dist, q = p[group], term_distribution(group[0])
        pairs += rank_items(
            group,
            {o[1]: sum(divergence(dist[t], p[o][t]) for t in dist) for o in others},
        )
        source_terms = [
            term
            for lang, term, _, counts in index
            if lang == group[0] and group[1] in counts
        ]
        terms += rank_items(
            group,
            {t: divergence(dist[t], q[t]) for t in source_terms if dist[t] > q[t]},
        )[:10]
    return sorted_tuples(pairs), sorted_tuples(terms)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(31)
    source_syllables = {
        "web": "ka lo mi",
        "books": "ka lo Nu é",
        None: "mi nu 😀",
        "ü": "ka ﬁ",
        "": "lo",
    }
    rows = [
        (lang, source, prose(rng, rng.randrange(60), syllables).replace(" ", separator))
        for lang, (source, syllables) in itertools.product(
            ["en", "de", None], source_syllables.items()
        )
        for separator in [" ", " ", "_", "@", "[", "`", "{", "7", "\x7f", ", "]
    ]
    rows += [("en", "odd", text) for _, text in edge_case_rows()]
    rows += [
        ("en", "long", prose(rng, 100_000)),
        ("en", "silent", None),
        ("en", "mute", "1 2"),
    ]
    # Terms at and just below min_docs (10), a language with no terms, and a single-source language.
    rows += [("fr", "a", "ten nine nine")] * 9 + [("fr", "b", "TEN"), ("fr", "c", "")]
    return [
        *rows,
        ("la", "a", "rara"),
        ("la", "b", "avis"),
        *[("eo", "a", "sola")] * 10,
    ]


@pytest.mark.parametrize(
    "index_options, cell_options",
    [
        ({}, {}),
        ({"block_bytes": 300, "fan_in": 4}, {"panel_sources": 3, "cell_postings": 40}),
    ],
    ids=["as in production", "many runs, passes, panels and cells"],
)
def test_synthetic_edge_case_and_long_texts_match_reference(
    spark, rows, index_options, cell_options
):
    audit = audit_sources(make_texts_df(spark, rows, SCHEMA), **index_options)
    index = reference_index(rows, min_docs=10)
    assert sorted(map(tuple, audit.terms.collect())) == index
    pairs, terms = reference_reports(
        index, {(lang or "", source or "") for lang, source, _ in rows}
    )
    assert collect_sorted(audit.distances(**cell_options)) == pairs
    assert collect_sorted(audit.distinctive_terms()) == terms
    assert ("la", "a", "b", 0, 1) in pairs


def test_multi_page_runs_preserve_all_terms(spark):
    rng = random.Random(32)
    syllables = " ".join(map("".join, itertools.product("bdfgklmnp", "aeiou")))
    rows = [("en", f"s{i % 3}", prose(rng, 5000, syllables)) for i in range(24)]
    actual = term_frequencies(make_texts_df(spark, rows, SCHEMA), block_bytes=100_000)
    assert sorted(map(tuple, actual.collect())) == reference_index(rows, min_docs=1)


def test_source_divergence_query_matches_sql(spark, small_data):
    actual = source_divergence(spark, small_data)
    assert_matches_sql(actual, expected_sql("source_divergence"), small_data)


def test_large_counts_do_not_lose_precision(spark):
    rng = random.Random(33)
    groups = [("en", source) for source in "abc"]
    index = [
        (
            "en",
            f"t{i}",
            10,
            {source: rng.randrange(10**14) for source in rng.sample("abc", 2)},
        )
        for i in range(3000)
    ]
    terms = frame(
        spark, index, "lang string, term string, n_docs long, counts map<string, long>"
    )
    audit = audit_term_frequencies(
        terms, frame(spark, groups, "lang string, source string")
    )
    actual = collect_sorted(audit.distances()), collect_sorted(
        audit.distinctive_terms()
    )
    assert actual == reference_reports(index, groups)


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_tables_without_terms(spark, rows):
    audit = audit_sources(make_texts_df(spark, rows, SCHEMA))
    assert audit.distances().collect() == audit.distinctive_terms().collect() == []


def test_heap_merge_opens_pages_lazily():
    opened = []

    def iter_pages():
        for start in range(0, 1000, 5):
            opened.append(start)
            yield iter(
                [
                    (b"%04d" % term, 1, [("a", term)])
                    for term in range(start, start + 10)
                ]
            )

    for term, n_docs, counts in heap_merge(iter_pages(), min_docs=2):
        assert (n_docs, counts) == (2, [("a", 2 * int(term))])
        assert opened[-1] <= int(term) + 10
    assert int(term) == 999
