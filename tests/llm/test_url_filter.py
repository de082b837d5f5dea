"""Test URL rule matching against brute force, and Bloom cascades against exact set membership."""

import itertools
import random

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_matches_sql
from tests.llm.corpora import sorted_tuples, make_texts_df
from tests.rows import frame, collect_sorted
from wayfold.expected import expected_sql
from wayfold.llm.bloom_cascade import BloomCascade, BloomFilter
from wayfold.llm.queries import URL_RULES, url_verdicts
from wayfold.llm.url_filter import apply_url_rules, build_rule_table

PAGE_SCHEMA = "page_id bigint, url string"

# Synthetic URLs with their expected host, path, rule and verdict under the standard rules.
CASES = [
    (
        "https://WWW.Example.com/en/1?q=/x#y",
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("://net/es/\n://com/", "net", "/es/\n://com/", "net/es/", "block"),
    (
        "http://É.net/fr/" + "x" * 100_000,
        "É.net",
        "/fr/" + "x" * 100_000,
        "net/fr/",
        "block",
    ),
    ("file:///es/", "", "/es/", None, "allow"),
    *((url, "", "", None, "allow") for url in ("example.com/en/", "", None, None)),
]


def test_url_verdicts_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        url_verdicts(spark, small_data), expected_sql("url_verdicts"), small_data
    )


def test_classifies_edge_case_urls_without_join_or_shuffle(spark, capsys):
    pages = make_texts_df(spark, [(None, case[0]) for case in CASES], PAGE_SCHEMA)
    verdicts_df = apply_url_rules(pages, build_rule_table(spark, URL_RULES))
    assert collect_sorted(
        verdicts_df.select("url", "host", "path", "rule", "verdict")
    ) == sorted_tuples(CASES)
    verdicts_df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Join", "Exchange", "Python"))


def test_large_rule_set_matches_brute_force(spark):
    rng = random.Random(11)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product("abcd", repeat=n)
    ]
    paths = ["", "/", "/x", "/x/", "/x/y", "/xy", "/y"]
    host_paths = list(itertools.product(hosts, paths))
    rules = [
        (rng.choice(["allow", "block"]), *host_path)
        for host_path in rng.choices(host_paths, k=150)
    ]

    def match_longest_rule(host, path):
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return host, path, *max(matching_rules, default=(None, "unlisted"))[-2:]

    invalid_rules = [
        (None, "a", "/"),
        ("block", None, "/"),
        ("block", "a.", "b/"),
        ("block", "a/x", ""),
    ]
    rules_df = frame(
        spark, rules + invalid_rules, "verdict string, host string, path string"
    )
    pages = frame(
        spark, [(0, f"https://{host}{path}") for host, path in host_paths], PAGE_SCHEMA
    )
    verdicts_df = apply_url_rules(pages, rules_df, default="unlisted").drop(
        "page_id", "url"
    )
    assert collect_sorted(verdicts_df) == sorted_tuples(
        match_longest_rule(*host_path) for host_path in host_paths
    )


def test_bloom_cascade_is_exact_and_compact(spark):
    universe = spark.range(100_000).withColumn("key", col("id").cast("string"))
    is_member = col("id") % 50 == 0
    cascade = BloomCascade.of(universe.filter(is_member), universe, 100_000)
    assert universe.filter(cascade.contains(col("key")) != is_member).isEmpty()
    assert len(cascade.levels) >= 3
    assert sum(64 * len(level.words) for level in cascade.levels) < 20 * 2000


def test_rejects_bloom_filter_too_large_to_send_to_tasks(spark):
    with pytest.raises(ValueError, match="split the list"):
        BloomFilter.of(
            spark.range(0).toDF("key"), n_keys=10**9, n_others=10**12, seed=0
        )


def test_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            frame(spark, [], PAGE_SCHEMA), build_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    verdicts_df = apply_url_rules(
        frame(spark, [(1, "a://b/c")], PAGE_SCHEMA), build_rule_table(spark, [])
    )
    assert collect_sorted(verdicts_df) == [(1, "a://b/c", "b", "/c", None, "allow")]
