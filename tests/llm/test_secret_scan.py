"""Test secret detection and credential linking against regex reference implementations."""

import hashlib
import random
import re

import pytest

from tests.llm.corpora import sorted_tuples, edge_case_rows, read_rows, make_texts_df
from tests.rows import collect_sorted
from wayfold.llm.batches import SLICE_BYTES
from wayfold.llm.queries import secret_spans
from wayfold.llm.secret_scan import DETECTORS, SECRET, find_secrets

# All credentials and hosts in this file are made up for the tests.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_TOKEN = "q7Zp/MadeUp+xK3vLw9RbN2tYc8HdF5s"
HEX_TOKEN = "0123456789abcdef01234567"

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}

LINK_CASES = {
    "a random word alone": (f"see {HIGH_ENTROPY_TOKEN} here", []),
    "a user and a host without a secret": ("user=ann host=db.example.org", []),
    "an access id alone": (FAKE_ACCESS_KEY, [("access", FAKE_ACCESS_KEY, False)]),
    "an access id and its key": (
        f"😀 {FAKE_ACCESS_KEY}\n{HIGH_ENTROPY_TOKEN}",
        [("access", FAKE_ACCESS_KEY, True), ("opaque", HIGH_ENTROPY_TOKEN, True)],
    ),
    "far apart in one paragraph": (
        f"{HIGH_ENTROPY_TOKEN}{' ' * 200}{FAKE_ACCESS_KEY}",
        [("opaque", HIGH_ENTROPY_TOKEN, True), ("access", FAKE_ACCESS_KEY, True)],
    ),
    "farther apart in one paragraph": (
        f"{HIGH_ENTROPY_TOKEN}{' ' * 201}{FAKE_ACCESS_KEY}",
        [("opaque", HIGH_ENTROPY_TOKEN, True), ("access", FAKE_ACCESS_KEY, True)],
    ),
    "at both ends of a long section": (
        "[db]\nDB_USER=app\n"
        + "retries=3\n" * 5000
        + "DB_PASS=s3cr3t!\n[other]\nuser=ann",
        [("login", "app", True), ("passphrase", "s3cr3t!", True)],
    ),
    "a long token between an access id and its key": (
        f"{FAKE_ACCESS_KEY}\naws_session_token={'x' * 900}\naws_secret_access_key = {HIGH_ENTROPY_TOKEN}",
        [
            ("access", FAKE_ACCESS_KEY, True),
            ("assign", "x" * 900, True),
            ("opaque", HIGH_ENTROPY_TOKEN, True),
        ],
    ),
    "in another paragraph": (
        f"{FAKE_ACCESS_KEY}\r\n\r\n{HIGH_ENTROPY_TOKEN}",
        [("access", FAKE_ACCESS_KEY, False)],
    ),
    "in another section": ("[one]\nuser=ann\n[two]\npwd=x1", []),
    "two secrets": (f"{HEX_TOKEN} {HIGH_ENTROPY_TOKEN}", [("hex", HEX_TOKEN, False)]),
    "a connection string": (
        "Server=db.example.org;Uid=ann;Pwd=x!1;",
        [
            ("endpoint", "db.example.org", True),
            ("login", "ann", True),
            ("passphrase", "x!1", True),
        ],
    ),
    "a link with a password": (
        "sql://ann:x1@db.example.org:5432/main",
        [
            ("login", "ann", True),
            ("passphrase", "x1", True),
            ("endpoint", "db.example.org:5432", True),
        ],
    ),
    "a link with a random path": (f"https://example.org/{HIGH_ENTROPY_TOKEN}", []),
    "a link with a random id": (
        f"https://example.org/watch?v={HIGH_ENTROPY_TOKEN}",
        [],
    ),
    "prose beside a plain link": ("allowed to pass: see https://example.org/news", []),
    "a link with a password and no user": (
        "cache://:x1@db.example.org",
        [("passphrase", "x1", True), ("endpoint", "db.example.org", True)],
    ),
    "a strong secret is reported once": (
        f'login: ann, password="{HIGH_ENTROPY_TOKEN}"',
        [("login", "ann", True), ("assign", HIGH_ENTROPY_TOKEN, True)],
    ),
}


def reference_scan_summary(doc_id, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    serialized = ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()


@pytest.fixture(scope="module")
def findings(spark):
    rows = find_secrets(
        make_texts_df(spark, [(0, text) for text, _ in LINK_CASES.values()])
    ).collect()
    return {row.text: row.findings for row in rows}


@pytest.mark.parametrize("case", LINK_CASES)
def test_weak_matches_are_reported_only_when_linked(findings, case):
    text, expected = LINK_CASES[case]
    assert [
        (f.kind, text[f.start : f.end], f.linked) for f in findings[text]
    ] == expected


def reference_linked_findings(text):
    parts = [
        (*match.span(1), detector, match[0])
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if detector.accepts(match[1])
    ]
    strong_spans = [
        (start, end) for start, end, detector, _ in parts if detector.is_strong
    ]
    parts = [
        (start, end, detector, match_text, text.count("\n\n", 0, start))
        for start, end, detector, match_text in parts
        if detector.is_strong
        or not any(low <= start < end <= high for low, high in strong_spans)
    ]

    def is_linked(part):
        is_secret = part[2].role == SECRET
        counterparts = [
            o for o in parts if o[4] == part[4] and (o[2].role == SECRET) != is_secret
        ]
        if is_secret:
            return any(
                "@" in match_text or "://" not in match_text
                for *_, match_text, _ in counterparts
            )
        return any(other[2].is_strong or is_linked(other) for other in counterparts)

    reported = (part for part in parts if part[2].is_strong or is_linked(part))
    return sorted((part[2].kind, *part[:2], is_linked(part)) for part in reported)


def test_linking_matches_all_pairs_reference(spark):
    rng = random.Random(24)
    fragments = [
        FAKE_ACCESS_KEY,
        HEX_TOKEN,
        HIGH_ENTROPY_TOKEN,
        "user=ann",
        "pwd=x1",
        f"token={HIGH_ENTROPY_TOKEN}",
        "host=db.example.org",
    ]
    fragments += [
        "https://example.org/a",
        "sql://ann:x1@example.org",
        "words",
        *["\n\n"] * 5,
    ]
    texts = [" ".join(rng.choices(fragments, k=12)) for _ in range(300)]
    for row in find_secrets(make_texts_df(spark, list(enumerate(texts)))).collect():
        actual = sorted((f.kind, f.start, f.end, f.linked) for f in row.findings)
        assert actual == reference_linked_findings(row.text)


def test_secret_spans_matches_reference(spark, small_data):
    expected = [
        reference_scan_summary(*row)
        for row in read_rows(small_data, "documents", "doc_id", "text")
    ]
    assert collect_sorted(
        secret_spans(spark, small_data).drop("spans")
    ) == sorted_tuples(expected)
    assert any(row[1] for row in expected)


def test_handles_fuzzed_texts_edge_cases_and_long_text(spark, tmp_path):
    rng = random.Random(14)
    fragments = [
        "token",
        "API_KEY",
        "to\u212aen",
        "ſecret",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "é😀",
        "abc",
        "\n",
    ]
    fragments += [
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        HEX_TOKEN,
        HEX_TOKEN[:-1],
        HIGH_ENTROPY_TOKEN,
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    rows = [
        (-1, f"token={HEX_TOKEN}"),
        (-2, "word " * 400_000 + FAKE_ACCESS_KEY),
        *enumerate(texts),
        *edge_case_rows(),
    ]
    make_texts_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted(secret_spans(spark, str(tmp_path)))
    assert [row[:-1] for row in actual] == sorted_tuples(
        reference_scan_summary(*row) for row in rows
    )
    spans = {row[0]: row[-1] for row in actual}
    assert (spans[-1], spans[-2]) == ("assign:0:30,hex:6:30", "access:2000000:2000020")


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = [
        (f'😀 token = "{HEX_TOKEN}"', "assign:2:35,hex:11:35", "assign:2:35,hex:11:35"),
        (
            f"MY_API_KEY': '{FAKE_ACCESS_KEY}'",
            "assign:3:34,access:14:34",
            "assign:3:34,access:14:34",
        ),
        ("token=short", "", ""),
        (
            "user=ann password=abcdef!",
            "assign:9:24",
            "login:5:8,assign:9:24,passphrase:18:25",
        ),
        (
            "sql://token:abcdef@db",
            "assign:6:18",
            "assign:6:18,login:6:11,endpoint:19:21",
        ),
    ]
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    make_texts_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = secret_spans(spark, str(tmp_path)).select(
        "doc_id", "base_sha256", "spans"
    )
    assert collect_sorted(result_df) == [
        (doc_id, hashlib.sha256(strong_spans.encode()).hexdigest(), spans)
        for doc_id, (_, strong_spans, spans) in enumerate(cases)
    ]


def batch_after_full_slice(spark, texts):
    """Return rows and a single-batch DataFrame with a full slice of padding before ``texts``."""
    rows = list(enumerate(["word " * (SLICE_BYTES // 5 + 1), *texts]))
    return rows, make_texts_df(spark, rows).coalesce(1)


def test_handles_multibyte_characters_after_first_slice(spark):
    texts = [f"{'😀' * (5000 + i)} {FAKE_ACCESS_KEY}" for i in range(500)]
    result_df = find_secrets(batch_after_full_slice(spark, texts)[1]).select(
        "doc_id", "findings.start"
    )
    assert collect_sorted(result_df) == [
        (0, []),
        *((doc_id, [5000 + doc_id]) for doc_id in range(1, 501)),
    ]


def test_finds_all_secrets_after_first_slice(spark, tmp_path):
    rows, docs = batch_after_full_slice(
        spark,
        [f"token={HIGH_ENTROPY_TOKEN}", "nothing", FAKE_ACCESS_KEY, None, HEX_TOKEN]
        * 20,
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted(secret_spans(spark, str(tmp_path)).drop("spans"))
    assert actual == sorted_tuples(reference_scan_summary(*row) for row in rows)


def test_empty_input(spark):
    assert find_secrets(make_texts_df(spark, [])).collect() == []
