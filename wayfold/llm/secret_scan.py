"""Detect credentials in text, including those recognizable only from co-occurring parts.

A credential has up to three parts: an identifier, a secret and the endpoint that accepts them.
Strong (high-confidence) parts are always reported. Weak parts, such as user names, hosts and
high-entropy strings, are common, so they are reported only if an interval join finds a
complementary part in the same scope. Scopes never span documents, so no shuffle is needed.
"""

import bisect
import dataclasses
import itertools
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from wayfold.llm.batches import sliced_udf
from wayfold.llm.corpus import text_or_empty, unpack_struct

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

_MIN_ENTROPY_BITS = 3.5
# A scope ends at a blank line, or where a section such as [production] begins.
_SCOPE_BREAK = re.compile(r"\n[ \t\r]*(?=\n|\[[\w .-]+\][ \t\r]*\n)")
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "role": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "linked": pa.bool_(),
    }
)


@dataclasses.dataclass(frozen=True)
class Detector:
    """A regex whose single capture group extracts a credential part, validated by ``accepts``.

    An identifier or endpoint corroborates a secret only if ``vouches`` is true for the full match.
    """

    kind: str
    role: str
    pattern: str
    is_strong: bool = False
    accepts: Callable[[str], bool] = bool
    vouches: Callable[[str], bool] = bool


class _CredentialPart(NamedTuple):
    start: int
    end: int
    detector: Detector
    vouches: bool
    match_start: int


def _has_high_entropy(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    has_mixed_chars = all(
        any(map(check, value)) for check in (str.isdigit, str.islower, str.isupper)
    )
    return (
        has_mixed_chars
        and -sum(p * math.log2(p) for p in probabilities) >= _MIN_ENTROPY_BITS
    )


def _assignment_pattern(key_pattern: str, value: str) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?({value})"""


# Patterns for credential parts. Findings with the same start offset are reported in this order.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _assignment_pattern(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
        ),
        is_strong=True,
        accepts=lambda value: len(value) >= 6,
    ),
    Detector("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})", is_strong=True),
    Detector("hex", SECRET, "([0-9a-f]{24,})", is_strong=True),
    Detector(
        "opaque", SECRET, "([A-Za-z0-9+/_-]{20,}={0,2})", accepts=_has_high_entropy
    ),
    Detector(
        "passphrase",
        SECRET,
        _assignment_pattern(r"password|passwd|pwd|\bpass|_pass", r"""[^\s"';,&]+"""),
    ),
    Detector("passphrase", SECRET, r"://[^\s/:@]*:([^\s/@]+)@"),
    Detector(
        "login",
        IDENTIFIER,
        _assignment_pattern(
            r"user(?:_?name|_?id)?|\buid|login|client_?id", r"[\w.@-]+"
        ),
    ),
    Detector("login", IDENTIFIER, r"://([^\s/:@]+):[^\s/@]+@"),
    Detector(
        "endpoint",
        ENDPOINT,
        _assignment_pattern("host(?:_?name)?|server|endpoint", r"[\w-]+\.[\w.:-]*\w"),
    ),
    # URLs are common, so only those with userinfo corroborate a secret.
    Detector(
        "endpoint",
        ENDPOINT,
        r"://(?:[^\s/@]*@)?(\w[\w.:-]*\w)",
        vouches=lambda url: "@" in url,
    ),
)
STRONG_KINDS = tuple(detector.kind for detector in DETECTORS if detector.is_strong)

# The part of a URL after the scheme. High-entropy strings here are resource ids, not secrets.
_URL_PATTERN = re.compile(r"://[^\s?#]+")


def find_secrets(docs: DataFrame, *, whole_matches: bool = False) -> DataFrame:
    """Add a ``findings`` column of the credential parts in the full ``text``, ordered by start.

    Each finding has a ``kind``, a ``role``, and the ``start`` and exclusive ``end`` of its value in
    code points. It is ``linked`` if the same paragraph or section contains a complementary part:
    a secret needs an identifier or an endpoint other than a plain URL, while an identifier or
    endpoint needs a reported secret. Weak parts are reported only if linked and not contained in
    a strong part. Null text has no findings, and an existing ``findings`` column is replaced.
    Empty input returns no rows.

    With ``whole_matches``, a strong part spans its full regex match, so an ``assign`` starts at
    its key name, such as ``token``. This does not affect which parts are reported or linked.
    """
    # Any finding requires a secret or a strong part, so one fast regex can skip texts with neither.
    prefilter_pattern = "|".join(
        d.pattern for d in DETECTORS if d.is_strong or d.role == SECRET
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        # Avoid masking non-matching texts with Arrow's if_else: it corrupts sliced arrays.
        hits = pc.match_substring_regex(texts, prefilter_pattern).to_pylist()
        batch_findings = [
            _scan_text(texts[row].as_py(), whole_matches) if hit else []
            for row, hit in enumerate(hits)
        ]
        return pa.array(batch_findings, pa.list_(_FINDING_TYPE))

    fields = "kind: string, role: string, start: bigint, end: bigint, linked: boolean"
    findings = sliced_udf(scan_batch, f"array<struct<{fields}>>")(text_or_empty())
    return unpack_struct(docs, struct(findings.alias("findings")))


class _IntervalIndex:
    """One side of an interval join, sorted so that each probe is a binary search."""

    def __init__(self, spans: Iterable[tuple]):
        sorted_spans = sorted(span[:2] for span in spans)
        self._starts = [start for start, _ in sorted_spans]
        self._farthest = [
            -1,
            *itertools.accumulate((end for _, end in sorted_spans), max),
        ]

    def cover(self, start: int, end: int) -> bool:
        """Return whether any interval fully contains the range from ``start`` to ``end``."""
        return self._farthest[bisect.bisect_right(self._starts, start)] >= end

    def touch(self, start: int, end: int) -> bool:
        """Return whether any interval overlaps or is adjacent to the given range."""
        return self.cover(end, start)


def _scan_text(text: str, whole_matches: bool) -> list[tuple]:
    parts = _candidates(text)
    boundaries = [
        -1,
        *(match.start() for match in _SCOPE_BREAK.finditer(text)),
        len(text),
    ]

    def get_scope(part: _CredentialPart) -> tuple[int, int]:
        scope_index = bisect.bisect_right(boundaries, part.start)
        return boundaries[scope_index - 1] + 1, boundaries[scope_index]

    def get_start(part: _CredentialPart) -> int:
        return (
            part.match_start
            if whole_matches and part.detector.is_strong
            else part.start
        )

    evidence = _IntervalIndex(
        part for part in parts if part.detector.role != SECRET and part.vouches
    )
    secrets = _IntervalIndex(
        part
        for part in parts
        if part.detector.role == SECRET
        if part.detector.is_strong or evidence.touch(*get_scope(part))
    )
    findings = []
    for part in sorted(parts, key=get_start):
        detector = part.detector
        is_linked = (evidence if detector.role == SECRET else secrets).touch(
            *get_scope(part)
        )
        if is_linked or detector.is_strong:
            findings.append(
                (detector.kind, detector.role, get_start(part), part.end, is_linked)
            )
    return findings


def _candidates(text: str) -> list[_CredentialPart]:
    parts = [
        _CredentialPart(
            *match.span(1), detector, detector.vouches(match[0]), match.start()
        )
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if detector.accepts(match[1])
    ]
    strong_spans = _IntervalIndex(part for part in parts if part.detector.is_strong)
    url_spans = _IntervalIndex(match.span() for match in _URL_PATTERN.finditer(text))

    def is_suppressed(part: _CredentialPart) -> bool:
        is_url_id = part.detector.kind == "opaque" and url_spans.cover(
            part.start, part.end
        )
        return is_url_id or strong_spans.cover(part.start, part.end)

    return [
        part for part in parts if part.detector.is_strong or not is_suppressed(part)
    ]
