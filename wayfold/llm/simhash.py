"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a
group of duplicates costs no more than a single document.
"""

import itertools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from wayfold.llm.batches import sliced_udf
from wayfold.llm.corpus import (
    select_kept_documents,
    row_identity,
    dedup_order,
    text_or_empty,
)
from wayfold.llm.pivot_tables import hamming_links
from wayfold.operators.graphs import connected_components
from wayfold.operators.hot_keys import join_summary
from wayfold.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Match up to 256 KiB, extended to the end of the current word.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a long with each bit set if more than half of the shingles' XXH64 hashes set it.

    Shingles are space-joined word n-grams with ASCII letters lowercased; duplicates are counted.
    A text with too few words is one shingle. Null text and text with no words hash to zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        hashes = [
            _compute_fingerprint(data or b"", shingle_words)
            for data in texts.to_pylist()
        ]
        return pa.array(hashes, pa.int64())

    return sliced_udf(fingerprint_batch, "bigint")(text.cast("binary"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``row_key``.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. The zero fingerprint of
    empty text is treated like any other. ``component_id`` is the component's minimum id, or null if
    all its ids are null. The row with that id is kept; among identical rows, exactly one is kept.
    Extra input columns are dropped. Empty input returns no rows.
    """
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    hashed_docs = materialize(docs.select(*row_identity(docs), fingerprint))
    groups = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(dedup_order()).alias("first"))
    )
    components = connected_components(
        hamming_links(groups.select("fingerprint"), max_distance)
    )

    linked_groups = materialize(
        groups.join(components, col("fingerprint") == col("node"))
    )
    canonical_by_component = linked_groups.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    linked_canonical = join_summary(
        linked_groups, canonical_by_component, "component"
    ).select("fingerprint", "leader")
    canonical_by_fingerprint = groups.join(
        linked_canonical, "fingerprint", "left"
    ).select("fingerprint", coalesce("leader", "first").alias("keeper"))
    return join_summary(hashed_docs, canonical_by_fingerprint, "fingerprint").select(
        "row_key.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        (col("row_no") == col("keeper.row_no")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` keeps, with all their original columns."""
    return select_kept_documents(
        docs, near_duplicates(docs, shingle_words, max_distance)
    )


def _compute_fingerprint(data: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_chunks(data, shingle_words):
        hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED))
        bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _iter_shingle_chunks(data: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield all shingles chunk by chunk, to avoid tokenizing a long text all at once."""
    overlap_words, n_words = [], 0
    for chunk in _CHUNK_PATTERN.finditer(data):
        words = overlap_words + chunk[0].lower().split()
        n_words += len(words) - len(overlap_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        overlap_words = words[max(0, len(words) - shingle_words + 1) :]
    if 0 < n_words < shingle_words:
        yield [b" ".join(overlap_words)]
