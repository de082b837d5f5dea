"""Term frequencies per language and source, using single-pass in-memory indexing (SPIMI).

Follows Heinz and Zobel (2003). Each task reads its texts once and builds postings until its block
is full. It then spills the block as term-sorted runs, one per hash shard and language. A k-way heap
merge combines the runs of each shard. Runs are stored in pages and the merge holds one page per
run, so task memory does not grow with the size of the corpus, a shard or a vocabulary.
"""

import heapq
import itertools
import math
import operator
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    get,
    inline,
    lit,
    pmod,
    xxhash64,
)

from wayfold.llm.batches import (
    hash_texts,
    to_list_array,
    run_indices_and_positions,
    sizes_to_offsets,
    iter_row_slices,
    limit_arrow_batch_bytes,
)
from wayfold.session import spread, task_count
from wayfold.sources.scratch import IterationCheckpoint

# Terms consist of ASCII letters and any non-ASCII characters.
SEPARATOR = rb"[\x00-\x40\x5B-\x60\x7B-\x7F]"
BLOCK_BYTES = 24 << 20
FAN_IN = 512

_SLICE_BYTES = 4 << 20
_PAGE_TERMS = 256
_TERMS_PER_BATCH = 64 * _PAGE_TERMS
# Byte translation table that maps separators to spaces and lowercases ASCII letters.
_NORMALIZATION_TABLE = re.sub(SEPARATOR, b" ", bytes(range(256))).lower()
_RUN_KEYS = ["shard", "lang", "run"]
_PAGE_SCHEMA = (
    "shard int, lang string, run bigint, terms array<binary>, n_docs array<bigint>, "
    "counts array<map<string, bigint>>"
)

Batches = Iterator[pa.RecordBatch]
# A term, its document frequency, and its count per source.
Entry = tuple[bytes, int, Iterable[tuple[str, int]]]


def term_frequencies(
    docs: DataFrame,
    min_docs: int = 1,
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return per-source ``counts`` of each ``term`` in at least ``min_docs`` docs of a ``lang``.

    ``n_docs`` is the document frequency. A null ``text``, ``lang`` or ``source`` is treated as
    empty. A task spills after ``block_bytes`` of postings, and more than ``fan_in`` runs are merged
    in multiple passes. Neither setting affects the result.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, not {fan_in}")
    n_shards = task_count(docs.sparkSession)
    checkpoint = IterationCheckpoint()

    def index_partition(batches: Batches) -> Batches:
        for block_id, block in enumerate(_build_posting_blocks(batches, block_bytes)):
            yield _block_to_sorted_runs(
                block, n_shards, run=TaskContext.get().partitionId() << 32 | block_id
            )

    columns = (
        coalesce(name, lit("")).alias(name) for name in ("lang", "source", "text")
    )
    with limit_arrow_batch_bytes(docs.sparkSession, _SLICE_BYTES):
        pages = checkpoint.store(
            docs.select(*columns).mapInArrow(index_partition, _PAGE_SCHEMA)
        )
        n_runs = pages.select("run").distinct().count()
        while n_runs > fan_in:
            n_runs = math.ceil(n_runs / fan_in)
            pages = checkpoint.store(_merge_runs(n_runs, pages, min_docs=1))
        pages = checkpoint.store(_merge_runs(1, pages, min_docs))
    entries = pages.select("lang", inline(arrays_zip("terms", "n_docs", "counts")))
    return entries.select(
        "lang", col("terms").cast("string").alias("term"), "n_docs", "counts"
    )


def _build_posting_blocks(batches: Batches, block_bytes: int) -> Iterator[pa.Table]:
    """Build postings from the texts, yielding a block whenever they reach ``block_bytes``."""
    block = []
    for batch in batches:
        for docs in iter_row_slices(batch, "text", min(_SLICE_BYTES, block_bytes)):
            block.append(_postings(docs))
            if sum(postings.nbytes for postings in block) >= block_bytes:
                yield pa.concat_tables(block)
                block = []
    if block:
        yield pa.concat_tables(block)


def _postings(docs: pa.RecordBatch) -> pa.Table:
    """Compute ``count`` and ``n_docs``, grouped by term, language and source."""
    docs = docs.sort_by([("lang", "ascending"), ("source", "ascending")])
    texts = docs["text"].cast(pa.string())
    _, offsets, data = texts.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(_NORMALIZATION_TABLE))
    tokens = pc.ascii_split_whitespace(
        pa.StringArray.from_buffers(len(texts), offsets, normalized)
    )
    terms = tokens.flatten().view(pa.binary()).dictionary_encode()

    # Sorting makes a term's occurrences contiguous per document and per (lang, source) group.
    codes = terms.indices.to_numpy().astype(np.int64)
    occurrences = codes << 32 | tokens.value_parent_indices().to_numpy()
    occurrences = np.sort(occurrences[codes != pc.index(terms.dictionary, b"").as_py()])
    term = occurrences >> 32
    doc = occurrences & 0xFFFFFFFF
    lang, source = (
        docs[name].cast(pa.string()).dictionary_encode() for name in ("lang", "source")
    )
    group_starts = _starts(
        term, lang.indices.to_numpy()[doc], source.indices.to_numpy()[doc]
    )
    is_new_doc = np.diff(occurrences, prepend=-1) != 0
    return pa.table(
        {
            "lang": lang.take(doc[group_starts]),
            "source": source.take(doc[group_starts]),
            "term": terms.from_arrays(
                term[group_starts].astype(np.int32), terms.dictionary
            ),
            "count": np.diff(group_starts, append=len(occurrences)).astype(np.int32),
            "n_docs": np.add.reduceat(is_new_doc, group_starts, dtype=np.int32),
        }
    )


def _block_to_sorted_runs(block: pa.Table, n_shards: int, run: int) -> pa.RecordBatch:
    """Convert a block to paginated runs. Terms are sorted only here, once per distinct term."""
    block = block.unify_dictionaries()
    lang, term, source = (
        block[name].combine_chunks() for name in ("lang", "term", "source")
    )
    shards = (hash_texts(term.dictionary) % n_shards).astype(np.int32)
    vocabulary = pa.table({"shard": shards, "term": term.dictionary})
    ranks = np.argsort(
        pc.sort_indices(vocabulary, [("shard", "ascending"), ("term", "ascending")])
    )
    keys = (
        lang.indices.to_numpy() * np.int64(len(ranks)) + ranks[term.indices.to_numpy()]
    )
    keys = keys * len(source.dictionary) + source.indices.to_numpy()

    order = np.argsort(keys)
    posting_starts = _starts(keys[order])
    entry_starts = _starts(
        keys[order[posting_starts]] // max(len(source.dictionary), 1)
    )
    counts = np.add.reduceat(
        block["count"].to_numpy()[order], posting_starts, dtype=np.int64
    )
    n_docs = np.add.reduceat(
        block["n_docs"].to_numpy()[order], posting_starts[entry_starts], dtype=np.int64
    )
    sources = source.take(order[posting_starts]).dictionary_decode()
    by_source = pa.MapArray.from_arrays(
        np.append(entry_starts, len(posting_starts)), sources, counts
    )

    lang, term = (
        column.take(order[posting_starts[entry_starts]]) for column in (lang, term)
    )
    shard = shards[term.indices.to_numpy()]
    starts = _starts(shard, lang.indices.to_numpy())
    run_keys = (
        shard[starts],
        lang.take(starts).dictionary_decode(),
        np.full(len(starts), run),
    )
    columns = {"terms": term.dictionary_decode(), "n_docs": n_docs, "counts": by_source}
    return _paginate_runs(
        pa.record_batch(list(run_keys), _RUN_KEYS),
        np.diff(starts, append=len(term)),
        columns,
    )


def _paginate_runs(
    runs: pa.RecordBatch, lengths: np.ndarray, entries: dict
) -> pa.RecordBatch:
    """Split the columns of ``entries``, which hold the concatenated ``runs``, into pages."""
    run_idx, page_idx = run_indices_and_positions(-(-lengths // _PAGE_TERMS))
    sizes = np.minimum(lengths[run_idx] - page_idx * _PAGE_TERMS, _PAGE_TERMS)
    page_columns = [to_list_array(sizes, column) for column in entries.values()]
    return pa.record_batch(
        [*runs.take(run_idx).columns, *page_columns], [*_RUN_KEYS, *entries]
    )


def _merge_runs(n_runs: int, pages: DataFrame, min_docs: int) -> DataFrame:
    """Merge to at most ``n_runs`` runs per shard and language, dropping terms below ``min_docs``."""

    def merge_partition(batches: Batches) -> Batches:
        runs = itertools.groupby(_read_pages(batches), operator.itemgetter(0))
        entries = (
            (run, *entry)
            for run, keyed_pages in runs
            for entry in heap_merge((page for _, page in keyed_pages), min_docs)
        )
        return map(_write_pages, itertools.batched(entries, _TERMS_PER_BATCH))

    partitioned = spread(
        pages.withColumn("run", pmod(xxhash64("run"), lit(n_runs))), *_RUN_KEYS
    )
    return partitioned.sortWithinPartitions(*_RUN_KEYS, get("terms", 0)).mapInArrow(
        merge_partition, _PAGE_SCHEMA
    )


def heap_merge(pages: Iterable[Iterator[Entry]], min_docs: int) -> Iterator[Entry]:
    """Yield one merged entry per term found in at least ``min_docs`` documents, in term order.

    Each page must be sorted, and pages must be ordered by their first term. A page is pushed onto
    the heap only when the merge reaches that term.
    """

    def iter_sorted_entries() -> Iterator[Entry]:
        heap = []

        def pop_min() -> Entry:
            _, page_idx, entry, page = heap[0]
            if next_entry := next(page, None):
                heapq.heapreplace(heap, (next_entry[0], page_idx, next_entry, page))
            else:
                heapq.heappop(heap)
            return entry

        for page_idx, page in enumerate(pages):
            first = next(page)
            while heap and heap[0][0] <= first[0]:
                yield pop_min()
            heapq.heappush(heap, (first[0], page_idx, first, page))
        while heap:
            yield pop_min()

    for term, entries in itertools.groupby(
        iter_sorted_entries(), operator.itemgetter(0)
    ):
        _, n_docs, postings = zip(*entries)
        if sum(n_docs) >= min_docs:
            counts = {}
            for source, count in itertools.chain(*postings):
                counts[source] = counts.get(source, 0) + count
            yield term, sum(n_docs), list(counts.items())


def _read_pages(batches: Batches) -> Iterator[tuple[tuple, Iterator[Entry]]]:
    for batch in batches:
        page_columns = batch.drop_columns(_RUN_KEYS).columns
        for row_idx, run in enumerate(
            zip(*(batch[name].to_pylist() for name in _RUN_KEYS))
        ):
            terms, n_docs, by_source = (
                column[row_idx].values for column in page_columns
            )
            offsets = by_source.offsets.to_numpy()
            span = slice(offsets[0], offsets[-1])
            postings = list(
                zip(_to_list(by_source.keys[span]), _to_list(by_source.items[span]))
            )
            ranges = itertools.pairwise((offsets - offsets[0]).tolist())
            posting_lists = [postings[start:stop] for start, stop in ranges]
            yield run, zip(_to_list(terms), _to_list(n_docs), posting_lists)


def _write_pages(entries: tuple[tuple, ...]) -> pa.RecordBatch:
    runs, terms, n_docs, postings = zip(*entries)
    lengths = {run: len(list(group)) for run, group in itertools.groupby(runs)}
    sources, counts = zip(*itertools.chain(*postings))
    by_source = pa.MapArray.from_arrays(
        sizes_to_offsets(list(map(len, postings))), sources, counts
    )
    columns = {
        "terms": pa.array(terms),
        "n_docs": pa.array(n_docs),
        "counts": by_source,
    }
    shards, langs, run_ids = zip(*lengths)
    run_keys = pa.record_batch(
        [pa.array(shards, pa.int32()), langs, run_ids], _RUN_KEYS
    )
    return _paginate_runs(run_keys, np.array(list(lengths.values())), columns)


def _to_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive rows with equal keys."""
    return np.flatnonzero(
        np.any([np.diff(key, prepend=-1) != 0 for key in keys], axis=0)
    )
