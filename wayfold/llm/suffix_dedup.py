"""Exact substring deduplication using suffix sorting (Lee et al., 2022).

A global suffix array would shuffle each byte once per window that contains it. Instead, the array
is built in buckets, and only for suffixes that are candidate duplicates:

1. Each block of whole documents emits the anchors of its windows. A window whose anchor occurs
   only once in the corpus cannot be a duplicate and is filtered out.
2. The remaining windows are shuffled, as pieces (runs of windows), to their anchor's bucket.
3. Each bucket runs a deep-shallow sort on its suffixes, making duplicates adjacent. All but the
   earliest occurrence are sent back to their blocks, which remove them.

Hashes only select and group candidates; every removal is verified by a byte comparison. Pieces are
deduplicated within their block and again on arrival in the bucket. To handle skew, anchors found
in many blocks are salted: each range of blocks gets its own bucket, and only the earliest
occurrences are forwarded to the anchor's bucket. An anchor with very many distinct pieces, such as
one at the edge of a common line, is partitioned by the hash of each window instead.
"""

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    length,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from wayfold.llm.anchors import Pieces, split_at_anchors
from wayfold.llm.batches import (
    to_list_array,
    run_indices_and_positions,
    sizes_to_offsets,
)
from wayfold.llm.corpus import text_or_empty
from wayfold.llm.deep_shallow import WORD_BYTES
from wayfold.operators.hot_keys import join_summary
from wayfold.session import task_count
from wayfold.sources.scratch import materialize

_GROUPS_PER_TASK = 4
_ROW_BYTES = 32
_BLOCKS_PER_SALT = 256
# This many rows for a single anchor take about 3 MB.
_MAX_WINDOW_REPORTS = 1 << 16
_ANCHOR_SCHEMA = (
    "anchor bigint, block int, recurs boolean, n_further bigint, variety bigint"
)
# A run of windows beginning at ``start`` in a ``block``. Null ``bytes`` marks confirmed duplicates.
_RUN_SCHEMA = "anchor bigint, salt int, doc_id bigint, block int, start bigint, size bigint, bytes binary"
_REPEAT_COLUMNS = ["block", "start", "size"]
_RESULT_SCHEMA = (
    "doc_id bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 100, block_bytes: int = 2 << 20, crowd_bits: int = 12
) -> DataFrame:
    """Remove from each UTF-8 text every span of ``window`` bytes that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by offset within the text. Windows may overlap,
    never span two texts, and are matched against the original input. Null ids sort last, and ties
    on id are broken deterministically. A null text is treated as empty.

    Returns one row per row of ``docs``: ``doc_id``, the maximal ``removed`` byte ranges, and the
    ``kept`` bytes, which may split a multi-byte character. Other columns are dropped, and empty
    input produces no rows. Processing a text takes about 20 times its size in memory.

    Each task processes about ``block_bytes`` of text at a time. Anchors with more than about
    2^``crowd_bits`` distinct pieces are partitioned by window. Neither setting affects the result.
    """
    if window < WORD_BYTES:
        raise ValueError(
            f"a window must have at least {WORD_BYTES} bytes, not {window}"
        )
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(length("text").cast("long") + _ROW_BYTES)).first()[0] or 0
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        _GROUPS_PER_TASK * task_count(docs.sparkSession),
    )
    # Blocks are digest ranges, so rows with the same id keep their order for any block count.
    hashed = texts.withColumn(
        "digest", shiftrightunsigned(xxhash64("doc_id", "text"), 32)
    )
    block = shiftright(col("digest") * n_blocks, 32).cast("int")
    blocks = _dealt_in_turn(hashed.withColumn("block", block), "block")

    def emit_anchor_stats(rows: pa.Table) -> pa.Table:
        return _TextBlock(rows, window).anchors(crowd_bits)

    def emit_runs(rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        return _TextBlock(rows, window).runs(shared_anchors)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _sort_bucket(batches, window, 8 * block_bytes):
            yield from table.to_batches()

    def remove_spans(rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        return _TextBlock(rows, window).without(duplicates)

    shared = _find_shared_anchors(
        blocks.applyInArrow(emit_anchor_stats, _ANCHOR_SCHEMA), n_blocks, 2**crowd_bits
    )
    runs = blocks.cogroup(_dealt_in_turn(shared, "block")).applyInArrow(
        emit_runs, _RUN_SCHEMA
    )
    bucket = (
        pmod(coalesce("anchor", "block"), n_blocks) + zeroifnull("salt")
    ) % n_blocks
    for _ in ("with salts", "without"):
        buckets = _dealt_in_turn(
            runs.withColumn("bucket", bucket.cast("int")), "bucket"
        )
        runs = buckets.applyInArrow(find_duplicates, _RUN_SCHEMA)
    return blocks.cogroup(
        _dealt_in_turn(runs.select(*_REPEAT_COLUMNS), "block")
    ).applyInArrow(remove_spans, _RESULT_SCHEMA)


def _find_shared_anchors(
    anchor_stats: DataFrame, n_blocks: int, crowd: int
) -> DataFrame:
    """Return each block's non-unique anchors, with ``is_crowded`` and ``is_common`` skew flags.

    An anchor has at most one row per block. With few blocks, a window function aggregates them in
    one shuffle. Otherwise a group-by and join avoids sending all of an anchor's rows to one task.
    """
    aggs = {
        "n_holders": F.count("*"),
        "recurs_anywhere": F.max("recurs"),
        "all_variety": bit_or("variety"),
        "all_further": F.sum("n_further"),
    }
    is_shared = (col("n_holders") > 1) | col("recurs_anywhere")
    if n_blocks <= _MAX_WINDOW_REPORTS:
        anchor_window = Window.partitionBy("anchor")
        window_aggs = {name: agg.over(anchor_window) for name, agg in aggs.items()}
        shared = anchor_stats.withColumns(window_aggs).where(is_shared)
    else:
        anchor_stats = materialize(anchor_stats)
        anchors = anchor_stats.groupBy("anchor").agg(
            *(aggs[name].alias(name) for name in aggs)
        )
        shared = join_summary(anchor_stats, anchors.where(is_shared), "anchor")
    # The sketch estimates distinct pieces across blocks; the count covers those within each block.
    is_crowded = (col("all_variety") == crowd - 1) | (col("all_further") >= crowd)
    is_common = col("n_holders") > _BLOCKS_PER_SALT
    skew_flags = is_crowded.alias("is_crowded"), is_common.alias("is_common")
    return shared.select("block", "anchor", *skew_flags)


def _dealt_in_turn(rows: DataFrame, number: str) -> GroupedData:
    """Partition equal-sized groups round-robin. Hashing would give some tasks twice the load."""
    return rows.repartitionById(task_count(rows.sparkSession), number).groupBy(number)


class _TextBlock:
    """The texts of one block, concatenated in a deterministic order."""

    def __init__(self, rows: pa.Table, window: int):
        rows = _sort_table(rows, "doc_id", "digest", "text")
        self._number = rows["block"][0]
        self._ids = rows["doc_id"]
        self._window = window
        self._data, self._bounds = _concat_bytes(rows["text"])

    def anchors(self, crowd_bits: int) -> pa.Table:
        """Return, per anchor, whether it ``recurs`` here and its distinct piece count minus one.

        ``variety`` is a Flajolet-Martin sketch of the anchor's pieces: each contributes the lowest
        set bit of its hash, so it takes about 2^n distinct pieces to set all of the n lowest bits.
        """
        pieces, recurring = split_at_anchors(self._data, self._bounds, self._window)
        anchors, anchor_idx, counts = np.unique(
            pieces.anchors, return_inverse=True, return_counts=True
        )
        hashes = pieces.hashes()
        sketches = np.zeros(len(anchors), np.int64)
        np.bitwise_or.at(sketches, anchor_idx, hashes & -hashes & (2**crowd_bits - 1))
        n_distinct = np.bincount(
            anchor_idx[~pd.Index(hashes).duplicated()], minlength=len(anchors)
        )
        return pa.table(
            {
                "anchor": anchors,
                "block": pa.repeat(self._number, len(anchors)),
                "recurs": (counts > 1) | _isin(anchors, recurring),
                "n_further": n_distinct - 1,
                "variety": sketches,
            }
        )

    def runs(self, shared: pa.Table) -> pa.Table:
        """Return the pieces with a shared anchor, omitting the bytes of in-block duplicates."""
        pieces, _ = split_at_anchors(self._data, self._bounds, self._window)
        pieces = pieces[_isin(pieces.anchors, shared["anchor"].to_numpy())]
        is_duplicate = pieces.repeats()
        duplicates = [pieces[is_duplicate]]
        pieces = pieces[~is_duplicate]

        def has_flag(flag: str, candidates: Pieces) -> np.ndarray:
            return _isin(
                candidates.anchors, shared.filter(shared[flag])["anchor"].to_numpy()
            )

        is_crowded = has_flag("is_crowded", pieces)
        windows = pieces[is_crowded].cut(1)
        is_duplicate = windows.repeats()
        duplicates.append(windows[is_duplicate])
        pieces = pieces[~is_crowded]
        windows = windows[~is_duplicate]
        rekeyed = dataclasses.replace(windows, anchors=windows.hashes())
        tables = [
            self._with_bytes(pieces, salted=has_flag("is_common", pieces)),
            self._with_bytes(rekeyed, salted=has_flag("is_common", windows)),
            *map(self._without_bytes, duplicates),
        ]
        return pa.concat_tables(tables, promote_options="default")

    def without(self, duplicates: pa.Table) -> pa.Table:
        """Return each text's removed ranges and remaining bytes, given all duplicate windows."""
        duplicates = _sort_table(duplicates, "start")
        starts = duplicates["start"].to_numpy()
        ends = starts + duplicates["size"].to_numpy() + self._window - 1
        starts, ends, text_idx = _merged(starts, ends, self._text_at(starts))

        # Split at both text and removed-range boundaries, then keep alternate segments.
        offsets = np.sort(
            np.concatenate([self._bounds[:-1], starts, ends, self._bounds[1:]])
        ).tolist()
        segments = (
            self._data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        counts = np.bincount(text_idx, minlength=len(self._ids))
        deduped_texts = [
            b"".join(next(segments) for _ in range(count + 1)) for count in counts
        ]
        ranges = [starts - self._bounds[text_idx], ends - self._bounds[text_idx]]
        removed = to_list_array(
            counts, pa.StructArray.from_arrays(ranges, ["start", "end"])
        )
        return pa.table(
            {"doc_id": self._ids, "removed": removed, "kept": deduped_texts}
        )

    def _text_at(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, starts, "right") - 1

    def _with_bytes(self, pieces: Pieces, salted: np.ndarray) -> pa.Table:
        salts = np.full(len(salted), self._number.as_py() // _BLOCKS_PER_SALT, np.int32)
        return pa.table(
            {
                "anchor": pieces.anchors,
                "salt": pa.array(salts, mask=~salted),
                "doc_id": self._ids.take(self._text_at(pieces.starts)),
                "block": pa.repeat(self._number, len(pieces.starts)),
                "start": pieces.starts,
                "size": pieces.sizes,
                "bytes": pa.array(pieces.contents(), pa.binary()),
            }
        )

    def _without_bytes(self, pieces: Pieces) -> pa.Table:
        blocks = np.full(len(pieces.starts), self._number.as_py(), np.int32)
        return _build_repeat_table(blocks, pieces.starts, pieces.sizes)


def _sort_bucket(
    batches: Iterator[pa.RecordBatch], window: int, buffer_bytes: int
) -> Iterator[pa.Table]:
    """Yield a bucket's duplicate windows and the salted pieces to forward to their anchor's bucket.

    Buffered pieces are deduplicated after every ``buffer_bytes`` of input.
    """

    def to_duplicate_runs(rows: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [runs[:0], rows.select(_REPEAT_COLUMNS)], promote_options="default"
        )

    buffered, n_bytes = [], 0
    for batch in batches:
        runs = pa.table(batch).drop_columns("bucket")
        yield runs.filter(runs["bytes"].is_null())
        buffered.append(runs.filter(runs["bytes"].is_valid()))
        n_bytes += runs.nbytes
        if n_bytes > buffer_bytes:
            duplicates, unique_runs = _split_duplicate_runs(
                pa.concat_tables(buffered), window
            )
            yield to_duplicate_runs(duplicates)
            buffered, n_bytes = [unique_runs], 0
    duplicates, unique_runs = _split_duplicate_runs(pa.concat_tables(buffered), window)
    yield to_duplicate_runs(duplicates)
    salted_runs = unique_runs.filter(unique_runs["salt"].is_valid())
    yield salted_runs.set_column(1, "salt", pa.nulls(len(salted_runs), pa.int32()))

    unique_runs = unique_runs.filter(unique_runs["salt"].is_null())
    pieces = _runs_to_pieces(unique_runs, window)
    _, recurring = split_at_anchors(
        pieces.data, sizes_to_offsets(pieces.lengths), window
    )
    anchors = pd.Index(pieces.anchors)
    is_candidate = anchors.duplicated(keep=False) | anchors.isin(recurring)
    unique_runs, pieces = unique_runs.filter(is_candidate), pieces[is_candidate]
    is_duplicate = pieces.cut(1).repeats()
    piece_idx, offset = (
        column[is_duplicate] for column in run_indices_and_positions(pieces.sizes)
    )
    starts = unique_runs["start"].to_numpy()[piece_idx] + offset
    yield to_duplicate_runs(
        _build_repeat_table(unique_runs["block"].to_numpy()[piece_idx], starts, 1)
    )


def _split_duplicate_runs(runs: pa.Table, window: int) -> tuple[pa.Table, pa.Table]:
    runs = _sort_table(runs, "doc_id", "block", "start")
    is_duplicate = _runs_to_pieces(runs, window).repeats()
    return runs.filter(is_duplicate), runs.filter(~is_duplicate)


def _runs_to_pieces(runs: pa.Table, window: int) -> Pieces:
    data, offsets = _concat_bytes(runs["bytes"])
    return Pieces(
        data, window, offsets[:-1], runs["size"].to_numpy(), runs["anchor"].to_numpy()
    )


def _build_repeat_table(
    blocks: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> pa.Table:
    starts, ends, blocks = _merged(starts, starts + sizes, blocks)
    return pa.table({"block": blocks, "start": starts, "size": ends - starts})


def _merged(
    starts: np.ndarray, ends: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each range into the previous one if it overlaps or abuts it within the same group."""
    is_first = np.ones(len(starts), bool)
    extends_previous = (starts[:-1] <= starts[1:]) & (starts[1:] <= ends[:-1])
    is_first[1:] = ~extends_previous | (group_ids[1:] != group_ids[:-1])
    return starts[is_first], ends[np.roll(is_first, -1)], group_ids[is_first]


def _concat_bytes(values: pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all values and their boundary offsets."""
    combined = pa.concat_arrays(
        [pa.array([], pa.large_binary()), *values.cast(pa.large_binary()).chunks]
    )
    _, offsets, data = combined.buffers()
    return data.to_pybytes(), np.frombuffer(offsets, np.int64, len(combined) + 1)


def _sort_table(rows: pa.Table, *columns: str) -> pa.Table:
    return rows.sort_by([(column, "ascending") for column in columns])


def _isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    return pd.Index(values).isin(test_values)
