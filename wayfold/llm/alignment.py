"""Token alignment between two tokenizers, A and B, applied to the same texts.

Each tokenization is a token-by-byte incidence matrix, so ``A @ B.T`` gives the overlapping tokens.
Token boundaries shared by both tokenizers delimit alignment groups, and the product of the two
token-by-group incidence matrices links tokens in the same group. These links enable distillation
between models with different vocabularies.

No text is shuffled. Within a slice of texts, each distinct chunk is aligned only once.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    get,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    when,
)

from wayfold.llm.batches import (
    sliced_udf,
    to_list_array,
    sizes_to_offsets,
    limit_arrow_batch_bytes,
)
from wayfold.llm.sparse import Csr
from wayfold.llm.vocabularies import (
    ByteLevelVocabulary,
    PieceVocabulary,
    Vocabulary,
    split_into_chunks,
)
from wayfold.operators.hot_keys import join_summary
from wayfold.sources.scratch import materialize

# Broadcasting this many pairs with their counts takes about 30 MB.
MAX_BROADCAST_PAIRS = 500_000

# Alignment uses about 50 bytes of memory per byte of text.
_SLICE_BYTES = 2 << 20
_ID_BITS = 32
_SUMMARY_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, n_overlaps bigint, n_links bigint, groups string, "
    "pairs array<bigint>, times array<bigint>"
)
_TOKENS_SCHEMA = (
    "ids_a array<int>, ids_b array<int>, groups_a array<bigint>, groups_b array<bigint>, "
    "overlaps array<struct<a: bigint, b: bigint, n_bytes: bigint>>"
)


class Aligner:
    """Aligns the tokens of two vocabularies, each encoding the full ``text`` with a leading space.

    A text has no tokens if it is null, empty, or does not round-trip byte for byte through both
    vocabularies. Each input row produces one output row and only ``doc_id`` is passed through, so
    ids may be null or duplicated, and an empty table returns no rows. Aligning a text takes about
    50 times its size in memory.
    """

    def __init__(self, a: Vocabulary | None = None, b: Vocabulary | None = None):
        self.a = a or ByteLevelVocabulary()
        self.b = b or PieceVocabulary()

    def tokens(self, docs: DataFrame) -> DataFrame:
        """Return each side's token ids, each token's group, and the ``overlaps`` between sides.

        An overlap holds two zero-based token positions, ``a`` and ``b``, and the shared byte count.
        """
        aligned = sliced_udf(self._tokens, _TOKENS_SCHEMA, _SLICE_BYTES // 4)(
            _text_bytes()
        )
        return docs.select("doc_id", aligned.alias("aligned")).select(
            "doc_id", "aligned.*"
        )

    def summaries(self, docs: DataFrame) -> DataFrame:
        """Return each text's shared-group links and its token, group, overlap and link counts.

        ``groups`` formats the ids as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds the distinct linked id
        pairs, packed as ``a_id * 2^32 + b_id``, and ``times`` holds the link count of each pair.
        """
        aligned = sliced_udf(self._summaries, _SUMMARY_SCHEMA, _SLICE_BYTES)(
            _text_bytes()
        )
        return docs.select("doc_id", aligned.alias("aligned")).select(
            "doc_id", "aligned.*"
        )

    def _encoded(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, pa.ListArray, pa.ListArray]:
        """Return each text's indices into the distinct chunks, and those chunks' ids in A and B."""
        chunks = split_into_chunks(texts)
        encoded = chunks.flatten().dictionary_encode()
        token_ids = [
            vocabulary.encode(encoded.dictionary) for vocabulary in (self.a, self.b)
        ]
        is_lossless = np.all(
            [ids.value_lengths().to_numpy() > 0 for ids in token_ids], axis=0
        )
        codes = encoded.indices.to_numpy()
        text_idx = chunks.value_parent_indices().to_numpy()
        has_tokens = (
            np.bincount(text_idx[~is_lossless[codes]], minlength=len(texts)) == 0
        )
        chunk_idx = (np.cumsum(is_lossless) - 1)[codes[has_tokens[text_idx]]]
        sizes = chunks.value_lengths().to_numpy() * has_tokens
        return to_list_array(sizes, chunk_idx), *(
            ids.filter(is_lossless) for ids in token_ids
        )

    def _tokens(self, texts: pa.Array) -> pa.Array:
        chunks, *per_chunk = self._encoded(texts)
        per_chunk = (ids.take(chunks.flatten()) for ids in per_chunk)
        per_text = [
            pa.ListArray.from_arrays(ids.offsets.take(chunks.offsets), ids.values)
            for ids in per_chunk
        ]
        return _as_struct(_Alignment(self, *per_text).tokens())

    def _summaries(self, texts: pa.Array) -> pa.Array:
        chunks, ids_a, ids_b = self._encoded(texts)
        alignment = _Alignment(self, ids_a, ids_b)
        chunk_idx = chunks.flatten().to_numpy()
        text_idx = chunks.value_parent_indices().to_numpy()
        shape = (len(texts), len(ids_a))
        chunk_counts = Csr.of_entries(text_idx, chunk_idx, 1, shape)
        pairs, links = alignment.id_pairs()
        links = chunk_counts @ links
        groups = to_list_array(
            chunks.value_lengths().to_numpy(), alignment.written().take(chunk_idx)
        )
        return _as_struct(
            {
                name: chunk_counts.times(sizes)
                for name, sizes in alignment.sizes().items()
            }
            | {
                "n_links": links.times(np.ones(len(pairs), np.int64)),
                "groups": pc.binary_join(groups, ";"),
                "pairs": to_list_array(links.sizes, pairs[links.columns]),
                "times": to_list_array(links.sizes, links.values),
            }
        )


def pair_counts(summaries: DataFrame) -> DataFrame:
    """Compute the document frequency ``n_docs`` of each linked ``pair`` of ``a_id`` and ``b_id``.

    ``is_best`` flags the most frequent pair for each ``a_id``, including ties.
    """
    pair = col("pair")
    id_cols = {
        "a_id": shiftright(pair, _ID_BITS),
        "b_id": pair.bitwiseAND(2**_ID_BITS - 1),
    }
    exploded = summaries.select(explode("pairs").alias("pair"))
    counts = materialize(
        exploded.groupBy(pair).agg(count("*").alias("n_docs"))
    ).withColumns(id_cols)
    max_counts = counts.groupBy("a_id").agg(F.max("n_docs").alias("highest"))
    is_best = (col("n_docs") == col("highest")).alias("is_best")
    return join_summary(counts, max_counts, "a_id").select(
        pair, *id_cols, "n_docs", is_best
    )


def with_link_support(
    summaries: DataFrame, max_broadcast: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace the links in :meth:`Aligner.summaries` with their corpus-wide support statistics.

    ``n_best`` counts a row's links whose pair is flagged ``is_best`` by :func:`pair_counts` over
    all rows, and ``count_sum`` sums ``n_docs`` over all of the row's links. Up to ``max_broadcast``
    of the most frequent pairs (the hot keys) are broadcast. The rest use a regular join, so the
    limit does not affect the result.
    """
    with limit_arrow_batch_bytes(summaries.sparkSession, _SLICE_BYTES):
        indexed = materialize(
            summaries.withColumn("row_no", monotonically_increasing_id())
        )
    counts = materialize(pair_counts(indexed).select("pair", "n_docs", "is_best"))
    links = indexed.select(
        "row_no", "times", posexplode("pairs").alias("place", "pair")
    )
    links = links.select("row_no", "pair", get("times", "place").alias("times"))
    if (n_pairs := counts.count()) <= max_broadcast:
        links_with_counts = links.join(broadcast(counts), "pair")
    else:
        # Even with approximation error, at most twice this fraction of pairs exceeds the quantile.
        fraction = max_broadcast / n_pairs / 2
        is_hot = (
            col("n_docs")
            > counts.approxQuantile("n_docs", [1 - fraction], fraction / 2)[0]
        )
        hot_pairs = broadcast(counts.where(is_hot))
        cold_links = links.join(hot_pairs, "pair", "left_anti").join(
            counts.where(~is_hot), "pair"
        )
        links_with_counts = links.join(hot_pairs, "pair").union(cold_links)
    support = links_with_counts.groupBy("row_no").agg(
        F.sum(when(col("is_best"), col("times"))).alias("n_best"),
        F.sum(col("times") * col("n_docs")).alias("count_sum"),
    )
    enriched = indexed.drop("pairs", "times").join(support, "row_no", "left")
    return enriched.drop("row_no").fillna(0, ["n_best", "count_sum"])


class _Alignment:
    """Token alignment for a batch of strings, concatenated along a single byte axis."""

    def __init__(self, aligner: Aligner, ids_a: pa.ListArray, ids_b: pa.ListArray):
        self._lists = ids_a, ids_b
        self._ids = a, b = [ids.flatten().to_numpy() for ids in self._lists]
        self._overlaps = overlaps = (
            Csr.of_runs(aligner.a.lengths[a]) @ Csr.of_runs(aligner.b.lengths[b]).T
        )
        # An overlap starts a new group if it is the first overlap of both its tokens.
        coords = overlaps.rows, overlaps.columns
        is_start = np.all([np.diff(idx, prepend=-1) > 0 for idx in coords], axis=0)
        sizes = (
            np.diff(idx[is_start], append=len(ids))
            for idx, ids in zip(coords, self._ids)
        )
        self._members = list(map(Csr.of_runs, sizes))
        # Start offsets of each string's tokens, groups and overlaps.
        self._first_tokens = [
            sizes_to_offsets(ids.value_lengths().to_numpy()) for ids in self._lists
        ]
        self._first_groups = np.searchsorted(
            self._members[0].bounds, self._first_tokens[0]
        )
        self._first_overlaps = overlaps.bounds[self._first_tokens[0]]

    def sizes(self) -> dict[str, np.ndarray]:
        """Return the token, group and overlap counts of each string."""
        offsets = [*self._first_tokens, self._first_groups, self._first_overlaps]
        return dict(
            zip(["n_a", "n_b", "n_groups", "n_overlaps"], map(np.diff, offsets))
        )

    def tokens(self) -> dict[str, pa.Array]:
        """Build the :meth:`Aligner.tokens` columns, with per-string token and group indices."""

        def to_local_indices(
            indices: np.ndarray, base_offsets: np.ndarray, offsets: np.ndarray
        ):
            return indices - np.repeat(base_offsets[:-1], np.diff(offsets))

        groups = [
            to_list_array(
                np.diff(offsets),
                to_local_indices(members.rows, self._first_groups, offsets),
            )
            for members, offsets in zip(self._members, self._first_tokens)
        ]
        sides = zip(
            "ab", (self._overlaps.rows, self._overlaps.columns), self._first_tokens
        )
        positions = {
            side: to_local_indices(*args, self._first_overlaps) for side, *args in sides
        }
        overlaps = _as_struct(positions | {"n_bytes": self._overlaps.values})
        columns = [
            *self._lists,
            *groups,
            to_list_array(np.diff(self._first_overlaps), overlaps),
        ]
        return dict(
            zip(["ids_a", "ids_b", "groups_a", "groups_b", "overlaps"], columns)
        )

    def id_pairs(self) -> tuple[np.ndarray, Csr]:
        """Return the distinct linked id pairs and a string-by-pair matrix of link counts.

        Duplicate tokens in a group are aggregated before the matrix product. A long run of one
        character may have no shared token boundary, which produces too many links to enumerate.
        """
        (a, b), (members_a, members_b) = self._ids, self._members
        parent_idx = self._lists[0].value_parent_indices().to_numpy()
        key_codes, keys = pd.factorize(parent_idx << _ID_BITS | a)
        counts_a = Csr.of_entries(
            key_codes, members_a.rows, 1, (len(keys), len(members_a))
        )
        counts_b = Csr.of_entries(
            members_b.rows, b, 1, (len(members_b), b.max(initial=0) + 1)
        )
        links = counts_a @ counts_b
        string_idx, a_id = np.divmod(keys[links.rows], 1 << _ID_BITS)
        pair_codes, pairs = pd.factorize(a_id << _ID_BITS | links.columns, sort=True)
        shape = len(self._lists[0]), len(pairs)
        return pairs, Csr.of_entries(string_idx, pair_codes, links.values, shape)

    def written(self) -> pa.Array:
        """Serialize each string's alignment groups as text."""
        sides = (
            pc.binary_join(
                to_list_array(members.sizes, pa.array(ids).cast(pa.string())), ","
            )
            for members, ids in zip(self._members, self._ids)
        )
        groups = pc.binary_join_element_wise(*sides, "|")
        return pc.binary_join(to_list_array(np.diff(self._first_groups), groups), ";")


def _text_bytes() -> Column:
    return col("text").cast("binary")


def _as_struct(fields: dict) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
