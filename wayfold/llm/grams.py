"""Count token n-grams and join texts to n-gram tables.

An n-gram is stored as its tokens joined by spaces. Hashes are used only for bucketing and
prefiltering; counts and joins always use the n-gram itself as the key. N-grams are pre-aggregated
map-side and shuffled as packed batches (see :mod:`~wayfold.llm.parcels`).
"""

import dataclasses
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    ceil,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from wayfold.llm.batches import (
    run_indices_and_positions,
    sizes_to_offsets,
    iter_row_slices,
)
from wayfold.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    Batches,
    BucketPartitioner,
    batch_by_size,
    unpack_by_key,
    release_memory,
    hash_to_slots,
)
from wayfold.session import task_count
from wayfold.sources.scratch import materialize

# End-of-text marker. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
# Slices are smaller than usual because each token needs several numbers in memory.
SLICE_BYTES = 3 << 20

# A token takes at least two bytes, so this bounds the number of distinct n-grams per bucket.
_TEXT_BYTES_PER_BUCKET = 4 << 20
_ROW_BYTES = 16
_VALUES_PER_JOIN = 6_000_000
# The bitmap size used by Spark's built-in bitmap functions.
_PAGE_BITS = 32_768
_SIEVE_PAGES_PER_BUCKET = 128
_MAX_SIEVE_PAGES = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Tokens:
    """Tokenized texts in a circular array. Each end token also marks the start of the next text."""

    def __init__(self, texts: pa.Array):
        tokens = _tokens(texts)
        encoded = tokens.values.dictionary_encode()
        self.n_texts = len(texts)
        self.text_no = tokens.value_parent_indices().to_numpy().astype(np.int32)
        self.words = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self._hashes = _hash_words(self.words)[self.codes]
        self._is_end = self.codes == pc.index(self.words, END_TOKEN).as_py()

    def __len__(self) -> int:
        return len(self.codes)

    def hashes(self, ends: np.ndarray, length: int) -> np.ndarray:
        """Return the hashes of the n-grams ending at the given positions."""
        token_hashes = (
            self._hashes.take(ends - lag, mode="wrap") for lag in range(length)
        )
        return sum(
            hashes * _position_multiplier(lag)
            for lag, hashes in enumerate(token_hashes)
        )

    def in_one_text(self, ends: np.ndarray, length: int) -> np.ndarray:
        """Return the end positions whose n-gram of this length does not cross a text boundary."""
        for lag in range(1, length - 1):
            ends = ends[~self._is_end.take(ends - lag, mode="wrap")]
        return ends

    def tally(
        self, ends: np.ndarray, length: int, row_nos: np.ndarray | None = None
    ) -> pa.Table:
        """Count each ``gram`` ending at ``ends`` as ``times``, per text if ``row_nos`` is given.

        N-grams that collide in the upper 32 bits of ``hash`` may yield several partial counts.
        """
        sorted_keys = np.sort(
            self.hashes(ends, length) >> 32 << 32 | ends.astype(np.uint64)
        )
        ends = (sorted_keys & 0xFFFFFFFF).astype(np.int64)
        codes = [
            self.codes.take(ends - lag, mode="wrap") for lag in reversed(range(length))
        ]
        id_cols = {} if row_nos is None else {"row_no": row_nos[self.text_no[ends]]}
        changes = [
            np.diff(key, prepend=np.int32(-1)) != 0
            for key in (*codes, *id_cols.values())
        ]
        run_starts = np.flatnonzero(np.any(changes, axis=0))
        words = (self.words.take(column[run_starts]) for column in codes)
        columns = {
            "hash": sorted_keys[run_starts],
            "gram": pc.binary_join_element_wise(*words, " "),
            "times": np.diff(run_starts, append=len(ends)).astype(np.int32),
        }
        return pa.table(
            columns | {name: column[run_starts] for name, column in id_cols.items()}
        )


@dataclasses.dataclass(frozen=True)
class Sieve:
    """A size-bounded, single-hash Bloom filter of n-grams. False positives rise as it fills."""

    bits: np.ndarray

    @classmethod
    def of(cls, ngrams: DataFrame, n_buckets: int) -> "Sieve":
        """Build a filter on the ``gram`` column of a table counted in ``n_buckets`` buckets."""
        n_pages = min(_SIEVE_PAGES_PER_BUCKET * n_buckets, _MAX_SIEVE_PAGES)

        def locate_bits(batches: Batches) -> Batches:
            for batch in batches:
                slots = hash_to_slots(_hash_ngrams(batch), n_pages * _PAGE_BITS)
                yield pa.record_batch(
                    list(np.divmod(slots, _PAGE_BITS)), ["page", "place"]
                )

        slots = ngrams.select("gram").mapInArrow(
            locate_bits, "page bigint, place bigint"
        )
        pages = (
            slots.groupBy("page")
            .agg(bitmap_construct_agg("place").alias("bits"))
            .toArrow()
        )
        bits = np.zeros((n_pages, _PAGE_BITS // 8), np.uint8)
        for page in pages.to_pylist():
            bits[page["page"]] = np.frombuffer(page["bits"], np.uint8)
        return cls(bits.ravel())

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes whose n-gram may be in the table."""
        slots = hash_to_slots(hashes, 8 * len(self.bits))
        return (self.bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def map_tokens(
    texts: DataFrame, func: Callable[[Tokens, pa.RecordBatch], pa.Table], schema: str
) -> DataFrame:
    """Tokenize ``text`` in slices and apply ``func`` to each slice's :class:`Tokens` and rows."""

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for rows in iter_row_slices(batch, "text", SLICE_BYTES):
                yield from func(Tokens(rows["text"]), rows).to_batches()
        release_memory()

    return texts.mapInArrow(process_partition, schema)


def estimate_bucket_count(texts: DataFrame) -> int:
    """Estimate how many buckets the n-grams of ``text`` need so that each fits in task memory."""
    n_bytes = texts.agg(zeroifnull(F.sum(octet_length("text") + _ROW_BYTES))).first()[0]
    return n_bytes // _TEXT_BYTES_PER_BUCKET + 1


def count_ngrams(
    texts: DataFrame,
    lengths: Sequence[int],
    min_count: int,
    n_buckets: int,
    prefilter: Sieve | None = None,
) -> DataFrame:
    """Return the ``count`` of each ``gram`` for consecutive ``lengths``, in one pass over ``text``.

    Keeps all unigrams, and longer n-grams that occur at least ``min_count`` times. The prefix and
    suffix of a frequent n-gram are at least as frequent, so a ``prefilter`` of the frequent
    (n-1)-grams prunes most other candidates before counting.
    """
    partitioner = BucketPartitioner(n_buckets, ("gram",), _hash_ngrams)

    def count_and_pack(tokens: Tokens, _: pa.RecordBatch) -> pa.Table:
        is_candidate = np.ones(len(tokens), bool)
        partial_counts = []
        if prefilter:
            is_candidate = prefilter.passes(
                tokens.hashes(np.arange(len(tokens)), lengths[0] - 1)
            )
        for length in lengths:
            is_candidate &= np.roll(is_candidate, 1)
            ends = tokens.in_one_text(np.flatnonzero(is_candidate), length)
            partial_counts.append(tokens.tally(ends, length))
        return pack_ngram_counts(partial_counts, n_buckets)

    def filter_frequent(counts: pa.Table) -> pa.Table:
        is_unigram = pc.invert(pc.match_substring(counts["gram"], " "))
        counts = counts.filter(
            pc.or_(is_unigram, pc.greater_equal(counts["times"], min_count))
        )
        return counts.rename_columns({"times": "count"})

    return partitioner.totals(
        map_tokens(texts, count_and_pack, PACKED_BATCH_SCHEMA),
        "gram string, count bigint",
        filter_frequent,
    )


def pack_ngram_counts(counts: list[pa.Table], n_buckets: int) -> pa.Table:
    """Pack the results of :meth:`Tokens.tally` into batches for shuffling by n-gram bucket."""
    rows = pa.concat_tables(counts)
    partitioner = BucketPartitioner(n_buckets, ("gram",), _hash_ngrams)
    return partitioner.packed(rows.drop_columns("hash"), rows["hash"].to_numpy())


def sum_ngram_terms(
    packed_counts: DataFrame, terms: DataFrame, n_buckets: int
) -> DataFrame:
    """Sum the ``terms`` of each text's n-grams by ``row_no``, weighted by occurrence count.

    ``terms`` has a ``gram`` column and double columns. ``packed_counts`` holds materialized
    per-text counts. A bucket skewed by a very common n-gram is joined in several parts.
    """
    value_cols = [name for name in terms.columns if name != "gram"]
    build_partitioner = BucketPartitioner(n_buckets, ("gram",), _hash_ngrams)
    probe_partitioner = BucketPartitioner(n_buckets, ("gram", "row_no"), _hash_ngrams)
    result_partitioner = BucketPartitioner(n_buckets, ("row_no",), _hash_row_numbers)

    def pack_terms(batches: Batches) -> Batches:
        for chunk in batch_by_size(batches):
            hashes = np.concatenate(list(map(_hash_ngrams, chunk)))
            yield from build_partitioner.packed(
                pa.Table.from_batches(chunk), hashes
            ).to_batches()
        release_memory()

    def join_terms(batches: Batches) -> Iterator[pa.Table]:
        lookup_key = lookup = None
        for (*partition_key, is_probe), chunks in unpack_by_key(
            batches, "bucket", "part", "is_asked"
        ):
            if not is_probe:
                lookup_key, lookup = partition_key, build_partitioner.merged(chunks)
            elif partition_key == lookup_key:
                for counts in chunks:
                    indices = pc.index_in(counts["gram"], lookup["gram"])
                    counts, indices = (
                        counts.filter(indices.is_valid()),
                        indices.drop_null(),
                    )
                    products = (
                        pc.multiply(lookup[c].take(indices), counts["times"])
                        for c in value_cols
                    )
                    yield pa.table(
                        [counts["row_no"], *products], ["row_no", *value_cols]
                    )

    def join_and_sum(batches: Batches) -> Batches:
        for sums in result_partitioner.combined(join_terms(batches)):
            # Sorted row numbers compress better.
            yield from result_partitioner.packed(
                sums.take(np.argsort(sums["row_no"]))
            ).to_batches()

    probe = (
        materialize(probe_partitioner.forwarded(packed_counts))
        if len(probe_partitioner.spans) > 1
        else packed_counts
    )
    n_parts = ceil(F.sum("n_values") / _VALUES_PER_JOIN).alias("n_parts")
    part_counts = materialize(probe.groupBy("bucket").agg(n_parts))
    probe = probe.join(part_counts, "bucket").withColumn(
        "part", pmod(xxhash64("parcel"), "n_parts")
    )
    build = build_partitioner.forwarded(
        terms.mapInArrow(pack_terms, PACKED_BATCH_SCHEMA)
    ).join(part_counts, "bucket")
    build = build.withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
    combined = build.withColumn("is_asked", lit(False)).union(
        probe.select("*", lit(True))
    )
    shuffled = combined.repartitionById(
        task_count(terms.sparkSession), expr("int(bucket + part)")
    )
    partial_sums = shuffled.sortWithinPartitions(
        "bucket", "part", "is_asked"
    ).mapInArrow(join_and_sum, PACKED_BATCH_SCHEMA)
    return result_partitioner.totals(
        partial_sums, ", ".join(["row_no bigint", *(f"{c} double" for c in value_cols)])
    )


def _tokens(texts: pa.Array) -> pa.ListArray:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    # Splitting yields an empty token after a trailing space; an empty text already yields one.
    terminator = pc.if_else(pc.equal(trimmed, ""), "", " ")
    return pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, terminator, "")
    )


def _hash_words(words: pa.StringArray) -> np.ndarray:
    terminated = pc.binary_join_element_wise(words, "", " ")
    sizes = pc.binary_length(terminated).to_numpy()
    offsets = sizes_to_offsets(sizes)
    factors = np.cumprod(np.full(sizes.max(initial=0), _HASH_MULTIPLIER))
    word_bytes = np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1])
    sums = np.add.reduceat(
        word_bytes * factors[run_indices_and_positions(sizes)[1]], offsets[:-1]
    )
    return sums ^ sums >> 29


def _position_multiplier(lag: int | np.ndarray) -> np.ndarray:
    """Return the hash multiplier for a token ``lag`` positions before the end of an n-gram."""
    return np.power(_HASH_MULTIPLIER, np.asarray(lag + 1, np.uint64))


def _hash_ngrams(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Hash each ``gram`` string, consistently with :meth:`Tokens.hashes`."""
    tokens = pc.split_pattern(
        pa.table(rows)["gram"].cast(pa.string()).combine_chunks(), " "
    )
    words = tokens.flatten().dictionary_encode()
    lengths = tokens.value_lengths().to_numpy()
    ngram_ids, positions = run_indices_and_positions(lengths)
    factors = _position_multiplier(np.arange(lengths.max()))[
        lengths[ngram_ids] - 1 - positions
    ]
    weighted_hashes = _hash_words(words.dictionary)[words.indices.to_numpy()] * factors
    return np.add.reduceat(weighted_hashes, sizes_to_offsets(lengths)[:-1])


def _hash_row_numbers(rows: pa.Table) -> np.ndarray:
    return rows["row_no"].to_numpy().astype(np.uint64) * _HASH_MULTIPLIER
