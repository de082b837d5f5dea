"""Near-duplicate detection with MinHash LSH, verifying every edge on the full shingle sets.

1. Compute a signature for each text. Texts with the same words are collapsed into one node.
2. Bucket the texts that match in a band. A bucket's first member is its centre, and all buckets
   with the same centre form one candidate group, so a pair is not compared again for each band.
3. Compare each centre with its candidate group. This is linear and links most near-duplicates.
4. Where a candidate group still has several components, compare them with each other in tiles.
   This loses no links and avoids an all-pairs comparison within a cluster of near-duplicates.

Each comparison checks the signatures first. Only the texts that pass are fetched and shuffled.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from wayfold.llm.batches import sliced_udf, limit_arrow_batch_bytes
from wayfold.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    select_kept_documents,
    row_identity,
    dedup_order,
    text_or_empty,
)
from wayfold.llm.expressions import integer_divide
from wayfold.llm.shingles import MINHASH_DTYPE, MinHashConfig, ShingleSets
from wayfold.llm.stars import star_components
from wayfold.operators.hot_keys import join_summary, prefilter_by_keys
from wayfold.operators.ordering import RangePartitionedRows
from wayfold.session import default_settings, task_count
from wayfold.sources.scratch import materialize, materialize_with_sum

DEFAULT_MINHASH_CONFIG = MinHashConfig()
TILE_BYTES = 1 << 20

# Each hash function makes its own pass over a slice, so the slice should fit in the CPU cache.
_SLICE_BYTES = 1 << 20
# Fixed overhead added to each text's size in bytes. This bounds the number of texts in a tile.
_MEMBER_BYTES = 4096


def minhash_duplicates(
    docs: DataFrame,
    config: MinHashConfig = DEFAULT_MINHASH_CONFIG,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row.

    Rows are grouped into connected components of near-duplicates. A component is identified by
    its smallest id, or null if it has none. That row is kept; among identical rows, exactly one
    is kept. A null or blank text has no shingles and forms its own component. Extra columns are
    dropped regardless of their names, and empty input returns no rows.

    There are no false positives, and a true link is missed with probability at most
    ``config.miss_chance`` (one in two million by default). A tile holds about ``tile_bytes`` of
    text per side, which does not affect the result. A longer text is processed whole and takes
    about 30 times its size in memory.
    """
    row_key, row_no = row_identity(docs)
    weight = (octet_length(text_or_empty()) + _MEMBER_BYTES).alias("weight")
    sketched = docs.select(
        row_key, row_no, weight, _minhash_sketch(text_or_empty(), config)
    )
    with limit_arrow_batch_bytes(docs.sparkSession, _SLICE_BYTES):
        sketches = materialize(
            sketched.select("row_key", "row_no", "weight", "sketch.*")
        )

    member = struct(
        col("row_no").alias("node"), "row_key", "weight", "n_shingles", "signature"
    )
    nodes = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("words_digest")
        .agg(F.min(dedup_order()).alias("first"), F.min(member).alias("member"))
        .select("words_digest", "first", "member.*")
    )
    # If the join keys differed even in nullability, the texts would be shuffled a second time.
    stored_key = row_key.cast(sketches.schema["row_key"].dataType).alias("row_key")
    texts = docs.select(stored_key, text_or_empty().alias("text"))
    with default_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        nodes = materialize(nodes)
        roots = _find_components(nodes, _Comparer(texts, config, tile_bytes))

    with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    with_roots = materialize(with_roots.select("words_digest", "first", "root"))
    leaders = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    leader_by_digest = join_summary(with_roots, leaders, "root").select(
        "words_digest", "leader"
    )
    canonical_row = coalesce("leader", dedup_order())
    return join_summary(sketches, leader_by_digest, "words_digest", "left").select(
        "row_key.doc_id",
        "n_shingles",
        canonical_row["doc_id"].alias("component_id"),
        (col("row_no") == canonical_row["row_no"]).alias("kept"),
        "row_key",
    )


def drop_minhash_duplicates(
    docs: DataFrame, config: MinHashConfig = DEFAULT_MINHASH_CONFIG
) -> DataFrame:
    """Return the rows that :func:`minhash_duplicates` keeps, with all their columns."""
    return select_kept_documents(docs, minhash_duplicates(docs, config))


def _minhash_sketch(text: Column, config: MinHashConfig) -> Column:
    """Return a struct of a text's shingle count, MinHash signature and a digest of its words."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles = ShingleSets(texts, config.shingle_words)
        normalized = (
            pc.binary_join(shingles.words, " ")
            .fill_null("")
            .cast(pa.binary())
            .to_pylist()
        )
        fields = {
            "n_shingles": shingles.sizes,
            "signature": [
                row.tobytes() for row in shingles.signatures(config.n_minima)
            ],
            "words_digest": [hashlib.sha256(words).digest() for words in normalized],
        }
        return pa.table(fields).to_struct_array().combine_chunks()

    schema = "n_shingles bigint, signature binary, words_digest binary"
    return sliced_udf(compute_sketches, schema, _SLICE_BYTES)(text).alias("sketch")


def _assign_bucket_centres(nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the distinct (``centre``, ``node``) pairs of LSH buckets with multiple members."""
    band_bytes = config.band_size * MINHASH_DTYPE.itemsize
    band_starts = sequence(lit(1), lit(config.n_bands * band_bytes), lit(band_bytes))
    bucket = xxhash64("start", substring("signature", col("start"), band_bytes)).alias(
        "bucket"
    )
    bucketed = nodes.withColumn("start", explode(band_starts)).select("node", bucket)
    shared_buckets = materialize(
        bucketed.groupBy("bucket")
        .agg(F.min("node").alias("centre"), count("*").alias("n_members"))
        .filter(col("n_members") > 1)
    )
    candidates = prefilter_by_keys(bucketed, shared_buckets, "bucket").join(
        shared_buckets, "bucket"
    )
    return candidates.select("centre", "node").distinct()


def _find_components(nodes: DataFrame, comparer: "_Comparer") -> DataFrame:
    """Return each ``node`` connected to a smaller one, with the ``root`` of its component."""
    candidate_groups = materialize(_assign_bucket_centres(nodes, comparer.resemblance))
    sketches = prefilter_by_keys(
        nodes.drop("words_digest", "first"), candidate_groups, "node"
    )
    members = materialize(candidate_groups.join(sketches, "node"))
    is_centre = col("node") == col("centre")
    label = coalesce("root", "node")

    centre_candidates = members.withColumns({"label": col("node"), "side": is_centre})
    roots = star_components(comparer.links(centre_candidates))
    non_centres = members.filter(~is_centre).join(roots, "node", "left")
    non_centres = non_centres.withColumns({"label": label, "side": label}).drop("root")
    merged_roots = star_components(comparer.links(non_centres))

    remapped = roots.join(merged_roots.toDF("root", "new_root"), "root", "left")
    return remapped.select("node", coalesce("new_root", "root").alias("root")).union(
        merged_roots
    )


class _Comparer:
    """Compares the members of candidate groups, first by signature and then by their ``texts``."""

    def __init__(self, texts: DataFrame, config: MinHashConfig, tile_bytes: int):
        self.texts = texts
        self.resemblance = config
        self.tile_bytes = tile_bytes

    def links(self, members: DataFrame) -> DataFrame:
        """Return enough edges to connect the ``label``s of near-duplicates across ``side``s."""
        config = self.resemblance

        def filter_by_signature(rows: pa.Table) -> pa.Table:
            return _TileBatch(rows, config).suspects()

        def verify_edges(rows: pa.Table) -> pa.Table:
            return _TileBatch(rows, config).spanning_links()

        layouts, n_bytes = materialize_with_sum(self._layouts(members), col("load"))
        if not n_bytes:
            return members.select("label", "label").toDF("src", "dst").limit(0)
        with_offsets = RangePartitionedRows(layouts, ["centre"]).with_running_totals(
            {"end": col("load")}
        )
        tiled = _assign_tiles(join_summary(members, with_offsets, "centre"))
        bins = self._in_bins(tiled, n_bytes)
        candidates = materialize(
            bins.applyInArrow(filter_by_signature, tiled.schema.toNullable())
        )
        texts = prefilter_by_keys(self.texts, candidates, "row_key").dropDuplicates(
            ["row_key"]
        )
        with_texts = candidates.join(texts, "row_key").drop("row_key")
        return self._in_bins(with_texts, n_bytes).applyInArrow(
            verify_edges, "src bigint, dst bigint"
        )

    def _layouts(self, members: DataFrame) -> DataFrame:
        """Compute the tile grid of each multi-sided group. All sides but the largest are probes."""
        weight = F.sum("weight")
        probe_weight = F.sum("weight") - F.max("weight")
        n_rows = ceil(probe_weight / self.tile_bytes)
        n_cols = ceil(weight / self.tile_bytes)
        return (
            members.groupBy("centre", "side")
            .agg(weight.alias("weight"))
            .groupBy("centre")
            .agg(
                max_by("side", "weight").alias("resting"),
                n_rows.alias("n_down"),
                n_cols.alias("n_across"),
                (weight * n_rows + probe_weight * n_cols).alias("load"),
            )
            .filter(col("n_down") > 0)
        )

    def _in_bins(self, tiled: DataFrame, n_bytes: int) -> GroupedData:
        """Group tiles into bins, one per Python call, since most tiles hold only two texts."""
        n_tasks = task_count(tiled.sparkSession)
        bin_bytes = min(self.tile_bytes, n_bytes // n_tasks + 1)
        binned = tiled.withColumn(
            "bin", integer_divide(col("tile"), bin_bytes).cast("int")
        )
        return binned.repartitionById(n_tasks, "bin").groupBy("bin")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one column of its group's tiles as a partner, and each probe to a row.

    A ``tile`` is identified by its cumulative byte offset across all tiles, so bins fill evenly.
    """
    tile_bytes = integer_divide(col("load"), col("n_down") * col("n_across"))
    is_probe = col("side") != col("resting")
    row, column = (
        pmod(xxhash64("node"), count_col) for count_col in ("n_down", "n_across")
    )

    def index_range(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    def make_tile(row_index: Column, col_index: Column) -> Column:
        tile_index = row_index * col("n_across") + col_index
        return struct(
            (col("end") - col("load") + tile_index * tile_bytes).alias("tile"),
            (is_probe & (row_index == row)).alias("is_seeker"),
            (col_index == column).alias("is_partner"),
        )

    column_tiles = transform(index_range("n_down"), lambda i: make_tile(i, column))
    row_tiles = transform(index_range("n_across"), lambda j: make_tile(row, j))
    all_tiles = concat(
        column_tiles, F.filter(row_tiles, lambda tile: ~tile["is_partner"])
    )
    assignments = inline(when(is_probe, all_tiles).otherwise(column_tiles))
    return members.select("row_key", "label", "n_shingles", "signature", assignments)


class _TileBatch:
    """A batch of complete tiles. In each tile, every probe is compared with every partner."""

    def __init__(self, rows: pa.Table, config: MinHashConfig):
        self._rows = rows = rows.drop_columns("bin").sort_by("tile")
        self._resemblance = config
        self._labels = rows["label"].to_numpy()
        self._sizes = rows["n_shingles"].to_numpy()

    def suspects(self) -> pa.Table:
        """Return the rows whose signature is similar to that of a row with a different label."""
        is_candidate = np.zeros(len(self._rows), bool)
        for probe, partners, _ in self._candidates(self._labels):
            is_candidate[probe] = is_candidate[partners] = True
        return self._rows.filter(is_candidate)

    def spanning_links(self) -> pa.Table:
        """Return verified edges. Connected pairs are skipped, so there are fewer edges than rows."""
        shingles = ShingleSets(
            self._rows["text"].combine_chunks(), self._resemblance.shingle_words
        )
        groups, edges = self._labels.copy(), []
        for probe, partners, tile in self._candidates(groups):
            sizes = self._sizes[probe], self._sizes[partners]
            is_linked = self._resemblance.holds(
                shingles.shared(probe, partners), *sizes
            )
            groups_to_merge = np.unique(groups[partners[is_linked]])
            edges += [(groups[probe], group) for group in groups_to_merge]
            groups[tile][np.isin(groups[tile], groups_to_merge)] = groups[probe]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"]
        )

    def _candidates(
        self, groups: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, slice]]:
        """Yield each probe, its potentially similar partners from other groups, and its tile."""
        rows = self._rows
        sizes = self._sizes
        config = self._resemblance
        signatures = np.frombuffer(
            b"".join(rows["signature"].to_pylist()), MINHASH_DTYPE
        )
        signatures = signatures.reshape(len(rows), config.n_minima)
        tiles = rows["tile"].to_numpy()
        is_partner = rows["is_partner"].to_numpy()
        for probe in np.flatnonzero(rows["is_seeker"].to_numpy()):
            tile = slice(
                *(
                    np.searchsorted(tiles, tiles[probe], end)
                    for end in ("left", "right")
                )
            )
            max_overlap = np.minimum(sizes[probe], sizes[tile])
            may_link = config.holds(max_overlap, sizes[probe], sizes[tile])
            may_link &= is_partner[tile] & (groups[tile] != groups[probe])
            partners = tile.start + np.flatnonzero(may_link)
            n_matches = np.count_nonzero(
                signatures[partners] == signatures[probe], axis=1
            )
            if len(partners := partners[n_matches >= config.least_agreement]):
                yield probe, partners, tile
