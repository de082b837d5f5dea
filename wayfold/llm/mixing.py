"""Mix data sources to target weights, in fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. For every output shard, the number
of slots each source fills is sampled. A source's slots, numbered across all shards, are mapped to
its blocks by a pseudorandom permutation that changes each epoch. The blocks are then joined to the
documents by index. Planning uses only document sizes; texts are fetched in the final step.
"""

import dataclasses
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wayfold.llm.corpus import (
    WORD_PATTERN,
    row_identity,
    join_documents,
    text_or_empty,
    extract_words,
)
from wayfold.llm.expressions import let, integer_divide
from wayfold.session import spread, task_count
from wayfold.sources.scratch import materialize

# A large source is split across tasks in chunks of this many draws, chunks of draws, or shards.
_RUN_LENGTH = 1024


@dataclasses.dataclass(frozen=True)
class ShardLayout:
    """Words per block, blocks per shard, and the seed for all pseudorandom choices."""

    block_words: int = 512
    shard_blocks: int = 1024
    seed: int = 0


@dataclasses.dataclass(frozen=True)
class Mixture:
    """A planned mixture. ``spans`` has one row for each document span assigned to a slot."""

    docs: DataFrame
    packed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``size`` and words ``taken``, with its source's size and ``target``."""
        sampled_counts = self.spans.groupBy("row_no").agg(
            F.sum("n_words").alias("taken")
        )
        return self.packed.join(sampled_counts, "row_no", "left").select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixture with the input columns, one row per sampled document and epoch.

        Fully sampled documents are unchanged. For partially sampled ones, the text is the sampled
        words in their original order, joined by spaces.
        """
        sorted_spans = sort_array(collect_list(struct("first_word", "n_words")))
        sampled = self.spans.groupBy("row_key", "row_no", "epoch", "size").agg(
            when(F.sum("n_words") < col("size"), sorted_spans).alias("stretches")
        )
        excerpt = let(
            extract_words(col("row.text")),
            lambda words: flatten(
                transform("stretches", lambda span: _slice_words(words, span))
            ),
        )
        text = when(col("stretches").isNull(), col("row.text")).otherwise(
            array_join(excerpt, " ")
        )
        output_row = col("row").withField("text", text).alias("row")
        return join_documents(self.docs, sampled).select(output_row).select("row.*")

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``shard``, ``slot``, ``source``, ``epoch`` and ``words``.

        A block is partial only at the end of an epoch, or where its source reaches its target.
        """
        span = struct(
            "shard", "slot", "origin", "epoch", "start", "first_word", "n_words"
        )
        doc_spans = self.spans.groupBy("row_key", "row_no").agg(
            collect_list(span).alias("spans")
        )
        spans_with_words = let(
            extract_words(col("row.text")),
            lambda words: transform(
                "spans", lambda s: s.withField("words", _slice_words(words, s))
            ),
        )
        sorted_spans = sort_array(collect_list(struct("start", "words")))
        return (
            join_documents(self.docs, doc_spans)
            .select(inline(spans_with_words))
            .groupBy("shard", "slot", "origin.source", "epoch")
            .agg(flatten(sorted_spans["words"]).alias("words"))
        )


def cycled_weights(*weights: float) -> Column:
    """Assign the weights cyclically to the sources, sorted in code-point order with null last."""
    return lit(list(map(float, weights)))[col("source_no") % len(weights)]


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name. Unlisted sources are excluded from the mixture."""
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    scale: float = 1.0,
    max_epochs: int = 1,
    layout: ShardLayout = ShardLayout(),
) -> Mixture:
    """Allocate ``scale`` times the total word count across ``source`` values by ``weight``.

    A target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    to the other sources by weight. Each source contributes its target, rounded to a whole word,
    and no word is sampled again until all have been sampled once. Null is treated as a regular
    source. A null text has no words and is never sampled; duplicate rows are each counted. The
    mixture depends only on the rows and the layout. Extra columns, regardless of their names, are
    returned unchanged by :meth:`Mixture.documents`. Empty input produces an empty mixture.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    # Wrap the source in a struct to make it a null-safe join key.
    doc_sizes = materialize(
        docs.select(*row_identity(docs), struct("source").alias("origin"), size)
    )
    sources = materialize(_compute_source_targets(doc_sizes, weight, scale, max_epochs))
    packed = materialize(_assign_word_offsets(doc_sizes, sources, layout.seed))
    slots = _assign_slots(
        _shard_counts(materialize(_compute_source_quotas(sources, layout)), layout),
        layout,
    )

    start = col("start")
    stop = col("start") + col("size")
    doc_blocks = sequence(
        integer_divide(start, layout.block_words),
        integer_divide(stop - 1, layout.block_words),
    )
    block_start = col("block") * layout.block_words
    span_start = greatest(block_start, start)
    spans = (
        packed.filter(col("size") > 0)
        .select(
            "row_key",
            "row_no",
            "origin",
            "start",
            "size",
            explode(doc_blocks).alias("block"),
        )
        .join(slots, ["origin", "block"])
        .withColumn("first_word", span_start - start)
        .withColumn("n_words", least(block_start + col("fill"), stop) - span_start)
        .filter(col("n_words") > 0)
    )
    return Mixture(docs, packed, spans)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map an index through a pseudorandom permutation of 0 to ``size`` - 1, seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table.
    """

    def swap_or_not(position: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - position, size)
        should_swap = xxhash64(key, step, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    return aggregate(sequence(lit(1), lit(24)), index.cast("long"), swap_or_not)


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, scale: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target``. The windows see one row per source.

    Uses water-filling: assume the sources that reach their cap first are capped, and the others
    share the remaining budget. Any incorrect number of capped sources gives too few words per unit
    of weight, so the maximum rate is the correct one.
    """
    all_sources = Window.partitionBy()
    by_name = Window.orderBy(col("source").asc_nulls_last())
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", col("origin.source"))
        .withColumn("source_no", row_number().over(by_name) - 1)
        .withColumns({"weight": weight, "most": col("source_size") * max_epochs})
    )
    by_saturation = Window.orderBy(
        try_divide("most", "weight").asc_nulls_last(), "source_no"
    )
    remaining_words = scale * F.sum("source_size").over(
        all_sources
    ) - _exclusive_running_sum("most", by_saturation)
    remaining_weight = F.sum("weight").over(all_sources) - _exclusive_running_sum(
        "weight", by_saturation
    )
    rates = sources.withColumn(
        "rate", when(col("weight") > 0, try_divide(remaining_words, remaining_weight))
    )
    share = coalesce(F.max("rate").over(all_sources), lit(0.0)) * col("weight")
    return rates.select("origin", "source_size", least("most", share).alias("target"))


def _assign_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Order each source's rows pseudorandomly and add each row's word offset as ``start``."""
    range_bits = (4 * task_count(doc_sizes.sparkSession)).bit_length()
    sort_key = xxhash64("row_key", lit(seed))
    with_ranges = doc_sizes.withColumn("range", shiftright(sort_key, 64 - range_bits))
    return _with_start_offsets(with_ranges, sources, "size", [sort_key, "row_no"])


def _compute_source_quotas(sources: DataFrame, layout: ShardLayout) -> DataFrame:
    """Compute each source's word ``quota`` and draw range, ``first`` to ``last`` of ``n_slots``."""
    quota = F.round("target").cast("long")
    size = col("source_size")

    def count_blocks(n_words: Column) -> Column:
        return integer_divide(n_words + layout.block_words - 1, layout.block_words)

    return (
        sources.filter(quota > 0)
        .withColumns({"quota": quota, "epoch_blocks": count_blocks(size)})
        .withColumn(
            "draws",
            integer_divide(quota, size) * col("epoch_blocks")
            + count_blocks(quota % size),
        )
        .withColumn("first", _exclusive_running_sum("draws", Window.orderBy("origin")))
        .withColumn("last", col("first") + col("draws") - 1)
        .withColumn("n_slots", F.sum("draws").over(Window.partitionBy()))
    )


def _shard_counts(quotas: DataFrame, layout: ShardLayout) -> DataFrame:
    """Compute each source's slot ``count`` per ``shard``, with its first draw index as ``start``.

    The counts are multinomial, conditioned on each source's total: its draws are randomly assigned
    across all slots. Independent draws would miss the targets and oversample a source at its cap.
    """
    chunks, first = quotas, col("first")
    for chunk_size in (_RUN_LENGTH**2, _RUN_LENGTH):
        chunks = chunks.withColumn(
            "first", explode(sequence(first, "last", lit(chunk_size)))
        )
        chunks = spread(
            chunks.withColumn("last", least("last", first + chunk_size - 1)), "first"
        )
    slot = permute_index(col("ticket"), col("n_slots"), lit(layout.seed))
    counts = materialize(
        chunks.select(
            "origin", "n_slots", explode(sequence("first", "last")).alias("ticket")
        )
        .groupBy("origin", integer_divide(slot, layout.shard_blocks).alias("shard"))
        .count()
    )
    with_ranges = counts.withColumn("range", integer_divide(col("shard"), _RUN_LENGTH))
    sizes = quotas.select("origin", "source_size", "quota", "epoch_blocks")
    return _with_start_offsets(with_ranges, sizes, "count", ["shard"])


def _assign_slots(counts: DataFrame, layout: ShardLayout) -> DataFrame:
    """Assign each ``slot`` of each ``shard`` a ``block``, of which it uses up to ``fill`` words."""
    draws = sequence("start", col("start") + col("count") - 1)
    position = col("turn")
    n_full = integer_divide(col("source_size"), layout.block_words)
    # A partial last block is not permuted, so it stays at the end of the epoch.
    block = when(
        position < n_full, permute_index(position, n_full, col("key"))
    ).otherwise(position)
    remaining_quota = (
        col("quota") - col("epoch") * col("source_size") - position * layout.block_words
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("key", "draw"), "origin", "draw"
    )
    return (
        spread(counts, "shard")
        .withColumn("draw", explode(draws))
        .withColumn("epoch", integer_divide(col("draw"), col("epoch_blocks")))
        .withColumn("turn", col("draw") % col("epoch_blocks"))
        .withColumn("key", xxhash64("origin", "epoch", lit(layout.seed)))
        .select(
            "shard",
            (row_number().over(shard_window) - 1).alias("slot"),
            "origin",
            "epoch",
            block.alias("block"),
            least(remaining_quota, lit(layout.block_words)).alias("fill"),
        )
    )


def _with_start_offsets(
    df: DataFrame, sources: DataFrame, length_col: str, order_by: list[Column | str]
) -> DataFrame:
    """Join the source columns and add ``start``, the per-source sum of preceding ``length_col``.

    The running sum is partitioned by ``range`` of the sort order, so a large source is distributed
    across all tasks.
    """
    range_offsets = (
        df.groupBy("origin", "range")
        .agg(F.sum(length_col).alias("total"))
        .withColumn(
            "start",
            _exclusive_running_sum(
                "total", Window.partitionBy("origin").orderBy("range")
            ),
        )
        .join(sources, "origin")
    )
    range_window = Window.partitionBy("origin", "range").orderBy(*order_by)
    return (
        df.join(range_offsets, ["origin", "range"])
        .withColumn(
            "start", col("start") + _exclusive_running_sum(length_col, range_window)
        )
        .drop("range", "total")
    )


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_rows), lit(0))


def _slice_words(words: Column, span: Column) -> Column:
    indices = sequence(span["first_word"], span["first_word"] + span["n_words"] - 1)
    return transform(indices, lambda index: words[index.cast("int")])
