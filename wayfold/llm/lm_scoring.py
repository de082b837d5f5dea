"""Score documents with a word-level probabilistic suffix tree.

The root of the tree holds the full training vocabulary, and the other nodes hold every sufficiently
informative context. Both grow with the corpus, so they are kept as DataFrames. A bounded cache of
the most frequent words and n-grams is shipped with each task. Scoring resolves those map-side and
joins the rest against the DataFrames, so the cache size does not affect the scores.
"""

import contextlib
import dataclasses
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from wayfold.llm.batches import to_list_array, limit_arrow_batch_bytes
from wayfold.llm.corpus import SHUFFLE_CLEANUP_CONF, text_or_empty
from wayfold.llm.grams import (
    SLICE_BYTES,
    Sieve,
    Tokens,
    estimate_bucket_count,
    count_ngrams,
    map_tokens,
    pack_ngram_counts,
    sum_ngram_terms,
)
from wayfold.llm.parcels import PACKED_BATCH_SCHEMA
from wayfold.llm.suffix_tree import (
    ABSENT,
    PSEUDO_COUNT,
    SuffixTree,
    gram_length,
    build_tree_table,
)
from wayfold.session import default_settings
from wayfold.sources.scratch import materialize

_MIN_COUNT = 5
# Sorting n-grams is slow, so use a shuffled hash join when the partitions are small enough.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


@dataclasses.dataclass(frozen=True)
class WordModel:
    """A fitted model: the ``count`` of each training ``word`` and the ``nodes`` of the full tree.

    ``alphabet`` and ``tree`` cache the words and nodes with a count of at least ``common_from``.
    """

    word_counts: DataFrame
    nodes: DataFrame
    n_tokens: int
    n_distinct: int
    max_depth: int
    n_buckets: int
    common_from: int
    alphabet: pa.Table
    tree: SuffixTree
    sieve: Sieve

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the log10 probability of each text, one row per input row regardless of its id.

        The output has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``base_score`` (unigram model only) and ``score`` (each token given its longest context).
        A null or blank text consists of just the end token. A model fitted on no text assigns
        every token probability 1. Extra columns are ignored regardless of their names, and empty
        input returns no rows. Scoring a text takes about 40 times its size in memory.
        """
        scorer = _make_common_ngram_scorer(
            self.alphabet, self.tree, self.sieve, self.max_depth, self.n_buckets
        )
        row_no = monotonically_increasing_id().alias("row_no")
        texts = docs.select("doc_id", row_no, text_or_empty().alias("text"))
        schema = (
            f"{texts.drop('text').schema.toNullable().toDDL()}, n_tokens bigint, n_known bigint, "
            f"weight double, gain double, rare array<struct<{PACKED_BATCH_SCHEMA}>>"
        )
        with _tuned_spark_conf(docs.sparkSession):
            partial_scores = materialize(map_tokens(texts, scorer, schema))
        is_rare = col("count") < self.common_from
        rare_words = self.word_counts.filter(is_rare).select(
            col("word").alias("gram"),
            lit(1.0).alias("rare_known"),
            log10(1 + col("count") / PSEUDO_COUNT).alias("rare_weight"),
        )
        gain = coalesce("backoff", "lift").alias("rare_gain")
        rare_gains = self.nodes.filter(is_rare).select("gram", gain)
        terms = rare_words.unionByName(rare_gains, allowMissingColumns=True).fillna(0.0)
        with _tuned_spark_conf(docs.sparkSession):
            rare_scores = materialize(
                sum_ngram_terms(
                    partial_scores.select(inline("rare")), terms, self.n_buckets
                )
            )
        unknown_log_prob = math.log10(
            PSEUDO_COUNT / _root_total(self.n_tokens, self.n_distinct)
        )
        base_score = (
            col("n_tokens") * unknown_log_prob
            + col("weight")
            + zeroifnull("rare_weight")
        )
        return partial_scores.join(rare_scores, "row_no", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_known") + zeroifnull("rare_known").cast("long")).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + col("gain") + zeroifnull("rare_gain")).alias("score"),
        )


def fit_word_model(
    docs: DataFrame,
    max_depth: int = 4,
    min_evidence: float = 1.0,
    max_in_task: int = 500_000,
) -> WordModel:
    """Fit a model on ``text``, tokenized into words (with A-Z lowercased) plus an end token.

    Each context of up to ``max_depth`` tokens stores every word that follows it at least five
    times, regardless of corpus size. A context is kept if it diverges from its parent by
    ``min_evidence`` nats per stored word; 1 corresponds to the Akaike information criterion.
    Duplicate rows are each counted. Up to ``max_in_task`` words and n-grams are scored without
    a join.
    """
    texts = docs.select(text_or_empty().alias("text"))
    with _tuned_spark_conf(docs.sparkSession):
        return _fit_model(texts, max_depth, min_evidence, max_in_task)


@contextlib.contextmanager
def _tuned_spark_conf(spark: SparkSession) -> Iterator[None]:
    with default_settings(
        spark, _HASH_JOIN_CONF | SHUFFLE_CLEANUP_CONF
    ), limit_arrow_batch_bytes(spark, SLICE_BYTES):
        yield


def _fit_model(
    texts: DataFrame, max_depth: int, min_evidence: float, max_in_task: int
) -> WordModel:
    n_buckets = estimate_bucket_count(texts)
    # Some lengths share a pass: prefiltering bigrams by unigrams gains little, and few candidates
    # remain beyond trigrams.
    lengths = range(1, max_depth + 2)
    ngrams = pass_counts = materialize(
        count_ngrams(texts, lengths[:2], _MIN_COUNT, n_buckets)
    )
    word_counts = ngrams.filter(gram_length() == 1).toDF("word", "count")
    n_tokens, n_distinct = word_counts.agg(
        zeroifnull(F.sum("count")), F.count("*")
    ).first()
    for pass_lengths in filter(
        None, [lengths[2:3], *itertools.batched(lengths[3:], 2)]
    ):
        prefilter = Sieve.of(
            pass_counts.filter(gram_length() == pass_lengths[0] - 1), n_buckets
        )
        pass_counts = materialize(
            count_ngrams(texts, pass_lengths, _MIN_COUNT, n_buckets, prefilter)
        )
        ngrams = ngrams.union(pass_counts)
    nodes = build_tree_table(ngrams, _root_total(n_tokens, n_distinct), min_evidence)

    ngram_nodes = nodes.filter(gram_length() > 1)
    counts = word_counts.select("count").union(ngram_nodes.select("count"))
    min_common_count = _min_count_for_capacity(counts, max_in_task)
    is_common = col("count") >= min_common_count
    vocab = word_counts.filter(is_common).toArrow().sort_by("word")
    tree = SuffixTree(vocab["word"], nodes.filter(is_common).drop("count").toArrow())
    sizes = n_tokens, n_distinct, max_depth, n_buckets, min_common_count
    return WordModel(
        word_counts, nodes, *sizes, vocab, tree, Sieve.of(ngram_nodes, n_buckets)
    )


def _root_total(n_tokens: int, n_distinct: int) -> float:
    return n_tokens + PSEUDO_COUNT * (n_distinct + 1)


def _min_count_for_capacity(counts: DataFrame, capacity: int) -> int:
    """Return the lowest ``count`` threshold that at most ``capacity`` rows meet."""
    histogram = counts.groupBy("count").agg(F.count("*")).collect()
    for count, n_rows in sorted(histogram, reverse=True):
        capacity -= n_rows
        if capacity < 0:
            return count + 1
    return 0


def _make_common_ngram_scorer(
    vocab: pa.Table, tree: SuffixTree, prefilter: Sieve, max_depth: int, n_buckets: int
) -> Callable[[Tokens, pa.RecordBatch], pa.Table]:
    """Build a function that scores each text's common words and n-grams and packs rare candidates.

    The packed batches for a whole slice are attached to its first row.
    A word's weight is the log10 ratio of its unigram probability to that of an unknown word.
    """
    weights = np.log10(1 + vocab["count"].to_numpy() / PSEUDO_COUNT)

    def pack_rare_ngrams(
        tokens: Tokens, match_lengths: np.ndarray, row_nos: np.ndarray
    ) -> pa.Table:
        ends, counts = np.arange(len(tokens)), []
        for length in range(1, max_depth + 2):
            if length > 1:
                ends = tokens.in_one_text(ends, length)
                ends = ends[prefilter.passes(tokens.hashes(ends, length))]
            unmatched_ends = ends[match_lengths[ends] < length]
            counts.append(tokens.tally(unmatched_ends, length, row_nos))
        return pack_ngram_counts(counts, n_buckets)

    def score_batch(tokens: Tokens, batch: pa.RecordBatch) -> pa.Table:
        symbols = pc.index_in(tokens.words, vocab["word"]).fill_null(ABSENT).to_numpy()
        symbols = symbols[tokens.codes]
        text_no = tokens.text_no
        n_texts = tokens.n_texts
        gains, match_lengths = tree.match(symbols)
        rare_ngrams = pack_rare_ngrams(
            tokens, match_lengths, batch["row_no"].to_numpy()
        )
        columns = [column.combine_chunks() for column in rare_ngrams.columns]
        packed_batches = pa.StructArray.from_arrays(columns, rare_ngrams.column_names)
        is_common = symbols != ABSENT
        common_text_no = text_no[is_common]
        fields = {
            "doc_id": batch["doc_id"],
            "row_no": batch["row_no"],
            "n_tokens": np.bincount(text_no),
            "n_known": np.bincount(common_text_no, minlength=n_texts),
            "weight": np.bincount(
                common_text_no, weights[symbols[is_common]], n_texts
            ).astype(float),
            "gain": np.bincount(text_no, gains),
            "rare": to_list_array(
                np.pad([len(packed_batches)], (0, n_texts - 1)), packed_batches
            ),
        }
        return pa.table(fields)

    return score_batch
