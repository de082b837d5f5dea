"""A probabilistic suffix tree (Ron, Singer and Tishby, 1996), stored as an n-gram table.

Each context lists its frequent next words, smoothed by absolute discounting. Any other word gets
its probability in the parent context, which drops the oldest token, times a fixed backoff weight.
A token's log-probability gain over the root is therefore a sum: the ``backoff`` of each preceding
context plus the ``lift``, relative to backing off, of each listed n-gram ending at the token. The
terms can be looked up independently.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    log,
    log10,
    octet_length,
    replace,
    sequence,
    transform,
    when,
)

from wayfold.sources.scratch import materialize

DISCOUNT = 0.75
# Additive smoothing at the root, applied to each word and to one shared out-of-vocabulary entry.
PSEUDO_COUNT = 0.5
# Sentinel id for a word or n-gram that is missing from an in-memory tree.
ABSENT = -1


def build_tree_table(
    ngrams: DataFrame, root_total: float, min_evidence: float
) -> DataFrame:
    """Return ``gram``, ``count``, ``backoff`` and ``lift`` for the contexts and listed n-grams.

    ``ngrams`` holds the ``count`` of each frequent ``gram``, including unigrams. Contexts that
    reach ``min_evidence`` are retained, along with all their suffixes. Evidence is a context's
    count times the KL divergence of its raw counts from the parent, in nats per listed word. An
    n-gram gets one row per applicable term (``backoff`` or ``lift``), with the other set to null.
    """
    count, length = col("count"), gram_length()
    suffixes = ngrams.select(col("gram").alias("suffix"), count.alias("suffix_count"))
    higher_order = ngrams.where(length > 1).withColumn(
        "suffix", _slice_gram(1 - length)
    )
    listed_ngrams = materialize(higher_order.join(suffixes, "suffix").drop("suffix"))
    unigrams = ngrams.where(length == 1).withColumn("suffix_count", lit(root_total))

    context = _slice_gram(length - 1).alias("context")
    parent_count = col("suffix_count") + when(length == 2, PSEUDO_COUNT).otherwise(
        -DISCOUNT
    )
    context_stats = listed_ngrams.groupBy(context).agg(
        F.count("*").alias("n_listed"),
        F.sum(count).alias("followed"),
        F.sum(parent_count).alias("in_parent"),
        F.sum(count * log(count / parent_count)).alias("surprise"),
    )
    scale = col("suffix_count") / count
    residual = count - col("followed")
    expected_residual = (col("suffix_count") - col("in_parent")) / scale
    divergence = (
        col("surprise")
        + col("followed") * log(scale)
        + when(residual > 0, residual * log(residual / expected_residual)).otherwise(0)
    )
    candidates = materialize(
        context_stats.join(
            listed_ngrams.unionByName(unigrams), col("context") == col("gram")
        ).select(
            "gram",
            "count",
            scale.alias("scale"),
            log10((residual + DISCOUNT * col("n_listed")) / expected_residual).alias(
                "backoff"
            ),
            (divergence / col("n_listed") >= min_evidence).alias("is_telling"),
        )
    )
    all_suffixes = explode(
        transform(sequence(lit(1), length), lambda n: _slice_gram(-n))
    )
    required_ngrams = (
        candidates.where("is_telling").select(all_suffixes.alias("gram")).distinct()
    )
    contexts = materialize(candidates.join(required_ngrams, "gram", "left_semi"))

    lift = log10((count - DISCOUNT) / parent_count * col("scale")) - col("backoff")
    lifts = (
        listed_ngrams.select("*", context)
        .join(
            contexts.select(col("gram").alias("context"), "scale", "backoff"), "context"
        )
        .select("gram", "count", lift.alias("lift"))
    )
    backoffs = contexts.select("gram", "count", "backoff")
    return backoffs.unionByName(materialize(lifts), allowMissingColumns=True)


def gram_length() -> Column:
    """Return the number of tokens in the ``gram`` column."""
    return octet_length("gram") - octet_length(replace("gram", lit(" "))) + 1


class SuffixTree:
    """An in-memory tree of :func:`build_tree_table` rows, which must include all their suffixes.

    A word's index in ``words`` is both its symbol and its node id. Longer n-grams get later ids.
    """

    def __init__(self, words: pa.ChunkedArray, rows: pa.Table):
        tokens = pc.split_pattern(rows["gram"].combine_chunks(), " ")
        symbols = pc.index_in(tokens.flatten(), words).to_numpy()
        lengths = tokens.value_lengths().to_numpy()
        ends = np.cumsum(lengths)
        nodes, n_nodes = symbols[ends - 1], len(words)
        self._n_words = len(words)
        self._levels: list[tuple[int, pd.Index]] = []
        for length in range(2, lengths.max(initial=1) + 1):
            active = np.flatnonzero(lengths >= length)
            codes, pairs = pd.factorize(
                _pack_pair(nodes[active], symbols[ends[active] - length])
            )
            nodes[active] = n_nodes + codes
            self._levels.append((n_nodes, pd.Index(pairs)))
            n_nodes += len(pairs)
        self._contexts = nodes[rows["backoff"].is_valid().to_numpy()]
        self._backoffs = np.bincount(
            nodes, rows["backoff"].fill_null(0).to_numpy(), n_nodes
        )
        self._lifts = np.bincount(nodes, rows["lift"].fill_null(0).to_numpy(), n_nodes)

    @property
    def contexts(self) -> list[tuple[int, ...]]:
        """The symbols of each context, in text order."""
        ngrams = [(symbol,) for symbol in range(self._n_words)]
        for pair in itertools.chain(*(pairs for _, pairs in self._levels)):
            suffix, first_symbol = divmod(pair, 1 << 32)
            ngrams.append((first_symbol, *ngrams[suffix]))
        return sorted([(), *(ngrams[node] for node in self._contexts)])

    def log_gains(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's log10 probability gain over the root from this tree's n-grams."""
        return self.match(symbols)[0]

    def match(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the :meth:`log_gains` and the length of the longest match ending at each symbol.

        ``symbols`` holds whole texts, each terminated by an end marker. The marker also starts the
        next text (the last wraps around to the first), and no context extends back past it.
        """
        lifts, backoffs = np.zeros((2, len(symbols)))
        lengths = np.zeros(len(symbols), np.int32)
        for ends, nodes in self._walk(symbols):
            lifts[ends] += self._lifts[nodes]
            backoffs[ends] += self._backoffs[nodes]
            lengths[ends] += 1
        return lifts + np.roll(backoffs, 1), lengths

    def _walk(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ends = np.flatnonzero(symbols != ABSENT)
        nodes = symbols[ends]
        yield ends, nodes
        for lag, (first_node, pairs) in enumerate(self._levels, start=1):
            codes = pairs.get_indexer(
                _pack_pair(nodes, symbols.take(ends - lag, mode="wrap"))
            )
            ends = ends[codes != ABSENT]
            nodes = first_node + codes[codes != ABSENT]
            yield ends, nodes


def _slice_gram(n_tokens: Column) -> Column:
    """Return the first ``n_tokens`` tokens of ``gram``, counting from the end if negative."""
    return call_function("substring_index", col("gram"), lit(" "), n_tokens)


def _pack_pair(nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return (nodes.astype(np.int64) << 32) + symbols
