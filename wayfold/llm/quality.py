"""Filter documents using fixed checks and interpretable rules learned from labelled examples."""

import dataclasses
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from wayfold.llm.corpus import text_or_empty, unpack_struct
from wayfold.llm.decision_list import Rule, first_match, learn_rules
from wayfold.llm.text_statistics import text_counts, text_ratios
from wayfold.sources.scratch import materialize


@dataclasses.dataclass(frozen=True)
class QualityFilter:
    """Rejects texts that are too short, are too repetitive or match one of the rules."""

    rules: Sequence[Rule] = ()
    min_words: int = 20
    max_repeated_percent: int = 30

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the :func:`text_counts` of ``text`` and the filter result, without a shuffle.

        ``base_failed`` is true if a fixed check fails, including for null or empty text. ``rule``
        is the first matching learned rule, or null. ``kept`` is true if the checks pass and no rule
        matches. Existing columns with these names are replaced. Empty input returns no rows.
        """
        n_words = col("n_words")
        is_repetitive = (
            100 * col("n_repeat_words") > self.max_repeated_percent * n_words
        )
        base_failed = (n_words < self.min_words) | is_repetitive
        rule = first_match(self.rules, text_ratios())
        return unpack_struct(docs, text_counts(text_or_empty())).withColumns(
            {
                "base_failed": base_failed,
                "rule": rule,
                "kept": ~base_failed & rule.isNull(),
            }
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass :meth:`judge`, with their original columns unchanged."""
        wrapped = docs.select("text", struct("*").alias("row"))
        return self.judge(wrapped).filter("kept").select("row.*")


def fit_quality_filter(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> QualityFilter:
    """Learn rules that reject the documents whose ``doc_id`` has ``quality`` 0 in ``labels``.

    Rules are fitted to the statistics of a deterministic sample of at most ``max_examples``
    labelled documents. The fixed checks run first, so only examples that pass them are used.
    A rule must match at least ``min_support`` bad examples with at least ``min_precision``
    precision. Null labels, conflicting labels and labels with no matching document are ignored.
    If there are no bad examples, no rules are learned.
    """
    sample_order = xxhash64("doc_id")
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("best"))
        .filter(col("quality") == col("best"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", (col("quality") == 0).alias("is_bad"))
        .orderBy(sample_order)
        .limit(max_examples)
    )
    # The limit above bounds the broadcast size.
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    ratios = text_ratios()
    passing_examples = (
        QualityFilter().judge(examples).filter("kept").withColumns(ratios)
    )
    training_data = materialize(passing_examples.select("doc_id", "is_bad", *ratios))
    rows = training_data.orderBy(sample_order, *ratios).limit(max_examples).collect()
    features = {name: np.array([row[name] for row in rows]) for name in ratios}
    is_bad = np.array([row.is_bad for row in rows], bool)
    return QualityFilter(learn_rules(features, is_bad, min_precision, min_support))
