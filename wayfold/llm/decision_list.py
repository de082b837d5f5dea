"""Decision list learning by sequential covering (Fuernkranz and Widmer, 1994).

Each rule is grown one threshold at a time on two thirds of the examples not covered by earlier
rules, then pruned on the remaining third.
"""

import dataclasses
import functools
import operator
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Maps each statistic's name to its values, one per example.
Examples = Mapping[str, np.ndarray]


@dataclasses.dataclass(frozen=True)
class Threshold:
    """The condition ``statistic > limit`` if ``is_above``, otherwise ``statistic <= limit``."""

    statistic: str
    is_above: bool
    limit: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.limit:.4g}"

    def holds(self, values: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = values[self.statistic]
        return value > self.limit if self.is_above else value <= self.limit


@dataclasses.dataclass(frozen=True)
class Rule:
    """A conjunction of threshold conditions."""

    thresholds: tuple[Threshold, ...]

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))

    def holds(self, values: Mapping):
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return functools.reduce(
            operator.and_, (t.holds(values) for t in self.thresholds)
        )


def first_match(rules: Sequence[Rule], statistics: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the first matching rule as text, or null if none."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def learn_rules(
    examples: Examples, is_positive: np.ndarray, min_precision: float, min_support: int
) -> list[Rule]:
    """Learn rules that match the positive (bad) examples. Examples should be in random order.

    Learning stops before the first rule that covers fewer than ``min_support`` positives, or
    whose precision is below ``min_precision``, either overall or on the pruning set.
    """
    uncovered = np.ones(len(is_positive), bool)
    prune_mask = np.arange(len(is_positive)) % 3 == 2
    rules = []
    while thresholds := _grow_rule(examples, is_positive, uncovered & ~prune_mask):
        rule = _prune_rule(thresholds, examples, is_positive, uncovered & prune_mask)
        covered = uncovered & rule.holds(examples)
        meets_precision = all(
            is_positive[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & prune_mask)
        )
        if is_positive[covered].sum() < min_support or not meets_precision:
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _grow_rule(
    examples: Examples, is_positive: np.ndarray, covered: np.ndarray
) -> list[Threshold]:
    """Greedily add the threshold with the highest information gain until no gain is positive."""
    thresholds = []
    while is_positive[covered].any():
        splits = [
            split
            for name, values in examples.items()
            for split in _best_splits(name, values[covered], is_positive[covered])
        ]
        if not splits:
            break
        *_, best_threshold = max(splits, key=lambda split: split[:2])
        thresholds.append(best_threshold)
        covered = covered & best_threshold.holds(examples)
    return thresholds


def _best_splits(
    name: str, values: np.ndarray, is_positive: np.ndarray
) -> list[tuple[float, float, Threshold]]:
    """Return the best (FOIL gain, margin, threshold) for each direction with a positive gain.

    The split point is midway between two adjacent distinct values. The margin is the gap between
    them in standard deviations.
    """
    unique_values, value_idx = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    positives_below = np.cumsum(np.bincount(value_idx, is_positive))[:-1]
    total_below = np.cumsum(np.bincount(value_idx))[:-1]
    counts_by_direction = {
        False: (positives_below, total_below),
        True: (is_positive.sum() - positives_below, len(values) - total_below),
    }
    splits = []
    for is_above, (n_positive, n_covered) in counts_by_direction.items():
        gains = n_positive * np.log2(
            np.maximum(n_positive, 1) / n_covered / is_positive.mean()
        )
        low, high = unique_values[gains.argmax() :][:2]
        if gains.max() > 0:
            split_point = float(min((low + high) / 2, np.nextafter(high, low)))
            margin = (high - low) / values.std()
            splits.append((gains.max(), margin, Threshold(name, is_above, split_point)))
    return splits


def _prune_rule(
    thresholds: list[Threshold],
    examples: Examples,
    is_positive: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Keep the prefix of ``thresholds`` that scores best on the pruning set, shortest on ties."""

    def laplace_precision(rule: Rule) -> float:
        covered = prune_mask & rule.holds(examples)
        return (is_positive[covered].sum() + 1) / (covered.sum() + 2)

    return max(
        (Rule(tuple(thresholds[: n + 1])) for n in range(len(thresholds))),
        key=laplace_precision,
    )
