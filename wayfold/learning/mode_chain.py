"""Hidden Markov model of transport modes, with Viterbi decoding for tracks of any length.

At each point the mode either stays the same or transitions to another, chosen in proportion to
each mode's leg count. Each step is therefore linear in the number of modes. Scores are integers, so
their sums are order-independent and decoding a long track in chunks gives an identical result.
"""

import itertools
import math
import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wayfold.operators.pieces import map_pieces

# Band 0 is a halt; the remaining bands cover increasing speeds.
N_BANDS = 36
# Sentinel for uninformative points: the speed is unknown, or the logger remains stationary.
NO_BAND = N_BANDS
# Sentinel for a chunk's entry or exit mode at the start or end of a track.
UNCONSTRAINED = -1

# Speeds within a track are strongly correlated, so each observation is down-weighted.
_EMISSION_WEIGHT = 0.5
_SCORE_PER_NAT = 2**30
_IMPOSSIBLE_SCORE = -(2**61)


@dataclass(frozen=True)
class ModeChain:
    """Per-mode log scores for starting, continuing and ending a leg, and for each speed band."""

    modes: list[str | None]
    begin: np.ndarray
    stay: np.ndarray
    leave: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: DataFrame) -> "ModeChain":
        """Fit the model from point counts by ``mode``, ``band`` and previous mode (``before``).

        If ``counts`` is empty, the model has a single unknown mode (None).
        """
        is_same_mode = col("before").eqNullSafe(col("mode")).cast("int")
        incoming_counts = (
            counts.groupBy("mode", is_same_mode, "band").sum("count").collect()
        )
        outgoing_counts = dict(counts.groupBy("before").sum("count").collect())
        modes = sorted({row["mode"] for row in incoming_counts}) or [None]
        mode_to_index = {mode: i for i, mode in enumerate(modes)}
        observed_counts = np.zeros((len(modes), 2, N_BANDS + 1))
        for mode, stayed, band, count in incoming_counts:
            observed_counts[mode_to_index[mode], stayed, band] = count

        n_started, n_stayed = observed_counts.sum(axis=2).T
        n_legs = np.maximum(n_started, 1)
        n_steps = np.array([outgoing_counts.get(m, 0) for m in modes])
        # Labeled transitions are sparse, so smooth each mode with one extra leg of average length.
        avg_leg_length = (n_steps.sum() + 2) / (n_steps.sum() - n_stayed.sum() + 1)
        leave_prob = (n_steps - n_stayed + 1) / (n_steps + avg_leg_length)
        emission = np.ones((N_BANDS + 1, len(modes)))
        emission[:NO_BAND] = _smoothed_bands(
            observed_counts.sum(axis=1)[:, :NO_BAND], n_legs
        ).T
        # Break ties in self-transition scores, so a change within a pause has one best position.
        stay = _to_log_scores(1 - leave_prob) - np.arange(len(modes))
        begin = _to_log_scores(_normalize_counts(n_legs))
        return cls(
            modes,
            begin,
            stay,
            _to_log_scores(leave_prob),
            _to_log_scores(emission**_EMISSION_WEIGHT),
        )

    def decode(self, points: pd.DataFrame, bounds: np.ndarray) -> np.ndarray:
        """Return the most likely mode index for every point (Viterbi), vectorized across chunks.

        Each point must have a ``band`` and the ``entry`` and ``exit`` modes of its chunk.
        """
        # Sort chunks by descending length, so those still active at any step are the first n.
        bands = points["band"].to_numpy()
        lengths = np.diff(bounds)
        starts = bounds[:-1][np.argsort(-lengths)]
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        entries, exits = (points[name].to_numpy()[starts] for name in ("entry", "exit"))
        score = np.where(
            entries[:, np.newaxis] == UNCONSTRAINED, self.begin, self._only(entries)
        )
        stayed = np.empty((len(bands), len(self.modes)), dtype=bool)
        backpointers = np.empty(len(bands), dtype=int)
        for step, n in enumerate(n_active):
            idx = starts[:n] + step
            score[:n], stayed[idx], backpointers[idx] = self._advance(
                score[:n], bands[idx]
            )

        path = np.empty(len(bands), dtype=int)
        mode = np.where(exits == UNCONSTRAINED, score.argmax(axis=1), exits)
        for step, n in reversed(list(enumerate(n_active))):
            idx = starts[:n] + step
            path[idx] = mode[:n]
            mode[:n] = np.where(stayed[idx, mode[:n]], mode[:n], backpointers[idx])
        return path

    def piece_ends(self, chunks: DataFrame) -> DataFrame:
        """Return each chunk's ``entry`` and ``exit`` modes on a long track's most likely path.

        Each chunk is reduced to a matrix of best scores from every entry mode to every exit mode.
        Only these matrices, not the points, are then shuffled to one task per track and combined.
        """

        def compute_score_matrices(
            points: pd.DataFrame, bounds: np.ndarray
        ) -> pd.DataFrame:
            chunk_bands = np.split(points["band"].to_numpy(), bounds[1:-1])
            matrices = [self._crossing(bands).ravel() for bands in chunk_bands]
            return points.iloc[bounds[:-1]][["activity_id", "piece"]].assign(
                crossing=matrices
            )

        def resolve_boundary_modes(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            rows = (row for batch in batches for row in batch.itertuples())
            for activity_id, group in itertools.groupby(
                rows, operator.attrgetter("activity_id")
            ):
                exits = self._best_exits(row.crossing for row in group)
                boundary_modes = {"entry": [UNCONSTRAINED, *exits[:-1]], "exit": exits}
                yield pd.DataFrame(
                    {
                        "activity_id": activity_id,
                        "piece": range(len(exits)),
                        **boundary_modes,
                    }
                )

        return (
            map_pieces(
                chunks,
                compute_score_matrices,
                "activity_id bigint, piece int, crossing array<bigint>",
            )
            .repartition("activity_id")
            .sortWithinPartitions("activity_id", "piece")
            .mapInPandas(
                resolve_boundary_modes,
                "activity_id bigint, piece int, entry int, exit int",
            )
        )

    def _advance(self, score: np.ndarray, bands: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run one Viterbi step and return new scores, self-transition flags and backpointers."""
        leave_score = score + self.leave
        stay_score = score + self.stay
        switch_score = leave_score.max(axis=1, keepdims=True) + self.begin
        best_score = np.maximum(stay_score, switch_score) + self.emission[bands]
        return best_score, stay_score >= switch_score, leave_score.argmax(axis=1)

    def _only(self, modes: np.ndarray) -> np.ndarray:
        return np.where(
            modes[:, np.newaxis] == np.arange(len(self.modes)), 0, _IMPOSSIBLE_SCORE
        )

    def _crossing(self, bands: np.ndarray) -> np.ndarray:
        score = self._only(np.arange(len(self.modes)))
        for band in bands:
            score, _, _ = self._advance(score, band)
        return score

    def _best_exits(self, score_matrices: Iterable[np.ndarray]) -> list[int]:
        score, backpointers = self.begin, []
        for matrix in score_matrices:
            candidate_scores = (score - score.max())[:, np.newaxis] + matrix.reshape(
                len(score), -1
            )
            score = candidate_scores.max(axis=0)
            backpointers.append(candidate_scores.argmax(axis=0))
        exits = [score.argmax()]
        for entries in reversed(backpointers[1:]):
            exits.append(entries[exits[-1]])
        return exits[::-1]


def _to_log_scores(probabilities: np.ndarray) -> np.ndarray:
    return np.round(np.log(probabilities) * _SCORE_PER_NAT).astype(np.int64)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _smoothed_bands(counts: np.ndarray, n_legs: np.ndarray) -> np.ndarray:
    """Return Gaussian-smoothed band probabilities. Modes with fewer legs get a wider kernel."""
    moving_bands = np.arange(1, N_BANDS)
    offsets = moving_bands[:, np.newaxis] - moving_bands
    smoothed = counts.copy()
    for mode, leg_count in enumerate(n_legs):
        kernel_width = 0.5 + 2 / math.sqrt(leg_count)
        smoothed[mode, 1:] = counts[mode, 1:] @ _normalize_counts(
            np.exp(-((offsets / kernel_width) ** 2) / 2)
        )
    # Add a probability floor, since GPS errors can occasionally produce any speed in any mode.
    return _normalize_counts(_normalize_counts(smoothed + 1e-9) + 0.001)
