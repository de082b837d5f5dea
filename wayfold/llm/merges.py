"""Vectorized application of byte-pair encoding (BPE) merges to batches of words."""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from wayfold.llm.batches import to_list_array

# Rescanning a word's ranks for every merge is quadratic in its length, so longer words keep
# their ranks in a heap. Both code paths produce the same tokens.
SHORT_WORD_LENGTH = 64


class MergeRules:
    """BPE merge rules, given as (left token, right token, merged token) rows in rank order."""

    def __init__(self, rules: np.ndarray):
        self._pairs = pd.Index(_pack_pair(rules[:, 0], rules[:, 1]))
        self._merged = rules[:, 2].astype(np.int32)
        self._no_merge = len(rules)

    def apply(self, words: pa.ListArray) -> pa.ListArray:
        """Return each word's merged tokens. Words must be non-empty, with one token per byte."""
        symbols = words.values.to_numpy()
        offsets = words.offsets.to_numpy()
        lengths = np.diff(offsets)
        results = self._merge_short(symbols, offsets, lengths)
        long_indices = np.flatnonzero(lengths > SHORT_WORD_LENGTH)
        tokens = [
            self._merge_long(symbols[offsets[i] : offsets[i + 1]]) for i in long_indices
        ]
        results.append((long_indices, pa.array(tokens, words.type)))
        word_indices, token_lists = zip(*results)
        return pa.concat_arrays(token_lists).take(
            np.argsort(np.concatenate(word_indices))
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(_pack_pair(left, right).ravel()).astype(
            np.int32
        )
        return np.where(ranks < 0, self._no_merge, ranks).reshape(left.shape)

    def _merge_short(
        self, symbols: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> list[tuple[np.ndarray, pa.ListArray]]:
        """Apply the merges to all short words and return (word indices, tokens) groups.

        Words with the same number of parts are rows of two contiguous arrays: ``parts`` holds the
        token starting at each boundary, and ``ranks`` the rank of merging it with the next token.
        Each merge shortens a word by one part, so the next iteration processes it together with
        the words that started at that length.
        """
        max_length = min(lengths.max(initial=0), SHORT_WORD_LENGTH)
        word_indices, results = np.empty(0, np.int64), []
        parts = ranks = np.empty((0, max_length), np.int32)
        for n_parts in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == n_parts)
            new_parts = symbols[offsets[new_indices, None] + np.arange(n_parts)]
            new_ranks = np.full_like(new_parts, self._no_merge)
            new_ranks[:, :-1] = self._ranks(new_parts[:, :-1], new_parts[:, 1:])
            word_indices = np.concatenate([word_indices, new_indices])
            parts = np.vstack([parts, new_parts])
            ranks = np.vstack([ranks, new_ranks])

            positions = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(word_indices)), positions] == self._no_merge
            tokens = to_list_array(
                np.full(is_done.sum(), n_parts), parts[is_done].ravel()
            )
            results.append((word_indices[is_done], tokens))
            word_indices = word_indices[~is_done]
            parts, ranks = self._merge_at(
                parts[~is_done], ranks[~is_done], positions[~is_done]
            )
        return results

    def _merge_at(
        self, parts: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at ``positions`` in each row and recompute the two adjacent ranks."""
        n_words, n_parts = parts.shape
        rows = np.arange(n_words)
        parts[rows, positions] = self._merged[ranks[rows, positions]]
        ranks[rows, positions] = self._no_merge
        keep_mask = np.arange(n_parts) != positions[:, None] + 1
        parts, ranks = (
            array[keep_mask].reshape(n_words, n_parts - 1) for array in (parts, ranks)
        )
        for left in (positions - 1, positions):
            row = np.flatnonzero((left >= 0) & (left < n_parts - 2))
            ranks[row, left[row]] = self._ranks(
                parts[row, left[row]], parts[row, left[row] + 1]
            )
        return parts, ranks

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        parts, end = symbols.tolist(), len(symbols)
        ranks = [*self._ranks(symbols[:-1], symbols[1:]).tolist(), self._no_merge]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank < self._no_merge
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            deleted = next_pos[pos]
            parts[pos], parts[deleted] = int(self._merged[rank]), None
            ranks[pos] = ranks[deleted] = self._no_merge
            next_pos[pos], prev_pos[next_pos[deleted]] = next_pos[deleted], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair = parts[left] << 32 | parts[next_pos[left]]
                    ranks[left] = self._no_merge
                    if pair in self._pairs:
                        ranks[left] = self._pairs.get_loc(pair)
                        heapq.heappush(heap, (ranks[left], left))
        return [part for part in parts if part is not None]


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
