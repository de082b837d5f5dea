"""Content-defined chunking that puts identical byte windows in pieces with the same anchor.

A window's anchor is its minimizer: the minimum hash of its k-grams (winnowing; Schleimer et al.,
2003). It depends only on the window's bytes, and adjacent windows usually share it. A piece is a
run of such windows, so it represents dozens of suffixes in little more space than one.
"""

import dataclasses

import numpy as np

from wayfold.llm.batches import run_indices_and_positions
from wayfold.llm.deep_shallow import WORD_BYTES, SuffixArray, uint64_view

# Number of windows hashed per block; small enough for the arrays to fit in the CPU cache.
_STRIDE = 1 << 15
# An odd multiplier for hashing: 2^64 divided by the golden ratio.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclasses.dataclass(frozen=True)
class Pieces:
    """Runs of ``sizes`` consecutive windows at offsets ``starts`` in ``data``, in offset order."""

    data: bytes
    window: int
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Pieces":
        return self._with(self.starts[index], self.sizes[index], self.anchors[index])

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each piece."""
        return self.sizes + self.window - 1

    def contents(self) -> list[bytes]:
        """Return the bytes of each piece."""
        ends = self.starts + self.lengths
        return [
            self.data[start:end]
            for start, end in zip(self.starts.tolist(), ends.tolist())
        ]

    def hashes(self) -> np.ndarray:
        """Return a hash of each piece's full contents."""
        words = uint64_view(self.data)
        last_offsets = self.starts + self.lengths - WORD_BYTES
        hashes = self.sizes.astype(np.uint64)
        for offset in range(0, 2 * self.window, WORD_BYTES):
            hashes = _mix_bits(
                hashes ^ words[np.minimum(self.starts + offset, last_offsets)]
            )
        return hashes.view(np.int64)

    def cut(self, max_windows: int | np.ndarray) -> "Pieces":
        """Split the pieces so that each has at most ``max_windows`` windows."""
        max_sizes = np.broadcast_to(max_windows, self.sizes.shape)
        piece_idx, part_idx = run_indices_and_positions(-(-self.sizes // max_sizes))
        offsets = part_idx * max_sizes[piece_idx]
        sizes = np.minimum(self.sizes[piece_idx] - offsets, max_sizes[piece_idx])
        return self._with(
            self.starts[piece_idx] + offsets, sizes, self.anchors[piece_idx]
        )

    def repeats(self) -> np.ndarray:
        """Return a mask of the pieces that are exact duplicates of an earlier piece."""
        return SuffixArray(self.data, self.starts, self.lengths, self.anchors).repeats()

    def _with(
        self, starts: np.ndarray, sizes: np.ndarray, anchors: np.ndarray
    ) -> "Pieces":
        return Pieces(self.data, self.window, starts, sizes, anchors)


def split_at_anchors(
    data: bytes, offsets: np.ndarray, window: int
) -> tuple[Pieces, np.ndarray]:
    """Split the texts delimited by ``offsets`` into pieces that cover all their windows.

    No window crosses a text boundary. Also returns the anchors that recur within a run of
    windows, since such a run may contain duplicate windows.
    """
    anchor_words = max(1, window // (3 * WORD_BYTES))
    n_kgrams = window - anchor_words * WORD_BYTES + 1
    change_points, anchors, recurring = ([np.empty(0, np.int64)] for _ in range(3))
    # Consecutive blocks overlap by one window so that no anchor change is missed.
    for block_start in range(0, len(data) - window + 1, _STRIDE):
        hashes = _string_hashes(
            data[block_start : block_start + _STRIDE + window], anchor_words
        )
        minimizers = _sliding_minimum(hashes, n_kgrams)
        changed = np.flatnonzero(
            np.concatenate([[block_start == 0], minimizers[1:] != minimizers[:-1]])
        )
        change_points.append(block_start + changed)
        anchors.append(minimizers[changed])
        recurring.append(
            np.unique(minimizers[:-1][hashes[n_kgrams:] == minimizers[:-1]])
        )
    change_points, anchors, recurring = map(
        np.concatenate, (change_points, anchors, recurring)
    )

    has_window = np.diff(offsets) >= window
    bounds = np.column_stack(
        [offsets[:-1][has_window], offsets[1:][has_window] - window + 1]
    ).ravel()
    split_points = np.sort(np.concatenate([change_points, bounds]))
    starts = split_points[:-1]
    sizes = np.diff(split_points)
    last_change = np.searchsorted(change_points, starts, "right") - 1
    runs = Pieces(data, window, starts, sizes, anchors[last_change])
    return (
        runs[np.searchsorted(bounds, starts, "right") % 2 == 1].cut(n_kgrams),
        recurring,
    )


def _string_hashes(data: bytes, n_words: int) -> np.ndarray:
    words = uint64_view(data).copy()
    hashes = np.zeros(len(words) - (n_words - 1) * WORD_BYTES, np.uint64)
    for offset in range(0, n_words * WORD_BYTES, WORD_BYTES):
        hashes = _mix_bits(hashes ^ words[offset : offset + len(hashes)])
    return hashes.view(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values *= _GOLDEN_RATIO_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
