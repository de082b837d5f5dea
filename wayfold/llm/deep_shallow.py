"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across groups.

Multikey quicksort sorts the suffixes to a shallow depth. Groups still tied at that depth have long
common prefixes, which quicksort would scan repeatedly, so they are sorted with blind tries instead.
Each step is an array operation over all unfinished groups, and no suffix is copied.
"""

import numpy as np

WORD_BYTES = 8
SHALLOW_BYTES = 16


def uint64_view(data: bytes) -> np.ndarray:
    """Return a view whose i-th element is the little-endian uint64 at byte offset i."""
    return np.ndarray(max(len(data) - WORD_BYTES + 1, 0), "<u8", data, strides=1)


class SuffixArray:
    """Suffixes of ``data`` at ``starts``, truncated to ``lengths`` of at least eight bytes.

    ``order`` holds the suffix indices sorted by class, then length, then bytes. ``differs`` marks
    each position in that order whose suffix differs from the previous one.
    """

    def __init__(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray, classes: np.ndarray
    ):
        self._bytes = np.frombuffer(data, np.uint8)
        self._words = uint64_view(data)
        self._starts, self._lengths = starts, lengths
        # Length in bytes of the prefix each suffix is known to share with the rest of its group.
        self._depths = np.zeros(len(starts), np.int64)
        self.order = np.lexsort((lengths, classes))
        self.differs = np.ones(len(starts), bool)
        self.differs[1:] = (np.diff(classes[self.order]) != 0) | (
            np.diff(lengths[self.order]) != 0
        )

        positions = all_positions = np.arange(len(starts))
        rng = np.random.default_rng(0)
        while len(positions := self._unfinished(positions, SHALLOW_BYTES)):
            self._partition(positions, rng)
        positions = all_positions
        while len(positions := self._unfinished(positions, lengths.max(initial=0))):
            self._grow_tries(positions)

    def repeats(self) -> np.ndarray:
        """Return a mask of suffixes that duplicate a lower-indexed suffix in the same class."""
        first_indices = np.minimum.reduceat(self.order, np.flatnonzero(self.differs))
        is_duplicate = np.ones(len(self.order), bool)
        is_duplicate[first_indices] = False
        return is_duplicate

    def _unfinished(self, positions: np.ndarray, depth: int) -> np.ndarray:
        """Filter whole groups to those with multiple members not yet compared up to ``depth``."""
        is_group_start = self.differs[positions]
        suffixes = self.order[positions]
        is_singleton = is_group_start & np.roll(is_group_start, -1)
        is_pending = self._depths[suffixes] < np.minimum(self._lengths[suffixes], depth)
        return positions[is_pending & ~is_singleton]

    def _groups(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        group_starts = np.flatnonzero(self.differs[positions])
        return group_starts, np.diff(group_starts, append=len(positions))

    def _split(
        self, positions: np.ndarray, subgroup_ids: np.ndarray, n_subgroups: int
    ) -> None:
        """Split each group by the subgroup IDs assigned to its members."""
        keys = np.cumsum(self.differs[positions]) * n_subgroups + subgroup_ids
        sort_order = np.argsort(keys)
        self.order[positions] = self.order[positions[sort_order]]
        self.differs[positions[1:]] = np.diff(keys[sort_order]) != 0

    def _partition(self, positions: np.ndarray, rng: np.random.Generator) -> None:
        """Run one multikey quicksort step: a three-way partition on the next eight bytes."""
        suffixes, (group_starts, sizes) = self.order[positions], self._groups(positions)
        offsets = np.minimum(
            self._depths[suffixes], self._lengths[suffixes] - WORD_BYTES
        )
        keys = self._words[self._starts[suffixes] + offsets].byteswap()
        pivot = np.repeat(keys[group_starts + rng.integers(sizes)], sizes)
        is_equal = keys == pivot
        self._depths[suffixes[is_equal]] += WORD_BYTES
        self._split(positions, 2 * (keys > pivot) + is_equal, 3)

    def _grow_tries(self, positions: np.ndarray) -> None:
        """Add one leaf, and the nodes on its path, to each unfinished branch of the blind tries.

        A node stores only a mismatch offset, and a branch only the byte at that offset, so one
        comparison with the leaf determines each suffix's branch. In trie order, smaller branches
        come first (top-down), then the leaf and its duplicates, then larger branches (bottom-up).
        """
        suffixes, (group_starts, sizes) = self.order[positions], self._groups(positions)
        leaves = np.repeat(suffixes[group_starts], sizes)
        lengths = self._lengths[suffixes]
        offsets = self._common_prefixes(suffixes, leaves)
        clamped = np.minimum(offsets, lengths - 1)
        suffix_byte, leaf_byte = (
            self._bytes[self._starts[ids] + clamped] for ids in (suffixes, leaves)
        )
        nodes = np.where(suffix_byte > leaf_byte, 2 * lengths - offsets, offsets)
        self._depths[suffixes] = offsets + 1
        self._split(positions, 256 * nodes + suffix_byte, 256 * (2 * lengths.max() + 1))

    def _common_prefixes(self, suffixes: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        prefix_lengths = self._lengths[suffixes].astype(np.int64)
        pairs = np.flatnonzero(suffixes != leaves)
        left = self._starts[suffixes[pairs]]
        right = self._starts[leaves[pairs]]
        offset = self._depths[suffixes[pairs]]
        limit = prefix_lengths[pairs] - WORD_BYTES
        while len(pairs):
            offset = np.minimum(offset, limit)
            xor = self._words[left + offset] ^ self._words[right + offset]
            mismatches = np.flatnonzero(xor)
            trailing_zeros = np.bitwise_count(
                ~xor[mismatches] & (xor[mismatches] - np.uint64(1))
            )
            prefix_lengths[pairs[mismatches]] = offset[mismatches] + trailing_zeros // 8
            active = np.flatnonzero((xor == 0) & (offset < limit))
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            limit = limit[active]
            offset = offset[active] + WORD_BYTES
        return prefix_lengths
