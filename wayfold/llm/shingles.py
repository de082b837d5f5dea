"""Build exact word shingle sets from texts and compute their MinHash signatures (Broder, 1997)."""

import dataclasses
import functools
import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wayfold.llm.batches import hash_texts, run_indices_and_positions, sizes_to_offsets

# Each MinHash value in a signature is truncated to this type.
MINHASH_DTYPE = np.dtype("<u2")
# Maximum probability that signature verification rejects a true near-duplicate pair.
_VERIFICATION_RISK = 1e-9
# An odd multiplier for hashing: 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclasses.dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Near duplicates have shingle sets with a Jaccard similarity of at least ``percent``. A pair is
    a candidate if all ``band_size`` MinHash values match in at least one of ``n_bands`` bands.
    """

    shingle_words: int = 5
    percent: int = 80
    n_bands: int = 48
    band_size: int = 6

    def __post_init__(self):
        if min(dataclasses.astuple(self)) < 1 or self.percent > 100:
            raise ValueError(f"{self} needs positive numbers, and at most 100 percent")

    @property
    def n_minima(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_size

    @property
    def miss_chance(self) -> float:
        """The false negative probability at the threshold. It drops sharply as similarity rises."""
        no_collision_prob = (1 - (self.percent / 100) ** self.band_size) ** self.n_bands
        return no_collision_prob + _VERIFICATION_RISK

    @functools.cached_property
    def least_agreement(self) -> int:
        """A high-probability lower bound on matching MinHash values between near duplicates."""
        n, p = self.n_minima, self.percent / 100
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(
            cdf <= _VERIFICATION_RISK for cdf in itertools.accumulate(binomial_pmf)
        )

    def holds(
        self, n_shared: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the Jaccard threshold, given its intersection size."""
        return 100 * n_shared >= self.percent * (size + other_sizes - n_shared)


class ShingleSets:
    """The distinct shingles of each text in a batch, encoded as collision-free integer ids.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is one shingle,
    and a text with no words has none.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
        self.words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        n_words = self.words.value_lengths().fill_null(0).to_numpy()
        encoded = self.words.flatten().dictionary_encode()
        # Append a padding id for texts shorter than one shingle.
        word_ids = np.append(encoded.indices.to_numpy(), len(encoded.dictionary))
        word_hashes = np.append(hash_texts(encoded.dictionary), _GOLDEN_RATIO_64)

        text_indices, positions = run_indices_and_positions(
            np.maximum(n_words - shingle_words + 1, n_words > 0)
        )
        offsets = sizes_to_offsets(n_words)
        starts = offsets[text_indices] + positions
        stops = offsets[text_indices + 1]
        shingle_ids = word_ids[starts]
        self._hashes = word_hashes
        for step in range(1, shingle_words):
            next_word_ids = word_ids[np.where(starts + step < stops, starts + step, -1)]
            shingle_ids, pairs = pd.factorize(shingle_ids << 32 | next_word_ids)
            prefix_hashes = self._hashes[pairs >> 32] * _GOLDEN_RATIO_64
            self._hashes = (prefix_hashes ^ prefix_hashes >> 32) + word_hashes[
                pairs & 0xFFFFFFFF
            ]

        packed_keys = np.sort(text_indices << 32 | shingle_ids)
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) != 0]
        self.sizes = np.bincount(packed_keys >> 32, minlength=len(texts))
        self._numbers, self._bounds = packed_keys & 0xFFFFFFFF, sizes_to_offsets(
            self.sizes
        )
        self._is_marked = np.zeros(len(self._hashes), bool)

    def signatures(self, n_hashes: int) -> np.ndarray:
        """Return one row per set, holding its minimum under each of ``n_hashes`` hash functions.

        The functions come from the universal multiply-add-shift family (Dietzfelbinger, 1996).
        """
        keys = self._hashes[self._numbers] >> 32
        is_nonempty = self.sizes > 0
        starts = self._bounds[:-1][is_nonempty]
        values = np.empty_like(keys)
        minhashes = np.zeros((n_hashes, len(self.sizes)), MINHASH_DTYPE)
        for row, (multiplier, addend) in zip(minhashes, _hash_coefficients(n_hashes)):
            np.add(np.multiply(keys, multiplier, out=values), addend, out=values)
            row[is_nonempty] = np.minimum.reduceat(values, starts) >> 32
        return np.ascontiguousarray(minhashes.T)

    def shared(self, text_index: int, other_indices: np.ndarray) -> np.ndarray:
        """Count the shingles that set ``text_index`` shares with each set in ``other_indices``."""
        self._is_marked[self._members(text_index)] = True
        counts = [
            np.count_nonzero(self._is_marked[self._members(i)]) for i in other_indices
        ]
        self._is_marked[self._members(text_index)] = False
        return np.array(counts, np.int64)

    def _members(self, text_index: int) -> np.ndarray:
        return self._numbers[self._bounds[text_index] : self._bounds[text_index + 1]]


def _hash_coefficients(n_hashes: int) -> np.ndarray:
    """Return a multiplier and an addend per hash function, deterministic across machines."""
    coefficients = (xxhash.xxh64_intdigest(b"", seed) for seed in range(2 * n_hashes))
    return np.fromiter(coefficients, np.uint64).reshape(n_hashes, 2)
