"""Compressed sparse row (CSR) count matrices with row-wise multiplication (Gustavson, 1978)."""

import dataclasses
import itertools

import numpy as np

from wayfold.llm.batches import sizes_to_offsets

# Compute product rows in batches of about this many terms so they fit in the CPU cache.
_TERMS_PER_STEP = 1 << 14


@dataclasses.dataclass(frozen=True)
class Csr:
    """A CSR matrix. Row i has its ``values`` and sorted ``columns`` at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, run_lengths: np.ndarray) -> "Csr":
        """Build an incidence matrix with one row per consecutive run and one column per element."""
        offsets = sizes_to_offsets(run_lengths)
        return cls(
            offsets,
            np.arange(offsets[-1]),
            np.broadcast_to(1, offsets[-1]),
            offsets[-1],
        )

    @classmethod
    def of_entries(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray | int,
        shape: tuple[int, int],
    ) -> "Csr":
        """Build a matrix from coordinate (COO) entries in any order, summing duplicates."""
        n_rows, n_cols = shape
        flat_idx = rows * np.int64(n_cols) + columns
        values = np.broadcast_to(values, flat_idx.shape)
        if (flat_idx[1:] < flat_idx[:-1]).any():
            order = np.argsort(flat_idx)
            flat_idx, rows, columns, values = (
                a[order] for a in (flat_idx, rows, columns, values)
            )
        is_first = np.ones(len(flat_idx), bool)
        np.not_equal(flat_idx[1:], flat_idx[:-1], out=is_first[1:])
        if not is_first.all():
            starts = np.flatnonzero(is_first)
            rows, columns, values = (
                rows[starts],
                columns[starts],
                np.add.reduceat(values, starts),
            )
        return cls(
            sizes_to_offsets(np.bincount(rows, minlength=n_rows)),
            columns,
            values,
            n_cols,
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def T(self) -> "Csr":
        """The transpose."""
        return Csr.of_entries(
            self.columns, self.rows, self.values, (self.width, len(self))
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense vector."""
        return np.diff(
            sizes_to_offsets(self.values * vector[self.columns])[self.bounds]
        )

    def __matmul__(self, other: "Csr") -> "Csr":
        """Multiply by ``other``, computing each output row as a weighted sum of its rows."""
        term_counts = other.sizes[self.columns]
        term_offsets = sizes_to_offsets(term_counts)
        batch_starts = (
            np.flatnonzero(np.diff(term_offsets[self.bounds[:-1]] // _TERMS_PER_STEP))
            + 1
        )
        rows = self.rows
        shifts = other.bounds[self.columns] - term_offsets[:-1]
        blocks = []
        for row_start, row_stop in itertools.pairwise([0, *batch_starts, len(self)]):
            start = self.bounds[row_start]
            stop = self.bounds[row_stop]
            left_idx = np.repeat(np.arange(start, stop), term_counts[start:stop])
            right_idx = shifts[left_idx] + np.arange(
                term_offsets[start], term_offsets[stop]
            )
            terms = self.values[left_idx] * other.values[right_idx]
            shape = (row_stop - row_start, other.width)
            blocks.append(
                Csr.of_entries(
                    rows[left_idx] - row_start, other.columns[right_idx], terms, shape
                )
            )
        sizes, columns, values = zip(
            *((block.sizes, block.columns, block.values) for block in blocks)
        )
        offsets = sizes_to_offsets(np.concatenate(sizes))
        return Csr(
            offsets, np.concatenate(columns), np.concatenate(values), other.width
        )
