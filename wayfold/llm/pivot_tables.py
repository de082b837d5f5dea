"""Link all 64-bit fingerprints within a small Hamming distance of each other.

Each task builds a table of Hamming distances from its fingerprints to fixed pivots. By the
triangle inequality, the largest difference between two rows is a lower bound on the distance
between their fingerprints. This prunes nearly every pair; the rest are verified exactly.

Fingerprints are partitioned using the pigeonhole principle: if two differ in at most d bits, they
match on at least one of any d + 1 disjoint bands, so there are no false negatives.
"""

import functools
import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    call_function,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from wayfold.session import spread, task_count
from wayfold.sources.scratch import materialize

N_PIVOTS = 16
CELL_ROWS = 512
_ROWS_PER_TABLE = 200_000


def hamming_links(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return edges (``src``, ``dst``) between distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` bits. Each
    task reduces its pairs to star graphs, so a dense cluster of fingerprints yields few edges.
    """
    pivots = np.random.default_rng(0).integers(0, 2**64, N_PIVOTS, dtype=np.uint64)

    def build_edges(group: pa.Table) -> pa.Table:
        hashes = group["fingerprint"].to_numpy()
        roots = _find_component_roots(
            hashes.view(np.uint64), group["cell"].to_numpy(), pivots, max_distance
        )
        leaves = np.flatnonzero(hashes[roots] != hashes)
        return pa.table({"src": hashes[leaves], "dst": hashes[roots[leaves]]})

    n_rows = fingerprints.count() * (max_distance + 1)
    n_tables = max(
        math.ceil(n_rows / _ROWS_PER_TABLE), 4 * task_count(fingerprints.sparkSession)
    )
    cells = _assign_cells(
        fingerprints, max_distance + 1, max(max_cell_rows, 2**max_distance)
    )
    partitioned = spread(
        cells.withColumn("table", pmod("cell", lit(n_tables))), "table"
    )
    return partitioned.groupBy("table").applyInArrow(
        build_edges, "src bigint, dst bigint"
    )


def _assign_cells(
    fingerprints: DataFrame, n_bands: int, max_cell_rows: int
) -> DataFrame:
    """Replicate each ``fingerprint`` into bounded cells so that every close pair shares a ``cell``.

    Oversized cells are split by banding again on the bits that still vary within them.
    """
    masks_expr = _band_masks(lit(-1).cast("long"), n_bands)
    initial_masks = fingerprints.sparkSession.range(1).select(masks_expr).first()[0]
    pending = fingerprints.select(
        "fingerprint", lit(0).alias("cell"), lit(initial_masks).alias("bands")
    )
    assigned = []
    while True:
        subcells = transform(
            "bands",
            lambda band: xxhash64("cell", band, band.bitwiseAND(col("fingerprint"))),
        )
        exploded = pending.select("fingerprint", explode(subcells).alias("cell"))
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized_cells = materialize(
            exploded.groupBy("cell")
            .agg(count("*").alias("rows"), varying_bits.alias("varying"))
            .filter(col("rows") > max_cell_rows)
            .select("cell", _band_masks(col("varying"), n_bands).alias("bands"))
        )
        if oversized_cells.isEmpty():
            return functools.reduce(DataFrame.unionByName, assigned, exploded)
        assigned.append(exploded.join(oversized_cells, "cell", "left_anti"))
        pending = materialize(exploded.join(oversized_cells, "cell"))


def _band_masks(bits: Column, n_bands: int) -> Column:
    """Distribute the set bits round-robin across ``n_bands`` masks."""
    bit_masks = transform(
        sequence(lit(0), lit(63)),
        lambda position: call_function("shiftleft", lit(1).cast("long"), position),
    )
    set_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)
    return transform(
        sequence(lit(0), lit(n_bands - 1)),
        lambda band: aggregate(
            F.filter(set_bits, lambda _, index: index % n_bands == band),
            lit(0).cast("long"),
            lambda mask, bit: mask.bitwiseOR(bit),
        ),
    )


def _find_component_roots(
    hashes: np.ndarray, cells: np.ndarray, pivots: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return each row's root: the lowest row index connected to it by close pairs in its cell.

    Rows are sorted by cell and distance to the first pivot, so each row is compared with the
    following rows only until that distance alone rules them out.
    """
    pivot_dists = np.bitwise_count(hashes[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort((pivot_dists[:, 0], cells))
    hashes = hashes[order]
    cells = cells[order]
    pivot_dists = pivot_dists[order]
    roots = np.arange(len(hashes))
    left = np.arange(len(hashes))
    for step in itertools.count(1):
        left = left[left + step < len(hashes)]
        in_range = pivot_dists[left + step, 0] - pivot_dists[left, 0] <= max_distance
        left = left[in_range & (cells[left + step] == cells[left])]
        if not len(left):
            return roots
        candidates = left[
            np.abs(pivot_dists[left + step] - pivot_dists[left]).max(axis=1)
            <= max_distance
        ]
        distances = np.bitwise_count(hashes[candidates] ^ hashes[candidates + step])
        matches = candidates[distances <= max_distance]
        roots = _union_components(roots, order[matches], order[matches + step])


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
