"""Distinct contact counts per user, without materializing all pairs in dense cells.

Sparse cells are searched pairwise. Users in dense cells are assigned an index and matched against
whole cliques at once (see :mod:`~wayfold.operators.parties`). Fixes are compared individually, one
tile at a time, only where a clique is partly in range. Each tile emits a user's contacts as a
bitmap of user indices, and Spark's bitmap aggregates merge these to deduplicate the contacts.
"""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bucket_number,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wayfold.functions.geo import chord_m
from wayfold.operators.hot_keys import aggregate_after_join
from wayfold.operators.ordering import RangePartitionedRows
from wayfold.operators.parties import (
    CLIQUE_KEYS,
    POSITION_COLUMNS,
    NO_CLIQUE,
    FullCliqueContacts,
    build_bitmaps,
    assign_cliques,
    join_nearby_cliques,
)
from wayfold.operators.proximity import (
    Closeness,
    assign_grid_cells,
    find_pairs_in_cells,
)
from wayfold.session import spread
from wayfold.sources.scratch import materialize, materialize_with_sum

CROWD_USERS = 32
TILE_FIXES = 4096

# Bitmap size used by Spark's built-in bitmap functions.
_PAGE_BITS = 32_768
_ROWS_PER_STEP = 16
_TILE_KEYS = [*CLIQUE_KEYS, "page", "down", "across"]
_CONTACT_BITMAP_SCHEMA = "number bigint, page bigint, met binary, links array<bigint>"


class Neighbours(NamedTuple):
    """Edges (``src``, ``dst``) preserving contact connectivity, and per-user counts (``n_met``)."""

    links: DataFrame
    counts: DataFrame


def neighbours(
    fixes: DataFrame,
    closeness: Closeness,
    crowd_users: int = CROWD_USERS,
    tile_fixes: int = TILE_FIXES,
) -> Neighbours:
    """Find neighbours among materialized ``fixes``, omitting users with no contacts.

    A cell with at least ``crowd_users`` users is dense and is split into tiles of about
    ``tile_fixes`` fixes per side. Both parameters affect only performance.
    """
    thresholds = closeness.metres, closeness.seconds
    bucketed = assign_grid_cells(fixes, *thresholds)
    cell_counts = bucketed.groupBy("bucket").agg(
        count_distinct("user_id").alias("n_users")
    )
    dense_cells, n_dense_cells = materialize_with_sum(
        cell_counts.filter(col("n_users") >= crowd_users), lit(1)
    )
    sparse_fixes = (
        bucketed.join(dense_cells, "bucket", "left_anti") if n_dense_cells else bucketed
    )
    nearby_pairs = find_pairs_in_cells(
        sparse_fixes, "user_id", *thresholds, merge_copies=True
    )
    sparse_edges = materialize(
        nearby_pairs.select("a.user_id", "b.user_id").toDF("src", "dst").distinct()
    )
    contacts = sparse_edges.toDF("user_id", "other").union(
        sparse_edges.select("dst", "src")
    )
    if not n_dense_cells:
        return Neighbours(
            sparse_edges, contacts.groupBy("user_id").agg(count("*").alias("n_met"))
        )

    dense_fixes = bucketed.join(dense_cells, "bucket", "left_semi")
    dense_fixes = materialize(
        aggregate_after_join(dense_fixes, dense_fixes.columns, count("*").alias("n"))
    )
    user_index = materialize(_index_users(dense_fixes))
    indexed_fixes = dense_fixes.join(user_index, "user_id")
    members = materialize(assign_cliques(indexed_fixes, closeness, tile_fixes))
    candidates = materialize(join_nearby_cliques(members, closeness))
    clique_contacts = FullCliqueContacts(candidates, members)
    probes = candidates.filter(~col("meets_all"))
    tile_contacts = materialize(
        _find_tile_contacts(probes, members, closeness, tile_fixes)
    )
    dense_edges = (
        tile_contacts.select("number", explode("links").alias("linked"))
        .union(clique_contacts.links())
        .filter(col("number") != col("linked"))
        .distinct()
        .join(user_index.toDF("src", "number"), "number")
        .join(user_index.toDF("dst", "linked"), "linked")
    )
    counts = _count_neighbours(contacts, tile_contacts, clique_contacts, user_index)
    return Neighbours(sparse_edges.union(dense_edges.select("src", "dst")), counts)


def _index_users(dense_fixes: DataFrame) -> DataFrame:
    """Assign each user a 1-based ``number``, consecutive per cell so its users share bitmaps."""
    users = materialize(
        dense_fixes.groupBy("user_id").agg(F.min("bucket").alias("bucket"))
    )
    indexed = RangePartitionedRows(users, ["bucket", "user_id"]).with_running_totals(
        {"number": lit(1)}
    )
    return indexed.select("user_id", "number")


def _count_neighbours(
    contacts: DataFrame,
    tile_contacts: DataFrame,
    clique_contacts: FullCliqueContacts,
    user_index: DataFrame,
) -> DataFrame:
    """Count each user's distinct contacts across sparse and dense cells.

    Two indexed users may also be in contact in a dense cell, so their sparse-cell pair is merged
    into the bitmaps to avoid double counting.
    """
    contacts = contacts.join(user_index, "user_id", "left").join(
        user_index.toDF("other", "bit"), "other", "left"
    )
    both_indexed = isnotnull("number") & isnotnull("bit")
    sparse_bitmaps = build_bitmaps(contacts.filter(both_indexed), ["number"], "bit")
    indexed_counts = clique_contacts.counts(
        tile_contacts.drop("links").unionByName(sparse_bitmaps)
    ).join(user_index, "number")
    unindexed_counts = contacts.filter(~both_indexed).select("user_id", lit(1))
    partial_counts = (
        indexed_counts.select("user_id", "n_met")
        .union(unindexed_counts)
        .filter(col("n_met") > 0)
    )
    return partial_counts.groupBy("user_id").agg(F.sum("n_met").alias("n_met"))


def _find_tile_contacts(
    probes: DataFrame, members: DataFrame, closeness: Closeness, tile_fixes: int
) -> DataFrame:
    """Compare probe fixes with the members of their candidate cliques, tile by tile."""
    # Split cliques by bitmap page, so a tile emits one bitmap per probe user at any clique size.
    page = when(col("spot") != NO_CLIQUE, bitmap_bucket_number("number")).otherwise(0)
    targets = members.withColumn("page", page)
    n_tiles = ceil(count("*") / tile_fixes)
    heights = probes.groupBy(*CLIQUE_KEYS).agg(n_tiles.alias("n_down"))
    widths = targets.groupBy(*CLIQUE_KEYS, "page").agg(n_tiles.alias("n_across"))
    layouts = materialize(heights.join(widths, CLIQUE_KEYS))

    def group_by_tile(
        fixes: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        tiles = fixes.select(
            *(
                col(name).alias(name)
                for name in (*CLIQUE_KEYS, "page", "number", *POSITION_COLUMNS)
            ),
            pmod(xxhash64("number", *POSITION_COLUMNS), f"n_{hash_axis}").alias(
                hash_axis
            ),
            explode(sequence(lit(0), col(f"n_{replicate_axis}") - 1)).alias(
                replicate_axis
            ),
        )
        return spread(tiles, *_TILE_KEYS).groupBy(*_TILE_KEYS)

    def compare(probes: pa.Table, targets: pa.Table) -> pa.Table:
        return _compare_tile(
            probes.sort_by("number"), targets.sort_by("number"), closeness
        )

    probe_tiles = group_by_tile(probes.join(layouts, CLIQUE_KEYS), "down", "across")
    target_tiles = group_by_tile(
        targets.join(layouts, [*CLIQUE_KEYS, "page"]), "across", "down"
    )
    return probe_tiles.cogroup(target_tiles).applyInArrow(
        compare, _CONTACT_BITMAP_SCHEMA
    )


def _compare_tile(
    probes: pa.Table, targets: pa.Table, closeness: Closeness
) -> pa.Table:
    """Return each probe user's contact bitmaps and edges for one tile.

    A probe user is linked to the root of its connected component and to the targets no earlier
    probe user matched. This preserves connectivity with one edge per bitmap and one per target.
    """
    probe_users, probe_starts = np.unique(probes["number"], return_index=True)
    target_users, target_starts = np.unique(targets["number"], return_index=True)
    adjacency = _contact_matrix(probes, targets, closeness)
    adjacency = np.logical_or.reduceat(
        np.logical_or.reduceat(adjacency, probe_starts), target_starts, axis=1
    )
    adjacency &= probe_users[:, None] != target_users

    roots = probe_users[_find_component_roots(adjacency)]
    rows = []
    is_unlinked = np.ones(len(target_users), bool)
    pages, bits = np.divmod(target_users - 1, _PAGE_BITS)
    for start, stop in itertools.pairwise(
        [*np.unique(pages, return_index=True)[1], len(pages)]
    ):
        for i in np.flatnonzero(adjacency[:, start:stop].any(axis=1)):
            bitmap = np.zeros(_PAGE_BITS, bool)
            bitmap[bits[start:stop]] = adjacency[i, start:stop]
            packed = np.packbits(bitmap, bitorder="little").tobytes()
            new_targets = start + np.flatnonzero(
                adjacency[i, start:stop] & is_unlinked[start:stop]
            )
            is_unlinked[new_targets] = False
            rows.append(
                (
                    probe_users[i],
                    pages[start] + 1,
                    packed,
                    [roots[i], *target_users[new_targets]],
                )
            )
    fields = {
        "number": "int64",
        "page": "int64",
        "met": "binary",
        "links": pa.list_(pa.int64()),
    }
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))


def _contact_matrix(
    probes: pa.Table, targets: pa.Table, closeness: Closeness
) -> np.ndarray:
    """Return a boolean contact matrix of probe fixes (rows) by target fixes (columns)."""
    positions = [
        [table[name].to_numpy() for name in POSITION_COLUMNS]
        for table in (probes, targets)
    ]
    is_contact = np.empty((len(probes), len(targets)), bool)
    for start in range(0, len(probes), _ROWS_PER_STEP):
        batch = slice(start, start + _ROWS_PER_STEP)
        seconds, *offsets = (
            probe[batch, None] - target for probe, target in zip(*positions)
        )
        is_near = sum(offset**2 for offset in offsets) <= chord_m(closeness.metres) ** 2
        is_contact[batch] = is_near & (abs(seconds) <= closeness.seconds)
    return is_contact


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component, by BFS over shared columns."""
    roots = np.full(len(adjacency), -1)
    is_visited = np.zeros(adjacency.shape[1], bool)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            columns = np.flatnonzero(adjacency[frontier].any(axis=0) & ~is_visited)
            is_visited[columns] = True
            frontier = np.flatnonzero(adjacency[:, columns].any(axis=1) & (roots < 0))
    return roots
