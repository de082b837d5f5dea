"""Partition-local spatial clustering of the positions in each tick. Clusters never span ticks."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayfold.functions.geo import EARTH_RADIUS_M, TOLERANCE_M, degrees_of_latitude


def cluster_within_partitions(positions: DataFrame, metres: float) -> DataFrame:
    """Label each ``node`` with its connected ``component``: the smallest node or cell ID in it.

    Each row assigns a ``node`` at ``lat`` and ``lon`` to a ``cell`` of its ``tick``. Two cells are
    connected if their minimum (lat, lon) positions are within ``metres``. The rows of a tick must
    be contiguous within one partition and fit in a task's memory.
    """

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tick(batches):
            yield _cluster_batch(
                *(column.to_numpy() for column in table.columns), metres
            )

    cluster_input = positions.select("tick", "node", "cell", "lat", "lon")
    return cluster_input.mapInArrow(cluster_partition, "node bigint, component bigint")


def _rebatch_by_tick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in filter(len, batches):
        ticks = batch["tick"].to_numpy()
        last_tick_start = np.argmax(ticks == ticks[-1])
        if last_tick_start or (buffer and buffer[-1]["tick"][-1].as_py() != ticks[0]):
            yield pa.Table.from_batches([*buffer, batch[:last_tick_start]])
            buffer = []
        buffer.append(batch[last_tick_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _cluster_batch(
    tick: np.ndarray,
    node: np.ndarray,
    cell: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    metres: float,
) -> pa.RecordBatch:
    vertex_ids, vertex_idx = np.unique(
        np.concatenate([node, cell]), return_inverse=True
    )
    node, cell = np.split(vertex_idx, 2)
    order = np.lexsort((lon, lat, tick))
    cell_min_idx = order[np.sort(np.unique(cell[order], return_index=True)[1])]
    roots = _merged(np.arange(len(vertex_ids)), node, cell)
    for a, b in _sweep_close_pairs(
        tick[cell_min_idx], lat[cell_min_idx], lon[cell_min_idx], metres
    ):
        roots = _merged(roots, cell[cell_min_idx[a]], cell[cell_min_idx[b]])
    unique_nodes = np.unique(node)
    return pa.record_batch(
        {"node": vertex_ids[unique_nodes], "component": vertex_ids[roots[unique_nodes]]}
    )


def _sweep_close_pairs(
    tick: np.ndarray, lat: np.ndarray, lon: np.ndarray, metres: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays of nearby pairs in the same tick, comparing rows at increasing offsets.

    The input must be sorted by tick and latitude.
    """
    a = np.arange(len(tick))
    max_delta_lat = degrees_of_latitude(metres + TOLERANCE_M)
    for offset in itertools.count(1):
        a = a[a + offset < len(tick)]
        a = a[
            (tick[a + offset] == tick[a]) & (lat[a + offset] - lat[a] <= max_delta_lat)
        ]
        if not len(a):
            return
        b = a + offset
        delta_lat = np.radians(lat[b] - lat[a])
        delta_lon = np.radians(lon[b] - lon[a])
        cos_lat_product = np.cos(np.radians(lat[a])) * np.cos(np.radians(lat[b]))
        haversine = (
            np.sin(delta_lat / 2) ** 2 + cos_lat_product * np.sin(delta_lon / 2) ** 2
        )
        is_close = (
            EARTH_RADIUS_M * 2 * np.arcsin(np.sqrt(haversine.clip(0, 1))) <= metres
        )
        yield a[is_close], b[is_close]


def _merged(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``a`` and ``b`` pair using vectorized union-find.

    Returns the root of every element, which is the smallest member of its set.
    """
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
