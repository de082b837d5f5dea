"""Process tracks with NumPy in bounded-size pieces, for scans that SQL cannot express."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from wayfold.operators.tracks import assign_blocks, with_running_count
from wayfold.sources.scratch import materialize


def split_into_pieces(points: DataFrame, piece_size: int) -> DataFrame:
    """Split tracks into pieces of about ``piece_size`` points, adding a 0-based ``piece`` index.

    A track with at most ``piece_size`` points is a single piece, regardless of gaps in ``seq``.
    Only points with a high ``seq`` need counting, and Parquet statistics prune the rest.
    """
    is_head = col("seq") < piece_size
    head = points.where(col("activity_id").isNotNull() & is_head)
    tail = with_running_count(assign_blocks(points.where(~is_head)), "place", lit(True))
    piece = floor((col("place") - 1) / piece_size).cast("int")
    return head.withColumn("piece", lit(0)).unionByName(
        tail.select(*points.columns, piece.alias("piece"))
    )


def split_short_and_long_tracks(
    pieces: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Return single-piece tracks, and multi-piece tracks with their ``last_piece`` (or None)."""
    later_pieces = pieces.where(col("piece") > 0)
    if later_pieces.isEmpty():
        return pieces, None
    long_tracks = materialize(
        later_pieces.groupBy("activity_id").agg(F.max("piece").alias("last_piece"))
    )
    return pieces.join(long_tracks, "activity_id", "left_anti"), pieces.join(
        long_tracks, "activity_id"
    )


def map_pieces(
    pieces: DataFrame,
    scan: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``scan(points, bounds)`` to batches of complete pieces, each sorted by ``seq``.

    Piece i of a batch spans rows ``bounds[i]`` to ``bounds[i + 1]``, end exclusive. Calling
    ``scan`` once per batch instead of once per track keeps Python overhead low.
    """

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carryover = None
        for batch in batches:
            points = pd.concat([carryover, batch], ignore_index=True)
            keys = points[["activity_id", "piece"]].to_numpy()
            bounds = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            if len(bounds) > 1:
                yield scan(points.iloc[: bounds[-1]], bounds)
            carryover = points.iloc[bounds[-1] :]
        if carryover is not None:
            yield scan(carryover, np.array([0, len(carryover)]))

    return (
        pieces.repartition("activity_id", "piece")
        .sortWithinPartitions("activity_id", "piece", "seq")
        .mapInPandas(scan_partition, schema)
    )


def unit_vectors(points: pd.DataFrame) -> np.ndarray:
    """Convert ``lat`` and ``lon`` to rows of (x, y, z) coordinates on the unit sphere."""
    lat = np.radians(points["lat"].to_numpy())
    lon = np.radians(points["lon"].to_numpy())
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the row-wise dot product of ``a`` and ``b``."""
    return np.einsum("ij,ij->i", a, b)
