"""Douglas-Peucker line simplification on the sphere."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, max_by, pandas_udf, struct

from wayfold.functions.geo import EARTH_RADIUS_M, has_valid_coordinates
from wayfold.operators.hot_keys import join_summary
from wayfold.operators.pieces import (
    rowwise_dot,
    split_into_pieces,
    map_pieces,
    split_short_and_long_tracks,
    unit_vectors,
)
from wayfold.sources.scratch import AppendOnlyTable, IterationCheckpoint

PIECE_POINTS = 65_536

_POINT_COLUMNS = ["activity_id", "seq", "lat", "lon"]


def simplify_polylines(
    points: DataFrame, tolerance_m: float, piece_points: int = PIECE_POINTS
) -> DataFrame:
    """Simplify tracks so that every removed valid point is within ``tolerance_m`` of the line.

    Points with invalid coordinates are dropped. Very long tracks are first split with DataFrame
    operations until each arc fits in a task. The in-memory algorithm would make the same splits,
    so the result does not depend on ``piece_points``.
    """
    tolerance_rad = tolerance_m / EARTH_RADIUS_M

    def simplify_pieces(pieces: DataFrame) -> DataFrame:
        def simplify_batch(batch: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
            return batch.loc[
                _douglas_peucker(unit_vectors(batch), bounds, tolerance_rad),
                _POINT_COLUMNS,
            ]

        return map_pieces(
            pieces,
            simplify_batch,
            "activity_id bigint, seq int, lat double, lon double",
        )

    valid_points = points.where(has_valid_coordinates()).select(*_POINT_COLUMNS)
    short_tracks, long_tracks = split_short_and_long_tracks(
        split_into_pieces(valid_points, piece_points)
    )
    if long_tracks is None:
        return simplify_pieces(short_tracks)
    # Deduplicate the endpoints shared by adjacent arcs.
    return simplify_pieces(short_tracks).union(
        simplify_pieces(
            _split_into_short_arcs(long_tracks, tolerance_rad, piece_points)
        ).distinct()
    )


def _split_into_short_arcs(
    points: DataFrame, tolerance_rad: float, piece_points: int
) -> DataFrame:
    """Split tracks at their farthest points until each arc is short or within tolerance.

    Arcs within tolerance keep only their endpoints. Each arc becomes a ``piece``, identified by
    the ``seq`` of its first point.
    """

    @pandas_udf("double")
    def angle_to_arc_udf(
        point: pd.DataFrame, start: pd.DataFrame, end: pd.DataFrame
    ) -> pd.Series:
        return pd.Series(_angle_to_arc(*map(unit_vectors, (point, start, end))))

    def make_arc(start_col: str, end_col: str) -> Column:
        return struct(col(start_col).alias("start"), col(end_col).alias("end"))

    seq = col("seq")
    point = struct("seq", "lat", "lon")
    endpoints = points.groupBy("activity_id").agg(
        F.min(point).alias("start"), F.max(point).alias("end")
    )
    final_arcs = AppendOnlyTable()
    checkpoint = IterationCheckpoint()
    points = checkpoint.store(
        join_summary(points.select(*_POINT_COLUMNS), endpoints, "activity_id")
    )
    while not points.isEmpty():
        arc_stats = (
            points.withColumn("offset", angle_to_arc_udf(point, "start", "end"))
            .groupBy("activity_id", "start")
            .agg(
                (count("*") <= piece_points).alias("is_short"),
                (F.max("offset") <= tolerance_rad).alias("fits"),
                max_by(point, struct("offset", -seq.cast("long"))).alias("farthest"),
            )
        )
        with_stats = join_summary(points, arc_stats, ["activity_id", "start"])
        is_final = col("is_short") | col("fits")
        is_needed = ~col("fits") | seq.isin(col("start.seq"), col("end.seq"))
        final_arcs.add(
            with_stats.where(is_final & is_needed).select(
                *_POINT_COLUMNS, col("start.seq").alias("piece")
            )
        )
        subarcs = inline(
            array(make_arc("start", "farthest"), make_arc("farthest", "end"))
        )
        in_subarc = seq.between(col("start.seq"), col("end.seq"))
        points = checkpoint.store(
            with_stats.where(~is_final)
            .select(*_POINT_COLUMNS, subarcs)
            .where(in_subarc)
        )
    return final_arcs.read()


def _douglas_peucker(
    xyz: np.ndarray, bounds: np.ndarray, tolerance_rad: float
) -> np.ndarray:
    """Run Douglas-Peucker, vectorized across all pieces, and return a mask of points to keep."""
    keep_mask = np.zeros(len(xyz), dtype=bool)
    keep_mask[bounds[:-1]] = keep_mask[bounds[1:] - 1] = True
    # Indices of the undecided points and of the retained endpoints of each point's arc.
    point_idx = np.flatnonzero(~keep_mask)
    start_idx = np.repeat(bounds[:-1], np.diff(bounds))[point_idx]
    end_idx = np.repeat(bounds[1:] - 1, np.diff(bounds))[point_idx]
    while len(point_idx):
        distance = _angle_to_arc(xyz[point_idx], xyz[start_idx], xyz[end_idx])
        is_arc_start = np.r_[True, start_idx[1:] != start_idx[:-1]]
        arc_idx = np.cumsum(is_arc_start) - 1
        arc_starts = np.flatnonzero(is_arc_start)
        max_distance = np.maximum.reduceat(distance, arc_starts)[arc_idx]
        tied_idx = np.where(distance == max_distance, point_idx, len(xyz))
        farthest_idx = np.minimum.reduceat(tied_idx, arc_starts)[arc_idx]

        needs_split = max_distance > tolerance_rad
        keep_mask[farthest_idx[needs_split]] = True
        is_undecided = needs_split & (point_idx != farthest_idx)
        start_idx = np.where(point_idx > farthest_idx, farthest_idx, start_idx)[
            is_undecided
        ]
        end_idx = np.where(point_idx < farthest_idx, farthest_idx, end_idx)[
            is_undecided
        ]
        point_idx = point_idx[is_undecided]
    return keep_mask


def _angle_to_arc(point: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return each point's distance in radians to the minor great-circle arc ``start``-``end``."""
    from_start, from_end = point - start, point - end
    endpoint_chord = np.sqrt(
        np.minimum(rowwise_dot(from_start, from_start), rowwise_dot(from_end, from_end))
    )
    angle = 2 * np.arcsin(np.minimum(endpoint_chord / 2, 1))

    normal = np.cross(start, end - start)
    is_past_start = rowwise_dot(np.cross(normal, start), from_start) > 0
    projects_onto_arc = is_past_start & (
        rowwise_dot(np.cross(end, normal), from_end) > 0
    )
    normal = normal[projects_onto_arc]
    sine = np.abs(rowwise_dot(normal, from_start[projects_onto_arc])) / np.sqrt(
        rowwise_dot(normal, normal)
    )
    angle[projects_onto_arc] = np.arcsin(np.minimum(sine, 1))
    return angle
