"""Stateful operators for streams in update mode."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, floor, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wayfold.functions.clock import to_seconds
from wayfold.operators.tracks import assign_overlapping_blocks

# Tracks with adjacent IDs share a state row to reduce calls into Python. A row covers
# one block of each track, so its size is bounded.
_TRACKS_PER_STATE = 32

# Checkpoint layout of a buffered point. ``links`` counts the adjacent points paired with it.
_POINT_DTYPE = np.dtype(
    [
        ("activity_id", "<i8"),
        ("seq", "<i8"),
        ("second", "<i8"),
        ("lat", "<f8"),
        ("lon", "<f8"),
        ("links", "u1"),
    ]
)
_SEGMENT_SCHEMA = (
    "activity_id bigint, from_second bigint, from_lat double, from_lon double, "
    "second bigint, lat double, lon double"
)


def emit_completed_segments(points: DataFrame) -> DataFrame:
    """Emit each segment once, as soon as both of its endpoints have arrived.

    Returns ``activity_id`` plus ``second``, ``lat`` and ``lon`` for both endpoints; columns of the
    lower ``seq`` are named ``from_<column>``. A point is evicted from state once it is paired with
    both adjacent points, so only the first and last points of a complete track remain.
    """
    track_bucket = floor(col("activity_id") / _TRACKS_PER_STATE).alias("tracks")
    return (
        assign_overlapping_blocks(points)
        .withColumns({"second": to_seconds("date_time"), "links": lit(0)})
        .select(track_bucket, "block", *_POINT_DTYPE.names)
        .groupBy("tracks", "block")
        .applyInPandasWithState(
            _link_points,
            _SEGMENT_SCHEMA,
            "waiting binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )


def deduplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``keys`` once, in the batch where it first occurs.

    Uses an aggregation so that duplicates are combined before the shuffle. ``dropDuplicates``
    does no partial aggregation and would send all rows of a hot key to one task.
    """
    # Spark fixes the timestamp for each batch and reuses it when the batch is retried.
    return (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def _link_points(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    buffered = np.frombuffer(state.get[0] if state.exists else b"", _POINT_DTYPE)
    incoming = (
        np.rec.fromarrays([pdf[name] for name in _POINT_DTYPE.names], _POINT_DTYPE)
        for pdf in batches
    )
    points = np.concatenate([buffered, *incoming])
    order = np.lexsort([points["seq"], points["activity_id"]])
    points = points[order]
    is_new = order >= len(buffered)

    is_adjacent = (np.diff(points["activity_id"]) == 0) & (np.diff(points["seq"]) == 1)
    start_idx = np.flatnonzero(is_adjacent & (is_new[:-1] | is_new[1:]))
    points["links"][start_idx] += 1
    points["links"][start_idx + 1] += 1
    state.update((points[points["links"] < 2].tobytes(),))

    segments = {"activity_id": points["activity_id"][start_idx]}
    for name in ("second", "lat", "lon"):
        segments |= {
            f"from_{name}": points[name][start_idx],
            name: points[name][start_idx + 1],
        }
    yield pd.DataFrame(segments)
