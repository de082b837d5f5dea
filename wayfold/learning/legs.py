"""Segmentation of tracks into single-mode legs using a hidden Markov model.

Emission (speed per mode) and transition probabilities are estimated from interval labels. Both
come from counts, so training is a single aggregation. The most likely mode sequence of a track
changes mode only where the observed speeds outweigh the low probability of a transition.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    lag,
    least,
    lit,
    log,
    max_by,
    min_by,
    when,
)

from wayfold.functions.activity import normalized_mode
from wayfold.functions.clock import from_seconds, speed_kmh, to_seconds
from wayfold.ingest.labels import covered_points
from wayfold.learning.features import STANDING_KMH
from wayfold.learning.mode_chain import UNCONSTRAINED, N_BANDS, NO_BAND, ModeChain
from wayfold.operators.pieces import (
    split_into_pieces,
    map_pieces,
    split_short_and_long_tracks,
)
from wayfold.operators.tracks import (
    block_window,
    assign_blocks,
    with_neighbours,
    with_running_count,
    with_steps,
)
from wayfold.sources.scratch import materialize, new_output_path, save
from wayfold.sources.tables import read_activity_owners, read_points, read_table

POINTS_PER_CHUNK = 4096

# Each speed band is 20% faster than the previous one, up to about 1,200 km/h.
_BAND_RATIO = 1.2


def with_speed_bands(points: DataFrame) -> DataFrame:
    """Return each point with the distance and speed ``band`` of the step that ends at it."""
    speed = col("speed")
    moving_band = floor(log(speed / STANDING_KMH) / math.log(_BAND_RATIO)) + 1
    band = (
        when(speed >= STANDING_KMH, least(moving_band, lit(N_BANDS - 1)))
        .when(speed.isNotNull() & (lag(speed).over(block_window()) >= STANDING_KMH), 0)
        .otherwise(NO_BAND)
    )
    return (
        with_steps(points)
        .withColumn("speed", speed_kmh(col("distance_km"), col("elapsed_s")))
        .select(
            "activity_id",
            "seq",
            "date_time",
            "distance_km",
            band.cast("int").alias("band"),
        )
    )


def count_examples(banded_points: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Count labeled points by ``mode``, ``band`` and previous mode (``before``) for the model."""
    return (
        assign_blocks(covered_points(banded_points, label_lines))
        .withColumn("mode", normalized_mode())
        .withColumn("before", lag("mode").over(block_window()))
        .groupBy("before", "mode", "band")
        .count()
    )


def split_into_legs(
    banded_points: DataFrame, chain: ModeChain, points_per_chunk: int = POINTS_PER_CHUNK
) -> DataFrame:
    """Split each track into legs, numbered from 1. Every point belongs to exactly one leg.

    Long tracks are decoded in chunks of ``points_per_chunk``, which does not affect the result.
    """

    def decode_fragments(points: pd.DataFrame, bounds: np.ndarray) -> pd.DataFrame:
        mode_indices = chain.decode(points, bounds)
        fragment_bounds = np.union1d(bounds, np.flatnonzero(np.diff(mode_indices)) + 1)
        first_idx = fragment_bounds[:-1]
        last_idx = fragment_bounds[1:] - 1
        return points.iloc[first_idx][["activity_id", "seq", "second"]].assign(
            mode=mode_indices[first_idx],
            last_seq=points["seq"].to_numpy()[last_idx],
            last_second=points["second"].to_numpy()[last_idx],
            n_points=np.diff(fragment_bounds),
            km=np.add.reduceat(points["distance_km"].fillna(0.0).to_numpy(), first_idx),
        )

    observations = banded_points.select(
        "activity_id",
        "seq",
        to_seconds("date_time").alias("second"),
        "distance_km",
        "band",
    )
    schema = (
        "activity_id bigint, seq int, second bigint, mode int, last_seq int, last_second bigint, "
        "n_points bigint, km double"
    )
    short_tracks, long_tracks = split_short_and_long_tracks(
        split_into_pieces(observations, points_per_chunk)
    )
    chunks = short_tracks.withColumns(
        {"entry": lit(UNCONSTRAINED), "exit": lit(UNCONSTRAINED)}
    )
    if long_tracks is not None:
        long_tracks = materialize(long_tracks.drop("last_piece"))
        chunks = chunks.unionByName(
            long_tracks.join(chain.piece_ends(long_tracks), ["activity_id", "piece"])
        )
    # A leg that crosses a chunk boundary is emitted as two fragments.
    fragments = materialize(map_pieces(chunks, decode_fragments, schema))
    fragments = assign_blocks(with_neighbours(fragments, fragments.columns[2:]))
    is_leg_start = ~col("mode").eqNullSafe(col("previous_mode"))
    mode = get(lit(chain.modes).cast("array<string>"), col("mode"))
    return (
        with_running_count(fragments, "leg_no", is_leg_start)
        .groupBy(
            "activity_id", col("leg_no").cast("int"), mode.alias("transportation_mode")
        )
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            F.sum("n_points").alias("n_points"),
            from_seconds(min_by("second", "seq")).alias("start_date_time"),
            from_seconds(max_by("last_second", "seq")).alias("end_date_time"),
            F.sum("km").alias("distance_km"),
        )
    )


def split_mixed_mode_tracks(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Fit a hidden Markov model to the interval labels and split every track into legs.

    A single-mode track yields one leg. If no label covers any point, every track yields one leg
    with a null mode. The ``model`` is trained on all label lines and written under ``target``.
    """
    target = target or new_output_path(spark, "leg-model")
    owners = read_activity_owners(spark, data_dir)
    banded_points = materialize(
        with_speed_bands(read_points(spark, data_dir)).join(owners, "activity_id")
    )
    counts = count_examples(banded_points, read_table(spark, data_dir, "label_lines"))
    chain = ModeChain.from_counts(save(counts, f"{target}/model"))
    return owners.join(split_into_legs(banded_points, chain), "activity_id")
