"""Numeric movement features of tracks, independent of user, location and time."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    percentile_approx,
    when,
)

from wayfold.functions.activity import normalized_mode
from wayfold.functions.clock import day_of, speed_kmh
from wayfold.functions.geo import has_valid_coordinates
from wayfold.operators.tracks import block_window, with_steps

# Train/test cutoff: activities that start before this date form the training set.
TEST_FROM = datetime.date(2024, 2, 15)

# Minimum number of points with valid coordinates needed for meaningful movement features.
MIN_POINTS = 5

# Below this speed a logger is considered stationary, and any movement is GPS noise.
STANDING_KMH = 2.5
# A segment counts as a halt if its speed drops by more than this factor from the previous one.
_HALT_SLOWDOWN = 4

MOVEMENT_FEATURES = [
    "slow_kmh",
    "cruise_kmh",
    "fast_kmh",
    "top_kmh",
    "stop_share",
    "stop_rate",
]

_SPEED_QUANTILE_LEVELS = {
    "slow_kmh": 0.25,
    "cruise_kmh": 0.5,
    "fast_kmh": 0.75,
    "top_kmh": 0.9,
}
_QUANTILE_ACCURACY = 10_000


def starts_before(cutoff_date: datetime.date) -> Column:
    """Return whether an activity starts before ``cutoff_date``."""
    return day_of("start_date_time") < cutoff_date


def compute_movement_features(points: DataFrame) -> DataFrame:
    """Compute ``MOVEMENT_FEATURES`` and ``peak_kmh`` for each track with enough valid points.

    Speed features are quantiles over moving segments, so they are robust to long waits and GPS
    jumps. ``stop_share`` is the fraction of stationary segments. ``stop_rate`` is the number
    of halts per minute in motion, which distinguishes buses from cars.
    """
    speed = col("speed")
    is_moving = col("speed") >= STANDING_KMH
    quantiles = percentile_approx(
        when(is_moving, speed),
        list(_SPEED_QUANTILE_LEVELS.values()),
        _QUANTILE_ACCURACY,
    )
    minutes_moving = F.sum(when(is_moving, col("elapsed_s"))) / 60
    return (
        with_steps(points.filter(has_valid_coordinates()))
        .withColumn("speed", speed_kmh(col("distance_km"), col("elapsed_s")))
        .withColumn("halts", speed < lag(speed).over(block_window()) / _HALT_SLOWDOWN)
        .groupBy("activity_id")
        .agg(
            count("*").alias("n_located"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(_SPEED_QUANTILE_LEVELS)
            ),
            avg((~is_moving).cast("double")).alias("stop_share"),
            (count_if("halts") / minutes_moving).alias("stop_rate"),
            F.max(speed).alias("peak_kmh"),
        )
        .filter(col("n_located") >= MIN_POINTS)
        .fillna(0.0, [*MOVEMENT_FEATURES, "peak_kmh"])
    )


def build_activity_features(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Join :func:`compute_movement_features` with user, start and lower-cased ``actual_mode``."""
    activity_metadata = activities.select(
        "activity_id",
        "user_id",
        "start_date_time",
        normalized_mode().alias("actual_mode"),
    )
    return activity_metadata.join(compute_movement_features(points), "activity_id")
