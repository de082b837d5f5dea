"""Trip duration prediction from features that are known before departure."""

import datetime
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lit,
    percentile_approx,
    struct,
    when,
)

from wayfold.functions.activity import duration_s, normalized_mode, is_labeled
from wayfold.functions.geo import track_km
from wayfold.learning.features import TEST_FROM, starts_before
from wayfold.operators.tracks import track_endpoints
from wayfold.sources.scratch import materialize, new_output_path, save
from wayfold.sources.tables import read_activities, read_points

log = logging.getLogger(__name__)

# Added to the straight-line distance, which is zero for a round trip that still takes time.
_EXTRA_KM = 0.2
# Trip count at which a group's median has the same weight as its parent level's estimate.
_SHRINKAGE_COUNTS = {"mode": 1, "hour": 30}


def fit_paces(trips: DataFrame) -> DataFrame:
    """Compute the median log pace (seconds per kilometre) at three aggregation levels.

    The levels are overall, per mode, and per mode and start hour. Medians are used because a
    few outliers, trips left recording for days, would distort a least-squares fit.
    """
    log_pace = F.log(col("actual_s") / col("km"))
    return trips.rollup("transportation_mode", "hour").agg(
        percentile_approx(log_pace, 0.5).alias("log_pace"), count("*").alias("n_trips")
    )


def with_predicted_duration(trips: DataFrame, paces: DataFrame) -> DataFrame:
    """Add ``predicted_s``, shrinking each level's estimate toward its parent's by trip count."""
    mode = col("transportation_mode")
    hour = col("hour")
    estimate = struct("log_pace", "n_trips")
    by_mode = paces.filter(mode.isNotNull() & hour.isNull()).select(
        mode, estimate.alias("by_mode")
    )
    by_hour = paces.filter(hour.isNotNull()).select(
        mode, hour, estimate.alias("by_hour")
    )

    def apply_shrinkage(parent_log_pace: Column, level: str) -> Column:
        group = col(f"by_{level}")
        weight = coalesce(
            group["n_trips"] / (group["n_trips"] + _SHRINKAGE_COUNTS[level]), lit(0.0)
        )
        return (1 - weight) * parent_log_pace + weight * coalesce(
            group["log_pace"], lit(0.0)
        )

    overall = paces.filter(mode.isNull()).select("log_pace").scalar()
    predicted_s = col("km") * exp(
        apply_shrinkage(apply_shrinkage(overall, "mode"), "hour")
    )
    return (
        trips.join(by_mode, "transportation_mode", "left")
        .join(by_hour, ["transportation_mode", "hour"], "left")
        .select(*trips.columns, predicted_s.alias("predicted_s"))
    )


def predict_trip_duration(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: datetime.date = TEST_FROM,
    target: str | None = None,
) -> DataFrame:
    """Predict the duration of every labeled trip from its endpoints, mode and start hour.

    Only trips before ``test_from`` are used for training. The ``model``, ``predictions`` and
    test set ``error`` are written under ``target``. The error is also logged.
    """
    target = target or new_output_path(spark, "duration-model")
    trips = materialize(
        read_activities(spark, data_dir)
        .filter(is_labeled() & (duration_s() > 0))
        .join(track_endpoints(read_points(spark, data_dir)), "activity_id")
        .filter(col("n_located") >= 2)
        .select(
            "activity_id",
            when(starts_before(test_from), "train").otherwise("test").alias("role"),
            duration_s().alias("actual_s"),
            normalized_mode(),
            F.hour("start_date_time").alias("hour"),
            (track_km("origin_", "dest_") + _EXTRA_KM).alias("km"),
        )
    )
    paces = save(fit_paces(trips.filter(col("role") == "train")), f"{target}/model")
    predictions = with_predicted_duration(trips, paces).drop(
        "transportation_mode", "hour", "km"
    )
    predictions = save(predictions, f"{target}/predictions")
    abs_error_s = F.abs(col("predicted_s") - col("actual_s"))
    metrics = predictions.filter(col("role") == "test").agg(
        percentile_approx(abs_error_s, 0.5).alias("median_error_s"),
        count("*").alias("n_trips"),
    )
    median_error_s, n_trips = save(metrics, f"{target}/error").first()
    log.info("Median duration error: %s s over %d test trips", median_error_s, n_trips)
    return predictions
