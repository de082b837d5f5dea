"""Distance and speed analyses. Each segment is attributed to its start date."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    percentile_approx,
    struct,
    when,
)

from wayfold.functions.activity import normalized_mode, is_labeled
from wayfold.functions.clock import day_of, speed_kmh, whole_minutes
from wayfold.functions.geo import has_valid_coordinates
from wayfold.operators.hot_keys import prefilter_by_keys
from wayfold.operators.tracks import located_segments, segments
from wayfold.sources.scratch import materialize_with_sum
from wayfold.sources.tables import read_activities, read_points

log = logging.getLogger(__name__)

_SPEED_QUANTILES = {"p50_kmh": 0.5, "p90_kmh": 0.9, "p99_kmh": 0.99}
# Daily totals in km count as tied if they are equal when rounded to this many decimal places.
_TIE_DECIMALS = 6


def point_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed time, distance and speed from each point to the next in its track."""
    elapsed_s = col("elapsed_s")
    distance_km = col("distance_km")
    return segments(read_points(spark, data_dir)).select(
        "activity_id",
        "seq",
        _travel_date(),
        elapsed_s,
        whole_minutes(elapsed_s).alias("elapsed_min"),
        distance_km,
        speed_kmh(distance_km, elapsed_s).alias("speed_kmh"),
    )


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum kilometres per user, mode and day. Null users and null modes form their own groups."""
    daily_totals = _aggregate_user_days(
        read_activities(spark, data_dir), read_points(spark, data_dir)
    )
    return daily_totals.filter(col("n_segments") > 0).drop("n_out_of_range")


def longest_day_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user with the longest single-day distance for each mode, longest first.

    Ties are broken by lowest user ID. Segments with an out-of-range coordinate have no distance;
    they are excluded, and their count is logged.
    """
    labeled = read_activities(spark, data_dir).filter(is_labeled())
    distance_km = col("distance_km")
    sort_key = struct(-F.round(distance_km, _TIE_DECIMALS), "user_id")
    mode_stats = (
        _aggregate_user_days(
            labeled,
            prefilter_by_keys(read_points(spark, data_dir), labeled, "activity_id"),
        )
        .groupBy("transportation_mode")
        .agg(
            F.min(when(distance_km.isNotNull(), sort_key))["user_id"].alias("user_id"),
            F.max(distance_km).alias("max_distance"),
            F.sum("n_out_of_range").alias("n_out_of_range"),
        )
    )
    mode_stats, n_excluded = materialize_with_sum(mode_stats, col("n_out_of_range"))
    level = logging.WARNING if n_excluded else logging.INFO
    log.log(level, "Left out %d segments with coordinates out of range", n_excluded)
    longest_days = mode_stats.filter(col("max_distance").isNotNull()).drop(
        "n_out_of_range"
    )
    return longest_days.orderBy(desc("max_distance"), "transportation_mode")


def approx_speed_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 5000
) -> DataFrame:
    """Estimate the p50, p90 and p99 segment speed per mode using mergeable sketches.

    The rank error of an estimate is at most ``1 / accuracy`` of the mode's segment count.
    """
    speeds = (
        located_segments(read_points(spark, data_dir))
        .filter(col("elapsed_s") > 0)
        .select(
            "activity_id",
            speed_kmh(col("distance_km"), col("elapsed_s")).alias("speed"),
        )
    )
    quantiles = percentile_approx("speed", list(_SPEED_QUANTILES.values()), accuracy)
    modes = read_activities(spark, data_dir).select("activity_id", normalized_mode())
    return (
        speeds.join(modes, "activity_id")
        .groupBy("transportation_mode")
        .agg(
            count("*").alias("n_segments"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_SPEED_QUANTILES)
            ),
        )
    )


def _travel_date() -> Column:
    return day_of("from_date_time").alias("travel_date")


def _aggregate_user_days(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Aggregate segments per user, mode and day, pre-aggregating by track block before the join."""
    aggregations = {
        "n_segments": count("distance_km"),
        "distance_km": F.sum("distance_km"),
        "n_out_of_range": count_if(
            ~(has_valid_coordinates("from_") & has_valid_coordinates())
        ),
    }
    return (
        segments(points)
        .groupBy("activity_id", "block", _travel_date())
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        .join(activities, "activity_id")
        .groupBy("user_id", normalized_mode(), "travel_date")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )
