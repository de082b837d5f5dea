"""Per-activity summaries and analyses of multi-day activities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from wayfold.functions.activity import duration_s, ends_on_later_day
from wayfold.functions.geo import has_valid_coordinates
from wayfold.operators.tracks import track_totals, with_steps
from wayfold.sources.tables import read_activities, read_points


def multi_day_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users with an activity that ends on a later date than it starts."""
    multi_day = read_activities(spark, data_dir).filter(ends_on_later_day())
    return multi_day.agg(count_distinct("user_id").alias("user_count"))


def multi_day_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user, raw mode and duration in seconds of each activity ending on a later date."""
    multi_day = read_activities(spark, data_dir).filter(ends_on_later_day())
    return multi_day.select(
        "user_id", "transportation_mode", duration_s().alias("duration")
    )


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each activity's point count, duration, distance, max gap, ascent and bounding box."""
    bbox_aggs = {
        f"{name}_{axis}": (agg_func, when(has_valid_coordinates(), col(axis)))
        for axis in ("lat", "lon")
        for name, agg_func in (("min", F.min), ("max", F.max))
    }
    metric_aggs = {
        "n_points": (F.sum, lit(1)),
        "distance_km": (F.sum, col("distance_km")),
        "max_gap_s": (F.max, col("elapsed_s")),
    }
    track_stats = track_totals(
        with_steps(read_points(spark, data_dir)), metric_aggs | bbox_aggs
    )
    return (
        read_activities(spark, data_dir)
        .join(track_stats, "activity_id", "left")
        .fillna(0, ["n_points", "distance_km", "altitude_gain"])
        .select(
            "activity_id",
            "user_id",
            "n_points",
            duration_s().alias("duration_s"),
            "distance_km",
            "max_gap_s",
            "altitude_gain",
            *bbox_aggs,
        )
    )
