"""Deduplicate activities that were registered more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wayfold.functions.activity import registration
from wayfold.operators.hot_keys import join_summary
from wayfold.sources.scratch import materialize, new_output_path
from wayfold.sources.store import TableStore
from wayfold.sources.tables import read_points, read_table


def find_duplicate_activities(activities: DataFrame) -> DataFrame:
    """Return each duplicate ``activity_id`` with ``kept_id``, the lowest id in its group."""
    activity_keys = activities.select("id", registration().alias("registration"))
    duplicate_groups = (
        activity_keys.groupBy("registration")
        .agg(F.min("id").alias("kept_id"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    return (
        join_summary(activity_keys, duplicate_groups, "registration")
        .filter(col("id") != col("kept_id"))
        .select(col("id").alias("activity_id"), "kept_id")
    )


def remove_duplicate_activities(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Remove duplicate activities and their points, and return a report of what was removed.

    Both tables are published atomically in the data folder ``target``, which may be ``data_dir``
    itself.
    """
    activities = read_table(spark, data_dir, "activities")
    points = read_points(spark, data_dir)
    duplicates = materialize(find_duplicate_activities(activities))
    deduplicated = {
        "activities": activities.join(
            duplicates.toDF("id", "kept_id"), "id", "left_anti"
        ),
        "trackpoints": points.join(duplicates, "activity_id", "left_anti"),
    }
    TableStore(spark, target or new_output_path(spark, "deduplicated")).replace(
        "deduplicate", deduplicated
    )

    point_counts = points.groupBy("activity_id").agg(
        count("*").alias("n_points_removed")
    )
    return duplicates.join(point_counts, "activity_id", "left").fillna(
        0, ["n_points_removed"]
    )
