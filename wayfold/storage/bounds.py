"""Reconcile activity start and end times with their track points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, max_by, min_by

from wayfold.sources.scratch import materialize, new_output_path
from wayfold.sources.store import TableStore
from wayfold.sources.tables import read_points, read_table


def repair_activity_bounds(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Set each activity's start and end to the timestamps of its first and last point.

    Incorrect bounds distort durations and prevent labels from matching. Activities without points
    are left unchanged. The table is published in the data folder ``target``, which may be
    ``data_dir`` itself. Returns the changed activities with their old and new bounds.
    """
    activities = read_table(spark, data_dir, "activities")
    points_by_activity = read_points(spark, data_dir).groupBy(
        col("activity_id").alias("id")
    )
    point_bounds = points_by_activity.agg(
        min_by("date_time", "seq").alias("new_start"),
        max_by("date_time", "seq").alias("new_end"),
    )
    changes = materialize(
        activities.selectExpr(
            "id", "start_date_time AS old_start", "end_date_time AS old_end"
        )
        .join(point_bounds, "id")
        .filter("old_start != new_start OR old_end != new_end")
    )
    updated_bounds = {
        "start_date_time": coalesce("new_start", "start_date_time"),
        "end_date_time": coalesce("new_end", "end_date_time"),
    }
    repaired = activities.join(changes, "id", "left").withColumns(updated_bounds)
    store = TableStore(spark, target or new_output_path(spark, "repaired"))
    store.replace("repair", {"activities": repaired})
    return changes.withColumnRenamed("id", "activity_id")
