"""Queries over all users' points, globally sorted by time, activity and sequence number."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    struct,
    when,
)

from wayfold.functions.clock import seconds_between
from wayfold.functions.geo import EARTH_RADIUS_KM, haversine_distance
from wayfold.operators.ordering import RangePartitionedRows
from wayfold.sources.scratch import new_output_path, save
from wayfold.sources.tables import read_activities, read_activity_owners, read_points

_SORT_COLUMNS = ["date_time", "activity_id", "seq"]


def global_previous_point(
    spark: SparkSession, data_dir: str, *, max_km: float = 50.0, max_s: int = 30
) -> DataFrame:
    """Compare each point with the previous point overall and the same user's previous point.

    ``is_close`` is true if the previous point overall belongs to a different user and is within
    ``max_km``, and the same user's previous point is at most ``max_s`` seconds older.
    """
    return _read_points_with_previous(spark, data_dir, "id").select(
        col("id").alias("point_id"),
        "user_id",
        col("previous.id").alias("previous_point_id"),
        _distance_km().alias("distance_km"),
        _same_user_gap_s().alias("own_gap_s"),
        coalesce(_is_close(max_km, max_s), lit(False)).alias("is_close"),
    )


def adjacent_close_user_count(
    spark: SparkSession, data_dir: str, *, max_km: float = 50.0, max_s: int = 30
) -> DataFrame:
    """Count the users with a point that :func:`global_previous_point` flags as close.

    This is a rough heuristic that only compares adjacent points in the global sort order. To
    count the users who actually met someone, use ``close_user_count``.
    """
    close_points = _read_points_with_previous(
        spark, data_dir, where=_is_close(max_km, max_s), columns=["user_id"]
    )
    return close_points.agg(count_distinct("user_id").alias("user_count"))


def time_ordered_export(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export the points with their user and mode, numbered from 1 in global sort order.

    Reading the files in ``target`` in file name order preserves the row order.
    """
    points = read_points(spark, data_dir)
    activity_points = points.join(read_activities(spark, data_dir), "activity_id")
    numbered_points = RangePartitionedRows(
        activity_points, _SORT_COLUMNS, spread_like=points
    ).with_running_totals({"n": lit(1)})
    export = numbered_points.select(
        col("id").alias("point_id"),
        col("n").alias("position"),
        "user_id",
        "transportation_mode",
        "date_time",
        "lat",
        "lon",
        "altitude",
    )
    return save(export, target or new_output_path(spark, "time-ordered"))


def _read_points_with_previous(
    spark: SparkSession, data_dir: str, *extra_columns: str, **options
) -> DataFrame:
    """Read activity points and add the ``previous`` and ``own_previous_time`` lag columns."""
    points = read_points(spark, data_dir).select(
        *_SORT_COLUMNS, *extra_columns, "lat", "lon"
    )
    activity_points = points.join(read_activity_owners(spark, data_dir), "activity_id")
    lag_specs = {
        "previous": (struct(*extra_columns, "user_id", "lat", "lon"), []),
        "own_previous_time": (col("date_time"), ["user_id"]),
    }
    return RangePartitionedRows(
        activity_points, _SORT_COLUMNS, spread_like=points
    ).with_previous(lag_specs, **options)


def _distance_km() -> Column:
    return haversine_distance("previous.", "", EARTH_RADIUS_KM)


def _same_user_gap_s() -> Column:
    return when(isnotnull("user_id"), seconds_between("own_previous_time", "date_time"))


def _is_close(max_km: float, max_s: int) -> Column:
    is_different_user = ~col("user_id").eqNullSafe(col("previous.user_id"))
    return (
        is_different_user & (_same_user_gap_s() <= max_s) & (_distance_km() <= max_km)
    )
