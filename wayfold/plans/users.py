"""Per-user statistics on recording volume and mobility."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from wayfold.functions.activity import normalized_mode
from wayfold.functions.clock import day_of
from wayfold.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    cartesian,
    has_valid_coordinates,
)
from wayfold.operators.hot_keys import aggregate_after_join, join_summary
from wayfold.operators.tracks import altitude_gain
from wayfold.sources.scratch import materialize
from wayfold.sources.tables import (
    read_activities,
    read_activity_owners,
    read_points,
    read_stored_tables,
    read_table,
)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the three stored tables."""
    counts = (
        df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in read_stored_tables(spark, data_dir).items()
    )
    return reduce(DataFrame.unionByName, counts)


def points_per_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, maximum and minimum point count across users with at least one point.

    Activities with a null user are grouped together as one additional user.
    """
    user_counts = (
        read_points(spark, data_dir)
        .groupBy("activity_id")
        .count()
        .join(read_activity_owners(spark, data_dir), "activity_id")
        .groupBy("user_id")
        .agg(F.sum("count").alias("n_points"))
    )
    return user_counts.agg(
        F.round(avg("n_points"), 4).alias("avg_points"),
        F.max("n_points").alias("max_points"),
        F.min("n_points").alias("min_points"),
    )


def most_active_users(
    spark: SparkSession, data_dir: str, *, top: int = 15
) -> DataFrame:
    """Return the top users by activity count, breaking ties by lowest id."""
    return (
        read_activities(spark, data_dir)
        .groupBy("user_id")
        .agg(count("*").alias("n_activities"))
        .orderBy(desc("n_activities"), "user_id")
        .limit(top)
    )


def altitude_gain_top_users(
    spark: SparkSession, data_dir: str, *, top: int = 15
) -> DataFrame:
    """Return the top users by total altitude gain in feet, breaking ties by lowest id."""
    owners = read_activity_owners(spark, data_dir).filter(col("user_id").isNotNull())
    return (
        altitude_gain(read_points(spark, data_dir))
        .join(owners, "activity_id")
        .groupBy("user_id")
        .agg(F.sum("altitude_gain").alias("altitude_gain"))
        .orderBy(desc("altitude_gain"), "user_id")
        .limit(top)
    )


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity, mode, point and active day counts and radius of gyration per stored user.

    The radius is the root mean square of the Euclidean distances from the user's points with
    valid coordinates to their centroid. It is larger for users who travel more widely.
    """
    activities = read_activities(spark, data_dir).filter(col("user_id").isNotNull())
    daily_stats = _daily_track_stats(read_points(spark, data_dir))
    daily_stats = materialize(
        daily_stats.join(activities.select("activity_id", "user_id"), "activity_id")
    )
    activity_stats = activities.groupBy("user_id").agg(
        count("*").alias("n_activities"),
        count_distinct(normalized_mode()).alias("n_modes"),
    )
    point_stats = daily_stats.groupBy("user_id").agg(
        F.sum("n_points").alias("n_points"),
        count_distinct("day").alias("n_active_days"),
    )
    return (
        read_table(spark, data_dir, "track_users")
        .withColumnRenamed("id", "user_id")
        .join(activity_stats, "user_id", "left")
        .join(point_stats, "user_id", "left")
        .fillna(0, ["n_activities", "n_modes", "n_points", "n_active_days"])
        .join(_radius_of_gyration(daily_stats), "user_id", "left")
    )


def _daily_track_stats(points: DataFrame) -> DataFrame:
    """Return the point count and the centroid and variance of valid points per track and day."""
    xyz = {
        axis: when(has_valid_coordinates(), value)
        for axis, value in cartesian(EARTH_RADIUS_KM).items()
    }
    return (
        points.withColumns(xyz)
        .groupBy("activity_id", day_of("date_time").alias("day"))
        .agg(
            count("*").alias("n_points"),
            count("x").alias("n_located"),
            sum(var_pop(axis) for axis in AXES).alias("variance"),
            *(avg(axis).alias(axis) for axis in AXES),
        )
    )


def _radius_of_gyration(daily_stats: DataFrame) -> DataFrame:
    """Compute the radius of gyration by pooling daily variances around each user's centroid.

    This avoids the precision loss of the sum-of-squares formula.
    """
    n = col("n_located")
    valid_stats = daily_stats.filter(n > 0)
    centroids = valid_stats.groupBy("user_id").agg(
        struct(*((F.sum(n * col(axis)) / F.sum(n)).alias(axis) for axis in AXES)).alias(
            "centre"
        )
    )
    mean_sq_distance = col("variance") + sum(
        (col(axis) - col("centre")[axis]) ** 2 for axis in AXES
    )
    radius = F.round(sqrt(F.sum(n * mean_sq_distance) / F.sum(n)), 3).alias(
        "gyration_km"
    )
    return aggregate_after_join(
        join_summary(valid_stats, centroids, "user_id"), ["user_id"], radius
    )
