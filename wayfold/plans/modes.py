"""Transportation mode analyses. Modes are lowercased for both comparison and output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    get,
    greatest,
    grouping_id,
    lit,
    lower,
    struct,
    when,
)

from wayfold.functions.activity import duration_s, normalized_mode, is_labeled
from wayfold.functions.aggregates import top_value
from wayfold.functions.clock import month_of, seconds_between
from wayfold.operators.ordering import RangePartitionedRows
from wayfold.sources.scratch import materialize
from wayfold.sources.tables import read_activities


def bus_users(spark: SparkSession, data_dir: str, *, mode: str = "bus") -> DataFrame:
    """The users who have taken a bus, or whichever other ``mode`` is asked for."""
    activities = read_activities(spark, data_dir)
    return (
        activities.filter(normalized_mode() == lower(lit(mode)))
        .select("user_id")
        .distinct()
    )


def mode_variety(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Return the users with the most distinct modes, breaking ties by lowest user ID."""
    return (
        _count_activities_per_mode(read_activities(spark, data_dir))
        .groupBy("user_id")
        .agg(count("*").alias("transport_count"))
        .orderBy(desc("transport_count"), "user_id")
        .limit(top)
    )


def favorite_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent mode of each user with labeled activities, ordered by user ID.

    Ties are broken by the mode that sorts first.
    """
    return (
        _count_activities_per_mode(read_activities(spark, data_dir))
        .groupBy("user_id")
        .agg(top_value("transportation_mode", "count").alias("transportation_mode"))
        .orderBy("user_id")
    )


def mode_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate labeled activities by month and mode, with subtotals for each and a grand total.

    ``share`` is relative to the month for ``month_mode`` rows, and to the grand total otherwise.
    """
    level_names = lit(["month_mode", "month", "mode", "all"])
    totals = materialize(
        read_activities(spark, data_dir)
        .filter(is_labeled())
        .groupBy(
            month_of("start_date_time").alias("month"), normalized_mode(), "user_id"
        )
        .agg(
            count("*").alias("n"),
            F.sum(greatest(duration_s(), lit(0))).alias("seconds"),
        )
        .cube("month", "transportation_mode")
        .agg(
            get(level_names, grouping_id().cast("int")).alias("level"),
            F.sum("n").alias("n_activities"),
            count_distinct("user_id").alias("n_users"),
            F.sum("seconds").alias("total_s"),
        )
    )
    level = col("level")
    n_activities = col("n_activities")
    monthly_totals = totals.filter(level == "month").select(
        "month", n_activities.alias("n_in_month")
    )
    grand_total = totals.filter(level == "all").select(n_activities).scalar()
    denominator = when(level == "month_mode", col("n_in_month")).otherwise(grand_total)
    return totals.join(monthly_totals, "month", "left").select(
        level,
        "month",
        "transportation_mode",
        n_activities,
        "n_users",
        "total_s",
        (n_activities / denominator).alias("share"),
    )


def mode_transitions(
    spark: SparkSession, data_dir: str, *, max_wait_s: int = 1800
) -> DataFrame:
    """Compute the transfer count and average wait for each pair of modes.

    A transfer is two consecutive activities of a user, both labeled, where the second
    starts within ``max_wait_s`` after the first ends. Shares sum to 1 per ``from_mode``.
    """
    sort_keys = ["user_id", "start_date_time", "activity_id"]
    activities = read_activities(spark, data_dir).filter(col("user_id").isNotNull())
    activities = activities.select(*sort_keys, "end_date_time", normalized_mode())
    lag_fields = struct("user_id", "end_date_time", "transportation_mode")
    transfers = materialize(
        RangePartitionedRows(activities, sort_keys)
        .with_previous({"before": (lag_fields, [])})
        .filter(col("before.user_id") == col("user_id"))
        .select(
            col("before.transportation_mode").alias("from_mode"),
            col("transportation_mode").alias("to_mode"),
            seconds_between("before.end_date_time", "start_date_time").alias("wait"),
        )
        .dropna()
        .filter(col("wait").between(0, max_wait_s))
        .groupBy("from_mode", "to_mode")
        .agg(count("*").alias("n_transfers"), avg("wait").alias("avg_wait_s"))
    )
    outgoing_totals = transfers.groupBy("from_mode").agg(
        F.sum("n_transfers").alias("n_leaving")
    )
    share = col("n_transfers") / col("n_leaving")
    return (
        transfers.join(outgoing_totals, "from_mode")
        .withColumn("share", share)
        .drop("n_leaving")
    )


def _count_activities_per_mode(activities: DataFrame) -> DataFrame:
    return activities.filter(is_labeled()).groupBy("user_id", normalized_mode()).count()
