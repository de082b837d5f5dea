"""Convoy detection: groups of users who move together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, struct

from wayfold.functions.clock import from_seconds
from wayfold.operators.convoys import clusters_at_ticks, find_convoy_intervals
from wayfold.operators.hot_keys import join_summary
from wayfold.operators.proximity import DEFAULT_CONTACT_THRESHOLDS, Closeness
from wayfold.sources.scratch import materialize
from wayfold.sources.tables import read_activity_owners, read_points


def travelling_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_users: int = 3,
    min_minutes: int = 3,
    closeness: Closeness = DEFAULT_CONTACT_THRESHOLDS,
) -> DataFrame:
    """Find groups of users who move together for several minutes, returning one row per member.

    Every 30 seconds, users are clustered if their tracks are close, directly or transitively. A
    group requires at least ``min_users`` who all record and move together for ``min_minutes``
    consecutive minutes. Members may join and leave: each has their own ``joined_at`` and
    ``left_at``, within the group's ``started_at`` and ``ended_at``. All timestamps have
    30-second resolution.
    """
    points = read_points(spark, data_dir)
    owners = read_activity_owners(spark, data_dir)
    members = materialize(
        find_convoy_intervals(
            clusters_at_ticks(points, owners, closeness), min_users, min_minutes
        )
        .groupBy("convoy", "user_id")
        .agg(
            from_seconds(F.min("first")).alias("joined_at"),
            from_seconds(F.max("last")).alias("left_at"),
            F.min(struct("first", "activity_id"))["activity_id"].alias("first_track"),
        )
    )
    first_track = F.min(struct("joined_at", "first_track"))["first_track"]
    groups = members.groupBy("convoy").agg(
        concat_ws("/", F.min("joined_at"), first_track).alias("group_id"),
        count("*").alias("n_members"),
        F.min("joined_at").alias("started_at"),
        F.max("left_at").alias("ended_at"),
    )
    return join_summary(members, groups, "convoy").select(
        "group_id",
        "user_id",
        "joined_at",
        "left_at",
        "n_members",
        "started_at",
        "ended_at",
    )
