"""Analyses of contacts between users.

A contact is a pair of points from different users that have valid coordinates and are close in
both space and time. Its timestamp is the later of the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    explode,
    inline,
    isnull,
    struct,
)

from wayfold.functions.clock import from_seconds
from wayfold.operators.crowds import flag_crowds
from wayfold.operators.graphs import connected_components, earliest_arrivals
from wayfold.operators.intervals import session_slot, sessionize
from wayfold.operators.meetings import build_meeting_edges
from wayfold.operators.neighbours import neighbours
from wayfold.operators.pairing import SharedBuckets
from wayfold.operators.proximity import (
    DEFAULT_CONTACT_THRESHOLDS,
    Closeness,
    are_close,
    contacts,
    assign_grid_cells,
    find_nearby_pairs,
    user_fixes,
)
from wayfold.operators.tracks import GAP_SECONDS
from wayfold.sources.scratch import materialize
from wayfold.sources.tables import read_activity_owners, read_points


def close_point_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    closeness: Closeness = DEFAULT_CONTACT_THRESHOLDS,
) -> DataFrame:
    """Return one row per contact, with the lower user ID as ``user_a``."""
    fixes = _read_fixes(spark, data_dir, "id")
    return find_nearby_pairs(
        fixes, "user_id", closeness.metres, closeness.seconds
    ).select(
        col("a.id").alias("point_a"),
        col("b.id").alias("point_b"),
        col("a.user_id").alias("user_a"),
        col("b.user_id").alias("user_b"),
        F.abs(col("a.second") - col("b.second")).alias("seconds_apart"),
        "distance_m",
    )


def close_user_count(
    spark: SparkSession,
    data_dir: str,
    *,
    closeness: Closeness = DEFAULT_CONTACT_THRESHOLDS,
) -> DataFrame:
    """Count the users with at least one contact.

    Users in a crowd are guaranteed to have a contact, so they are counted without generating
    the crowd's pairs. All other users get a full contact search. Crowd detection runs only on
    points that share a cell, and only if some cell is too dense to self-join cheaply.
    """
    thresholds = closeness.metres, closeness.seconds

    def find_contact_users(buckets: SharedBuckets) -> DataFrame:
        user_id = explode(array("a.user_id", "b.user_id")).alias("user_id")
        return buckets.pairs(are_close(*thresholds)).select(user_id)

    cells = assign_grid_cells(_read_fixes(spark, data_dir), *thresholds)
    shared_buckets = SharedBuckets(cells, "user_id", merge_copies=True)
    flagged_fixes = (
        flag_crowds(shared_buckets.rows(), closeness)
        if shared_buckets.is_crowded
        else None
    )
    if flagged_fixes is None:
        users = find_contact_users(shared_buckets)
    else:
        crowd_users = materialize(
            flagged_fixes.filter("in_crowd").select("user_id", "in_crowd").distinct()
        )
        cells = flagged_fixes.drop("in_crowd").join(crowd_users, "user_id", "left")
        remaining_buckets = SharedBuckets(
            cells, "user_id", involving=isnull("in_crowd")
        )
        users = find_contact_users(remaining_buckets).union(
            crowd_users.select("user_id")
        )
    return users.agg(count_distinct("user_id").alias("user_count"))


def encounter_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    closeness: Closeness = DEFAULT_CONTACT_THRESHOLDS,
    gap_s: int = GAP_SECONDS,
) -> DataFrame:
    """Sessionize each user pair's contacts into episodes, split at gaps of at least ``gap_s``."""
    pair_keys = ["user_a", "user_b"]
    slots = (
        contacts(_read_fixes(spark, data_dir), closeness)
        .groupBy(*pair_keys, session_slot(gap_s))
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.sum("n_contacts").alias("n_contacts"),
            F.min("distance_m").alias("nearest_m"),
        )
    )
    return (
        sessionize(slots, pair_keys, gap_s)
        .groupBy(*pair_keys, from_seconds(col("run_first")).alias("started_at"))
        .agg(
            from_seconds(F.max("last")).alias("ended_at"),
            F.sum("n_contacts").alias("n_contacts"),
            F.min("nearest_m").alias("nearest_m"),
        )
    )


def contact_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    closeness: Closeness = DEFAULT_CONTACT_THRESHOLDS,
) -> DataFrame:
    """Find the connected components of the contact graph, each identified by its lowest user ID.

    ``n_met`` is the number of users in direct contact. A single search produces both that count
    and the edges, without generating pairs within a crowd.
    """
    edges, degrees = neighbours(_read_fixes(spark, data_dir), closeness)
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    return components.join(degrees, "user_id").select(
        "user_id",
        col("component").alias("group_id"),
        col("component_size").alias("group_size"),
        "n_met",
    )


def contact_chain_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    closeness: Closeness = DEFAULT_CONTACT_THRESHOLDS,
) -> DataFrame:
    """Find the users reachable from ``source`` through time-ordered chains of contacts.

    ``reached_at`` is the earliest arrival time, and is null for the source itself.
    ``source`` defaults to the user with the most activities.
    """
    owners = read_activity_owners(spark, data_dir)
    user_id = col("user_id")
    source_node = (
        owners.filter(user_id.isNotNull() if source is None else user_id == source)
        .groupBy(user_id.alias("node"))
        .count()
        .orderBy(desc("count"), "node")
        .limit(1)
    )
    both_directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    meeting_edges = build_meeting_edges(_read_fixes(spark, data_dir), closeness)
    edges = meeting_edges.select(inline(both_directions), "second")
    return earliest_arrivals(edges, source_node).select(
        col("node").alias("user_id"), from_seconds(col("second")).alias("reached_at")
    )


def _read_fixes(spark: SparkSession, data_dir: str, *also: str) -> DataFrame:
    """Materialize a narrow projection of fixes so points are scanned and joined to users once."""
    points = read_points(spark, data_dir)
    owners = read_activity_owners(spark, data_dir)
    return materialize(user_fixes(points, owners, *also))
