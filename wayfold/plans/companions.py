"""Detection of user pairs who travel together rather than just cross paths."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from wayfold.functions.geo import has_valid_coordinates
from wayfold.operators.crowds import find_pruned_contacts, flag_crowds
from wayfold.operators.proximity import (
    DEFAULT_CONTACT_THRESHOLDS,
    TRACK_PAIR_KEYS,
    Closeness,
    track_contacts,
    user_fixes,
)
from wayfold.sources.scratch import materialize
from wayfold.sources.tables import read_activity_owners, read_points


def shared_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.5,
    closeness: Closeness = DEFAULT_CONTACT_THRESHOLDS,
) -> DataFrame:
    """Find pairs of activities in which two users travelled together.

    In each activity, at least ``min_share`` of the points with valid coordinates must be in
    contact with the other activity.
    """
    points = read_points(spark, data_dir)
    owners = read_activity_owners(spark, data_dir)
    point_counts = (
        points.filter(has_valid_coordinates())
        .groupBy("activity_id")
        .agg(count("*").alias("size"))
    )
    tracks = materialize(owners.join(point_counts, "activity_id"))
    fixes = materialize(user_fixes(points, owners, "activity_id"))
    flagged_fixes = flag_crowds(fixes, closeness)
    if flagged_fixes is None:
        contacts = track_contacts(fixes, closeness)
    else:
        contacts = _find_candidate_contacts(flagged_fixes, tracks, closeness, min_share)
    return _filter_pairs_by_share(
        min_share, contacts, tracks.withColumn("n_unchecked", lit(0))
    )


def _explode_contact_fixes(contacts: DataFrame) -> DataFrame:
    """Explode each contact into its two fixes, keyed by activity pair. Fixes may be duplicated."""

    def fix_struct(side: str) -> Column:
        fix_hash = xxhash64(f"{side}.second", f"{side}.lat", f"{side}.lon").alias("fix")
        return struct(lit(side == "a").alias("is_a"), fix_hash, f"{side}.copies")

    fix_pair = array(fix_struct("a"), fix_struct("b"))
    return contacts.select("activity_a", "activity_b", inline(fix_pair))


def _filter_pairs_by_share(
    min_share: float, contacts: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Keep the pairs in which both tracks have at least ``min_share`` of their points in contact.

    A track's ``n_unchecked`` points are assumed to be in contact.
    """
    pairs = (
        _explode_contact_fixes(contacts)
        .distinct()
        .groupBy("activity_a", "activity_b")
        .agg(
            expr("sum(IF(is_a, copies, 0)) AS n_a"),
            expr("sum(IF(is_a, 0, copies)) AS n_b"),
        )
    )
    for side in "ab":
        renames = {"activity_id": f"activity_{side}", "user_id": f"user_{side}"}
        pairs = (
            pairs.join(tracks.withColumnsRenamed(renames), f"activity_{side}")
            .withColumn(f"share_{side}", expr(f"(n_{side} + n_unchecked) / size"))
            .filter(col(f"share_{side}") >= min_share)
            .drop("size", "n_unchecked")
        )
    return pairs.select(*TRACK_PAIR_KEYS, "share_a", "share_b")


def _find_candidate_contacts(
    flagged_fixes: DataFrame, tracks: DataFrame, closeness: Closeness, min_share: float
) -> DataFrame:
    """Find all contacts of pairs that can reach ``min_share``, without self-joining whole crowds.

    Two tracks that each have less than ``min_share`` of their points in crowds must also have
    contacts elsewhere to qualify. Their in-crowd fixes are compared only if those other contacts
    leave the threshold within reach.
    """
    n_in_crowd = count_if("in_crowd").alias("n_unchecked")
    has_low_crowd_share = col("n_unchecked") / col("size") < min_share
    tracks = tracks.join(
        flagged_fixes.groupBy("activity_id").agg(n_in_crowd), "activity_id"
    )
    tracks = materialize(
        tracks.withColumn(
            "n_unchecked", when(has_low_crowd_share, col("n_unchecked")).otherwise(0)
        )
    )
    fixes = (
        flagged_fixes.join(tracks.select("activity_id", "n_unchecked"), "activity_id")
        .withColumn("is_passing", col("in_crowd") & (col("n_unchecked") > 0))
        .drop("in_crowd", "n_unchecked")
    )
    return find_pruned_contacts(
        fixes,
        closeness,
        lambda partial_contacts: _filter_pairs_by_share(
            min_share, partial_contacts, tracks
        ),
    )
