"""Per-second contact graph edges, with each clique stored as a star instead of all its pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from wayfold.functions.geo import TOLERANCE_M, metres_between
from wayfold.operators.hot_keys import join_summary
from wayfold.operators.pairing import symmetrize_pairs, find_matching_pairs
from wayfold.operators.proximity import Closeness, find_nearby_pairs, clique_cell
from wayfold.sources.scratch import materialize


def build_meeting_edges(fixes: DataFrame, closeness: Closeness) -> DataFrame:
    """Build user edges (``src``, ``dst``) that preserve contact connectivity at each ``second``.

    A meeting groups the fixes of one second in a cell small enough that all are in contact. A user
    in contact with any of them needs only one edge, to the meeting's host (its lowest user ID).
    Each fix therefore has edges only to the bounded number of meetings within range.
    """
    metres = closeness.metres
    meeting_fixes = fixes.withColumn(
        "meeting", struct(clique_cell(metres).alias("cell"), "second")
    )
    fix = struct("user_id", "lat", "lon")
    meeting_stats = meeting_fixes.groupBy("meeting").agg(
        F.min(fix).alias("host"), count("*").alias("n_fixes")
    )
    flagged_fixes = materialize(
        join_summary(
            meeting_fixes, meeting_stats.filter(col("n_fixes") > 1), "meeting", "left"
        ).select(
            *meeting_fixes.columns,
            coalesce(fix == col("host"), lit(True)).alias("is_host"),
            col("host").isNotNull().alias("has_guests"),
        )
    )
    # A fix in contact with a guest (non-host fix) is within twice the contact distance of the host.
    pairs = find_nearby_pairs(
        flagged_fixes,
        "user_id",
        2 * metres + TOLERANCE_M,
        closeness.seconds,
        involving=col("is_host"),
        merge_copies=True,
    )
    is_near_host = metres_between("own.", "other.") <= metres
    candidates = materialize(
        symmetrize_pairs(pairs)
        .filter(col("other.is_host") & (col("own.second") <= col("other.second")))
        .filter(is_near_host | col("other.has_guests"))
        .select(
            col("own.user_id").alias("src"),
            col("other.user_id").alias("dst"),
            col("other.meeting").alias("bucket"),
            "own.lat",
            "own.lon",
            is_near_host.alias("meets_host"),
        )
    )
    edges = candidates.filter("meets_host")
    unconfirmed = candidates.filter(~col("meets_host"))
    if not unconfirmed.isEmpty():
        confirmed = _link_meetings_via_visitors(unconfirmed, flagged_fixes, metres)
        edges = edges.unionByName(confirmed, allowMissingColumns=True)
    return edges.select("src", "dst", "bucket.second").distinct()


def _link_meetings_via_visitors(
    candidates: DataFrame, flagged_fixes: DataFrame, metres: float
) -> DataFrame:
    guests = flagged_fixes.filter(~col("is_host")).select(
        col("meeting").alias("bucket"), "lat", "lon"
    )
    combined = candidates.withColumn("is_guest", lit(False)).unionByName(
        guests.distinct().withColumn("is_guest", lit(True)), allowMissingColumns=True
    )
    nearby_pairs = find_matching_pairs(
        materialize(combined), "is_guest", metres_between("a.", "b.") <= metres
    )
    return nearby_pairs.select("a.src", "a.dst", "bucket")
