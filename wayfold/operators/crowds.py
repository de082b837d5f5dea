"""Crowd detection, so that jobs can avoid enumerating pairs within crowds when not needed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, struct, xxhash64

from wayfold.operators.intervals import session_slot
from wayfold.operators.proximity import Closeness, clique_cell, track_contacts
from wayfold.sources.scratch import materialize

_MIN_CROWD_POINTS = 200


def flag_crowds(fixes: DataFrame, thresholds: Closeness) -> DataFrame | None:
    """Return materialized fixes with an ``in_crowd`` flag, or None if there are no crowds.

    A crowd is a large number of points from multiple users in a space-time cell small enough that
    every pair is within the contact thresholds.
    """
    cell = struct(
        clique_cell(thresholds.metres), session_slot(thresholds.seconds + 1)
    ).alias("spot")
    user_hash = xxhash64("user_id")
    is_crowd = (F.min(user_hash) < F.max(user_hash)) & (count("*") >= _MIN_CROWD_POINTS)
    crowds = materialize(
        fixes.groupBy(cell).agg(is_crowd.alias("in_crowd")).filter("in_crowd")
    )
    if crowds.isEmpty():
        return None
    flagged = fixes.select("*", cell).join(crowds, "spot", "left")
    return materialize(flagged.drop("spot").fillna(False))


def find_pruned_contacts(
    fixes: DataFrame,
    thresholds: Closeness,
    select_candidates: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run ``track_contacts``, comparing two ``is_passing`` fixes only for candidate pairs.

    ``select_candidates`` receives all other contacts and returns the distinct activity pairs whose
    remaining contacts are still needed. Only those pairs are compared within crowds.
    """
    pair_keys = ["activity_a", "activity_b"]
    base_contacts = materialize(
        track_contacts(fixes, thresholds, involving=~col("is_passing"))
    )
    pair_members = select_candidates(base_contacts).select(
        *pair_keys, explode(array(*pair_keys)).alias("activity_id")
    )
    candidate_fixes = materialize(
        pair_members.join(fixes.filter("is_passing"), "activity_id")
    )
    crowd_contacts = track_contacts(candidate_fixes, thresholds, within=pair_keys)
    return base_contacts.unionByName(crowd_contacts, allowMissingColumns=True)
