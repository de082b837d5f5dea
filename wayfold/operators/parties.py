"""Contact detection against whole cliques of users, avoiding pairwise comparisons.

The fixes in a dense cell are grouped into cliques. A clique's bounding box determines whether a fix
is in contact with all, none or possibly some of its members. Users in full contact with the same
cliques share a signature (``kind``), and those contacts are computed once per signature. The cost
therefore grows linearly with the number of co-located users.

Users are indexed by ``number``. User sets are Spark bitmaps, one per ``page`` of indices.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    count,
    explode,
    greatest,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from wayfold.functions.geo import AXES, cartesian, chord_m
from wayfold.operators.hot_keys import join_summary
from wayfold.operators.intervals import session_slot
from wayfold.operators.proximity import Closeness, clique_cell
from wayfold.sources.scratch import materialize

CLIQUE_KEYS = ["bucket", "spot"]
POSITION_COLUMNS = ["second", *AXES]
# Sentinel ``spot`` for the catch-all group that holds all of a cell's sparse spots.
NO_CLIQUE = 0

# Smaller cliques would add more tiles for nearby fixes than they save.
_CLIQUES_PER_TILE = 8


def assign_cliques(
    fixes: DataFrame, closeness: Closeness, tile_fixes: int
) -> DataFrame:
    """Assign fixes to cliques, returning ``CLIQUE_KEYS``, ``number`` and ``POSITION_COLUMNS``.

    A ``spot`` is a space-time bin small enough that all its fixes are in contact. A dense spot gets
    its own clique, unless its cell has at most ``tile_fixes`` fixes and is cheaper to process whole.
    """
    spot = xxhash64(clique_cell(closeness.metres), session_slot(closeness.seconds + 1))
    binned = fixes.withColumns(cartesian() | {"spot": spot})
    in_large_cell = F.sum("count").over(Window.partitionBy("bucket")) > tile_fixes
    is_dense = in_large_cell & (col("count") >= tile_fixes // _CLIQUES_PER_TILE)
    dense_spots = (
        binned.groupBy(*CLIQUE_KEYS)
        .count()
        .withColumn("is_full", is_dense)
        .filter("is_full")
    )
    clique_spot = when(col("is_full"), col("spot")).otherwise(NO_CLIQUE).alias("spot")
    flagged_fixes = join_summary(binned, dense_spots, CLIQUE_KEYS, "left")
    return flagged_fixes.select("bucket", clique_spot, "number", *POSITION_COLUMNS)


def join_nearby_cliques(members: DataFrame, closeness: Closeness) -> DataFrame:
    """Join each fix to the in-range cliques in its cell, flagging full contact as ``meets_all``."""
    bboxes = members.groupBy(*CLIQUE_KEYS).agg(
        *(F.min(name).alias(f"least_{name}") for name in POSITION_COLUMNS),
        *(F.max(name).alias(f"most_{name}") for name in POSITION_COLUMNS),
    )

    def is_in_range(axis_distance: Callable[[Column, Column], Column]) -> Column:
        seconds, *offsets = (
            axis_distance(
                col(name) - col(f"least_{name}"), col(f"most_{name}") - col(name)
            )
            for name in POSITION_COLUMNS
        )
        is_near = (
            sum(offset * offset for offset in offsets) <= chord_m(closeness.metres) ** 2
        )
        return is_near & (seconds <= closeness.seconds)

    is_near_bbox = is_in_range(
        lambda from_min, to_max: greatest(-from_min, -to_max, lit(0))
    )
    candidates = join_summary(members.drop("spot"), bboxes, "bucket").filter(
        is_near_bbox
    )
    return candidates.select(*members.columns, is_in_range(greatest).alias("meets_all"))


def build_bitmaps(df: DataFrame, keys: list[str], index_col: str) -> DataFrame:
    """Aggregate ``index_col`` into one ``met`` bitmap per key and non-empty ``page``."""
    pages = df.groupBy(*keys, bitmap_bucket_number(index_col).alias("page"))
    return pages.agg(bitmap_construct_agg(bitmap_bit_position(index_col)).alias("met"))


class FullCliqueContacts:
    """Contacts from the ``candidates`` that are in range of all ``members`` of a clique."""

    def __init__(self, candidates: DataFrame, members: DataFrame):
        keys = [*CLIQUE_KEYS, "number"]
        self._visitors = materialize(
            candidates.filter("meets_all").select(*keys).distinct()
        )
        matched_members = join_summary(
            members, self._visitors.select(*CLIQUE_KEYS).distinct(), CLIQUE_KEYS
        )
        self._members = materialize(matched_members.select(*keys).distinct())

    def links(self) -> DataFrame:
        """Link matched users and members (``number``) to the clique's lowest member (``linked``)."""
        roots = self._members.groupBy(*CLIQUE_KEYS).agg(F.min("number").alias("linked"))
        all_users = self._visitors.union(self._members)
        return join_summary(all_users, roots, CLIQUE_KEYS).select("number", "linked")

    def counts(self, pairwise_bitmaps: DataFrame) -> DataFrame:
        """Return partial counts (``n_met``) that sum to the distinct contacts per ``number``.

        ``pairwise_bitmaps`` holds each user's individually matched contacts, inside or outside
        these cliques, in the format of :func:`build_bitmaps`.
        """
        signatures = materialize(self._kinds())
        representatives = signatures.groupBy("kind").agg(
            F.min("number").alias("number")
        )
        cliques = join_summary(self._visitors, representatives, "number")
        shared_bitmaps = materialize(
            join_summary(
                cliques,
                build_bitmaps(self._members, CLIQUE_KEYS, "number"),
                CLIQUE_KEYS,
            )
            .groupBy("kind", "page")
            .agg(bitmap_or_agg("met").alias("shared"))
        )
        n_shared = zeroifnull(bitmap_count("shared"))
        totals = shared_bitmaps.groupBy("kind").agg(F.sum(n_shared).alias("n_members"))
        n_others = col("n_members") - col("is_member").cast("long")
        clique_counts = join_summary(signatures, totals, "kind").select(
            "number", n_others.alias("n_met")
        )

        exploded_bitmaps = explode(array_compact(array("met", "shared"))).alias("met")
        n_additional = bitmap_count(bitmap_or_agg("met")) - F.max("n_shared")
        additional_counts = (
            pairwise_bitmaps.groupBy("number", "page")
            .agg(bitmap_or_agg("met").alias("met"))
            .join(signatures, "number", "left")
            .join(shared_bitmaps, ["kind", "page"], "left")
            .select("number", "page", n_shared.alias("n_shared"), exploded_bitmaps)
            .groupBy("number", "page")
            .agg(n_additional.alias("n_met"))
        )
        return clique_counts.union(additional_counts.drop("page"))

    def _kinds(self) -> DataFrame:
        """Hash each user's matched cliques into a 128-bit ``kind`` and flag membership in any."""
        hash_halves = (bit_xor(xxhash64(lit(seed), *CLIQUE_KEYS)) for seed in range(2))
        members = self._members.withColumn("is_member", lit(True))
        return (
            self._visitors.join(members, [*CLIQUE_KEYS, "number"], "left")
            .groupBy("number")
            .agg(
                array(*hash_halves).alias("kind"),
                (count("is_member") > 0).alias("is_member"),
            )
        )
