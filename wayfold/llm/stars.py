"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps need only each node's least neighbour, which is an aggregate, and then move every edge
on its own. So no task ever gathers a node's neighbours, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    posexplode,
    when,
)

from wayfold.sources.scratch import IterationCheckpoint


def star_components(edges: DataFrame) -> DataFrame:
    """Each ``node`` with its ``root``, the least node that edges ``src`` to ``dst`` connect it to.

    Roots themselves have no row. Direction, loops and repeats of edges do not matter.
    """
    passes = IterationCheckpoint()
    summaries = IterationCheckpoint()
    high = col("high")
    low = col("low")
    least = col("least")

    def with_least_neighbour(edges: DataFrame, of: str) -> DataFrame:
        # Stored, the summary is broadcast if it is small, and otherwise lets a hub's join split.
        lesser = summaries.store(
            edges.groupBy(high.alias(of)).agg(F.min(low).alias("least"))
        )
        return edges.join(lesser, of, "left")

    def large_star(edges: DataFrame) -> DataFrame:
        """Every node hands its greater neighbours to its least one."""
        moved = coalesce(least, low).alias("low")
        return with_least_neighbour(edges, of="low").select(high, moved)

    def small_star(edges: DataFrame) -> DataFrame:
        """Every node hands its lesser neighbours to its least one, and keeps only that."""
        moved = when(low == least, high).otherwise(low).alias("high")
        return (
            with_least_neighbour(edges, of="high")
            .select(moved, least.alias("low"))
            .distinct()
        )

    ends = greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    edges = passes.store(edges.select(*ends).filter(high != low).distinct())
    while not _is_star_forest(edges):
        edges = passes.store(small_star(passes.store(large_star(edges))))
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node with a lesser neighbour has no other."""
    ends = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = ends.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").count() == 0
