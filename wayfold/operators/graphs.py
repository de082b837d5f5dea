"""Connected components, shortest paths and PageRank over an edge table with ``src`` and ``dst``.

Each algorithm iterates joins and aggregations until convergence. Aggregations use map-side
combining, and joins are structured so that Spark can split a high-degree node across tasks.
Each iteration is checkpointed to shared storage, replacing the previous checkpoint, so losing an
executor costs at most part of one iteration.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    nullif,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wayfold.operators.hot_keys import aggregate_after_join, join_summary
from wayfold.sources.scratch import IterationCheckpoint, materialize

# All hops in an iteration run as one query, sharing a single edge shuffle and a single write.
_PATH_HOPS_PER_PASS = 4
_RANK_HOPS_PER_PASS = 8
_CONVERGENCE_TOLERANCE = 5e-11
_MIN_TIMESTAMP = -(2**62)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum node id) and ``component_size``.

    Uses star contraction: in each iteration, every node merges into whichever of itself and its
    neighbours comes first in a random order. A high-degree node thus moves to the front of the
    order and absorbs all its neighbours in the next iteration. The order is then reseeded, so even
    a long chain needs only a logarithmic number of iterations.
    """
    checkpoint, merges = IterationCheckpoint(), []
    edges = checkpoint.store(edges.select("src", "dst"))
    for iteration in itertools.count():
        merge = materialize(_assign_star_centres(edges, seed=iteration // 2))
        merges.append(merge)
        contracted = (
            edges.toDF("one", "other")
            .join(merge.toDF("one", "a"), "one")
            .join(merge.toDF("other", "b"), "other")
            .filter(col("a") != col("b"))
            .select(least("a", "b").alias("src"), greatest("a", "b").alias("dst"))
        )
        edges = checkpoint.store(contracted.distinct())
        if edges.isEmpty():
            break

    roots = merges.pop().toDF("node", "root")
    for merge in reversed(merges):
        roots = merge.join(roots.toDF("into", "root"), "into", "left").select(
            "node", coalesce("root", "into").alias("root")
        )
    roots = materialize(roots)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return join_summary(roots, components, "root").drop("root")


def cheapest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` to each ``node`` reachable from ``sources``.

    Ties are broken by fewest ``legs``. Edges are directed, with a non-negative integer ``weight``.
    """
    initial_label = {"cost": lit(0).cast("long"), "legs": lit(0)}
    next_label = {"cost": col("cost") + col("weight"), "legs": col("legs") + 1}
    return _propagate_min_labels(
        edges.select("src", "dst", "weight"),
        sources,
        initial_label,
        next_label,
        lit(True),
    )


def earliest_arrivals(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the earliest arrival ``second`` at each ``node`` reachable by a time-respecting path.

    Sources have a null ``second``. An edge can only be traversed at its own ``second``, and
    traversal is instantaneous.
    """
    initial_label = {"reached": lit(_MIN_TIMESTAMP)}
    next_label = {"reached": col("second")}
    can_traverse = col("second") >= col("reached")
    arrivals = _propagate_min_labels(
        edges.select("src", "dst", "second"),
        sources,
        initial_label,
        next_label,
        can_traverse,
    )
    return arrivals.select(
        "node", nullif("reached", initial_label["reached"]).alias("second")
    )


def page_rank(edges: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return the converged weighted PageRank ``score`` of each ``node``. Scores sum to 1.

    A random walk restarts at a uniformly chosen node after each teleport. Scores are therefore
    proportional to the expected visit counts of one walk from every node, each ending at its first
    teleport. Power iteration computes these counts: each node gets one visit plus a share of the
    visits of every node that links to it.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    edges = materialize(edges)
    totals = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    probability = (damping * col("weight") / col("total")).alias("chance")
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    # A self-loop with null probability keeps each node in the join, even with no incoming edges.
    self_loops = nodes.select("node", "node", lit(None))
    transitions = join_summary(edges, totals, "src").select("src", "dst", probability)
    # Force a sort-merge join: a broadcast would go through the driver on each of ~100 hops.
    transitions = materialize(transitions.union(self_loops)).hint("merge")

    checkpoint = IterationCheckpoint()
    state = checkpoint.store(nodes.withColumn("visits", lit(1 / (1 - damping))))
    visits = (1 + zeroifnull(F.sum(col("visits") * col("chance")))).alias("visits")
    previous_visits = F.max(when(isnull("chance"), col("visits"))).alias("before")
    while True:
        for _ in range(_RANK_HOPS_PER_PASS):
            messages = state.join(transitions, col("node") == col("src")).withColumn(
                "node", col("dst")
            )
            state = aggregate_after_join(messages, ["node"], visits, previous_visits)
        state = checkpoint.store(state)
        if state.filter(
            F.abs(col("before") / col("visits") - 1) > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            total_visits = state.agg(F.sum("visits")).scalar()
            return state.select("node", (col("visits") / total_visits).alias("score"))


def _assign_star_centres(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the star centre it merges ``into``."""

    def sort_key(node: str) -> Column:
        return xxhash64(lit(seed), node)

    min_endpoint = when(sort_key("src") < sort_key("dst"), col("src")).otherwise(
        col("dst")
    )
    candidates = edges.select(
        explode(array("src", "dst")).alias("node"), min_endpoint.alias("first")
    )
    return candidates.groupBy("node").agg(
        min_by("first", sort_key("first")).alias("into")
    )


def _propagate_min_labels(
    edges: DataFrame,
    sources: DataFrame,
    initial_label: dict[str, Column],
    next_label: dict[str, Column],
    can_traverse: Column,
) -> DataFrame:
    """Compute the minimum label of every reachable node by relaxing the frontier's outgoing edges.

    Label fields are ordered most significant first. ``initial_label`` defines them at a source,
    and ``next_label`` after following an edge that satisfies ``can_traverse``. The frontier is the
    set of nodes whose label improved in the previous hop.
    """

    def build_message(node: str, fields: dict[str, Column]) -> Column:
        label = struct(*(field.alias(name) for name, field in fields.items()))
        return struct(col(node).alias("node"), label.alias("label"))

    edges = materialize(edges)
    checkpoint = IterationCheckpoint()
    best = checkpoint.store(
        sources.select("node").withColumns(initial_label | {"is_new": lit(True)})
    )
    current_label = {name: col(name) for name in initial_label} | {"is_new": lit(False)}
    messages = inline(
        array(
            build_message("node", current_label),
            build_message("dst", next_label | {"is_new": lit(True)}),
        )
    )
    join_condition = (col("node") == col("src")) & col("is_new") & can_traverse
    while not best.filter("is_new").isEmpty():
        for _ in range(_PATH_HOPS_PER_PASS):
            candidates = (
                best.join(edges, join_condition, "left")
                .select(messages)
                .dropna(subset="node")
            )
            min_labels = aggregate_after_join(
                candidates, ["node"], F.min("label").alias("label")
            )
            best = min_labels.select("node", "label.*")
        best = checkpoint.store(best)
    return best.drop("is_new")
