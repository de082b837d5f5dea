"""Mine maximal frequent runs (contiguous subsequences) shared by multiple users.

Runs are extended from all start positions in parallel, and infrequent ones are pruned (Agrawal and
Srikant, 1995). Each iteration evaluates ``stride`` lengths, and the stride doubles. A run is also
pruned if the same item precedes all its occurrences, since the run starting at that item contains
it. A shared route is therefore extended only from its start, rather than from each of its cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    create_map,
    explode,
    get,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from wayfold.sources.scratch import AppendOnlyTable, IterationCheckpoint, materialize

_INITIAL_STRIDE = 8
_MAX_STRIDE = 128
_OCCURRENCE_COLUMNS = ["user_id", "activity_id", "start", "before"]


def maximal_frequent_runs(
    items: DataFrame, min_length: int, min_users: int
) -> DataFrame:
    """Return the ``items``, ``n_users`` and ``n_activities`` of each maximal frequent run.

    A run is maximal if no other frequent run contains it. The input has one string ``item`` per
    consecutive position (``place``) of each ``activity_id``, along with the ``user_id`` and the
    previous item (``before``).
    """
    items = materialize(items)
    maximal_runs = AppendOnlyTable()
    checkpoint = IterationCheckpoint()
    frontier = items.withColumns({"start": col("place"), "run": lit("")})
    length, stride = 0, min_length
    while True:
        runs = _extend_occurrences(frontier, items, length, stride).filter(
            col("length") >= min_length
        )
        runs = checkpoint.store(runs)
        frequent = materialize(_filter_frequent_runs(runs, min_users))
        maximal_runs.add(runs.join(frequent.filter("is_maximal"), "run", "left_semi"))
        length = length + stride
        stride = min(max(2 * stride, _INITIAL_STRIDE), _MAX_STRIDE)
        extendable = frequent.filter(col("may_grow") & (col("length") == length))
        if extendable.isEmpty():
            return _attach_run_items(maximal_runs.read(), items)
        frontier = runs.join(extendable, "run", "left_semi")


def _extend_occurrences(
    frontier: DataFrame, items: DataFrame, length: int, stride: int
) -> DataFrame:
    """Extend each occurrence by 1 to ``stride`` items, identifying each new ``run`` by a hash."""
    end = col("start") + length
    extension = F.slice("ahead", 1, col("n_added"))
    return (
        frontier.select(
            *_OCCURRENCE_COLUMNS,
            "run",
            explode(sequence(end, end + stride)).alias("place"),
        )
        .join(items.select("activity_id", "place", "item"), ["activity_id", "place"])
        .groupBy(*_OCCURRENCE_COLUMNS, "run")
        .agg(sort_array(collect_list(struct("place", "item")))["item"].alias("ahead"))
        .withColumn("n_added", explode(sequence(lit(1), size("ahead"))))
        .filter(col("n_added") <= stride)
        .select(
            *_OCCURRENCE_COLUMNS,
            sha2(concat("run", to_json(extension)), 256).alias("run"),
            (col("n_added") + length).alias("length"),
            get("ahead", "n_added").alias("after"),
        )
    )


def _filter_frequent_runs(runs: DataFrame, min_users: int) -> DataFrame:
    """Return the runs shared by at least ``min_users`` users.

    A single aggregation counts support for each run and its one-item left and right extensions.
    """
    extensions = create_map(
        lit("as is"), lit(""), lit("left"), "before", lit("right"), "after"
    )

    def max_occurrences(direction: str) -> Column:
        return F.max(when(col("way") == direction, col("n_occurrences")))

    return (
        runs.select(
            "run", "length", "user_id", explode(extensions).alias("way", "item")
        )
        .dropna()
        .groupBy("run", "length", "way", "item")
        .agg(
            count_distinct("user_id").alias("n_users"),
            count("*").alias("n_occurrences"),
        )
        .filter(col("n_users") >= min_users)
        .groupBy("run", "length")
        .agg(
            (count("*") == 1).alias("is_maximal"),
            (
                max_occurrences("right").isNotNull()
                & ~max_occurrences("left").eqNullSafe(max_occurrences("as is"))
            ).alias("may_grow"),
        )
    )


def _attach_run_items(occurrences: DataFrame, items: DataFrame) -> DataFrame:
    """Count users and activities per run, and look up its items from one example occurrence."""
    run_counts = occurrences.groupBy("run", "length").agg(
        count_distinct("user_id").alias("n_users"),
        count_distinct("activity_id").alias("n_activities"),
        F.min(struct("activity_id", "start")).alias("example"),
    )
    positions = sequence("start", col("start") + col("length") - 1)
    return (
        run_counts.select("*", "example.*")
        .withColumn("place", explode(positions))
        .join(items, ["activity_id", "place"])
        .groupBy("run", "n_users", "n_activities")
        .agg(sort_array(collect_list(struct("place", "item")))["item"].alias("items"))
        .drop("run")
    )
