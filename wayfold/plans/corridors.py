"""Frequent path mining over user routes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, lit, size

from wayfold.functions.geo import has_valid_coordinates, map_cell
from wayfold.operators.sequences import maximal_frequent_runs
from wayfold.operators.tracks import assign_blocks, with_neighbours, with_running_count
from wayfold.sources.scratch import materialize
from wayfold.sources.tables import read_activity_owners, read_points


def frequent_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    cells_per_degree: int = 100,
    min_cells: int = 3,
    min_users: int = 3,
) -> DataFrame:
    """Find the maximal sequences of map cells that several users traversed in the same order.

    A route is the cell sequence of an activity's valid coordinates, without consecutive duplicates.
    A path is reported if it is a contiguous subsequence of the routes of at least ``min_users``
    users, and no longer path containing it is. Cells are formatted as ``y,x`` and joined by
    semicolons.
    """
    valid_points = read_points(spark, data_dir).filter(has_valid_coordinates())
    steps = with_neighbours(
        valid_points.withColumn("item", _cell_key(cells_per_degree)), ["item"]
    )
    cell_entries = steps.filter(~col("item").eqNullSafe(col("previous_item")))
    cell_entries = cell_entries.select(
        "activity_id", "seq", "item", col("previous_item").alias("before")
    )
    user_entries = cell_entries.join(
        read_activity_owners(spark, data_dir).dropna(), "activity_id"
    )
    routes = with_running_count(
        materialize(assign_blocks(user_entries)), "place", lit(True)
    )
    return maximal_frequent_runs(routes, min_cells, min_users).select(
        array_join("items", ";").alias("path"),
        size("items").alias("n_cells"),
        "n_users",
        "n_activities",
    )


def _cell_key(cells_per_degree: int) -> Column:
    return concat_ws(",", *map_cell(cells_per_degree))
