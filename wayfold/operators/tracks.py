"""Operators that process tracks in ``seq`` order.

No window here spans all the points of a long track. Tracks are partitioned into blocks of
``BLOCK_POINTS`` sequence numbers, and only one or two rows per block cross a block boundary.
A typical track fits in one block; a very long one is spread across tasks to avoid skew.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from wayfold.functions import altitude
from wayfold.functions.clock import seconds_between
from wayfold.functions.geo import has_valid_coordinates, map_cell, track_km

BLOCK_POINTS = 4096

# A recording gap is more than five whole minutes between points, i.e. at least six minutes.
GAP_SECONDS = 360


def assign_blocks(points: DataFrame) -> DataFrame:
    """Drop points with no ``activity_id`` and add a ``block`` column to the rest."""
    track_points = points.filter(col("activity_id").isNotNull())
    return track_points.withColumn("block", floor(col("seq") / BLOCK_POINTS))


def assign_overlapping_blocks(points: DataFrame) -> DataFrame:
    """Apply :func:`assign_blocks` and copy each block's last point into the next block.

    Copies are flagged with ``lent = 1``. Any two points with ``seq`` n and n + 1 then share
    exactly one block.
    """
    block_offset = expr(
        f"explode(IF((seq + 1L) % {BLOCK_POINTS} = 0, array(0, 1), array(0)))"
    )
    return (
        assign_blocks(points)
        .withColumn("lent", block_offset)
        .withColumn("block", expr("block + lent"))
    )


def block_window() -> WindowSpec:
    """Return a window over the points of one block, ordered by ``seq``."""
    return Window.partitionBy("activity_id", "block").orderBy("seq")


def track_window() -> WindowSpec:
    """Return a window over one track's blocks, in order. Requires one row per block."""
    return Window.partitionBy("activity_id").orderBy("block")


def with_running_count(
    blocks: DataFrame, output_col: str, condition: Column
) -> DataFrame:
    """Add a per-track running count of rows matching ``condition``, including the current row.

    ``blocks`` must have ``activity_id``, ``block`` and ``seq`` columns, and is read twice.
    """
    preceding_blocks = track_window().rowsBetween(Window.unboundedPreceding, -1)
    count_offsets = (
        blocks.groupBy("activity_id", "block")
        .agg(F.sum(count_if(condition)).over(preceding_blocks).alias("carried"))
        .filter(col("carried") > 0)
    )
    running_window = block_window().rowsBetween(Window.unboundedPreceding, 0)
    return (
        blocks.withColumn(output_col, count_if(condition).over(running_window))
        .join(count_offsets, ["activity_id", "block"], "left")
        .withColumn(output_col, col(output_col) + coalesce("carried", lit(0)))
        .drop("carried")
    )


def with_steps(points: DataFrame) -> DataFrame:
    """Add columns describing the step to each point from the point at ``seq - 1``.

    Adds ``block``, ``from_lat``, ``from_lon``, ``from_date_time``, ``elapsed_s`` and
    ``distance_km``. The step columns are null at the start of a track and after a gap
    in ``seq``; the distance is also null unless both endpoints have valid coordinates.
    """
    window = block_window()
    is_consecutive = lag("seq").over(window) == expr("seq - 1L")
    origin_columns = {
        f"from_{name}": when(is_consecutive, lag(name).over(window))
        for name in ("lat", "lon", "date_time")
    }
    step_columns = {
        "elapsed_s": seconds_between("from_date_time", "date_time"),
        "distance_km": when(
            has_valid_coordinates("from_") & has_valid_coordinates(), track_km("from_")
        ),
    }
    paired = assign_overlapping_blocks(points).withColumns(origin_columns)
    return paired.filter("lent = 0").drop("lent").withColumns(step_columns)


def segments(points: DataFrame) -> DataFrame:
    """Return one :func:`with_steps` row per pair of points n and n + 1, with ``seq`` set to n."""
    steps = with_steps(points).filter(col("from_date_time").isNotNull())
    return steps.withColumn("seq", col("seq") - 1)


def located_segments(points: DataFrame) -> DataFrame:
    """Return the segments with valid coordinates at both endpoints."""
    return segments(points.filter(has_valid_coordinates()))


def recording_gaps(points: DataFrame, min_gap_s: int = GAP_SECONDS) -> DataFrame:
    """Return the segments lasting at least ``min_gap_s`` seconds."""
    return segments(points).filter(col("elapsed_s") >= min_gap_s)


def with_neighbours(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each point's ``activity_id``, ``seq`` and ``columns``, with lag and lead values.

    The added columns are named ``previous_<column>`` and ``next_<column>``. Unlike
    steps, neighbours are found across gaps in ``seq`` of any size.
    """
    names = ["seq", *columns]
    block_points = assign_blocks(points).select("activity_id", "block", *names)

    def boundary_point(agg_func, target_block: Column) -> Column:
        values = [agg_func(name, "seq").alias(name) for name in names]
        return struct(target_block.over(track_window()).alias("block"), *values)

    # Copy each block's first point to the previous block and its last point to the next block.
    boundaries = array(
        boundary_point(min_by, lag("block")), boundary_point(max_by, lead("block"))
    )
    overlap_points = (
        block_points.groupBy("activity_id", "block")
        .agg(boundaries.alias("rims"))
        .select("activity_id", inline("rims"))
        .filter(col("block").isNotNull())
    )
    window = block_window()
    return (
        block_points.withColumn("lent", lit(False))
        .unionByName(overlap_points.withColumn("lent", lit(True)))
        .withColumns({f"previous_{name}": lag(name).over(window) for name in names})
        .withColumns({f"next_{name}": lead(name).over(window) for name in names})
        .filter(~col("lent"))
        .drop("lent", "block")
    )


def altitude_gain(points: DataFrame) -> DataFrame:
    """Return each track's total ascent as ``activity_id`` and ``altitude_gain``.

    Points whose altitude is marked invalid are filtered out first, so the gain across them
    counts. A point with a null altitude is kept, and the steps on both sides of it add no gain.
    """
    return track_totals(
        assign_blocks(points.filter(~altitude.is_invalid(col("altitude")))), {}
    )


def track_totals(
    blocks: DataFrame, aggregations: Mapping[str, tuple[Callable, Column]]
) -> DataFrame:
    """Compute :func:`altitude_gain` and other per-track aggregates with one shuffle of the points.

    ``aggregations`` maps each output name to ``F.sum``, ``F.min`` or ``F.max`` and its input column.
    """
    is_included = ~altitude.is_invalid(col("altitude"))
    included_seq = when(is_included, col("seq"))
    step_gain = altitude.rise(
        _last_preceding_value("altitude", is_included, block_window()),
        when(is_included, col("altitude")),
    )
    per_block = (
        blocks.withColumn("rise", step_gain)
        .groupBy("activity_id", "block")
        .agg(
            F.sum("rise").alias("rise_inside"),
            bool_or(is_included).alias("counts"),
            min_by("altitude", included_seq).alias("first_height"),
            max_by("altitude", included_seq).alias("last_height"),
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregations.items()
            ),
        )
    )
    previous_altitude = _last_preceding_value(
        "last_height", col("counts"), track_window()
    )
    boundary_gain = altitude.rise(previous_altitude, col("first_height"))
    return (
        per_block.withColumn("gain", col("rise_inside") + boundary_gain)
        .groupBy("activity_id")
        .agg(
            F.sum("gain").alias("altitude_gain"),
            *(
                agg_func(name).alias(name)
                for name, (agg_func, _) in aggregations.items()
            ),
        )
    )


def track_endpoints(points: DataFrame) -> DataFrame:
    """Return each track's first and last valid coordinates.

    The positions are ``origin_lat``, ``origin_lon``, ``dest_lat`` and ``dest_lon``.
    ``n_located`` is the number of points with valid coordinates.
    """
    return (
        points.filter(col("activity_id").isNotNull() & has_valid_coordinates())
        .groupBy("activity_id")
        .agg(
            count("*").alias("n_located"),
            *(min_by(axis, "seq").alias(f"origin_{axis}") for axis in ("lat", "lon")),
            *(max_by(axis, "seq").alias(f"dest_{axis}") for axis in ("lat", "lon")),
        )
    )


def endpoint_cells(points: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return :func:`track_endpoints` as map cells.

    The cell columns are ``origin_y``, ``origin_x``, ``dest_y`` and ``dest_x``.
    """
    return track_endpoints(points).select(
        "activity_id",
        "n_located",
        *map_cell(cells_per_degree, "origin", "origin_"),
        *map_cell(cells_per_degree, "dest", "dest_"),
    )


def _last_preceding_value(column: str, condition: Column, window: WindowSpec) -> Column:
    """Return ``column`` from the last preceding row matching ``condition``, even if it is null."""
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return last(when(condition, struct(column)), ignorenulls=True).over(preceding_rows)[
        column
    ]
