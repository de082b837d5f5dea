"""Spatial aggregations: heat maps, speed maps, busy cells, visitor counts and area visits."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from wayfold.functions.activity import normalized_mode, is_labeled
from wayfold.functions.clock import month_of, speed_kmh
from wayfold.functions.geo import (
    TOLERANCE_M,
    degrees_of_latitude,
    has_valid_coordinates,
    map_cell,
    metres_between,
)
from wayfold.operators.medians import exact_median
from wayfold.operators.tracks import GAP_SECONDS, located_segments
from wayfold.sources.scratch import materialize, new_output_path, save
from wayfold.sources.tables import read_activities, read_activity_owners, read_points

_CELL_KEYS = ["cell_y", "cell_x"]
# 2^14 HLL registers give a standard error below 1%; low-cardinality estimates are nearly exact.
_SKETCH_BITS = 14


def density_grid(
    spark: SparkSession, data_dir: str, *, zooms: Sequence[int] = (10, 100, 1000)
) -> DataFrame:
    """Count points, activities and users per map cell at each zoom level (in cells per degree).

    Points are pre-aggregated by activity and finest cell before being expanded to each zoom
    level, then aggregated by cell and user. This keeps the distinct counts exact and spreads
    the aggregation of even the busiest cell across many tasks.
    """
    group_keys = ["cells_per_degree", *_CELL_KEYS]
    zoom_columns = [axis for zoom in zooms for axis in map_cell(zoom, f"zoom_{zoom}")]
    stack_args = ", ".join(f"{zoom}, zoom_{zoom}_y, zoom_{zoom}_x" for zoom in zooms)
    unpivoted_cells = expr(f"stack({len(zooms)}, {stack_args})").alias(*group_keys)
    visits = (
        read_points(spark, data_dir)
        .filter(has_valid_coordinates())
        .groupBy("activity_id", *zoom_columns)
        .agg(count("*").alias("n_points"))
        .select("activity_id", "n_points", unpivoted_cells)
        .groupBy(*group_keys, "activity_id")
        .agg(F.sum("n_points").alias("n_points"))
    )
    return (
        visits.join(read_activity_owners(spark, data_dir), "activity_id", "left")
        .groupBy(*group_keys, "user_id")
        .agg(
            F.sum("n_points").alias("n_points"),
            count("activity_id").alias("n_activities"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n_points").alias("n_points"),
            F.sum("n_activities").alias("n_activities"),
            count("user_id").alias("n_users"),
        )
    )


def speed_map(
    spark: SparkSession, data_dir: str, *, cells_per_degree: int = 100
) -> DataFrame:
    """Compute the median segment speed per map cell and mode.

    Each segment is assigned to its start cell, with its speed rounded to 0.1 km/h. Recording gaps
    and segments with a non-positive duration are excluded. Speeds are not capped because the
    median is robust to GPS outliers.
    """
    group_keys = [*_CELL_KEYS, "transportation_mode"]
    elapsed_s = col("elapsed_s")
    speed_tenths = floor(10 * speed_kmh(col("distance_km"), elapsed_s) + 0.5).alias(
        "tenths"
    )
    cell_segments = materialize(
        located_segments(read_points(spark, data_dir))
        .filter((elapsed_s > 0) & (elapsed_s < GAP_SECONDS))
        .join(read_activities(spark, data_dir).filter(is_labeled()), "activity_id")
        .select(
            *map_cell(cells_per_degree, at="from_"),
            normalized_mode(),
            "activity_id",
            elapsed_s,
            speed_tenths,
        )
    )
    totals = cell_segments.groupBy(*group_keys).agg(
        count_distinct("activity_id").alias("n_activities"),
        count("*").alias("n_segments"),
        F.sum(elapsed_s).alias("total_s"),
    )
    speeds = exact_median(cell_segments, group_keys, "tenths").select(
        *group_keys, expr("median / 10 AS speed_kmh")
    )
    return totals.join(speeds, group_keys)


def approx_busy_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.0005,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Return the map cells containing at least ``min_share`` of all points with valid coordinates.

    The grid has a fixed number of cells and counts are partially aggregated before the shuffle,
    so counting takes a single scan, as a sketch would, and the results are exact.
    """
    cell_counts = materialize(
        read_points(spark, data_dir)
        .filter(has_valid_coordinates())
        .groupBy(*map_cell(cells_per_degree))
        .agg(count("*").alias("approx_points"))
    )
    total = cell_counts.agg(F.sum("approx_points")).scalar()
    share = col("approx_points") / col("total_points")
    return cell_counts.withColumn("total_points", total).filter(share >= min_share)


def approx_cell_visitors(
    spark: SparkSession,
    data_dir: str,
    *,
    cells_per_degree: int = 10,
    target: str | None = None,
) -> DataFrame:
    """Estimate distinct users and activities per cell and month; a null month means all months.

    The monthly HLL sketches are saved to ``target``, so :func:`estimate_visitors_between`
    can query any range of months without rescanning the points.
    """
    month = month_of("date_time").alias("month")
    # Hash the user ID because HLL sketches ignore empty strings.
    user_hash = when(col("user_id").isNotNull(), xxhash64("user_id"))
    summaries = (
        read_points(spark, data_dir)
        .filter(has_valid_coordinates())
        .groupBy(*map_cell(cells_per_degree), month, "activity_id")
        .count()
        .join(read_activity_owners(spark, data_dir), "activity_id")
        .groupBy(*_CELL_KEYS, "month")
        .agg(
            F.sum("count").alias("n_points"),
            hll_sketch_agg(user_hash, _SKETCH_BITS).alias("users"),
            hll_sketch_agg("activity_id", _SKETCH_BITS).alias("activities"),
        )
    )
    summaries = save(summaries, target or new_output_path(spark, "cell-visitors"))
    grouped = summaries.groupingSets(
        [[*_CELL_KEYS, "month"], _CELL_KEYS], *_CELL_KEYS, "month"
    )
    return grouped.agg(*_visitor_estimates())


def estimate_visitors_between(
    summaries: DataFrame, first_month: datetime.date, last_month: datetime.date
) -> DataFrame:
    """Estimate visitors per cell over a range of months by merging the stored monthly sketches."""
    in_range = col("month").between(first_month.replace(day=1), last_month)
    return summaries.filter(in_range).groupBy(*_CELL_KEYS).agg(*_visitor_estimates())


def area_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    lat: float = 46.25,
    lon: float = 63.75,
    radius_m: float = 2000.0,
) -> DataFrame:
    """Find the activities with points within ``radius_m`` of a location.

    Each row gives the count, time range and minimum distance of those points.
    """
    # A latitude range filter can be pushed down to the scan, whereas a distance filter cannot.
    lat_margin = degrees_of_latitude(radius_m + TOLERANCE_M)
    visits = (
        read_points(spark, data_dir)
        .filter(
            col("lat").between(lat - lat_margin, lat + lat_margin)
            & has_valid_coordinates()
        )
        .withColumns({"place_lat": lit(lat), "place_lon": lit(lon)})
        .withColumn("distance_m", metres_between("place_"))
        .filter(col("distance_m") <= radius_m)
        .groupBy("activity_id")
        .agg(
            count("*").alias("n_points"),
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("last_time"),
            F.min("distance_m").alias("nearest_m"),
        )
    )
    return read_activity_owners(spark, data_dir).join(visits, "activity_id")


def _visitor_estimates() -> list[Column]:
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("users", "activities")
    )
    return [F.sum("n_points").alias("n_points"), *estimates]
