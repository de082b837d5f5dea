"""Trip origins and destinations, and the graph of trips between grid cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    max_by,
    min_by,
    struct,
)

from wayfold.functions.activity import duration_s
from wayfold.functions.aggregates import top_value
from wayfold.functions.clock import day_of
from wayfold.functions.geo import cell_key, decode_cell_key
from wayfold.operators.density import density_clusters
from wayfold.operators.graphs import cheapest_paths, page_rank
from wayfold.operators.medians import exact_median
from wayfold.operators.tracks import endpoint_cells, track_endpoints
from wayfold.sources.scratch import materialize
from wayfold.sources.tables import read_activities, read_points


def origin_destination_flows(
    spark: SparkSession, data_dir: str, *, cells_per_degree: int = 100
) -> DataFrame:
    """Return trip count, user count and exact median duration per origin-destination pair.

    Trips that start and end in the same grid cell are included.
    """
    flow_keys = ["origin_y", "origin_x", "dest_y", "dest_x"]
    trips = materialize(
        endpoint_cells(read_points(spark, data_dir), cells_per_degree)
        .filter(col("n_located") >= 2)
        .join(read_activities(spark, data_dir), "activity_id")
        .select(*flow_keys, "user_id", duration_s().alias("duration_s"))
    )
    counts = trips.groupBy(*flow_keys).agg(
        count("*").alias("n_trips"), count_distinct("user_id").alias("n_users")
    )
    medians = exact_median(trips, flow_keys, "duration_s")
    return counts.join(
        medians.withColumnRenamed("median", "median_duration_s"), flow_keys
    )


def home_cells(
    spark: SparkSession, data_dir: str, *, cells_per_degree: int = 100
) -> DataFrame:
    """Return the grid cell where each user most often starts or ends the day.

    Ties go to the lowest cell. Each of the user's ``n_days`` with a trip contributes two cells,
    and ``share`` is the fraction of those that match the home cell. A low share indicates a
    user with no fixed home, or a shared account.
    """
    sort_key = struct("start_date_time", "activity_id")
    origin, dest = (
        struct(col(f"{prefix}_y").alias("cell_y"), col(f"{prefix}_x").alias("cell_x"))
        for prefix in ("origin", "dest")
    )
    cell_counts = (
        endpoint_cells(read_points(spark, data_dir), cells_per_degree)
        .join(read_activities(spark, data_dir).dropna(subset="user_id"), "activity_id")
        .groupBy("user_id", day_of("start_date_time"))
        .agg(array(min_by(origin, sort_key), max_by(dest, sort_key)).alias("cells"))
        .select("user_id", explode("cells").alias("cell"))
        .groupBy("user_id", "cell")
        .count()
    )
    homes = cell_counts.groupBy("user_id").agg(
        top_value("cell", "count").alias("home"),
        (F.sum("count") / 2).cast("long").alias("n_days"),
        (F.max("count") / F.sum("count")).alias("share"),
    )
    return homes.select("user_id", "home.*", "n_days", "share")


def place_clusters(
    spark: SparkSession, data_dir: str, *, radius_m: float = 100.0, min_visits: int = 5
) -> DataFrame:
    """Find frequently visited places by density-based clustering of track destinations."""
    destinations = track_endpoints(read_points(spark, data_dir)).select(
        "activity_id", "dest_lat", "dest_lon"
    )
    clusters = density_clusters(
        destinations.toDF("id", "lat", "lon"), radius_m, min_visits
    )
    return clusters.toDF("activity_id", "role", "place_id")


def place_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = 0.85,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Compute the PageRank of each grid cell, with edges weighted by trip count."""
    trips = _build_cell_edges(read_points(spark, data_dir), cells_per_degree)
    edges = trips.groupBy("src", "dst").agg(count("*").alias("weight"))
    return page_rank(edges, damping).select(*decode_cell_key("node"), "score")


def fastest_connections(
    spark: SparkSession, data_dir: str, *, cells_per_degree: int = 100
) -> DataFrame:
    """Compute shortest travel times from the cell with most departures to all reachable cells.

    A path can combine recorded trips from any users and days, with no waiting time in between.
    """
    trips = (
        _build_cell_edges(read_points(spark, data_dir), cells_per_degree)
        .join(read_activities(spark, data_dir), "activity_id")
        .filter(duration_s() > 0)
    )
    edges = materialize(
        trips.groupBy("src", "dst").agg(
            F.min(duration_s()).alias("weight"), count("*").alias("n")
        )
    )
    busiest_origin = (
        edges.groupBy(col("src").alias("node"))
        .agg(F.sum("n").alias("n"))
        .select("node", "n", *decode_cell_key("node"))
        .orderBy(desc("n"), "cell_y", "cell_x")
        .limit(1)
    )
    return cheapest_paths(edges, busiest_origin).select(
        *decode_cell_key("node"),
        col("cost").alias("travel_s"),
        col("legs").alias("n_trips"),
    )


def _build_cell_edges(points: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return a ``src`` to ``dst`` edge for each track that starts and ends in different cells."""
    return (
        endpoint_cells(points, cells_per_degree)
        .select(
            "activity_id",
            cell_key("origin").alias("src"),
            cell_key("dest").alias("dst"),
        )
        .filter(col("src") != col("dst"))
    )
