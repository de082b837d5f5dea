"""Exact density clustering (DBSCAN) that avoids enumerating neighbours in dense regions.

Follows the grid method of Gan and Tao, "DBSCAN Revisited" (SIGMOD 2015). Cells are small enough
that all points in a cell are neighbours. Every point in a dense cell is therefore a core point,
and only the few points in sparse cells need a neighbour count. Clusters are the connected
components of cells, and a single pair within the radius is enough to link two cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    size,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from wayfold.functions.geo import AXES, TOLERANCE_M, cartesian, chord_m, metres_between
from wayfold.operators.graphs import connected_components
from wayfold.operators.hot_keys import join_summary
from wayfold.operators.pairing import symmetrize_pairs, find_matching_pairs
from wayfold.operators.proximity import find_nearby_pairs, clique_cell
from wayfold.session import run_concurrently
from wayfold.sources.scratch import materialize

# A site is a distinct position, representing all rows with those coordinates.
_SITE_KEYS = ["cell", "lat", "lon"]


def density_clusters(df: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """Assign a DBSCAN ``role`` and ``cluster`` to each ``id``, given valid ``lat`` and ``lon``.

    A row is 'core' if at least ``min_points`` rows, including itself, lie within ``radius_m``.
    Each cluster is labelled with its minimum core id. A 'border' row takes the minimum cluster
    label among core points within the radius. All other rows are 'noise' and have a null cluster.
    """
    cell = clique_cell(radius_m).cast("string").alias("cell")
    df = materialize(df.select("id", "lat", "lon", cell))
    cell_sizes = df.groupBy("cell").agg(count("*").alias("n_in_cell"))
    sites = df.groupBy(*_SITE_KEYS).agg(
        count("*").alias("n"), F.min("id").alias("least_id")
    )
    sites = materialize(join_summary(sites, cell_sizes, "cell"))

    is_sparse = col("n_in_cell") < min_points
    (cores, reachable), dense_edges = run_concurrently(
        df.sparkSession,
        lambda: _find_cores_and_reachable_cells(sites, is_sparse, radius_m, min_points),
        lambda: _link_dense_cells(sites.filter(~is_sparse), radius_m),
    )
    edges = (
        reachable.join(cores, _SITE_KEYS, "left_semi")
        .select("cell", "to_cell")
        .toDF("src", "dst")
    )
    clustered = (
        reachable.join(
            _cluster_cells(edges.union(dense_edges).distinct(), cores), "to_cell"
        )
        .groupBy(*_SITE_KEYS)
        .agg(F.min("cluster").alias("cluster"))
        .join(cores, _SITE_KEYS, "left")
        .withColumn("role", when(isnull("least_id"), "border").otherwise("core"))
    )
    labeled = join_summary(df, clustered, _SITE_KEYS, "left").fillna("noise", ["role"])
    return labeled.select("id", "role", "cluster")


def _find_cores_and_reachable_cells(
    sites: DataFrame, is_sparse: Column, radius_m: float, min_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return the core sites, and each site paired with every ``to_cell`` whose cluster it can join.

    A site can reach its own cell and the cells of its core neighbours. The neighbour search skips
    pairs where both sites are in dense cells.
    """
    nearby_pairs = symmetrize_pairs(
        find_nearby_pairs(sites, "cell", radius_m, involving=is_sparse)
    )
    neighbours = materialize(
        nearby_pairs.select("own.cell", "own.lat", "own.lon", "other")
    )
    cross_cell_counts = neighbours.groupBy(*_SITE_KEYS).agg(
        F.sum("other.n").alias("n_beyond")
    )
    n_neighbours = col("n_in_cell") + zeroifnull("n_beyond")
    cores = sites.join(cross_cell_counts, _SITE_KEYS, "left").filter(
        n_neighbours >= min_points
    )
    cores = materialize(cores.select(*_SITE_KEYS, "least_id"))

    reachable = neighbours.select(
        *_SITE_KEYS, col("other.cell").alias("to_cell"), "other.least_id"
    )
    reachable = reachable.join(cores.select("least_id"), "least_id").drop("least_id")
    return cores, reachable.union(sites.select(*_SITE_KEYS, "cell"))


def _cluster_cells(edges: DataFrame, cores: DataFrame) -> DataFrame:
    """Map each ``to_cell`` with a core site to its ``cluster``, the component's minimum core id."""
    cells = materialize(connected_components(edges).withColumnRenamed("node", "cell"))
    labels = (
        cores.join(cells, "cell")
        .groupBy("component")
        .agg(F.min("least_id").alias("cluster"))
    )
    return join_summary(cells, labels, "component").select(
        col("cell").alias("to_cell"), "cluster"
    )


def _link_dense_cells(sites: DataFrame, radius_m: float) -> DataFrame:
    """Return ``src``/``dst`` edges between dense cells with a pair of sites within the radius.

    First compares one representative per cell: the site nearest the other cell's centre. This
    resolves nearly all edges. The remaining candidate sites are compared only when the
    representatives are too far apart.
    """
    candidates = _replicate_to_neighbour_cells(sites, radius_m)
    prechecked = materialize(
        candidates.groupBy("bucket", "cell")
        .agg(min_by(struct("lat", "lon"), "to_middle").alias("scout"))
        .groupBy("bucket")
        .agg(collect_list("scout").alias("two"))
        .filter(size("two") == 2)
        .select(
            "bucket", (metres_between("two[0].", "two[1].") <= radius_m).alias("met")
        )
    )
    linked = prechecked.filter("met").select("bucket")
    unresolved = prechecked.filter(~col("met"))
    if not unresolved.isEmpty():
        unresolved_sites = materialize(
            candidates.join(unresolved, "bucket", "left_semi").select(
                "bucket", *_SITE_KEYS
            )
        )
        is_close = metres_between("a.", "b.") <= radius_m
        linked = linked.union(
            find_matching_pairs(unresolved_sites, "cell", is_close).select("bucket")
        )
    return linked.select("bucket.src", "bucket.dst")


def _replicate_to_neighbour_cells(sites: DataFrame, radius_m: float) -> DataFrame:
    """Replicate each site once for each other cell whose bounding box is within the radius.

    ``bucket`` identifies the pair of cells.
    """
    positions = sites.select(*_SITE_KEYS).withColumns(cartesian())
    boxes = positions.groupBy("cell").agg(
        F.min(struct("lat", "lon")).alias("any_site"),
        struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
    )
    # Any two sites in linked cells are at most three times the radius apart.
    nearby = find_nearby_pairs(
        boxes.select("cell", "any_site.*", "low", "high"), "cell", 3 * radius_m
    )
    nearby = materialize(symmetrize_pairs(nearby).select("own.cell", "other"))

    low = col("other.low")
    high = col("other.high")
    box_distance = _euclidean_norm(
        [greatest(low[k] - col(k), col(k) - high[k], lit(0.0)) for k in AXES]
    )
    centre_distance = _euclidean_norm([col(k) - (low[k] + high[k]) / 2 for k in AXES])
    cell_pair = struct(
        least("cell", "other.cell").alias("src"),
        greatest("cell", "other.cell").alias("dst"),
    )
    return (
        positions.join(nearby, "cell")
        .filter(box_distance <= chord_m(radius_m) + TOLERANCE_M)
        .select(
            cell_pair.alias("bucket"), *_SITE_KEYS, centre_distance.alias("to_middle")
        )
    )


def _euclidean_norm(offsets: list[Column]) -> Column:
    return sqrt(sum(offset**2 for offset in offsets))
