"""Convoy detection: tracks that share a cluster over consecutive ticks (Jeung et al., 2008).

Tracks are never compared pairwise. At each tick, their paths are bucketed into small cells, and
only the cells are linked into clusters. Tracks that pass through the same clusters for several
minutes then share a grouping key. The cost is therefore linear rather than quadratic in the size
of a group, such as the passengers on a train.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    bit_or,
    bit_xor,
    bool_or,
    call_function,
    ceil,
    col,
    count,
    degrees,
    explode,
    floor,
    getbit,
    greatest,
    hypot,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wayfold.functions.clock import to_seconds
from wayfold.functions.geo import AXES, cartesian, has_valid_coordinates
from wayfold.operators.graphs import connected_components
from wayfold.operators.hot_keys import (
    aggregate_after_join,
    join_sparse_summary,
    join_summary,
    prefilter_by_keys,
)
from wayfold.operators.proximity import (
    Closeness,
    assign_grid_cells,
    find_nearby_pairs,
    clique_cell,
)
from wayfold.operators.tick_clusters import cluster_within_partitions
from wayfold.operators.tracks import with_neighbours
from wayfold.session import spread
from wayfold.sources.scratch import materialize, materialize_with_sum

TICK_S = 30
# Ticks with more steps than this are clustered across multiple tasks.
MAX_STEPS_IN_A_TASK = 10_000

# GPS loggers record a fix about once a minute or more often, so this allows for one missed fix.
_MAX_GAP_S = 150
# GPS noise alone displaces a stationary user by less than this.
_MIN_TRAVEL_M = 100
# The same users still count as one convoy after being separated for this many ticks.
_MAX_REJOIN_TICKS = 12
# Drop implausibly fast steps so that an outlier fix does not stretch a track over a large area.
_MAX_SPEED_M_PER_S = 350

_TRACK_TICK_KEYS = ["activity_id", "tick"]
_OBSERVATION_KEYS = ["user_id", *_TRACK_TICK_KEYS]


def clusters_at_ticks(
    points: DataFrame, owners: DataFrame, thresholds: Closeness
) -> DataFrame:
    """Return each track's position and ``cluster`` at every ``tick`` with other users nearby.

    To tolerate clock skew, a track is represented by its whole path over a window of
    ``thresholds.seconds`` centred on the tick. Transitively close paths form a cluster. Two
    positions within ``thresholds.metres`` always count as close, and two more than three times
    that distance apart never do.

    ``since`` and ``until`` are the recording's start and end times in seconds when those fall
    within one tick. Otherwise they are some time further from the tick.
    """
    steps = materialize(_build_steps(points))
    tick_steps = _explode_to_ticks(_with_motion(steps), thresholds)
    candidates = materialize(
        _find_candidate_observations(tick_steps, owners.dropna(), thresholds)
    )
    steps = prefilter_by_keys(
        _explode_to_ticks(steps, thresholds), candidates, *_TRACK_TICK_KEYS
    )
    steps = materialize(steps.join(candidates, _TRACK_TICK_KEYS))
    positions = _positions_at_ticks(_with_motion(steps)).select("*", _node_id())
    clustered = positions.join(_cluster_observations(steps, thresholds), "node")
    return materialize(clustered.withColumnRenamed("component", "cluster").drop("node"))


def find_convoy_intervals(
    clustered: DataFrame, min_users: int, min_minutes: int
) -> DataFrame:
    """Return the intervals (``first`` to ``last``, in seconds) each track spends in a ``convoy``.

    In each interval, at least ``min_users`` distinct ``user_id``s share the same clusters for
    ``min_minutes``. Intervals merge into one convoy when a track continues directly from one to
    the next, so membership can change over time. The same users also remain one convoy through a
    stop of any length.
    """
    intervals = materialize(
        _find_clustered_intervals(clustered, min_users, 60 * min_minutes)
    )
    start_bits = [getbit("begins", lit(second)) for second in range(TICK_S)]
    quorum_mask = sum(
        (F.sum(bit) >= min_users).cast("long") * 2**i
        for i, bit in enumerate(start_bits)
    )
    groups = materialize(
        intervals.groupBy("company", "start", "user_id")
        .agg(bit_or("begins").alias("begins"), F.max("travel_m").alias("travel_m"))
        .groupBy("company", "start")
        .agg(
            quorum_mask.alias("common_begins"),
            bit_xor(xxhash64("user_id")).alias("people"),
            (avg("travel_m") >= _MIN_TRAVEL_M).alias("moves"),
        )
        .filter(col("common_begins") != 0)
    )
    shared_starts = col("begins").bitwiseAND(col("common_begins"))
    moving = intervals.join(groups.filter("moves").drop("start"), "company")
    moving = materialize(moving.filter(shared_starts != 0))
    convoys = connected_components(
        _successor_edges(moving).union(_rejoin_edges(groups))
    )
    start_s = col("start") * TICK_S
    return join_summary(
        moving, convoys.withColumnRenamed("node", "company"), "company"
    ).select(
        col("component").alias("convoy"),
        "user_id",
        "activity_id",
        start_s.alias("first"),
        (start_s + 60 * min_minutes - TICK_S * (1 - shared_starts % 2)).alias("last"),
    )


def _build_steps(points: DataFrame) -> DataFrame:
    """Build one step per pair of consecutive valid GPS fixes, keeping only essential columns."""
    fixes = points.filter(has_valid_coordinates()).withColumn(
        "second", to_seconds("date_time")
    )
    fix_cols = ["second", "lat", "lon"]
    return (
        _with_motion(with_neighbours(fixes, fix_cols))
        .filter((col("second") - col("previous_second")).between(1, _MAX_GAP_S))
        .filter(col("speed") <= _MAX_SPEED_M_PER_S)
        .select("activity_id", *fix_cols, *(f"previous_{name}" for name in fix_cols))
    )


def _with_motion(steps: DataFrame) -> DataFrame:
    length_m = sqrt(sum((col(axis) - col(f"previous_{axis}")) ** 2 for axis in AXES))
    speed = try_divide(length_m, col("second") - col("previous_second"))
    return steps.withColumns(cartesian() | cartesian(at="previous_")).withColumn(
        "speed", speed
    )


def _explode_to_ticks(steps: DataFrame, thresholds: Closeness) -> DataFrame:
    """Explode each step into one row per tick in or near its time range."""
    start = col("previous_second")
    end = col("second")
    margin_s = max(TICK_S - 1, thresholds.seconds / 2)
    ticks = sequence(
        ceil((start - margin_s) / TICK_S), floor((end + margin_s) / TICK_S)
    )
    return steps.withColumn("tick", explode(ticks))


def _find_candidate_observations(
    steps: DataFrame, owners: DataFrame, thresholds: Closeness
) -> DataFrame:
    """Return the observations whose path shares a search grid cell with another user's path.

    Most cells contain only one track, so they are filtered out before the join with ``owners``.
    """

    def has_multiple(column: str) -> Column:
        return F.min(xxhash64(column)) < F.max(xxhash64(column))

    def filter_groups(df: DataFrame, key: str, condition: Column) -> DataFrame:
        return df.groupBy(key).agg(condition.alias("is_shared")).filter("is_shared")

    bucketed = assign_grid_cells(
        _interpolate_paths(steps, thresholds), thresholds.metres, None, within=["tick"]
    )
    bucketed = bucketed.select("bucket", *_TRACK_TICK_KEYS)
    co_owned = filter_groups(owners, "activity_id", has_multiple("user_id"))
    flagged = join_summary(bucketed, co_owned, "activity_id", "left")
    candidate_buckets = filter_groups(
        flagged, "bucket", has_multiple("activity_id") | bool_or("is_shared")
    )
    visits = join_sparse_summary(bucketed, candidate_buckets.select("bucket"), "bucket")
    visits = aggregate_after_join(visits, visits.columns, count("*").alias("n"))
    visits = materialize(visits.drop("n").join(owners, "activity_id"))
    shared_buckets = filter_groups(visits, "bucket", has_multiple("user_id"))
    return (
        join_summary(visits, shared_buckets, "bucket")
        .select(*_OBSERVATION_KEYS)
        .distinct()
    )


def _cluster_observations(steps: DataFrame, thresholds: Closeness) -> DataFrame:
    """Assign a ``component`` to each observation's ``node``.

    A normal tick is processed in a single task, so its cells and edges are never shuffled. A hot
    tick stays distributed, and the same components are computed with joins.
    """

    def to_path_points(df: DataFrame) -> DataFrame:
        cell = xxhash64("tick", clique_cell(thresholds.metres / 2)).alias("cell")
        return _interpolate_paths(_with_motion(df), thresholds).select(
            "tick", _node_id(), cell, "lat", "lon"
        )

    hot_ticks = steps.groupBy("tick").count().filter(col("count") > MAX_STEPS_IN_A_TASK)
    hot_ticks, n_hot_ticks = materialize_with_sum(hot_ticks, lit(1))
    normal_steps = steps.join(hot_ticks, "tick", "left_anti")
    # Adjacent ticks contain the same steps, so they compress well in the same partition.
    normal_steps = spread(
        normal_steps.withColumn("period", shiftright("tick", 5)), "period"
    )
    components = cluster_within_partitions(
        to_path_points(normal_steps.sortWithinPartitions("tick")), 2 * thresholds.metres
    )
    if not n_hot_ticks:
        return components
    paths = to_path_points(steps.join(hot_ticks, "tick", "left_semi"))
    cells = paths.groupBy("cell").agg(
        F.min(struct("tick", "lat", "lon")).alias("first")
    )
    cells = materialize(cells.select("cell", "first.*"))
    nearby_pairs = find_nearby_pairs(
        cells, "cell", 2 * thresholds.metres, within=["tick"]
    )
    edges = nearby_pairs.select("a.cell", "b.cell").union(
        paths.select("node", "cell").distinct()
    )
    return components.union(
        connected_components(edges.toDF("src", "dst")).select(*components.columns)
    )


def _node_id() -> Column:
    return xxhash64(*_OBSERVATION_KEYS).alias("node")


def _interpolate_paths(steps: DataFrame, thresholds: Closeness) -> DataFrame:
    """Interpolate closely spaced points along the part of each step within its tick's window."""
    tick_time = col("tick") * TICK_S
    start = greatest("previous_second", tick_time - thresholds.seconds / 2)
    end = least("second", tick_time + thresholds.seconds / 2)
    n_parts = floor(col("speed") * (end - start) / max(thresholds.metres, 1)) + 1
    keys = [name for name in _OBSERVATION_KEYS if name in steps.columns]
    return (
        steps.filter(start <= end)
        .withColumn("part", explode(sequence(lit(0), n_parts)))
        .select(
            *keys, *_interpolate_position(start + (end - start) * col("part") / n_parts)
        )
        .withColumn("lat", degrees(atan2("z", hypot("x", "y"))))
        .withColumn("lon", degrees(atan2("y", "x")))
    )


def _positions_at_ticks(steps: DataFrame) -> DataFrame:
    tick_time = col("tick") * TICK_S
    is_covered = tick_time.between(col("previous_second"), col("second"))
    return (
        steps.groupBy(*_OBSERVATION_KEYS)
        .agg(
            F.min(when(is_covered, struct(*_interpolate_position(tick_time)))).alias(
                "position"
            ),
            F.min("previous_second").alias("since"),
            F.max("second").alias("until"),
        )
        .filter(isnotnull("position"))
        .select(*_OBSERVATION_KEYS, "since", "until", "position.*")
    )


def _interpolate_position(second: Column) -> list[Column]:
    start = col("previous_second")
    end = col("second")
    fraction = (second - start) / (end - start)
    return [
        (col(f"previous_{a}") * (1 - fraction) + col(a) * fraction).alias(a)
        for a in AXES
    ]


def _find_clustered_intervals(
    clustered: DataFrame, min_users: int, duration_s: int
) -> DataFrame:
    """Find each track's runs of consecutive ticks in sufficiently large clusters.

    Runs through the same clusters share a ``company`` key. An interval of ``duration_s`` covers a
    run's ticks if it begins less than one tick before ``start``. Bit n of ``begins`` is set if the
    track's recording fully covers the interval that begins n seconds before ``start``.
    """
    n_ticks = duration_s // TICK_S
    start_s = col("start") * TICK_S
    large_clusters = (
        clustered.groupBy("cluster").count().filter(col("count") >= min_users)
    )
    min_offset = greatest(start_s + duration_s - F.max("until"), lit(0))
    max_offset = least(start_s - F.min("since"), lit(TICK_S - 1))
    deltas = (max_by(axis, "tick") - min_by(axis, "tick") for axis in AXES)
    return (
        join_summary(clustered, large_clusters, "cluster", "left_semi")
        .withColumn("start", explode(sequence(col("tick") - n_ticks + 1, "tick")))
        .groupBy("user_id", "activity_id", "start")
        .agg(
            count("*").alias("n_ticks"),
            bit_xor("cluster").alias("company"),
            greatest(_bit_mask(max_offset + 1) - _bit_mask(min_offset), lit(0)).alias(
                "begins"
            ),
            sqrt(sum(delta**2 for delta in deltas)).alias("travel_m"),
        )
        .filter(col("n_ticks") == n_ticks)
    )


def _successor_edges(intervals: DataFrame) -> DataFrame:
    """Build edges between the groups a track belongs to at consecutive start ticks."""
    return (
        intervals.withColumn("tick", explode(array("start", col("start") + 1)))
        .groupBy("activity_id", "tick")
        .agg(F.min("company").alias("src"), F.max("company").alias("dst"))
        .select("src", "dst")
        .distinct()
    )


def _rejoin_edges(groups: DataFrame) -> DataFrame:
    """Build edges that connect groups with the same users across short time gaps."""
    period = floor(col("start") / _MAX_REJOIN_TICKS)
    exploded = groups.withColumn("period", explode(array(period, period + 1)))
    return exploded.select("company", xxhash64("people", "period"))


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place.cast("int"))
