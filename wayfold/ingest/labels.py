"""Read and apply transport mode labels, and diagnose unmatched ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from wayfold.functions.clock import to_seconds
from wayfold.ingest.building import (
    INTERVAL,
    MAX_POINTS,
    valid_labels,
    loadable_files,
    deduplicate_labels,
)
from wayfold.operators.hot_keys import join_summary
from wayfold.operators.intervals import join_covering_intervals, count_overlaps
from wayfold.session import map_concurrently
from wayfold.sources.delivery import PackedDelivery
from wayfold.sources.scratch import materialize, new_output_path
from wayfold.sources.store import TableStore
from wayfold.sources.tables import read_activity_owners, read_points, read_table


def read_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a delivery's label files, keeping the last label per user and interval."""
    return deduplicate_labels(
        PackedDelivery(spark, data_dir).unpack("labels").label_lines
    )


def merge_late_labels(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Update the mode of stored activities from labels that match on user and exact interval.

    The table is written to the data directory ``target``, which may be ``data_dir`` itself.
    Returns each activity's old and new mode with the ``action``: 'no_label', 'filled', 'same'
    or 'changed'.
    """
    labels = deduplicate_labels(read_table(spark, data_dir, "label_lines"))
    labels = labels.select(*INTERVAL, col("transportation_mode").alias("label"))
    activities = read_table(spark, data_dir, "activities").withColumnRenamed(
        "transportation_mode", "old_mode"
    )
    old_mode = col("old_mode")
    label = col("label")
    action = (
        when(label.isNull(), "no_label")
        .when(old_mode.isNull(), "filled")
        .when(old_mode == label, "same")
        .otherwise("changed")
    )
    update_exprs = {"transportation_mode": coalesce(label, old_mode), "action": action}
    updated = join_summary(activities, labels, INTERVAL, "left").withColumns(
        update_exprs
    )
    store = TableStore(spark, target or new_output_path(spark, "relabeled"))
    store.replace("relabel", {"activities": updated})
    return updated.select(
        col("id").alias("activity_id"), old_mode, "transportation_mode", "action"
    )


def label_points_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each point within its user's label intervals, using the last match.

    Unlike exact matching, this also uses labels that cover one leg of a trip or are misaligned.
    """
    points = read_points(spark, data_dir).join(
        read_activity_owners(spark, data_dir), "activity_id"
    )
    return covered_points(points, read_table(spark, data_dir, "label_lines")).select(
        col("id").alias("point_id"),
        "user_id",
        "n_labels",
        "line_no",
        "transportation_mode",
    )


def covered_points(points: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Range-join points to labels on ``user_id`` and ``date_time``, with inclusive bounds.

    Unmatched points are dropped. Adds the match count ``n_labels``, and the ``line_no`` and
    ``transportation_mode`` of the last matching label.
    """
    intervals = valid_labels(label_lines).select(
        "user_id",
        to_seconds("start_date_time").alias("first"),
        to_seconds("end_date_time").alias("last"),
        struct("line_no", "transportation_mode").alias("priority"),
    )
    points_with_seconds = points.withColumn("second", to_seconds("date_time"))
    matched = join_covering_intervals(
        points_with_seconds, materialize(intervals), "user_id"
    )
    return matched.select(
        *points.columns, col("n_covering").alias("n_labels"), "priority.*"
    )


def label_match_report(
    spark: SparkSession, data_dir: str, *, max_points: int = MAX_POINTS
) -> DataFrame:
    """Report whether exact matching applies each label to a stored or incoming track, or why not.

    The ``status`` is the first that applies: 'superseded' by a later line, 'exact',
    'reversed', 'overlap' if it overlaps a track without matching it exactly, or 'no_track'.
    """
    delivery = PackedDelivery(spark, data_dir)
    incoming_tracks = loadable_files(delivery.track_lines, max_points).select(*INTERVAL)
    stored_tracks = read_table(spark, data_dir, "activities").select(*INTERVAL).dropna()
    tracks, labels = map_concurrently(
        spark,
        materialize,
        [
            incoming_tracks.union(stored_tracks).distinct(),
            valid_labels(delivery.label_lines),
        ],
    )
    last_lines = labels.groupBy(*INTERVAL).agg(F.max("line_no").alias("last_line"))
    overlaps = count_overlaps(
        _to_half_open_intervals(labels, col("line_no")),
        _to_half_open_intervals(tracks, xxhash64(*INTERVAL)),
        "user_id",
    )
    status = (
        when(col("line_no") < col("last_line"), "superseded")
        .when(col("has_track"), "exact")
        .when(col("end_date_time") < col("start_date_time"), "reversed")
        .when(col("n_overlaps") > 0, "overlap")
        .otherwise("no_track")
    )
    intervals = last_lines.join(
        tracks.withColumn("has_track", lit(True)), INTERVAL, "left"
    )
    return (
        join_summary(labels, intervals, INTERVAL)
        .join(
            overlaps.withColumnRenamed("id", "line_no"), ["user_id", "line_no"], "left"
        )
        .select("user_id", "line_no", status.alias("status"))
    )


def _to_half_open_intervals(intervals: DataFrame, interval_id: Column) -> DataFrame:
    """Convert closed intervals to ``[start, stop)`` in epoch seconds, dropping reversed ones."""
    start = to_seconds("start_date_time")
    end = to_seconds("end_date_time")
    return intervals.filter(start <= end).select(
        "user_id",
        interval_id.alias("id"),
        start.alias("start"),
        (end + 1).alias("stop"),
    )
