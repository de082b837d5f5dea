"""Data quality checks for stored tracks: gaps, invalid points, duplicates and overlaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from wayfold.functions import altitude
from wayfold.functions.activity import registration
from wayfold.functions.clock import (
    EPOCH_DAY_NUMBER,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
    to_seconds,
)
from wayfold.functions.geo import has_valid_coordinates, track_km
from wayfold.operators.hot_keys import join_summary
from wayfold.operators.intervals import count_overlaps
from wayfold.operators.ordering import RangePartitionedRows
from wayfold.operators.tracks import (
    GAP_SECONDS,
    assign_blocks,
    recording_gaps,
    track_endpoints,
    with_neighbours,
    with_running_count,
)
from wayfold.sources.scratch import materialize
from wayfold.sources.tables import read_activities, read_activity_owners, read_points

_DAY_NUMBER_TOLERANCE_S = 1.5


def duplicate_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combination of user, mode, start and end that occurs more than once."""
    return (
        read_activities(spark, data_dir)
        .groupBy(registration().alias("registration"))
        .count()
        .filter(col("count") > 1)
        .select("registration.*")
    )


def time_gaps(
    spark: SparkSession, data_dir: str, *, min_gap_s: int = GAP_SECONDS
) -> DataFrame:
    """Return every gap between consecutive points that makes an activity invalid."""
    return (
        recording_gaps(read_points(spark, data_dir), min_gap_s)
        .join(read_activity_owners(spark, data_dir), "activity_id")
        .select(
            "activity_id",
            "seq",
            "user_id",
            col("from_date_time").alias("gap_start"),
            col("date_time").alias("gap_end"),
            col("elapsed_s").alias("gap_s"),
        )
    )


def invalid_activities_per_user(
    spark: SparkSession, data_dir: str, *, min_gap_s: int = GAP_SECONDS
) -> DataFrame:
    """Count each user's activities with a recording gap (by default, over five whole minutes)."""
    gaps = recording_gaps(read_points(spark, data_dir), min_gap_s)
    return (
        read_activity_owners(spark, data_dir)
        .join(gaps.select("activity_id").distinct(), "activity_id")
        .groupBy("user_id")
        .agg(count("*").alias("invalid_activities"))
    )


def track_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each activity's invalid points by type, and check its time bounds against its track."""
    columns = ["lat", "lon", "altitude", "date_days", "date_time"]
    time_col = col("date_time")
    altitude_col = col("altitude")
    has_position = col("lat").isNotNull() & col("lon").isNotNull()
    drift_s = (col("date_days") - EPOCH_DAY_NUMBER) * SECONDS_PER_DAY - to_seconds(
        "date_time"
    )
    count_conditions = {
        "n_points": lit(True),
        "n_null_position": ~has_position,
        "n_out_of_range": has_position & ~has_valid_coordinates(),
        "n_no_altitude": altitude_col.isNull() | altitude.is_invalid(altitude_col),
        "n_day_mismatch": F.abs(drift_s) > _DAY_NUMBER_TOLERANCE_S,
        "n_holes": col("seq").cast("long") - col("previous_seq") > 1,
        "n_backward": time_col < col("previous_date_time"),
    }
    track_stats = (
        with_neighbours(read_points(spark, data_dir), columns)
        .groupBy("activity_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            min_by(time_col, "seq").alias("first_time"),
            max_by(time_col, "seq").alias("last_time"),
        )
    )
    starts_match = col("start_date_time") == col("first_time")
    ends_match = col("end_date_time") == col("last_time")
    return (
        read_activities(spark, data_dir)
        .join(track_stats, "activity_id", "left")
        .select(
            "activity_id",
            *count_conditions,
            (starts_match & ends_match).alias("bounds_match"),
        )
        .fillna(0, list(count_conditions))
    )


def identical_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activities with identical point sequences, each with the lowest id in its group.

    Tracks are compared by point count and a 128-bit fingerprint, the XOR of the hashes of
    their indexed points, so a whole track is never collected into a single row.
    """
    points = read_points(spark, data_dir)
    point_columns = [col(name) for name in ("date_time", "lat", "lon", "altitude")]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*point_columns, *(column.isNull() for column in point_columns)]
    hashes = (bit_xor(xxhash64(lit(seed), "place", *hash_inputs)) for seed in (1, 2))
    tracks = materialize(
        with_running_count(assign_blocks(points), "place", lit(True))
        .groupBy("activity_id")
        .agg(struct(count("*"), *hashes).alias("fingerprint"))
        .join(read_activity_owners(spark, data_dir), "activity_id")
    )
    duplicate_groups = (
        tracks.groupBy("fingerprint")
        .agg(F.min("activity_id").alias("original_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return join_summary(tracks, duplicate_groups, "fingerprint").drop("fingerprint")


def overlapping_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activities that overlap another by the same user, using half-open time intervals."""
    intervals = (
        read_activities(spark, data_dir)
        .filter(
            col("user_id").isNotNull() & (col("start_date_time") < col("end_date_time"))
        )
        .select(
            "user_id",
            col("activity_id").alias("id"),
            to_seconds("start_date_time").alias("start"),
            to_seconds("end_date_time").alias("stop"),
        )
    )
    n_other_overlaps = col("n_overlaps") - 1
    return (
        count_overlaps(intervals, intervals, "user_id")
        .filter(n_other_overlaps > 0)
        .select(
            col("id").alias("activity_id"),
            "user_id",
            n_other_overlaps.alias("n_overlaps"),
        )
    )


def unrecorded_moves(
    spark: SparkSession, data_dir: str, *, min_km: float = 1.0, max_kmh: float = 1000.0
) -> DataFrame:
    """Return activities that start more than ``min_km`` from where the user's previous one ended.

    Each row represents an unrecorded trip. ``is_impossible`` is true if covering the distance
    beyond ``min_km`` requires a speed above ``max_kmh``, which indicates a shared account.

    Activities are deduplicated by user, start and end, keeping the lowest id. Overlapping
    activities leave no time for a trip, so they are merged into one session. A move runs from
    the activity that ends last in a session to the first activity of the next. An end time
    before the start time is clamped to the start time.
    """
    trips = (
        read_activities(spark, data_dir)
        .dropna(subset="user_id")
        .join(track_endpoints(read_points(spark, data_dir)), "activity_id")
        .groupBy(
            "user_id",
            "start_date_time",
            expr("greatest(start_date_time, end_date_time) AS end"),
        )
        .agg(
            expr(
                "min(struct(activity_id, origin_lat, origin_lon, dest_lat, dest_lon)) AS trip"
            )
        )
    )
    # Every trip has a start and an end event, so the active trip count returns to 0 between users.
    sort_columns = ["user_id", "time", "start_date_time", "end", "is_end"]
    events = materialize(
        trips.selectExpr(
            "*", "stack(2, start_date_time, false, end, true) AS (time, is_end)"
        )
    )
    running_counts = RangePartitionedRows(events, sort_columns).with_running_totals(
        {"under_way": expr("IF(is_end, -1, 1)")}
    )
    session_bounds = materialize(running_counts.filter("under_way = IF(is_end, 0, 1)"))
    max_distance_km = min_km + max_kmh * col("pause_s") / SECONDS_PER_HOUR
    return (
        RangePartitionedRows(session_bounds, sort_columns)
        .with_previous({"before": (struct("user_id", "time", "trip"), [])})
        .filter(~col("is_end") & (col("before.user_id") == col("user_id")))
        .select(
            "user_id",
            col("before.trip.activity_id").alias("previous_id"),
            "trip.activity_id",
            seconds_between("before.time", "time").alias("pause_s"),
            track_km("before.trip.dest_", "trip.origin_").alias("distance_km"),
        )
        .filter(col("distance_km") > min_km)
        .withColumn("is_impossible", col("distance_km") > max_distance_km)
    )
