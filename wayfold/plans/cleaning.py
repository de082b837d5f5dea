"""Track cleaning: spike removal, gap splitting, stay detection, resampling and simplification."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    when,
)

from wayfold.functions.clock import from_seconds, seconds_between, speed_kmh, to_seconds
from wayfold.functions.geo import has_valid_coordinates, track_km
from wayfold.operators.simplify import simplify_polylines
from wayfold.operators.stay_scan import StayRule
from wayfold.operators.stays import detect_stays
from wayfold.operators.tracks import (
    GAP_SECONDS,
    block_window,
    located_segments,
    with_neighbours,
    with_running_count,
    with_steps,
)
from wayfold.sources.scratch import materialize, new_output_path
from wayfold.sources.store import TableStore
from wayfold.sources.tables import read_points


def speed_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    max_kmh: float = 200.0,
    target: str | None = None,
) -> DataFrame:
    """Return single-point GPS outliers and write the remaining points to ``target``.

    A point is a spike if its incoming and outgoing speeds both exceed ``max_kmh`` while the
    direct speed between its two neighbours does not. All other points are written unchanged
    to the data directory ``target``, which may be ``data_dir`` itself.
    """

    def speed_between(from_prefix: str, to_prefix: str) -> Column:
        seconds = F.abs(
            seconds_between(f"{from_prefix}date_time", f"{to_prefix}date_time")
        )
        return speed_kmh(track_km(from_prefix, to_prefix), greatest(seconds, lit(1)))

    points = read_points(spark, data_dir)
    speed_in = speed_between("previous_", "")
    speed_out = speed_between("", "next_")
    spikes = materialize(
        with_neighbours(
            points.filter(has_valid_coordinates()), ["id", "lat", "lon", "date_time"]
        )
        .filter((speed_in > max_kmh) & (speed_out > max_kmh))
        .filter(speed_between("previous_", "next_") <= max_kmh)
        .select(
            col("id").alias("point_id"),
            "activity_id",
            "seq",
            speed_in.alias("speed_in_kmh"),
            speed_out.alias("speed_out_kmh"),
        )
    )
    cleaned_points = points.join(
        spikes.select(col("point_id").alias("id")), "id", "left_anti"
    )
    store = TableStore(spark, target or new_output_path(spark, "despiked"))
    store.replace("despike", {"trackpoints": cleaned_points})
    return spikes


def split_tracks_at_gaps(
    spark: SparkSession, data_dir: str, *, min_gap_s: int = GAP_SECONDS
) -> DataFrame:
    """Split each track at its recording gaps and return one summary row per piece."""
    follows_gap = coalesce(col("elapsed_s") >= min_gap_s, lit(False))
    running_window = block_window().rowsBetween(Window.unboundedPreceding, 0)
    # A fragment is the part of a piece that falls within one block.
    fragments = materialize(
        with_steps(read_points(spark, data_dir))
        .withColumn("cuts_in_block", count_if(follows_gap).over(running_window))
        .groupBy("activity_id", "block", "cuts_in_block")
        .agg(
            F.min("seq").alias("seq"),
            F.max("seq").alias("last_seq"),
            count("*").alias("n_points"),
            min_by("date_time", "seq").alias("start"),
            max_by("date_time", "seq").alias("end"),
            F.sum(when(~follows_gap, col("distance_km"))).alias("distance_km"),
        )
    )
    return (
        with_running_count(fragments, "cuts", col("cuts_in_block") > 0)
        .groupBy("activity_id", (col("cuts") + 1).cast("int").alias("piece_no"))
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
            F.sum("n_points").alias("n_points"),
            min_by("start", "seq").alias("start_date_time"),
            max_by("end", "seq").alias("end_date_time"),
            coalesce(F.sum("distance_km"), lit(0.0)).alias("distance_km"),
        )
    )


def stay_points(
    spark: SparkSession, data_dir: str, *, radius_m: float = 100.0, min_s: int = 600
) -> DataFrame:
    """Detect stays where a track remains within ``radius_m`` of a point for at least ``min_s``."""
    return detect_stays(read_points(spark, data_dir), StayRule(radius_m, min_s))


def resample_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    every_s: int = 30,
    min_gap_s: int = GAP_SECONDS,
) -> DataFrame:
    """Interpolate positions at a fixed time interval, skipping recording gaps.

    Each segment yields the samples in the half-open interval [start, end). Interpolation
    crosses the antimeridian when that is the shorter path.
    """

    def wrap_longitude(lon: Column) -> Column:
        return when(lon > 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon)

    start = col("start")
    elapsed_s = col("elapsed_s")
    first_offset = pmod(-start, lit(every_s))
    has_samples = (first_offset < elapsed_s) & (elapsed_s < min_gap_s)
    sample_offsets = when(
        has_samples, sequence(first_offset, elapsed_s - 1, lit(every_s))
    )
    fraction = col("tick") / elapsed_s
    delta_lat = col("lat") - col("from_lat")
    delta_lon = wrap_longitude(col("lon") - col("from_lon"))
    return (
        located_segments(read_points(spark, data_dir))
        .withColumn("start", to_seconds("from_date_time"))
        .withColumn("tick", explode(sample_offsets))
        .select(
            "activity_id",
            "seq",
            from_seconds(start + col("tick")).alias("sample_time"),
            (col("from_lat") + delta_lat * fraction).alias("lat"),
            wrap_longitude(col("from_lon") + delta_lon * fraction).alias("lon"),
        )
    )


def simplify_tracks(
    spark: SparkSession, data_dir: str, *, tolerance_m: float = 25.0
) -> DataFrame:
    """Simplify each track, preserving its shape to within ``tolerance_m``."""
    return simplify_polylines(read_points(spark, data_dir), tolerance_m)
