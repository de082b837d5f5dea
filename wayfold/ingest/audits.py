"""Pre-load data quality checks for a packed delivery."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.ingest.building import (
    MAX_POINTS,
    LastIds,
    audit_files,
    loadable_files,
    with_ids,
)
from wayfold.ingest.parsing import malformed_lines, parse_label_lines, parse_track_lines
from wayfold.sources.delivery import FILE, PackedDelivery
from wayfold.sources.scratch import materialize, new_output_path, save
from wayfold.sources.tables import read_points, read_table


def audit_track_files(
    spark: SparkSession, data_dir: str, *, max_points: int = MAX_POINTS
) -> DataFrame:
    """Report whether each track file is loadable, or the reason it is rejected."""
    delivery = PackedDelivery(spark, data_dir)
    audited_files = audit_files(
        delivery.track_files, parse_track_lines(delivery.track_lines), max_points
    )
    return audited_files.select(
        *FILE, "n_lines", "n_data_lines", "n_malformed", "status"
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write every malformed track or label line, with its location and error, to ``target``."""
    delivery = PackedDelivery(spark, data_dir)
    bad_lines = malformed_lines(
        parse_track_lines(delivery.track_lines), parse_label_lines(delivery.label_lines)
    )
    return save(bad_lines, target or new_output_path(spark, "quarantine"))


def assign_ids(
    spark: SparkSession, data_dir: str, *, max_points: int = MAX_POINTS
) -> DataFrame:
    """Preview the ids for each loadable file and its points, continuing from the stored ids.

    Ids are assigned without gaps, ordered by user and then by file name.
    """
    last_ids = LastIds.of(
        read_table(spark, data_dir, "activities"), read_points(spark, data_dir)
    )
    loadable = materialize(
        loadable_files(PackedDelivery(spark, data_dir).track_lines, max_points)
    )
    return with_ids(loadable, last_ids).select(
        *FILE, "activity_id", "first_point_id", "last_point_id"
    )
