"""Resumable incremental loading of track files, batched by arrival date."""

import datetime
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string

from wayfold.functions.clock import day_of
from wayfold.ingest.building import (
    MAX_POINTS,
    LastIds,
    read_tracks,
    materialize_modes,
    build_track_tables,
    with_ids,
)
from wayfold.schema import TABLES
from wayfold.session import map_concurrently
from wayfold.sources.delivery import FILE, Delivery, PackedDelivery, track_path
from wayfold.sources.scratch import new_output_path, new_work_path, work_scope
from wayfold.sources.store import TableStore

log = logging.getLogger(__name__)

FILES_PER_PASS = 1_000_000


def load_by_day(
    delivery: Delivery,
    store: TableStore,
    *,
    strict: bool = False,
    max_points: int = MAX_POINTS,
    files_per_pass: int = FILES_PER_PASS,
) -> dict[datetime.date, str]:
    """Load the files not yet in the store's file log, one batch per arrival date.

    Each day's activities, points and file log entries are committed atomically. Rerunning an
    interrupted load skips committed days and processes each remaining file exactly once.
    Low-volume days share one pass over their files; a high-volume day gets its own pass.

    Malformed files are skipped by default. If ``strict``, one fails its whole day, and nothing
    is written for that day. Returns the failed days, each with an offending file and line.
    """
    arrival_date = col("arrival_date")
    files = delivery.track_files.select("*", _arrival_date_column())
    pending_files = files.join(store.read("file_log"), FILE, "left_anti")
    failures = {}
    for days in _plan_passes(pending_files, files_per_pass):
        with work_scope(store.spark):
            pass_files = pending_files.filter(arrival_date.between(days[0], days[-1]))
            tracks = read_tracks(delivery.pieces_of(pass_files), max_points)
            audited_files = tracks.audit.select("*", _arrival_date_column())
            if strict:
                failures |= _failed_days(audited_files)
            accepted_files = audited_files.filter(~arrival_date.isin(*failures))
            files_with_ids = with_ids(
                accepted_files, LastIds.in_store(store), ["arrival_date", *FILE]
            )
            tables = build_track_tables(
                files_with_ids, tracks, materialize_modes(delivery.label_lines)
            )
            _commit_by_day(
                store, tables, [date for date in days if date not in failures]
            )
    return failures


def loaded_files(store: TableStore) -> DataFrame:
    """Return each loaded activity with its source file, stored point count and time range."""
    point_stats = (
        store.read("trackpoints")
        .groupBy("activity_id")
        .agg(
            count("*").alias("n_points"),
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("last_time"),
        )
    )
    files = store.read("file_log").select(
        "activity_id", "file_name", _arrival_date_column()
    )
    activities = store.read("activities").withColumnRenamed("id", "activity_id")
    return activities.join(files, "activity_id").join(
        point_stats, "activity_id", "left"
    )


def load_all_or_nothing(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    max_points: int = MAX_POINTS,
) -> DataFrame:
    """Load each day's files in strict mode and report the commit status and row counts per day."""
    delivery = PackedDelivery(spark, data_dir)
    store = TableStore(spark, target or new_output_path(spark, "strict-load"))
    failures = load_by_day(delivery, store, strict=True, max_points=max_points)
    daily_counts = (
        loaded_files(store)
        .groupBy("arrival_date")
        .agg(count("*").alias("n_activities"), F.sum("n_points").alias("n_points"))
    )
    return (
        delivery.track_files.groupBy(_arrival_date_column())
        .agg(count("*").alias("n_files"))
        .withColumn("committed", ~col("arrival_date").isin(*failures))
        .join(daily_counts, "arrival_date", "left")
        .fillna(0, ["n_activities", "n_points"])
    )


def loaded_per_day_and_user(store: TableStore) -> DataFrame:
    """Aggregate loaded activities and points by arrival date and user."""
    return (
        loaded_files(store)
        .groupBy("arrival_date", "user_id")
        .agg(
            count("*").alias("n_activities"),
            F.sum("n_points").alias("n_points"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def _arrival_date_column() -> Column:
    return day_of("arrived_at").alias("arrival_date")


def _plan_passes(files: DataFrame, files_per_pass: int) -> list[list[datetime.date]]:
    """Group sorted arrival dates into passes sized by ``files_per_pass``, never splitting a day."""
    passes, remaining_capacity = [], 0
    for day, n_files in sorted(files.groupBy("arrival_date").count().collect()):
        if n_files > remaining_capacity:
            passes.append([])
            remaining_capacity = files_per_pass
        passes[-1].append(day)
        remaining_capacity -= n_files
    return passes


def _failed_days(audited_files: DataFrame) -> dict[datetime.date, str]:
    """Log and return the days with a malformed file, each with its first offending line."""
    error_message = format_string(
        "%s, line %d, is malformed", track_path(), "first_bad_line"
    )
    malformed_files = audited_files.filter(col("status") == "malformed")
    failures = dict(
        sorted(
            malformed_files.groupBy("arrival_date").agg(F.min(error_message)).collect()
        )
    )
    for day, reason in failures.items():
        log.error("The load of %s failed: %s", day, reason)
    return failures


def _commit_by_day(
    store: TableStore, tables: dict[str, DataFrame], days: list[datetime.date]
) -> None:
    def stage_by_date(name: str) -> DataFrame:
        df = tables[name].select(*TABLES[name].names, "arrival_date")
        path = new_work_path(store.spark)
        df.write.partitionBy("arrival_date").parquet(path)
        return store.spark.read.schema(df.schema).parquet(path)

    if len(days) > 1:
        # Compute the rows once and stage them by date, so each commit reads only its partition.
        tables = dict(zip(tables, map_concurrently(store.spark, stage_by_date, tables)))
    for day in days:
        day_filter = col("arrival_date") == day
        store.commit(
            str(day), {name: df.filter(day_filter) for name, df in tables.items()}
        )
