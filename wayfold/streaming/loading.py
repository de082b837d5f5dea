"""Incremental ingestion of track files as they arrive in the user folders."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from wayfold.functions.clock import to_seconds
from wayfold.ingest.building import (
    MAX_POINTS,
    LastIds,
    read_tracks,
    materialize_modes,
    build_track_tables,
    with_ids,
)
from wayfold.ingest.daily import loaded_files
from wayfold.operators.hot_keys import prefilter_by_keys
from wayfold.session import run_concurrently
from wayfold.sources.delivery import (
    FILE,
    DeliveryTree,
    NamedTracks,
    PackedDelivery,
    tracks_at,
    write_tracks,
)
from wayfold.sources.scratch import materialize, work_scope
from wayfold.streaming.job import REPLAY_BATCHES, StreamJob, StreamTable

log = logging.getLogger(__name__)

# Minimum age before a folder's mtime is trusted, to allow for coarse timestamps and clock skew.
SETTLE_SECONDS = 300


def _latest_stamps(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(F.max("stamp").alias("stamp"))


class _FileLoader(StreamJob):
    """Appends the activity and points of each new file in a delivery tree to the target.

    Files must be moved into place atomically. The target is a data folder that all analyses
    can read, and its ``file_log`` records which files were skipped and why.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        target: str | None = None,
        max_points: int = MAX_POINTS,
    ):
        super().__init__(spark, target)
        self.root = root
        self.max_points = max_points

    def is_repeat(self, batch_name: str) -> bool:
        """Always return False, since ``file_log`` already makes loading idempotent."""
        return False

    def result(self) -> DataFrame:
        return loaded_files(self.store).select(
            *FILE, "n_points", "start_date_time", "end_date_time", "transportation_mode"
        )

    def _unlogged(self, files: DataFrame) -> DataFrame:
        """Materialize the files not in ``file_log``, prefiltering the log to minimize shuffle."""
        logged = prefilter_by_keys(
            self.store.read("file_log").select(*FILE), files, *FILE
        )
        return materialize(files.join(logged, FILE, "left_anti"))

    def _loaded(self, tree: DeliveryTree, files: DataFrame) -> dict[str, DataFrame]:
        """Build each table's new rows. The first batch creates the tables even with no files."""
        if files.isEmpty() and self.store.folders("file_log"):
            return {}
        tracks, modes, last_ids = run_concurrently(
            self.spark,
            lambda: read_tracks(tree.pieces_of(files), self.max_points),
            lambda: materialize_modes(tree.label_lines),
            lambda: LastIds.in_store(self.store),
        )
        return build_track_tables(with_ids(tracks.audit, last_ids), tracks, modes)


class TrackFileLoader(_FileLoader):
    """Polls a delivery tree and loads each new file into the data folder ``target``.

    Spark's file source would list and track every path on every trigger, and ignore empty files
    and names starting with ``_`` or ``.``, so the stream is only used to trigger polling. The
    target stores each user folder's modification time (mtime), and a trigger lists only folders
    whose mtime has changed. Any file there that is not in ``file_log`` is new, regardless of age.
    On storage without folder mtimes, every folder is listed; use :class:`InboxLoader` instead.
    """

    tables = {
        "folder_stamps": StreamTable("user_id string, stamp bigint", _latest_stamps)
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        target: str | None = None,
        max_points: int = MAX_POINTS,
        settle_s: float = SETTLE_SECONDS,
    ):
        super().__init__(spark, root, target, max_points)
        self.settle_s = settle_s

    def polls(self) -> DataFrame:
        """Return the loader's input stream, which emits one row per trigger to drive polling."""
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        return rate_reader.load(rowsPerBatch=1, numPartitions=1)

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        # Read mtimes before listing, so a file arriving in between marks its folder changed again.
        mtimes = DeliveryTree(self.spark, self.root).folder_stamps(self.settle_s)
        stored_mtimes = self.stored("folder_stamps")
        changed = materialize(
            mtimes.join(stored_mtimes, ["user_id", "stamp"], "left_anti")
        )
        if changed.isEmpty() and self.store.folders("file_log"):
            return {}
        tree = DeliveryTree(self.spark, self.root, users=changed)
        tables = (
            {} if changed.dropna().isEmpty() else {"folder_stamps": changed.dropna()}
        )
        return tables | self._loaded(tree, self._unlogged(tree.track_files))


class InboxLoader(_FileLoader):
    """Loads track files from a stream of file notifications, without listing the delivery tree.

    A notification is a file's ``path`` under the root, sent once the file is in place.
    Notifications may be late, duplicated or out of order; those that do not name a track file
    are ignored. A missing file logs a warning and is loaded on a later notification.

    A :class:`TrackFileLoader` can alternate with this loader on the same target to backfill
    files whose notifications were lost.
    """

    checkpoint = "_inbox_checkpoint"

    def notices(self, inbox: str) -> DataFrame:
        """Return the loader's input stream: one path per line of the text files in ``inbox``."""
        return self.spark.readStream.text(inbox).toDF("path")

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Create the tables before starting, since no batch runs until a notification arrives."""
        if not self.store.folders("file_log"):
            names = "activities", "trackpoints", "file_log"
            self.store.commit(
                "create", {name: self.store.read(name).limit(0) for name in names}
            )
        return super().start(stream, **trigger)

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        new_files = self._unlogged(materialize(tracks_at(batch).distinct()))
        tree = NamedTracks(self.spark, self.root, new_files)
        if n_missing := new_files.count() - tree.track_files.count():
            log.warning("%d announced files are not in %s", n_missing, self.root)
        return self._loaded(tree, tree.track_files)


def stream_load_track_files(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Replay a packed delivery through :class:`TrackFileLoader` in arrival order.

    The loader stops after each batch of files and resumes from its checkpoint for the next.
    """
    delivery = PackedDelivery(spark, data_dir)
    with work_scope(spark):
        root = delivery.unpack("labels").root
        loader = TrackFileLoader(spark, str(root), target)
        loader.store.require_new()
        arrival_batch = _arrival_batch(delivery.track_files)
        for batch_index in range(REPLAY_BATCHES):
            files = delivery.track_files.filter(arrival_batch == batch_index)
            write_tracks(root, files, delivery.lines_of(files))
            loader.catch_up(loader.polls())
    return loader.result()


def _arrival_batch(track_files: DataFrame) -> Column:
    """Bucket each file's arrival time into one of ``REPLAY_BATCHES`` equal-width intervals."""
    epoch_s = to_seconds("arrived_at")
    min_s, max_s = track_files.agg(
        zeroifnull(F.min(epoch_s)), zeroifnull(F.max(epoch_s))
    ).first()
    return floor((epoch_s - min_s) * REPLAY_BATCHES / (max_s - min_s + 1))
