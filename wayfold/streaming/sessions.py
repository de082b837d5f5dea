"""Per-user sessionization, where late-arriving points can extend or merge sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, signum

from wayfold.functions.clock import from_seconds, to_seconds
from wayfold.operators.hot_keys import aggregate_after_join, join_summary
from wayfold.operators.intervals import session_slot, sessionize
from wayfold.operators.tracks import GAP_SECONDS
from wayfold.sources.scratch import materialize
from wayfold.sources.tables import read_activity_owners, read_points
from wayfold.streaming.job import StreamJob, StreamTable

_SESSION_KEY = ["user_id", "first", "last"]
_SESSION_SCHEMA = "user_id string, first bigint, last bigint, n_points bigint"


def _merge_session_deltas(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_points", "n_activities"))
    return rows.groupBy(*_SESSION_KEY).agg(*sums).filter(col("n_points") != 0)


def _merge_track_deltas(rows: DataFrame) -> DataFrame:
    net_counts = aggregate_after_join(
        rows, [*_SESSION_KEY, "activity_id"], F.sum("n_points").alias("n_points")
    )
    return net_counts.filter(col("n_points") != 0)


class UserSessions(StreamJob):
    """Groups each user's streamed points into sessions that end after ``gap_s`` of inactivity.

    Spark's session windows either drop late rows or write all sessions in every batch, and
    they sort a user's points in one task. This job pre-aggregates each batch into short intervals
    and merges them with nearby stored sessions. A changed session is retracted by a row with
    negative counts. ``session_tracks`` records which activities a session has already counted.
    """

    tables = {
        "sessions": StreamTable(
            f"{_SESSION_SCHEMA}, n_activities bigint", _merge_session_deltas
        ),
        "session_tracks": StreamTable(
            f"{_SESSION_SCHEMA}, activity_id bigint", _merge_track_deltas
        ),
    }

    def __init__(
        self, owners: DataFrame, target: str | None = None, gap_s: int = GAP_SECONDS
    ):
        super().__init__(owners.sparkSession, target)
        self.owners = owners.filter(col("user_id").isNotNull())
        self.gap_s = gap_s

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        new_intervals = materialize(self._spans(batch))
        intervals = new_intervals.withColumn("is_new", lit(True)).unionByName(
            self._stored_near(new_intervals).withColumn("is_new", lit(False))
        )
        affected = materialize(self._in_changed_sessions(intervals))
        bounds = {"first": col("run_first"), "last": col("run_last")}
        merged = _merge_track_deltas(affected.withColumns(bounds))
        retractions = affected.filter(~col("is_new")).withColumn(
            "n_points", -col("n_points")
        )
        track_deltas = merged.unionByName(retractions.select(*merged.columns))
        session_deltas = track_deltas.withColumn(
            "n_activities", signum("n_points").cast("long")
        )
        return {
            "sessions": _merge_session_deltas(session_deltas),
            "session_tracks": track_deltas,
        }

    def result(self) -> DataFrame:
        return self.current("sessions").select(
            "user_id",
            from_seconds(col("first")).alias("session_start"),
            from_seconds(col("last")).alias("session_end"),
            "n_points",
            "n_activities",
        )

    def _spans(self, points: DataFrame) -> DataFrame:
        """Aggregate each activity's points into intervals too short to contain a session gap."""
        return (
            points.withColumn("second", to_seconds("date_time"))
            .groupBy("activity_id", session_slot(self.gap_s))
            .agg(
                F.min("second").alias("first"),
                F.max("second").alias("last"),
                count("*").alias("n_points"),
            )
            .join(self.owners, "activity_id")
            .drop("slot")
        )

    def _stored_near(self, new_intervals: DataFrame) -> DataFrame:
        """Return stored session tracks within ``gap_s`` of their user's range of new intervals."""
        user_bounds = new_intervals.groupBy("user_id").agg(
            (F.min("first") - self.gap_s).alias("after"),
            (F.max("last") + self.gap_s).alias("before"),
        )
        in_range = (col("last") > col("after")) & (col("first") < col("before"))
        # This bound is pushed down to the scan, which skips files that hold only older sessions.
        lower_bound = new_intervals.agg(F.min("first") - self.gap_s).scalar()
        recent = self.stored("session_tracks").filter(col("last") > lower_bound)
        return _merge_track_deltas(
            join_summary(recent, user_bounds, "user_id").filter(in_range)
        )

    def _in_changed_sessions(self, intervals: DataFrame) -> DataFrame:
        """Return intervals in sessions with new data, adding ``run_first`` and ``run_last``."""
        with_slot = intervals.select("*", session_slot(self.gap_s, "first"))
        slots = with_slot.groupBy("user_id", "slot").agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("is_new").alias("is_new"),
        )
        window = Window.partitionBy("user_id", "run_first")
        changed_slots = (
            sessionize(slots, ["user_id"], self.gap_s)
            .withColumns(
                {
                    "run_last": F.max("last").over(window),
                    "is_new": F.max("is_new").over(window),
                }
            )
            .filter("is_new")
            .select("user_id", "slot", "run_first", "run_last")
        )
        return with_slot.join(changed_slots, ["user_id", "slot"])


def stream_user_sessions(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Replay the stored points through :class:`UserSessions`."""
    return UserSessions(read_activity_owners(spark, data_dir), target).replay(
        read_points(spark, data_dir)
    )
