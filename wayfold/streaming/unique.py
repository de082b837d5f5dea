"""Streaming deduplication of GPS fixes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from wayfold.operators.bloom import bloom_predicate
from wayfold.schema import STORED_TABLES
from wayfold.session import task_count
from wayfold.sources.scratch import materialize
from wayfold.sources.tables import read_activity_owners, read_points
from wayfold.streaming.job import StreamJob, StreamTable
from wayfold.streaming.state import deduplicate_keys

_DEDUP_KEY = ["user_id", "date_time", "lat", "lon", "altitude"]
# A single task can handle a track of up to this many points without salting.
_LONG_TRACK_POINTS = 100_000


class PointDeduplicator(StreamJob):
    """Drops duplicate points written by GPS loggers or caused by re-uploading a track.

    Points are duplicates if user, time, position and altitude match, however far apart
    they arrive. Points without a user cannot be compared and go to ``set_aside`` unchanged.

    Spark does not optimize skewed joins in a stateful plan, so points whose ``activity_id`` is in
    ``hot_activities`` are salted across all tasks, and only their owner rows are replicated.
    """

    tables = {
        "fixes": StreamTable(
            "user_id string, date_time timestamp_ntz, lat double, lon double, altitude int"
        ),
        "set_aside": StreamTable(STORED_TABLES["trackpoints"]),
    }

    def __init__(
        self,
        owners: DataFrame,
        target: str | None = None,
        hot_activities: DataFrame | None = None,
    ):
        super().__init__(owners.sparkSession, target)
        self.owners = owners
        self._is_hot = lit(False)
        if hot_activities is not None:
            self._is_hot = bloom_predicate(hot_activities.select("activity_id"))

    def transform(self, stream: DataFrame) -> DataFrame:
        # Key points without a user on all their columns, so they are treated as unique.
        orphan_key = when(
            isnull("user_id"), struct(*STORED_TABLES["trackpoints"].names)
        )
        n_salts = when(self._is_hot, task_count(self.spark)).otherwise(1)
        salted_points = stream.withColumn("salt", pmod(F.hash("id"), n_salts))
        salted_owners = self.owners.withColumn(
            "salt", explode(sequence(lit(0), n_salts - 1))
        )
        joined = salted_points.join(salted_owners, ["activity_id", "salt"], "left")
        return deduplicate_keys(
            joined.withColumn("ownerless", orphan_key), [*_DEDUP_KEY, "ownerless"]
        )

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        points = materialize(batch)
        return {
            "fixes": points.filter(col("user_id").isNotNull()).select(*_DEDUP_KEY),
            "set_aside": points.filter(isnull("user_id")).select("ownerless.*"),
        }

    def result(self) -> DataFrame:
        return self.current("fixes")


def stream_unique_points(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Replay the stored points through :class:`PointDeduplicator`."""
    points = read_points(spark, data_dir)
    long_tracks = points.filter(col("seq") >= _LONG_TRACK_POINTS)
    return PointDeduplicator(
        read_activity_owners(spark, data_dir), target, long_tracks
    ).replay(points)
