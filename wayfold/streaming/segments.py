"""Streaming jobs over segments, whose endpoints may arrive out of order and many batches apart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wayfold.functions.clock import from_seconds
from wayfold.functions.geo import has_valid_coordinates, track_km
from wayfold.operators.tracks import GAP_SECONDS
from wayfold.sources.tables import read_activities, read_activity_owners, read_points
from wayfold.streaming.job import StreamJob, StreamTable
from wayfold.streaming.state import emit_completed_segments


def _sum_daily_totals(rows: DataFrame, key: str = "user_id") -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_segments", "distance_km"))
    return rows.groupBy(key, "travel_date").agg(*sums)


class DailyDistance(StreamJob):
    """Incrementally aggregates each user's daily distance in km from a stream of points."""

    tables = {
        "daily_distance": StreamTable(
            "user_id string, travel_date date, n_segments bigint, distance_km double",
            _sum_daily_totals,
        )
    }

    def __init__(self, owners: DataFrame, target: str | None = None):
        super().__init__(owners.sparkSession, target)
        self.owners = owners

    def transform(self, stream: DataFrame) -> DataFrame:
        return emit_completed_segments(stream.filter(has_valid_coordinates())).select(
            "activity_id",
            from_seconds(col("from_second")).cast("date").alias("travel_date"),
            lit(1).alias("n_segments"),
            track_km("from_").alias("distance_km"),
        )

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        activity_totals = _sum_daily_totals(batch, "activity_id")
        return {
            "daily_distance": _sum_daily_totals(
                activity_totals.join(self.owners, "activity_id")
            )
        }

    def result(self) -> DataFrame:
        return self.current("daily_distance")


class GapAlerts(StreamJob):
    """Emits one alert per activity as soon as a recording gap is detected in its points."""

    tables = {
        "alerts": StreamTable(
            "activity_id bigint, user_id string, transportation_mode string"
        )
    }

    def __init__(
        self,
        activities: DataFrame,
        target: str | None = None,
        min_gap_s: int = GAP_SECONDS,
    ):
        super().__init__(activities.sparkSession, target)
        self.activities = activities.select(
            "activity_id", "user_id", "transportation_mode"
        )
        self.min_gap_s = min_gap_s

    def transform(self, stream: DataFrame) -> DataFrame:
        elapsed_s = col("second") - col("from_second")
        return (
            emit_completed_segments(stream)
            .filter(elapsed_s >= self.min_gap_s)
            .select("activity_id")
        )

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        new_alerts = batch.distinct().join(
            self.stored("alerts"), "activity_id", "left_anti"
        )
        return {"alerts": new_alerts.join(self.activities, "activity_id")}

    def result(self) -> DataFrame:
        return self.current("alerts")


def stream_daily_distance(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Replay the stored points through :class:`DailyDistance`."""
    return DailyDistance(read_activity_owners(spark, data_dir), target).replay(
        read_points(spark, data_dir)
    )


def stream_gap_alerts(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Replay the stored points through :class:`GapAlerts`."""
    return GapAlerts(read_activities(spark, data_dir), target).replay(
        read_points(spark, data_dir)
    )
