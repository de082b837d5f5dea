"""Per-user activity count and most frequent mode, updated incrementally from an activity stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from wayfold.functions.activity import normalized_mode
from wayfold.functions.aggregates import top_value
from wayfold.sources.scratch import materialize
from wayfold.sources.tables import read_table
from wayfold.streaming.job import StreamJob, StreamTable


def _aggregate_per_user_mode(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id", "transportation_mode").agg(
        F.sum("n_activities").alias("n_activities"), F.max("last_end").alias("last_end")
    )


def _latest_standings(standings: DataFrame) -> DataFrame:
    """Return each user's latest row. Counts only increase, so it has the highest count."""
    row = struct("n_activities", "n_modes", "favorite_mode", "last_end")
    return (
        standings.groupBy("user_id")
        .agg(F.max(row).alias("row"))
        .select("user_id", "row.*")
    )


class UserStandings(StreamJob):
    """Upserts the standings of the users who have activities in a batch."""

    tables = {
        "standings": StreamTable(
            "user_id string, n_activities bigint, n_modes bigint, favorite_mode string, "
            "last_end timestamp_ntz",
            _latest_standings,
        ),
        "mode_counts": StreamTable(
            "user_id string, transportation_mode string, n_activities bigint, "
            "last_end timestamp_ntz",
            _aggregate_per_user_mode,
        ),
    }

    def transform(self, stream: DataFrame) -> DataFrame:
        last_end = col("end_date_time").alias("last_end")
        return stream.select(
            "user_id", normalized_mode(), lit(1).alias("n_activities"), last_end
        )

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        new_counts = materialize(_aggregate_per_user_mode(batch))
        changed_users = new_counts.select(col("user_id").alias("changed")).distinct()
        join_condition = col("user_id").eqNullSafe(col("changed"))
        stored_counts = self.stored("mode_counts").join(
            changed_users, join_condition, "left_semi"
        )
        standings = (
            _aggregate_per_user_mode(stored_counts.unionByName(new_counts))
            .groupBy("user_id")
            .agg(
                F.sum("n_activities").alias("n_activities"),
                count("transportation_mode").alias("n_modes"),
                top_value("transportation_mode", "n_activities").alias("favorite_mode"),
                F.max("last_end").alias("last_end"),
            )
        )
        return {"standings": standings, "mode_counts": new_counts}

    def result(self) -> DataFrame:
        return self.current("standings")


def stream_user_standings(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Replay the stored activities through :class:`UserStandings`."""
    return UserStandings(spark, target).replay(
        read_table(spark, data_dir, "activities")
    )
