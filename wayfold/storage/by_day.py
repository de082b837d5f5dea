"""Track points partitioned by day, so each day can be read or replaced independently."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from wayfold.functions.clock import day_of
from wayfold.schema import STORED_TABLES
from wayfold.sources.folders import Folder
from wayfold.sources.scratch import new_output_path
from wayfold.sources.store import TableStore, read_folders
from wayfold.sources.tables import read_points

_TABLE = "points_by_day"
_DAY_PREFIX = "point_date="


class PointsByDay:
    """Daily partitions stored at ``<root>/points_by_day/<batch>/point_date=<day>``.

    Each day is read from the latest batch that contains it. Overwriting a partition in place
    could lose the day's data if the job failed mid-write, so the old folder is left intact and
    readers switch once the new one is published.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._store = TableStore(spark, root, partitioned_by={_TABLE: ["point_date"]})

    def replace_days(self, points: DataFrame) -> None:
        """Replace the partitions for the days present in ``points``, leaving the others unchanged."""
        # Rebalancing writes a small partition as one file and splits a skewed one across tasks.
        rebalanced = points.select("*", _point_date()).hint("rebalance", "point_date")
        sorted_points = rebalanced.sortWithinPartitions(
            "point_date", "activity_id", "seq"
        )
        self._store.commit("days", {_TABLE: sorted_points})

    def day_folders(self) -> dict[datetime.date, str]:
        """Return the current partition folder for each stored day."""
        return {
            datetime.date.fromisoformat(
                name.removeprefix(_DAY_PREFIX)
            ): f"{batch_folder}/{name}"
            for batch_folder in self._store.folders(_TABLE)
            for name in Folder(self.spark, batch_folder).names()
            if name.startswith(_DAY_PREFIX)
        }

    def read(self, *days: datetime.date) -> DataFrame:
        """Read the points for the given days, or for all days if none are given."""
        folders = [
            path for day, path in self.day_folders().items() if not days or day in days
        ]
        return read_folders(self.spark, folders, STORED_TABLES["trackpoints"])


def store_points_by_day(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write all points partitioned by day and return daily statistics from the written table.

    The latest day may have received new points during the bulk write, so it is rewritten at the end.
    """
    table = PointsByDay(spark, target or new_output_path(spark, "points-by-day"))
    table.replace_days(read_points(spark, data_dir))
    if days := table.day_folders():
        latest_day_start = lit(max(days)).cast("timestamp_ntz")
        table.replace_days(
            read_points(spark, data_dir).filter(col("date_time") >= latest_day_start)
        )
    return (
        table.read()
        .groupBy(_point_date())
        .agg(
            count("*").alias("n_points"),
            count_distinct("activity_id").alias("n_activities"),
            count_if(isnull("altitude")).alias("n_null_altitude"),
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("last_time"),
        )
    )


def _point_date() -> Column:
    return day_of("date_time").alias("point_date")
