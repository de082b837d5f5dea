"""Point and activity counts per map cell over sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, window

from wayfold.functions.geo import has_valid_coordinates, map_cell
from wayfold.sources.tables import read_points
from wayfold.streaming.job import StreamJob, StreamTable
from wayfold.streaming.state import deduplicate_keys

_CELLS_PER_DEGREE = 100
_WINDOW, _SLIDE = "1 hour", "30 minutes"
_WINDOW_CELL_KEY = ["window_start", "cell_y", "cell_x"]


def _sum_traffic_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_WINDOW_CELL_KEY).agg(
        *(F.sum(c).alias(c) for c in ("n_points", "n_activities"))
    )


class CellTraffic(StreamJob):
    """Counts points and distinct activities per cell in 1-hour windows sliding every 30 minutes.

    An activity is counted when it is first seen in a window and cell. This gives exact counts
    without storing all the activities of a hot cell in a single state row.
    """

    tables = {
        "cell_traffic": StreamTable(
            "window_start timestamp_ntz, cell_y int, cell_x int, "
            "n_points bigint, n_activities bigint",
            _sum_traffic_counts,
        )
    }

    def transform(self, stream: DataFrame) -> DataFrame:
        windowed = stream.filter(has_valid_coordinates()).select(
            window("date_time", _WINDOW, _SLIDE)["start"].alias("window_start"),
            *map_cell(_CELLS_PER_DEGREE),
            "activity_id",
        )
        first_seen = deduplicate_keys(
            windowed.dropna(subset="activity_id"), [*_WINDOW_CELL_KEY, "activity_id"]
        )
        return windowed.withColumns(
            {"n_points": lit(1), "n_activities": lit(0)}
        ).unionByName(
            first_seen.withColumns({"n_points": lit(0), "n_activities": lit(1)})
        )

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        return {"cell_traffic": _sum_traffic_counts(batch)}

    def result(self) -> DataFrame:
        return self.current("cell_traffic")


def stream_cell_traffic(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Replay the stored points through :class:`CellTraffic`."""
    return CellTraffic(spark, target).replay(read_points(spark, data_dir))
