"""Helpers for building small test tables."""

import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayfold.schema import DELIVERY_TABLES, STORED_TABLES, TABLES

NOON = datetime(2024, 1, 1, 12)
METRES_PER_DEGREE = 6_371_000 * math.pi / 180
PREAMBLE = ["track", "", "feet", "1,2,0,3,45292.5,2024-01-01,12:00:00", "style", "0"]


def at(seconds: int) -> datetime:
    """Return the timestamp the given number of seconds after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def distance_m(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Compute great-circle distance from chord length, independently of the library's formula."""
    return (
        2
        * 6_371_000
        * math.asin(math.dist(unit_vector(lat1, lon1), unit_vector(lat2, lon2)) / 2)
    )


def unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
    lat, lon = math.radians(lat), math.radians(lon)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def offset_position(
    lat: float, lon: float, north_m: float, east_m: float
) -> tuple[float, float]:
    """Offset a position by a short distance, handling pole and antimeridian crossings."""
    axes = zip(
        unit_vector(lat, lon), unit_vector(lat + 90, lon), unit_vector(0, lon + 90)
    )
    x, y, z = (
        6_371_000 * up + north_m * north + east_m * east for up, north, east in axes
    )
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from tuples."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def data_line(
    second: int, lat: object = 1.5, lon: object = 2.5, altitude: object = 10
) -> str:
    """Format one line of a track file."""
    return f"{lat},{lon},0,{altitude},45292.5,{at(second):%Y-%m-%d,%H:%M:%S}"


def label_line(start: int, end: int, mode: str) -> str:
    """Format one line of a label file."""
    return f"{at(start):%Y/%m/%d %H:%M:%S}\t{at(end):%Y/%m/%d %H:%M:%S}\t{mode}"


class Fix(NamedTuple):
    """A track point. ``seq`` defaults to the next sequence number in the track."""

    second: int
    lat: float | None = 10.0
    lon: float | None = 20.0
    altitude: int | None = 100
    seq: int | None = None


class Tables:
    """Accumulates test rows for all the standard tables."""

    def __init__(self):
        self.rows = {name: [] for name in STORED_TABLES | DELIVERY_TABLES}

    def user(self, user: str, has_labels: bool = False) -> None:
        self.rows["track_users"].append((user, has_labels))

    def activity(
        self, user: str | None, mode: str | None, start: int = 0, end: int = 60
    ) -> int:
        activity_id = len(self.rows["activities"]) + 1
        self.rows["activities"].append((activity_id, user, mode, at(start), at(end)))
        return activity_id

    def points(self, activity_id: int | None, fixes: Iterable[Fix]) -> None:
        seq, points = -1, self.rows["trackpoints"]
        for fix in fixes:
            seq = seq + 1 if fix.seq is None else fix.seq
            day_number = 45292.5 + fix.second / 86_400
            points.append(
                (
                    len(points) + 1,
                    activity_id,
                    seq,
                    fix.lat,
                    fix.lon,
                    fix.altitude,
                    day_number,
                    at(fix.second),
                )
            )

    def track(self, user: str | None, mode: str | None, fixes: list[Fix]) -> int:
        activity_id = self.activity(user, mode, fixes[0].second, fixes[-1].second)
        self.points(activity_id, fixes)
        return activity_id

    def folder(self, user: str) -> None:
        if (user,) not in self.rows["user_dirs"]:
            self.rows["user_dirs"].append((user,))

    def listed(self, *lines: str) -> None:
        self.rows["labeled_ids"] += [(line,) for line in lines]

    def file(
        self, user: str, name: str, lines: list[str], day: int = 0, preamble=PREAMBLE
    ) -> None:
        self.folder(user)
        self.rows["track_files"].append((user, name, datetime(2024, 4, 8 + day, 9)))
        self.rows["track_lines"] += [
            (user, name, *line) for line in enumerate([*preamble, *lines], 1)
        ]

    def labels(
        self, user: str, lines: list[str], header: str = "start\tend\tmode"
    ) -> None:
        self.folder(user)
        self.rows["label_lines"] += [
            (user, *line) for line in enumerate([header, *lines], 1)
        ]

    def frame(self, spark: SparkSession, table: str) -> DataFrame:
        return frame(spark, self.rows[table], TABLES[table])

    def write(self, folder: Path) -> str:
        """Write each table as Parquet. Rows are reversed to expose any reliance on input order."""
        folder.mkdir(exist_ok=True)
        for name, rows in self.rows.items():
            pq.write_table(
                _to_arrow_table(reversed(rows), TABLES[name]),
                folder / f"{name}.parquet",
            )
        return str(folder)


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))
