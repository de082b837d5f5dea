"""Manage the stored tables in a Spark catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wayfold.schema import STORED_TABLES, column_definition
from wayfold.session import map_concurrently

_BUCKET_KEYS = {"activities": "id", "trackpoints": "activity_id"}


class Namespace:
    """A catalog namespace, such as ``tracks`` or ``lake.tracks``.

    If ``buckets`` is set, activities and points are bucketed by activity id, so per-track
    windows and joins between the two tables need no shuffle. The trade-off is that each track
    is read by a single task, so use it only for tracks of bounded length, such as those the
    loaders accept.
    """

    def __init__(self, spark: SparkSession, name: str, buckets: int = 0):
        self.spark = spark
        self.buckets = buckets
        self._name = ".".join(_quote_identifier(part) for part in name.split("."))

    def create(self, location: str | None = None) -> None:
        """Create the namespace and the three tables, skipping any that already exist."""
        location_clause = f" LOCATION {_quote_literal(location)}" if location else ""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self._name}{location_clause}")
        for table, schema in STORED_TABLES.items():
            columns = ", ".join(
                column_definition(c, c.dataType.simpleString()) for c in schema
            )
            statement = f"CREATE TABLE IF NOT EXISTS {self.path(table)} ({columns}) USING parquet"
            if self.buckets and table in _BUCKET_KEYS:
                statement += (
                    f" CLUSTERED BY ({_BUCKET_KEYS[table]}) INTO {self.buckets} BUCKETS"
                )
            self.spark.sql(statement)

    def path(self, table: str) -> str:
        """Return the qualified table name, quoted for use in SQL."""
        return f"{self._name}.{_quote_identifier(table)}"

    def tables(self) -> list[str]:
        """Return the sorted table names, excluding temporary views."""
        rows = self.spark.sql(f"SHOW TABLES IN {self._name}").collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def insert(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to tables, matching columns by name."""

        def append(table: str) -> None:
            df = tables[table].select(*self.read(table).columns)
            if self.buckets and table in _BUCKET_KEYS:
                # Otherwise every task would write a small file to every bucket.
                df = df.repartition(self.buckets, _BUCKET_KEYS[table])
            df.write.insertInto(self.path(table))

        map_concurrently(self.spark, append, tables)

    def read(self, table: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.spark.table(self.path(table))

    def drop_table(self, table: str) -> None:
        """Drop a table. Fails if it does not exist."""
        self.spark.sql(f"DROP TABLE {self.path(table)}")

    def drop(self) -> None:
        """Drop the namespace. Fails if it still contains tables."""
        self.spark.sql(f"DROP NAMESPACE {self._name}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
