"""Parquet tables updated through atomic batch commits.

Spark commits one table at a time, but activities and their points must become visible together.
Each batch therefore writes its own partition under each table, then one empty commit marker::

    <root>/activities/batch=000000002.merge.<random>/part-*.parquet
    <root>/track_users/batch=000000002.merge.<random>.whole/part-*.parquet
    <root>/_published/000000002.merge.<random>

Readers only see partitions that have a marker. A partition ending in ``.whole`` is a full snapshot
and supersedes earlier ones. A plain ``<root>/<table>.parquet`` is treated as the first partition.
Nothing is renamed, overwritten or deleted, so commits are also atomic on object stores. Concurrent
writers are not supported.
"""

import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wayfold.schema import STORED_TABLES, TABLES
from wayfold.session import map_concurrently
from wayfold.sources.folders import Folder

_MARKER_FOLDER = "_published"
_BATCH_PARTITION_PREFIX = "batch="
_SNAPSHOT_SUFFIX = ".whole"


class TableStore:
    """The tables under one root folder, optionally ``partitioned_by`` columns within each batch.

    If ``compact_every`` is set, a table is compacted when a batch would exceed that folder count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        compact_every: int | None = None,
        partitioned_by: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.root = str(root)
        self.compact_every = compact_every
        self.partitioned_by = partitioned_by or {}

    def batches(self) -> list[str]:
        """Return the names of all published batches, oldest first."""
        return [
            _parse_batch_name(attempt_id) for attempt_id in self._names(_MARKER_FOLDER)
        ]

    def holds_only(self, batch_name: str) -> bool:
        """Return whether everything under the root, published or not, belongs to ``batch_name``."""
        names = (name for folder in self._names(".") for name in self._names(folder))
        return all(
            _parse_batch_name(name.removesuffix(_SNAPSHOT_SUFFIX)) == batch_name
            for name in names
        )

    def require_new(self) -> None:
        """Raise ``FileExistsError`` if the store already contains tables."""
        if self.batches() or any(self._plain(table) for table in STORED_TABLES):
            raise FileExistsError(f"{self.root} already holds tables")

    def path(self, attempt_id: str, table: str) -> str:
        """Return the partition path for the rows that a write attempt appends to a table."""
        return f"{self.root}/{table}/{_BATCH_PARTITION_PREFIX}{attempt_id}"

    def stage(
        self,
        batch_name: str,
        tables: Mapping[str, DataFrame],
        replacing: Collection[str] = (),
    ) -> str:
        """Write a batch and return its attempt id. Readers cannot see it until it is published.

        Tables listed in ``replacing`` are replaced; all others are appended to.
        """
        attempt_id = f"{len(self.batches()) + 1:09d}.{batch_name}.{uuid.uuid4().hex}"

        def write_table(table: str) -> None:
            df = (
                tables[table].select(*TABLES[table].names)
                if table in TABLES
                else tables[table]
            )
            partition_cols = self.partitioned_by.get(table, ())
            is_snapshot = table in replacing
            if not is_snapshot and 0 < (self.compact_every or 0) <= len(
                self.folders(table)
            ):
                all_rows = self.read(table, df.schema).unionByName(df)
                df = all_rows.hint("rebalance", *partition_cols)
                is_snapshot = True
            df.write.partitionBy(*partition_cols).parquet(
                self.path(attempt_id, table) + _SNAPSHOT_SUFFIX * is_snapshot
            )

        map_concurrently(self.spark, write_table, tables)
        return attempt_id

    def publish(self, attempt_id: str) -> None:
        """Make a staged batch visible. Fails if another writer has committed in the meantime."""
        if int(attempt_id.split(".")[0]) != len(self.batches()) + 1:
            raise RuntimeError(
                f"{self.root} changed while {attempt_id} was being written"
            )
        self._folder(_MARKER_FOLDER).add_file(attempt_id)

    def commit(
        self,
        batch_name: str,
        tables: Mapping[str, DataFrame],
        replacing: Collection[str] = (),
    ) -> None:
        """Stage a batch and publish it."""
        self.publish(self.stage(batch_name, tables, replacing))

    def replace(self, batch_name: str, tables: Mapping[str, DataFrame]) -> None:
        """Commit a batch that replaces the full contents of the given tables."""
        self.commit(batch_name, tables, replacing=tables)

    def folders(self, table: str) -> list[str]:
        """Return a table's active folders, oldest first, or an empty list if it was never written."""
        published = set(self._names(_MARKER_FOLDER))
        active_folders = self._plain(table)
        for name in self._names(table) if published else ():
            if (
                name.removeprefix(_BATCH_PARTITION_PREFIX).removesuffix(
                    _SNAPSHOT_SUFFIX
                )
                in published
            ):
                previous_folders = (
                    [] if name.endswith(_SNAPSHOT_SUFFIX) else active_folders
                )
                active_folders = [*previous_folders, f"{self.root}/{table}/{name}"]
        return active_folders

    def unused_folders(self, table: str) -> list[str]:
        """Return a table's superseded and unpublished folders, safe to delete while no job runs."""
        existing_folders = {
            f"{self.root}/{table}/{name}" for name in self._names(table)
        }
        return sorted(existing_folders - set(self.folders(table)))

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table's published rows, if any. Non-standard tables require a ``schema``."""
        folders = self.folders(table)
        schema = schema or TABLES[table]
        if not (folders and self.partitioned_by.get(table)):
            return read_folders(self.spark, folders, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        return reader.parquet(*folders).drop("batch")

    def _folder(self, path: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{path}")

    def _names(self, path: str) -> list[str]:
        return self._folder(path).names()

    def _plain(self, table: str) -> list[str]:
        path = f"{table}.parquet"
        return [f"{self.root}/{path}"] if self._folder(path).exists() else []


def read_folders(
    spark: SparkSession, folders: Collection[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet folders into one DataFrame, which is empty if no folders are given."""
    if not folders:
        # limit(0) tells the optimizer that the relation is empty, so it eliminates joins to it.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders)


def _parse_batch_name(attempt_id: str) -> str:
    return attempt_id.partition(".")[2].rpartition(".")[0]
