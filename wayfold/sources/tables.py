"""Readers for the standard tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.schema import STORED_TABLES, TABLES
from wayfold.sources.catalog import Namespace
from wayfold.sources.store import TableStore, read_folders

CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``<data_dir>/<name>.parquet`` or the batches published in that folder.

    Pass ``catalog:<namespace>`` as ``data_dir`` to read from a catalog namespace instead.
    A table that was never written raises an error rather than returning an empty DataFrame.
    """
    if str(data_dir).startswith(CATALOG_PREFIX):
        return Namespace(spark, data_dir.removeprefix(CATALOG_PREFIX)).read(name)
    folders = TableStore(spark, data_dir).folders(name)
    if not folders:
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    return read_folders(spark, folders, TABLES[name])


def read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read users, activities and points, keyed by table name with parent tables first."""
    return {name: read_table(spark, data_dir, name) for name in STORED_TABLES}


def read_all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read every standard table present in a data folder. Fails if there are none."""
    if str(data_dir).startswith(CATALOG_PREFIX):
        return read_stored_tables(spark, data_dir)
    store = TableStore(spark, data_dir)
    if tables := {name: store.read(name) for name in TABLES if store.folders(name)}:
        return tables
    raise FileNotFoundError(f"{data_dir} has no tables")


def read_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read activities with ``id`` renamed to ``activity_id``, the join key for points."""
    return read_table(spark, data_dir, "activities").withColumnRenamed(
        "id", "activity_id"
    )


def read_activity_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mapping from ``activity_id`` to its nullable ``user_id``."""
    return read_activities(spark, data_dir).select("activity_id", "user_id")


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the track points."""
    return read_table(spark, data_dir, "trackpoints")
