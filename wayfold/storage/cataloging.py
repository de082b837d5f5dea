"""Load the stored tables into a catalog so they can be queried by name in SQL."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from wayfold.sources.catalog import Namespace
from wayfold.sources.scratch import materialize, new_work_path
from wayfold.sources.tables import read_stored_tables


def setup_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    buckets: int = 0,
) -> DataFrame:
    """Create the three catalog tables, populate the empty ones, and return their column profiles.

    Any job can then read them by passing ``catalog:<namespace>`` as its data folder. Without a
    ``namespace``, this is a dry run in a temporary namespace that is dropped afterwards.
    """
    if namespace is not None:
        return _create_and_populate_tables(
            Namespace(spark, namespace, buckets), data_dir
        )
    temp_namespace = Namespace(spark, f"wayfold_{uuid.uuid4().hex}", buckets)
    temp_namespace.create(new_work_path(spark))
    try:
        return materialize(_create_and_populate_tables(temp_namespace, data_dir))
    finally:
        for table in temp_namespace.tables():
            temp_namespace.drop_table(table)
        temp_namespace.drop()


def describe_tables(namespace: Namespace) -> DataFrame:
    """Return the position, data type, row count and null count of each column in each table."""

    def describe_table(table: str) -> DataFrame:
        df = namespace.read(table)
        column_stats = (
            struct(
                lit(field.name.lower()).alias("column_name"),
                lit(position).alias("position"),
                lit(field.dataType.simpleString()).alias("data_type"),
                count("*").alias("n_rows"),
                count_if(isnull(field.name)).alias("n_nulls"),
            )
            for position, field in enumerate(df.schema, start=1)
        )
        profile = df.agg(array(*column_stats).alias("columns"))
        return profile.select(lit(table.lower()).alias("table_name"), inline("columns"))

    return reduce(DataFrame.unionByName, map(describe_table, namespace.tables()))


def _create_and_populate_tables(namespace: Namespace, data_dir: str) -> DataFrame:
    namespace.create()
    source_tables = read_stored_tables(namespace.spark, data_dir)
    namespace.insert(
        {
            name: df
            for name, df in source_tables.items()
            if namespace.read(name).isEmpty()
        }
    )
    # Deployments create the tables on every startup; the profile shows that this is idempotent.
    namespace.create()
    return describe_tables(namespace)
