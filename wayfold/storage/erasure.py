"""Erase all data stored under the ids of users who withdraw.

A batch that only replaced the tables would leave the old rows on disk. Erasure therefore writes a
separate data folder in which no file ever contains an erased row. The new folder supersedes the
old one, which its owner is responsible for deleting.
"""

import hashlib
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from wayfold.functions.text import extract_field, strip_line
from wayfold.session import map_concurrently
from wayfold.sources.scratch import materialize, new_output_path, work_scope
from wayfold.sources.store import TableStore
from wayfold.sources.tables import read_all_tables

# Default user ids for a trial run.
EXAMPLE_USERS = ("00000003", "00000004", "guest 00000011")


def exclude_users(
    tables: Mapping[str, DataFrame], users: DataFrame
) -> dict[str, DataFrame]:
    """Filter the given standard tables to exclude ``users``, a single-column DataFrame of ids.

    Ids must match exactly; null, duplicate and unknown ids are harmless. Deletes cascade from
    activities to points. Rows without an owner, duplicate rows and other users' identical tracks
    are preserved.
    """
    # Materialize both id lists so that Spark broadcasts them only if they are actually small.
    user_ids = materialize(users.toDF("erased").distinct())

    def join_erased_ids(table: str, ids: DataFrame, how: str) -> DataFrame:
        return tables[table].join(ids, _erasure_join_key(table) == col("erased"), how)

    ids_by_table = dict.fromkeys(tables, user_ids)
    if "trackpoints" in tables:
        erased_activities = join_erased_ids("activities", user_ids, "left_semi")
        ids_by_table["trackpoints"] = materialize(
            erased_activities.select(col("id").alias("erased"))
        )
    return {
        table: join_erased_ids(table, ids, "left_anti")
        for table, ids in ids_by_table.items()
    }


def erase_users(
    spark: SparkSession,
    data_dir: str,
    *,
    users: Iterable[str] | DataFrame = EXAMPLE_USERS,
    target: str | None = None,
) -> DataFrame:
    """Copy every table to ``target`` without ``users``, and return erased and kept row counts.

    This covers the stored tables, a packed delivery, and the loaders' file log and quarantine.
    Pass a long list of ``users`` as a DataFrame. All tables are published atomically. Erasure is
    idempotent: a rerun completes an interrupted run and otherwise changes nothing. A target that
    contains any other data is rejected, because that data might include erased rows.
    """
    if not isinstance(users, DataFrame):
        user_ids = [users] if isinstance(users, str) else list(users)
        users = spark.createDataFrame(
            pa.table({"user_id": pa.array(user_ids, pa.string())})
        )
    tables = read_all_tables(spark, data_dir)
    store = TableStore(spark, target or new_output_path(spark, "erased"))
    source_counts = map_concurrently(spark, lambda name: tables[name].count(), tables)
    # Derive the batch name from the user ids and the source, so a rerun recognizes its own files.
    fingerprint = (
        users.distinct().agg(bit_xor(xxhash64("*"))).first()[0],
        str(data_dir),
        source_counts,
    )
    batch_name = f"erase-{hashlib.sha256(repr(fingerprint).encode()).hexdigest()[:16]}"
    if not store.holds_only(batch_name):
        raise FileExistsError(
            f"{store.root} holds files that this erasure did not write"
        )
    if not store.batches():
        with work_scope(spark):
            store.replace(batch_name, exclude_users(tables, users))
    kept_counts = map_concurrently(spark, lambda name: store.read(name).count(), tables)
    report = {
        "table_name": list(tables),
        "n_erased": np.subtract(source_counts, kept_counts),
        "n_kept": kept_counts,
    }
    return spark.createDataFrame(pa.table(report))


def _erasure_join_key(table: str) -> Column:
    """Return a table's join key for erasure: the activity id for points, otherwise the user id."""
    key_overrides = {
        "track_users": col("id"),
        "trackpoints": col("activity_id"),
        "labeled_ids": strip_line(col("line")),
        "quarantine": extract_field("path", "/", 2),
    }
    return key_overrides.get(table, col("user_id"))
