"""Incrementally detect contacts between users from a stream of track points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wayfold.functions.clock import from_seconds
from wayfold.operators.bloom import bloom_predicate
from wayfold.operators.proximity import (
    DEFAULT_CONTACT_THRESHOLDS,
    Closeness,
    neighbouring_cells,
    contacts,
    user_fixes,
    with_home_cell,
)
from wayfold.sources.scratch import materialize
from wayfold.sources.tables import read_activity_owners, read_points
from wayfold.streaming.job import StreamJob, StreamTable


def _aggregate_contacts_per_pair(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_a", "user_b").agg(
        F.sum("n_contacts").alias("n_contacts"),
        F.min("first_contact").alias("first_contact"),
        F.max("last_contact").alias("last_contact"),
    )


class CloseUsers(StreamJob):
    """Counts contacts per user pair, each in the micro-batch that delivers its second GPS fix.

    Each batch is joined with itself and with the stored fixes in neighbouring space-time cells.
    Fixes are kept in a table rather than in streaming join state because the batch operator can
    split a skewed cell and a streaming join cannot. The table is partitioned by region, so a batch
    reads only the files covering the locations and months of its points. The number of regions is
    fixed, so even a batch with points from all over the world writes few files.
    """

    tables = {
        "close_users": StreamTable(
            "user_a string, user_b string, n_contacts bigint, "
            "first_contact timestamp_ntz, last_contact timestamp_ntz",
            _aggregate_contacts_per_pair,
        ),
        "fixes": StreamTable(
            "user_id string, second bigint, lat double, lon double, cell bigint, region string",
            partitioned_by=["region"],
        ),
    }

    def __init__(
        self,
        owners: DataFrame,
        target: str | None = None,
        thresholds: Closeness = DEFAULT_CONTACT_THRESHOLDS,
    ):
        super().__init__(owners.sparkSession, target)
        self.owners = owners
        self.closeness = thresholds

    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        new_fixes = materialize(user_fixes(batch, self.owners))
        fixes = new_fixes.withColumn("is_new", lit(True))
        if self.store.folders("fixes"):
            stored_fixes = materialize(self.stored_near(new_fixes))
            fixes = fixes.unionByName(stored_fixes.withColumn("is_new", lit(False)))
        contact_time = from_seconds(col("second"))
        new_contacts = contacts(
            fixes, self.closeness, involving=col("is_new")
        ).withColumns({"first_contact": contact_time, "last_contact": contact_time})
        indexed_fixes = with_home_cell(new_fixes, self.closeness).hint(
            "rebalance", "region"
        )
        return {
            "close_users": _aggregate_contacts_per_pair(new_contacts),
            "fixes": indexed_fixes,
        }

    def result(self) -> DataFrame:
        return self.current("close_users")

    def stored_near(self, fixes: DataFrame) -> DataFrame:
        """Return the stored fixes in cells within contact range of ``fixes``."""
        candidate_cells = materialize(neighbouring_cells(fixes, self.closeness))
        # Legacy stores name partitions by coordinates, which never match a region number.
        is_legacy_region = col("region").contains("_")
        candidate_fixes = self.stored("fixes").filter(
            bloom_predicate(candidate_cells.select("region")) | is_legacy_region
        )
        return candidate_fixes.join(candidate_cells, "cell", "left_semi").drop(
            "cell", "region"
        )


def stream_close_users(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Replay the stored points through :class:`CloseUsers`."""
    return CloseUsers(read_activity_owners(spark, data_dir), target).replay(
        read_points(spark, data_dir)
    )
