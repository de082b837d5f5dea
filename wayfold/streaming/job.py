"""Base class for streaming jobs, with an exactly-once sink and replay of stored tables."""

import abc
from collections.abc import Callable, Mapping, Sequence
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wayfold.session import PARTITIONS_SETTING, default_settings, task_count
from wayfold.sources.folders import Folder
from wayfold.sources.scratch import new_output_path, new_work_path, work_scope
from wayfold.sources.store import TableStore

REPLAY_BATCHES = 3
COMPACT_EVERY = 64

_BATCH_PREFIX = "stream-"
# State grows without bound when there is no watermark, so keep it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamTable(NamedTuple):
    """An output table that a job writes deltas to. Without ``combine``, it is append-only.

    ``combine`` merges any number of deltas into one current row per key, with the same schema.
    """

    schema: StructType | str
    combine: Callable[[DataFrame], DataFrame] | None = None
    partitioned_by: Sequence[str] = ()


class StreamJob(abc.ABC):
    """A streaming job that incrementally updates the tables in one target folder.

    Each micro-batch writes only its deltas and commits them atomically across all tables under
    its batch ID. The ID identifies a batch that Spark retries after a crash, so no data is lost
    or double-counted. Deltas are merged on read. About every ``COMPACT_EVERY`` batches, a table
    is compacted by replacing all its folders with its current rows.
    """

    tables: ClassVar[Mapping[str, StreamTable]] = {}
    checkpoint: ClassVar[str] = "_checkpoint"

    def __init__(self, spark: SparkSession, target: str | None = None):
        self.spark = spark
        target = target or new_output_path(spark, type(self).__name__)
        partition_cols = {
            name: table.partitioned_by for name, table in self.tables.items()
        }
        self.store = TableStore(spark, target, COMPACT_EVERY, partition_cols)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which run in update mode."""
        return stream

    @abc.abstractmethod
    def changes(self, batch: DataFrame) -> dict[str, DataFrame]:
        """Return the deltas for one micro-batch of the transformed stream, keyed by table name."""

    def is_repeat(self, batch_name: str) -> bool:
        """Return whether the batch is already committed. Spark only retries its latest batch."""
        stream_batches = [
            name for name in self.store.batches() if name.startswith(_BATCH_PREFIX)
        ]
        return stream_batches[-1:] == [batch_name]

    @abc.abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last committed batch."""

    def stored(self, table: str) -> DataFrame:
        """Read a table's rows as written, without merging deltas."""
        return self.store.read(table, self.tables[table].schema)

    def current(self, table: str) -> DataFrame:
        """Read a table's current rows, merging deltas if needed."""
        combine = self.tables[table].combine
        return combine(self.stored(table)) if combine else self.stored(table)

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume from its checkpoint, by default with ``availableNow``."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._write_batch)
            .option("checkpointLocation", f"{self.store.root}/{self.checkpoint}")
            .trigger(**(trigger or {"availableNow": True}))
        )
        partition_settings = {PARTITIONS_SETTING: str(task_count(self.spark))}
        with default_settings(self.spark, _STATE_SETTINGS | partition_settings):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()

    def replay(self, df: DataFrame, n_batches: int = REPLAY_BATCHES) -> DataFrame:
        """Stream a stored table into a new target in arbitrary order and return the result.

        The job stops after each batch and resumes from its checkpoint for the next.
        """
        self.store.require_new()
        with work_scope(self.spark):
            staging, inbox = (
                Folder(self.spark, new_work_path(self.spark)) for _ in range(2)
            )
            batched = df.withColumn("turn", pmod(xxhash64("id"), lit(n_batches)))
            batched.write.partitionBy("turn").parquet(str(staging))
            inbox.create()
            reader = self.spark.readStream.schema(df.schema).option(
                "recursiveFileLookup", True
            )
            stream = reader.parquet(str(inbox))
            for name in staging.names():
                if name.startswith("turn="):
                    (staging / name).move_to(inbox / name)
                    self.catch_up(stream)
        return self.result()

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_name = f"{_BATCH_PREFIX}{batch_id}"
        if self.is_repeat(batch_name):
            # Already committed, but Spark's state store only advances if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with work_scope(self.spark):
            changes = self.changes(batch)
            compacted = {
                table: combine(self.stored(table).unionByName(changes[table]))
                for table, (_, combine, _) in self.tables.items()
                if combine and table in changes
                if len(self.store.folders(table)) >= self.store.compact_every - 1
            }
            if changes:
                self.store.commit(batch_name, changes | compacted, replacing=compacted)
