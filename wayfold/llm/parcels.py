"""Shuffle many small rows as compressed, packed batches (parcels), one per chunk and bucket.

The bucket count grows with the data, so one batch per bucket would eventually hold only a row or
two. The fan-out per chunk is therefore capped. With more buckets than the cap, rows are shuffled in
several rounds: each collects the batches for a range of buckets, merges them, and splits them
further.
"""

import dataclasses
import functools
import itertools
import math
import operator
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from wayfold.llm.batches import to_list_array
from wayfold.session import spread, task_count

PACKED_BATCH_SCHEMA = "bucket bigint, n_values bigint, parcel binary"

_MAX_FAN_OUT = 256
# Approximate number of values (rows times columns) that a task unpacks at a time.
_LOAD_VALUES = 1_200_000

Batches = Iterator[pa.RecordBatch]


@dataclasses.dataclass(frozen=True)
class BucketPartitioner:
    """Partitions rows into ``n_buckets`` by their ``hashes`` and sums rows with equal ``keys``.

    Columns must hold numbers or strings without line feeds.
    """

    n_buckets: int
    keys: tuple[str, ...]
    hashes: Callable[[pa.Table], np.ndarray]

    @property
    def spans(self) -> list[int]:
        """The number of buckets that share a packed batch in each shuffle round."""
        n_rounds = next(
            n for n in itertools.count(1) if _MAX_FAN_OUT**n >= self.n_buckets
        )
        fan_out = math.ceil(self.n_buckets ** (1 / n_rounds))
        return [fan_out**rounds_left for rounds_left in reversed(range(n_rounds))]

    def packed(
        self, rows: pa.Table, hashes: np.ndarray | None = None, leg: int = 0
    ) -> pa.Table:
        """Pack rows into batches for shuffle round ``leg``, using precomputed ``hashes`` if given."""
        buckets = hash_to_slots(
            self.hashes(rows) if hashes is None else hashes, self.n_buckets
        )
        buckets //= self.spans[leg]
        rows = rows.take(np.argsort(buckets, kind="stable"))
        buckets, sizes = np.unique(buckets, return_counts=True)
        lists = (
            to_list_array(sizes, column.combine_chunks()) for column in rows.columns
        )
        joined = [
            pc.binary_join(c, "\n") if c.type.value_type == pa.string() else c
            for c in lists
        ]
        batch = pa.record_batch(joined, rows.column_names)
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        payloads = []
        for index in range(len(buckets)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write(batch.slice(index, 1))
            payloads.append(sink.getvalue().to_pybytes())
        columns = buckets, sizes * rows.num_columns, pa.array(payloads, pa.binary())
        return pa.table(list(columns), ["bucket", "n_values", "parcel"])

    def forwarded(self, parcels: DataFrame) -> DataFrame:
        """Reshuffle first-round packed batches until each holds a single bucket."""

        def repack(leg: int, batches: Batches) -> Batches:
            for _, chunks in unpack_by_key(batches, "bucket"):
                for chunk in chunks:
                    yield from self.packed(self.merged([chunk]), leg=leg).to_batches()

        for leg, span in enumerate(self.spans[:-1], start=1):
            # A retried task may pack its rows differently, but routes each to the same partition.
            salted = parcels.withColumn("lane", spark_partition_id() % span)
            shuffled = spread(salted, "bucket", "lane").sortWithinPartitions("bucket")
            parcels = shuffled.mapInArrow(
                functools.partial(repack, leg), PACKED_BATCH_SCHEMA
            )
        return parcels

    def totals(
        self,
        parcels: DataFrame,
        schema: str,
        finalize: Callable[[pa.Table], pa.Table] = pa.table,
    ) -> DataFrame:
        """Sum each bucket's rows by key and apply ``finalize`` to the result."""

        def aggregate_buckets(batches: Batches) -> Batches:
            for _, chunks in unpack_by_key(batches, "bucket"):
                yield from finalize(self.merged(chunks)).to_batches()

        n_tasks = task_count(parcels.sparkSession)
        bucket = col("bucket").cast("int")
        partitioned = self.forwarded(parcels).repartitionById(n_tasks, bucket)
        return partitioned.sortWithinPartitions("bucket").mapInArrow(
            aggregate_buckets, schema
        )

    def merged(self, chunks: Iterable[pa.Table]) -> pa.Table:
        """Return the sums per key, aggregating one chunk at a time."""
        acc = []
        for chunk in chunks:
            rows = pa.concat_tables([*acc, chunk], promote_options="permissive")
            value_cols = [name for name in rows.column_names if name not in self.keys]
            groups = rows.group_by(list(self.keys), use_threads=False)
            sums = groups.aggregate([(name, "sum") for name in value_cols])
            acc = [sums.rename_columns([*self.keys, *value_cols])]
        return acc[0]

    def combined(self, tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
        """Yield partial sums for any number of keys, flushing whenever they fill a chunk."""
        sums = []
        for table in tables:
            sums = [self.merged([pa.concat_tables([*sums, table])])]
            if math.prod(sums[0].shape) >= _LOAD_VALUES:
                yield sums.pop()
        yield from sums


def unpack_by_key(
    batches: Batches, *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.Table]]]:
    """Group consecutive packed batches by key; yield each key and its rows in bounded chunks."""
    packed_batches = (packed for batch in batches for packed in batch.to_pylist())
    for key, group in itertools.groupby(packed_batches, operator.itemgetter(*keys)):
        yield key, map(
            _unpack_batches, batch_by_size(group, operator.itemgetter("n_values"))
        )
    release_memory()


def batch_by_size(
    items: Iterable, count_values: Callable = lambda table: math.prod(table.shape)
) -> Iterator[list]:
    """Group consecutive tables or other items into chunks, flushing at ``_LOAD_VALUES`` values."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        if (total := total + count_values(item)) >= _LOAD_VALUES:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def hash_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Map each hash to one of ``n_slots`` equal-width ranges."""
    return ((hashes >> 32) * n_slots >> 32).astype(np.int64)


def release_memory() -> None:
    """Release the freed memory that Arrow's pool retains, which an idle worker would never reuse."""
    pa.default_memory_pool().release_unused()


def _unpack_batches(parcels: list[dict]) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(packed["parcel"], options=options) for packed in parcels
    )
    table = pa.concat_tables(stream.read_all() for stream in streams).combine_chunks()
    lists = (
        pc.split_pattern(c, "\n") if c.type == pa.string() else c for c in table.columns
    )
    return pa.table(list(map(pc.list_flatten, lists)), table.column_names)
