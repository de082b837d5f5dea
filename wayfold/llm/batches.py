"""Helpers for processing Arrow batches in slices, so task memory does not grow with batch size."""

import contextlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from wayfold.session import default_settings

SLICE_BYTES = 8 << 20


def limit_arrow_batch_bytes(
    spark: SparkSession, limit: int
) -> contextlib.AbstractContextManager:
    """Temporarily cap Arrow batches at about ``limit`` bytes, unless a cap is already configured.

    A batch is copied several times off-heap during transfer to Python, which slicing cannot avoid.
    """
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(limit)}
    )


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``limit`` text bytes or list elements, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_idx = (
        sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1] // limit
    )
    starts = np.flatnonzero(np.diff(slice_idx, prepend=-1))
    for start, stop in itertools.pairwise([*starts, len(values)]):
        yield values[start:stop]


def iter_row_slices(
    batch: pa.RecordBatch, column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of a record batch, split at the :func:`iter_slices` boundaries of ``column``."""
    start = 0
    for values in iter_slices(batch[column], limit):
        yield batch.slice(start, len(values))
        start += len(values)


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` per slice. It must return one result per value."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, limit))

    return arrow_udf(run, return_type)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(sizes: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def run_indices_and_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text's bytes."""
    values = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
