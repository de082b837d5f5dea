"""Distributed lag and running totals over a global sort order.

An unpartitioned window runs in a single task, and a window partitioned by user or hour has
the same problem for a hot key. This module range-partitions the table on the full sort key
into blocks of roughly equal size, so no single value can cause skew. Windows run per block,
and each block's summary is carried forward to later blocks.

Range bounds come from a sample of the keys, which affects block balance but never the
results. Unlike with ``repartitionByRange``, the bounds are fixed before execution, so the
summaries, the windows and any retried task all assign each row to the same block.
"""

import functools
import itertools
import json
import math
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from wayfold.session import task_count
from wayfold.sources.scratch import materialize

ROWS_PER_BLOCK = 4_000_000
MAX_BLOCKS = 2**16
# Below this row count, a separate task is not worth the overhead.
_MIN_ROWS_PER_TASK = 5000
_SAMPLES_PER_BLOCK = 100
_MAX_SAMPLES = 2**20


class RangePartitionedRows:
    """Rows range-partitioned into blocks by ``order_by``, which must be a unique sort key.

    The constructor eagerly counts and samples the keys. If ``rows`` is expensive to compute,
    pass a cheaper DataFrame with a similar key distribution as ``spread_like``.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        *,
        spread_like: DataFrame | None = None,
        rows_per_block: int = ROWS_PER_BLOCK,
    ):
        keys = (rows if spread_like is None else spread_like).select(*order_by)
        bounds = _compute_range_bounds(keys, rows_per_block)
        self.order = list(order_by)
        self.n_blocks = len(bounds) + 1
        self.blocks = _with_block(rows, keys.schema, bounds)

    def with_running_totals(self, increments: Mapping[str, Column]) -> DataFrame:
        """Add a cumulative sum, including the current row, for each named integer expression.

        The result is sorted both within and across partitions.
        """
        sums = (F.sum(increment).alias(name) for name, increment in increments.items())
        # Safe to collect: at most MAX_BLOCKS small rows, regardless of table size.
        totals = {
            row["block"]: row
            for row in self.blocks.groupBy("block").agg(*sums).collect()
        }
        block_window = Window.partitionBy("block").orderBy(*self.order)
        running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)

        def running_total(name: str) -> Column:
            block_totals = (
                totals[b][name] if b in totals else 0 for b in range(self.n_blocks)
            )
            offsets = json.dumps(list(itertools.accumulate(block_totals, initial=0)))
            block_offset = get(from_json(lit(offsets), "array<bigint>"), "block")
            return block_offset + F.sum(increments[name]).over(running_window)

        running_totals = {name: running_total(name) for name in increments}
        with_totals = self._one_task_per_block(self.blocks).withColumns(running_totals)
        return with_totals.sortWithinPartitions("block", *self.order).drop("block")

    def with_previous(
        self,
        lag_specs: Mapping[str, tuple[Column, Sequence[str]]],
        *,
        where: Column | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add values from the previous row, or null if there is none.

        ``lag_specs`` maps each new column to a value expression and its partition keys. With no
        keys, the value comes from the previous row in the global order.

        The rows are computed and shuffled once, which resolves all but the first row of each group
        in each block. That row is then filled from the group's last row in an earlier block.

        Optionally filter the result with ``where``, which may reference any column, and project it
        to ``columns``. For non-boundary rows, both are applied before materialization.
        """
        where = lit(True) if where is None else where
        all_columns = [*self.blocks.drop("block").columns, *lag_specs]
        columns = columns or all_columns
        lag_columns = {}
        is_boundary = {name: col(f"{name}_at_rim") for name in lag_specs}
        for name, (value, keys) in lag_specs.items():
            block_window = Window.partitionBy("block", *keys).orderBy(*self.order)
            is_interior = lag("block").over(block_window) == lead("block").over(
                block_window
            )
            lag_columns |= {
                name: lag(value).over(block_window),
                f"{name}_at_rim": is_interior.isNull(),
            }
        is_any_boundary = functools.reduce(operator.or_, is_boundary.values())
        lagged = self._one_task_per_block(self.blocks).withColumns(lag_columns)
        boundary_only = {
            name: when(is_any_boundary, col(name))
            for name in all_columns
            if name not in columns
        }
        lagged = materialize(
            lagged.filter(is_any_boundary | where).withColumns(boundary_only)
        )

        boundary_rows = lagged.filter(is_any_boundary)
        for name, (value, keys) in lag_specs.items():
            # A group has at most two boundary rows per block. Other rows stay partitioned by block.
            interior_block = when(~is_boundary[name], col("block"))
            boundary_window = Window.partitionBy(interior_block, *keys).orderBy(
                *self.order
            )
            is_block_start = lag("block").over(boundary_window) < col("block")
            previous = when(is_block_start, lag(value).over(boundary_window)).otherwise(
                col(name)
            )
            boundary_rows = boundary_rows.withColumn(name, previous)
        return (
            lagged.filter(~is_any_boundary)
            .union(boundary_rows.filter(where))
            .select(*columns)
        )

    def _one_task_per_block(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.n_blocks, "block")


def _compute_range_bounds(keys: DataFrame, rows_per_block: int) -> list[str]:
    """Return the lower bound of each block but the first, as JSON to avoid time zone conversion."""
    n_rows = keys.count()
    n_tasks = min(task_count(keys.sparkSession), n_rows // _MIN_ROWS_PER_TASK)
    n_blocks = min(max(math.ceil(n_rows / rows_per_block), n_tasks, 2), MAX_BLOCKS)
    sample_size = min(n_blocks * _SAMPLES_PER_BLOCK, _MAX_SAMPLES)
    sampled_keys = keys.sample(min(sample_size / max(n_rows, 1), 1.0), seed=0).orderBy(
        *keys.columns
    )
    sample = [
        key
        for (key,) in sampled_keys.limit(2 * sample_size)
        .select(to_json(struct("*")))
        .collect()
    ]
    return [
        sample[len(sample) * block // n_blocks]
        for block in range(1, n_blocks)
        if sample
    ]


def _with_block(
    rows: DataFrame, key_schema: StructType, bounds: list[str]
) -> DataFrame:
    """Add ``block``, the number of bounds at or below the row's key, using binary search."""
    rows = rows.withColumns({"sort_key": struct(*key_schema.names), "block": lit(0)})
    for level in reversed(range(len(bounds).bit_length())):
        pivots = ",".join(bounds[2**level - 1 :: 2 ** (level + 1)])
        pivot = get(from_json(lit(f"[{pivots}]"), ArrayType(key_schema)), "block")
        upper_half = when(col("sort_key") >= pivot, 1).otherwise(0)
        rows = rows.withColumn("block", expr("2 * block") + upper_half)
    return rows.drop("sort_key")
