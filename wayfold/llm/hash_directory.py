"""The directory of an extendible hash index, which maps hash ranges to pages."""

import dataclasses
import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, shiftright

from wayfold.llm.expressions import long_array
from wayfold.session import task_count
from wayfold.sources.scratch import materialize

# The directory is sent to every task, so it is capped at 2^20 slots. Beyond that, buckets grow.
MAX_DEPTH = 20
_EXTRA_DEPTH = 3
_BUCKETS_PER_TASK = 4


@dataclasses.dataclass(frozen=True)
class Directory:
    """A mapping from each ``depth``-bit hash prefix (slot) to the pages of its bucket.

    Adjacent slots share a bucket if it was never split to the full depth. Pages are numbered in
    hash order.
    """

    hash_bits: int
    depth: int
    pages: list[range]

    @property
    def n_pages(self) -> int:
        """The total number of pages across all buckets."""
        return self.pages[-1].stop

    def page_of(self, hash_col: Column, salt: Column) -> Column:
        """Return a row's page. ``salt`` selects the page within a multi-page bucket."""
        first_page = long_array(pages.start for pages in self.pages)[
            self._slot(hash_col)
        ]
        return first_page + pmod(salt, self._page_count(hash_col))

    def overflows(self, hash_col: Column) -> Column:
        """Return whether the hash's bucket has more than one page."""
        return self._page_count(hash_col) > 1

    def _page_count(self, hash_col: Column) -> Column:
        return long_array(map(len, self.pages))[self._slot(hash_col)]

    def _slot(self, hash_col: Column) -> Column:
        return shiftright(hash_col, self.hash_bits - self.depth).cast("int")


def plan_directory(entries: DataFrame, hash_bits: int, bucket_bytes: int) -> Directory:
    """Build the directory for rows with a non-negative ``hash`` and a size in ``bytes``.

    Only a histogram of at most 2^MAX_DEPTH bins is collected to the driver. Buckets are made
    smaller than ``bucket_bytes`` if there would otherwise be too few to distribute across tasks.
    """
    entry_bytes = F.max("bytes")
    hash_sizes = materialize(
        entries.groupBy("hash").agg(
            entry_bytes.alias("once"), (F.sum("bytes") - entry_bytes).alias("again")
        )
    )
    total = hash_sizes.agg(F.sum(col("once") + col("again"))).first()[0] or 1
    n_buckets = max(
        total / bucket_bytes, _BUCKETS_PER_TASK * task_count(entries.sparkSession)
    )
    prefix_bits = min(
        math.ceil(math.log2(n_buckets)) + _EXTRA_DEPTH, MAX_DEPTH, hash_bits
    )

    distinct_bytes = [0] * 2**prefix_bits
    duplicate_bytes = [0] * 2**prefix_bits
    histogram = hash_sizes.groupBy(shiftright("hash", hash_bits - prefix_bits)).sum(
        "once", "again"
    )
    for prefix, *sums in histogram.collect():
        distinct_bytes[prefix], duplicate_bytes[prefix] = sums
    pages = grow_directory(
        distinct_bytes, duplicate_bytes, math.ceil(total / n_buckets)
    )
    return Directory(hash_bits, len(pages).bit_length() - 1, pages)


def grow_directory(
    distinct_bytes: list[int], duplicate_bytes: list[int], capacity: int
) -> list[range]:
    """Return each slot's page range, given the byte counts per maximum-depth hash prefix.

    Starting from one bucket, the directory doubles and every bucket over capacity splits, until no
    more can. Duplicates share a hash, so splitting cannot separate them. Instead, a bucket gets
    one overflow page per ``capacity`` bytes of duplicates.
    """
    cumulative_bytes = [0, *itertools.accumulate(distinct_bytes)]

    def split_if_oversized(bucket: range) -> tuple[range, range]:
        n_bytes = cumulative_bytes[bucket.stop] - cumulative_bytes[bucket.start]
        middle = len(bucket) // 2
        if middle and n_bytes > capacity:
            return bucket[:middle], bucket[middle:]
        return bucket, bucket

    slots = [range(len(distinct_bytes))]
    while (
        doubled := [half for bucket in slots for half in split_if_oversized(bucket)]
    )[::2] != slots:
        slots = doubled

    pages, next_page = {}, 0
    for bucket in dict.fromkeys(slots):
        n_overflow_pages = sum(duplicate_bytes[bucket.start : bucket.stop]) // capacity
        pages[bucket] = range(next_page, next_page + 1 + n_overflow_pages)
        next_page = pages[bucket].stop
    return [pages[bucket] for bucket in slots]
