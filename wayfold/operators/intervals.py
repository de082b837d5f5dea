"""Per-key time interval operators: overlap counts, range joins and sessionization.

Times are integer seconds. None of these operators compares all intervals of a key pairwise,
so a skewed key, such as a user with a third of all rows, costs no more per row than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from wayfold.operators.hot_keys import join_summary
from wayfold.operators.ordering import RangePartitionedRows
from wayfold.sources.scratch import materialize

_SLOT_SECONDS = 512
# Bucket widths in slots. The largest exceeds the entire supported date range.
_BUCKET_WIDTHS = [32**level for level in range(1, 7)]


def count_overlaps(probes: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    """Count the same-key intervals overlapping each probe, as ``key``, ``id`` and ``n_overlaps``.

    Both DataFrames have a non-null ``key``, an ``id``, and a ``start`` before an exclusive
    ``stop``. The overlap count is the number of intervals that start before the probe stops,
    minus those that have stopped by the probe's start. A single sweep-line pass counts both.
    """

    def make_event(time_col: str, event_type: int) -> Column:
        return struct(col(time_col).alias("second"), lit(event_type).alias("turn"))

    # The event type breaks ties between events in the same second.
    close_event, probe_start, probe_stop, open_event = range(4)
    interval_events = array(
        make_event("start", open_event), make_event("stop", close_event)
    )
    probe_events = array(
        make_event("start", probe_start), make_event("stop", probe_stop)
    )
    events = intervals.select(key, "id", inline(interval_events)).unionByName(
        probes.select(key, "id", inline(probe_events))
    )
    event_type = col("turn")
    increments = {
        "opened": (event_type == open_event).cast("int"),
        "closed": (event_type == close_event).cast("int"),
    }
    signed_count = when(event_type == probe_stop, col("opened")).otherwise(
        -col("closed")
    )
    return (
        RangePartitionedRows(events, [key, "second", "turn", "id"])
        .with_running_totals(increments)
        .filter(event_type.isin(probe_start, probe_stop))
        .groupBy(key, "id")
        .agg(F.sum(signed_count).alias("n_overlaps"))
    )


def join_covering_intervals(df: DataFrame, intervals: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``second`` is in an interval, adding ``n_covering`` and the max ``priority``.

    ``intervals`` run from ``first`` to ``last``, both inclusive. They are split into fixed time
    slots and flattened into disjoint segments per slot. Each row is therefore compared with a
    bounded number of segments and matches at most one, regardless of interval length or count.
    """
    slotted = df.withColumn("slot", _slot("second"))
    fragments = _split_intervals_by_slot(
        intervals, slotted.select(key, "slot").distinct(), key
    )
    candidates = join_summary(
        slotted, _flatten_overlaps(materialize(fragments), key), [key, "slot"]
    )
    covered = candidates.filter("second BETWEEN first AND last")
    return covered.select(*df.columns, "n_covering", "priority")


def sessionize(spans: DataFrame, keys: Sequence[str], gap_s: int) -> DataFrame:
    """Add the session start ``run_first``, grouping a key's spans while gaps are under ``gap_s``.

    Spans run from ``first`` to ``last``. Pre-aggregate rows by :func:`session_slot` so that
    each key has at most one span per ``gap_s`` seconds, regardless of its row count.
    """
    window = Window.partitionBy(*keys).orderBy("first", "last")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    continues_session = coalesce(col("first") - prev_max_end < gap_s, lit(False))
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    with_starts = spans.withColumn("run_first", when(~continues_session, col("first")))
    return with_starts.withColumn("run_first", F.max("run_first").over(running_window))


def session_slot(gap_s: int, time_col: str = "second") -> Column:
    """Return a time ``slot`` short enough that all its rows belong to the same session."""
    return floor(col(time_col) / gap_s).alias("slot")


def _split_intervals_by_slot(
    intervals: DataFrame, occupied_slots: DataFrame, key: str
) -> DataFrame:
    """Clip intervals to their endpoint and occupied inner slots, merging identical fragments."""
    spans = intervals.filter(col("first") <= col("last")).select(
        key,
        "first",
        "last",
        "priority",
        lit(1).alias("n_covering"),
        _slot("first").alias("first_slot"),
        _slot("last").alias("last_slot"),
    )
    endpoint_slots = explode(array_distinct(array("first_slot", "last_slot")))
    inner_slots = _join_inner_slots(spans, occupied_slots, key)
    slot_start = col("slot") * _SLOT_SECONDS
    return _merged(
        spans.withColumn("slot", endpoint_slots).unionByName(
            inner_slots, allowMissingColumns=True
        ),
        key,
        "slot",
        greatest("first", slot_start).alias("first"),
        least("last", slot_start + _SLOT_SECONDS - 1).alias("last"),
    )


def _flatten_overlaps(fragments: DataFrame, key: str) -> DataFrame:
    """Flatten each slot's fragments into disjoint segments between consecutive boundaries."""
    next_boundary = lead("since").over(Window.partitionBy(key, "slot").orderBy("since"))
    segments = (
        fragments.selectExpr(key, "slot", "explode(array(first, last + 1)) AS since")
        .distinct()
        .withColumn("until", next_boundary - 1)
        .join(fragments, [key, "slot"])
        .filter("since BETWEEN first AND last")
    )
    return _merged(
        segments, key, "slot", col("since").alias("first"), col("until").alias("last")
    )


def _slot(time_col: str) -> Column:
    return floor(col(time_col) / _SLOT_SECONDS)


def _merged(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("n_covering").alias("n_covering"), F.max("priority").alias("priority")
    )


def _join_inner_slots(spans: DataFrame, slots: DataFrame, key: str) -> DataFrame:
    """Join spans to the occupied slots strictly between their endpoints.

    Each span uses the smallest bucket width that fits its length, so it explodes into at most
    two rows whether it lasts an hour or centuries.
    """
    first = col("first_slot")
    last = col("last_slot")
    width = col("width")
    min_width = coalesce(*(when(last - first <= size, size) for size in _BUCKET_WIDTHS))
    bucketed = (
        _merged(spans.filter(last - first > 1), key, first, last)
        .withColumn("width", min_width)
        .withColumn(
            "bucket", explode(sequence(floor(first / width), floor(last / width)))
        )
    )
    return (
        slots.withColumn("width", explode(lit(_BUCKET_WIDTHS)))
        .withColumn("bucket", floor(col("slot") / width))
        .join(bucketed, [key, "width", "bucket"])
        .filter((first < col("slot")) & (col("slot") < last))
        .select(key, "slot", "n_covering", "priority")
    )
