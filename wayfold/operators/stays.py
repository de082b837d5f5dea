"""Stay point detection: find the intervals in which a track remains near one position."""

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from wayfold.functions.clock import from_seconds, to_seconds
from wayfold.functions.geo import (
    EARTH_RADIUS_M,
    TOLERANCE_M,
    has_valid_coordinates,
    metres_between,
)
from wayfold.operators.pieces import (
    split_into_pieces,
    map_pieces,
    split_short_and_long_tracks,
    unit_vectors,
)
from wayfold.operators.stay_scan import (
    ANCHOR_COLUMNS,
    FORECAST_SCHEMA,
    PIECE_KEYS,
    RUN_SCHEMA,
    StayRule,
    StayScan,
)
from wayfold.sources.scratch import AppendOnlyTable, IterationCheckpoint, materialize

PIECE_POINTS = 65_536


def detect_stays(
    points: DataFrame, rule: StayRule, piece_points: int = PIECE_POINTS
) -> DataFrame:
    """Return each track's stays with their anchor positions, ignoring invalid coordinates."""
    valid_points = points.where(has_valid_coordinates()).select(
        "activity_id", "seq", "lat", "lon", to_seconds("date_time").alias("second")
    )
    short_tracks, long_tracks = split_short_and_long_tracks(
        split_into_pieces(valid_points, piece_points)
    )
    stays = _scan_runs(
        short_tracks.withColumns({"may_anchor": lit(True), "goes_on": lit(False)}), rule
    )
    if long_tracks is not None:
        stays = stays.unionByName(_scan_long_tracks(long_tracks, rule))
    return stays.select(
        "activity_id",
        "first_seq",
        "last_seq",
        "n_points",
        from_seconds(col("arrived")).alias("arrived_at"),
        from_seconds(col("left")).alias("left_at"),
        "lat",
        "lon",
    )


def _scan_runs(pieces: DataFrame, rule: StayRule) -> DataFrame:
    scan_input = pieces.select(
        *PIECE_KEYS, "seq", "lat", "lon", "second", "may_anchor", "goes_on"
    )
    return map_pieces(
        scan_input,
        lambda batch, bounds: StayScan(batch, bounds, rule).runs(),
        RUN_SCHEMA,
    )


def _scan_long_tracks(pieces: DataFrame, rule: StayRule) -> DataFrame:
    """Scan all pieces in parallel with one piece of lookahead, then rescan as needed.

    The first scan assumes that no earlier stay overlaps a piece. A piece is rescanned only once
    the overlap is known or forecast. An open run is completed only once the overlap for its own
    piece is resolved, so a device that is stationary across many pieces is processed only once.
    """
    pieces = materialize(pieces.sortWithinPartitions("piece"))
    piece, seq = col("piece"), col("seq")
    lookahead = pieces.where(piece > 0).withColumns(
        {"piece": piece - 1, "may_anchor": lit(False)}
    )
    padded = pieces.withColumn("may_anchor", lit(True)).unionByName(lookahead)
    padded = padded.withColumn("goes_on", piece + 1 < col("last_piece"))

    def excludes_anchor(failed_run: Column) -> Column:
        is_too_short = failed_run["latest"] - col("second") < rule.min_s
        return (seq == failed_run["first_seq"]) | seq.between(
            failed_run["first_seq"], failed_run["last_seq"]
        ) & is_too_short

    may_anchor = (
        col("may_anchor")
        & (seq > col("taken_up_to"))
        & ~exists("failed", excludes_anchor)
    )
    all_runs = AppendOnlyTable()
    checkpoint = IterationCheckpoint()
    state = checkpoint.store(_init_scan_state(pieces, padded, rule))
    for pass_no in itertools.count():
        pending = state.where(col("task").isNotNull())
        min_piece, max_piece = pending.agg(
            F.min(piece), F.max(greatest(piece, "until"))
        ).first()
        if min_piece is None:
            latest_scans = state.where(~col("is_covered")).select(
                *PIECE_KEYS, "pass_no"
            )
            stays = all_runs.read().where(~col("is_open") & ~col("has_failed"))
            return stays.join(latest_scans, latest_scans.columns).drop(
                "pass_no", "has_failed", "latest"
            )

        in_range = piece.between(min_piece, max_piece)
        to_scan, to_complete = (
            pending.where(col("task") == task) for task in ("scan", "follow")
        )
        points = padded.where(in_range).join(
            to_scan.select(*PIECE_KEYS, "taken_up_to", "failed"), PIECE_KEYS
        )
        scanned_runs = _scan_runs(
            points.withColumn("may_anchor", may_anchor), rule
        ).withColumns({"pass_no": lit(pass_no), "has_failed": lit(False)})
        completed_runs = _complete_open_runs(to_complete, pieces.where(in_range), rule)
        runs = all_runs.add(
            scanned_runs.unionByName(completed_runs, allowMissingColumns=True)
        )
        state = checkpoint.store(
            _assign_next_tasks(_updated(state, runs, pass_no), rule)
        )


def _init_scan_state(pieces: DataFrame, padded: DataFrame, rule: StayRule) -> DataFrame:
    """Build the initial scan state: one row per piece, including its next ``task``."""
    forecasts = map_pieces(
        padded,
        lambda batch, bounds: StayScan(batch, bounds, rule).forecasts(),
        FORECAST_SCHEMA,
    )
    seq_before_piece = F.min("seq").cast("long") - 1
    piece_summaries = pieces.groupBy(*PIECE_KEYS).agg(
        min_by("lat", "seq").alias("lat"),
        min_by("lon", "seq").alias("lon"),
        seq_before_piece.alias("before_piece"),
        F.max("seq").alias("end_of_piece"),
        seq_before_piece.alias("taken_up_to"),
    )
    return piece_summaries.join(forecasts, PIECE_KEYS).selectExpr(
        "*",
        "'scan' AS task",
        "0 AS pass_no",
        "false AS is_covered",
        "CAST(NULL AS int) AS until",
        "CAST(NULL AS int) AS reach",
        "CAST(NULL AS struct<first_seq int, arrived bigint, lat double, lon double>) AS open_run",
        "CAST(array() AS array<struct<first_seq int, last_seq int, latest bigint>>) AS failed",
    )


def _complete_open_runs(
    pending: DataFrame, pieces: DataFrame, rule: StayRule
) -> DataFrame:
    """Complete each open run by joining it to the pieces from its own through ``until``.

    ``latest`` is an upper bound on the end time of any run anchored within this one, since such a
    run cannot go beyond twice the radius from this anchor. It allows all of a run's points to be
    pruned as anchors at once when a device's clock is stuck.
    """
    point = struct("lat", "lon").alias("point")
    track_points = pieces.select(
        "activity_id", col("piece").alias("on"), "seq", "second", point
    )
    seq = col("seq")
    distance_m = metres_between("point.")
    run_keys = [*ANCHOR_COLUMNS, "pass_no"]

    def first_seq_beyond(metres: float) -> Column:
        return coalesce(
            F.min(when(distance_m > metres, seq)), F.max(seq).cast("long") + 1
        )

    def join_later_points(anchors: DataFrame) -> DataFrame:
        per_piece = anchors.withColumn("on", explode(sequence("piece", "until")))
        return per_piece.join(track_points, ["activity_id", "on"]).where(
            seq >= col("first_seq")
        )

    exits = (
        join_later_points(pending.select(*PIECE_KEYS, "open_run.*", "pass_no", "until"))
        .groupBy(*run_keys, "until")
        .agg(
            first_seq_beyond(rule.radius_m).alias("exit"),
            first_seq_beyond(2 * rule.radius_m + TOLERANCE_M).alias("far_exit"),
        )
    )
    seq_in_run = when(seq < col("exit"), seq)
    departure_time = max_by("second", seq_in_run)
    return (
        join_later_points(materialize(exits))
        .where(seq < col("far_exit"))
        .groupBy(*run_keys)
        .agg(
            F.max(seq_in_run).alias("last_seq"),
            departure_time.alias("left"),
            count(seq_in_run).alias("n_points"),
            lit(False).alias("is_open"),
            (departure_time - col("arrived") < rule.min_s).alias("has_failed"),
            F.max("second").alias("latest"),
        )
    )


def _updated(known: DataFrame, runs: DataFrame, pass_no: int) -> DataFrame:
    """Merge the ``runs`` found in one iteration into the per-piece scan state ``known``."""
    is_stay = ~col("is_open") & ~col("has_failed")
    failed_run = struct("first_seq", "last_seq", "latest")
    updates = runs.groupBy(*PIECE_KEYS).agg(
        F.max(when(is_stay, col("last_seq"))).alias("new_reach"),
        F.max(when(col("is_open"), struct(*ANCHOR_COLUMNS[2:]))).alias("new_open_run"),
        F.max(when(col("has_failed"), failed_run)).alias("failure"),
    )
    update_exprs = {
        "pass_no": f"IF(task = 'scan', {pass_no}, pass_no)",
        "reach": "IF(task IS NULL, reach, new_reach)",
        "open_run": "IF(task IS NULL, open_run, new_open_run)",
        # A failed run forces a rescan of the piece from the same position.
        "taken_up_to": "IF(failure IS NULL, taken_up_to, NULL)",
        "failed": "array_compact(array_append(failed, failure))",
    }
    updated_state = known.join(updates, PIECE_KEYS, "left").withColumns(
        {name: expr(sql) for name, sql in update_exprs.items()}
    )
    return updated_state.select(*known.columns)


def _assign_next_tasks(known: DataFrame, rule: StayRule) -> DataFrame:
    """Iterate over each track's per-piece state in order, assigning a ``task`` where needed."""

    def assign_tasks(track_state: pa.Table) -> pa.Table:
        rows = track_state.sort_by("piece").to_pylist()
        piece_starts = unit_vectors(pd.DataFrame(rows)) * EARTH_RADIUS_M
        # The last seq covered by stays so far, and whether it is confirmed or speculative.
        covered_seq = rows[0]["before_piece"]
        is_confirmed = True
        for row in rows:
            covered_seq = max(covered_seq, row["before_piece"])
            row |= {
                "task": None,
                "until": None,
                "is_covered": covered_seq >= row["end_of_piece"],
            }
            if row["is_covered"]:
                continue
            next_covered_seq = (
                covered_seq if row["reach"] is None else max(covered_seq, row["reach"])
            )
            if covered_seq != row["taken_up_to"]:
                if is_confirmed:
                    row |= {"task": "scan", "taken_up_to": covered_seq}
                forecast = dict(zip(row["if_taken"], row["then_reach"]))
                covered_seq, is_confirmed = (
                    forecast.get(covered_seq, next_covered_seq),
                    is_confirmed and covered_seq in forecast,
                )
            elif row["open_run"]:
                if is_confirmed:
                    row |= {
                        "task": "follow",
                        "until": _first_piece_far_from(row, piece_starts, rule),
                    }
                is_confirmed = False
            else:
                covered_seq, is_confirmed = next_covered_seq, True
        return pa.Table.from_pylist(rows, track_state.schema)

    return known.groupBy("activity_id").applyInArrow(assign_tasks, known.schema)


def _first_piece_far_from(row: dict, piece_starts: np.ndarray, rule: StayRule) -> int:
    """Return the first later piece starting more than twice the radius from the open run's anchor.

    Falls back to the last piece if there is none.
    """
    anchor = unit_vectors(pd.DataFrame([row["open_run"]])) * EARTH_RADIUS_M
    is_far = np.linalg.norm(piece_starts - anchor, axis=1) > 2 * (
        rule.radius_m + TOLERANCE_M
    )
    is_far[: row["piece"] + 1], is_far[-1] = False, True
    return int(is_far.argmax())
