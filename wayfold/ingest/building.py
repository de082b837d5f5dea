"""Transformations shared by all loaders to build table rows from parsed lines."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    get,
    inline,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from wayfold.functions.text import strip_line
from wayfold.ingest.parsing import (
    parse_label_lines,
    parse_track_lines,
    parse_track_chunks,
)
from wayfold.operators.ordering import RangePartitionedRows
from wayfold.sources.delivery import FILE
from wayfold.sources.scratch import materialize, materialize_with_sum
from wayfold.sources.store import TableStore, read_folders

# A file with more GPS points than this is not considered a trip and is skipped entirely.
MAX_POINTS = 2500

# Join keys for matching a label to a track exactly.
INTERVAL = ["user_id", "start_date_time", "end_date_time"]


class LastIds(NamedTuple):
    """The maximum activity and point ids in use; 0 for an empty table."""

    activity: int = 0
    point: int = 0

    @classmethod
    def of(cls, activities: DataFrame, points: DataFrame) -> "LastIds":
        """Compute the maximum ids from the activity and point tables."""
        ids = activities.select(col("id").alias("activity")).unionByName(
            points.select(col("id").alias("point")), allowMissingColumns=True
        )
        return cls(*ids.agg(*(zeroifnull(F.max(name)) for name in cls._fields)).first())

    @classmethod
    def in_store(cls, store: TableStore) -> "LastIds":
        """Read a store's maximum ids. Ids increase with each load, so scans can skip old batches."""

        def read_max_id_candidates(table: str) -> DataFrame:
            df = store.read(table)
            folders = store.folders(table)
            if len(folders) < 2:
                return df
            latest_batch = read_folders(store.spark, folders[-1:], df.schema)
            return df.filter(
                col("id") >= latest_batch.agg(zeroifnull(F.max("id"))).scalar()
            )

        return cls.of(
            read_max_id_candidates("activities"), read_max_id_candidates("trackpoints")
        )


class ParsedTracks(NamedTuple):
    """Materialized parse results: one ``files`` row per file, one ``faults`` row per bad line.

    Every file has ``status``, ``n_data_lines`` and ``first_bad_line``. Loadable files
    also have start and end timestamps and a ``points`` array in line order.
    """

    files: DataFrame
    faults: DataFrame

    @property
    def audit(self) -> DataFrame:
        """File-level metadata, without the ``points`` column."""
        return self.files.drop("points")


def read_tracks(
    chunks: DataFrame, max_points: int, report_all_errors: bool = False
) -> ParsedTracks:
    """Parse track file chunks. Single-chunk files need no shuffle.

    Oversize files are rejected by line count, and parsed only if ``report_all_errors`` is set.
    """
    parsed = parse_track_chunks(chunks, max_points, report_all_errors)
    parsed = _with_status_and_bounds(
        parsed.withColumn("first_bad_line", get("faults.line_no", 0)), max_points
    )
    parsed, n_partial_chunks = materialize_with_sum(parsed, ~col("is_whole"))
    files = parsed.filter("is_whole").drop("lines_before", "is_whole", "faults")
    if n_partial_chunks:
        files = files.unionByName(
            _merge_file_chunks(parsed.filter("NOT is_whole"), max_points)
        )
    return ParsedTracks(files, parsed.select(*FILE, inline("faults")))


def build_user_rows(user_dirs: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """Build one row per user directory, setting ``has_labels`` on an exact labeled id match."""
    labeled_users = labeled_ids.select(strip_line(col("line")).alias("id")).distinct()
    return (
        user_dirs.select(col("user_id").alias("id"))
        .join(labeled_users.withColumn("has_labels", lit(True)), "id", "left")
        .fillna(False, ["has_labels"])
    )


def valid_labels(label_lines: DataFrame) -> DataFrame:
    """Parse label lines and drop the malformed ones."""
    return (
        parse_label_lines(label_lines)
        .filter(col("fault").isNull())
        .drop("fault", "line")
    )


def deduplicate_labels(label_lines: DataFrame) -> DataFrame:
    """Keep the last valid label per user and interval, with the label count in ``n_lines``."""
    return (
        valid_labels(label_lines)
        .groupBy(*INTERVAL)
        .agg(
            max_by("transportation_mode", "line_no").alias("transportation_mode"),
            F.max("line_no").alias("line_no"),
            count("*").alias("n_lines"),
        )
    )


def audit_contents(parsed_lines: DataFrame, max_points: int) -> DataFrame:
    """Compute line counts, time bounds and ``status`` for each file that has lines.

    The status is 'empty', 'oversize', 'malformed' or 'loadable'. The bounds are the timestamps
    of the first and last data lines, not the minimum and maximum.
    """
    data_line_no = when(col("is_data"), col("line_no"))
    bad_line_no = when(col("fault").isNotNull(), col("line_no"))
    return parsed_lines.groupBy(*FILE).agg(
        count("*").alias("n_lines"),
        count(data_line_no).alias("n_data_lines"),
        count(bad_line_no).alias("n_malformed"),
        min_by("date_time", data_line_no).alias("start_date_time"),
        max_by("date_time", data_line_no).alias("end_date_time"),
        _file_status(count(data_line_no), F.min(bad_line_no), max_points).alias(
            "status"
        ),
    )


def audit_files(
    track_files: DataFrame, parsed_lines: DataFrame, max_points: int
) -> DataFrame:
    """Join the file listing to :func:`audit_contents`, marking files without lines as 'empty'."""
    empty_defaults = {
        "n_lines": 0,
        "n_data_lines": 0,
        "n_malformed": 0,
        "status": "empty",
    }
    return track_files.join(
        audit_contents(parsed_lines, max_points), FILE, "left"
    ).fillna(empty_defaults)


def loadable_files(track_lines: DataFrame, max_points: int) -> DataFrame:
    """Return the :func:`audit_contents` rows for loadable files only."""
    return audit_contents(parse_track_lines(track_lines), max_points).filter(
        is_loadable()
    )


def is_loadable() -> Column:
    """Check whether an audited file can be loaded as an activity."""
    return col("status") == "loadable"


def with_ids(
    files: DataFrame, last_ids: LastIds, order_by: Sequence[str] = FILE
) -> DataFrame:
    """Assign consecutive ids to loadable files and their points, continuing from ``last_ids``.

    Adds ``activity_id``, ``first_point_id`` and ``last_point_id``, which are null for other
    files. Assignment depends only on the ``order_by`` ordering of the materialized ``files``.
    """
    n_points = col("n_data_lines")
    increments = {
        "files_so_far": is_loadable().cast("int"),
        "points_so_far": when(is_loadable(), n_points).otherwise(0),
    }
    id_exprs = {
        "activity_id": last_ids.activity + col("files_so_far"),
        "first_point_id": last_ids.point + col("points_so_far") - n_points + 1,
        "last_point_id": last_ids.point + col("points_so_far"),
    }
    running_totals = RangePartitionedRows(files, order_by).with_running_totals(
        increments
    )
    return running_totals.select(
        *files.columns,
        *(when(is_loadable(), expr).alias(name) for name, expr in id_exprs.items())
    )


def materialize_modes(label_lines: DataFrame) -> DataFrame:
    """Materialize the deduplicated mode per interval, so joins can split skewed partitions."""
    return materialize(
        deduplicate_labels(label_lines).select(*INTERVAL, "transportation_mode")
    )


def build_activity_rows(files_with_ids: DataFrame, modes: DataFrame) -> DataFrame:
    """Build one activity per loadable file, with any exact match from :func:`materialize_modes`.

    File-level columns are passed through and dropped when writing to a store.
    """
    loadable = files_with_ids.filter(is_loadable()).withColumnRenamed(
        "activity_id", "id"
    )
    return loadable.join(modes, INTERVAL, "left")


def build_point_rows(files_with_ids: DataFrame, tracks: ParsedTracks) -> DataFrame:
    """Build one point per data line of each loadable file, keeping the file-level columns.

    Ids are joined per file before exploding. ``seq`` is the point's index in the file's array.
    """
    file_points = tracks.files.filter(is_loadable()).select(*FILE, "points")
    return (
        file_points.join(files_with_ids.filter(is_loadable()), FILE)
        .select(*files_with_ids.columns, posexplode("points").alias("seq", "point"))
        .select(*files_with_ids.columns, "seq", "point.*")
        .withColumn("id", col("first_point_id") + col("seq"))
    )


def build_track_tables(
    files_with_ids: DataFrame, tracks: ParsedTracks, modes: DataFrame
) -> dict[str, DataFrame]:
    """Build the rows to append to a store: activities, points and a log entry for every file."""
    files_with_ids = materialize(files_with_ids)
    return {
        "activities": build_activity_rows(files_with_ids, modes),
        "trackpoints": build_point_rows(files_with_ids, tracks),
        "file_log": files_with_ids,
    }


def _file_status(
    n_data_lines: Column, first_bad_line: Column, max_points: int
) -> Column:
    return (
        when(n_data_lines == 0, "empty")
        .when(n_data_lines > max_points, "oversize")
        .when(first_bad_line.isNotNull(), "malformed")
        .otherwise("loadable")
    )


def _with_status_and_bounds(files: DataFrame, max_points: int) -> DataFrame:
    return files.withColumns(
        {
            "status": _file_status(
                col("n_data_lines"), col("first_bad_line"), max_points
            ),
            "start_date_time": try_element_at("points", lit(1))["date_time"],
            "end_date_time": try_element_at("points", lit(-1))["date_time"],
        }
    )


def _merge_file_chunks(chunks: DataFrame, max_points: int) -> DataFrame:
    """Merge chunks into one row per file, collecting points only for files within ``max_points``."""
    file_stats = chunks.groupBy(*FILE).agg(
        F.max("arrived_at").alias("arrived_at"),
        F.sum("n_data_lines").alias("n_data_lines"),
        F.min("first_bad_line").alias("first_bad_line"),
    )
    sorted_chunks = sort_array(collect_list(struct("lines_before", "points")))
    points = (
        chunks.filter(col("n_data_lines") > 0)
        .join(file_stats.filter(col("n_data_lines") <= max_points), FILE, "left_semi")
        .groupBy(*FILE)
        .agg(flatten(sorted_chunks["points"]).alias("points"))
    )
    return materialize(
        _with_status_and_bounds(file_stats.join(points, FILE, "left"), max_points)
    )
