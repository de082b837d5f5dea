"""Read many small text files, each as one array of lines.

Line numbers come from array positions, so preserving line order needs no shuffle. Files are read
with the ``binaryFile`` source because the text source would decompress them based on extension.
"""

import itertools
import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    substr,
    unix_seconds,
    url_decode,
)

from wayfold.functions.clock import from_seconds
from wayfold.session import default_settings, task_count, run_concurrently
from wayfold.sources import loose_files
from wayfold.sources.folders import Folder
from wayfold.sources.scratch import AppendOnlyTable, materialize

# Larger files are split into chunks instead of being read as a single row.
WHOLE_FILE_BYTES = 8 * 2**20
# Maximum files per scan. Each file uses 1-2 KB of driver memory.
MAX_SCANNED_FILES = 200_000
# The driver plans each scanned file, which takes longer than reading a small one.
MAX_SCANNED_SMALL_FILES = 1000
_SMALL_FILE_BYTES = 2**20

# Paths that Spark's file sources skip, or that Hadoop cannot open.
_UNSCANNABLE_PATH_PATTERN = r"(^|/)[_.]|\._COPYING_(?![^/])|:"
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class TextFiles:
    """The files at or under ``locations`` in ``parent``, each with a ``path`` relative to it.

    Executors list the files once into a table. Spark's file source keeps its own index in driver
    memory, so it scans the ``named`` folders, which must contain all the files, only when the file
    count is low. Otherwise the selected files are passed to it by path, in batches. Files that it
    cannot handle (hidden, empty or very large ones) come from
    :mod:`~wayfold.sources.loose_files`, as do small files when there are many of them.
    """

    def __init__(
        self,
        parent: Folder,
        locations: DataFrame,
        named: Sequence[str] | None = None,
        whole_bytes: int = WHOLE_FILE_BYTES,
    ):
        self._parent = parent
        self._whole_bytes = whole_bytes
        size, observation = col("size"), Observation()
        self._is_ordinary = size.between(1, whole_bytes) & ~col("path").rlike(
            _UNSCANNABLE_PATH_PATTERN
        )
        counts = count("*").alias("all"), count_if(
            ~self._is_ordinary & (size > 0)
        ).alias("odd")
        files = loose_files.list_files(parent, locations).observe(
            observation, *counts, avg(size).alias("mean")
        )
        self._found = materialize(files)
        self._n_to_fetch = observation.get["odd"]
        can_scan_folders = (
            named is not None and 0 < observation.get["all"] <= MAX_SCANNED_FILES
        )
        can_scan_folders &= not _has_many_small_files(
            observation.get["all"], observation.get["mean"]
        )
        self._scanned = (
            _scan(parent, named).filter(self._is_ordinary) if can_scan_folders else None
        )

    def listing(self) -> DataFrame:
        """Return each file's ``path`` and UTC modification time without opening any file."""
        return self._found.select(
            "path", from_seconds(col("second")).alias("modified_at")
        )

    def pieces(self, filter_files: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read chunks of ``lines`` from the files that ``filter_files`` selects by ``path``.

        Each chunk also has ``modified_at``, ``is_whole`` (whether it covers the entire file) and
        its line offset, ``lines_before``. Lines are split on LF only; any CR is kept in the text.
        """
        selected = filter_files(self._found)
        is_non_empty = col("size") > 0
        unscannable = selected.filter(~self._is_ordinary)
        if self._scanned is None:
            scanned = _scan_by_name(self._parent, selected.filter(self._is_ordinary))
        else:
            scanned = filter_files(self._scanned)
        whole_file_cols = {"lines_before": lit(0).cast("long"), "is_whole": lit(True)}
        empty_files = unscannable.filter(~is_non_empty).withColumn("content", lit(b""))
        chunks = scanned.unionByName(empty_files).withColumns(whole_file_cols)
        # Spark would otherwise plan a task for every few dozen files, however small they are.
        chunks = chunks.coalesce(task_count(chunks.sparkSession))
        if self._n_to_fetch:
            fetched = loose_files.read(
                self._parent, unscannable.filter(is_non_empty), self._whole_bytes
            )
            chunks = chunks.unionByName(fetched)
        text = col("content").cast("string")
        # Splitting yields an extra element when the text is empty or has a trailing newline.
        n_extra_parts = (text.endswith("\n") | ~is_non_empty).cast("int")
        return chunks.withColumn("parts", split(text, "\n")).select(
            "path",
            from_seconds(col("second")).alias("modified_at"),
            "lines_before",
            "is_whole",
            F.slice("parts", 1, F.size("parts") - n_extra_parts).alias("lines"),
        )


def explode_numbered_lines(chunks: DataFrame, *columns: str) -> DataFrame:
    """Explode chunks into one row per ``line`` with a 1-based ``line_no``, keeping ``columns``."""
    lines = chunks.select(
        *columns, "lines_before", posexplode("lines").alias("place", "line")
    )
    line_no = col("lines_before") + col("place") + 1
    return lines.select(*columns, line_no.alias("line_no"), "line")


def _has_many_small_files(n_files: int, mean_bytes: float | None) -> bool:
    return n_files > MAX_SCANNED_SMALL_FILES and mean_bytes < _SMALL_FILE_BYTES


def _scan_by_name(parent: Folder, files: DataFrame) -> DataFrame:
    """Scan the listed files. Long lists are materialized batch by batch to bound driver memory."""
    observation = Observation()
    files = materialize(
        files.observe(observation, count("*").alias("n"), avg("size").alias("mean"))
    )
    paths = files.select("path")
    n_files = observation.get["n"]
    if _has_many_small_files(n_files, observation.get["mean"]):
        return loose_files.read_whole_files(parent, files)
    if n_files <= MAX_SCANNED_FILES:
        return _scan(parent, [path for (path,) in paths.collect()])
    path_rows = paths.repartition(
        math.ceil(n_files / MAX_SCANNED_FILES), "path"
    ).toLocalIterator()
    scanned = AppendOnlyTable()
    for batch in itertools.batched((path for (path,) in path_rows), MAX_SCANNED_FILES):
        scanned.add(_scan(parent, batch).coalesce(task_count(parent.spark)))
    return scanned.read()


def _scan(parent: Folder, named: Sequence[str]) -> DataFrame:
    """Scan the ``named`` paths under ``parent`` with the ``binaryFile`` source.

    All columns except ``content`` come from the file listing, so filtering on them opens no files.
    """
    paths = [
        f"{parent}/{name}"
        for name in named
        if not re.search(_UNSCANNABLE_PATH_PATTERN, name)
    ]
    with default_settings(
        parent.spark, {_LISTING_TASKS_SETTING: str(task_count(parent.spark))}
    ):
        files = parent.spark.read.format("binaryFile").load(
            [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths],
            recursiveFileLookup=True,
        )
    encoded_path = regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", "")
    # Escape plus signs, because url_decode assumes form encoding and would turn them into spaces.
    decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return files.select(
        substr(decoded_path, lit(len(parent.path()) + 2)).alias("path"),
        col("_metadata.file_size").alias("size"),
        unix_seconds("_metadata.file_modification_time").alias("second"),
        "content",
    )
