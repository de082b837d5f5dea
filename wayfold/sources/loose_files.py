"""Executor-side file operations that Spark's sources and sinks do not support.

Spark's sources ignore folders and hidden or empty files, and its sinks cannot set file names.
Tasks use Arrow for these operations, which takes its credentials from the executors' environment.
Every ``path`` is relative to a root folder.
"""

import contextlib
import io
import itertools
import operator
import posixpath
import re
import time
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from wayfold.session import spread
from wayfold.sources.folders import Folder, WorkFolder

# Maximum number of lines that Arrow concatenates into one value for Python to write.
CHUNK_LINES = 8192
ENTRIES_PER_BATCH = 10_000
BYTES_PER_BATCH = 2**20

_PATH_FIELDS = {"path": pa.string()}
_FILE_FIELDS = _PATH_FIELDS | {"size": pa.int64(), "second": pa.int64()}
_CONTENT_FIELDS = _FILE_FIELDS | {"content": pa.binary()}
_CHUNK_FIELDS = _CONTENT_FIELDS | {"lines_before": pa.int64(), "is_whole": pa.bool_()}

Rows = Iterable[tuple]


def list_subfolders(root: Folder) -> DataFrame:
    """List the ``path`` of each immediate subfolder. A missing root yields no rows."""

    def list_root(filesystem: fs.FileSystem, base: str, _: Rows) -> Rows:
        entries = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
        return (
            (entry.base_name,)
            for entry in entries
            if entry.type == fs.FileType.Directory
        )

    return _map_partitions_with_fs(
        root, root.spark.range(1, numPartitions=1), list_root, _PATH_FIELDS
    )


def get_modification_stamps(
    root: Folder, folders: DataFrame, min_age_s: float
) -> DataFrame:
    """Return each folder ``path`` with its modification time as ``stamp``.

    The stamp changes whenever an entry is added or removed. It is null when unreliable: on
    stores without folder modification times, and for ``min_age_s`` seconds after a change,
    when another change could get the same timestamp.
    """

    def get_mtimes(filesystem: fs.FileSystem, base: str, rows: Rows) -> Rows:
        for (path,) in rows:
            cutoff_ns = time.time_ns() - min_age_s * 1e9
            info = filesystem.get_file_info(f"{base}/{path}")
            mtime_ns = 0 if info.type == fs.FileType.NotFound else info.mtime_ns
            yield path, (
                mtime_ns if mtime_ns is not None and mtime_ns < cutoff_ns else None
            )

    columns = _PATH_FIELDS | {"stamp": pa.int64()}
    return _map_partitions_with_fs(
        root, spread(folders.select("path"), "path"), get_mtimes, columns
    )


def list_files(root: Folder, search_paths: DataFrame) -> DataFrame:
    """List files with their ``path``, ``size`` and modification time in seconds (``second``).

    A search path ending in a slash is a folder and is listed recursively. Any other is treated
    as a file and skipped if it does not exist.
    """

    def list_partition(filesystem: fs.FileSystem, base: str, rows: Rows) -> Rows:
        for (search_path,) in rows:
            path = f"{base}/{search_path}"
            selector = (
                fs.FileSelector(path[:-1], recursive=True)
                if path.endswith("/")
                else [path]
            )
            for entry in filesystem.get_file_info(selector):
                if entry.is_file:
                    yield entry.path[
                        len(base) + 1 :
                    ], entry.size, entry.mtime_ns // 10**9

    return _map_partitions_with_fs(
        root, spread(search_paths.select("path"), "path"), list_partition, _FILE_FIELDS
    )


def read(root: Folder, files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Read files from :func:`list_files` in line-aligned chunks, repartitioned across tasks."""

    def read_partition(filesystem: fs.FileSystem, base: str, rows: Rows) -> Rows:
        for path, size, mtime_s in rows:
            with io.BufferedReader(
                filesystem.open_input_file(f"{base}/{path}")
            ) as source:
                line_offset = 0
                while lines := source.readlines(chunk_bytes):
                    content = b"".join(lines)
                    yield path, size, mtime_s, content, line_offset, len(
                        content
                    ) == size
                    line_offset += len(lines)

    chunks = _map_partitions_with_fs(
        root, spread(files.select(*_FILE_FIELDS), "path"), read_partition, _CHUNK_FIELDS
    )
    return spread(chunks, "path", "lines_before")


def read_whole_files(root: Folder, files: DataFrame) -> DataFrame:
    """Read the ``content`` of small files from :func:`list_files`. Only metadata is shuffled."""

    def read_partition(filesystem: fs.FileSystem, base: str, rows: Rows) -> Rows:
        for path, size, mtime_s in rows:
            with filesystem.open_input_file(f"{base}/{path}") as source:
                yield path, size, mtime_s, source.read()

    return _map_partitions_with_fs(
        root,
        spread(files.select(*_FILE_FIELDS), "path"),
        read_partition,
        _CONTENT_FIELDS,
    )


def write_lines(root: Folder, lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> None:
    """Write the ``line`` values for each ``path`` in ``line_no`` order, skipping null lines.

    Each file is written to a temporary path and renamed once complete, so readers and retried
    tasks never see a partial file. The temporary file is placed one level above the target
    folder, so tasks rarely contend for the same folder.
    """

    def concat_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
        paths = batch["path"]
        is_last_line = pc.not_equal(paths[:-1], paths[1:]).to_numpy(
            zero_copy_only=False
        )
        offsets = np.union1d(
            np.flatnonzero(is_last_line) + 1, np.arange(0, len(batch), chunk_lines)
        )
        chunks = pa.ListArray.from_arrays(np.append(offsets, len(batch)), batch["text"])
        texts = pc.binary_join(chunks, pa.scalar(b"", batch["text"].type))
        return pa.record_batch({"path": paths.take(offsets), "text": texts})

    def write_partition(filesystem: fs.FileSystem, base: str, rows: Rows) -> Rows:
        for path, chunks in itertools.groupby(rows, key=operator.itemgetter(0)):
            target_path = _safe_join(base, path)
            temp_dir_parts = path.split("/")[:-2]
            temp_path = "/".join(
                [base, *temp_dir_parts, f".unfinished-{uuid.uuid4().hex}"]
            )
            filesystem.create_dir(posixpath.dirname(target_path))
            with filesystem.open_output_stream(temp_path, compression=None) as output:
                for _, text in chunks:
                    output.write(text)
            filesystem.move(temp_path, target_path)
        return ()

    root.create()
    # Paths share common prefixes, so sorting by their hash first makes comparisons cheaper.
    sort_columns = xxhash64("path").alias("hash"), "path", "line_no", "line"
    keyed_lines = spread(lines, "path").select(*sort_columns)
    text = coalesce(concat("line", lit("\n")), lit("")).cast("binary").alias("text")
    sorted_lines = keyed_lines.sortWithinPartitions(*keyed_lines.columns).select(
        "path", text
    )
    _run(
        _map_partitions_with_fs(
            root, sorted_lines, write_partition, _PATH_FIELDS, concat_lines
        )
    )


def create_folders(root: Folder, folders: DataFrame) -> None:
    """Create each folder ``path``, including any missing parents."""

    def create_dirs(filesystem: fs.FileSystem, base: str, rows: Rows) -> Rows:
        for (folder,) in rows:
            filesystem.create_dir(_safe_join(base, folder))
        return ()

    _run(
        _map_partitions_with_fs(root, folders.select("path"), create_dirs, _PATH_FIELDS)
    )


def delete_nested_folders(work_folder: WorkFolder) -> None:
    """Delete, in parallel, the second-level subfolders of a work folder no longer in use."""

    def list_nested_dirs(filesystem: fs.FileSystem, base: str, _: Rows) -> Rows:
        def list_dirs(folder: str) -> list[str]:
            entries = filesystem.get_file_info(fs.FileSelector(folder))
            return [
                entry.path for entry in entries if entry.type == fs.FileType.Directory
            ]

        return (
            (subfolder,)
            for parent in list_dirs(base)
            for subfolder in list_dirs(parent)
        )

    def delete_dirs(filesystem: fs.FileSystem, _: str, rows: Rows) -> Rows:
        for (subfolder,) in rows:
            with contextlib.suppress(FileNotFoundError):
                filesystem.delete_dir(subfolder)
        return ()

    subfolders = _map_partitions_with_fs(
        work_folder,
        work_folder.spark.range(1, numPartitions=1),
        list_nested_dirs,
        _PATH_FIELDS,
    )
    _run(
        _map_partitions_with_fs(
            work_folder, spread(subfolders, "path"), delete_dirs, _PATH_FIELDS
        )
    )


def _map_partitions_with_fs(
    root: Folder,
    rows: DataFrame,
    func: Callable[[fs.FileSystem, str, Rows], Rows],
    columns: dict[str, pa.DataType],
    preprocess: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> DataFrame:
    """Call ``func`` on each partition with the root's file system, its base path and the rows."""
    uri = re.sub("^s3[an]:", "s3:", root.uri())
    schema = pa.schema(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*preprocess(batch).to_pydict().values())
        )
        for output_rows in _batch_rows(func(*fs.FileSystem.from_uri(uri), input_rows)):
            yield pa.record_batch(list(zip(*output_rows)), schema)
        # Drain the iterator: Spark does not reuse a Python worker that leaves input unread.
        for _ in batches:
            pass

    return rows.mapInArrow(process_partition, from_arrow_schema(schema))


def _batch_rows(rows: Rows) -> Iterator[list[tuple]]:
    """Group rows into batches, flushing when the row count or content size limit is reached."""
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if len(batch) == ENTRIES_PER_BATCH or n_bytes >= BYTES_PER_BATCH:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _safe_join(base: str, path: str) -> str:
    """Join ``path`` to ``base``, rejecting path traversal because names come from input data."""
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} is not a plain path")
    return f"{base}/{path}"


def _run(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()
