"""Intermediate tables and default output paths on shared storage that survives executor loss."""

import contextlib
import contextvars
import functools
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

from wayfold.session import is_local_mode
from wayfold.sources import loose_files
from wayfold.sources.folders import WorkFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_scope: contextvars.ContextVar[WorkFolder | None] = contextvars.ContextVar(
    "scope", default=None
)
_scope_work_trees: contextvars.ContextVar[list[WorkFolder]] = contextvars.ContextVar(
    "trees"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible from every node in the cluster.

    It must be configured, except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _temporary_folder()


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for jobs called without a target."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def new_work_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder that is deleted when the application ends."""
    return f"{_current_scope(spark)}/{uuid.uuid4().hex}"


def create_work_tree(spark: SparkSession) -> str:
    """Create a work folder for many files. Executors delete them when its :func:`work_scope` exits."""
    tree = WorkFolder(spark, _current_scope(spark))
    _scope_work_trees.get([]).append(tree)
    return str(tree)


@contextlib.contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the ``with`` block when it exits."""
    with contextlib.closing(WorkFolder(spark, get_shared_folder(spark))) as folder:
        scope_token = _active_scope.set(folder)
        trees_token = _scope_work_trees.set([])
        try:
            yield
            for tree in _scope_work_trees.get():
                loose_files.delete_nested_folders(tree)
                tree.close()
        finally:
            _scope_work_trees.reset(trees_token)
            _active_scope.reset(scope_token)


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path exists."""
    rows.write.parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage.

    Parquet is used instead of a checkpoint because it is compressed, supports column
    pruning, and gives the optimizer accurate size statistics.
    """
    return save(rows, new_work_path(rows.sparkSession))


def materialize_with_sum(rows: DataFrame, value: Column) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also sum a numeric or boolean column during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.sum(value.cast("long")).alias("total"))
    )
    return materialized, observation.get["total"] or 0


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that retains only the latest version of a table."""

    def __init__(self):
        self._folder: WorkFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous version, which they may be derived from."""
        folder = WorkFolder(rows.sparkSession, _current_scope(rows.sparkSession))
        materialized = save(rows, f"{folder}/rows")
        if self._folder:
            self._folder.close()
        self._folder = folder
        return materialized


class AppendOnlyTable:
    """An intermediate table that accumulates rows across loop iterations."""

    def __init__(self):
        self._paths: list[str] = []
        self._reader: DataFrameReader | None = None

    def add(self, rows: DataFrame) -> DataFrame:
        """Materialize and append ``rows``, returning only the appended rows."""
        self._paths.append(new_work_path(rows.sparkSession))
        self._reader = rows.sparkSession.read.schema(rows.schema)
        return save(rows, self._paths[-1])

    def read(self) -> DataFrame:
        """Read all appended rows. Requires at least one prior call to :meth:`add`."""
        return self._reader.parquet(*self._paths)


def _current_scope(spark: SparkSession) -> str:
    return str(_active_scope.get() or _application_scope(get_shared_folder(spark)))


@functools.cache
def _temporary_folder() -> str:
    return tempfile.mkdtemp(prefix="wayfold-")


@functools.cache
def _application_scope(shared: str) -> str:
    return str(WorkFolder(SparkSession.active(), shared))
