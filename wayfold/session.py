"""Spark session setup, and helpers for concurrency and partitioning."""

import contextlib
import contextvars
import functools
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Tuning only: results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Java lower-cases text the same way as ICU, which takes seconds to start on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MAX_CONCURRENT_JOBS = 8


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. ``settings`` override the recommended settings."""
    merged_settings = RECOMMENDED_SETTINGS | dict(settings or {})
    return (
        SparkSession.builder.appName("wayfold")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextlib.contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Call ``action(item)`` for each item using :func:`run_concurrently`."""
    return run_concurrently(spark, *(functools.partial(action, item) for item in items))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process rather than in separate executors."""
    return spark.sparkContext.master.split("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, or the core count if it is unset in local mode."""
    if spark.conf.get(PARTITIONS_SETTING, None) is None and is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(PARTITIONS_SETTING))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a DataFrame that is small but expensive to process.

    An explicit partition count stops adaptive execution from coalescing partitions by size.
    """
    return df.repartition(task_count(df.sparkSession), *keys)
