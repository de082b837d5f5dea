"""Job discovery. A job is a public function whose required parameters are ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from wayfold import ingest, learning, plans, storage, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that require only a SparkSession and a data directory, keyed by name."""
    jobs = {}
    for package in (plans, ingest, storage, streaming, learning):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs |= {
                name: f
                for name, f in functions
                if f.__module__ == module.name and _is_job(f)
            }
    return jobs


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
