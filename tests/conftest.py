"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests.awkward import write_edge_case_tables
from tests.rows import Tables
from wayfold.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # A time zone with DST exposes timestamp conversions that depend on the session zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Thousands of tiny jobs run fastest with quick JIT compilation and a small heap.
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn400m"
            ),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny_data():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_data():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return Tables().write(tmp_path_factory.mktemp("empty"))
