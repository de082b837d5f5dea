"""Tests for the catalog table lifecycle."""

import re

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_matches_sql
from tests.rows import collect_sorted
from wayfold.expected import expected_sql
from wayfold.plans.distances import daily_distance
from wayfold.sources.catalog import Namespace
from wayfold.storage.cataloging import setup_catalog_tables


def test_tables_are_created_once_and_dropped_by_name(spark):
    namespace = Namespace(spark, "spark_catalog.life_cycle")
    namespace.create()
    spark.sql(f"INSERT INTO {namespace.path('track_users')} (id) VALUES ('007')")
    namespace.create()
    assert namespace.tables() == ["activities", "track_users", "trackpoints"]
    assert collect_sorted(namespace.read("track_users")) == [("007", False)]

    namespace.drop_table("activities")
    assert namespace.tables() == ["track_users", "trackpoints"]
    with pytest.raises(AnalysisException):
        namespace.drop_table("activities")


def test_catalog_setup_is_idempotent(spark, tiny_data):
    first, second = (
        collect_sorted(setup_catalog_tables(spark, tiny_data, namespace="twice"))
        for _ in range(2)
    )
    assert first == second


def test_bucketed_tables_avoid_shuffling_points(spark, awkward_data, capsys):
    setup_catalog_tables(spark, awkward_data, namespace="bucketed", buckets=4)
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    distances = daily_distance(no_broadcast_session, "catalog:bucketed")
    distances.explain()
    assert re.findall(r"Exchange \w+\((\w+)", capsys.readouterr().out) == ["user_id"]
    assert_matches_sql(distances, expected_sql("daily_distance"), awkward_data)
