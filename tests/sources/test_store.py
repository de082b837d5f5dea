"""Tests for batch publishing and the shared folder for intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from tests.rows import collect_sorted
from wayfold.sources.scratch import (
    IterationCheckpoint,
    materialize,
    get_shared_folder,
    work_scope,
)
from wayfold.sources.store import TableStore


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "a store 50%")


def ids(store, table):
    return [row[0] for row in collect_sorted(store.read(table, "id bigint"))]


def test_staged_batch_is_not_visible_until_published(spark, store):
    attempt = store.stage("first.try", {"a": spark.range(2), "b": spark.range(1)})
    assert (store.batches(), ids(store, "a"), ids(store, "b")) == ([], [], [])
    store.publish(attempt)
    assert (store.batches(), ids(store, "a"), ids(store, "b")) == (
        ["first.try"],
        [0, 1],
        [0],
    )


def test_failed_write_publishes_no_tables(spark, store):
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit("broken", {"a": spark.range(2), "b": failing_df})
    store.commit("again", {"a": spark.range(5, 6)})
    assert (store.batches(), ids(store, "a")) == (["again"], [5])


def test_batch_appends_to_some_tables_and_overwrites_others(spark, store):
    for i, tables_to_overwrite in enumerate([(), {"a"}, ()]):
        df = spark.range(i, i + 1)
        store.commit("batch", {"a": df, "b": df}, tables_to_overwrite)
    assert (ids(store, "a"), ids(store, "b")) == ([1, 2], [0, 1, 2])
    assert collect_sorted(spark.read.parquet(*store.unused_folders("a"))) == [(0,)]
    assert store.unused_folders("b") == []


def test_compaction_bounds_folder_count(spark, store):
    store.compact_every = 3
    for i in range(29):
        store.commit("batch", {"a": spark.range(i, i + 1, numPartitions=1)})
        assert len(store.folders("a")) <= 3
    assert ids(store, "a") == list(range(29))


def test_each_batch_writes_one_empty_commit_marker(spark, store):
    store.commit("first", {"a": spark.range(1)})
    store.replace("second", {"a": spark.range(1)})
    assert sorted(path.name for path in Path(store.root).iterdir()) == [
        "_published",
        "a",
    ]
    assert [path.stat().st_size for path in Path(store.root).glob("_published/0*")] == [
        0,
        0,
    ]


def test_reads_and_compaction_preserve_partition_values(spark, store):
    store.partitioned_by, store.compact_every = {"a": ["side"]}, 2
    df = spark.range(2).selectExpr("id", "concat('0', id) AS side")
    for n_batches in range(1, 4):
        store.commit("batch", {"a": df})
        assert collect_sorted(store.read("a", df.schema)) == sorted(
            [(0, "00"), (1, "01")] * n_batches
        )


def test_publish_fails_after_concurrent_commit(spark, store):
    stale_attempt = store.stage("slow", {"a": spark.range(1)})
    store.commit("quick", {"a": spark.range(7, 8)})
    with pytest.raises(RuntimeError, match="changed"):
        store.publish(stale_attempt)
    assert ids(store, "a") == [7]


def test_intermediate_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with work_scope(spark):
        file = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))
        assert file.exists()
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file.exists()


def test_iteration_checkpoint_replaces_previous_version(spark):
    checkpoint = IterationCheckpoint()
    first_df = checkpoint.store(spark.range(1))
    second_df = checkpoint.store(first_df.selectExpr("id + 1 AS id"))
    assert collect_sorted(second_df) == [(1,)]
    assert not Path(first_df.inputFiles()[0].removeprefix("file://")).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
