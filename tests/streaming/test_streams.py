"""Tests for streaming jobs: crash recovery, compaction and late-arriving data."""

import itertools
import os
import queue
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tests.compare import assert_matches_sql, assert_same_rows
from tests.measuring import sum_plan_metric
from tests.rows import PREAMBLE, Fix, Tables, at, data_line, label_line, collect_sorted
from wayfold.expected import expected_sql
from wayfold.operators.proximity import user_fixes
from wayfold.sources.tables import (
    read_activities,
    read_activity_owners,
    read_points,
    read_table,
)
from wayfold.streaming import contacts
from wayfold.streaming.contacts import CloseUsers
from wayfold.streaming.loading import InboxLoader, TrackFileLoader
from wayfold.streaming.segments import DailyDistance, GapAlerts
from wayfold.streaming.sessions import UserSessions
from wayfold.streaming.standings import UserStandings
from wayfold.streaming.traffic import CellTraffic
from wayfold.streaming.unique import PointDeduplicator


def feed_stream(job, df, inbox):
    df.write.parquet(str(inbox), mode="append")
    job.catch_up(job.spark.readStream.schema(df.schema).parquet(str(inbox)))


JOBS = {
    "stream_daily_distance": lambda spark, data_dir: DailyDistance(
        read_activity_owners(spark, data_dir)
    ),
    "stream_gap_alerts": lambda spark, data_dir: GapAlerts(
        read_activities(spark, data_dir)
    ),
    "stream_unique_points": lambda spark, data_dir: PointDeduplicator(
        read_activity_owners(spark, data_dir)
    ),
    "stream_cell_traffic": lambda spark, _: CellTraffic(spark),
    "stream_close_users": lambda spark, data_dir: CloseUsers(
        read_activity_owners(spark, data_dir)
    ),
    "stream_user_sessions": lambda spark, data_dir: UserSessions(
        read_activity_owners(spark, data_dir)
    ),
    "stream_user_standings": lambda spark, _: UserStandings(spark),
}


@pytest.mark.parametrize(
    ("name", "crash_after_publishing"), list(zip(JOBS, itertools.cycle([True, False])))
)
def test_crash_recovery_preserves_exactly_once_results(
    spark, awkward_data, tmp_path, monkeypatch, name, crash_after_publishing
):
    job = JOBS[name](spark, awkward_data)
    job.store.compact_every = 2
    table = "activities" if isinstance(job, UserStandings) else "trackpoints"
    df = read_table(spark, awkward_data, table)
    first_batch, second_batch, third_batch = (
        df.filter(col("id") % 3 == i) for i in range(3)
    )
    publish = job.store.publish

    def crash(attempt):
        if crash_after_publishing:
            publish(attempt)
        raise OSError("the machine is gone")

    feed_stream(job, first_batch, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.store, "publish", crash)
        feed_stream(job, second_batch, tmp_path)
    feed_stream(job, third_batch, tmp_path)
    assert job.store.batches() == ["stream-0", "stream-1", "stream-2"]
    assert_matches_sql(job.result(), expected_sql(name), awkward_data)


def test_state_shrinks_when_track_is_complete(spark, tmp_path):
    tables = Tables()
    tables.track("a", None, [Fix(second, lat=second**0.5) for second in range(4000)])
    data_dir = tables.write(tmp_path / "data")
    job = DailyDistance(read_activity_owners(spark, data_dir), str(tmp_path / "target"))
    assert (
        job.replay(read_points(spark, data_dir), n_batches=2).first().n_segments == 3999
    )

    def get_changelog_size(version):
        files = (tmp_path / "target/_checkpoint/state").rglob(f"{version}.changelog")
        return sum(file.stat().st_size for file in files)

    assert 0 < get_changelog_size(2) < get_changelog_size(1) / 20


def test_points_without_user_are_quarantined_unchanged(spark, awkward_data):
    points = read_points(spark, awkward_data)
    owners = read_activity_owners(spark, awkward_data)
    job = PointDeduplicator(owners)
    job.replay(points, n_batches=2)
    orphan_points = points.join(owners.dropna(), "activity_id", "left_anti").select(
        *points.columns
    )
    assert_same_rows(job.current("set_aside"), orphan_points)


def test_late_point_merges_two_sessions(spark, tmp_path):
    tables = Tables()
    tables.track("a", None, [Fix(0), Fix(718), Fix(1078)])
    tables.track("a", None, [Fix(359)])
    points = tables.frame(spark, "trackpoints")
    job = UserSessions(read_activity_owners(spark, tables.write(tmp_path / "data")))
    job.store.compact_every = 2

    feed_stream(job, points.filter("activity_id = 1"), tmp_path / "inbox")
    assert job.result().count() == 3
    feed_stream(job, points.filter("activity_id = 2"), tmp_path / "inbox")
    assert collect_sorted(job.result()) == [
        ("a", at(0), at(718), 3, 2),
        ("a", at(1078), at(1078), 1, 1),
    ]
    assert job.stored("sessions").count() == 2


def test_proximity_join_excludes_stored_fixes_far_from_new_ones(
    spark, tmp_path, monkeypatch
):
    tables = Tables()
    fixes = {
        "near": Fix(30),
        "far town": Fix(0, lat=11),
        "later": Fix(900),
        "new": Fix(0),
    }
    for user, fix in fixes.items():
        tables.track(user, None, [fix])
    job = CloseUsers(read_activity_owners(spark, tables.write(tmp_path / "data")))
    points = tables.frame(spark, "trackpoints")
    candidate_users = []
    original_contacts = contacts.contacts

    def record_users(fixes, *args, **kwargs):
        candidate_users.extend(collect_sorted(fixes.select("user_id")))
        return original_contacts(fixes, *args, **kwargs)

    feed_stream(job, points.filter("id < 4"), tmp_path / "inbox")
    monkeypatch.setattr(contacts, "contacts", record_users)
    feed_stream(job, points.filter("id = 4"), tmp_path / "inbox")
    assert candidate_users == [("near",), ("new",)]
    assert collect_sorted(job.result()) == [("near", "new", 1, at(30), at(30))]


def test_stored_fix_partitions_are_pruned_by_location_and_time(spark, tmp_path):
    tables, month = Tables(), 40 * 86_400
    for town, month_index in itertools.product(range(4), range(3)):
        tables.track(
            f"town {town}, month {month_index}",
            None,
            [Fix(month_index * month, lat=10 + town)],
        )
    tables.track("new", None, [Fix(0), Fix(2 * month)])
    job = CloseUsers(read_activity_owners(spark, tables.write(tmp_path / "data")))
    points = tables.frame(spark, "trackpoints")
    feed_stream(job, points.filter("id <= 12"), tmp_path / "inbox")

    nearby_users = job.stored_near(
        user_fixes(points.filter("id > 12"), job.owners)
    ).select("user_id")
    assert collect_sorted(nearby_users) == [("town 0, month 0",), ("town 0, month 2",)]
    assert len(job.stored("fixes").inputFiles()) == 12
    assert sum_plan_metric(nearby_users, "Scan parquet", "numPartitions") == 2


def test_partition_count_is_bounded_for_widely_spread_fixes(spark, tmp_path):
    tables = Tables()
    tables.track("nomad", None, [Fix(n * 40 * 86_400, lat=n % 80) for n in range(600)])
    job = CloseUsers(read_activity_owners(spark, tables.write(tmp_path)))
    fixes = job.changes(tables.frame(spark, "trackpoints"))["fixes"]
    assert fixes.count() == 600
    assert fixes.select(*job.tables["fixes"].partitioned_by).distinct().count() <= 256


def test_fixes_in_legacy_coordinate_partitions_are_still_matched(spark, tmp_path):
    tables = Tables()
    tables.track("old", None, [Fix(0)])
    tables.track("new", None, [Fix(30)])
    job = CloseUsers(read_activity_owners(spark, tables.write(tmp_path / "data")))
    points = tables.frame(spark, "trackpoints")
    fixes = job.changes(points.filter("id = 1"))["fixes"]
    job.store.commit(
        "older", {"fixes": fixes.withColumn("region", lit("153_55_28_568"))}
    )
    feed_stream(job, points.filter("id = 2"), tmp_path / "inbox")
    assert collect_sorted(job.result()) == [("new", "old", 1, at(30), at(30))]


def test_owner_join_salts_only_hot_activities(spark, tiny_data, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    owners = read_activity_owners(session, tiny_data)
    points = read_points(session, tiny_data)
    hot_points = points.filter(col("activity_id") == points.first().activity_id)
    unique_points = PointDeduplicator(owners, hot_activities=hot_points).transform(
        points
    )
    unique_points.explain()
    assert re.search(
        r"hashpartitioning\(activity_id#\w+, salt#", capsys.readouterr().out
    )
    assert (
        len(unique_points.collect())
        == PointDeduplicator(owners).transform(points).count()
    )
    assert (
        sum_plan_metric(unique_points, "Generate", "numOutputRows")
        == owners.count() + 7
    )


def deliver_track_file(root, path, lines):
    """Atomically move a track file into place. It keeps an old mtime, as moved files do."""
    file, (user, name) = root / "unfinished", path.split("/")
    file.write_text("\r\n".join([*PREAMBLE, *lines]) if lines else "")
    os.utime(file, (10**9, 10**9))
    (root / f"Data/{user}/Trajectory").mkdir(parents=True, exist_ok=True)
    file.rename(root / f"Data/{user}/Trajectory/{name}")


def test_new_files_are_loaded_once_and_skipped_files_are_logged(spark, tmp_path):
    loader = TrackFileLoader(spark, str(tmp_path))
    # The truncated line is synthetic test data.
    batches = [
        {"007/a.plt": [data_line(0), data_line(5)], "007/cut.plt": ["1.5,"]},
        {"007/_b.plt": [data_line(9)], "_x/.c.plt": [data_line(9)], "007/void.plt": []},
        {},
    ]
    for batch in batches:
        for path, lines in batch.items():
            deliver_track_file(tmp_path, path, lines)
        loader.catch_up(loader.polls())

    log = loader.store.read("file_log").select("file_name", "status", "activity_id")
    assert collect_sorted(log) == [
        (".c.plt", "loadable", 3),
        ("_b.plt", "loadable", 2),
        ("a.plt", "loadable", 1),
        ("cut.plt", "malformed", None),
        ("void.plt", "empty", None),
    ]
    points = loader.store.read("trackpoints")
    assert collect_sorted(points.select("id", "activity_id")) == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 3),
    ]
    assert loader.store.batches() == ["stream-0", "stream-1"]


def test_loader_resumes_after_crash_and_continues_polling(spark, tmp_path, monkeypatch):
    loader = TrackFileLoader(spark, str(tmp_path))
    publish = loader.store.publish
    publish_events = queue.Queue()

    def crash(attempt):
        publish(attempt)
        raise OSError("the machine is gone")

    deliver_track_file(tmp_path, "007/a.plt", [data_line(0)])
    monkeypatch.setattr(loader.store, "publish", crash)
    with pytest.raises(StreamingQueryException):
        loader.catch_up(loader.polls())

    monkeypatch.setattr(
        loader.store, "publish", lambda attempt: publish_events.put(publish(attempt))
    )
    query = loader.start(loader.polls(), processingTime="1 second")
    try:
        deliver_track_file(tmp_path, "007/_b.plt", [data_line(5)])
        publish_events.get(timeout=60)
    finally:
        query.stop()
    assert collect_sorted(loader.result().select("file_name", "n_points")) == [
        ("_b.plt", 1),
        ("a.plt", 1),
    ]


def notify_loader(loader, inbox, *paths):
    """Write one notification file to the inbox and process all pending notifications."""
    inbox.mkdir(exist_ok=True)
    notifications = (
        "Data/{}/Trajectory/{}\n".format(*path.split("/")) for path in paths
    )
    (inbox / str(len(os.listdir(inbox)))).write_text(
        "".join(notifications) + "labeled_ids.txt\n"
    )
    loader.catch_up(loader.notices(str(inbox)))


def test_inbox_loader_loads_only_notified_files_exactly_once(spark, tmp_path, caplog):
    loader = InboxLoader(spark, str(tmp_path))
    inbox = tmp_path / "inbox"
    for path in ("007/a", "007/.b", "007/unannounced"):
        deliver_track_file(tmp_path, path, [data_line(0), data_line(5)])
    deliver_track_file(tmp_path, "007/void", [])
    (tmp_path / "Data/007/labels.txt").write_text(
        f"header\n{label_line(0, 5, 'bus')}\n"
    )
    notify_loader(loader, inbox, "007/a", "007/a", "007/.b", "007/void", "008/late")
    assert "1 announced files are not in" in caplog.text

    deliver_track_file(tmp_path, "008/late", [data_line(9)])
    notify_loader(loader, inbox, "007/a", "008/late")
    notify_loader(loader, inbox, "007/a", "007/void")
    assert collect_sorted(
        loader.store.read("file_log").select("file_name", "status", "activity_id")
    ) == [
        (".b", "loadable", 1),
        ("a", "loadable", 2),
        ("late", "loadable", 3),
        ("void", "empty", None),
    ]
    loaded = loader.result().select("file_name", "n_points", "transportation_mode")
    assert collect_sorted(loaded) == [
        (".b", 2, "bus"),
        ("a", 2, "bus"),
        ("late", 1, None),
    ]
    assert loader.store.batches() == ["create", "stream-0", "stream-1"]


def test_inbox_loader_recovers_from_crash_and_shares_store_with_polling_loader(
    spark, tmp_path, monkeypatch
):
    loader = InboxLoader(spark, str(tmp_path))
    inbox = tmp_path / "inbox"
    polling_loader = TrackFileLoader(spark, str(tmp_path), loader.store.root)
    publish = loader.store.publish

    def crash(attempt):
        publish(attempt)
        raise OSError("the machine is gone")

    notify_loader(loader, inbox)
    for path in ("u/announced", "u/lost notice"):
        deliver_track_file(tmp_path, path, [data_line(0)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(loader.store, "publish", crash)
        notify_loader(loader, inbox, "u/announced")
    polling_loader.catch_up(polling_loader.polls())
    deliver_track_file(tmp_path, "u/next", [data_line(0)])
    notify_loader(loader, inbox, "u/lost notice", "u/next")
    log = loader.store.read("file_log").select("file_name", "activity_id")
    assert collect_sorted(log) == [("announced", 1), ("lost notice", 2), ("next", 3)]
    assert collect_sorted(loader.store.read("trackpoints").select("id")) == [
        (1,),
        (2,),
        (3,),
    ]
