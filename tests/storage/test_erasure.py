"""Tests for user erasure, verified by reading every output file."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.rows import Fix, Tables, data_line, label_line, collect_sorted
from wayfold.schema import TABLES
from wayfold.sources.store import TableStore
from wayfold.storage.erasure import erase_users

ERASED_USERS = ["007", "guest 1"]
RETAINED_USERS = ["7", "0007", "Guest 1", "guest  1"]


def build_user_tables(users):
    """Build tables with orphan rows, followed by the same rows in every table for each user."""
    tables = Tables()
    tables.track(None, "bus", [Fix(0)])
    tables.points(None, [Fix(0)])
    tables.points(999, [Fix(0)])
    for user in users:
        tables.user(user)
        tables.track(user, "walk", [Fix(0), Fix(0)])
        tables.listed(user, user, f" \t{user}\r")
        # The malformed lines are synthetic test data.
        tables.file(user, "good.plt", [data_line(0)])
        tables.file(user, "bad.plt", ["junk"])
        tables.labels(user, [label_line(0, 0, "walk"), "junk"])
    return tables


def read_rows_by_table(target):
    """Read all Parquet rows under ``target`` by table. Other files must be empty or checksums."""
    rows_by_table = defaultdict(Counter)
    for file in filter(lambda path: path.is_file(), target.rglob("*")):
        if file.suffix == ".parquet":
            table, rows = file.relative_to(target).parts[0], pq.ParquetFile(file).read()
            assert rows.column_names == TABLES[table].names
            rows_by_table[table].update(tuple(row.values()) for row in rows.to_pylist())
        else:
            assert file.suffix == ".crc" or file.stat().st_size == 0
    return rows_by_table


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return build_user_tables(RETAINED_USERS + ERASED_USERS).write(
        tmp_path_factory.mktemp("everyone")
    )


@pytest.fixture(scope="module")
def remaining():
    return {
        name: Counter(rows)
        for name, rows in build_user_tables(RETAINED_USERS).rows.items()
    }


def test_erasure_removes_rows_from_all_files_and_is_idempotent(
    spark, data_dir, remaining, tmp_path
):
    def erase(source, target):
        users = [*ERASED_USERS, "007", "unknown"]
        return collect_sorted(
            erase_users(spark, str(source), users=users, target=str(target))
        )

    input_counts = {
        name: len(rows)
        for name, rows in build_user_tables(RETAINED_USERS + ERASED_USERS).rows.items()
    }
    retained_counts = {name: rows.total() for name, rows in remaining.items()}
    expected = sorted(
        (name, input_counts[name] - retained_counts[name], retained_counts[name])
        for name in input_counts
    )
    assert erase(data_dir, tmp_path / "first") == expected
    assert read_rows_by_table(tmp_path / "first") == remaining

    files = sorted(tmp_path.rglob("*"))
    assert erase(data_dir, tmp_path / "first") == expected
    assert sorted(tmp_path.rglob("*")) == files
    assert erase(tmp_path / "first", tmp_path / "second") == sorted(
        (name, 0, retained_counts[name]) for name in retained_counts
    )
    assert read_rows_by_table(tmp_path / "second") == remaining


def test_erasure_handles_user_list_too_large_to_broadcast(
    spark, data_dir, remaining, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    users = session.range(300_000).selectExpr(
        "IF(id = 0, '007', concat('guest ', nullif(id, 2)))"
    )
    erase_users(session, data_dir, users=users, target=str(tmp_path))
    assert read_rows_by_table(tmp_path) == remaining


def test_interrupted_erasure_resumes_only_with_same_request(
    spark, data_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TableStore, "publish", lambda *_: 1 / 0)
        erase_users(spark, data_dir, users=["7"], target=str(tmp_path))
    for target in (str(tmp_path), data_dir):
        with pytest.raises(FileExistsError):
            erase_users(spark, data_dir, users=ERASED_USERS, target=target)
    report = erase_users(spark, data_dir, users=["7"], target=str(tmp_path))
    assert ("track_users", 1, 5) in collect_sorted(report)
