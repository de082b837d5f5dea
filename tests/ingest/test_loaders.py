"""Test the loaders' guarantees about their output tables. The malformed lines are synthetic."""

from datetime import date

import pytest
from tests.rows import Fix, Tables, at, data_line, label_line, collect_sorted
from wayfold.ingest.labels import merge_late_labels
from wayfold.schema import STORED_TABLES
from wayfold.sources.tables import read_table


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = Tables()
    tables.user("a", has_labels=True)
    tables.user("stored only", has_labels=True)
    tables.track("a", "car", [Fix(0), Fix(60)])
    tables.listed("b")
    tables.labels(
        "a",
        [
            label_line(300, 180, "walk"),
            label_line(300, 180, "bus"),
            label_line(0, 60, "taxi"),
            "x",
        ],
    )
    tables.file("a", "stored.plt", [data_line(0), data_line(60)], day=0)
    tables.file("a", "back.plt", [data_line(300), data_line(0), data_line(180)], day=1)
    tables.file("b", "cut.plt", [data_line(0), "1.5,2."], day=1)
    tables.file("b", "late.plt", [data_line(7)], day=2)
    return tables.write(tmp_path_factory.mktemp("delivery"))


def contents(spark, base_dir, table_names=STORED_TABLES):
    return {
        name: collect_sorted(read_table(spark, str(base_dir), name))
        for name in table_names
    }


def test_merge_late_labels_updates_only_the_mode(spark, data_dir, tmp_path):
    assert collect_sorted(merge_late_labels(spark, data_dir, target=str(tmp_path))) == [
        (1, "car", "taxi", "changed")
    ]
    assert collect_sorted(read_table(spark, str(tmp_path), "activities")) == [
        (1, "a", "taxi", at(0), at(60))
    ]
