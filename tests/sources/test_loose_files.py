"""Tests for writing text files from DataFrames of lines."""

from tests.measuring import final_plan
from wayfold.sources import loose_files
from wayfold.sources.folders import Folder


def test_write_lines_uses_single_shuffle(spark, tmp_path, monkeypatch):
    plans = []

    def record_plan(df):
        df.collect()
        plans.append(final_plan(df))

    monkeypatch.setattr(loose_files, "_run", record_plan)
    columns = "concat('a/b/', id % 2) AS path", "-id AS line_no", "string(id) AS line"
    loose_files.write_lines(
        Folder(spark, tmp_path), spark.range(50_000).selectExpr(*columns)
    )
    assert (tmp_path / "a/b/1").read_text().split() == [*map(str, range(49_999, 0, -2))]
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["0", "1", "a", "b"]
    assert [plan.count("Exchange") for plan in plans] == [1]
