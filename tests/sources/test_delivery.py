"""Tests for raw text files and directory trees."""

import re

import pytest
from tests.rows import frame
from wayfold.sources import text_files
from wayfold.sources.folders import Folder
from wayfold.sources.loose_files import write_lines


def write_file_tree(root, text_by_path):
    for path, text in text_by_path.items():
        user, name = path.split("/")
        (root / "Data" / user / "Trajectory").mkdir(parents=True, exist_ok=True)
        (root / "Data" / user / "Trajectory" / name).write_bytes(text.encode())
    return root


@pytest.fixture
def scans(monkeypatch):
    """Record the number of files that each scan lists in driver memory."""
    file_counts, original_scan = [], text_files._scan

    def record_file_count(parent, name_filter):
        files = original_scan(parent, name_filter)
        file_counts.append(len(files.inputFiles()))
        return files

    monkeypatch.setattr(text_files, "_scan", record_file_count)
    return file_counts


@pytest.mark.parametrize("chunk_lines", [2, 1000])
def test_lines_are_written_in_order_across_chunks(spark, tmp_path, chunk_lines):
    rows = [
        ("_a", number, f"é{number}" if number % 5 else "")
        for number in range(12, 0, -1)
    ]
    lines = frame(
        spark,
        [*rows, ("_a", None, None), (".b", None, None)],
        "path string, line_no int, line string",
    )
    write_lines(Folder(spark, tmp_path), lines, chunk_lines)
    assert (tmp_path / "_a").read_text() == "".join(
        f"{line}\n" for _, _, line in reversed(rows)
    )
    assert (tmp_path / ".b").read_text() == ""


def test_write_lines_rejects_path_traversal(spark, tmp_path):
    lines = frame(
        spark, [("../outside", 1, "text")], "path string, line_no int, line string"
    )
    with pytest.raises(Exception, match="not a plain path"):
        write_lines(Folder(spark, tmp_path / "root"), lines)
    assert not (tmp_path / "outside").exists()
