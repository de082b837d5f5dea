"""Test reconciliation of stored tracks with their raw files.

The discrepancies are synthetic and the expected results are hand-computed.
"""

import pytest

from tests.rows import Fix, Tables, at, data_line, collect_sorted
from wayfold.ingest.reconciling import reconcile_delivery


def fix(second, lat=1.5, lon=2.5, altitude=10, seq=None):
    return Fix(second, lat, lon, altitude, seq)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = Tables()
    # Two duplicate files with nulls, compared with an identical track and one with lat/lon swapped.
    for file_name in ("first", "again"):
        tables.file(
            "a",
            file_name,
            [data_line(0, lat=""), "", data_line(9, lon="-0", altitude="")],
        )
    tables.track("a", "bus", [fix(0, lat=None), fix(9, lon=0, altitude=None)])
    tables.track("a", None, [fix(0, lat=2.5, lon=None), fix(9, lon=0, altitude=None)])
    # A changed altitude, a missing point, a changed timestamp, and a point past the file's end.
    tables.file("b", "edited", [data_line(second, altitude=9.5) for second in range(5)])
    edited_fixes = [
        fix(0),
        fix(1, altitude=9),
        fix(99, seq=3),
        fix(4),
        fix(4, seq=70_000),
    ]
    tables.track("b", None, edited_fixes)
    tables.file("b", "bare", [data_line(50), data_line(60)])
    tables.activity("b", None, 50, 60)
    # Neither another user's identical track nor an end time that is one second off should match.
    tables.file(
        "c", "unknown", [data_line(0, lat=""), data_line(9, lon=0, altitude="")]
    )
    tables.activity("c", None, 0, 10)
    tables.file("c", "malformed", [data_line(0), "1.5,", data_line(10)])
    return tables.write(tmp_path_factory.mktemp("reconciled"))


def test_each_file_is_compared_with_each_matching_activity(spark, data_dir):
    assert collect_sorted(reconcile_delivery(spark, data_dir)) == [
        ("a", "again", 1, "same", 2, 0, 0, 0, None),
        ("a", "again", 2, "differs", 1, 1, 0, 0, 0),
        ("a", "first", 1, "same", 2, 0, 0, 0, None),
        ("a", "first", 2, "differs", 1, 1, 0, 0, 0),
        ("b", "bare", 4, "differs", 0, 0, 2, 0, 0),
        ("b", "edited", 3, "differs", 2, 2, 1, 1, 1),
        ("c", "unknown", None, "not_stored", 0, 0, 2, 0, 0),
    ]
