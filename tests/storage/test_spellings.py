"""Tests for grouping spelling variants of a mode and choosing the canonical spelling."""

from tests.rows import Tables, collect_sorted
from wayfold.sources.tables import read_table
from wayfold.storage.spellings import unify_mode_spellings


def test_normalization_uses_most_frequent_spelling_and_is_idempotent(spark, tmp_path):
    bike_variants = ["VÉLO", "vélo", "vélo", "ve\u0301lo", "velo"]
    other_modes = [" bus", "バス", "ハス", None]
    tables, expected = Tables(), Tables()
    for mode in [*bike_variants, "bus", "Bus", "\u0301", "", *other_modes]:
        tables.activity(None, mode)
    for mode in [*["vélo"] * 5, "Bus", "Bus", "", "", *other_modes]:
        expected.activity(None, mode)
    data_dir = tables.write(tmp_path)
    for spelling, n_activities in [("VÉLO", 1), ("vélo", 5)]:
        report = unify_mode_spellings(spark, data_dir, target=data_dir)
        assert (spelling, "vélo", n_activities, 5) in collect_sorted(report)
        assert (
            collect_sorted(read_table(spark, data_dir, "activities"))
            == expected.rows["activities"]
        )
