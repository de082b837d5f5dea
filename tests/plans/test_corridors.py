"""Test frequent paths on synthetic routes against known results and a count of all subpaths."""

import random

from tests.compare import assert_matches_sql
from tests.rows import Fix, Tables, collect_sorted
from wayfold.expected import expected_sql
from wayfold.plans.corridors import frequent_paths


def test_frequent_paths_handles_long_branching_and_cyclic_routes(spark, tmp_path):
    rng, tables = random.Random(26), Tables()

    def add_track(user, cell_y, cell_xs):
        positions = [((cell_y + 0.5) / 100, (cell_x + 0.5) / 100) for cell_x in cell_xs]
        tables.track(
            user, None, [Fix(0, *pos, seq=300 * n) for n, pos in enumerate(positions)]
        )

    for user in ["a", "a", "b", "c", None]:
        add_track(user, -1, [20, 20, 21, -5, 20])
    for user, start, stop in [
        ("a", 0, 40),
        ("b", 3, 50),
        ("c", 5, 45),
        ("d", 30, 60),
        ("a", 0, 9),
    ]:
        add_track(user, 1, range(start, stop))
    for user in "aab":
        add_track(user, 2, range(9))
    for _ in range(30):
        add_track(rng.choice("abcde"), 3, rng.choices(range(3), k=rng.randrange(1, 25)))
    data_dir = tables.write(tmp_path)
    paths_df = frequent_paths(spark, data_dir)
    assert [row for row in collect_sorted(paths_df) if not row[0].startswith("3,")] == [
        ("-1,20;-1,21;-1,-5;-1,20", 4, 3, 4),
        (";".join(f"1,{x}" for x in range(30, 45)), 15, 3, 3),
        (";".join(f"1,{x}" for x in range(5, 40)), 35, 3, 3),
    ]
    assert_matches_sql(paths_df, expected_sql("frequent_paths"), data_dir)
