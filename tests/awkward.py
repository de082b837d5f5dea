"""A small edge-case dataset. All data, including the corrupt lines, is synthetic."""

from pathlib import Path

from tests.rows import Fix, Tables, data_line, label_line, offset_position
from wayfold.operators.tracks import BLOCK_POINTS

DAY = 86_400
MIDNIGHT = DAY // 2
# 2024-03-10 02:00, which falls in the DST gap of the test session's time zone.
CLOCK_CHANGE = 68 * DAY + 14 * 3600


def write_edge_case_tables(output_dir: Path) -> str:
    tables = Tables()
    for add_cases in (
        _add_activities,
        _add_tracks,
        _add_meetings,
        _add_track_files,
        _add_label_files,
    ):
        add_cases(tables)
    return tables.write(output_dir)


def _add_activities(tables: Tables) -> None:
    for user in ["007", "7", "a", "A", "b", "c", "", "é 50%", "😀", "idle", "x" * 256]:
        tables.user(user, has_labels=user in "ab")
    for mode in [
        "Bus",
        "bus",
        " bus",
        "minibus",
        "",
        "VÉLO",
        "vélo",
        "velo",
        "地铁",
        None,
        None,
    ]:
        tables.activity("a", mode, 0, 60)
    for user in [None, None, "", "stranger", "x" * 256]:
        tables.track(user, "BUS", [Fix(MIDNIGHT - 1), Fix(MIDNIGHT + 1, lat=10.02)])
    tables.track("b", "m" * 256, [Fix(5)])
    for mode, start, end in [
        ("walk", 0, 100),
        ("bus", 100, 200),
        ("run", 2000, 2100),
        ("run", 3901, 50),
    ]:
        tables.activity("007", mode, start, end)
    tables.activity("007", "boat", -3 * DAY, 40 * DAY)
    tables.activity("007", None, 150, 150)


def _add_tracks(tables: Tables) -> None:
    offsets_s = [0, 300, 659, 1019, 619, 619, 5000]
    tables.track(
        "7", "walk", [Fix(s, lon=20 + i / 100) for i, s in enumerate(offsets_s)]
    )
    altitudes = [100, -777, 130, None, 140, -20, -5, -(2**31), 2**31 - 1]
    tables.track(
        "7", None, [Fix(10 * i, altitude=alt) for i, alt in enumerate(altitudes)]
    )
    tables.track("😀", "bike", [Fix(0, altitude=-777), Fix(45, altitude=-777)])
    positions = [
        (10, 20),
        (None, 20),
        (10, None),
        (91, 20),
        (10, -181),
        (90, 180),
        (-90, -180),
        (0, 0),
    ]
    tables.track("A", "car", [Fix(7 * i, *pos) for i, pos in enumerate(positions)])
    tables.track(
        "A",
        "car",
        [Fix(CLOCK_CHANGE + s, lat=10 + s / 1e5) for s in (-60, 60, 1800, 3660)],
    )
    tables.track(
        "A",
        "boat",
        [Fix(10, -0.001, 179.999), Fix(130, 0.001, -179.998), Fix(200, 0, 179.9)],
    )
    for user, lat, lon in [
        ("b", None, 1.0),
        ("b", None, 1.0),
        ("c", None, 1.0),
        ("c", 1.0, None),
    ]:
        tables.track(
            user,
            "taxi",
            [Fix(DAY, lat, lon), Fix(DAY + 9, 0.0, -0.0 if user == "c" else 0.0)],
        )
    tables.points(
        tables.activity("b", "run", 7000, 7100), [Fix(7000), Fix(7050, lat=10.001)]
    )
    for week, user in enumerate("abc", start=2):
        route = [
            (0.005, 179.995),
            (None, 0),
            (-0.005, 180),
            (-0.005, -180),
            (0.005, 179.995),
        ]
        fixes = [
            Fix(7 * week * DAY + 99 * step, *pos) for step, pos in enumerate(route)
        ]
        tables.track(user, "boat", fixes)
    tables.points(None, [Fix(0), Fix(900), Fix(900, seq=0)])
    tables.points(999, [Fix(0), Fix(900, lat=11)])

    # Repeat one track with different seq ranges so that each anomaly lands on a block boundary.
    anomalous_fixes = [
        Fix(2 * DAY),
        Fix(2 * DAY + 20, lat=10.001, altitude=150),
        Fix(2 * DAY + 40, lat=10.5, altitude=-777),
        Fix(2 * DAY + 60, lat=10.002, altitude=170),
        Fix(2 * DAY + 500, lat=10.003, altitude=None),
        Fix(2 * DAY + 490, lat=10.004, altitude=190),
        Fix(2 * DAY + 990, lat=10.025, altitude=200),
    ]
    seq_ranges = [range(BLOCK_POINTS - shift, BLOCK_POINTS + 9) for shift in range(7)]
    seq_ranges += [range(0, 10**6, 10**5), range(2**31 - 7, 2**31)]
    for seqs in seq_ranges:
        tables.track(
            "é 50%",
            "train",
            [fix._replace(seq=seq) for fix, seq in zip(anomalous_fixes, seqs)],
        )


def _add_meetings(tables: Tables) -> None:
    positions = [(46.25, 63.75), (0, 180), (90, 0), (-90, 0), (0, 0)]
    for day, pos in enumerate(positions, start=3):
        # Rotate users per location. Gaps of 49.9 m and 30 s are meetings; 50.1 m or 31 s are not.
        users = (["a", "b", "c", "007", "7", None] * 2)[day - 3 :]
        for user, (east_m, lag_s) in zip(
            users, [(-20, 0), (29.9, 30), (-70.1, 0), (-20, -31), (500, 0), (0, 0)]
        ):
            start = day * DAY + MIDNIGHT - 10 + lag_s
            fixes = [
                Fix(start + s, *offset_position(*pos, 0, east_m))
                for s in (0, 0, 359, 719)
            ]
            tables.track(user, "walk", fixes)


def _add_track_files(tables: Tables) -> None:
    tables.listed("007", " a\t\r", "a", "", "7", "nobody", "B")
    tables.folder("only a folder")
    trip_lines = [data_line(0), data_line(30), data_line(60)]
    file_names = [
        "a.plt",
        "_b",
        ".c",
        "d.gz",
        "e [1] {2}*?.plt",
        "f%20+g.plt",
        "12:30.plt",
        "é😀#.PLT",
        "h\\i",
    ]
    for i, file_name in enumerate(file_names):
        tables.file(
            "new 50%",
            file_name,
            [data_line(100 * (i // 2)), data_line(5000)],
            day=i % 2,
        )
    tables.file("a", "sent again.plt", trip_lines)
    tables.file("_user", "t.plt", trip_lines, day=4)
    tables.file(
        "b",
        "padded.plt",
        ["", f" \t{data_line(300)}\r", " \r", data_line(0), data_line(180), ""],
    )
    numeric_cases = [
        ("", "", ""),
        (91, -181.5, 492.5),
        (0, "-0", -492.5),
        (1, 2, -776.6),
        (1, 2, "0.4999999999999999999"),
    ]
    tables.file(
        "b",
        "numbers.plt",
        [data_line(CLOCK_CHANGE + 60, *row) for row in numeric_cases],
    )
    tables.file(
        "b",
        "unused.plt",
        ['1,2,"  any\ttext,3,4,1000-01-01,00:00:00', "1,2,,3,4,9999-12-31,23:59:59"],
    )
    tables.file("007", "no lines", [], preamble=[], day=2)
    tables.file("007", "one blank line", [], preamble=[""], day=2)
    tables.file("007", "no data", ["", " "], day=2)
    tables.file("007", "largest", [data_line(s) for s in range(2500)] + [""], day=1)
    tables.file(
        "007", "too large", [data_line(s) for s in range(2500)] + ["junk"], day=1
    )
    valid_line = data_line(0)
    malformed_lines = [
        valid_line + ",extra",
        valid_line[:20],
        valid_line + valid_line,
        " " + valid_line,
        valid_line + "\u0085",
        *(
            data_line(0, lat=text)
            for text in ["1e3", "+1", ".5", "1.", "NaN", "1234567890", "١", "1 "]
        ),
        valid_line.replace("45292.5", ""),
        *(
            valid_line.replace("2024-01-01", date)
            for date in ["2023-02-29", "0999-01-01", "2024-1-1", "2024/01/01"]
        ),
        *(
            valid_line.replace("12:00:00", time)
            for time in ["24:00:00", "12:00:60", "12:00", "12:00:00Z"]
        ),
    ]
    tables.file("c", "malformed.plt", [valid_line, *malformed_lines], day=3)
    tables.file("c", "beside it.plt", trip_lines, day=3)


def _add_label_files(tables: Tables) -> None:
    tables.labels(
        "b",
        [label_line(300, 180, "Reversed"), label_line(5, 5, "m" * 255)],
        label_line(5, 5, "head"),
    )
    tables.labels(
        "7",
        [
            "1000/01/01 00:00:00\t9999/12/31 23:59:59\talways",
            label_line(300, 2000, "leg"),
        ],
    )
    tables.labels(
        "A",
        [
            label_line(-10, 0, "touches"),
            label_line(-10, -1, "misses"),
            label_line(9, 3, "back"),
        ],
    )
    tables.labels(
        "a",
        [
            label_line(0, 60, "walk"),
            "",
            label_line(0, 60, "bus\r").replace("/", "-", 1),
        ],
    )
    tables.labels(
        "new 50%",
        [
            label_line(0, 5000, " Vélo "),
            label_line(100, 5001, "a second off"),
            label_line(200, 5000, "m" * 256),
            label_line(300, 5000, ""),
            label_line(300, 5000, "four\tfields"),
            label_line(400, 5000, "no date").replace("01/01", "02/30"),
        ],
    )
