"""End-to-end CLI tests, from raw input files to printed results."""

import pytest

from tests.rows import PREAMBLE, Fix, Tables, data_line, label_line
from wayfold.cli import main

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def root(tmp_path):
    user_dir = tmp_path / "raw/Data/007"
    (user_dir / "Trajectory").mkdir(parents=True)
    (tmp_path / "raw/labeled_ids.txt").write_text("007\n")
    (user_dir / "labels.txt").write_text(f"header\n{label_line(0, 60, 'Bus')}\n")
    (user_dir / "Trajectory/trip.plt").write_text(
        "\n".join([*PREAMBLE, data_line(0), data_line(60)])
    )
    return str(tmp_path / "raw")


def test_load_then_analyse(root, tmp_path, capsys):
    data_dir = str(tmp_path / "data")
    assert main(["load", root, data_dir]) == 0
    assert "|trackpoints|2" in capsys.readouterr().out
    assert main(["analyse", "4", data_dir]) == 0
    assert "|007" in capsys.readouterr().out
    assert main(["run", "bus_users", data_dir, "mode=tram"]) == 0
    assert "|007" not in capsys.readouterr().out
    assert main(["load", root, data_dir]) == 1
    assert "already holds" in capsys.readouterr().err


def test_verify_then_erase(root, tmp_path, capsys):
    data_dir = str(tmp_path / "data")
    erased_dir = str(tmp_path / "erased")
    (tmp_path / "leaving.txt").write_text("007\n")
    assert main(["load", root, data_dir]) == main(["verify", root, data_dir]) == 0
    assert "trip.plt" not in capsys.readouterr().out
    assert main(["erase", data_dir, str(tmp_path / "leaving.txt"), erased_dir]) == 0
    assert main(["verify", root, erased_dir]) == 0
    assert "not_stored" in capsys.readouterr().out


def test_load_daily_populates_users(root, tmp_path, capsys):
    assert main(["load-daily", "--strict", root, str(tmp_path / "data")]) == 0
    assert "|track_users|1" in capsys.readouterr().out


def test_catch_up_loads_files_listed_in_inbox(root, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    command = ["catch-up", root, str(tmp_path / "data"), "--inbox", str(inbox)]
    assert main(command) == 0
    assert "|trackpoints|0" in capsys.readouterr().out
    (inbox / "monday.txt").write_text("Data/007/Trajectory/trip.plt\n")
    assert main(command) == 0
    assert "|trackpoints|2" in capsys.readouterr().out


def test_option_type_is_inferred_from_default(spark, tmp_path):
    tables = Tables()
    tables.track("a", None, [Fix(0)])
    tables.track("b", None, [Fix(45)])
    data_dir = tables.write(tmp_path)
    output = str(tmp_path / "count")
    assert (
        main(
            [
                "run",
                "close_user_count",
                data_dir,
                "closeness=2.5,45",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output).collect() == [(2,)]


@pytest.mark.parametrize(
    "command", [["run", "no_such_job", "."], ["run", "bus_users", ".", "colour=red"]]
)
def test_reports_unknown_job_or_option(command, capsys):
    assert main(command) == 1
    assert capsys.readouterr().err.startswith("error: ")


def test_rejects_unknown_analysis(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["analyse", "13", ".", "--output", str(tmp_path)])
    assert "invalid choice" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "The users who have taken a bus" in capsys.readouterr().out
