from pathlib import Path

import pytest

from ringback import cli
from tests.tables import make_call


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_job_has_help(capsys):
    jobs = cli.find_jobs()
    assert {
        "count_repeat_calls",
        "load_extract_folder",
        "stream_repeat_flags",
    } <= jobs.keys()
    parser = cli.build_parser()
    for name in jobs:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "tables_dir" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.find_jobs() if f"`{name}`" not in readme] == []


def test_options_are_passed_to_job(spark, make_tables, tmp_path):
    tables_dir = make_tables(call_events=[make_call(0, 1, 2), make_call(50, 2, 1)])
    output_path = str(tmp_path / "sweep")
    assert (
        cli.main(
            [
                "repeat_interval_sweep",
                tables_dir,
                "--intervals",
                "50",
                "51",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    sweep_rows = spark.read.parquet(output_path).collect()
    assert {row.interval_seconds: row.repeats for row in sweep_rows} == {50: 0, 51: 1}


def test_show_zero_prints_only_the_count(make_tables, capsys):
    tables_dir = make_tables(call_events=[make_call(0, 1, 2), make_call(50, 2, 1)])
    cli.main(["count_repeat_calls", tables_dir, "--exact-pairs", "--show", "0"])
    assert capsys.readouterr().out == "1\n"


def test_non_numeric_interval_is_rejected():
    with pytest.raises(SystemExit, match="2"):
        cli.main(["count_repeat_calls", "tables", "--interval-seconds", "30m"])


def test_empty_capture_folder_returns_no_captures_exit_code(empty_tables):
    assert cli.main(["ingest_captures", empty_tables]) == cli.EXIT_NO_CAPTURES
