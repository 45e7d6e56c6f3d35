"""Tests for running jobs, streams and queries from the command line."""

import pytest

from tallyframe import cli
from tests.support import InputTables, write_parquet, write_text, read_output_lines


def run(spark, *args):
    cli.main([str(arg) for arg in args], spark)


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_commands():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"tallyframe {name}" in capsys.readouterr().out


def test_job_accepts_list_numeric_and_flag_options(spark, tmp_path):
    options = "--prices 2 3.5 --cash 14 --max-error 1 --positive --result".split()
    run(spark, "allocate-budget", *options, tmp_path / "out")
    assert sorted(read_output_lines(tmp_path / "out")) == [
        "2\t3",
        "3\t2",
        "4\t2",
        "5\t1",
    ]


def test_result_is_printed_unless_saved(spark, tmp_path, capsys):
    holdings_path = write_text(tmp_path / "holdings.tsv", ["3"])
    run(spark, "rank-holdings", "--holdings", holdings_path, "--matrix", "[[0.5]]")
    assert "4.5" in capsys.readouterr().out

    InputTables.build(
        spark, tmp_path, dashboards=[("a", "ads"), ("b", "ads"), ("c", "search")]
    )
    run(
        spark, "top-teams", "--data-dir", tmp_path, "--k", 1, "--save", tmp_path / "top"
    )
    assert spark.read.parquet(str(tmp_path / "top")).collect() == [(1, "ads", 2)]


def test_stream_processes_available_input(spark, tmp_path, capsys):
    write_parquet(
        tmp_path / "inbox/1.parquet", "key_arrivals", [(5, None, None, 0)] * 1234
    )
    run(
        spark,
        "start-sketch",
        "--inbox",
        tmp_path / "inbox",
        "--store",
        tmp_path / "store",
    )
    run(spark, "current-sketch", "--store", tmp_path / "store")
    assert capsys.readouterr().out.count("1234") == 3
