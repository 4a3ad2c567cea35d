"""Tests for the command-line interface."""

import inspect

import pytest

from barflow import cli
from tests.builders import (
    TODAY,
    bars,
    column,
    make_price_record,
    make_instrument,
    append_input_files,
    add_row_numbers,
    to_sorted_tuples,
)


@pytest.fixture
def run(spark, workspace, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    path_args = ["--inputs", workspace.inputs.folder, "--workspace", workspace.root]
    return lambda *args: cli.main([*map(str, args), *path_args])


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_command_options_match_job_signature(name, capsys):
    job, options = cli.COMMANDS[name]
    inspect.signature(job).bind("workspace", **dict.fromkeys(options))
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert "--inputs" in capsys.readouterr().out


def test_jobs_share_data_through_workspace(spark, workspace, run, tmp_path, capsys):
    append_input_files(
        workspace,
        instruments=[make_instrument("A")],
        price_feed=add_row_numbers([make_price_record("A", -2, 7.0)]),
    )
    run("update-data")
    assert "rows_added" in capsys.readouterr().out
    append_input_files(
        workspace,
        price_feed=add_row_numbers([make_price_record("A", -5, 6.0)], start=2),
    )
    run("stream", "--name", "prices")
    run("compact")
    assert capsys.readouterr().out.count("/part=202606") == 2
    run("process-data", "--output", tmp_path / "out")
    assert column(spark.read.parquet(str(tmp_path / "out")), "close") == [6.0, 7.0]


def test_options_are_passed_to_job(workspace, run, tmp_path):
    lines = [
        ",".join(map(str, bar.values()))
        for bar in bars("A", [5.0 + i % 9 for i in range(60)])
    ]
    (tmp_path / "bars.csv").write_text(
        "\n".join(["symbol,date,open,high,low,close,volume", *lines])
    )
    run(
        "next-close",
        "--csv-path",
        tmp_path / "bars.csv",
        "--final",
        "--seq-len",
        10,
        "--max-epochs",
        3,
    )
    models_df = workspace.table("next_close/final", ["symbol"]).read()
    assert to_sorted_tuples(models_df, "seq_len", "best_epoch") == [(10, 3)]


def test_report_runs_plan_by_name(workspace, run, capsys):
    append_input_files(workspace, instruments=[make_instrument("A", -3)])
    run(
        "report",
        "--plan",
        "ingest.wire_fetch_plan",
        "--run-date",
        TODAY.replace(day=20),
    )
    assert "2026-06-19" in capsys.readouterr().out
