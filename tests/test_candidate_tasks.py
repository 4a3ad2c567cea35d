"""Tests for candidate search tasks, which are sized by symbol count because their output is much larger than their input."""

from barflow.jobs import training
from barflow.operators.frames import with_columns, aggregate_by
from tests.builders import TODAY, column, make_nonlinear_df


def test_symbols_per_task_are_limited_even_for_small_inputs(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(training, "SEARCHED_SYMBOLS_PER_TASK", 2, raising=False)
    workspace.processed.replace(
        make_nonlinear_df(spark, [f"S{i}" for i in range(24)], 110)
    )
    assert training.train_candidates(workspace, TODAY).count() == 24 * 90
    runs_df = with_columns(
        spark.read.parquet(workspace.runs.folders()[-1]), file="_metadata.file_path"
    )
    assert (
        max(
            column(
                aggregate_by(runs_df, ["file"], symbols="count(distinct symbol)"),
                "symbols",
            )
        )
        <= 6
    )


def test_champions_are_registered_without_reranking_candidates(
    spark, workspace, monkeypatch
):
    workspace.processed.replace(make_nonlinear_df(spark, "AB", 110))
    training.train_candidates(workspace, TODAY)
    original_register = training.register
    input_files = []
    monkeypatch.setattr(
        training,
        "register",
        lambda *args: input_files.extend(args[1].inputFiles())
        or original_register(*args),
    )
    assert column(training.choose_champions(workspace), "version") == [1, 1]
    assert input_files and not any(workspace.runs.path in file for file in input_files)
