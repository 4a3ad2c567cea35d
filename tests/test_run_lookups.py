"""Tests that looking up a few runs or their metrics does not shuffle the data of every candidate run."""

from pyspark.sql import DataFrame

from barflow.models import serving
from barflow.models.run_records import RUNS_SCHEMA
from barflow.sources.inputs import empty_table
from tests.builders import column, create_input_df, add_row_numbers, to_sorted_tuples
from tests.compare import shuffled

NUM_STORED_RUNS = 5000


def runs(spark, start_id: int = 0, status: str = "FINISHED") -> DataFrame:
    df = spark.range(start_id, NUM_STORED_RUNS).selectExpr(
        "'A' as symbol", "string(id) as run_id", f"'{status}' as status"
    )
    return df.unionByName(empty_table(spark, RUNS_SCHEMA), allowMissingColumns=True)


def test_model_alias_lookup_shuffles_only_registered_runs(spark, workspace):
    workspace.runs.upsert(runs(spark, status="RUNNING"))
    workspace.runs.upsert(runs(spark))
    events = [
        {"action": "register", "run_id": "7"},
        {"action": "alias", "name": "production"},
    ]
    log_df = create_input_df(
        spark,
        "registry_log",
        add_row_numbers(
            [{"symbol": "A", "version": 1} | event for event in events], "log_seq"
        ),
    )
    models_df = serving.get_models_by_alias(log_df, workspace.registered_runs(log_df))
    assert (
        to_sorted_tuples(models_df, "run_id", "status") == [("7", "FINISHED")]
        and shuffled(models_df, "shuffleRecordsWritten") < 100
    )


def test_logging_metrics_does_not_shuffle_metrics_of_other_runs(
    spark, workspace, monkeypatch
):
    def make_metrics_df(start: int, end: int) -> DataFrame:
        exprs = (
            "string(id) as run_id",
            "'A' as symbol",
            "0L as step",
            "'loss' as name",
            "1D as value",
        )
        return spark.range(start, end).selectExpr(*exprs)

    workspace.metrics.append(make_metrics_df(0, NUM_STORED_RUNS))
    original_absent = workspace.metrics.absent
    compared_dfs = []
    monkeypatch.setattr(
        workspace.metrics,
        "absent",
        lambda new_df, existing_df: compared_dfs.append(existing_df)
        or original_absent(new_df, existing_df),
    )
    assert column(
        workspace.metrics.insert_missing(
            make_metrics_df(NUM_STORED_RUNS - 1, NUM_STORED_RUNS + 1)
        ),
        "run_id",
    ) == [str(NUM_STORED_RUNS)]
    assert [df.count() for df in compared_dfs] == [1]


def test_latest_upsert_rows_are_read_without_join(spark, workspace, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    workspace.runs.replace(runs(spark, NUM_STORED_RUNS - 1, "RUNNING"))
    workspace.runs.upsert(runs(spark))
    assert column(workspace.runs.read(), "status") == ["FINISHED"] * NUM_STORED_RUNS
    # The upserted keys are still shuffled to group them and then to join them against the earlier rows.
    assert (
        shuffled(workspace.runs.read(), "shuffleRecordsWritten")
        <= 2 * NUM_STORED_RUNS + 1
    )
