"""Tests for per-symbol model training and the model registry lifecycle."""

import json

import numpy as np
import pytest

from barflow.functions.horizons import horizon_weights
from barflow.jobs import cycle, monitoring, training
from barflow.models import serving
from barflow.operators import registry
from barflow.operators.run_settings import PARAM_TYPES, parse_run_params
from barflow.plans import training as plans
from barflow.plans import training_sql
from barflow.settings import ALL_FEATURES, TARGETS
from barflow.workspace import Workspace
from tests.builders import (
    TODAY,
    bars,
    column,
    day,
    make_instrument,
    append_input_files,
    to_sorted_tuples,
)
from tests.compare import assert_same_columns, assert_same_rows, run_duckdb_query


def test_horizon_weights():
    assert horizon_weights(0.7) == pytest.approx([0.7, 0.21, 0.09])


def test_candidates_train_on_expected_windows_and_outperform_baseline(spark, tables):
    result = plans.train_candidates(spark, tables).toArrow()
    assert_same_columns(
        result, run_duckdb_query(tables, training_sql.CANDIDATE_BASELINES)
    )
    losses = result.to_pandas()
    assert (
        np.isfinite(losses.val_loss).all()
        and (losses.train_loss <= losses.baseline_loss + 1e-12).all()
    )
    assert losses.train_loss.mean() < losses.baseline_loss.mean()


def test_production_models_are_registered_once(spark, tables, tmp_path):
    workspace = Workspace(spark, tables, tmp_path)
    result = training.train_production(workspace, TODAY).toArrow()
    assert_same_columns(
        result, run_duckdb_query(tables, training_sql.PRODUCTION_BASELINES)
    )
    errors = result.to_pandas()
    assert (
        np.isfinite(errors.train_mse).all()
        and (errors.train_mse < errors.baseline_mse).mean() > 0.5
    )

    registry_df = workspace.registry.read()
    production_versions = dict(
        to_sorted_tuples(
            registry.resolve_aliases(registry_df, ["production"]), "symbol", "version"
        )
    )
    assert all(
        production_versions[row.symbol] == row.new_version
        for row in errors.itertuples()
    )
    assert_same_rows(training.train_production(workspace, TODAY), result)
    assert_same_rows(workspace.registry.read(), registry_df)


def test_challengers_are_registered_only_if_better_and_only_once(
    spark, tables, tmp_path
):
    workspace = Workspace(spark, tables, tmp_path)
    result = training.retrain_challenger(workspace, TODAY).toArrow()
    assert_same_columns(result, run_duckdb_query(tables, training_sql.INCUMBENT_LOSSES))
    assert np.isfinite(result["new_loss"]).all() and np.mean(result["train_loss"]) < 1

    registry_df = workspace.registry.read()
    metrics_df = workspace.metrics.read()
    next_versions = dict(
        run_duckdb_query(tables, training_sql.NEXT_VERSIONS).to_pandas().to_numpy()
    )
    versions = {
        (row.symbol, row.version): row
        for row in registry.model_versions(registry_df).collect()
    }
    losses = dict(
        to_sorted_tuples(
            metrics_df.where("name = 'final_return_2_test_loss'"), "run_id", "value"
        )
    )
    eval_configs = dict(
        to_sorted_tuples(
            workspace.runs.read().where("experiment = 'evaluation'"), "run_id", "config"
        )
    )
    for row in result.to_pylist():
        incumbent = versions[row["symbol"], row["old_version"]]
        challenger = versions.get((row["symbol"], next_versions[row["symbol"]]))
        assert losses[incumbent.last_evaluated_run] == row["old_loss"]
        assert json.loads(eval_configs[incumbent.last_evaluated_run])[
            "data_version"
        ].endswith(f"_{row['end_date']:%Y%m%d}")
        assert (
            row["promoted"]
            == (row["new_loss"] < row["old_loss"])
            == (challenger is not None)
        )
        assert row["new_version"] == (challenger and challenger.version)
        assert challenger is None or (
            challenger.aliases == ["challenger"]
            and losses[challenger.run_id] == row["new_loss"]
        )

    assert_same_rows(training.retrain_challenger(workspace, TODAY), result)
    assert_same_rows(workspace.registry.read(), registry_df)
    assert_same_rows(workspace.metrics.read(), metrics_df)


def test_retrained_run_inherits_champion_settings_in_params_and_config(
    spark, sample, tmp_path
):
    workspace = Workspace(spark, sample, tmp_path)
    champion_params_df = parse_run_params(
        serving.get_models_by_alias(
            workspace.registry.read(), workspace.runs.read(), "Champion"
        )
    )
    training.train_production(workspace, TODAY)
    runs_df = workspace.runs.written_since(0)
    inherited_cols = [
        "symbol",
        "feature_columns",
        "seq_len",
        "hidden_size",
        "lr",
        "weight_decay",
    ]
    expected_df = (
        champion_params_df.join(runs_df, "symbol", "left_semi")
        .select(*inherited_cols)
        .dropna()
    )
    assert expected_df.count() > 10
    assert_same_rows(
        parse_run_params(runs_df)
        .join(expected_df, "symbol", "left_semi")
        .select(*inherited_cols),
        expected_df,
    )
    params_only_df = runs_df.selectExpr("run_id", "params", "string(null) as config")
    assert_same_rows(
        *(
            parse_run_params(df).select("run_id", *PARAM_TYPES)
            for df in (runs_df, params_only_df)
        )
    )


def test_end_to_end_from_bars_to_monitored_production_model(workspace):
    closes = list(50 + np.random.default_rng(0).normal(size=260).cumsum())
    append_input_files(
        workspace,
        instruments=[make_instrument("A"), make_instrument("B")],
        daily_bars=bars("A", closes) + bars("B", [1.0]),
    )

    candidates_df = training.train_candidates(workspace, TODAY)
    (champion,) = training.choose_champions(workspace).collect()
    training.train_production(workspace, TODAY)

    assert candidates_df.count() == 90 and champion.version == 1
    test_losses_df = workspace.metrics.read().where("name = 'return_2_test_loss'")
    assert champion.return_2_test_loss == min(column(test_losses_df, "value"))
    forecasts_df = monitoring.forecast_latest(workspace)
    assert to_sorted_tuples(forecasts_df, "symbol", "version", "status") == [
        ("A", 2, "ok"),
        ("B", None, "no_model"),
    ]

    summary_df = monitoring.monitor_production(workspace, TODAY)
    assert to_sorted_tuples(summary_df, "target", "samples", "last_date") == [
        ("return_2", 12, day(-3)),
        ("return_5", 9, day(-6)),
    ]
    assert to_sorted_tuples(
        workspace.table("monitor/unserved", ["symbol"]).read(), "symbol", "fault"
    ) == [("B", "no_model")]
    monitoring.monitor_production(workspace, TODAY)
    eval_metrics_df = workspace.metrics.read().where(
        f"run_id = 'evaluation_{TODAY}_A_v2'"
    )
    assert eval_metrics_df.count() == (12 + 9) * 5 + 2 * 2
    assert max(column(eval_metrics_df, "step")) == 1_781_308_800
    assert column(
        workspace.runs.read().where("experiment = 'evaluation'"), "run_id"
    ) == [f"evaluation_{TODAY}_A_v2"]


def test_monitor_scores_only_windows_after_training_period(spark, sample, tmp_path):
    workspace = Workspace(spark, sample, tmp_path)
    processed_df = workspace.processed.read()
    models_df = serving.get_models_by_alias(
        workspace.registry.read(), workspace.runs.read()
    )
    all_forecasts_df = serving.forecast(processed_df, models_df)
    assert_same_rows(
        serving.forecast_since_training(processed_df, models_df),
        all_forecasts_df.where("after_training"),
    )


def test_champion_comes_from_latest_search_and_alias_can_revert(workspace):
    price_changes = np.random.default_rng(0).normal(size=300) * np.where(
        np.arange(300) < 200, 0.2, 2
    )
    append_input_files(
        workspace, daily_bars=bars("A", list(90 + price_changes.cumsum()))
    )
    history_df = workspace.prices.read()
    for last_day, version in [(-120, 1), (-1, 2), (-120, 1)]:
        workspace.prices.replace(history_df.where(f"date <= '{day(last_day)}'"))
        candidates_df = training.train_candidates(workspace, TODAY)
        (champion,) = training.choose_champions(workspace).collect()
        assert (
            champion.val_loss in column(candidates_df, "val_loss")
            and champion.version == version
        )
        champion_alias_df = registry.resolve_aliases(
            workspace.registry.read(), ["champion"]
        )
        assert to_sorted_tuples(champion_alias_df, "version", "run_id") == [
            (version, champion.run_id)
        ]


def test_evaluations_are_recorded_and_tagged_once(spark, sample, tmp_path):
    workspace = Workspace(spark, sample, tmp_path)
    result = (
        monitoring.evaluate_models(workspace, TODAY)
        .where("target = 'return_5'")
        .collect()
    )
    stored_dfs = [
        table.read()
        for table in (workspace.runs, workspace.metrics, workspace.registry)
    ]
    eval_configs = {
        row.run_id: json.loads(row.config)
        for row in stored_dfs[0].where("experiment = 'evaluation'").collect()
    }
    losses = dict(
        to_sorted_tuples(
            stored_dfs[1].where("name = 'final_return_5_test_loss'"), "run_id", "value"
        )
    )
    assert sorted(
        (*config.values(), losses[run_id]) for run_id, config in eval_configs.items()
    ) == sorted(
        (
            row.symbol,
            row.version,
            "post_deployment_test",
            row.data_version,
            row.alias,
            row.test_loss,
        )
        for row in result
    )
    tags = {
        (row.symbol, row.version): row.last_evaluated_run
        for row in registry.model_versions(stored_dfs[2]).collect()
    }
    assert all(
        eval_configs[tags[row.symbol, row.version]]["evaluated_version"] == row.version
        for row in result
    )
    assert (
        stored_dfs[2].count()
        == stored_dfs[2].select("symbol", "log_seq").distinct().count()
    )
    unserved = to_sorted_tuples(
        workspace.table("evaluation/unserved", ["symbol"]).read(), "symbol", "alias"
    )
    assert unserved and not set(unserved) & {(row.symbol, row.alias) for row in result}

    monitoring.evaluate_models(workspace, TODAY)
    rerun_dfs = [
        table.read()
        for table in (workspace.runs, workspace.metrics, workspace.registry)
    ]
    assert [df.count() for df in rerun_dfs] == [df.count() for df in stored_dfs]


def test_first_deployment_starts_from_empty_registry_and_is_idempotent(
    spark, awkward, tmp_path
):
    workspace = Workspace(spark, awkward, tmp_path)
    result = cycle.first_deployment(workspace, TODAY, retry_seconds=0).toArrow()
    assert_same_columns(
        result,
        run_duckdb_query(awkward, training_sql.CYCLE_COUNTS).select(
            ["symbol", "processed_rows"]
        ),
    )
    registry_df = workspace.registry.read()
    runs_df = workspace.runs.read()
    registered_df = registry.model_versions(registry_df).join(
        runs_df, ["symbol", "run_id"]
    )
    versions = {(row.symbol, *row.aliases): row for row in registered_df.collect()}
    deployed = [row for row in result.to_pylist() if row["candidates"]]
    assert 0 < 2 * len(deployed) == len(versions) and result[
        "train_mse"
    ].null_count == len(result) - len(deployed)
    for row in deployed:
        champion = versions[row["symbol"], "champion"]
        production = versions[row["symbol"], "production"]
        assert (
            (row["champion_version"], row["production_version"])
            == (champion.version, production.version)
            == (1, 2)
        )
        assert (production.bundle.features, production.bundle.seq_len) == (
            champion.bundle.features,
            row["seq_len"],
        )
        period = f"{champion.fit.start_date:%Y%m%d}_{champion.bundle.end_date:%Y%m%d}"
        dataset_name = f"{row['symbol'].lower()}_train_dataset_{period}"
        assert (
            row["dataset_name"]
            == json.loads(champion.config)["dataset_name"]
            == dataset_name
        )
    assert (
        workspace.metrics.read()
        .where("step = 0 and name = 'final_return_14_train_loss'")
        .count()
        == runs_df.count()
    )

    assert_same_rows(cycle.first_deployment(workspace, TODAY, retry_seconds=0), result)
    assert_same_rows(workspace.registry.read(), registry_df)
    assert workspace.runs.read().count() == runs_df.count()


@pytest.mark.parametrize("seq_len", [1, 3, 30])
def test_reloaded_model_reproduces_recorded_metrics(spark, awkward, tmp_path, seq_len):
    workspace = Workspace(spark, awkward, tmp_path)
    forecasts_pdf = (
        training.train_symbol_forecasters(workspace, TODAY, seq_len)
        .toArrow()
        .to_pandas()
    )
    errors = forecasts_pdf.eval("mae = abs(predicted - actual)").eval("mse = mae ** 2")
    errors = errors.assign(direction=(errors.predicted > 0) == (errors.actual > 0))
    errors = errors.groupby(["symbol", "side", "target"])[
        ["mae", "mse", "direction"]
    ].mean()
    runs = workspace.runs.written_since(0).collect()
    assert len(runs) > 3
    for run in runs:
        config = json.loads(run.config)
        assert config["feature_columns"] == list(ALL_FEATURES)
        assert (
            config["run_name"]
            == f"all_features_{run.symbol.lower()}_banded_linear_{run.bundle.end_date:%Y%m%d}"
        )
        train, test = (
            errors.loc[run.symbol, split].loc[list(TARGETS)]
            for split in ("train", "test")
        )
        variances = np.square(run.bundle.target_scale)
        assert list(train.mse / variances) == pytest.approx(run.fit.train.loss)
        assert list(test.mse / variances) == pytest.approx(run.fit.test.loss)
        assert [*test.mae, *test.direction] == pytest.approx(
            [*run.fit.test.mae, *run.fit.test.direction]
        )


def test_symbol_forecasters_cover_all_windows_and_outperform_baseline(spark, tables):
    result = plans.symbol_forecasters(spark, tables).toArrow()
    assert_same_columns(
        result, run_duckdb_query(tables, training_sql.SYMBOL_WINDOW_LABELS)
    )
    train_pdf = (
        result.to_pandas()
        .query("side == 'train'")
        .eval("error = (predicted - actual) ** 2")
    )
    groups = train_pdf.groupby(["symbol", "target"])
    assert (groups.error.mean() < groups.actual.var(ddof=0)).mean() > 0.5


def test_test_rows_and_other_symbols_do_not_leak_into_forecasts(
    spark, awkward, tmp_path
):
    workspace = Workspace(spark, awkward, tmp_path)

    def compute_early_forecasts():
        forecasts_df = training.train_symbol_forecasters(workspace, TODAY)
        return (
            forecasts_df.where(f"symbol = 'AAA.X' and date < '{day(-50)}'")
            .drop("actual")
            .toArrow()
        )

    before = compute_early_forecasts()
    perturbed_close_expr = f"if(symbol <> 'AAA.X' or date >= '{day(-50)}', close * (2 + day(date)), close) as close"
    workspace.prices.replace(
        workspace.prices.read().selectExpr("* except (close)", perturbed_close_expr)
    )
    assert set(before["side"].to_pylist()) == {"train", "test"}
    assert_same_rows(compute_early_forecasts(), before)


def test_retraining_cycle_stages_read_upstream_outputs(spark, tables):
    result = plans.retraining_cycle(spark, tables).toArrow()
    assert_same_columns(result, run_duckdb_query(tables, training_sql.CYCLE_COUNTS))
    for row in result.to_pylist():
        assert row["promoted"] == (
            row["end_date"] and row["new_loss"] < row["old_loss"]
        )


@pytest.mark.parametrize(
    "job", [monitoring.log_production_forecasts, monitoring.publish_best_epochs]
)
def test_metric_logging_is_idempotent(spark, awkward, tmp_path, job):
    workspace = Workspace(spark, awkward, tmp_path)
    logged_count = job(workspace).count()
    job(workspace)
    assert workspace.metrics.read().count() == logged_count > 0
