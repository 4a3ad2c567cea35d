"""Tests for the pooled, recurrent and price-level models."""

from dataclasses import replace

import numpy as np
import pytest

from barflow.jobs import next_close, pooled_training
from barflow.models import linear, recurrent
from barflow.models.network import Network
from barflow.operators import scaling, sequences
from barflow.plans import datasets_sql, training_sql
from barflow.plans import training as plans
from barflow.settings import ALL_FEATURES, TARGETS, EarlyStoppingRule
from barflow.sources.bars_csv import write_bars_csv
from barflow.workspace import Workspace
from tests.builders import column, day, to_sorted_tuples
from tests.compare import assert_same_columns, assert_same_rows, run_duckdb_query

LOSS_WEIGHTS = [0.7, 0.21, 0.09]


def tensors(folder, split):
    """Return the exported feature windows (the pooled models' inputs) and their labels for one split."""
    rows = run_duckdb_query(
        folder,
        f"select * from ({datasets_sql.TRAINING_TENSORS}) where side = '{split}'",
    ).combine_chunks()
    windows = (
        rows["features"]
        .chunk(0)
        .flatten()
        .flatten()
        .to_numpy()
        .reshape(len(rows), 30, -1)
    )
    return windows, np.array(rows["targets"].to_pylist())


def compute_band_means(windows):
    return np.hstack(
        [windows[:, :-5].mean(axis=1), windows[:, -5:-1].mean(axis=1), windows[:, -1]]
    )


def test_early_stopping():
    early_stopping = linear.EarlyStopping(EarlyStoppingRule(patience=3, factor=0.999))
    assert [
        early_stopping.ends_at(loss) for loss in (1, 1, 0.9, 0.8995, 0.95, 0.95)
    ] == [False] * 5 + [True]


def test_ridge_solves_penalised_least_squares():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(500, 4))
    targets = rng.normal(size=(500, 3))
    weights = linear.solve_ridge(linear.moments(inputs, targets), LOSS_WEIGHTS)
    gradient = (inputs @ weights.T - targets).T @ inputs * np.c_[
        LOSS_WEIGHTS
    ] + linear.RIDGE_PENALTY * weights
    assert gradient == pytest.approx(0, abs=1e-9)


def test_pooled_model_forecasts_every_test_window(spark, tables):
    result = plans.pooled_forecaster(spark, tables).toArrow()
    assert_same_columns(
        result, run_duckdb_query(tables, training_sql.POOLED_TEST_LABELS)
    )
    assert np.isfinite(result["predicted"]).all()


def test_pooled_model_beats_per_symbol_training_mean(spark, sample, tmp_path):
    workspace = Workspace(spark, sample, tmp_path)
    forecasts_df = pooled_training.train_pooled(workspace).where("target = 'return_2'")
    mse_exprs = (
        f"avg(pow(({prediction} - actual) / target_scale[0], 2))"
        for prediction in ("predicted", "target_mean[0]")
    )
    _, scalers_df = pooled_training.load_model_family(workspace, "pooled")
    model_mse, baseline_mse = (
        forecasts_df.join(scalers_df, "symbol").selectExpr(*mse_exprs).first()
    )
    assert model_mse < 0.95 * baseline_mse


def test_saved_pooled_model_reproduces_holdout_forecast_for_latest_date(
    spark, awkward, tmp_path
):
    workspace = Workspace(spark, awkward, tmp_path)
    date_filter = f"date = '{day(-25)}'"
    holdout_df = pooled_training.train_pooled(workspace).where(
        f"{date_filter} and target = 'return_5'"
    )
    workspace.processed.replace(
        workspace.processed.read().where(date_filter.replace("=", "<="))
    )
    latest_forecasts = {
        row.symbol: row for row in pooled_training.forecast_pooled(workspace).collect()
    }
    expected = dict(to_sorted_tuples(holdout_df, "symbol", "predicted"))
    # Training skips days without a signal, but inference never uses a window with null features.
    expected["GAPS"] = None
    assert latest_forecasts["GAPS"].status == "null_feature"
    assert len(expected) > 1 and {
        symbol: latest_forecasts[symbol].return_5 for symbol in expected
    } == pytest.approx(expected)
    assert (latest_forecasts["STRAY"].status, latest_forecasts["STRAY"].return_5) == (
        "unscaled",
        None,
    )


def test_forecasting_requires_trained_model(workspace):
    with pytest.raises(LookupError, match="No recurrent model"):
        pooled_training.forecast_pooled(workspace, "recurrent")


def test_training_follows_early_stopping_rule_and_saves_best_epoch(
    spark, tables, tmp_path
):
    workspace = Workspace(spark, tables, tmp_path)
    history = pooled_training.train_by_epochs(workspace).toArrow().to_pandas()

    best_loss, wait_counts = history.val_loss[0], [0]
    for loss in history.val_loss[1:]:
        best_loss, wait_count = (
            (best_loss, wait_counts[-1] + 1) if loss > 0.999 * best_loss else (loss, 0)
        )
        wait_counts.append(wait_count)
    assert list(history.epoch) == list(
        range(1, wait_counts.index(10) + 2 if 10 in wait_counts else 101)
    )
    assert history.train_loss.iloc[-1] < history.train_loss[0]
    assert list(np.flatnonzero(history.is_best)) == [history.val_loss.argmin()]

    best_epoch = history[history.is_best].iloc[0]
    models_df, scalers_df = pooled_training.load_model_family(workspace, "by_epochs")
    weights = np.reshape(models_df.first().weights, (3, -1))
    train_errors, test_errors = (
        (compute_band_means(x) @ weights.T - y) ** 2
        for x, y in (tensors(tables, "train"), tensors(tables, "test"))
    )
    assert (best_epoch.train_windows, best_epoch.test_windows) == (
        len(train_errors),
        len(test_errors),
    )
    assert [best_epoch[f"{target}_test_loss"] for target in TARGETS] == pytest.approx(
        test_errors.mean(axis=0)
    )
    assert best_epoch.val_loss == pytest.approx(test_errors.mean(axis=0) @ LOSS_WEIGHTS)
    assert best_epoch.train_loss == pytest.approx(
        train_errors.mean(axis=0) @ LOSS_WEIGHTS / 3
    )

    metrics_df = workspace.metrics.read()
    assert column(metrics_df.where("name = 'val_loss'"), "value", "step") == list(
        history.val_loss
    )
    assert column(
        metrics_df.where("name = 'final_val_loss' and step = 0"), "value"
    ) == [best_epoch.val_loss]
    assert column(
        metrics_df.where("name = 'final_return_5_train_loss'"), "value"
    ) == pytest.approx([train_errors[:, 1].mean()])
    expected_scalers_df = scaling.fit_scalers(
        sequences.split_recent_history(workspace.processed.read()),
        ALL_FEATURES,
        TARGETS,
    )
    assert_same_rows(scalers_df, expected_scalers_df)


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(projection_size=3, hidden_size=6, num_layers=2, lr=0.1)
    weights = network.initial_weights(rng).astype(float) * 2
    windows = rng.normal(size=(5, len(ALL_FEATURES), 7))
    output_grad = rng.normal(size=(3, 7))

    def forward(params):
        return network.run(params.copy(), windows, np.random.default_rng(1))

    perturbations = np.eye(len(weights)) * 1e-6
    numeric_grad = [
        (
            (forward(weights + delta)[0] - forward(weights - delta)[0]) * output_grad
        ).sum()
        / 2e-6
        for delta in perturbations
    ]
    assert all(
        np.abs(block).max() > 1e-4
        for block in network.matrices(np.array(numeric_grad)).values()
    )
    assert forward(weights)[1](output_grad) == pytest.approx(numeric_grad, abs=1e-7)


def test_recurrent_training_beats_baseline_and_saves_best_weights(
    spark, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(recurrent, "_AVERAGED_AT_ONCE", 1000)
    workspace = Workspace(spark, sample, tmp_path)
    networks = [Network(8, 8, 1, 0.01), Network(16, 8, 1, 0.01)]
    history_df = pooled_training.train_recurrent(
        workspace, networks, recurrent.TrainingConfig(max_epochs=4, symbols_per_task=8)
    )
    best_epochs = {
        row.projection_size: row for row in history_df.where("is_best").collect()
    }
    windows, labels = tensors(sample, "test")
    models = pooled_training.load_model_family(workspace, "recurrent")[0].collect()
    assert len(models) == 2
    for model in models:
        network = Network(
            model.projection_size, model.hidden_size, model.num_layers, model.lr
        )
        loss = ((network.apply(np.array(model.weights), windows) - labels) ** 2).mean(
            axis=0
        ) @ LOSS_WEIGHTS
        assert best_epochs[model.projection_size].val_loss == pytest.approx(
            loss, rel=1e-4
        )
        assert best_epochs[model.projection_size].train_windows == len(
            tensors(sample, "train")[1]
        )
        assert loss < (labels**2).mean(axis=0) @ LOSS_WEIGHTS
    forecasts = column(
        pooled_training.forecast_pooled(workspace, "recurrent").where("status = 'ok'"),
        "return_2",
    )
    assert forecasts and np.abs(forecasts).max() < 0.5


def test_recurrent_plan_searches_full_grid_with_early_stopping(
    spark, awkward, monkeypatch
):
    searches = []
    monkeypatch.setattr(
        recurrent.GridSearch, "run", lambda search: searches.append(search)
    )
    plans.recurrent_forecaster(spark, awkward)
    (search,) = searches
    assert (
        len(set(search.networks)) == 54
        and Network(128, 256, 4, 0.0005) in search.networks
    )
    assert (search.training.max_epochs, search.training.stop) == (
        100,
        EarlyStoppingRule(patience=10, factor=0.999),
    )


def test_grid_search_resumes_from_checkpoint_and_trains_until_early_stopping(
    spark, awkward, tmp_path, monkeypatch
):
    networks = [Network(4, 4, 1, 0.01), Network(4, 4, 2, 0.1)]
    config = recurrent.TrainingConfig(stop=EarlyStoppingRule(2, factor=0))
    reference_workspace, resumed_workspace = (
        Workspace(spark, awkward, tmp_path / name) for name in ("unbroken", "stopped")
    )
    expected_df = pooled_training.train_recurrent(reference_workspace, networks, config)
    assert to_sorted_tuples(expected_df, "num_layers", "epoch") == [
        (layers, epoch) for layers in (1, 2) for epoch in (1, 2, 3)
    ]

    pooled_training.train_recurrent(
        resumed_workspace, networks, replace(config, max_epochs=1)
    )
    epochs = []
    original_run_epoch = recurrent.GridSearch._run_epoch
    monkeypatch.setattr(
        recurrent.GridSearch,
        "_run_epoch",
        lambda *args: epochs.append(args[1]) or original_run_epoch(*args),
    )
    assert_same_rows(
        pooled_training.train_recurrent(resumed_workspace, networks, config),
        expected_df,
    )
    assert epochs == [2, 3]
    assert_same_rows(
        resumed_workspace.metrics.read(), reference_workspace.metrics.read()
    )


def test_price_model_beats_constant_baseline_on_validation_windows(spark, tables):
    result = plans.next_close_validation(spark, tables).toArrow()
    assert_same_columns(
        result, run_duckdb_query(tables, training_sql.NEXT_CLOSE_BASELINES)
    )
    symbol_metrics = (
        result.to_pandas()
        .eval("error = (predicted - label) ** 2")
        .drop(columns="date")
        .groupby("symbol")
        .mean()
    )
    assert list(symbol_metrics.val_rmse) == pytest.approx(
        list(np.sqrt(symbol_metrics.error))
    )
    assert (symbol_metrics.val_rmse < symbol_metrics.baseline_rmse).mean() >= 0.5


def test_final_price_model_fits_all_samples(spark, tables):
    result = plans.next_close_final_fit(spark, tables).toArrow()
    assert_same_columns(
        result, run_duckdb_query(tables, training_sql.FINAL_FIT_BASELINES)
    )
    assert np.less(result["train_loss"], result["baseline_loss"]).mean() > 0.9


def test_saved_price_model_reproduces_forecasts(spark, awkward, tmp_path):
    workspace = Workspace(spark, awkward, tmp_path / "workspace")
    write_bars_csv(
        workspace.prices.read().where("symbol = 'AAA.X'"), str(tmp_path / "csv")
    )
    forecasts_df = next_close.run_next_close_experiment(
        workspace, str(tmp_path / "csv")
    )
    model = workspace.table("next_close/validated", ["symbol"]).read().first()
    query = f"select * from ({datasets_sql.NEXT_CLOSE_WINDOWS}) where symbol = 'AAA.X' and side = 'val' order by date"
    windows = np.array(run_duckdb_query(awkward, query)["features"].to_pylist())
    expected = (
        model.label_mean
        + model.label_scale * compute_band_means(windows) @ model.band_weights
    )
    assert column(forecasts_df, "predicted", "date") == pytest.approx(expected)
    assert model.val.loss == pytest.approx(min(model.val_losses))
    assert (
        column(workspace.metrics.read().where("name = 'val_loss'"), "value", "step")
        == model.val_losses
    )
