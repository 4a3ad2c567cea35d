"""Price-level experiment: validate a model that predicts a future close, then fit it on the full dataset."""

from pyspark.sql import DataFrame

from barflow.models.price_level import (
    PriceTrainingConfig,
    fit_price_models,
    get_validation_forecasts,
)
from barflow.operators.features import build_extended_features
from barflow.operators.frames import with_columns
from barflow.operators.metric_log import build_metric_rows
from barflow.operators.next_close import split_and_label
from barflow.settings import TEST_FRACTION
from barflow.sources.bars_csv import read_bars_csv
from barflow.workspace import Workspace

_SETTING_NAMES = ("seq_len", "max_epochs", "patience")


def run_next_close_experiment(
    workspace: Workspace,
    csv_path: str,
    symbol: str | None = None,
    final: bool = False,
    training: PriceTrainingConfig = PriceTrainingConfig(),
) -> DataFrame:
    """Validate the price-level model on bars from CSV files or, if ``final`` is set, fit it on all bars."""
    run_stage = fit_final if final else validate
    return run_stage(
        workspace, read_bars_csv(workspace.spark, csv_path, symbol), training
    )


def validate(
    workspace: Workspace,
    bars: DataFrame,
    training: PriceTrainingConfig = PriceTrainingConfig(),
) -> DataFrame:
    """Train on each symbol's older windows, and return the selected model's forecasts for the newer validation windows."""
    return get_validation_forecasts(
        _train_and_save(workspace, "validated", bars, TEST_FRACTION, training)
    )


def fit_final(
    workspace: Workspace,
    bars: DataFrame,
    training: PriceTrainingConfig = PriceTrainingConfig(),
) -> DataFrame:
    """Train on each symbol's full history, and return the training loss and the loss of a constant baseline."""
    return _train_and_save(workspace, "final", bars, 0, training).selectExpr(
        "symbol",
        "train.samples as total_samples",
        "train.last_date",
        "pow(train.label_std, 2) as baseline_loss",
        "train.loss as train_loss",
    )


def _train_and_save(
    workspace: Workspace,
    stage: str,
    bars: DataFrame,
    validation_fraction: float,
    training: PriceTrainingConfig,
) -> DataFrame:
    """Train a model per symbol, save it with its scalers and settings under ``next_close/<stage>``, and log its metrics."""
    fitted = fit_price_models(
        split_and_label(build_extended_features(bars), validation_fraction), training
    )
    run_id = f"md5(to_json(struct(symbol, train, val, {', '.join(_SETTING_NAMES)})))"
    models = workspace.table(f"next_close/{stage}", ["symbol"]).replace(
        with_columns(fitted, run_id=run_id)
    )

    metric_exprs = {name: name for name in (*_SETTING_NAMES, "best_epoch")}
    for split in ("train", "val"):
        metric_exprs |= {
            f"{split}_{name}": f"{split}.{name}"
            for name in ("samples", "label_mean", "label_std")
        }
        metric_exprs[f"final_{split}_loss"] = f"{split}.loss"
    epochs = models.selectExpr(
        "symbol", "run_id", "val_losses", "posexplode(train_losses) as (index, loss)"
    )
    losses = build_metric_rows(
        epochs,
        {"train_loss": "loss", "val_loss": "val_losses[index]"},
        step="index + 1",
    )
    workspace.metrics.insert_missing(
        build_metric_rows(models, metric_exprs, step="0").unionByName(losses)
    )
    return models
