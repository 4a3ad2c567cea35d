"""The price-level model: a per-symbol banded linear forecaster of a future close, trained by gradient descent."""

from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.models import linear
from barflow.models.arrays import ddl_to_arrow_schema, columns_to_matrix
from barflow.operators.frames import with_columns
from barflow.settings import (
    ABSOLUTE_EARLY_STOPPING,
    MAX_EPOCHS,
    NEXT_CLOSE_FEATURES,
    SEQ_LEN,
)

_SPLIT_SUMMARY_TYPE = "struct<samples: bigint, last_date: date, label_mean: double, label_std: double, loss: double>"
_MODELS_SCHEMA = (
    "symbol string, seq_len int, max_epochs int, patience int, "
    "features array<string>, feature_mean array<double>, feature_scale array<double>, "
    "label_mean double, label_scale double, band_weights array<double>, best_epoch int, "
    f"train {_SPLIT_SUMMARY_TYPE}, val {_SPLIT_SUMMARY_TYPE}, train_losses array<double>, val_losses array<double>, "
    "val_dates array<date>, val_labels array<double>, val_forecasts array<double>"
)


@dataclass(frozen=True)
class PriceTrainingConfig:
    seq_len: int = SEQ_LEN
    max_epochs: int = MAX_EPOCHS
    patience: int = ABSOLUTE_EARLY_STOPPING.patience


def fit_price_models(
    labelled_df: DataFrame, config: PriceTrainingConfig = PriceTrainingConfig()
) -> DataFrame:
    """Fit a model for each symbol in the output of ``split_and_label`` that has training windows.

    Returns one row per symbol with its model, losses and forecasts. Early stopping and best-epoch
    selection use the validation windows, or the training windows if there are none. Losses are mean
    squared errors of the unscaled price.
    """
    schema = ddl_to_arrow_schema(_MODELS_SCHEMA)

    def fit_symbol(history: pa.Table) -> pa.Table:
        history = history.sort_by("date")
        train_rows = history["side"].to_pylist().count("train")
        if train_rows <= config.seq_len:
            return schema.empty_table()
        return pa.Table.from_pylist(
            [_fit(history[:train_rows], history[train_rows:], config)], schema
        )

    input_df = labelled_df.select(
        "symbol", "date", "side", "label", *NEXT_CLOSE_FEATURES
    )
    return input_df.groupBy("symbol").applyInArrow(fit_symbol, _MODELS_SCHEMA)


def _fit(train: pa.Table, validation: pa.Table, config: PriceTrainingConfig) -> dict:
    seq_len = config.seq_len
    rule = replace(ABSOLUTE_EARLY_STOPPING, patience=config.patience)
    mean, scale = linear.fit_scaler(columns_to_matrix(train, NEXT_CLOSE_FEATURES))
    # The last row of each split has no label, so it cannot end a window.
    splits = [rows[:-1] for rows in (train, validation) if len(rows) > seq_len]
    inputs = [
        linear.compute_band_means(
            (columns_to_matrix(rows, NEXT_CLOSE_FEATURES) - mean) / scale, seq_len
        )
        for rows in splits
    ]
    labels = [rows["label"].to_numpy()[seq_len - 1 :] for rows in splits]
    label_mean, label_scale = map(float, linear.fit_scaler(labels[0]))
    moments = [
        linear.moments(x, (y - label_mean) / label_scale)
        for x, y in zip(inputs, labels, strict=True)
    ]
    epochs = linear.run_gradient_descent(
        moments[0], moments[-1], [label_scale**2], rule, config.max_epochs
    )
    best_idx = linear.best_epoch(epochs)
    forecasts = [
        label_mean + label_scale * (x @ epochs[best_idx].weights[0]) for x in inputs
    ]
    model = asdict(config) | {
        "symbol": train["symbol"][0].as_py(),
        "features": NEXT_CLOSE_FEATURES,
        "feature_mean": mean,
        "feature_scale": scale,
        "label_mean": label_mean,
        "label_scale": label_scale,
        "band_weights": epochs[best_idx].weights[0],
        "best_epoch": best_idx + 1,
        "train": _summarise_split(splits[0], labels[0], forecasts[0]),
        "train_losses": [epoch.train_errors[0] * label_scale**2 for epoch in epochs],
    }
    if len(splits) > 1:
        model |= {
            "val": _summarise_split(splits[1], labels[1], forecasts[1]),
            "val_losses": [epoch.watched_loss for epoch in epochs],
            "val_dates": splits[1]["date"][seq_len - 1 :].to_pylist(),
            "val_labels": labels[1],
            "val_forecasts": forecasts[1],
        }
    return model


def _summarise_split(rows: pa.Table, labels: np.ndarray, forecasts: np.ndarray) -> dict:
    return {
        "samples": len(labels),
        "last_date": rows["date"][-1].as_py(),
        "label_mean": labels.mean(),
        "label_std": (labels - labels[0]).std(),
        "loss": ((forecasts - labels) ** 2).mean(),
    }


def get_validation_forecasts(models: DataFrame) -> DataFrame:
    """Return one row per validation window, with the symbol's RMSE and the baseline RMSE of predicting the mean training label."""
    metrics_df = with_columns(
        models,
        val_rmse="sqrt(val.loss)",
        baseline_rmse="hypot(val.label_std, val.label_mean - train.label_mean)",
    )
    explode_windows_expr = "inline(arrays_zip(val_dates, val_labels, val_forecasts)) as (date, label, predicted)"
    return metrics_df.selectExpr(
        "symbol", explode_windows_expr, "val_rmse", "baseline_rmse"
    )
