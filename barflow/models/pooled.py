"""A single banded linear forecaster trained on all symbols.

Each task reduces its windows to fixed-size moment matrices, so one pass over the data is enough for a
ridge fit or any number of exact full-batch epochs.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.functions.horizons import horizon_weights
from barflow.models import linear
from barflow.models.arrays import ddl_to_arrow_schema, sum_partition_arrays
from barflow.operators.frames import with_columns
from barflow.settings import (
    ALL_FEATURES,
    FORECAST_COLUMNS,
    SEQ_LEN,
    TARGETS,
    WEIGHT_DECAY,
)
from barflow.sources.schemas import double_columns_ddl

SCALERS_SCHEMA = (
    "symbol string, samples bigint, "
    "feature_names array<string>, feature_mean array<double>, feature_scale array<double>, "
    "target_names array<string>, target_mean array<double>, target_scale array<double>"
)

WindowModel = Callable[[np.ndarray], np.ndarray]

_NUM_FEATURES = len(ALL_FEATURES)
_NUM_INPUTS = linear.BANDS * _NUM_FEATURES


class SymbolHistory:
    """One scaled row of ``collect_symbol_histories``. ``features`` and ``targets`` each hold a [train, test] pair."""

    def __init__(self, row: pa.StructScalar):
        self.symbol = row["symbol"]
        self.dates = row["dates"].values
        self.train_rows = row["train_rows"].as_py()
        self.values = row["cells"].values.to_numpy().reshape(len(self.dates), -1)
        self.mean, self.scale = linear.fit_scaler(self.values[: self.train_rows])
        scaled = (self.values - self.mean) / self.scale
        self.features = np.split(scaled[:, :_NUM_FEATURES], [self.train_rows])
        self.targets = np.split(scaled[:, _NUM_FEATURES:], [self.train_rows])


def iter_histories(batches: Iterable[pa.RecordBatch]) -> Iterator[SymbolHistory]:
    return (SymbolHistory(row) for batch in batches for row in batch.to_struct_array())


def scalers(histories: DataFrame) -> DataFrame:
    """Return the per-symbol scalers used by the models, in the same format as ``scaling.fit_scalers``."""
    schema = ddl_to_arrow_schema(SCALERS_SCHEMA)

    def to_scaler_row(history: SymbolHistory) -> dict:
        feature_stats = (
            ALL_FEATURES,
            history.mean[:_NUM_FEATURES],
            history.scale[:_NUM_FEATURES],
        )
        target_stats = (
            TARGETS,
            history.mean[_NUM_FEATURES:],
            history.scale[_NUM_FEATURES:],
        )
        return dict(
            zip(
                schema.names,
                (history.symbol, history.train_rows, *feature_stats, *target_stats),
                strict=True,
            )
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [*map(to_scaler_row, iter_histories([batch]))], schema
            )

    return histories.mapInArrow(fit_partition, SCALERS_SCHEMA)


def compute_split_moments(histories: DataFrame, seq_len: int = SEQ_LEN) -> np.ndarray:
    """Compute ``linear.moments`` for the training windows and the test windows, each summed over all symbols."""
    size = _NUM_INPUTS + len(TARGETS) + 1
    shape = (2, size, size)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(shape)
        for history in iter_histories(batches):
            for total, features, targets in zip(
                totals, history.features, history.targets, strict=True
            ):
                total += linear.moments(
                    linear.compute_band_means(features, seq_len), targets[seq_len - 1 :]
                )
        return totals

    return sum_partition_arrays(histories, aggregate_partition, shape)


def fit_ridge(train_moments: np.ndarray, decay: float = WEIGHT_DECAY) -> np.ndarray:
    """Fit band weights, one row per target, from the moments of the training windows."""
    return linear.solve_ridge(train_moments, horizon_weights(decay))


def forecast_test_windows(
    histories: DataFrame, weights: np.ndarray, seq_len: int = SEQ_LEN
) -> DataFrame:
    """Return one row per test window with its end ``date``, and its ``TARGETS`` and ``FORECAST_COLUMNS`` as unscaled returns."""
    ddl = f"symbol string, date date, {double_columns_ddl(TARGETS)}, {double_columns_ddl(FORECAST_COLUMNS)}"
    schema = ddl_to_arrow_schema(ddl)

    def forecast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for history in iter_histories(batches):
            scaled_forecasts = (
                linear.compute_band_means(history.features[1], seq_len) @ weights.T
            )
            forecasts = (
                history.mean[_NUM_FEATURES:]
                + history.scale[_NUM_FEATURES:] * scaled_forecasts
            )
            first_end_idx = history.train_rows + seq_len - 1
            dates_and_targets = [
                history.dates[first_end_idx:],
                *history.values[first_end_idx:, _NUM_FEATURES:].T,
            ]
            yield pa.record_batch(
                [
                    pa.repeat(history.symbol, len(scaled_forecasts)),
                    *dates_and_targets,
                    *forecasts.T,
                ],
                schema=schema,
            )

    return histories.mapInArrow(forecast_partition, ddl)


def apply_linear(weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return the linear model's scaled forecasts for scaled ``windows`` of shape (window, row, feature)."""
    seq_len = windows.shape[1]
    return (
        linear.compute_band_means(windows.reshape(-1, _NUM_FEATURES), seq_len)[
            ::seq_len
        ]
        @ weights.reshape(len(TARGETS), -1).T
    )


def forecast_latest_windows(
    windows: DataFrame, scalers_df: DataFrame, model: WindowModel
) -> DataFrame:
    """Forecast each symbol from its ``build_latest_windows`` row. If it cannot be forecast, ``status`` gives the reason.

    ``model`` maps scaled windows to scaled forecasts, like ``apply_linear``. Symbols that had no training
    rows get the status ``unscaled``.
    """
    joined_df = with_columns(
        windows.join(scalers_df, "symbol", "left"),
        status="if(samples is null, 'unscaled', status)",
    )
    passthrough_columns = ["symbol", "date", "status"]

    def forecast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid_mask = batch["status"].to_numpy(zero_copy_only=False) == "ok"
            forecasts = np.full((len(batch), len(TARGETS)), np.nan)
            if valid_mask.any():
                forecasts[valid_mask] = _predict_unscaled(
                    batch.filter(valid_mask), model
                )
            forecast_arrays = (
                pa.array(values, from_pandas=True) for values in forecasts.T
            )
            yield pa.record_batch(
                [*batch.select(passthrough_columns).columns, *forecast_arrays],
                names=[*passthrough_columns, *TARGETS],
            )

    return joined_df.mapInArrow(
        forecast_partition,
        f"symbol string, date date, status string, {double_columns_ddl(TARGETS)}",
    )


def _predict_unscaled(batch: pa.RecordBatch, model: WindowModel) -> np.ndarray:
    feature_mean, feature_scale, target_mean, target_scale = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("feature_mean", "feature_scale", "target_mean", "target_scale")
    )
    windows = (
        batch["features"]
        .flatten()
        .flatten()
        .to_numpy()
        .reshape(len(batch), -1, _NUM_FEATURES)
    )
    return target_mean + target_scale * model(
        (windows - feature_mean[:, None]) / feature_scale[:, None]
    )
