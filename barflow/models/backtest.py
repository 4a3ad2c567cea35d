"""Backtest the standard forecaster by replaying its retraining schedule over historical data.

A single task processes a symbol's history, whose size is bounded by the calendar, and fits all of its models from one
copy of the rows. The table is therefore shuffled once rather than once per retraining day.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.functions.dates import subtract_years
from barflow.functions.horizons import horizon_weights, explode_horizons
from barflow.functions.series import DAILY
from barflow.models import linear
from barflow.models.arrays import ddl_to_arrow_schema, columns_to_matrix
from barflow.operators.frames import drop_null_rows, with_columns, repartition_by_keys
from barflow.settings import (
    ALL_FEATURES,
    CONSTANT_STDDEV_THRESHOLD,
    FORECAST_COLUMNS,
    HORIZONS,
    SEQ_LEN,
    TARGETS,
    TRAIN_YEARS,
    WEIGHT_DECAY,
)
from barflow.sources.schemas import double_columns_ddl

# The days of each month on which models are retrained.
RETRAINING_DAYS = tuple(range(1, 32, 3))

_NUM_FEATURES = len(ALL_FEATURES)
_BACKTEST_SCHEMA = (
    f"symbol string, date date, {double_columns_ddl(TARGETS)}, trained_on date, train_windows bigint, "
    f"{double_columns_ddl(f'baseline_{k}' for k in HORIZONS)}, {double_columns_ddl(FORECAST_COLUMNS)}"
)
# This lookback always contains a retraining day, even if the schedule only includes the 31st.
_MAX_RETRAINING_GAP_DAYS = 62
# Models serving this many consecutive rows have nearly identical training windows, so they are fitted together.
_ROWS_PER_GROUP = 64
# Shared sums lose precision when the value range exceeds this multiple of a model's scale.
_MAX_RANGE_RATIO = 1e4


def replay_retraining(
    processed: DataFrame,
    retraining_days: Sequence[int] = RETRAINING_DAYS,
    train_years: int = TRAIN_YEARS,
    seq_len: int = SEQ_LEN,
) -> DataFrame:
    """Forecast every window of complete rows with the model from the latest retraining day, ``trained_on``.

    The model and its scalers are fitted on the trailing ``train_years`` of rows whose longest-horizon return was known
    before that day. Returns one row per window and ``target``, skipping models with no ``train_windows``.
    ``baseline`` is the mean training label.
    """
    if not retraining_days or not all(1 <= day <= 31 for day in retraining_days):
        raise ValueError("Retraining days must be days of the month, and at least one.")
    history_df = with_columns(
        repartition_by_keys(processed, "symbol"),
        known_on=DAILY.later("date", max(HORIZONS)),
        period_start=subtract_years("date", train_years),
    )
    schema = ddl_to_arrow_schema(_BACKTEST_SCHEMA)

    def backtest_symbol(history: pa.Table) -> pa.Table:
        history = history.sort_by("date")
        group_results = list(_walk_forward(history, retraining_days, seq_len))
        if not group_results:
            return schema.empty_table()
        row_indices, trained_on, window_counts, predictions = map(
            np.concatenate, zip(*group_results, strict=True)
        )
        actuals = history.select(["symbol", "date", *TARGETS]).take(row_indices)
        return pa.table(
            [*actuals.columns, trained_on, window_counts, *predictions.T], schema=schema
        )

    backtest_df = (
        drop_null_rows(history_df, (*ALL_FEATURES, *TARGETS))
        .groupBy("symbol")
        .applyInArrow(backtest_symbol, _BACKTEST_SCHEMA)
    )
    unpivot_expr = explode_horizons(
        target="'return_{k}'",
        actual="return_{k}",
        baseline="baseline_{k}",
        predicted="predicted_{k}",
    )
    return backtest_df.selectExpr(
        "symbol", "date", "trained_on", "train_windows", unpivot_expr
    ).select(
        "symbol",
        "date",
        "target",
        "trained_on",
        "train_windows",
        "actual",
        "baseline",
        "predicted",
    )


def _walk_forward(
    history: pa.Table, retraining_days: Sequence[int], seq_len: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, training dates, training window counts, and baselines with forecasts for each model group."""
    dates, known_on, period_starts = (
        history[name].to_numpy() for name in ("date", "known_on", "period_start")
    )
    values = columns_to_matrix(history, (*ALL_FEATURES, *TARGETS))
    trained_on = _get_last_retraining_dates(dates, retraining_days)
    stops = np.searchsorted(known_on, trained_on)
    starts = np.searchsorted(dates, period_starts[np.maximum(stops - 1, 0)])
    window_counts = stops - starts - seq_len + 1
    pending = np.flatnonzero(window_counts > 0)
    while len(pending):
        # All models in a group share at least one training window.
        row_indices = pending[:_ROWS_PER_GROUP]
        row_indices = row_indices[
            starts[row_indices] <= stops[row_indices[0]] - seq_len
        ]
        pending = pending[len(row_indices) :]
        offset = starts[row_indices[0]]
        _, first_indices, model_indices = np.unique(
            stops[row_indices], return_index=True, return_inverse=True
        )
        periods = (
            np.column_stack([starts[row_indices], stops[row_indices]])[first_indices]
            - offset
        )
        group_values = values[offset : row_indices[-1] + 1]
        baseline = np.array(
            [
                group_values[start + seq_len - 1 : stop, _NUM_FEATURES:].mean(axis=0)
                for start, stop in periods
            ]
        )
        forecasts = _fit_and_forecast_group(
            group_values, periods, seq_len, row_indices - offset, model_indices
        )
        predictions = np.hstack(
            [
                baseline[model_indices],
                np.where(np.isfinite(forecasts), forecasts, baseline[model_indices]),
            ]
        )
        yield row_indices, trained_on[row_indices], window_counts[
            row_indices
        ], predictions


def _get_last_retraining_dates(
    dates: np.ndarray, retraining_days: Sequence[int]
) -> np.ndarray:
    calendar = np.arange(dates[0] - _MAX_RETRAINING_GAP_DAYS, dates[-1] + 1)
    scheduled_dates = calendar[
        np.isin(
            (calendar - calendar.astype("datetime64[M]")).astype(int) + 1,
            retraining_days,
        )
    ]
    return scheduled_dates[np.searchsorted(scheduled_dates, dates, "right") - 1]


def _fit_and_forecast_group(
    values: np.ndarray,
    periods: np.ndarray,
    seq_len: int,
    row_indices: np.ndarray,
    model_indices: np.ndarray,
) -> np.ndarray:
    """Batch ``_fit_and_forecast`` over overlapping training ``periods``; ``model_indices`` maps each row to a period.

    Unscaled moments of the shared windows are computed once. Each model adds its remaining windows and then scales the
    sums. Windows are never subtracted, so a row cannot leak into a model that is not trained on it.
    """
    starts, stops = periods.T[..., None]
    # Shift by a row that is in every training period, so a constant column becomes exactly 0.
    origin = values[stops.min() - 1]
    positions = np.arange(len(values))
    with np.errstate(all="ignore"):
        shifted = values - origin
        row_weights = ((starts <= positions) & (positions < stops)) / (stops - starts)
        mean = row_weights @ shifted
        stddev = np.sqrt(row_weights @ shifted**2 - mean**2)
        scale = np.where(
            stddev > np.abs(origin + mean) * CONSTANT_STDDEV_THRESHOLD, stddev, 1.0
        )
        is_stable = (
            np.isfinite(stddev).all()
            and (np.abs(shifted).max(axis=0) < _MAX_RANGE_RATIO * scale).all()
        )
    if not is_stable:
        return np.vstack(
            [
                _fit_and_forecast(
                    values[start:],
                    stop - start,
                    seq_len,
                    row_indices[model_indices == model_index] - start,
                )
                for model_index, (start, stop) in enumerate(periods)
            ]
        )

    inputs = linear.compute_band_means(shifted[:, :_NUM_FEATURES], seq_len)
    labels = shifted[seq_len - 1 :, _NUM_FEATURES:]
    train_mask = (starts <= positions[: len(inputs)]) & (
        positions[: len(inputs)] <= stops - seq_len
    )
    shared_mask = train_mask.all(axis=0)
    extra_mask = train_mask.any(axis=0) & ~shared_mask
    extra_matrix = np.column_stack(
        [inputs[extra_mask], labels[extra_mask], np.ones(extra_mask.sum())]
    )
    moments = np.array(
        [
            matrix.T @ matrix
            for matrix in map(extra_matrix.__getitem__, train_mask[:, extra_mask])
        ]
    )
    moments += linear.moments(inputs[shared_mask], labels[shared_mask])

    # Short windows have empty bands, which must remain 0.
    band_mask = linear.compute_band_means(np.ones((seq_len, _NUM_FEATURES)), seq_len)[0]
    col_indices = np.r_[
        np.tile(np.arange(_NUM_FEATURES), linear.BANDS), _NUM_FEATURES : values.shape[1]
    ]
    col_mean = mean[:, col_indices] * np.r_[band_mask, np.ones(len(TARGETS))]
    col_scale = scale[:, col_indices]
    num_inputs = len(band_mask)
    scaling = np.zeros_like(moments)
    scaling[:, range(len(col_indices)), range(len(col_indices))] = 1 / col_scale
    scaling[:, -1, :-1], scaling[:, -1, -1] = -col_mean / col_scale, 1
    loss_weights = horizon_weights(WEIGHT_DECAY)
    weights = np.array(
        [
            linear.solve_ridge(model_moments, loss_weights)
            for model_moments in scaling.mT @ moments @ scaling
        ]
    )
    scaled_inputs = (
        inputs[row_indices - seq_len + 1] - col_mean[model_indices, :num_inputs]
    ) / col_scale[model_indices, :num_inputs]
    return (origin + mean)[model_indices, _NUM_FEATURES:] + scale[
        model_indices, _NUM_FEATURES:
    ] * np.einsum("rti,ri->rt", weights[model_indices], scaled_inputs)


def _fit_and_forecast(
    values: np.ndarray, num_train_rows: int, seq_len: int, row_indices: np.ndarray
) -> np.ndarray:
    """Fit a model on the first ``num_train_rows`` rows and return unscaled forecasts for ``row_indices``."""
    mean, scale = linear.fit_scaler(values[:num_train_rows])
    scaled = np.nan_to_num((values - mean) / scale)
    inputs = linear.compute_band_means(scaled[:, :_NUM_FEATURES], seq_len)
    moments = linear.moments(
        inputs[: num_train_rows - seq_len + 1],
        scaled[seq_len - 1 : num_train_rows, _NUM_FEATURES:],
    )
    weights = linear.solve_ridge(moments, horizon_weights(WEIGHT_DECAY))
    return mean[_NUM_FEATURES:] + scale[_NUM_FEATURES:] * (
        inputs[row_indices - seq_len + 1] @ weights.T
    )
