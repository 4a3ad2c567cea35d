"""Evaluate logged forecasts against actual returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barflow.functions.dates import midnight_unix_seconds
from barflow.functions.horizons import (
    explode_horizons,
    direction_matches,
    strict_sign_matches,
    horizon_weighted_loss,
)
from barflow.functions.numbers import finite_or_null, is_finite
from barflow.functions.series import Series
from barflow.operators.features import build_labelled_closes
from barflow.operators.frames import (
    drop_null_rows,
    with_columns,
    disable_broadcast,
    aggregate_by,
)
from barflow.operators.registry import resolve_aliases
from barflow.operators.run_settings import param_number_expr
from barflow.operators.skew import GROUP_ROWS, find_hot_keys, add_row_numbers
from barflow.settings import FORECAST_COLUMNS, HORIZONS, TARGETS, WEIGHT_DECAY

BATCH_SIZE = 64
FORECAST_KEY = ("run_id", "symbol", "date")

ABSOLUTE_ERROR = "abs(predicted - actual)"
RELATIVE_ERROR = f"{ABSOLUTE_ERROR} / abs(actual)"
SQUARED_ERROR = "pow(predicted - actual, 2)"

_LOGGED_COLUMNS = ("predicted", "log_seq")
_IS_FINITE_PAIR = f"{is_finite('predicted')} and {is_finite('actual')}"
_ACCURACY_AGGREGATES = {
    "samples": "count(actual)",
    "last_date": "max(date)",
    "mae": f"avg({ABSOLUTE_ERROR})",
    "direction_accuracy": f"avg({strict_sign_matches('predicted', 'actual')})",
}


def widen_by_horizon(predictions_df: DataFrame) -> DataFrame:
    """Widen logged forecasts to ``predicted_<k>`` and ``log_seq_<k>`` columns, set only for each row's own horizon."""
    return predictions_df.selectExpr(
        *FORECAST_KEY,
        *(
            f"if(target = 'return_{k}', {name}, null) as {name}_{k}"
            for k in HORIZONS
            for name in _LOGGED_COLUMNS
        ),
    )


def get_latest_logged_forecasts(wide_df: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return each horizon's latest logged forecast per run, symbol and date, even if it is null.

    Expects the output of ``widen_by_horizon``. Keeping all horizons in one row cuts the row count of this
    shuffle and all later ones to a third.
    """
    latest_aggs = {
        f"{name}_{k}": f"max_by({name}_{k}, log_seq_{k})"
        for k in HORIZONS
        for name in _LOGGED_COLUMNS
    }
    return aggregate_by(wide_df, FORECAST_KEY, **latest_aggs, **extra_aggs)


def compute_actual_returns(bars_df: DataFrame) -> DataFrame:
    """Compute the forward returns (``TARGETS``) for each bar."""
    return build_labelled_closes(bars_df.select("symbol", "date", "close")).drop(
        "close"
    )


def join_actuals(forecasts_df: DataFrame, actuals_df: DataFrame) -> DataFrame:
    """Join the latest logged forecasts to the actual returns on dates with a bar. Non-finite forecasts become null."""
    cleaned_df = forecasts_df.selectExpr(
        *FORECAST_KEY,
        *(f"{finite_or_null(name)} as {name}" for name in FORECAST_COLUMNS),
    )
    return cleaned_df.join(disable_broadcast(actuals_df), ["symbol", "date"])


def build_daily_forecasts(predictions_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Return the latest logged ``FORECAST_COLUMNS`` and the actual ``TARGETS`` per run, symbol and bar date."""
    return join_actuals(
        get_latest_logged_forecasts(widen_by_horizon(predictions_df)),
        compute_actual_returns(bars_df),
    )


def unpivot_targets(daily_df: DataFrame) -> DataFrame:
    """Unpivot to one row per date and ``target`` with its ``actual`` and ``predicted`` returns, keeping nulls."""
    id_columns = [
        name for name in daily_df.columns if name not in (*FORECAST_COLUMNS, *TARGETS)
    ]
    return daily_df.selectExpr(
        *id_columns,
        explode_horizons(
            target="'return_{k}'", actual="return_{k}", predicted="predicted_{k}"
        ),
    )


def build_forecast_pairs(daily_df: DataFrame) -> DataFrame:
    """Return one row per date and ``target`` where both ``predicted`` and ``actual`` are finite."""
    return unpivot_targets(daily_df).filter(_IS_FINITE_PAIR)


def compute_target_errors(pairs_df: DataFrame) -> DataFrame:
    """Compute MSE, RMSE, MAE and direction accuracy per run and target."""
    return aggregate_by(
        pairs_df,
        ["run_id", "target"],
        samples="count(*)",
        mse=f"avg({SQUARED_ERROR})",
        rmse=f"sqrt(avg({SQUARED_ERROR}))",
        mae=f"avg({ABSOLUTE_ERROR})",
        direction_accuracy=f"avg({direction_matches('predicted', 'actual')})",
    )


def compute_weighted_loss(daily_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compute each run's horizon-weighted loss in its own target scale, over dates with no null forecast or actual."""
    errors_df = aggregate_by(
        drop_null_rows(daily_df, (*FORECAST_COLUMNS, *TARGETS)),
        ["run_id"],
        samples="count(*)",
        **{f"mse_{k}": f"avg(pow(predicted_{k} - return_{k}, 2))" for k in HORIZONS},
    )
    scales_df = runs_df.selectExpr(
        "run_id",
        "bundle.target_scale as scale",
        f"coalesce({param_number_expr('weight_decay')}, {WEIGHT_DECAY}D) as weight_decay",
    ).filter(
        f"size(scale) = {len(HORIZONS)} and forall(scale, s -> s > 0 and {is_finite('s')})"
    )
    losses_df = errors_df.join(scales_df, "run_id").selectExpr(
        "run_id",
        "samples",
        "weight_decay",
        *(
            f"mse_{k} / scale[{i}] / scale[{i}] as loss_{k}"
            for i, k in enumerate(HORIZONS)
        ),
    )
    return with_columns(
        losses_df,
        val_loss=horizon_weighted_loss([f"loss_{k}" for k in HORIZONS], "weight_decay"),
    )


def compute_batch_mean_loss(
    predictions_df: DataFrame,
    bars_df: DataFrame,
    batch_size: int = BATCH_SIZE,
    hot_key_threshold: int = GROUP_ROWS,
) -> DataFrame:
    """Compute the MSE over all rows and the unweighted mean of per-batch MSEs for each run and target."""
    series = Series(("run_id", "target"), "struct(date, symbol)")
    errors_df = build_forecast_pairs(
        build_daily_forecasts(predictions_df, bars_df)
    ).selectExpr(*series.keys, "date", "symbol", f"{SQUARED_ERROR} as error")
    numbered_df = add_row_numbers(
        errors_df, series, find_hot_keys(predictions_df, ["run_id"], hot_key_threshold)
    )
    batched_df = with_columns(numbered_df, batch=f"(position - 1) div {batch_size}")
    batch_totals_df = aggregate_by(
        batched_df, [*series.keys, "batch"], samples="count(*)", error="sum(error)"
    )
    return aggregate_by(
        batch_totals_df,
        series.keys,
        samples="sum(samples)",
        batches="count(*)",
        row_mse="sum(error) / sum(samples)",
        batch_mse="avg(error / samples)",
    )


def filter_monitored_pairs(pairs_df: DataFrame) -> DataFrame:
    """Keep pairs with a non-zero actual return, since direction and relative error are undefined at 0."""
    return pairs_df.filter("actual <> 0")


def summarise_accuracy(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sample count, latest date, MAE and direction accuracy of monitored pairs per key."""
    return aggregate_by(filter_monitored_pairs(pairs_df), keys, **_ACCURACY_AGGREGATES)


def summarise_monthly_accuracy(daily_df: DataFrame) -> DataFrame:
    """Compute accuracy metrics per run, target and ``month``. Months with no monitored pairs have 0 samples."""
    pairs_df = with_columns(
        unpivot_targets(daily_df),
        month="trunc(date, 'month')",
        actual=f"if({_IS_FINITE_PAIR}, nullif(actual, 0D), null)",
    )
    return aggregate_by(
        pairs_df, ["run_id", "target", "month"], **_ACCURACY_AGGREGATES
    ).drop("last_date")


def build_daily_metrics(pairs_df: DataFrame) -> DataFrame:
    """Build five metric rows per monitored pair, with the date in Unix seconds as ``step``."""
    metric_exprs = {
        "actual_": "actual",
        "predicted_": "predicted",
        "error_": ABSOLUTE_ERROR,
        "error_pct_": RELATIVE_ERROR,
        "direction_correct_": strict_sign_matches("predicted", "actual"),
    }
    return filter_monitored_pairs(pairs_df).selectExpr(
        "run_id",
        "symbol",
        f"{midnight_unix_seconds('date')} as step",
        _stack_metrics_expr(metric_exprs),
    )


def build_summary_metrics(summary_df: DataFrame) -> DataFrame:
    """Convert ``summarise_accuracy`` output, grouped by run, symbol and target, to metric rows at step 0."""
    metric_exprs = {"mae_": "mae", "direction_accuracy_": "direction_accuracy"}
    return summary_df.selectExpr(
        "run_id", "symbol", "0L as step", _stack_metrics_expr(metric_exprs)
    )


def _stack_metrics_expr(metric_exprs: dict[str, str]) -> str:
    stack_args = ", ".join(
        f"concat('{prefix}', target), {expr}" for prefix, expr in metric_exprs.items()
    )
    return f"stack({len(metric_exprs)}, {stack_args}) as (name, value)"


def decide_promotions(
    predictions_df: DataFrame, bars_df: DataFrame, runs_df: DataFrame, log: DataFrame
) -> DataFrame:
    """Flag each finished retraining run for promotion if it beats its symbol's production model.

    Models are compared by ``return_2`` MSE on the dates that both forecast.
    """
    challengers_df = runs_df.filter(
        "experiment = 'retraining' and status = 'FINISHED'"
    ).select("run_id", "symbol")
    production_df = resolve_aliases(log, ["production"])

    def get_run_forecasts(selected_runs_df: DataFrame) -> DataFrame:
        logged_df = predictions_df.filter("target = 'return_2'").join(
            selected_runs_df, ["run_id", "symbol"], "left_semi"
        )
        return get_latest_logged_forecasts(widen_by_horizon(logged_df)).filter(
            is_finite("predicted_2")
        )

    incumbent_df = join_actuals(
        get_run_forecasts(production_df), compute_actual_returns(bars_df)
    )
    incumbent_df = incumbent_df.selectExpr(
        "symbol", "date", "predicted_2 as old", "return_2"
    )
    comparison_df = aggregate_by(
        get_run_forecasts(challengers_df).join(
            disable_broadcast(incumbent_df.dropna()), ["symbol", "date"]
        ),
        ["run_id", "symbol"],
        samples="count(*)",
        new_mse="avg(pow(predicted_2 - return_2, 2))",
        old_mse="avg(pow(old - return_2, 2))",
    )
    decisions_df = challengers_df.join(
        production_df.select("symbol", "version"), "symbol", "left"
    )
    return decisions_df.join(comparison_df, ["run_id", "symbol"], "left").selectExpr(
        "run_id",
        "symbol",
        "version as old_version",
        "coalesce(samples, 0) as samples",
        "new_mse",
        "old_mse",
        "coalesce(new_mse < old_mse, false) as promote",
    )
