"""Build rows of the runs and metrics tables from trained and evaluated models."""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame

from barflow.functions.dates import format_compact_date, period_label
from barflow.functions.horizons import horizon_weighted_loss
from barflow.functions.literals import literal
from barflow.models.linear import MODEL_NAME
from barflow.models.per_symbol import FIT_SUMMARY_TYPE, INHERITED_PARAM_TYPES
from barflow.operators.frames import with_columns
from barflow.operators.splits import dataset_name
from barflow.settings import TARGETS, WEIGHT_DECAY
from barflow.sources.schemas import INPUT_SCHEMAS

# Runs trained by this library store per-band weights and a fit summary. Candidates also store the number
# of the search that last trained them. Non-linear models store their kind and artifact path.
RUNS_SCHEMA = (
    f"{INPUT_SCHEMAS['model_runs']}, band_weights array<array<double>>, fit {FIT_SUMMARY_TYPE}, search bigint, "
    "kind string, artifact string"
)

TRAINING_PERIOD = period_label("fit.start_date", "bundle.end_date")
DATASET_NAME = dataset_name(TRAINING_PERIOD)

_EVALUATION_EXPERIMENT = "evaluation"
_RUN_ID_EXPR = "md5(concat_ws('|', experiment, symbol, config, fit.fingerprint))"
_OPTIONAL_SCORES = (
    "source_version",
    "label_variance",
    "baseline_loss",
    "train",
    "test",
    "incumbent",
)
_LIST_PARAMS = {
    "feature_columns": "bundle.features",
    "target_columns": literal(TARGETS),
}


def _scalar_param_exprs(
    model_name: str, model_params: dict[str, str]
) -> dict[str, str]:
    return {
        "model": literal(model_name),
        "input_size": "size(bundle.features)",
        "output_size": literal(len(TARGETS)),
        "seq_len": "bundle.seq_len",
        "weight_decay": "fit.weight_decay",
        **model_params,
        "scaler": "'standard_scaler'",
        "data_period": TRAINING_PERIOD,
        "dataset_name": DATASET_NAME,
        "start_date": format_compact_date("fit.start_date"),
        "end_date": format_compact_date("bundle.end_date"),
        "run_name": f"concat_ws('_', experiment, lower(symbol), {literal(model_name)}, {format_compact_date('bundle.end_date')})",
    }


def build_runs(
    fits_df: DataFrame, experiment: str, run_date: datetime.date
) -> DataFrame:
    """Build finished run records, with their parameters both as JSON and as string key-value pairs.

    The run ID is a hash of the run's parameters and data, so retries are idempotent.
    """
    params = _scalar_param_exprs(
        MODEL_NAME, {name: f"inherited.{name}" for name in INHERITED_PARAM_TYPES}
    )
    return with_columns(
        _finished(fits_df, experiment, run_date, params, _LIST_PARAMS),
        run_id=_RUN_ID_EXPR,
    ).drop("inherited")


def build_saved_model_runs(
    bundles_df: DataFrame,
    experiment: str,
    run_date: datetime.date,
    kind: str,
    artifact: str,
    hyperparams: Mapping,
) -> DataFrame:
    """Build a run record, as in ``build_runs``, for each symbol served by the model saved at ``artifact``.

    Scores from ``compute_fit_scores`` are included if present.
    """
    score_columns = [name for name in _OPTIONAL_SCORES if name in bundles_df.columns]
    fit_fields = [
        f"{literal(WEIGHT_DECAY)} as weight_decay",
        "start_date",
        "bigint(null) as fingerprint",
        *score_columns,
    ]
    fits_df = bundles_df.selectExpr(
        "symbol", "bundle", f"struct({', '.join(fit_fields)}) as fit"
    )
    model_params = {name: literal(value) for name, value in hyperparams.items()}
    runs_df = _finished(
        fits_df,
        experiment,
        run_date,
        _scalar_param_exprs(kind, model_params),
        _LIST_PARAMS,
    )
    return with_columns(
        runs_df, run_id=_RUN_ID_EXPR, kind=literal(kind), artifact=literal(artifact)
    )


def build_test_runs(test_results_df: DataFrame, run_date: datetime.date) -> DataFrame:
    """Build an evaluation run for each tested ``version`` and ``alias``. Its scores are in ``fit.incumbent``."""
    params = _evaluation_param_exprs("post_deployment_test", TRAINING_PERIOD) | {
        "alias": "alias"
    }
    runs_df = _finished(
        test_results_df.select("symbol", "alias", "version", "bundle", "fit"),
        _EVALUATION_EXPERIMENT,
        run_date,
        params,
        {},
    )
    return with_columns(
        runs_df, run_id=_RUN_ID_EXPR, data_version=TRAINING_PERIOD
    ).drop("bundle")


def build_monitor_runs(periods_df: DataFrame, run_date: datetime.date) -> DataFrame:
    """Build an evaluation run for each ``run_id`` that monitored a ``version`` from ``first_date`` to ``last_date``."""
    params = _evaluation_param_exprs(
        "production_monitor", period_label("first_date", "last_date")
    )
    return _finished(periods_df, _EVALUATION_EXPERIMENT, run_date, params, {})


def _evaluation_param_exprs(evaluation_type: str, period_expr: str) -> dict[str, str]:
    # The registry holds one model per symbol, so the symbol is also the model name.
    model_params = {"evaluated_model": "symbol", "evaluated_version": "version"}
    return model_params | {
        "evaluation_type": literal(evaluation_type),
        "data_version": period_expr,
    }


def _finished(
    df: DataFrame,
    experiment: str,
    run_date: datetime.date,
    scalar_params: dict[str, str],
    list_params: dict[str, str],
) -> DataFrame:
    config_fields = ", ".join(
        f"'{key}', {value}" for key, value in (scalar_params | list_params).items()
    )
    string_exprs = {key: f"string({value})" for key, value in scalar_params.items()}
    string_exprs |= {
        key: f"""concat("['", array_join({array_expr}, "', '"), "']")"""
        for key, array_expr in list_params.items()
    }
    param_entries = ", ".join(
        f"named_struct('key', '{key}', 'value', {expr})"
        for key, expr in string_exprs.items()
    )
    return with_columns(
        with_columns(df, experiment=literal(experiment)),
        status="'FINISHED'",
        started_at=f"cast({literal(run_date)} as timestamp_ntz)",
        config=f"to_json(named_struct({config_fields}))",
        params=f"filter(array({param_entries}), entry -> entry.value is not null)",
    )


def weighted_loss_expr(losses_column: str) -> str:
    """Return a SQL expression that combines a run's per-target losses using its own horizon weights."""
    return horizon_weighted_loss(
        [f"{losses_column}[{i}]" for i in range(len(TARGETS))], "fit.weight_decay"
    )


def held_out_metrics(scores_column: str) -> dict[str, str]:
    """Map metric names to SQL expressions over ``fit.test`` or ``fit.incumbent``."""
    metrics = {"val_loss": weighted_loss_expr(f"{scores_column}.loss")}
    for i, target in enumerate(TARGETS):
        metrics[f"{target}_test_loss"] = f"{scores_column}.loss[{i}]"
        metrics[f"{target}_test_unscaled_mae"] = f"{scores_column}.mae[{i}]"
        metrics[f"{target}_test_direction_acc"] = f"{scores_column}.direction[{i}]"
    return metrics


def run_metric_exprs() -> dict[str, str]:
    """Map metric names to SQL expressions for all train and test metrics of a run's own model."""
    train_losses = {
        f"{target}_train_loss": f"fit.train.loss[{i}]"
        for i, target in enumerate(TARGETS)
    }
    return {
        "train_loss": weighted_loss_expr("fit.train.loss"),
        **train_losses,
        **held_out_metrics("fit.test"),
    }
