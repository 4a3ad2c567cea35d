"""Monitor deployed models and publish metrics for dashboards."""

import datetime
from collections.abc import Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame

from barflow.functions.horizons import explode_horizons
from barflow.functions.literals import literal
from barflow.models import held_out, per_symbol, serving
from barflow.models.kinds import (
    KINDS,
    ModelFlavor,
    forecast_latest_rows,
    forecast_since_training,
    resolve_served_models,
)
from barflow.models.run_records import (
    build_monitor_runs,
    build_test_runs,
    held_out_metrics,
)
from barflow.operators import evaluation, registry, splits
from barflow.operators.frames import with_columns, aggregate_by, union_all
from barflow.operators.loss_curves import get_best_epoch_metrics
from barflow.operators.metric_log import build_final_metric_rows
from barflow.session import cached, run_concurrently
from barflow.settings import TARGETS, TEST_SIZE, TRAIN_YEARS
from barflow.sources.stored_table import StoredTable
from barflow.workspace import Workspace

SERVED_ALIASES = ("production", "challenger")


def forecast_latest(workspace: Workspace, alias: str = "production") -> DataFrame:
    """Forecast each instrument's next returns with the ``alias`` model, or report why no forecast is available."""
    models = serving.get_models_by_alias(
        workspace.registry.read(), workspace.registered_runs(), alias
    )
    return serving.forecast_latest(
        workspace.inputs.read("instruments"), workspace.processed.read(), models
    )


def monitor_production(
    workspace: Workspace,
    run_date: datetime.date,
    alias: str = "production",
    log: DataFrame | None = None,
) -> DataFrame:
    """Score every day since training with each symbol's model, and return its error and direction accuracy.

    Daily and aggregate metrics are logged under one evaluation run per model and ``run_date``. The date only
    identifies the run: every stored day after training is scored. Symbols without a usable model are written
    to ``monitor/unserved``. The alias is resolved against ``log``, which defaults to the current registry.
    """
    processed = workspace.processed.read()
    unserved_table = workspace.table("monitor/unserved", ["symbol"])
    log = workspace.registry.read() if log is None else log
    served_models = serving.get_models_by_alias(
        log, workspace.registered_runs(log), alias
    )
    with (
        cached(served_models.select("symbol", "version", "bundle", "fault")) as models,
        cached(
            serving.forecast_since_training(processed, models, carry=TARGETS)
        ) as forecasts,
    ):
        summary, _ = run_concurrently(
            workspace.spark,
            lambda: _log_monitoring(workspace, run_date, forecasts, "monitor/summary"),
            lambda: unserved_table.replace(
                serving.find_unservable_symbols(processed, models)
            ),
        )
    return summary.drop("run_id")


def forecast_models(
    workspace: Workspace,
    aliases: Sequence[str] = SERVED_ALIASES,
    kinds: Mapping[str, ModelFlavor] = KINDS,
) -> DataFrame:
    """Forecast each symbol's next returns for ``aliases`` with any model flavor, or report why no forecast is available."""
    with workspace.processed.hold() as processed:
        log = workspace.registry.read()
        models = resolve_served_models(
            log, workspace.registered_runs(log), aliases, kinds, processed.columns
        )
        return workspace.table("served/latest", ["symbol", "alias"]).replace(
            forecast_latest_rows(processed, models, kinds)
        )


def monitor_models(
    workspace: Workspace,
    run_date: datetime.date,
    aliases: Sequence[str] = SERVED_ALIASES,
    kinds: Mapping[str, ModelFlavor] = KINDS,
) -> DataFrame:
    """Score every day since training for ``aliases`` with any model flavor, and return the forecasts.

    Metrics are logged as in ``monitor_production``, once per version. Each version's error and direction accuracy are
    written to ``served/summary``, and each symbol's aliases without a usable model to ``served/faults``.
    """
    faults_table = workspace.table("served/faults", ["symbol", "alias"])
    with workspace.processed.hold() as processed:
        log = workspace.registry.read()
        models = resolve_served_models(
            log, workspace.registered_runs(log), aliases, kinds, processed.columns
        )
        forecasts = forecast_since_training(processed, models, kinds)
        forecasts = workspace.table(
            "served/forecasts", [*registry.VERSION_KEY, "date"]
        ).replace(forecasts)
        run_concurrently(
            workspace.spark,
            lambda: _log_monitoring(workspace, run_date, forecasts, "served/summary"),
            lambda: faults_table.replace(
                _find_unserved_aliases(processed, models, aliases)
            ),
        )
    with_aliases = forecasts.join(
        models.select("symbol", "alias", "version", "kind"), list(registry.VERSION_KEY)
    )
    unpivoted = evaluation.unpivot_targets(with_aliases).filter("predicted is not null")
    return unpivoted.select(
        "symbol", "alias", "date", "target", "version", "kind", "actual", "predicted"
    )


def _find_unserved_aliases(
    processed: DataFrame, models: DataFrame, aliases: Sequence[str]
) -> DataFrame:
    return union_all(
        with_columns(
            serving.find_unservable_symbols(
                processed, models.filter(f"alias = {alias}")
            ),
            alias=alias,
        )
        for alias in {literal(alias.lower()) for alias in aliases}
    )


def _log_monitoring(
    workspace: Workspace, run_date: datetime.date, forecasts: DataFrame, table_name: str
) -> DataFrame:
    """Log a run with daily and aggregate metrics for each model version, and write and return the summary."""
    run_prefix = literal(f"evaluation_{run_date}_")
    pairs = with_columns(
        evaluation.build_forecast_pairs(forecasts),
        run_id=f"concat({run_prefix}, symbol, '_v', version)",
    )
    summary = evaluation.summarise_accuracy(
        pairs, ["symbol", "target", "version", "run_id"]
    )
    metrics = evaluation.build_daily_metrics(pairs).unionByName(
        evaluation.build_summary_metrics(summary)
    )
    date_ranges = aggregate_by(
        pairs,
        ["symbol", "version", "run_id"],
        first_date="min(date)",
        last_date="max(date)",
    )
    saved_summary, *_ = run_concurrently(
        workspace.spark,
        lambda: workspace.table(table_name, ["symbol", "target"]).replace(summary),
        lambda: workspace.metrics.insert_missing(
            metrics, among=f"startswith(run_id, {run_prefix})"
        ),
        lambda: workspace.runs.upsert(build_monitor_runs(date_ranges, run_date)),
    )
    return saved_summary


def evaluate_models(
    workspace: Workspace,
    run_date: datetime.date,
    aliases: Sequence[str] = SERVED_ALIASES,
    train_years: int = TRAIN_YEARS,
    test_size: int = TEST_SIZE,
    kinds: Mapping[str, ModelFlavor] = KINDS,
) -> DataFrame:
    """Evaluate the saved models for ``aliases`` on the latest data without retraining, and return errors per target.

    Models of all ``kinds`` are evaluated on the windows that retraining would hold out. Each evaluation is logged as a
    run with its final metrics, and the model version is tagged with that run. Aliases without a usable model are
    written to ``evaluation/unserved``.
    """
    log = workspace.registry.read()
    result_dfs = []
    unserved_dfs = []
    with ExitStack() as stack:
        processed = stack.enter_context(workspace.processed.hold())
        for alias in dict.fromkeys(map(str.lower, aliases)):
            models = stack.enter_context(
                cached(
                    serving.get_models_by_alias(
                        log, workspace.registered_runs(log), alias
                    )
                )
            )
            source_models = per_symbol.select_source_models(models)
            results = per_symbol.evaluate(
                _split_recent_rows(processed, source_models, train_years, test_size),
                source_models,
            )
            if not models.filter("fault = 'not_linear'").isEmpty():
                models = resolve_served_models(
                    log,
                    workspace.registered_runs(log),
                    [alias],
                    kinds,
                    processed.columns,
                )
                nonlinear_models = models.filter(f"kind <> {literal(serving.LINEAR)}")
                split = stack.enter_context(
                    cached(
                        _split_recent_rows(
                            processed, nonlinear_models, train_years, test_size
                        )
                    )
                )
                results = results.unionByName(
                    held_out.evaluate(split, nonlinear_models, kinds),
                    allowMissingColumns=True,
                )
            result_dfs.append(
                with_columns(
                    results, alias=literal(alias), version="fit.source_version"
                )
            )
            unserved_dfs.append(
                with_columns(
                    serving.find_unservable_symbols(processed, models),
                    alias=literal(alias),
                )
            )
        runs, _ = run_concurrently(
            workspace.spark,
            lambda: _evaluation_table(workspace, "tests").replace(
                build_test_runs(union_all(result_dfs), run_date)
            ),
            lambda: _evaluation_table(workspace, "unserved").replace(
                union_all(unserved_dfs)
            ),
        )
    run_concurrently(
        workspace.spark,
        lambda: workspace.runs.insert_missing(runs),
        lambda: workspace.metrics.insert_missing(
            build_final_metric_rows(runs, held_out_metrics("fit.incumbent"))
        ),
    )
    workspace.registry.extend(
        lambda: registry.build_evaluation_events(runs, workspace.registry.read())
    )
    metric_fields = {
        "test_loss": "loss",
        "mae": "mae",
        "direction_accuracy": "direction",
    }
    metric_exprs = {
        name: f"fit.incumbent.{field}[{{i}}]" for name, field in metric_fields.items()
    }
    per_target_expr = explode_horizons(target="'return_{k}'", **metric_exprs)
    errors = runs.selectExpr(
        "symbol",
        "alias",
        "version",
        "data_version",
        "fit.incumbent.windows",
        per_target_expr,
    )
    return errors.select(
        "symbol",
        "alias",
        "target",
        "version",
        "data_version",
        "windows",
        *metric_fields,
    )


def measure_reliance(
    workspace: Workspace,
    aliases: Sequence[str] = SERVED_ALIASES,
    train_years: int = TRAIN_YEARS,
    test_size: int = TEST_SIZE,
    kinds: Mapping[str, ModelFlavor] = KINDS,
) -> DataFrame:
    """Measure feature importance for the ``aliases`` models by computing their test loss with each feature ablated.

    This shows, for example, whether the news signals are worth their cost. It uses the same windows as
    ``evaluate_models`` and writes the result to ``evaluation/reliance``.
    """
    with workspace.processed.hold() as processed:
        log = workspace.registry.read()
        served_models = resolve_served_models(
            log, workspace.registered_runs(log), aliases, kinds, processed.columns
        )

        def compute_ablation(alias_literal: str) -> DataFrame:
            models = served_models.filter(f"alias = {alias_literal}")
            split = _split_recent_rows(processed, models, train_years, test_size)
            losses = held_out.compute_feature_ablation(split, models, kinds)
            return losses.selectExpr(
                "symbol", f"{alias_literal} as alias", "* except (symbol)"
            )

        ablation_dfs = map(
            compute_ablation, {literal(alias.lower()) for alias in aliases}
        )
        return _evaluation_table(workspace, "reliance").replace(union_all(ablation_dfs))


def _split_recent_rows(
    processed: DataFrame, models: DataFrame, train_years: int, test_size: int
) -> DataFrame:
    """Return recent rows that have every feature their symbol's model needs, with the train/test split in ``side``."""
    recent_rows = splits.filter_trailing_years(
        per_symbol.filter_retraining_rows(processed, models), train_years
    )
    return splits.split_by_period(recent_rows, test_size)


def _evaluation_table(workspace: Workspace, name: str) -> StoredTable:
    return workspace.table(f"evaluation/{name}", ["symbol", "alias"])


def log_production_forecasts(workspace: Workspace) -> DataFrame:
    """Log daily metrics for the forecasts made by production runs, and return the inserted rows."""
    read_input = workspace.inputs.read
    predictions = read_input("predictions").join(
        read_input("model_runs").filter("experiment = 'production'"),
        "run_id",
        "left_semi",
    )
    pairs = evaluation.build_forecast_pairs(
        evaluation.build_daily_forecasts(predictions, workspace.prices.read())
    )
    return workspace.metrics.insert_missing(evaluation.build_daily_metrics(pairs))


def publish_best_epochs(workspace: Workspace) -> DataFrame:
    """Log each run's best-epoch metrics as its final metrics at step 0, and return them."""
    final_metrics = get_best_epoch_metrics(workspace.inputs.read("run_metrics"))
    saved_metrics = workspace.table("best_epochs", ["run_id", "name"]).replace(
        final_metrics
    )
    workspace.metrics.insert_missing(
        with_columns(saved_metrics, symbol="string(null)", step="0L")
    )
    return saved_metrics
