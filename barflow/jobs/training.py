"""Per-symbol model lifecycle jobs: candidate, champion, production and challenger."""

import datetime
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from barflow.functions.horizons import explode_horizons
from barflow.functions.literals import literal
from barflow.jobs.boosted_training import retrain_trees
from barflow.jobs.registration import register
from barflow.models import per_symbol, serving
from barflow.models.backtest import RETRAINING_DAYS, replay_retraining
from barflow.models.run_records import (
    TRAINING_PERIOD,
    build_runs,
    build_test_runs,
    held_out_metrics,
    run_metric_exprs,
    weighted_loss_expr,
)
from barflow.operators import registry, splits
from barflow.operators.evaluation import build_forecast_pairs
from barflow.operators.frames import (
    with_columns,
    repartition_by_key_count,
    first_by,
    union_all,
)
from barflow.operators.metric_log import (
    add_final_metric_rows,
    build_final_metric_rows,
    build_metric_rows,
)
from barflow.operators.run_settings import describe_feature_set, list_feature_sets
from barflow.operators.sequences import split_recent_history
from barflow.session import cached, materialise, run_concurrently
from barflow.settings import (
    ALL_FEATURES,
    SEARCH_GRID,
    SEQ_LEN,
    TARGETS,
    TEST_SIZE,
    TRAIN_YEARS,
    WEIGHT_DECAY,
)
from barflow.workspace import DAY_KEY, Workspace

# Each symbol's candidates take over 0.5 MB, and a task sorts all of its candidates before writing them.
SEARCHED_SYMBOLS_PER_TASK = 128


def train_candidates(
    workspace: Workspace,
    run_date: datetime.date,
    train_years: int = TRAIN_YEARS,
    test_size: int = TEST_SIZE,
) -> DataFrame:
    """Grid-search feature sets, window lengths and horizon weightings for every symbol, and return the losses.

    Each model is saved as a run. Its metrics are logged at step 1, since fitting takes a single step, and
    again as the final metrics.
    """
    processed = repartition_by_key_count(
        workspace.processed.read(), "symbol", SEARCHED_SYMBOLS_PER_TASK
    )
    recent_df = splits.filter_trailing_years(processed, train_years)
    fits = per_symbol.fit_grid(
        recent_df,
        list_feature_sets(),
        SEARCH_GRID["seq_len"],
        SEARCH_GRID["weight_decay"],
        splits.get_holdout_size(test_size),
    )
    search_id = workspace.runs.version() + 1
    runs = workspace.runs.upsert(
        with_columns(build_runs(fits, "candidate", run_date), search=literal(search_id))
    )
    # Candidates make up most of the table, so a key lookup would not reduce the scan.
    workspace.metrics.insert_missing(
        add_final_metric_rows(build_metric_rows(runs, run_metric_exprs(), step="1")),
        among="true",
    )
    return with_columns(runs, **describe_feature_set("bundle.features")).selectExpr(
        "symbol",
        "extras",
        "with_signals",
        "bundle.seq_len",
        "fit.weight_decay",
        "fit.train.windows as train_windows",
        "coalesce(fit.test.windows, 0) as test_windows",
        f"{weighted_loss_expr('fit.baseline_loss')} as baseline_loss",
        f"{weighted_loss_expr('fit.train.loss')} as train_loss",
        f"{weighted_loss_expr('fit.test.loss')} as val_loss",
    )


def choose_champions(workspace: Workspace) -> DataFrame:
    """Assign the ``champion`` alias to the best candidate of each symbol's latest search, and return the champions.

    Candidates are ranked by two-day test loss. Earlier searches used different test periods, so their losses
    are not comparable.
    """
    candidates = (
        workspace.runs.read()
        .filter("search is not null")
        .selectExpr(
            "symbol",
            "run_id",
            f"{weighted_loss_expr('fit.test.loss')} as val_loss",
            "fit.test.loss[0] as return_2_test_loss",
            "search",
        )
    )
    sort_key = "struct(-search, return_2_test_loss is null, return_2_test_loss, val_loss, run_id)"
    # Materialise because registration reads the result more than once.
    best_candidates = materialise(
        first_by(candidates, ["symbol"], sort_key).drop("search")
    )
    champions = workspace.table("champions", ["symbol"]).replace(
        register(workspace, best_candidates, "champion")
    )
    return champions.selectExpr(*best_candidates.columns, "new_version as version")


def train_production(
    workspace: Workspace,
    run_date: datetime.date,
    alias: str = "champion",
    train_years: int = TRAIN_YEARS,
    log: DataFrame | None = None,
) -> DataFrame:
    """Retrain the model that ``alias`` points to without a holdout set, and register it as ``production``.

    The alias is resolved against ``log``, which defaults to the current registry. Returns each new model's
    training error per target.
    """
    runs = _retrain(
        workspace, log, alias, "production", run_date, train_years, splits.no_split
    )
    _, registered = run_concurrently(
        workspace.spark,
        lambda: workspace.metrics.insert_missing(
            build_final_metric_rows(runs, run_metric_exprs())
        ),
        lambda: register(workspace, runs, "production"),
    )
    errors = registered.selectExpr(
        "symbol",
        "fit.source_version",
        "new_version",
        "fit.train.windows",
        f"{TRAINING_PERIOD} as data_period",
        explode_horizons(
            target="'return_{k}'",
            baseline_mse="fit.label_variance[{i}]",
            train_mse="fit.train.loss[{i}] * pow(bundle.target_scale[{i}], 2)",
        ),
    )
    return errors.select(
        "symbol",
        "target",
        "source_version",
        "new_version",
        "data_period",
        "windows",
        "baseline_mse",
        "train_mse",
    )


def retrain_challenger(
    workspace: Workspace,
    run_date: datetime.date,
    alias: str = "production",
    train_years: int = TRAIN_YEARS,
    test_size: int = TEST_SIZE,
    log: DataFrame | None = None,
) -> DataFrame:
    """Retrain the model that ``alias`` points to, and register it as ``challenger`` if it beats the incumbent.

    Both models are evaluated on the same windows, each with its own scalers, and compared by two-day loss.
    The incumbent's result is recorded as an evaluation run, and its version is tagged with that run. The alias
    is resolved against ``log``, which defaults to the current registry. Returns the comparison.
    """
    split = partial(splits.split_by_period, test_size=test_size)
    runs = _retrain(workspace, log, alias, "retraining", run_date, train_years, split)
    tested_runs = with_columns(
        runs.filter("fit.test is not null"),
        version="fit.source_version",
        promoted="fit.test.loss[0] < fit.incumbent.loss[0]",
    )
    evaluations = build_test_runs(
        with_columns(tested_runs, alias=literal(alias.lower())), run_date
    )
    comparisons = tested_runs.join(
        evaluations.selectExpr("symbol", "run_id as evaluation"), "symbol"
    )
    incumbent_metrics = build_final_metric_rows(
        evaluations, held_out_metrics("fit.incumbent")
    )
    *_, registered = run_concurrently(
        workspace.spark,
        lambda: workspace.runs.upsert(evaluations),
        lambda: workspace.metrics.insert_missing(
            build_final_metric_rows(tested_runs, run_metric_exprs()).unionByName(
                incumbent_metrics
            )
        ),
        lambda: register(
            workspace, comparisons, "challenger", registry.challenge_events
        ),
    )
    return registered.selectExpr(
        "symbol",
        "version as old_version",
        "bundle.end_date",
        "fit.train.windows as train_windows",
        "fit.test.windows as test_windows",
        "fit.incumbent.loss[0] as old_loss",
        "fit.test.loss[0] as new_loss",
        "fit.train.loss[0] as train_loss",
        "promoted",
        "if(promoted, new_version, null) as new_version",
    )


def train_symbol_forecasters(
    workspace: Workspace, run_date: datetime.date, seq_len: int = SEQ_LEN
) -> DataFrame:
    """Train and save one all-features model per symbol, and return its forecasts on the train and test splits."""
    holdout_size = splits.get_holdout_size()
    with cached(split_recent_history(workspace.processed.read())) as split_df:
        fits = per_symbol.fit_grid(
            split_df, [ALL_FEATURES], [seq_len], [WEIGHT_DECAY], holdout_size
        )
        runs = workspace.runs.upsert(build_runs(fits, "all_features", run_date))
        models = with_columns(serving.load_bundles(runs), version="bigint(null)")
        forecasts = serving.forecast(
            split_df, models, carry=["side", "from_end", *TARGETS]
        )
        within_split = forecasts.filter(
            f"side = 'train' or from_end <= {holdout_size - seq_len + 1}"
        )
        written = workspace.table("symbol_forecasts", DAY_KEY).replace(
            within_split.drop("from_end", "version")
        )
    return build_forecast_pairs(written).select(
        *DAY_KEY, "target", "side", "actual", "predicted"
    )


def backtest_retraining(
    workspace: Workspace,
    retraining_days: Sequence[int] = RETRAINING_DAYS,
    train_years: int = TRAIN_YEARS,
) -> DataFrame:
    """Replay a schedule of days of the month over all history; write the forecasts to ``backtest`` and return them."""
    forecasts = replay_retraining(
        workspace.processed.read(), retraining_days, train_years
    )
    return workspace.table("backtest", [*DAY_KEY, "target"]).replace(forecasts)


def publish_registry(workspace: Workspace) -> DataFrame:
    """Write the registry's current ``model_versions`` and ``model_aliases``, and return the versions."""
    versions = workspace.table("model_versions", registry.VERSION_KEY).replace(
        registry.model_versions(workspace.registry.read())
    )
    workspace.table("model_aliases", ["symbol", "alias"]).replace(
        registry.explode_aliases(versions)
    )
    return versions


def _retrain(
    workspace: Workspace,
    log: DataFrame,
    alias: str,
    experiment: str,
    run_date: datetime.date,
    train_years: int,
    split: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Refit each symbol's linear or boosted ``alias`` model on recent complete rows, and save the runs."""
    log = workspace.registry.read() if log is None else log
    models = serving.get_models_by_alias(log, workspace.registered_runs(log), alias)
    with cached(per_symbol.select_source_models(models)) as source_models:
        recent_df = splits.filter_trailing_years(
            per_symbol.filter_retraining_rows(
                workspace.processed.read(), source_models
            ),
            train_years,
        )
        linear_runs = workspace.runs.upsert(
            build_runs(
                per_symbol.refit(split(recent_df), source_models), experiment, run_date
            )
        )
    return union_all(
        [
            linear_runs,
            *retrain_trees(
                workspace, log, alias, experiment, run_date, train_years, split
            ),
        ]
    )
