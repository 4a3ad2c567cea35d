"""Loss curve analysis: best epochs, early stopping and candidate ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barflow.functions.literals import literal, is_in
from barflow.functions.numbers import finite_or_null
from barflow.functions.series import Series
from barflow.operators.frames import with_columns, aggregate_by
from barflow.operators.run_settings import IS_FINISHED_CANDIDATE, param_text_expr
from barflow.operators.skew import GROUP_ROWS, find_hot_keys, add_row_numbers
from barflow.settings import SEARCH_GRID, EarlyStoppingRule

# Losses used to evaluate a run, in priority order; the first one the run has logged is used.
MONITORED_LOSSES = ("val_loss", "train_loss")
RANKING_LOSS = "return_2_test_loss"


def get_epoch_losses(metrics: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Return one row per run and epoch with each metric's last logged value, or null if it is not finite."""
    return aggregate_by(
        metrics.filter(f"step >= 1 and {is_in('name', metric_names)}"),
        ["run_id", "step"],
        **{
            name: finite_or_null(
                f"max_by(value, log_seq) filter (where name = '{name}')"
            )
            for name in metric_names
        },
    )


def get_last_losses(metrics: DataFrame) -> DataFrame:
    """Return each run's ``MONITORED_LOSSES`` at their highest step, or null if that value is not finite."""
    latest_template = "max_by(value, struct(step, log_seq)) filter (where name = '{}')"
    return aggregate_by(
        metrics.filter(is_in("name", MONITORED_LOSSES)),
        ["run_id"],
        **{
            name: finite_or_null(latest_template.format(name))
            for name in MONITORED_LOSSES
        },
    )


def simulate_early_stopping(metrics: DataFrame, rule: EarlyStoppingRule) -> DataFrame:
    """Return where ``rule`` would have stopped each run, its last improvement by then, and the epochs logged after the stop.

    Metrics are deduplicated first, so the simulated loss curve has one entry per epoch.
    """
    curves = aggregate_by(
        get_epoch_losses(metrics, MONITORED_LOSSES),
        ["run_id"],
        **{
            name: f"collect_list(struct(step, {name} as loss)) filter (where {name} is not null)"
            for name in MONITORED_LOSSES
        },
    )
    monitored_curves = curves.filter(
        "size(val_loss) + size(train_loss) > 0"
    ).selectExpr(
        "run_id",
        "if(size(val_loss) > 0, 'val_loss', 'train_loss') as watched",
        "sort_array(if(size(val_loss) > 0, val_loss, train_loss)) as curve",
    )
    state_expr = "named_struct('mark', {}, 'misses', {}, 'epochs', {})".format
    threshold_expr = f"seen.mark.loss * {literal(rule.factor)} - {literal(rule.margin)}"
    simulation_expr = f"""aggregate(slice(curve, 2, size(curve)), {state_expr("curve[0]", 0, 1)}, (seen, epoch) -> case
        when seen.misses = {rule.patience} then seen
        when epoch.loss > {threshold_expr} then {state_expr("seen.mark", "seen.misses + 1", "seen.epochs + 1")}
        else {state_expr("epoch", 0, "seen.epochs + 1")} end)"""
    return with_columns(monitored_curves, seen=simulation_expr).selectExpr(
        "run_id",
        "watched",
        f"if(seen.misses = {rule.patience}, element_at(curve, seen.epochs).step, null) as stop_step",
        "seen.mark.step as mark_step",
        "seen.mark.loss as mark_loss",
        "bigint(size(curve) - seen.epochs) as epochs_after",
    )


def get_best_epoch_metrics(metrics: DataFrame) -> DataFrame:
    """Return each run's metrics as ``final_*`` at its ``best_step``, the earliest with the lowest monitored loss."""
    latest = aggregate_by(
        metrics.filter("step >= 1"),
        ["run_id", "name", "step"],
        value=finite_or_null("max_by(value, log_seq)"),
    )
    sort_key = f"struct(array_position({literal(MONITORED_LOSSES)}, name), value, step)"
    best_expr = f"min(if({is_in('name', MONITORED_LOSSES)}, {sort_key}, null)) over (partition by run_id)"
    best_epoch_metrics = with_columns(
        latest.filter("value is not null"), best=best_expr
    ).filter("step = best.step")
    return best_epoch_metrics.selectExpr(
        "run_id", "concat('final_', name) as name", "step as best_step", "value"
    )


def _get_best_validation_epoch(metrics: DataFrame, *extra_metrics: str) -> DataFrame:
    epochs = get_epoch_losses(metrics, ["val_loss", *extra_metrics]).filter(
        "val_loss is not null"
    )
    fields = ", ".join(["val_loss", "step as best_step", *extra_metrics])
    return aggregate_by(epochs, ["run_id"], best=f"min(struct({fields}))").select(
        "run_id", "best.*"
    )


def build_candidate_leaderboard(
    runs: DataFrame, metrics: DataFrame, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Rank each symbol's finished candidates (``place``) by two-day test loss at the best validation epoch."""
    candidates = runs.filter(IS_FINISHED_CANDIDATE).select("run_id", "symbol")
    scored = candidates.join(
        _get_best_validation_epoch(metrics, RANKING_LOSS), "run_id"
    )
    ranking = Series(
        ("symbol",), f"struct({RANKING_LOSS} is null, {RANKING_LOSS}, val_loss, run_id)"
    )
    ranked = add_row_numbers(
        scored, ranking, find_hot_keys(candidates, ranking.keys, group_rows)
    )
    return ranked.selectExpr(
        "run_id", "symbol", "position as place", "best_step", "val_loss", RANKING_LOSS
    )


def summarise_hyperparameter_effects(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Aggregate the finished candidates' best validation losses by hyperparameter and logged value."""
    param_entries = ", ".join(
        f"'{param}', {param_text_expr(param)}" for param in SEARCH_GRID
    )
    candidates = runs.filter(IS_FINISHED_CANDIDATE).selectExpr(
        "run_id", "symbol", f"map({param_entries}) as settings"
    )
    param_losses = candidates.join(
        _get_best_validation_epoch(metrics), "run_id"
    ).selectExpr(
        "run_id", "symbol", "val_loss", "explode(settings) as (setting, value)"
    )
    return aggregate_by(
        param_losses.filter("value is not null"),
        ["setting", "value"],
        runs="count(*)",
        symbols="count(distinct symbol)",
        mean_loss="avg(val_loss)",
        best_loss="min(val_loss)",
        best_run_id="min(struct(val_loss, run_id)).run_id",
    )
