"""Promote challenger models of any flavor that outperform the production model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from barflow.models.kinds import (
    KINDS,
    ModelFlavor,
    forecast_since_training,
    resolve_served_models,
)
from barflow.operators import registry
from barflow.operators.frames import with_columns, aggregate_by
from barflow.settings import FORECAST_COLUMNS, TARGETS
from barflow.workspace import Workspace

MIN_DAYS = 30

_ALIAS_BY_SIDE = {"old": "production", "new": "challenger"}


def promote_challengers(
    workspace: Workspace,
    min_days: int = MIN_DAYS,
    kinds: Mapping[str, ModelFlavor] = KINDS,
) -> DataFrame:
    """Promote each symbol's challenger to ``production`` if it has lower two-day return error, and return the decisions.

    The models are compared by mean squared error on the same days, after both training periods, and promotion requires
    at least ``min_days`` such days. A symbol has a row only if its aliases resolve to two distinct usable versions with
    at least one such day in common. A concurrent update to ``production`` by another job is not overwritten.
    """
    with workspace.processed.hold() as processed:
        log = workspace.registry.read()
        runs = workspace.registered_runs()
        models = resolve_served_models(
            log, runs, list(_ALIAS_BY_SIDE.values()), kinds, processed.columns
        )
        version_pairs = _pair_model_versions(models)
        forecasts = forecast_since_training(
            processed, models.join(version_pairs, "symbol", "left_semi"), kinds
        )
        comparisons = with_columns(
            _compare_mse(version_pairs, forecasts),
            promoted=f"days >= {min_days:d} and new_mse < old_mse",
        )
        decisions = workspace.table("served/promotions", ["symbol"]).replace(
            comparisons
        )
    workspace.registry.extend(
        lambda: registry.build_promotion_events(
            decisions.filter("promoted"), workspace.registry.read()
        )
    )
    return decisions


def _pair_model_versions(models: DataFrame) -> DataFrame:
    pivot_exprs = {
        f"{side}_{name}": f"max({name}) filter (where alias = '{alias}')"
        for side, alias in _ALIAS_BY_SIDE.items()
        for name in ("version", "kind")
    }
    return aggregate_by(
        models.filter("fault is null"), ["symbol"], **pivot_exprs
    ).filter("old_version <> new_version")


def _compare_mse(version_pairs: DataFrame, forecasts: DataFrame) -> DataFrame:
    squared_error = f"max(pow({FORECAST_COLUMNS[0]} - {TARGETS[0]}, 2))"
    error_exprs = {
        side: f"{squared_error} filter (where version = {side}_version)"
        for side in _ALIAS_BY_SIDE
    }
    daily_errors = aggregate_by(
        forecasts.join(version_pairs, "symbol"),
        [*version_pairs.columns, "date"],
        **error_exprs,
    ).dropna()
    return aggregate_by(
        daily_errors,
        version_pairs.columns,
        days="count(*)",
        **{f"{side}_mse": f"avg({side})" for side in _ALIAS_BY_SIDE},
    )
