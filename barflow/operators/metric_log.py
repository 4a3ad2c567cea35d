"""The long-format metrics table that all jobs log to: one value per run, symbol, step and name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

METRICS_SCHEMA = "run_id string, symbol string, step bigint, name string, value double"
METRIC_KEY = ("symbol", "run_id", "step", "name")


def build_metric_rows(
    runs: DataFrame, metrics: Mapping[str, str], step: str
) -> DataFrame:
    """Unpivot to one row per run and non-null metric. ``metrics`` maps names to SQL expressions."""
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in metrics.items()
    )
    unpivoted = runs.selectExpr(
        "run_id",
        "symbol",
        f"bigint({step}) as step",
        f"stack({len(metrics)}, {stack_args}) as (name, value)",
    )
    return unpivoted.filter("value is not null")


def build_final_metric_rows(runs: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Build each run's final metric rows, logged at step 0 with a ``final_`` name prefix."""
    return build_metric_rows(
        runs, {f"final_{name}": expr for name, expr in metrics.items()}, step="0"
    )


def add_final_metric_rows(metric_rows: DataFrame) -> DataFrame:
    """Add a ``final_`` copy next to each metric row of a single-step run, so the repeated value compresses away."""
    stack_expr = "stack(2, step, name, 0L, concat('final_', name)) as (step, name)"
    return metric_rows.selectExpr("run_id", "symbol", stack_expr, "value")
