"""Standard scaling per symbol, fitted on the ``train`` split only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barflow.functions.literals import literal
from barflow.functions.numbers import as_double_array
from barflow.functions.series import DAILY
from barflow.operators.frames import with_columns, aggregate_by
from barflow.settings import CONSTANT_STDDEV_THRESHOLD


def _scale_expr(mean: str, stddev: str) -> str:
    """Return SQL for the scale: the standard deviation, or 1 for a constant column so that it is only centred."""
    return f"if({stddev} > abs({mean}) * {literal(CONSTANT_STDDEV_THRESHOLD)}, {stddev}, 1D)"


def fit_scalers(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Return the feature and target names, means and scales for each symbol that has training rows."""
    # Unpivot before aggregating, since per-column aggregates generate a method too large for the JVM to compile.
    unpivoted = df.filter("side = 'train'").selectExpr(
        "symbol",
        f"posexplode({as_double_array((*features, *targets))}) as (index, value)",
    )
    column_stats = aggregate_by(
        unpivoted,
        ["symbol", "index"],
        samples="count(*)",
        mean="avg(value)",
        scale=_scale_expr("avg(value)", "stddev_pop(value)"),
    )
    symbol_stats = aggregate_by(
        column_stats,
        ["symbol"],
        samples="max(samples)",
        fitted="sort_array(collect_list(struct(index, mean, scale)))",
    )
    array_exprs = {}
    for role, names, start in (
        ("feature", features, 1),
        ("target", targets, len(features) + 1),
    ):
        array_exprs[f"{role}_names"] = f"cast({literal(names)} as array<string>)"
        array_exprs |= {
            f"{role}_{stat}": f"slice(fitted.{stat}, {start}, {len(names)})"
            for stat in ("mean", "scale")
        }
    return with_columns(symbol_stats, **array_exprs).drop("fitted")


def explode_scalers(scalers: DataFrame) -> DataFrame:
    """Explode fitted scalers into one row per symbol and column."""
    entries_sql = ", ".join(
        f"transform({role}_names, (name, i) -> "
        f"named_struct('name', name, 'role', '{role}', 'mean', {role}_mean[i], 'scale', {role}_scale[i]))"
        for role in ("feature", "target")
    )
    exploded = scalers.selectExpr("symbol", "samples", f"inline(concat({entries_sql}))")
    return exploded.select("symbol", "name", "role", "samples", "mean", "scale")


def standardise(
    df: DataFrame, features: Sequence[str], targets: Sequence[str] = ()
) -> DataFrame:
    """Add ``features`` and ``targets`` arrays, standardised using each symbol's training statistics.

    Fits and transforms in a single pass. Symbols without training rows are dropped.
    """
    columns = (*features, *targets)
    with_stats = with_columns(
        with_columns(
            df,
            **{
                f"train_{name}": f"if(side = 'train', double({name}), null)"
                for name in columns
            },
        ),
        samples=DAILY.overall("count_if(side = 'train')"),
        **{f"mean_{name}": DAILY.overall(f"avg(train_{name})") for name in columns},
        **{
            f"std_{name}": DAILY.overall(f"stddev_pop(train_{name})")
            for name in columns
        },
    )
    scaled_exprs = {
        name: f"({name} - mean_{name}) / {_scale_expr(f'mean_{name}', f'std_{name}')}"
        for name in columns
    }
    return with_stats.filter("samples > 0").selectExpr(
        *df.columns,
        f"{as_double_array(scaled_exprs[name] for name in features)} as features",
        f"{as_double_array(scaled_exprs[name] for name in targets)} as targets",
    )


def apply_scalers(
    df: DataFrame, scalers: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Scale like ``standardise``, using saved scalers that were fitted on the same column lists."""
    array_exprs = {
        f"{role}s": as_double_array(
            [
                f"({name} - {role}_mean[{i}]) / {role}_scale[{i}]"
                for i, name in enumerate(names)
            ]
        )
        for role, names in (("feature", features), ("target", targets))
    }
    return with_columns(df.join(scalers, "symbol"), **array_exprs).select(
        *df.columns, *array_exprs
    )


def unscale_targets(
    df: DataFrame, scalers: DataFrame, column: str = "targets"
) -> DataFrame:
    """Inverse-transform the array ``column`` of scaled targets or forecasts back to unscaled returns."""
    unscaled_expr = (
        f"transform({column}, (value, i) -> value * target_scale[i] + target_mean[i])"
    )
    joined = df.join(scalers.select("symbol", "target_mean", "target_scale"), "symbol")
    return with_columns(joined, **{column: unscaled_expr}).select(*df.columns)
