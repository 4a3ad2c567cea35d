"""Profile data across all symbols using mergeable sketches, so no group is ever sorted or collected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barflow.functions.horizons import explode_horizons
from barflow.functions.literals import literal
from barflow.functions.numbers import population_std
from barflow.operators.evaluation import (
    ABSOLUTE_ERROR,
    RELATIVE_ERROR,
    build_forecast_pairs,
    filter_monitored_pairs,
)
from barflow.operators.features import build_labelled_closes
from barflow.operators.frames import with_columns, aggregate_by

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 buckets give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _aggregate_quantiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int], **exact_aggs: str
) -> DataFrame:
    fractions = literal([percentile / 100 for percentile in percentiles])
    aggregated = aggregate_by(
        df,
        keys,
        **exact_aggs,
        quantiles=f"approx_percentile(value, {fractions}, {QUANTILE_ACCURACY})",
    )
    percentile_columns = {
        f"p{percentile:02d}": f"quantiles[{i}]"
        for i, percentile in enumerate(percentiles)
    }
    return with_columns(aggregated, **percentile_columns).drop("quantiles")


def compute_return_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Summarise the distribution of forward returns per horizon and month."""
    returns = build_labelled_closes(bars.select("symbol", "date", "close")).selectExpr(
        "trunc(date, 'month') as month",
        explode_horizons(horizon="{k}", value="return_{k}"),
    )
    return _aggregate_quantiles(
        returns.filter("value is not null"),
        ["horizon", "month"],
        percentiles,
        samples="count(*)",
        mean="avg(value)",
        std=population_std("value"),
    )


def compute_error_quantiles(
    daily_forecasts: DataFrame,
    runs: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute absolute and relative error quantiles per experiment and target from ``build_daily_forecasts`` output."""
    pairs = filter_monitored_pairs(
        build_forecast_pairs(
            daily_forecasts.join(runs.select("run_id", "experiment"), "run_id")
        )
    )
    unpivot_expr = f"stack(2, 'error', {ABSOLUTE_ERROR}, 'error_pct', {RELATIVE_ERROR}) as (measure, value)"
    errors = pairs.selectExpr("experiment", "target", unpivot_expr)
    return _aggregate_quantiles(
        errors, ["experiment", "target", "measure"], percentiles, samples="count(*)"
    )


def summarise_news_coverage(articles: DataFrame) -> DataFrame:
    """Compute the row count and approximate distinct link and symbol counts per news source and year."""
    with_year = with_columns(
        articles.filter("source is not null and date is not null"), year="year(date)"
    )
    return aggregate_by(
        with_year,
        ["source", "year"],
        stored_rows="count(*)",
        links=_approx_distinct_expr("link"),
        symbols=_approx_distinct_expr("symbol"),
    )


def _approx_distinct_expr(column: str) -> str:
    return f"hll_sketch_estimate(hll_sketch_agg({column}, {HLL_LG_CONFIG_K}))"
