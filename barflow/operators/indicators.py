"""Technical indicators and labels. Inputs must not contain NaN or infinity; see ``nullify_non_finite``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barflow.functions.numbers import relative_change
from barflow.functions.series import DAILY, Series
from barflow.operators.frames import with_columns
from barflow.settings import HORIZONS

TREND_PERIOD = 20
MOMENTUM_PERIOD = 14
MOVING_AVERAGE_PERIODS = (5, 10, 20)


def add_calendar(bars: DataFrame) -> DataFrame:
    return with_columns(bars, year="year(date)", month="month(date)", day="day(date)")


def add_moving_averages(
    bars: DataFrame,
    periods: Sequence[int] = MOVING_AVERAGE_PERIODS,
    series: Series = DAILY,
) -> DataFrame:
    """Add ``ma<n>``, the n-row simple moving average of the close, for each period."""
    return with_columns(
        bars,
        **{f"ma{period}": series.rolling("avg", "close", period) for period in periods},
    )


def add_momentum(
    bars: DataFrame, rows: int = MOMENTUM_PERIOD, series: Series = DAILY
) -> DataFrame:
    """Add the relative strength index ``rsi<n>`` and the average true range ``atr``, using simple moving averages.

    Also adds the intermediate columns ``avg_gain``, ``avg_loss`` and ``true_range``. A null change in the
    close counts as zero gain and zero loss, and RSI is null when the close is flat over the window.
    """
    with_changes = with_columns(
        with_columns(bars, previous_close=series.earlier("close")),
        gain="greatest(close - previous_close, 0D)",
        loss="greatest(previous_close - close, 0D)",
        true_range="greatest(high - low, abs(high - previous_close), abs(low - previous_close))",
    )
    with_averages = with_columns(
        with_changes,
        avg_gain=series.rolling("avg", "gain", rows),
        avg_loss=series.rolling("avg", "loss", rows),
        atr=series.rolling("avg", "true_range", rows),
    )
    with_rsi = with_columns(
        with_averages,
        **{f"rsi{rows}": "100 * try_divide(avg_gain, avg_gain + avg_loss)"},
    )
    return with_rsi.drop("previous_close", "gain", "loss")


def add_core_indicators(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add ``ma20``, ``rsi14`` and ``atr``."""
    with_moving_average = add_moving_averages(bars, [TREND_PERIOD], series)
    return add_momentum(with_moving_average, series=series).drop(
        "avg_gain", "avg_loss", "true_range"
    )


def add_percent_changes(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add ``price_change`` and ``volume_change``, the relative changes from the previous row."""
    return with_columns(
        bars,
        price_change=relative_change("close", series.earlier("close")),
        volume_change=relative_change("volume", series.earlier("volume")),
    )


def add_volatility(
    bars: DataFrame, rows: int = TREND_PERIOD, series: Series = DAILY
) -> DataFrame:
    """Add the close's rolling sample stddev (``volatility``), min and max, and its ``price_position`` in that range."""
    min_col, max_col = f"min{rows}", f"max{rows}"
    with_rolling_stats = with_columns(
        bars,
        volatility=series.rolling("stddev_samp", "close", rows),
        **{
            min_col: series.rolling("min", "close", rows),
            max_col: series.rolling("max", "close", rows),
        },
    )
    return with_columns(
        with_rolling_stats,
        price_position=f"try_divide(close - {min_col}, {max_col} - {min_col})",
    )


def forward_fill(
    rows: DataFrame, columns: Sequence[str], series: Series = DAILY
) -> DataFrame:
    """Replace nulls in ``columns`` with the last non-null value; leading nulls remain null."""
    return with_columns(rows, **{name: series.filled(name) for name in columns})


def add_forward_returns(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add ``return_<k>``, the relative change of the close over the next k rows, for each horizon."""
    returns = {
        f"return_{k}": relative_change(series.later("close", k), "close")
        for k in HORIZONS
    }
    return with_columns(bars, **returns)
