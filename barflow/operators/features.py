"""Feature tables over daily bars."""

from pyspark.sql import DataFrame

from barflow.functions.numbers import finite_or_null
from barflow.functions.series import DAILY, Series
from barflow.operators import indicators
from barflow.operators.frames import (
    drop_null_rows,
    with_columns,
    nullify_non_finite,
    repartition_by_keys,
    aggregate_by,
)
from barflow.operators.macd import MACD_COLUMNS, add_macd
from barflow.settings import (
    OHLCV_COLUMNS,
    CALENDAR_FEATURES,
    CORE_INDICATORS,
    HORIZONS,
    SIGNAL_FEATURES,
    TARGETS,
)

_BAR_COLUMNS = ("symbol", "date", *OHLCV_COLUMNS)
PROCESSED_COLUMNS = (
    *_BAR_COLUMNS,
    "dividends",
    *CALENDAR_FEATURES,
    *CORE_INDICATORS,
    *TARGETS,
    *SIGNAL_FEATURES,
)
EXTENDED_INDICATORS = (
    "ma5",
    "ma10",
    "ma20",
    "price_change",
    "volume_change",
    "rsi14",
    "atr",
    "macd",
    "macd_signal",
    "macd_histogram",
    "volatility",
    "price_position",
)
# If these are non-null, so are the moving averages and the MACD lines, which depend only on the close.
_EXTENDED_REQUIRED_COLUMNS = (
    *OHLCV_COLUMNS,
    "price_change",
    "volume_change",
    "rsi14",
    "atr",
    "price_position",
)


def prepare_daily_series(bars: DataFrame) -> DataFrame:
    """Replace non-finite values with null and repartition once for all downstream per-symbol steps."""
    return repartition_by_keys(nullify_non_finite(bars), "symbol")


def attach_signals(bars: DataFrame, signals: DataFrame) -> DataFrame:
    """Add each day's latest news signal, with null or non-finite values set to 0. Days without a signal get nulls.

    Bars and signals are unioned, partitioned by ``stock`` (the upper-cased symbol) and sorted so that a day's
    latest signal immediately precedes its bars. Later windows partitioned by ``stock`` need no further shuffle.
    """
    feature_exprs = ", ".join(
        f"coalesce({finite_or_null(name)}, 0D) as {name}" for name in SIGNAL_FEATURES
    )
    score_expr = f"struct(date, {feature_exprs}) as score"
    scores = signals.selectExpr(
        "upper(stock) as stock", "date", "ingest_seq as arrival", score_expr
    )
    unioned = with_columns(bars, stock="upper(symbol)").unionByName(
        scores.filter("date is not null"), allowMissingColumns=True
    )
    filled = with_columns(
        repartition_by_keys(unioned, "stock"),
        newest=Series(("stock",), "date, score is null, arrival").filled("score"),
    )
    same_day_exprs = (
        f"if(newest.date = date, newest.{name}, null) as {name}"
        for name in SIGNAL_FEATURES
    )
    return filled.filter("score is null").selectExpr(
        *bars.columns, "stock", *same_day_exprs
    )


def add_price_features(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add calendar columns, indicators and forward returns to ``prepare_daily_series`` output, and fill nulls.

    Order matters: indicators are computed before prices are forward-filled, and returns after.
    """
    df = indicators.add_core_indicators(bars, series)
    df = indicators.forward_fill(df, (*OHLCV_COLUMNS, *CORE_INDICATORS), series)
    df = indicators.add_calendar(indicators.add_forward_returns(df, series))
    return with_columns(df, dividends="coalesce(dividends, 0D)")


def build_processed_table(bars: DataFrame, signals: DataFrame) -> DataFrame:
    """Build the return forecasters' features and targets for every bar, using a single shuffle."""
    df = attach_signals(nullify_non_finite(bars), signals)
    return add_price_features(df, DAILY.within("stock")).select(*PROCESSED_COLUMNS)


def compute_processed_changes(
    bars: DataFrame, signals: DataFrame, processed: DataFrame
) -> DataFrame:
    """Return the rows to upsert into ``processed``; ``is_new`` flags those after the symbol's latest stored date.

    These are a symbol's new bars and the earlier bars whose forward returns they complete. If a late-arriving
    bar backfills a gap, all of the symbol's bars are recomputed. Unchanged symbols are skipped.
    """
    df = prepare_daily_series(bars).join(summarise_history(processed), "symbol", "left")
    df = with_columns(df, is_new="coalesce(date > latest_date, true)")
    has_backfill = f"{DAILY.overall('count_if(not is_new)')} <> stored_rows"
    first_new_expr = f"if({has_backfill}, {DAILY.overall('min(date)')}, {DAILY.overall('min(if(is_new, date, null))')})"
    updated_symbol_bars = with_columns(df, first_new=first_new_expr).filter(
        "first_new is not null"
    )
    with_horizon_end = with_columns(
        add_price_features(updated_symbol_bars),
        reach=DAILY.later("date", max(HORIZONS)),
    )
    changed = with_horizon_end.filter("reach is null or reach >= first_new")
    return attach_signals(changed, signals).select(*PROCESSED_COLUMNS, "is_new")


def build_labelled_closes(bars: DataFrame) -> DataFrame:
    """Forward-fill the close and add forward returns, the ground truth for evaluating forecasts."""
    return indicators.add_forward_returns(
        indicators.forward_fill(prepare_daily_series(bars), ["close"])
    )


def build_labelled_bars(bars: DataFrame) -> DataFrame:
    """Forward-fill the OHLCV columns, then add forward returns and calendar columns."""
    filled = indicators.forward_fill(prepare_daily_series(bars), OHLCV_COLUMNS)
    return indicators.add_calendar(indicators.add_forward_returns(filled))


def build_complete_labelled_bars(bars: DataFrame) -> DataFrame:
    """Return the ``build_labelled_bars`` rows with no null OHLCV or target values."""
    return drop_null_rows(build_labelled_bars(bars), (*OHLCV_COLUMNS, *TARGETS))


def build_strict_features(bars: DataFrame) -> DataFrame:
    """Build calendar columns and core indicators, dropping rows with nulls instead of filling them."""
    df = indicators.add_calendar(
        indicators.add_core_indicators(prepare_daily_series(bars))
    )
    columns = (*OHLCV_COLUMNS, "month", "day", *CORE_INDICATORS)
    return drop_null_rows(df, columns).select("symbol", "date", *columns)


def build_extended_features(bars: DataFrame) -> DataFrame:
    """Add all twelve ``EXTENDED_INDICATORS`` and drop bars with a null indicator or OHLCV value."""
    df = add_macd(_add_window_indicators(bars))
    return drop_null_rows(df, _EXTENDED_REQUIRED_COLUMNS).select(
        *_BAR_COLUMNS, *EXTENDED_INDICATORS
    )


def build_extended_closes(bars: DataFrame) -> DataFrame:
    """Return the closes of the ``build_extended_features`` rows, skipping the expensive EMA computation."""
    return drop_null_rows(
        _add_window_indicators(bars), _EXTENDED_REQUIRED_COLUMNS
    ).select("symbol", "date", "close")


def _add_window_indicators(bars: DataFrame) -> DataFrame:
    df = indicators.add_momentum(
        indicators.add_percent_changes(prepare_daily_series(bars.select(*_BAR_COLUMNS)))
    )
    df = indicators.add_volatility(indicators.add_moving_averages(df))
    return df.select(
        *_BAR_COLUMNS,
        *(name for name in EXTENDED_INDICATORS if name not in MACD_COLUMNS),
    )


def get_head_and_tail(bars: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return each symbol's first (``head``) and last (``tail``) bars, numbered from the start and end respectively."""
    numbered = with_columns(
        prepare_daily_series(bars),
        head=DAILY.position(),
        tail=DAILY.from_end(),
        total_rows=DAILY.overall("count(*)"),
    )
    unpivot_expr = "stack(2, 'head', int(head), 'tail', int(tail)) as (edge, position)"
    unpivoted = numbered.filter(f"least(head, tail) <= {num_rows}").selectExpr(
        "symbol", unpivot_expr, "date", *OHLCV_COLUMNS, "dividends", "total_rows"
    )
    return unpivoted.filter(f"position <= {num_rows}")


def summarise_history(bars: DataFrame) -> DataFrame:
    """Return each symbol's row count (``stored_rows``) and ``latest_date``."""
    return aggregate_by(
        bars, ["symbol"], stored_rows="count(*)", latest_date="max(date)"
    )
