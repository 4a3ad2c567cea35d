"""Skew-aware features over intraday series, where a single series may hold a large share of the feed."""

from pyspark.sql import DataFrame

from barflow.functions.series import INTRADAY, Series
from barflow.operators import indicators
from barflow.operators.frames import with_columns, repartition_by_keys, aggregate_by
from barflow.operators.long_series import forward_fill_across_blocks, split_into_blocks
from barflow.operators.macd import MACD_COLUMNS, add_macd, add_macd_in_blocks
from barflow.operators.prices import BAR_KEY, deduplicate_bars, clean_intraday_feed
from barflow.operators.skew import GROUP_ROWS, transform_by_key_skew, find_hot_keys
from barflow.settings import CORE_INDICATORS, HORIZONS, TARGETS

_FILL_COLUMNS = ("close", *CORE_INDICATORS)
_FEATURE_COLUMNS = (*BAR_KEY, *_FILL_COLUMNS, *TARGETS)


def build_intraday_features(feed: DataFrame, block_rows: int = GROUP_ROWS) -> DataFrame:
    """Compute forward-filled indicators and forward returns for every intraday bar in the raw price feed."""
    cleaned_feed = clean_intraday_feed(feed)
    return transform_by_key_skew(
        deduplicate_bars(cleaned_feed).select(*BAR_KEY, "high", "low", "close"),
        find_hot_keys(cleaned_feed, INTRADAY.keys, block_rows),
        ordinary=_compute_features,
        split=lambda bars: _compute_features_in_blocks(bars, block_rows),
    )


def _compute_features(bars: DataFrame) -> DataFrame:
    df = indicators.add_core_indicators(
        repartition_by_keys(bars, *INTRADAY.keys), INTRADAY
    )
    df = indicators.forward_fill(df, _FILL_COLUMNS, INTRADAY)
    return indicators.add_forward_returns(df, INTRADAY).select(*_FEATURE_COLUMNS)


def _compute_features_in_blocks(bars: DataFrame, block_rows: int) -> DataFrame:
    block_series = INTRADAY.within("block")
    df = split_into_blocks(
        bars,
        INTRADAY,
        block_rows,
        before=indicators.TREND_PERIOD - 1,
        after=max(HORIZONS),
    )
    df = indicators.add_core_indicators(df, block_series).filter("margin >= 0")
    df = forward_fill_across_blocks(df, INTRADAY, _FILL_COLUMNS)
    return (
        indicators.add_forward_returns(df, block_series)
        .filter("margin = 0")
        .select(*_FEATURE_COLUMNS)
    )


def compute_intraday_macd(feed: DataFrame, block_rows: int = GROUP_ROWS) -> DataFrame:
    """Compute EMAs and MACD lines for every intraday bar in the raw price feed."""
    cleaned_feed = clean_intraday_feed(feed)
    with_macd = transform_by_key_skew(
        deduplicate_bars(cleaned_feed).select(*BAR_KEY, "close"),
        find_hot_keys(cleaned_feed, INTRADAY.keys, block_rows),
        ordinary=lambda bars: add_macd(
            repartition_by_keys(bars, *INTRADAY.keys), INTRADAY
        ),
        split=lambda bars: add_macd_in_blocks(bars, INTRADAY, block_rows),
    )
    return with_macd.select(*BAR_KEY, *MACD_COLUMNS)


def resample_to_daily(bars: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate deduplicated intraday bars into one daily bar per series, ``date`` and ``extra_keys``."""
    return aggregate_by(
        bars,
        [*extra_keys, *INTRADAY.keys, "date"],
        open="min_by(open, ts) filter (where open is not null)",
        high="max(high)",
        low="min(low)",
        close="max_by(close, ts) filter (where close is not null)",
        volume="sum(volume)",
        bars="count(*)",
    )


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bars of each series, as many as are needed to compute its current indicators.

    Spark also applies the limit before the shuffle, so a long series is never sent to one task in full.
    """
    latest_first = Series(INTRADAY.keys, "ts desc")
    return (
        with_columns(bars, age=latest_first.row_number())
        .filter(f"age <= {indicators.TREND_PERIOD}")
        .drop("age")
    )


def current_indicators(latest_bars: DataFrame) -> DataFrame:
    """Compute indicators, without forward-filling, for each series' last bar from ``get_latest_bars`` output."""
    df = with_columns(
        indicators.add_core_indicators(latest_bars, INTRADAY),
        next_ts=INTRADAY.later("ts"),
    )
    return df.filter("next_ts is null").select(*BAR_KEY, *_FILL_COLUMNS)
