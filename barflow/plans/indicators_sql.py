"""DuckDB SQL reference queries for the ``indicators`` plans."""

from barflow.plans import shared_sql as shared
from barflow.plans.ingest_sql import INGEST_PRICES
from barflow.plans.shared_sql import (
    OHLCV_COLUMNS,
    BARS,
    INTRADAY_BARS,
    RETURN_COLUMNS,
    each,
    rolling_aggregate,
    with_indicators,
    with_macd,
)

_DAILY_WINDOW = "window w as (partition by symbol order by date)"
_INTRADAY_WINDOW_KEYS = ("symbol, bar_size", "ts")
_MACD_COLUMNS = "ema12, ema26, macd, macd_signal, macd_histogram"

PROCESS_DATA = shared.PROCESSED

PROCESS_NEW_BARS = f"""
with store as materialized ({INGEST_PRICES})
select * from ({shared.processed("select * from store")}) join (
    select symbol, date, is_new from store
    qualify bool_or(is_new) over (partition by symbol)
        and (is_new or row_number() over (partition by symbol, is_new order by date desc) <= 14)
) using (symbol, date)"""

MOVING_AVERAGES = f"""
select symbol, date, {", ".join(f"{rolling_aggregate('avg', 'close', window_size)} as ma{window_size}" for window_size in (5, 10, 20))}
from ({BARS}) {_DAILY_WINDOW}"""

RELATIVE_STRENGTH = (
    f"select symbol, date, avg_gain, avg_loss, rsi14 from ({with_indicators(BARS)})"
)

AVERAGE_TRUE_RANGE = (
    f"select symbol, date, true_range, atr from ({with_indicators(BARS)})"
)

PERCENT_CHANGES = f"""
select symbol, date, (close - lag(close) over w) / nullif(lag(close) over w, 0) as price_change,
    (volume - lag(volume) over w) / nullif(lag(volume) over w, 0) as volume_change
from ({BARS}) {_DAILY_WINDOW}"""

MACD = f"select symbol, date, {_MACD_COLUMNS} from ({with_macd(BARS)})"

VOLATILITY_AND_POSITION = f"""
select symbol, date, if(min20 = max20, 0, deviation) as volatility, min20, max20,
    (close - min20) / nullif(max20 - min20, 0) as price_position
from (
    select *, {rolling_aggregate("stddev_samp", "close", 20)} as deviation,
        {rolling_aggregate("min", "close", 20)} as min20, {rolling_aggregate("max", "close", 20)} as max20
    from ({BARS}) {_DAILY_WINDOW})"""

FORWARD_LABELS = f"""
select symbol, date, close, lead(close) over w as next_close, {each("@", RETURN_COLUMNS)} from ({shared.LABELLED_BARS}) {_DAILY_WINDOW}"""

COMPLETE_CORE_FEATURES = f"""
select * from (
    select symbol, date, {OHLCV_COLUMNS}, month(date)::int as month, day(date)::int as day, ma20, rsi14, atr
    from ({with_indicators(BARS)})
) where columns(*) is not null"""

EXTENDED_INDICATORS = f"""
select * from (
    select symbol, date, {OHLCV_COLUMNS}, ma5, ma10, m.ma20, price_change, volume_change, rsi14, atr,
        macd, macd_signal, macd_histogram, volatility, price_position
    from ({with_indicators(BARS)}) join ({MOVING_AVERAGES}) m using (symbol, date)
    join ({PERCENT_CHANGES}) using (symbol, date) join ({MACD}) using (symbol, date)
    join ({VOLATILITY_AND_POSITION}) using (symbol, date)
) where columns(*) is not null"""

_INTRADAY_ROWS = shared.forward_fill_with_returns(
    with_indicators(INTRADAY_BARS, *_INTRADAY_WINDOW_KEYS),
    ("close", "ma20", "rsi14", "atr"),
    *_INTRADAY_WINDOW_KEYS,
)

INTRADAY_FEATURES = f"""
select symbol, bar_size, ts, close, ma20, rsi14, atr, {each("@", RETURN_COLUMNS)} from ({_INTRADAY_ROWS})"""

INTRADAY_MACD = f"select symbol, bar_size, ts, {_MACD_COLUMNS} from ({with_macd(INTRADAY_BARS, *_INTRADAY_WINDOW_KEYS)})"

MONTHLY_RETURNS = f"""
select horizon, date_trunc('month', date)::date as month, count(*) as samples, avg(actual) as mean,
    stddev_pop(actual) as std, list(actual order by actual) as ordered
from ({shared.ACTUALS}) where actual is not null group by all"""

BUCKETED_PRICE_FEATURES = f"""
select symbol, date, close, ma20, rsi14, atr, return_2, return_5, return_14 from ({PROCESS_DATA})"""
