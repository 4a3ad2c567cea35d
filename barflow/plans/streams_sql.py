"""DuckDB reference queries for the ``streams`` plans."""

from barflow.plans.ingest_sql import LANDED_BARS, PAGE_ARTICLES, merge_articles_sql
from barflow.plans.news_sql import VALIDATE_REPLIES
from barflow.plans.shared_sql import (
    BARS,
    INTRADAY_BARS,
    PREDICTIONS_WITH_ACTUALS,
    SIGNAL_FEATURES,
    nullify_non_finite,
    with_indicators,
)

STREAM_PRICE_UPSERT = f"""
select *, null::bigint as ingest_seq from ({BARS})
union all
select * exclude (start_date) from ({LANDED_BARS}) anti join daily_bars using (symbol, date) where date >= start_date"""

STREAM_NEWS_UPSERT = merge_articles_sql(PAGE_ARTICLES)

STREAM_SIGNAL_UPSERT = f"""
select upper(stock) as stock, date, {nullify_non_finite(*SIGNAL_FEATURES)}, origin from (
    select *, 'stored' as origin from news_signals where date is not null
    union all by name select *, 'reply' as origin from ({VALIDATE_REPLIES}) where verdict = 'ok'
) qualify row_number() over (partition by upper(stock), date order by origin = 'stored', ingest_seq desc) = 1"""

UPDATE_FROM_FILES = f"""
select symbol, store, count(*) as stored_rows, max(date) as latest_date from (
    select symbol, 'prices' as store, date from ({STREAM_PRICE_UPSERT})
    union all select symbol, kind, date from ({STREAM_NEWS_UPSERT}) where kind in ('company', 'industry')
    union all select stock, 'signals', date from ({STREAM_SIGNAL_UPSERT})
) group by all"""


def _daily_rollup_sql(bars: str) -> str:
    return f"""
    select symbol, bar_size, ts::date as date, first(open order by ts) filter (open is not null) as open,
        max(high) as high, min(low) as low, last(close order by ts) filter (close is not null) as close,
        sum(volume)::bigint as volume, count(*) as bars
    from ({bars}) group by symbol, bar_size, ts::date"""


STREAM_DAILY_BARS = _daily_rollup_sql(INTRADAY_BARS)

_ON_TIME_BARS = """
select * from used where on_time
qualify row_number() over (partition by symbol, bar_size, ts order by ingest_seq) = 1"""

STREAM_CLOSED_DAYS = f"""
with used as (
    select * replace (upper(symbol) as symbol, {nullify_non_finite("open", "high", "low", "close")}),
        fetched_at < ts::date + interval 48 hour as on_time
    from price_feed where bar_size <> '1d' and ts <= fetched_at
)
select * replace (coalesce(bars, 0) as bars, coalesce(late_rows, 0) as late_rows)
from ({_daily_rollup_sql(_ON_TIME_BARS)}) full join (
    select symbol, bar_size, ts::date as date, count(distinct ingest_seq) as late_rows
    from used where not on_time group by all
) using (symbol, bar_size, date)
where date + interval 48 hour <= (select max(ts) from used where on_time)"""

STREAM_LATEST_INDICATORS = f"""
select symbol, bar_size, ts, close, ma20, rsi14, atr from ({with_indicators(INTRADAY_BARS, "symbol, bar_size", "ts")})
qualify ts = max(ts) over (partition by symbol, bar_size)"""

STREAM_PREDICTION_MONITOR = f"""
select run_id, target, date_trunc('month', date)::date as month, count(*) as samples, avg(error) as mae,
    avg((predicted * actual > 0)::int) as direction_accuracy
from ({PREDICTIONS_WITH_ACTUALS}) where actual <> 0 group by all"""
