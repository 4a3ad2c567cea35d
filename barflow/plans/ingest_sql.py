"""DuckDB SQL reference queries for the ``ingest`` plans."""

from barflow.plans.shared_sql import (
    OHLCV_COLUMNS,
    BARS,
    CLEAN_FEED,
    LAST_DAY,
    each,
    is_strict_json,
)

CLEAN_PRICE_FEED = CLEAN_FEED

_DEDUPLICATED_DIVIDENDS = """
select symbol, date, if(isfinite(dividends), dividends, null) as dividends from (
    select upper(symbol) as symbol, dividends, ingest_seq,
        timezone(coalesce(z.name, 'UTC'), timezone('UTC', ex_time))::date as date
    from dividend_feed left join pg_timezone_names() z on z.name = exchange_tz
    where ex_time is not null
) qualify row_number() over (partition by symbol, date order by ingest_seq) = 1"""

CLEAN_DIVIDENDS = f"""
select symbol, date, dividends from ({_DEDUPLICATED_DIVIDENDS}) join instruments using (symbol) where date >= start_date"""

LANDED_BARS = f"""
select symbol, date, {OHLCV_COLUMNS}, dividends, ingest_seq, start_date from (
    select *, ts::date as date from ({CLEAN_FEED}) where bar_size = '1d'
    qualify row_number() over (partition by symbol, ts::date order by ingest_seq) = 1
) join instruments using (symbol) left join ({_DEDUPLICATED_DIVIDENDS}) using (symbol, date)"""

INGEST_PRICES = f"""
select *, false as is_new from ({BARS})
union all
select symbol, date, {OHLCV_COLUMNS}, dividends, true from ({LANDED_BARS})
left join (select symbol, max(date) as latest from daily_bars group by symbol) using (symbol)
where date >= coalesce(latest + 1, start_date)"""

_PAGES = f"""
select distinct * replace (upper(symbol) as symbol),
    coalesce(status = 200, false) and {is_strict_json("body", "OBJECT")} as good
from news_pages where kind in ('company', 'industry')"""

_TEXT_FIELD_TEMPLATE = "if(json_type(item, '$.@') = 'VARCHAR', item ->> '$.@', null)"
_RELATIVE_DATE_TEMPLATE = r"""
when regexp_full_match(plain, '\d+ @s? ago') then try((fetched_at - to_@s(split_part(plain, ' ', 1)::int))::date)"""

PAGE_ARTICLES = rf"""
select * exclude (day), if(year(day) between 1 and 9999, day, null) as date from (
    select *, case
        when regexp_full_match(plain, '\d{{4}}-\d\d-\d\d') then try_cast(plain as date)
        when regexp_full_match(plain, '[a-z]{{3}} \d\d?, \d{{4}}') then try_strptime(plain, '%b %d, %Y')::date
        when regexp_full_match(plain, '\d\d? [a-z]{{3}} \d{{4}}') then try_strptime(plain, '%d %b %Y')::date
        {each(_RELATIVE_DATE_TEMPLATE, ("minute", "hour", "day", "week", "month", "year"), "")} end as day
    from (
        select ingest_seq, position::int as position, symbol, kind, slice_start, fetched_at,
            {each(f"{_TEXT_FIELD_TEMPLATE} as @", ("title", "link", "snippet", "source"))},
            {each(_TEXT_FIELD_TEMPLATE, ["imageUrl"])} as image_url, {each(_TEXT_FIELD_TEMPLATE, ["date"])} as date_text,
            lower(trim(date_text, ' ')) as plain
        from (
            select *, unnest(items) as item, generate_subscripts(items, 1) as position
            from (select *, json_extract(if(good, body, null), '$.news[*]') as items from ({_PAGES}))
        ) where json_type(item) = 'OBJECT'))"""

PARSE_NEWS_PAGES = f"""
select ingest_seq, position, symbol, kind, title, link, snippet, source, image_url, date_text, date
from ({PAGE_ARTICLES})"""


def merge_articles_sql(landed_sql: str) -> str:
    return f"""
    select symbol, kind, link, title, snippet, date, source, image_url, is_new from (
        select *, false as is_new from news_articles union all by name select *, true as is_new from ({landed_sql})
    ) where link is not null
    qualify row_number() over (partition by symbol, kind, link order by is_new, ingest_seq, position) = 1"""


INGEST_NEWS = merge_articles_sql(
    f"""
select a.* from ({PAGE_ARTICLES}) a anti join (
    select symbol, kind, slice_start from ({_PAGES}) group by all having not bool_or(good)
) failed on a.symbol = failed.symbol and a.kind = failed.kind and a.slice_start > failed.slice_start"""
)

DOWNLOAD_UPDATE_DATA = f"""
select symbol, store, count(*) filter (is_new) as rows_added, count(is_new) as rows_after,
    min(date) filter (is_new) as first_new_date, max(date) filter (is_new) as last_new_date
from (select symbol, unnest(['prices', 'company', 'industry']) as store from instruments) left join (
    select symbol, 'prices' as store, date, is_new from ({INGEST_PRICES})
    union all select symbol, kind, date, is_new from ({INGEST_NEWS}) where kind in ('company', 'industry')
) using (symbol, store)
group by all"""

INGEST_WIRE_HEADLINES = f"""
select symbol, id, timestamp '1970-01-01' + to_seconds(seconds) as published_at, headline from (
    select upper(symbol) as symbol, ingest_seq, position, try_cast(item ->> 'id' as bigint) as id,
        try_cast(item ->> 'datetime' as bigint) as seconds, item ->> 'headline' as headline
    from (
        select *, unnest(items) as item, generate_subscripts(items, 1) as position from (
            select *, json_extract(if({is_strict_json("body", "ARRAY")}, body, null), '$[*]') as items
            from news_pages where kind = 'wire' and status = 200))
    where json_type(item, '$.id') like '%BIGINT' and json_type(item, '$.datetime') like '%BIGINT'
        and json_type(item, '$.headline') = 'VARCHAR'
) where id is not null and seconds is not null
qualify row_number() over (partition by symbol, id order by seconds, ingest_seq, position) = 1"""

SERIES_ENDS = f"""
select symbol, edge, position::int as position, date, {OHLCV_COLUMNS}, dividends, total_rows from (
    select *, unnest(['head', 'tail']) as edge, unnest([n, total_rows + 1 - n]) as position from (
        select *, row_number() over (partition by symbol order by date) as n,
            count(*) over (partition by symbol) as total_rows
        from ({BARS}))
) where position <= 5"""

RESUME_POINTS = """
select symbol, store, count(stored) as stored_rows, max(date) as latest_date,
    if(store in ('prices', 'signals'), coalesce(max(date) + 1, start_date), coalesce(max(date), start_date - 7))
        as resume_date
from (select symbol, start_date, unnest(['prices', 'company', 'industry', 'signals']) as store from instruments)
left join (
    select symbol, 'prices' as store, date, 1 as stored from daily_bars
    union all select symbol, kind, date, 1 from news_articles where kind in ('company', 'industry')
    union all select upper(stock), 'signals', date, 1 from news_signals
) using (symbol, store)
group by symbol, store, start_date"""

NEWS_FETCH_PLAN = f"""
select symbol, kind, min(day) as slice_start, max(day) as slice_end, query,
    'cdr:1,cd_min:' || strftime(min(day), '%m/%d/%Y') || ',cd_max:' || strftime(max(day), '%m/%d/%Y') as date_filter
from (
    select symbol, store as kind, unnest(generate_series(resume_date, {LAST_DAY}, interval 1 day))::date as day,
        array_to_string(
            ['"' || k || '"' for k in if(store = 'company', company_keywords, industry_keywords) if k <> ''], ' OR '
        ) as query
    from ({RESUME_POINTS}) join instruments using (symbol) where store in ('company', 'industry')
) where query <> ''
group by symbol, kind, query, day - dayofweek(day)::int"""

WIRE_FETCH_PLAN = f"""
select symbol, min(day) as slice_start, max(day) as slice_end
from (select symbol, unnest(generate_series(start_date, {LAST_DAY}, interval 1 day))::date as day from instruments)
group by symbol, year(day), month(day)"""
