"""DuckDB reference queries for the ``news`` plans."""

from barflow.plans.shared_sql import (
    LAST_DAY,
    PROCESSED,
    RETURN_COLUMNS,
    SIGNAL_FEATURES,
    each,
    is_strict_json,
)

KEYWORD_RELEVANCE = """
select ingest_seq, symbol, kind, matched, len(matched) > 0 as relevant from (
    select *, coalesce(list_sort(list_distinct([
        lower(k) for k in case kind when 'company' then company_keywords when 'industry' then industry_keywords end
        if k <> '' and (contains(lower(title), lower(k)) or contains(lower(snippet), lower(k)))
    ])), []) as matched
    from news_articles left join instruments using (symbol))"""

COMPANY_MENTIONS = """
select p.symbol, ingest_seq, a.symbol as filed_under, date, list(phrase order by phrase) as matched
from (select distinct symbol, lower(unnest(company_keywords)) as phrase from instruments) p
join (select * replace (lower(title) as title) from news_articles) a on phrase <> '' and contains(title, phrase)
group by all"""

EXACT_NEWS_REACH = """
select source, year(date)::int as year, count(*) as stored_rows,
    count(distinct link) as links, count(distinct symbol) as symbols
from news_articles where source is not null and date is not null group by all"""


def _windows(days_sql: str) -> str:
    news_list_template = """coalesce(
        list({title: title, date: a.date, source: source} order by a.date, ingest_seq) filter (kind = '@'), []
    ) as @_news"""
    return f"""
    select d.symbol, d.date, {each("count(*) filter (kind = '@') as @_count", ("company", "industry"))},
        {each(news_list_template, ("company", "industry"))}
    from ({days_sql}) d left join news_articles a on a.symbol = d.symbol and a.date between d.date - 7 and d.date
    group by d.symbol, d.date"""


NEWS_WINDOWS = _windows(
    f"select symbol, unnest(generate_series(start_date, {LAST_DAY}, interval 1 day))::date as date from instruments"
)

SIGNAL_BACKFILL_PLAN = f"""
with stored as (
    select upper(stock) as stock, date, bool_or(not coalesce({each("isfinite(@)", SIGNAL_FEATURES, " and ")}, false)) as broken
    from news_signals where date is not null group by all
), calendar as (
    select symbol as stock, latest,
        unnest(generate_series(coalesce(earliest, start_date), {LAST_DAY}, interval 1 day))::date as date
    from instruments
    left join (select stock, min(date) as earliest, max(date) as latest from stored group by all) s on s.stock = symbol
)
select stock, date, case when broken then 'incomplete' when date < latest then 'missing' else 'new' end as reason
from calendar left join stored using (stock, date) where broken is not false"""

DUE_DAY_WINDOWS = _windows(
    f"select stock as symbol, date from ({SIGNAL_BACKFILL_PLAN})"
)

_RESPONSE_FIELDS = r"""
select ingest_seq, key, type,
    if(type in ('BIGINT', 'UBIGINT', 'DOUBLE')
            or type = 'VARCHAR' and regexp_full_match(value ->> '$', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
        try_cast(value ->> '$' as double), null) as number
from replies, json_each(if(is_object, payload, null))
qualify row_number() over (partition by ingest_seq, key order by id desc) = 1"""

VALIDATE_REPLIES = rf"""
with replies as (
    select *, {is_strict_json("payload", "OBJECT")} as is_object
    from (select distinct *, regexp_extract(response, '(?s)\{{.*\}}') as payload from scorer_replies)
), fields as (
    select ingest_seq,
        count(*) filter (key = 'stock' and type = 'VARCHAR' or key in {SIGNAL_FEATURES} and type <> 'NULL') as present,
        {each("max(number) filter (key = '@') as @", SIGNAL_FEATURES)}
    from ({_RESPONSE_FIELDS}) group by all
)
select ingest_seq, upper(stock) as stock, date, verdict, {each("if(verdict = 'ok', @, null) as @", SIGNAL_FEATURES)} from (
    select *, case
        when status is distinct from 200 or response is null then 'no_reply'
        when not is_object then 'not_json'
        when present is distinct from 5 then 'missing_field'
        when {each("@ is null", SIGNAL_FEATURES, " or ")} then 'not_number'
        when {each("abs(@) > 1", SIGNAL_FEATURES, " or ")} then 'out_of_range'
        else 'ok' end as verdict
    from replies left join fields using (ingest_seq))"""

GENERATE_SIGNALS = f"""
with attempts as (
    select *, row_number() over day as attempt, count(*) filter (status = 429) over day as limited
    from ({VALIDATE_REPLIES}) join (select distinct ingest_seq, status from scorer_replies) using (ingest_seq)
    window day as (partition by stock, date order by ingest_seq)
), answers as (
    select * from attempts where verdict = 'ok' and attempt <= 10 and limited = 0
    qualify row_number() over (partition by stock, date order by attempt) = 1
)
select stock, date, {each("@", SIGNAL_FEATURES)}, attempt::int as attempt
from ({SIGNAL_BACKFILL_PLAN}) left join answers using (stock, date)
qualify bool_and(answers.attempt is not null) over (partition by stock order by date)"""

SIGNAL_ACCURACY = f"""
select symbol, horizon, count(*) as samples, avg(((signal > 0) = (actual > 0))::int) as direction_accuracy,
    if(min(signal) < max(signal) and min(actual) < max(actual), corr(signal, actual), null) as correlation
from (
    select symbol, unnest([2, 5, 14]) as horizon, unnest([{each("@", SIGNAL_FEATURES[:3])}]) as signal,
        unnest([{each("@", RETURN_COLUMNS)}]) as actual
    from ({PROCESSED})
) where signal is not null and actual is not null group by all"""

SCORER_EXAMPLES = f"""
select stock, s.date, count(*) as articles, {each("return_@_signal as stored_@", (2, 5, 14))}
from (
    select * replace (upper(stock) as stock) from news_signals
    qualify row_number() over (partition by upper(stock), date order by ingest_seq desc) = 1
) s join news_articles a on a.symbol = s.stock and a.date between s.date - 7 and s.date
where title is not null and {each("isfinite(@)", SIGNAL_FEATURES[:3], " and ")}
group by all"""
