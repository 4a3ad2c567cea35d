"""DuckDB SQL reference queries for the ``datasets`` plans."""

from barflow.plans import shared_sql as shared
from barflow.plans.indicators_sql import EXTENDED_INDICATORS
from barflow.plans.shared_sql import (
    OHLCV_COLUMNS,
    BASE_FEATURES,
    COMPLETE_BARS,
    RETURN_COLUMNS,
    each,
    period_split,
    ratio_split,
    standardise_columns,
)

_VALUE_COLUMNS = f"{OHLCV_COLUMNS}, {each('@', RETURN_COLUMNS)}"
_SIDE_WINDOW = "window w as (partition by symbol, side order by date)"
_NEXT_CLOSE_FEATURES = "close volume ma5 ma10 ma20 rsi14 atr macd macd_signal volatility price_position".split()

TRAILING_PERIOD = f"""
select anchor, symbol, date, (latest - interval 2 year)::date as period_start, {_VALUE_COLUMNS}
from ({COMPLETE_BARS}) join (
    select 'all_rows' as anchor, symbol, max(date) as latest from daily_bars group by symbol
    union all select 'complete_rows', symbol, max(date) from ({COMPLETE_BARS}) group by symbol
) using (symbol)
where date >= period_start"""

SPLIT_BY_RATIO = f"select symbol, date, position, side, {_VALUE_COLUMNS} from ({ratio_split(COMPLETE_BARS)})"

SPLIT_BY_PERIOD = f"select symbol, date, from_end, side, {_VALUE_COLUMNS} from ({period_split(COMPLETE_BARS)})"

FIT_SCALERS = f"""
select symbol, name, if(name in {RETURN_COLUMNS}, 'target', 'feature') as role, count(*) as samples, avg(value) as mean,
    if(min(value) = max(value), 1, stddev_pop(value)) as scale
from (
    select symbol, unnest({[*BASE_FEATURES, *RETURN_COLUMNS]}) as name, unnest([{each("@::double", (*BASE_FEATURES, *RETURN_COLUMNS))}]) as value
    from ({period_split(COMPLETE_BARS)}) where side = 'train'
) group by symbol, name"""

SCALE_ROWS = f"""
select symbol, date, side, {standardise_columns(BASE_FEATURES)} as features, {standardise_columns(RETURN_COLUMNS)} as targets
from ({period_split(COMPLETE_BARS)}) qualify count(*) over (partition by symbol) > 74"""

SEQUENCE_WINDOWS = f"""
select symbol, date, min(date) over w as first_date, list([{each("@::double", BASE_FEATURES)}]) over w as features,
    [{each("@", RETURN_COLUMNS)}] as targets
from ({COMPLETE_BARS}) window w as (partition by symbol order by date rows 29 preceding)
qualify count(*) over w = 30"""

LATEST_WINDOWS = f"""
select symbol, seq_len, date, total_rows,
    case when total_rows < seq_len then 'short_history'
        when list_count(flatten(history[-seq_len:])) < 8 * seq_len then 'null_feature' else 'ok' end as status,
    if(status = 'ok', history[-seq_len:], null) as features
from (
    select *, unnest([30, 60]) as seq_len from (
        select symbol, max(date) as date, count(*) as total_rows,
            list([{each("@::double", BASE_FEATURES)}] order by date) as history
        from ({shared.LABELLED_BARS}) group by symbol))"""

DATASET_SNAPSHOTS = f"""
select symbol, stored_rows, {each("coalesce(@, 0) as @", ("complete_rows", "train_rows", "test_rows"))},
    start_date, end_date, strftime(start_date, '%Y%m%d') || '_' || strftime(end_date, '%Y%m%d') as data_period,
    lower(symbol) || '_train_dataset_' || data_period as dataset_name
from (select symbol, count(*) as stored_rows from daily_bars group by symbol)
left join (select symbol, count(*) as complete_rows from ({COMPLETE_BARS}) group by symbol) using (symbol)
left join (
    select symbol, count(*) filter (side = 'train') as train_rows, count(*) filter (side = 'test') as test_rows,
        min(date) filter (side = 'train') as start_date, max(date) filter (side = 'train') as end_date
    from ({period_split(shared.filter_last_two_years(COMPLETE_BARS))}) group by symbol
) using (symbol)"""

TRAINING_TENSORS = f"""
select symbol, date, side, list(scaled) over (w rows 29 preceding) as features, targets from (
    select symbol, date, side, {standardise_columns(shared.ALL_FEATURES)} as scaled, {standardise_columns(RETURN_COLUMNS)} as targets
    from ({shared.RECENT_SPLIT}) qualify count(*) over (partition by symbol) > 74
) {_SIDE_WINDOW} qualify row_number() over w >= 30"""

NEXT_CLOSES = f"""
select *, lead(close) over (partition by symbol order by date) as next_close from ({EXTENDED_INDICATORS})
qualify next_close is not null"""

NEXT_CLOSE_WINDOWS = f"""
select symbol, date, side, list(scaled) over (w rows 29 preceding) as features, lead(next_close) over w as label
from (select *, {standardise_columns(_NEXT_CLOSE_FEATURES)} as scaled from ({ratio_split(NEXT_CLOSES, "val")}))
{_SIDE_WINDOW} qualify row_number() over w >= 30 and label is not null"""

LABEL_DISTRIBUTION = f"""
select symbol, side, count(*) as samples, avg(label) as label_mean, {shared.stable_stddev("label")} as label_std
from ({NEXT_CLOSE_WINDOWS}) group by all"""
