"""DuckDB SQL reference queries for the ``experiments`` plans."""

from barflow.plans.shared_sql import (
    BASE_FEATURES,
    SIGNAL_FEATURES,
    each,
    is_strict_json,
)

_SEARCH_PARAMS = (
    "weight_decay",
    "projection_size",
    "hidden_size",
    "num_layers",
    "seq_len",
    "lr",
)
_INTEGER_PARAMS = (
    "input_size",
    "output_size",
    "projection_size",
    "hidden_size",
    "num_layers",
    "seq_len",
    "num_epochs",
)
_FINISHED_CANDIDATES = (
    "select * from model_runs where experiment = 'candidate' and status = 'FINISHED'"
)


def _logged_param_sql(key: str) -> str:
    return f"[p.value for p in params if p.key = '{key}'][-1]"


def logged_number_sql(key: str) -> str:
    number_expr = f"try_cast({_logged_param_sql(key)} as double)"
    is_decimal = rf"regexp_full_match({_logged_param_sql(key)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"if({is_decimal} and isfinite({number_expr}), {number_expr}, null)"


def _logged_list_sql(key: str) -> str:
    is_list = rf"regexp_full_match({_logged_param_sql(key)}, '\[ *(''[^'']*''( *, *''[^'']*'')*)? *\]')"
    return f"if({is_list}, regexp_extract_all({_logged_param_sql(key)}, '''([^'']*)''', 1), null)"


SEARCH_GRID = f"""
select array_to_string(chosen, ',') as extras, with_signals, {each("@", _SEARCH_PARAMS)},
    {list(BASE_FEATURES)} || chosen || if(with_signals, {list(SIGNAL_FEATURES)}, []) as feature_columns,
    len(feature_columns)::int as input_size
from (
    select list_filter(['dividends', 'ma20', 'rsi14', 'atr'], lambda x, i: (n % 15 + 1 >> i - 1) % 2 = 1) as chosen,
        n // 15 % 2 = 1 as with_signals, [0.7e0, 0.8e0, 0.9e0][n // 30 % 3 + 1] as weight_decay,
        [32, 64, 128][n // 90 % 3 + 1] as projection_size, [64, 128, 256][n // 270 % 3 + 1] as hidden_size,
        [2, 3, 4][n // 810 % 3 + 1] as num_layers, [30, 60][n // 2430 % 2 + 1] as seq_len,
        [1e-4, 5e-4][n // 4860 + 1] as lr
    from range(9720) numbers(n))"""

CANDIDATE_GRID = f"""
select g.*, count(run_id) as finished_runs from ({SEARCH_GRID}) g left join (
    select run_id, {_logged_list_sql("feature_columns")} as feature_columns, {each(f"{logged_number_sql('@')} as @", _SEARCH_PARAMS)}
    from ({_FINISHED_CANDIDATES})
) r on {each("g.@ = r.@", ("feature_columns", *_SEARCH_PARAMS), " and ")}
group by all"""

_CONFIG_TEXT_TEMPLATE = (
    "if(json_type(saved['@']) = 'VARCHAR', saved['@'] ->> '$', null)"
)
_TEXT_PARAM_TEMPLATE = (
    f"if(source = 'config', {_CONFIG_TEXT_TEMPLATE}, {_logged_param_sql('@')})"
)
_INTEGER_PARAM_TEMPLATE = rf"""try_cast(if(source = 'config', if(json_type(saved['@']) like '%BIGINT', saved['@'] ->> '$', null),
    nullif(regexp_extract({_logged_param_sql("@")}, '^\d+$'), '')) as int) as @"""
_NUMBER_PARAM_TEMPLATE = f"""if(source = 'config',
    if(json_type(saved['@']) in ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(saved['@'] ->> '$' as double), null),
    {logged_number_sql("@")}) as @"""
_LIST_PARAM_TEMPLATE = f"""if(source = 'config',
    if(json_type(saved['@']) = 'ARRAY' and len([t for t in json_type(saved['@'], '$[*]') if t <> 'VARCHAR']) = 0,
        saved['@'] ->> '$[*]', null),
    {_logged_list_sql("@")}) as @"""

RECOVER_RUN_PARAMS = rf"""
with runs as (
    select *, case when {is_strict_json("config", "OBJECT")} then 'config' when len(params) > 0 then 'params'
        else 'none' end as source
    from model_runs
), configs as (
    select run_id, map_from_entries(list((key, value))) as saved from (
        select run_id, key, value from runs, json_each(if(source = 'config', config, null))
        qualify row_number() over (partition by run_id, key order by id desc) = 1
    ) group by all
)
select run_id, source, {each(f"{_TEXT_PARAM_TEMPLATE} as @", ["model"])}, {each(_INTEGER_PARAM_TEMPLATE, _INTEGER_PARAMS)},
    {each(_NUMBER_PARAM_TEMPLATE, ("lr", "weight_decay"))}, {each(_LIST_PARAM_TEMPLATE, ("feature_columns", "target_columns"))},
    {each(f"{_TEXT_PARAM_TEMPLATE} as @", ("data_period", "scaler"))},
    try_strptime(regexp_extract({each(_TEXT_PARAM_TEMPLATE, ["end_date"])}, '^\d{{8}}$'), '%Y%m%d')::date as end_date
from runs left join configs using (run_id)"""

_DEDUPLICATED_METRICS = """
select * from (
    select * from run_metrics where step >= 1
    qualify row_number() over (partition by run_id, name, step order by log_seq desc) = 1
) where isfinite(value)"""

_MONITORED_LOSSES = f"""
select * from ({_DEDUPLICATED_METRICS})
qualify name = if(bool_or(name = 'val_loss') over (partition by run_id), 'val_loss', 'train_loss')"""


def _early_stop_sql(threshold_expr: str, patience: int) -> str:
    return f"""
    with recursive curve as materialized (
        select *, row_number() over (partition by run_id order by step) as n,
            count(*) over (partition by run_id) as epochs
        from ({_MONITORED_LOSSES})
    ), walk as (
        select run_id, n, step as mark_step, value as mark, 0 as misses from curve where n = 1
        union all
        select c.run_id, c.n, if(value > {threshold_expr}, mark_step, step), if(value > {threshold_expr}, mark, value),
            if(value > {threshold_expr}, misses + 1, 0)
        from walk w join curve c on c.run_id = w.run_id and c.n = w.n + 1 where misses < {patience}
    )
    select run_id, name as watched, if(misses = {patience}, step, null) as stop_step, mark_step, mark as mark_loss,
        epochs - n as epochs_after
    from walk join curve using (run_id, n) qualify n = max(n) over (partition by run_id)"""


EARLY_STOP_RELATIVE = _early_stop_sql("mark * 0.999e0", 10)

EARLY_STOP_ABSOLUTE = _early_stop_sql("mark - 0.001e0", 15)

_BEST_STEPS = f"select * from ({_MONITORED_LOSSES}) qualify row_number() over (partition by run_id order by value, step) = 1"

BEST_EPOCH_METRICS = f"""
select run_id, 'final_' || name as name, step as best_step, value
from ({_DEDUPLICATED_METRICS}) semi join ({_BEST_STEPS}) using (run_id, step)"""

_CANDIDATE_BEST_LOSSES = f"""
select run_id, symbol, params, step as best_step, value as val_loss
from ({_FINISHED_CANDIDATES}) join ({_BEST_STEPS}) using (run_id) where name = 'val_loss'"""

CANDIDATE_LEADERBOARD = f"""
select s.run_id, symbol,
    row_number() over (partition by symbol order by m.value nulls last, val_loss, s.run_id) as place,
    best_step, val_loss, m.value as return_2_test_loss
from ({_CANDIDATE_BEST_LOSSES}) s
left join ({_DEDUPLICATED_METRICS}) m on m.run_id = s.run_id and m.step = best_step and m.name = 'return_2_test_loss'"""

HYPERPARAMETER_EFFECTS = f"""
select setting, value, count(*) as runs, count(distinct symbol) as symbols, avg(val_loss) as mean_loss,
    min(val_loss) as best_loss, first(run_id order by val_loss, run_id) as best_run_id
from (
    select *, unnest({list(_SEARCH_PARAMS)}) as setting, unnest([{each(_logged_param_sql("@"), _SEARCH_PARAMS)}]) as value from ({_CANDIDATE_BEST_LOSSES})
) where value is not null group by all"""
