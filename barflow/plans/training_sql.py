"""DuckDB SQL for the ``training`` result columns that do not depend on the fitted model."""

from barflow.plans import shared_sql as shared
from barflow.plans.datasets_sql import NEXT_CLOSE_WINDOWS, NEXT_CLOSES
from barflow.plans.experiments_sql import SEARCH_GRID
from barflow.plans.ingest_sql import INGEST_NEWS, INGEST_PRICES
from barflow.plans.news_sql import GENERATE_SIGNALS
from barflow.plans.serving_sql import MONITOR_PRODUCTION
from barflow.plans.shared_sql import (
    PROCESSED,
    RETURN_COLUMNS,
    each,
    filter_last_two_years,
    with_split_position,
)

_RETURNS_NOT_NULL = each("@ is not null", RETURN_COLUMNS, " and ")
_UNPIVOT_ACTUALS = f"unnest({list(RETURN_COLUMNS)}) as target, unnest([{each('@', RETURN_COLUMNS)}]) as actual"

_TRAIN_AGGREGATE_SUFFIX = (
    "(@) filter (from_end > 74) over (partition by symbol, extras, with_signals)"
)
_SCALED_SQUARED_ERROR_TEMPLATE = f"pow(@ - avg{_TRAIN_AGGREGATE_SUFFIX}, 2) / if(min{_TRAIN_AGGREGATE_SUFFIX} = max{_TRAIN_AGGREGATE_SUFFIX}, 1, var_pop{_TRAIN_AGGREGATE_SUFFIX}) as miss_@"

CANDIDATE_BASELINES = f"""
with kept as (
    select symbol, extras, with_signals, {each("@", RETURN_COLUMNS)},
        row_number() over (candidate order by date) as n, row_number() over (candidate order by date desc) as from_end
    from ({filter_last_two_years(PROCESSED)}) join (select distinct extras, with_signals from ({SEARCH_GRID}))
        on {each("(@ is not null or extras not like '%@%')", ("ma20", "rsi14", "atr"), " and ")}
        and (confidence is not null or not with_signals)
    where {each("@ is not null", shared.BASE_FEATURES, " and ")} and {_RETURNS_NOT_NULL}
    window candidate as (partition by symbol, extras, with_signals)
), sides as (
    select symbol, extras, with_signals, seq_len,
        count(*) filter (n >= seq_len and from_end > 74) as train_windows,
        count(*) filter (from_end <= 75 - seq_len) as test_windows,
        {each("avg(miss_@) filter (n >= seq_len and from_end > 74) as @", RETURN_COLUMNS)}
    from (select *, unnest([30, 60]) as seq_len from (select *, {each(_SCALED_SQUARED_ERROR_TEMPLATE, RETURN_COLUMNS)} from kept))
    group by all having train_windows > 0
)
select symbol, extras, with_signals, seq_len, d as weight_decay, train_windows, test_windows,
    d * return_2 + d * (1 - d) * return_5 + (1 - d) * (1 - d) * return_14 as baseline_loss
from (select *, unnest([0.7e0, 0.8e0, 0.9e0]) as d from sides)"""

NEXT_VERSIONS = """
select symbol, max(version) + 1 as new_version from registry_log where action = 'register' group by all"""

PRODUCTION_BASELINES = f"""
select symbol, target, version as source_version, new_version,
    strftime(min(date), '%Y%m%d') || '_' || strftime(max(date), '%Y%m%d') as data_period,
    count(*) filter (n >= seq_len) as windows, var_pop(actual) filter (n >= seq_len) as baseline_mse
from (
    select *, {_UNPIVOT_ACTUALS} from (
        select *, row_number() over (partition by symbol order by date) as n
        from ({shared.select_model_rows(PROCESSED, "champion")}))
) join ({NEXT_VERSIONS}) using (symbol)
group by all having windows > 0"""


def _incumbent_losses_sql(processed_sql: str) -> str:
    test_rows_sql = "select * exclude (version, seq_len) from split where side = 'test'"
    forecasts_sql = shared.with_forecasts(
        test_rows_sql, shared.with_usable_bundle(shared.resolved("production"))
    )
    return f"""
    with split as materialized ({shared.period_split(shared.select_model_rows(processed_sql, "production"))})
    select symbol, old_version, end_date, train_windows, test_windows, error / variance as old_loss from (
        select symbol, version as old_version, max(date) as end_date, count(*) - max(seq_len) + 1 as train_windows,
            if(min(return_2) = max(return_2), 1, var_pop(return_2)) as variance
        from split where side = 'train' group by all having train_windows > 0
    ) join (
        select symbol, count(*) as test_windows, avg(pow(forecasts[1] - return_2, 2)) as error
        from ({forecasts_sql}) group by all
    ) using (symbol)"""


INCUMBENT_LOSSES = _incumbent_losses_sql(PROCESSED)


def _saved_model_errors_sql(alias: str) -> str:
    test_rows_sql = "select * exclude (version, seq_len) from split where side = 'test'"
    forecasts_sql = shared.with_forecasts(
        test_rows_sql, shared.with_usable_bundle(shared.resolved(alias))
    )
    return f"""
    with split as materialized ({shared.period_split(shared.select_model_rows(PROCESSED, alias))})
    select symbol, '{alias}' as alias, target, version, data_version, windows, error / variance as test_loss, mae,
        direction_accuracy
    from (
        select symbol, target, version, if(min(actual) = max(actual), 1, var_pop(actual)) as variance,
            strftime(min(date), '%Y%m%d') || '_' || strftime(max(date), '%Y%m%d') as data_version
        from (select *, {_UNPIVOT_ACTUALS} from split where side = 'train') group by all
    ) join (
        select symbol, target, count(*) as windows, avg(pow(forecast - actual, 2)) as error,
            avg(abs(forecast - actual)) as mae, avg(((forecast > 0) = (actual > 0))::int) as direction_accuracy
        from (select symbol, unnest(forecasts) as forecast, {_UNPIVOT_ACTUALS} from ({forecasts_sql})) group by all
    ) using (symbol, target)"""


EVALUATION_RUNS = f"({_saved_model_errors_sql('production')}) union all ({_saved_model_errors_sql('challenger')})"

_UPDATED_SIGNALS = """
select * from news_signals s anti join gained g on upper(s.stock) = g.stock and s.date = g.date
union all by name select * from gained"""

CYCLE_COUNTS = f"""
with store as materialized ({INGEST_PRICES}), gained as materialized ({GENERATE_SIGNALS}),
    features as materialized ({shared.processed("select * from store", _UPDATED_SIGNALS)})
select symbol,
    (select count(*) from store t where t.symbol = i.symbol and is_new) as bars_added,
    (select count(*) from ({INGEST_NEWS}) t where t.symbol = i.symbol and is_new) as articles_added,
    (select count(*) from gained t where t.stock = i.symbol) as signals_added,
    (select count(*) from features t where t.symbol = i.symbol) as processed_rows,
    (select count(*) from features t where t.symbol = i.symbol and {shared.IS_COMPLETE_ROW}) as complete_rows,
    end_date, old_loss
from instruments i left join ({_incumbent_losses_sql("select * from features")}) using (symbol)"""

_WINDOW_END_ROWS = f"""
select * from ({with_split_position(shared.RECENT_SPLIT)}) where place >= 30
qualify bool_or(side = 'train') over (partition by symbol)"""

SYMBOL_WINDOW_LABELS = f"""
select symbol, date, side, {_UNPIVOT_ACTUALS} from ({_WINDOW_END_ROWS})"""

POOLED_TEST_LABELS = f"""
select symbol, date, {_UNPIVOT_ACTUALS}
from ({with_split_position(shared.ratio_split(f"select * from ({PROCESSED}) where {shared.IS_COMPLETE_ROW}"))})
where side = 'test' and place >= 30"""

NEXT_CLOSE_BASELINES = f"""
select symbol, date, label, sqrt(avg(pow(label - train_mean, 2)) over (partition by symbol)) as baseline_rmse
from (select *, avg(label) filter (side = 'train') over (partition by symbol) as train_mean from ({NEXT_CLOSE_WINDOWS}))
where side = 'val'"""

FINAL_FIT_BASELINES = f"""
select symbol, count(*) as total_samples, max(date) as last_date, var_pop(label) as baseline_loss from (
    select symbol, date, lead(next_close) over w as label from ({NEXT_CLOSES})
    window w as (partition by symbol order by date) qualify row_number() over w >= 30 and label is not null
) group by all"""

BOOSTED_WINDOWS = f"""
select symbol, date, side, coalesce(new_version, 1) as version, {_UNPIVOT_ACTUALS}
from (
    select * from ({with_split_position(shared.RECENT_SPLIT)}) where place >= 30
    qualify bool_or(side = 'train') over (partition by symbol)
) left join ({NEXT_VERSIONS}) using (symbol)"""

# Window counts and baseline loss shared by all configurations in the boosted-tree hyperparameter search.
SEARCH_BASELINE = f"""
select count(*) filter (side = 'train') as train_windows, count(*) filter (side = 'test') as test_windows,
    avg(0.7 * labels[1] ** 2 + 0.21 * labels[2] ** 2 + 0.09 * labels[3] ** 2) filter (side = 'train') as baseline_loss
from (
    select side, place, {shared.standardise_columns(RETURN_COLUMNS)} as labels
    from ({with_split_position(shared.RECENT_SPLIT)}) qualify count(*) over (partition by symbol) > 74
) where place >= 30"""


def _daily_forecasts_sql(alias: str) -> str:
    """Build the query for the daily ``forecasts`` of ``alias``. Forecasts are null for models in the ``trees`` CTE."""
    linear_models_sql = f"select * from ({shared.resolved(alias)}) anti join trees using (symbol, version)"
    features_not_null = each("@ is not null", shared.ALL_FEATURES, " and ")
    return f"""
    select symbol, '{alias}' as alias, date, version, 'linear' as kind, {each("@", RETURN_COLUMNS)}, forecasts
    from ({shared.with_forecasts(PROCESSED, shared.with_usable_bundle(linear_models_sql))}) where date > end_date
    union all
    select symbol, '{alias}', date, version, 'trees', {each("@", RETURN_COLUMNS)}, [null, null, null]
    from (from ({PROCESSED}) qualify count_if({features_not_null}) over (partition by symbol order by date rows 29 preceding) = 30)
    join trees using (symbol) semi join ({shared.resolved(alias)}) using (symbol, version) where date > end_date"""


MIXED_MODEL_DAYS = f"""
with trees as materialized (
    select symbol, version, max(date) as end_date from ({BOOSTED_WINDOWS}) where side = 'train' group by all
)
from (
    with registry_log as materialized (
        from main.registry_log union all by name
        select 1::bigint << 62 as log_seq, symbol, version, unnest(['register', 'alias']) as action,
            'challenger' as name
        from trees
    )
    select symbol, alias, date, version, kind, {_UNPIVOT_ACTUALS}, unnest(forecasts) as predicted
    from ({_daily_forecasts_sql("production")} union all {_daily_forecasts_sql("challenger")})
)"""

# Tree model losses depend on the fitted model, so they are null here.
MIXED_MODEL_TESTS = f"""
with trees as materialized (
    select symbol, 'challenger' as alias, target, version, data_version, count(*) as windows
    from ({BOOSTED_WINDOWS}) join (
        select symbol, strftime(min(date), '%Y%m%d') || '_' || strftime(max(date), '%Y%m%d') as data_version
        from ({shared.RECENT_SPLIT}) where side = 'train' group by all
    ) using (symbol) where side = 'test' group by all
)
from ({EVALUATION_RUNS}) anti join trees using (symbol, alias) union all by name from trees"""

PROMOTION_COMPARISONS = f"""
with known as materialized (from ({MIXED_MODEL_DAYS}) where target = 'return_2' and actual is not null)
select symbol, old.version as old_version, new.version as new_version, new.kind as new_kind, count(*) as days,
    avg((old.predicted - old.actual) ** 2) as old_mse
from (from known where alias = 'production') as old join (from known where alias = 'challenger') as new
using (symbol, date) where old.version <> new.version group by all"""

CONCURRENT_JOB_INPUTS = f"""
select symbol, versions_before, samples as monitor_samples, mae as monitor_mae, old_loss, windows as production_windows
from (select symbol, count(distinct version) versions_before from registry_log where action = 'register' group by all)
left join (from ({MONITOR_PRODUCTION}) where target = 'return_2') using (symbol)
left join ({INCUMBENT_LOSSES}) using (symbol)
left join (from ({PRODUCTION_BASELINES}) where target = 'return_2') using (symbol)"""

BACKTEST_BASELINES = f"""
with kept as materialized (
    select *, row_number() over (partition by symbol order by date) as n, date - (day - 1) % 3 as trained_on
    from (select *, lead(date, 14) over (partition by symbol order by date) as known_on from ({PROCESSED}))
    where {shared.IS_COMPLETE_ROW}
), training_rows as (
    select symbol, schedule.trained_on, n, {each("@", RETURN_COLUMNS)}
    from (select distinct symbol, trained_on from kept) schedule join kept using (symbol)
    where known_on < schedule.trained_on
    qualify date >= max(date) over (partition by symbol, schedule.trained_on) - interval 2 year
), models as (
    select symbol, trained_on, count(*) as train_windows, [{each("avg(@)", RETURN_COLUMNS)}] as baselines
    from (from training_rows qualify n >= min(n) over (partition by symbol, trained_on) + 29) group by all
)
select symbol, date, trained_on, train_windows, {_UNPIVOT_ACTUALS}, unnest(baselines) as baseline
from kept join models using (symbol, trained_on) where n >= 30"""
