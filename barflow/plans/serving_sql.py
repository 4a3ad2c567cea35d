"""DuckDB reference queries for the ``serving`` plans."""

from barflow.plans import shared_sql as shared
from barflow.plans.shared_sql import (
    PROCESSED,
    RETURN_COLUMNS,
    each,
    select_latest_events,
    resolved,
    with_forecasts,
)

_PRODUCTION_MODELS = shared.with_usable_bundle(resolved("production"))

REGISTRY_STATE = f"""
select r.symbol, r.version, r.run_id, s.value as stage, coalesce(aliases, []) as aliases, t.value as last_evaluated_run
from ({select_latest_events("register", "version")}) r
left join ({select_latest_events("stage", "version")}) s using (symbol, version)
left join (select * from ({select_latest_events("tag", "version, name")}) where name = 'last_evaluated_run') t
    using (symbol, version)
left join (
    select symbol, version, list(lower(name) order by lower(name)) as aliases
    from ({select_latest_events("alias", "lower(name)")}) where name is not null group by all
) using (symbol, version)"""

_LAST_LOSS_TEMPLATE = """(
    select if(isfinite(value), value, null) from run_metrics m where m.run_id = r.run_id and name = '@'
    order by step desc, log_seq desc limit 1) as @"""

RESOLVE_MODEL_ALIAS = " union all ".join(
    f"""
    select symbol, '{alias}' as alias, coalesce(resolved_by, 'none') as resolved_by, version, run_id,
        {each(_LAST_LOSS_TEMPLATE, ("train_loss", "val_loss"))}
    from instruments left join ({resolved(alias)}) r using (symbol)"""
    for alias in ("production", "champion", "challenger")
)

MODEL_SIGNATURES = f"""
select symbol, version, role, position::int as position, name,
    case when name in ('volume', 'year', 'month', 'day') then 'int'
        when name in {(*shared.ALL_FEATURES, *RETURN_COLUMNS)} then 'float'
        when name = 'symbol' then 'string' when name = 'date' then 'datetime' end as type
from (
    select *, generate_subscripts(names, 1) as position, unnest(names) as name from (
        select v.symbol, version, unnest(['input', 'output']) as role,
            unnest([bundle.features, {list(RETURN_COLUMNS)}]) as names
        from ({select_latest_events("register", "version")}) v join model_runs using (run_id)
        where bundle.features is not null))"""

FORECAST_LATEST = f"""
select symbol, r.version, date,
    case when r.version is null then 'no_model' when m.seq_len is null then 'unusable'
        when coalesce(stored_rows, 0) < m.seq_len then 'short_history'
        when forecasts is null then 'null_feature' else 'ok' end as status,
    forecasts[1] as return_2, forecasts[2] as return_5, forecasts[3] as return_14
from instruments
left join ({resolved("production")}) r using (symbol)
left join ({_PRODUCTION_MODELS}) m using (symbol)
left join (select symbol, max(date) as date, count(*) as stored_rows from daily_bars group by all) using (symbol)
left join ({with_forecasts(PROCESSED, _PRODUCTION_MODELS)}) using (symbol, date)"""

SCORE_HISTORY = f"""
select symbol, version, date, date > end_date as after_training,
    forecasts[1] as predicted_2, forecasts[2] as predicted_5, forecasts[3] as predicted_14
from ({with_forecasts(PROCESSED, shared.with_usable_bundle(select_latest_events("register", "version")))})"""

FEATURE_DRIFT = f"""
select symbol, position::int as position, feature, version, count(*) as samples, avg(value) as mean_scaled,
    {shared.stable_stddev("value")} as std_scaled, max(abs(value)) as max_abs_scaled
from (
    select symbol, version, generate_subscripts(features, 1) as position, unnest(features) as feature,
        unnest(scaled) as value
    from ({shared.scale_by_model(PROCESSED, _PRODUCTION_MODELS)}) where date > end_date
) where value is not null group by all"""

_TEST_ROWS = "select * exclude (version, seq_len) from split where side = 'test'"
_UNPIVOT_ACTUALS = f"unnest({list(shared.RETURN_COLUMNS)}) as target, unnest([{shared.each('@', shared.RETURN_COLUMNS)}]) as actual"

# For a linear model, ablating a feature is equivalent to setting its weights to zero.
FEATURE_RELIANCE = f"""
with split as materialized ({shared.period_split(shared.select_model_rows(PROCESSED, "production"))}),
blinded as (
    select * exclude (trial) replace (trial as version, list_transform(weights,
        lambda own: list_transform(own, lambda w, i: if((i - 1) % len(features) + 1 = trial, 0, w))) as weights)
    from (select *, unnest(range(len(features) + 1)) as trial from ({_PRODUCTION_MODELS}))
), losses as materialized (
    select symbol, trial, target, windows, error / variance as loss from (
        select symbol, version as trial, target, count(*) as windows, avg(pow(forecast - actual, 2)) as error
        from (
            select symbol, version, unnest(forecasts) as forecast, {_UNPIVOT_ACTUALS}
            from ({with_forecasts(_TEST_ROWS, "from blinded")})
        ) group by all
    ) join (
        select symbol, target, if(min(actual) = max(actual), 1, var_pop(actual)) as variance
        from (select symbol, {_UNPIVOT_ACTUALS} from split where side = 'train') group by all
    ) using (symbol, target)
)
select symbol, 'production' as alias, version, 'linear' as kind, blind.trial::int as position,
    features[blind.trial] as feature, blind.windows, target, whole.loss as test_loss, blind.loss as blind_loss
from losses blind join losses whole using (symbol, target) join ({_PRODUCTION_MODELS}) using (symbol)
where blind.trial > 0 and whole.trial = 0"""

MONITOR_PRODUCTION = f"""
select symbol, target, version, count(*) as samples, max(date) as last_date, avg(abs(predicted - actual)) as mae,
    avg((predicted * actual > 0)::int) as direction_accuracy
from (
    select symbol, version, date, unnest({list(RETURN_COLUMNS)}) as target, unnest(forecasts) as predicted,
        unnest([{each("@", RETURN_COLUMNS)}]) as actual
    from ({with_forecasts(PROCESSED, _PRODUCTION_MODELS)}) where date > end_date
) where actual <> 0 group by all"""
