"""DuckDB SQL reference queries for the ``evaluation`` plans."""

from barflow.plans.experiments_sql import logged_number_sql
from barflow.plans.shared_sql import PREDICTIONS_WITH_ACTUALS, resolved

TARGET_ERRORS = f"""
select run_id, target, count(*) as samples, avg(error * error) as mse, sqrt(avg(error * error)) as rmse,
    avg(error) as mae, avg(((predicted > 0) = (actual > 0))::int) as direction_accuracy
from ({PREDICTIONS_WITH_ACTUALS}) group by all"""

WEIGHTED_LOSS = f"""
select run_id, samples, d as weight_decay, loss_2, loss_5, loss_14,
    d * loss_2 + d * (1 - d) * loss_5 + (1 - d) * (1 - d) * loss_14 as val_loss
from (
    select run_id, coalesce({logged_number_sql("weight_decay")}, 0.7) as d, count(*) as samples,
        avg(pow(errors['return_2'] / bundle.target_scale[1], 2)) as loss_2,
        avg(pow(errors['return_5'] / bundle.target_scale[2], 2)) as loss_5,
        avg(pow(errors['return_14'] / bundle.target_scale[3], 2)) as loss_14
    from (
        select run_id, map_from_entries(list((target, error))) as errors from ({PREDICTIONS_WITH_ACTUALS})
        group by run_id, symbol, date having count(*) = 3
    ) join model_runs using (run_id)
    where len(bundle.target_scale) = 3 and len([s for s in bundle.target_scale if isfinite(s) and s > 0]) = 3
    group by all)"""

BATCH_MEAN_LOSS = f"""
select run_id, target, sum(size)::bigint as samples, count(*) as batches, sum(mse * size) / sum(size) as row_mse,
    avg(mse) as batch_mse
from (
    select run_id, target, count(*) as size, avg(error * error) as mse
    from (select *, row_number() over (partition by run_id, target order by date, symbol) as n from ({PREDICTIONS_WITH_ACTUALS}))
    group by run_id, target, (n - 1) // 64
) group by all"""

MONITOR_METRIC_LOG = f"""
select run_id, symbol, epoch(date)::bigint as step,
    unnest(['actual_', 'predicted_', 'error_', 'error_pct_', 'direction_correct_']) || target as name,
    unnest([actual, predicted, error, error / abs(actual), (predicted * actual > 0)::int]) as value
from ({PREDICTIONS_WITH_ACTUALS})
where actual <> 0 and run_id in (select run_id from model_runs where experiment = 'production')"""

PROMOTION_DECISIONS = f"""
with pairs as materialized (select * from ({PREDICTIONS_WITH_ACTUALS}) where target = 'return_2'),
    runs as (
        select r.run_id, r.symbol, p.version as old_version, p.run_id as old_run
        from model_runs r left join ({resolved("production")}) p using (symbol)
        where experiment = 'retraining' and status = 'FINISHED')
select run_id, symbol, old_version, coalesce(samples, 0) as samples, new_mse, old_mse,
    coalesce(new_mse < old_mse, false) as promote
from runs left join (
    select runs.run_id, count(*) as samples, avg(n.error * n.error) as new_mse, avg(o.error * o.error) as old_mse
    from runs join pairs n on n.run_id = runs.run_id and n.symbol = runs.symbol
    join pairs o on o.run_id = old_run and o.symbol = runs.symbol and o.date = n.date
    group by all
) using (run_id)"""

ORDERED_ERRORS = f"""
select experiment, target, measure, count(*) as samples, list(value order by value) as ordered from (
    select experiment, target, unnest(['error', 'error_pct']) as measure, unnest([error, error / abs(actual)]) as value
    from ({PREDICTIONS_WITH_ACTUALS}) join model_runs using (run_id) where actual <> 0
) group by all"""
