"""Shared SQL fragments for the DuckDB reference queries that the plans are tested against.

They share no code with the Spark operators, and favour readability over performance.
"""

from barflow.plans import SNAPSHOT_DATE

LAST_DAY = f"(date '{SNAPSHOT_DATE}' - 1)"

RETURN_COLUMNS = ("return_2", "return_5", "return_14")
SIGNAL_FEATURES = (
    "return_2_signal",
    "return_5_signal",
    "return_14_signal",
    "confidence",
)
BASE_FEATURES = ("open", "high", "low", "close", "volume", "year", "month", "day")
ALL_FEATURES = (*BASE_FEATURES, "dividends", "ma20", "rsi14", "atr", *SIGNAL_FEATURES)
OHLCV_COLUMNS = "open, high, low, close, volume"


def each(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", str(name)) for name in names)


def nullify_non_finite(*columns: str) -> str:
    return each("if(isfinite(@), @, null) as @", columns)


def rolling_aggregate(function: str, expr: str, window_size: int) -> str:
    """Aggregate ``expr`` over the last ``window_size`` rows of window ``w``, returning null if any value is missing."""
    frame = f"over (w rows {window_size - 1} preceding)"
    return (
        f"if(count({expr}) {frame} = {window_size}, {function}({expr}) {frame}, null)"
    )


def is_strict_json(column: str, expected_type: str) -> str:
    """Check that ``column`` is JSON of ``expected_type``, rejecting the trailing commas and NaN that DuckDB accepts."""
    strings_emptied = rf"""regexp_replace({column}, '"([^"\\]|\\.)*"', '""', 'g')"""
    has_invalid_syntax = (
        rf"regexp_matches({strings_emptied}, ',\s*[\]}}]|(?i:nan|inf)')"
    )
    return f"coalesce(case when json_valid({column}) then json_type({column}) = '{expected_type}' and not {has_invalid_syntax} end, false)"


def with_indicators(
    bars: str, partition_by: str = "symbol", order_by: str = "date"
) -> str:
    window = f"window w as (partition by {partition_by} order by {order_by})"
    return f"""
    select *, 100 * avg_gain / nullif(avg_gain + avg_loss, 0) as rsi14 from (
        select *, {rolling_aggregate("avg", "close", 20)} as ma20, {rolling_aggregate("avg", "true_range", 14)} as atr,
            {rolling_aggregate("avg", "greatest(change, 0)", 14)} as avg_gain,
            {rolling_aggregate("avg", "greatest(-change, 0)", 14)} as avg_loss
        from (
            select *, coalesce(close - lag(close) over w, 0) as change,
                greatest(high - low, abs(high - lag(close) over w), abs(low - lag(close) over w)) as true_range
            from ({bars}) {window}
        ) {window})"""


def forward_fill_with_returns(
    query: str, fill_columns, partition_by: str = "symbol", order_by: str = "date"
) -> str:
    window = f"window w as (partition by {partition_by} order by {order_by})"
    return f"""
    select *, {each("(lead(close, @) over w - close) / nullif(close, 0) as return_@", (2, 5, 14))} from (
        select * replace ({each("last_value(@ ignore nulls) over w as @", fill_columns)}) from ({query}) {window}
    ) {window}"""


def with_macd(query: str, partition_by: str = "symbol", order_by: str = "date") -> str:
    def update_ema(span: int) -> str:
        alpha = f"(2e0 / {span + 1})"
        prev_ema = f"m.ema{span}"
        prev_weight = f"pow(1 - {alpha}, m.gap)"
        return f"coalesce({prev_ema} + (r.close - {prev_ema}) * {alpha} / ({prev_weight} + {alpha}), {prev_ema}, r.close)"

    macd_line = f"({update_ema(12)} - {update_ema(26)})"
    return f"""
    with recursive numbered as materialized (
        select *, dense_rank() over (order by {partition_by}) as series,
            row_number() over (partition by {partition_by} order by {order_by}) as n
        from ({query})
    ), means as (
        select series, n, close as ema12, close as ema26, close - close as macd_signal, 1 as gap
        from numbered where n = 1
        union all
        select r.series, r.n, {update_ema(12)}, {update_ema(26)},
            coalesce(0.8e0 * m.macd_signal + 0.2e0 * {macd_line}, {macd_line}), if(r.close is null, m.gap + 1, 1)
        from means m join numbered r on r.series = m.series and r.n = m.n + 1
    )
    select * exclude (series, n, gap), ema12 - ema26 as macd, ema12 - ema26 - macd_signal as macd_histogram
    from numbered join means using (series, n)"""


def filter_last_two_years(query: str) -> str:
    return f"select * from ({query}) qualify date >= max(date) over (partition by symbol) - interval 2 year"


def period_split(query: str) -> str:
    return f"""
    select *, if(from_end <= 74, 'test', 'train') as side
    from (select *, row_number() over (partition by symbol order by date desc) as from_end from ({query}))"""


def ratio_split(query: str, holdout_name: str = "test") -> str:
    return f"""
    select *, if(position <= 4 * count(*) over (partition by symbol) // 5, 'train', '{holdout_name}') as side
    from (select *, row_number() over (partition by symbol order by date) as position from ({query}))"""


def with_split_position(query: str) -> str:
    """Add ``place``, the row number within each symbol and split, ordered by date."""
    return f"select *, row_number() over (partition by symbol, side order by date) as place from ({query})"


def standardise_columns(columns) -> str:
    """Build a list expression of ``columns``, standardised with statistics from each symbol's training rows."""
    over_train_rows = "(@) filter (side = 'train') over (partition by symbol)"
    return f"[{each(f'(@ - avg{over_train_rows}) / if(min{over_train_rows} = max{over_train_rows}, 1, stddev_pop{over_train_rows})', columns)}]"


def stable_stddev(expr: str) -> str:
    return f"if(min({expr}) = max({expr}), 0, stddev_pop({expr}))"


BARS = f"select * replace ({nullify_non_finite('open', 'high', 'low', 'close', 'dividends')}) from daily_bars"

LABELLED_BARS = f"""
select *, {each("@(date)::int as @", ("year", "month", "day"))} from ({forward_fill_with_returns(BARS, BASE_FEATURES[:5])})"""

COMPLETE_BARS = f"select * from ({LABELLED_BARS}) where {each('@ is not null', (*BASE_FEATURES, *RETURN_COLUMNS), ' and ')}"

CLEAN_FEED = f"""
select upper(symbol) as symbol, bar_size, ts, {nullify_non_finite("open", "high", "low", "close")}, volume, ingest_seq
from price_feed
where ts is not null and not (bar_size = '1d' and ts::date >= fetched_at::date)
qualify row_number() over (partition by upper(symbol), bar_size, ts order by ingest_seq) = 1"""

INTRADAY_BARS = f"select * from ({CLEAN_FEED}) where bar_size <> '1d'"


def processed(bars: str = BARS, signals: str = "select * from news_signals") -> str:
    features = forward_fill_with_returns(
        with_indicators(bars), (*BASE_FEATURES[:5], "ma20", "rsi14", "atr")
    )
    return f"""
    select symbol, f.date, {OHLCV_COLUMNS}, coalesce(dividends, 0) as dividends,
        {each("@(f.date)::int as @", ("year", "month", "day"))}, ma20, rsi14, atr, {each("@", (*RETURN_COLUMNS, *SIGNAL_FEATURES))}
    from ({features}) f left join (
        select stock, date, {each("if(isfinite(@), @, 0) as @", SIGNAL_FEATURES)} from ({signals})
        qualify row_number() over (partition by upper(stock), date order by ingest_seq desc) = 1
    ) s on upper(s.stock) = upper(f.symbol) and s.date = f.date"""


PROCESSED = processed()

IS_COMPLETE_ROW = each("@ is not null", (*ALL_FEATURES, *RETURN_COLUMNS), " and ")

RECENT_SPLIT = period_split(
    filter_last_two_years(f"select * from ({PROCESSED}) where {IS_COMPLETE_ROW}")
)

ACTUALS = f"""
select symbol, date, unnest([2, 5, 14]) as horizon, unnest({list(RETURN_COLUMNS)}) as target,
    unnest([{each("@", RETURN_COLUMNS)}]) as actual
from ({LABELLED_BARS})"""

PREDICTIONS_WITH_ACTUALS = f"""
select run_id, symbol, date, target, predicted, actual, abs(predicted - actual) as error
from (
    select * from predictions
    qualify row_number() over (partition by run_id, symbol, date, target order by log_seq desc) = 1
) join ({ACTUALS}) using (symbol, date, target)
where isfinite(predicted) and isfinite(actual)"""


def select_latest_events(action: str, partition_by: str) -> str:
    return f"""
    select * from registry_log where action = '{action}'
    qualify row_number() over (partition by symbol, {partition_by} order by log_seq desc) = 1"""


def resolved(alias: str) -> str:
    return f"""
    select r.symbol, r.version, r.run_id, if(a.symbol is null, 'stage', 'alias') as resolved_by
    from ({select_latest_events("register", "version")}) r
    left join ({select_latest_events("alias", "lower(name)")}) a
        on a.symbol = r.symbol and a.version = r.version and lower(a.name) = '{alias}'
    left join ({select_latest_events("stage", "version")}) s on s.symbol = r.symbol and s.version = r.version
    where a.symbol is not null or s.value = 'Production'
    qualify row_number() over (partition by r.symbol order by a.symbol is null, r.version desc) = 1"""


def with_usable_bundle(versions: str) -> str:
    def is_valid_vector(values: str, length: str, condition: str = "true") -> str:
        return f"len({values}) = {length} and len([x for x in {values} if isfinite(x) and {condition}]) = {length}"

    return f"""
    select v.symbol, v.version, b.* exclude (run_id)
    from ({versions}) v join (select run_id, unnest(bundle) from model_runs) b using (run_id)
    where seq_len > 0 and end_date is not null and len(features) > 0
        and len([f for f in features if f in {ALL_FEATURES}]) = len(features)
        and {is_valid_vector("feature_mean", "len(features)")} and {is_valid_vector("feature_scale", "len(features)", "x > 0")}
        and {is_valid_vector("target_mean", "3")} and {is_valid_vector("target_scale", "3", "x > 0")}
        and len(weights) = 3 and {each(is_valid_vector("weights[@]", "seq_len::bigint * len(features)"), (1, 2, 3), " and ")}"""


def scale_by_model(query: str, models: str) -> str:
    """Join models to rows on symbol and add ``scaled``, the row's features standardised with the model's scaler."""
    return f"""
    select *, list_transform(features, lambda f, i:
        ([{each("@::double", ALL_FEATURES)}][list_position({list(ALL_FEATURES)}, f)] - feature_mean[i]) / feature_scale[i]
    ) as scaled
    from ({models}) join ({query}) using (symbol)"""


def select_model_rows(query: str, alias: str) -> str:
    """Select the last two years of rows that have all returns and all features required by the ``alias`` model."""
    return filter_last_two_years(
        f"""
    select symbol, date, version, seq_len, {each("@", (*ALL_FEATURES, *RETURN_COLUMNS))}
    from ({scale_by_model(query, with_usable_bundle(resolved(alias)))})
    where list_count(scaled) = len(features) and {each("@ is not null", RETURN_COLUMNS, " and ")}"""
    )


def with_forecasts(query: str, models: str) -> str:
    """Add each model's three ``forecasts`` as a list, keeping only rows that end a complete input window."""
    forecast_template = "target_mean[@] + target_scale[@] * list_dot_product(weights[@], [coalesce(x, 0) for x in inputs])"
    return f"""
    select * exclude (inputs, weights), [{each(forecast_template, (1, 2, 3))}] as forecasts from (
        select *, flatten(list(scaled) over (
            partition by symbol, version order by date rows between seq_len - 1 preceding and current row
        )) as inputs
        from ({scale_by_model(query, models)})
    ) where list_count(inputs) = seq_len * len(features)"""
