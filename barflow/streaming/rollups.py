"""Aggregate tables maintained incrementally by streams. Each batch recomputes only the affected groups."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.series import INTRADAY
from barflow.jobs.process import refresh_actuals
from barflow.operators import evaluation, intraday
from barflow.operators.frames import with_columns
from barflow.operators.prices import BAR_KEY, deduplicate_bars, clean_intraday_feed
from barflow.session import cached, run_concurrently
from barflow.settings import HORIZONS
from barflow.sources.lookups import lookup_stored_rows, union_with_stored_rows
from barflow.sources.schemas import OHLCV_SCHEMA
from barflow.sources.stored_table import StoredTable, partition_by_month
from barflow.streaming.batches import StreamOptions, start_merge_stream
from barflow.workspace import DAY_KEY, Workspace

_SERIES_KEY_SCHEMA = "symbol string, bar_size string"
_BARS_SCHEMA = (
    f"{_SERIES_KEY_SCHEMA}, ts timestamp_ntz, {OHLCV_SCHEMA}, ingest_seq bigint"
)
_FORECASTS_SCHEMA = "run_id string, symbol string, date date, month date, " + ", ".join(
    f"predicted_{k} double, log_seq_{k} bigint" for k in HORIZONS
)
_DAY_KEY = (*INTRADAY.keys, "date")
_MONTH_KEY = ("run_id", "target", "month")


def rolled_up_days(workspace: Workspace) -> StoredTable:
    schema = f"{_SERIES_KEY_SCHEMA}, date date, {OHLCV_SCHEMA}, bars bigint"
    return workspace.table(
        "rolled_up_days", _DAY_KEY, schema, partition=partition_by_month()
    )


def stream_daily_bars(
    workspace: Workspace, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Aggregate intraday bars into ``rolled_up_days``, recomputing a day whenever a late bar arrives.

    All bars are retained, because one with a lower ``ingest_seq`` may still replace the bar that set a day's high.
    """
    state_table = workspace.table(
        "intraday_bars",
        BAR_KEY,
        f"{_BARS_SCHEMA}, date date",
        partition=partition_by_month(),
    )

    def merge_batch(batch_df: DataFrame) -> None:
        with cached(
            deduplicate_bars(union_with_stored_rows(batch_df, state_table, _DAY_KEY))
        ) as bars_df:
            run_concurrently(
                workspace.spark,
                lambda: state_table.upsert(bars_df.filter("fresh")),
                lambda: rolled_up_days(workspace).upsert(
                    intraday.resample_to_daily(bars_df)
                ),
            )

    stream_df = clean_intraday_feed(
        workspace.inputs.stream("price_feed", pace.files_per_batch)
    )
    with_date_df = with_columns(stream_df, date="date(ts)")
    return start_merge_stream(
        workspace,
        "daily_bars",
        with_date_df,
        merge_batch,
        [state_table, rolled_up_days(workspace)],
        pace,
    )


def current_indicators(workspace: Workspace) -> StoredTable:
    schema = f"{_SERIES_KEY_SCHEMA}, ts timestamp_ntz, close double, ma20 double, rsi14 double, atr double"
    return workspace.table("current_indicators", INTRADAY.keys, schema)


def stream_latest_indicators(
    workspace: Workspace, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Incrementally update ``current_indicators``. State is limited to the latest 20 bars per series."""
    state_table = workspace.table("series_tails", INTRADAY.keys, _BARS_SCHEMA)

    def merge_batch(batch_df: DataFrame) -> None:
        with cached(
            intraday.get_latest_bars(
                deduplicate_bars(
                    union_with_stored_rows(batch_df, state_table, state_table.key)
                )
            )
        ) as latest_bars_df:
            run_concurrently(
                workspace.spark,
                lambda: state_table.upsert(latest_bars_df),
                lambda: current_indicators(workspace).upsert(
                    intraday.current_indicators(latest_bars_df)
                ),
            )

    stream_df = clean_intraday_feed(
        workspace.inputs.stream("price_feed", pace.files_per_batch)
    )
    return start_merge_stream(
        workspace,
        "latest_indicators",
        stream_df,
        merge_batch,
        [state_table, current_indicators(workspace)],
        pace,
    )


def _get_monthly_accuracy_table(workspace: Workspace) -> StoredTable:
    schema = "run_id string, target string, month date, samples bigint, mae double, direction_accuracy double"
    return workspace.table(
        "monthly_accuracy", _MONTH_KEY, schema, partition=partition_by_month("month")
    )


def monthly_accuracy(workspace: Workspace) -> DataFrame:
    """Return the MAE and directional accuracy per run, target and month, as last written by the stream."""
    return _get_monthly_accuracy_table(workspace).read().filter("samples > 0")


def stream_prediction_monitor(
    workspace: Workspace, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Incrementally update ``monthly_accuracy``. A re-logged forecast replaces the earlier one.

    Each batch looks up actual returns only for the dates it needs, regardless of the length of the price history.
    """
    state_table = workspace.table(
        "latest_predictions",
        evaluation.FORECAST_KEY,
        _FORECASTS_SCHEMA,
        partition=partition_by_month(),
    )

    def update_accuracy(forecasts_df: DataFrame) -> None:
        with_actuals_df = evaluation.join_actuals(
            forecasts_df,
            lookup_stored_rows(refresh_actuals(workspace), forecasts_df, DAY_KEY),
        )
        _get_monthly_accuracy_table(workspace).upsert(
            evaluation.summarise_monthly_accuracy(with_actuals_df)
        )

    def merge_batch(batch_df: DataFrame) -> None:
        combined_df = union_with_stored_rows(batch_df, state_table, ["run_id", "month"])
        with cached(
            evaluation.get_latest_logged_forecasts(
                combined_df, month="max(month)", fresh="bool_or(fresh)"
            )
        ) as latest_df:
            run_concurrently(
                workspace.spark,
                lambda: state_table.upsert(latest_df.filter("fresh")),
                lambda: update_accuracy(latest_df),
            )

    stream_df = evaluation.widen_by_horizon(
        workspace.inputs.stream("predictions", pace.files_per_batch)
    )
    with_month_df = with_columns(stream_df, month="trunc(date, 'month')")
    tables = [
        state_table,
        _get_monthly_accuracy_table(workspace),
        refresh_actuals(workspace),
    ]
    return start_merge_stream(
        workspace, "prediction_monitor", with_month_df, merge_batch, tables, pace
    )
