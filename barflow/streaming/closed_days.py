"""Immutable daily bars, published once when their day closes in event time.

A day's cutoff is ``grace_days`` after it ends. A row is on time if it was fetched before its day's cutoff, and a day
closes once an on-time row for any symbol reaches that cutoff in event time. Spark's state store holds bars for open
days only; the watermark evicts them. Files are expected to arrive in the order they were fetched.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.dates import midnight_unix_seconds
from barflow.functions.series import INTRADAY
from barflow.operators.frames import with_columns, first_by, aggregate_by
from barflow.operators.intraday import resample_to_daily
from barflow.operators.prices import BAR_KEY, clean_intraday_feed
from barflow.session import cached
from barflow.sources.lookups import insert_missing_by_lookup
from barflow.sources.schemas import OHLCV_SCHEMA
from barflow.sources.stored_table import StoredTable, partition_by_month
from barflow.streaming.batches import StreamOptions, start_merge_stream_with_batch_id
from barflow.workspace import Workspace

GRACE_DAYS = 1

_DAY_KEY = (*INTRADAY.keys, "date")
_DAY_KEY_SCHEMA = "symbol string, bar_size string, date date"


def closed_days(workspace: Workspace) -> StoredTable:
    return workspace.table(
        "closed_days/bars",
        _DAY_KEY,
        f"{_DAY_KEY_SCHEMA}, {OHLCV_SCHEMA}, bars bigint",
        partition=partition_by_month(),
    )


def late_rows(workspace: Workspace) -> StoredTable:
    """Return the table of deduplicated late rows that were excluded from the daily bars.

    The reason is ``fetched_late``, or ``landed_late`` for an on-time row whose file arrived after its day closed.
    A ``landed_late`` row may duplicate one that was already aggregated, because state for closed days is evicted.
    """
    schema = f"{_DAY_KEY_SCHEMA}, ts timestamp_ntz, {OHLCV_SCHEMA}, ingest_seq bigint, fetched_at timestamp_ntz, reason string"
    return workspace.table(
        "closed_days/late",
        ["symbol", "ingest_seq"],
        schema,
        partition=partition_by_month("fetched_at"),
    )


def _get_watermark_table(workspace: Workspace) -> StoredTable:
    """Return the single-row table of the last completed batch ID, latest on-time date and latest closed date."""
    return workspace.table(
        "closed_days/clock", ["batch"], "batch bigint, newest date, closed_through date"
    )


def stream_closed_days(
    workspace: Workspace,
    pace: StreamOptions = StreamOptions(),
    grace_days: int = GRACE_DAYS,
) -> StreamingQuery:
    """Append each series' daily bar to ``closed_days`` when its day closes, and route late data to ``late_rows``."""
    daily_table = closed_days(workspace)
    late_table = late_rows(workspace)
    watermark_table = _get_watermark_table(workspace)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Even an already processed batch must be fully consumed, or Spark will not commit its state.
            (batch_max_date,) = batch_df.selectExpr(
                "max(date) filter (where on_time)"
            ).first()
            last_batch_id, max_event_date, closed_through = (
                watermark_table.read().first() or (None, None, None)
            )
            if batch_id == last_batch_id:
                return
            late_df = batch_df.filter(
                ~col("on_time")
                | (col("on_time") & (col("date") <= lit(closed_through)))
            )
            late_df = with_columns(
                late_df, reason="if(on_time, 'landed_late', 'fetched_late')"
            ).distinct()
            for table, df in (
                (daily_table, batch_df.filter("bars is not null")),
                (late_table, late_df),
            ):
                if not df.isEmpty():
                    insert_missing_by_lookup(table, df)
        # Each batch uses the watermark computed from the preceding batches.
        closed_through = max_event_date and max_event_date - datetime.timedelta(
            days=grace_days + 1
        )
        max_event_date = max(
            filter(None, (max_event_date, batch_max_date)), default=None
        )
        watermark_table.replace(
            workspace.spark.sql(
                "select ? batch, ? newest, ? closed_through",
                [batch_id, max_event_date, closed_through],
            )
        )

    feed_df = workspace.inputs.stream("price_feed", pace.files_per_batch).filter(
        "ts <= fetched_at"
    )
    intraday_df = with_columns(
        clean_intraday_feed(feed_df, "fetched_at"), date="date(ts)"
    )
    intraday_df = with_columns(
        intraday_df, on_time=f"datediff(date(fetched_at), date) <= {grace_days:d}"
    )
    # Union the input rows with the daily aggregates, because Spark silently drops rows behind the watermark.
    combined_df = _aggregate_closed_days(
        intraday_df.filter("on_time"), grace_days
    ).unionByName(intraday_df, allowMissingColumns=True)
    return start_merge_stream_with_batch_id(
        workspace,
        "closed_days",
        combined_df,
        publish_batch,
        [daily_table, late_table],
        pace,
    )


def _aggregate_closed_days(df: DataFrame, grace_days: int) -> DataFrame:
    """Deduplicate intraday bars and aggregate them into daily bars under a watermark.

    State is keyed by bar, so a lower ``ingest_seq`` can still replace one and high-volume series are spread across tasks.
    """
    # Cutoffs fall at midnight, so a row's date serves as its event time. Use UTC to align with Spark's windows.
    event_time_df = with_columns(
        df, day_start=f"timestamp_seconds({midnight_unix_seconds('date')})"
    )
    event_time_df = event_time_df.withWatermark(
        "day_start", f"{grace_days:d} days"
    ).withColumn("day", window("day_start", "1 day"))
    bars_df = first_by(
        event_time_df.drop("day_start", "fetched_at", "on_time"),
        ["day", "date", *BAR_KEY],
        "ingest_seq",
    )
    return resample_to_daily(bars_df, "day").drop("day")


def build_closed_day_report(workspace: Workspace) -> DataFrame:
    """Return each series' closed days with their ``fetched_late`` row counts. Days with only late rows have 0 bars."""
    _, _, closed_through = _get_watermark_table(workspace).read().first() or (
        None,
        None,
        None,
    )
    late_df = (
        late_rows(workspace)
        .read()
        .filter(
            (col("reason") == "fetched_late") & (col("date") <= lit(closed_through))
        )
    )
    late_counts_df = aggregate_by(late_df, _DAY_KEY, late_rows="count(*)")
    return (
        closed_days(workspace)
        .read()
        .join(late_counts_df, list(_DAY_KEY), "full")
        .fillna(0, ["bars", "late_rows"])
    )
