"""Plans that run the streaming jobs and the file loader on all landed data and return their output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barflow.jobs import landed_files
from barflow.operators.fetch_plans import union_store_dates
from barflow.operators.frames import aggregate_by
from barflow.operators.signals import get_latest_signals
from barflow.plans.ingest import read_all_articles
from barflow.streaming import closed_days, rollups, stores
from barflow.workspace import Workspace


def _after(
    stream: Callable[[Workspace], StreamingQuery], spark: SparkSession, data_dir: str
) -> Workspace:
    workspace = Workspace.scratch(spark, data_dir)
    stream(workspace).awaitTermination()
    return workspace


def stream_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price store after backfilling gaps with late-arriving bars."""
    return _after(stores.stream_prices, spark, data_dir).prices.read()


def stream_news_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored news articles, deduplicated by search and link."""
    return read_all_articles(_after(stores.stream_news, spark, data_dir))


def stream_signal_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid signal per stock and day, with its origin (a scorer reply or the existing store)."""
    return get_latest_signals(
        _after(stores.stream_signals, spark, data_dir).signals.read()
    )


def update_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and merge all landed files, then return the row count and latest date per symbol and store."""
    workspace = Workspace.scratch(spark, data_dir)
    landed_files.update_from_files(workspace)
    store_dates_df = union_store_dates(
        workspace.prices.read(),
        workspace.articles(),
        get_latest_signals(workspace.signals.read()),
    )
    return aggregate_by(
        store_dates_df,
        ["symbol", "store"],
        stored_rows="count(*)",
        latest_date="max(date)",
    )


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up intraday bars into daily bars."""
    return rollups.rolled_up_days(
        _after(rollups.stream_daily_bars, spark, data_dir)
    ).read()


def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalised daily bars for all closed days, with each day's count of late-arriving rows."""
    return closed_days.build_closed_day_report(
        _after(closed_days.stream_closed_days, spark, data_dir)
    )


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest moving average, RSI and ATR for each intraday series."""
    return rollups.current_indicators(
        _after(rollups.stream_latest_indicators, spark, data_dir)
    ).read()


def stream_prediction_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's monthly error and direction accuracy."""
    return rollups.monthly_accuracy(
        _after(rollups.stream_prediction_monitor, spark, data_dir)
    )
