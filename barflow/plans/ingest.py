"""Plans that ingest landed data into the stores and determine what to fetch next."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.functions.literals import is_in
from barflow.jobs import update_data
from barflow.operators import features, fetch_plans, news, prices
from barflow.plans import SNAPSHOT_DATE
from barflow.settings import OHLCV_COLUMNS, NEWS_KINDS
from barflow.sources.inputs import InputReader
from barflow.workspace import Workspace


def download_update_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update prices, company news and industry news, and report the rows added per instrument."""
    return update_data.update_data(Workspace.scratch(spark, data_dir))


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly landed daily bars and their dividends to the price store, and return its contents."""
    workspace = Workspace.scratch(spark, data_dir)
    update_data.update_prices(workspace)
    return workspace.prices.read().selectExpr(
        "symbol",
        "date",
        *OHLCV_COLUMNS,
        "dividends",
        "ingest_seq is not null as is_new",
    )


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed search results up to each search's first failed date slice, and return all articles."""
    workspace = Workspace.scratch(spark, data_dir)
    update_data.update_news(workspace)
    return read_all_articles(workspace)


def read_all_articles(workspace: Workspace) -> DataFrame:
    """Return the union of both news stores and any imported articles whose kind has no store."""
    other_kinds_df = workspace.inputs.read("news_articles").filter(
        f"not {is_in('kind', NEWS_KINDS)}"
    )
    articles_df = workspace.articles().unionByName(
        news.normalise_imported_articles(other_kinds_df)
    )
    return articles_df.selectExpr(*news.ARTICLE_COLUMNS, "landed as is_new")


def clean_price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landed price feed to one completed bar per symbol, bar size and timestamp."""
    return prices.deduplicate_bars(
        prices.deliveries(InputReader(spark, data_dir).read("price_feed"))
    )


def clean_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dividend feed to one record per instrument and exchange-local date."""
    read = InputReader(spark, data_dir).read
    return prices.filter_tracked_days(
        prices.deduplicate_dividends(read("dividend_feed")), read("instruments")
    )


def parse_news_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract articles from the landed search responses and parse their date strings."""
    return news.parse_page_articles(InputReader(spark, data_dir).read("news_pages"))


def ingest_wire_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed wire feed into one complete, timestamped headline per symbol and ID."""
    return news.parse_wire_headlines(InputReader(spark, data_dir).read("news_pages"))


def series_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's first and last five bars, to check its history's start date and freshness."""
    return features.get_head_and_tail(InputReader(spark, data_dir).read("daily_bars"))


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date for the next incremental fetch of each instrument's prices, news and signals."""
    read = InputReader(spark, data_dir).read
    stored_dates_df = fetch_plans.union_store_dates(
        read("daily_bars"), read("news_articles"), read("news_signals")
    )
    return fetch_plans.resume_points(read("instruments"), stored_dates_df)


def news_fetch_plan(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Build the weekly search requests needed to bring each instrument's news up to date."""
    read = InputReader(spark, data_dir).read
    return fetch_plans.plan_weekly_searches(
        read("instruments"), read("news_articles"), run_date
    )


def wire_fetch_plan(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Build the monthly headline requests that cover each instrument's history."""
    return fetch_plans.plan_monthly_requests(
        InputReader(spark, data_dir).read("instruments"), run_date
    )
