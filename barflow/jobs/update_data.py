"""Plan download requests, and merge the landed data into the price and news stores."""

import datetime
from functools import partial

from pyspark.sql import DataFrame

from barflow.operators import news, prices
from barflow.operators.fetch_plans import (
    union_store_dates,
    plan_monthly_requests,
    resume_points,
    summarise_updates,
    plan_weekly_searches,
)
from barflow.operators.frames import repartition_small_input, union_all
from barflow.session import cached, run_concurrently
from barflow.sources.lookups import insert_missing_by_lookup
from barflow.workspace import Workspace


def plan_downloads(workspace: Workspace, run_date: datetime.date) -> DataFrame:
    """Write the ``requests`` tables that the downloaders consume, and return the resume points."""
    instruments = workspace.inputs.read("instruments")
    articles = workspace.articles()
    stored_dates = union_store_dates(
        workspace.prices.read(), articles, workspace.signals.read()
    )
    requests = {
        "resume_points": resume_points(instruments, stored_dates),
        "news_searches": plan_weekly_searches(instruments, articles, run_date),
        "wire_months": plan_monthly_requests(instruments, run_date),
    }
    writes = (
        partial(workspace.table(f"requests/{name}", ["symbol"]).replace, df)
        for name, df in requests.items()
    )
    return run_concurrently(workspace.spark, *writes)[0]


def update_prices(workspace: Workspace) -> DataFrame:
    """Append the landed daily bars that are newer than each instrument's stored history, and return them."""
    read_input = workspace.inputs.read
    new_bars = prices.get_new_bars(
        workspace.prices.read(),
        read_input("price_feed"),
        read_input("instruments"),
        read_input("dividend_feed"),
    )
    written = workspace.prices.append(new_bars)
    workspace.prices.catch_up()
    return written


def update_news(workspace: Workspace) -> DataFrame:
    """Insert the landed articles with new links into the company and industry stores, and return them.

    The ``news_ingest_report`` table records the slice at which each search stopped and how many of its
    dates could not be parsed.
    """
    pages = news.parse_search_pages(
        repartition_small_input(workspace.inputs.read("news_pages"))
    )
    report_table = workspace.table("news_ingest_report", news.SEARCH_KEY)
    with cached(news.summarise_search_slices(pages)) as slices, cached(
        news.get_articles_before_failure(pages, slices)
    ) as articles:

        def insert_new_articles(kind: str) -> DataFrame:
            return insert_missing_by_lookup(
                workspace.news[kind],
                news.deduplicate_by_link(articles.filter(f"kind = '{kind}'")),
            )

        *inserted, _ = run_concurrently(
            workspace.spark,
            *(partial(insert_new_articles, kind) for kind in workspace.news),
            lambda: report_table.replace(news.build_ingest_report(slices, articles)),
        )
    return union_all(inserted)


def update_data(workspace: Workspace) -> DataFrame:
    """Update prices, company news and industry news, and return a summary of changes per instrument and store."""
    bars, articles = run_concurrently(
        workspace.spark,
        partial(update_prices, workspace),
        partial(update_news, workspace),
    )
    stored_dates = union_store_dates(workspace.prices.read(), workspace.articles())
    return summarise_updates(
        workspace.inputs.read("instruments"),
        stored_dates,
        added=union_store_dates(bars, articles),
    )
