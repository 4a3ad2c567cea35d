"""Incremental fetch plans for the downloaders, and summaries of the rows each update added."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame

from barflow.functions.literals import literal, is_in
from barflow.operators.frames import (
    with_columns,
    repartition_by_keys,
    aggregate_by,
    union_all,
)
from barflow.operators.keywords import get_search_phrases
from barflow.settings import NEWS_KINDS, NEWS_LOOKBACK_DAYS

STORES = ("prices", *NEWS_KINDS, "signals")

# The search service's custom date range filter and its date format.
_DATE_FILTER = "cdr:1,cd_min:%s,cd_max:%s"
_FILTER_DATE_FORMAT = "MM/dd/yyyy"


def union_store_dates(
    bars: DataFrame | None = None,
    articles: DataFrame | None = None,
    signals: DataFrame | None = None,
) -> DataFrame:
    """Union the given tables into ``symbol``, ``store`` and ``date`` rows."""
    dfs = []
    if bars is not None:
        dfs.append(bars.selectExpr("symbol", "'prices' as store", "date"))
    if articles is not None:
        dfs.append(
            articles.filter(is_in("kind", NEWS_KINDS)).selectExpr(
                "symbol", "kind as store", "date"
            )
        )
    if signals is not None:
        dfs.append(
            signals.selectExpr("upper(stock) as symbol", "'signals' as store", "date")
        )
    return union_all(dfs)


def _join_store_totals(
    instruments: DataFrame, stores: Sequence[str], totals: DataFrame
) -> DataFrame:
    symbol_stores = instruments.selectExpr(
        "symbol", "start_date", f"explode({literal(stores)}) as store"
    )
    return symbol_stores.join(totals, ["symbol", "store"], "left")


def resume_points(
    instruments: DataFrame, stored: DataFrame, stores: Sequence[str] = STORES
) -> DataFrame:
    """Return the first date to fetch per instrument and store. ``stored`` is the output of ``union_store_dates``.

    News stores refetch their latest date, since more articles may have been published that day. Their
    initial load starts early enough to give the instrument's first day a full lookback window.
    """
    totals = aggregate_by(
        stored, ["symbol", "store"], stored_rows="count(*)", latest_date="max(date)"
    )
    news_resume_expr = f"coalesce(latest_date, start_date - {NEWS_LOOKBACK_DAYS})"
    default_resume_expr = "coalesce(latest_date + 1, start_date)"
    return _join_store_totals(instruments, stores, totals).selectExpr(
        "symbol",
        "store",
        "coalesce(stored_rows, 0) as stored_rows",
        "latest_date",
        f"if({is_in('store', NEWS_KINDS)}, {news_resume_expr}, {default_resume_expr}) as resume_date",
    )


def summarise_updates(
    instruments: DataFrame, stored: DataFrame, added: DataFrame
) -> DataFrame:
    """Return ``added`` and ``stored`` row counts and the added date range, per instrument and downloaded store."""
    unioned = with_columns(stored, added="false").unionByName(
        with_columns(added, added="true")
    )
    totals = aggregate_by(
        unioned,
        ["symbol", "store"],
        rows_added="count_if(added)",
        rows_after="count_if(not added)",
        first_new_date="min(date) filter (where added)",
        last_new_date="max(date) filter (where added)",
    )
    return (
        _join_store_totals(instruments, ("prices", *NEWS_KINDS), totals)
        .drop("start_date")
        .fillna(0)
    )


def plan_weekly_searches(
    instruments: DataFrame, articles: DataFrame, run_date: datetime.date
) -> DataFrame:
    """Plan weekly (Sunday to Saturday) search requests to update the news through the day before ``run_date``."""
    end_date = f"({literal(run_date)} - 1)"
    resume_dates = resume_points(
        instruments, union_store_dates(articles=articles), NEWS_KINDS
    )
    searches = get_search_phrases(instruments).filter("size(phrases) > 0")
    searches = searches.join(
        resume_dates.withColumnRenamed("store", "kind"), ["symbol", "kind"]
    )
    weeks = searches.filter(f"resume_date <= {end_date}").selectExpr(
        "symbol",
        "kind",
        "resume_date",
        """concat('"', array_join(phrases, '" OR "'), '"') as query""",
        f"explode(sequence(next_day(resume_date, 'Sunday') - 7, {end_date}, interval 7 days)) as sunday",
    )
    slices = with_columns(
        weeks,
        slice_start="greatest(sunday, resume_date)",
        slice_end=f"least(sunday + 6, {end_date})",
    )
    formatted_dates = f"date_format(slice_start, '{_FILTER_DATE_FORMAT}'), date_format(slice_end, '{_FILTER_DATE_FORMAT}')"
    date_filter = f"format_string('{_DATE_FILTER}', {formatted_dates}) as date_filter"
    return slices.selectExpr(
        "symbol", "kind", "slice_start", "slice_end", "query", date_filter
    )


def plan_monthly_requests(instruments: DataFrame, run_date: datetime.date) -> DataFrame:
    """Plan one headline request per calendar month, from ``start_date`` through the day before ``run_date``."""
    end_date = f"({literal(run_date)} - 1)"
    active_instruments = repartition_by_keys(
        instruments.select("symbol", "start_date").filter(f"start_date <= {end_date}"),
        "symbol",
    )
    months = with_columns(
        active_instruments,
        month=f"explode(sequence(trunc(start_date, 'month'), {end_date}, interval 1 month))",
    )
    return months.selectExpr(
        "symbol",
        "greatest(month, start_date) as slice_start",
        f"least(last_day(month), {end_date}) as slice_end",
    )
