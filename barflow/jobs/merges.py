"""Idempotent merges of landed rows into the stored tables, independent of arrival order and batching."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from barflow.jobs.signals import rejected_replies
from barflow.operators import news, prices, replies
from barflow.operators.frames import (
    repartition_small_input,
    with_columns,
    first_by,
    last_by,
)
from barflow.session import cached, run_concurrently
from barflow.sources.lookups import lookup_stored_rows, union_with_stored_rows
from barflow.sources.schemas import INPUT_SCHEMAS
from barflow.sources.stored_table import StoredTable
from barflow.workspace import DAY_KEY, Workspace


def merged_dividends_table(workspace: Workspace) -> StoredTable:
    """Return the deduplicated table of all rows passed to ``merge_dividends``."""
    return workspace.table(
        "dividend_feed", ("symbol", "ingest_seq"), INPUT_SCHEMAS["dividend_feed"]
    )


def merge_dividends(workspace: Workspace, feed: DataFrame) -> None:
    """Merge dividends and restate landed bars that were stored before them. The earliest delivery takes precedence."""
    dividends_table = merged_dividends_table(workspace)
    dividends_table.insert_missing(
        feed.select(dividends_table.read().columns).distinct()
    )
    landed_bars_df = lookup_stored_rows(
        workspace.prices, prices.deduplicate_dividends(feed), DAY_KEY
    ).filter("ingest_seq is not null")
    joined_df = landed_bars_df.withColumnRenamed("dividends", "stored").join(
        prices.deduplicate_dividends(dividends_table.read()), list(DAY_KEY)
    )
    with cached(
        joined_df.filter("not stored <=> dividends").drop("stored")
    ) as restated_df:
        if restated_df.count():
            workspace.prices.upsert(restated_df)


def merge_prices(
    workspace: Workspace, feed: DataFrame, dividend_feed: DataFrame | None = None
) -> None:
    """Upsert daily bars, backfilling any gaps. Imported bars take precedence, then the earliest delivery.

    Dividends come from ``dividend_feed``, which defaults to the input table of that name.
    """
    read_input = workspace.inputs.read
    dividend_feed = (
        read_input("dividend_feed") if dividend_feed is None else dividend_feed
    )
    with cached(
        prices.build_tracked_bars(
            prices.clean_daily_feed(feed), read_input("instruments"), dividend_feed
        )
    ) as bars_df:
        _upsert_preferred_rows(
            workspace.prices,
            bars_df,
            first_by,
            "struct(ingest_seq is not null, ingest_seq, fresh)",
        )


def merge_news(workspace: Workspace, pages: DataFrame) -> None:
    """Upsert the articles from all valid pages. Imported articles take precedence, then the earliest delivery."""

    def merge_kind(kind: str) -> None:
        deduplicated_df = news.deduplicate_by_link(
            articles_df.filter(f"kind = '{kind}'")
        )
        _upsert_preferred_rows(
            workspace.news[kind],
            deduplicated_df,
            first_by,
            "struct(landed, ingest_seq, fresh)",
        )

    with cached(
        news.explode_articles(news.parse_search_pages(repartition_small_input(pages)))
    ) as articles_df:
        run_concurrently(
            workspace.spark, *(partial(merge_kind, kind) for kind in workspace.news)
        )


def merge_replies(workspace: Workspace, landed: DataFrame) -> None:
    """Upsert the latest valid scorer reply for each day and write invalid replies to the rejected table."""
    recency_order = "struct(origin = 'reply', ingest_seq, not fresh)"
    with cached(
        replies.judge(repartition_small_input(replies.normalise_replies(landed)))
    ) as validated_df:
        accepted_df = with_columns(
            replies.select_accepted_signals(validated_df), origin="'reply'"
        )
        run_concurrently(
            workspace.spark,
            lambda: _upsert_preferred_rows(
                workspace.signals, accepted_df, last_by, recency_order
            ),
            lambda: rejected_replies(workspace).upsert(
                replies.rejected(validated_df).distinct()
            ),
        )


def _upsert_preferred_rows(
    table: StoredTable,
    incoming_df: DataFrame,
    dedup_fn: Callable[..., DataFrame],
    order_by: str,
) -> None:
    """Upsert the incoming rows that ``dedup_fn`` selects over any stored row with the same key."""
    table.upsert(
        dedup_fn(
            union_with_stored_rows(incoming_df, table, table.key), table.key, order_by
        ).filter("fresh")
    )
