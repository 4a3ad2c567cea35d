"""Streaming ingestion into the price, news and signal tables."""

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from barflow.jobs.merges import merge_news, merge_prices, merge_replies
from barflow.jobs.signals import rejected_replies
from barflow.streaming.batches import StreamOptions, start_merge_stream
from barflow.workspace import Workspace


def stream_prices(
    workspace: Workspace, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Merge incoming daily bars, backfilling any gaps. Imported bars take precedence, then the earliest ingested."""
    stream_df = workspace.inputs.stream("price_feed", pace.files_per_batch).filter(
        "bar_size = '1d'"
    )
    return start_merge_stream(
        workspace,
        "prices",
        stream_df,
        partial(merge_prices, workspace),
        [workspace.prices],
        pace,
    )


def stream_news(
    workspace: Workspace, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Merge incoming articles, skipping malformed pages. Imported articles take precedence, then the earliest ingested."""
    stream_df = workspace.inputs.stream("news_pages", pace.files_per_batch)
    return start_merge_stream(
        workspace,
        "news",
        stream_df,
        partial(merge_news, workspace),
        list(workspace.news.values()),
        pace,
    )


def stream_signals(
    workspace: Workspace, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Validate incoming scorer replies, keeping the latest valid reply per day and quarantining invalid ones."""
    stream_df = workspace.inputs.stream("scorer_replies", pace.files_per_batch)
    tables = [workspace.signals, rejected_replies(workspace)]
    return start_merge_stream(
        workspace, "signals", stream_df, partial(merge_replies, workspace), tables, pace
    )
