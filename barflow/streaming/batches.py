"""Micro-batch handling shared by all streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barflow.sources.stored_table import StoredTable
from barflow.workspace import Workspace


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and compaction settings for a stream.

    ``every`` is the trigger interval, such as ``"1 minute"``. If unset, the stream processes all available
    files and then stops. Each batch adds a commit to the stream's tables, and the updated partitions are
    compacted every ``compact_every`` batches.
    """

    every: str | None = None
    files_per_batch: int | None = None
    compact_every: int = 200


def start_merge_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    merge_batch: Callable[[DataFrame], None],
    tables: Sequence[StoredTable],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that merges each micro-batch into ``tables``, resuming from the checkpoint for ``name``."""
    return start_merge_stream_with_batch_id(
        workspace,
        name,
        stream_df,
        lambda batch_df, _: merge_batch(batch_df),
        tables,
        options,
    )


def start_merge_stream_with_batch_id(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    merge_batch: Callable[[DataFrame, int], None],
    tables: Sequence[StoredTable],
    options: StreamOptions,
) -> StreamingQuery:
    """Like ``start_merge_stream``, but ``merge_batch`` also receives the batch ID, which is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(batch_df, batch_id)
        if (batch_id + 1) % options.compact_every == 0:
            for table in tables:
                table.compact()

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{workspace.root}/streams/{name}"
    ).start()
