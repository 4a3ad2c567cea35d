"""Ingest landing folders with per-file tracking, so corrupt files are quarantined and retried without blocking."""

import logging
from collections.abc import Callable
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barflow.jobs.merges import (
    merge_dividends,
    merge_news,
    merge_prices,
    merge_replies,
    merged_dividends_table,
)
from barflow.operators import prices
from barflow.operators.frames import with_columns, first_by, union_all
from barflow.session import cached, materialise, run_concurrently
from barflow.sources.landing import (
    FILE_LISTING_SCHEMA,
    LOADED,
    FILE_STATUS_SCHEMA,
    LandingZone,
)
from barflow.sources.lookups import union_with_stored_rows
from barflow.sources.schemas import INPUT_SCHEMAS, OHLCV_SCHEMA
from barflow.sources.stored_table import StoredTable, partition_by_month
from barflow.workspace import Workspace

log = logging.getLogger(__name__)

FILES_PER_STEP = 5000

_LANDED_TABLES = ("dividend_feed", "price_feed", "news_pages", "scorer_replies")


def ledger(workspace: Workspace, feed: str) -> StoredTable:
    """Return the table that tracks the latest load status of every file checked for a feed."""
    return workspace.table(
        f"{feed}/files", ["file"], f"{FILE_LISTING_SCHEMA}, {FILE_STATUS_SCHEMA}"
    )


def quarantine(workspace: Workspace, feed: str) -> StoredTable:
    """Return the table of all files ever quarantined for a feed, with their last error and whether it was resolved."""
    schema = "file string, status string, reason string, resolved boolean"
    return workspace.table(f"{feed}/quarantine", ["file"], schema)


def feed_bars_table(workspace: Workspace) -> StoredTable:
    """Return the table of loaded bars, one per symbol, bar size and timestamp, each with its source file."""
    schema = f"symbol string, bar_size string, ts timestamp_ntz, {OHLCV_SCHEMA}, ingest_seq bigint, file string"
    return workspace.table(
        "price_feed/bars", prices.BAR_KEY, schema, partition=partition_by_month("ts")
    )


def load_files(
    workspace: Workspace,
    feed: str,
    landing_zone: LandingZone,
    merge_fn: Callable[[DataFrame], None],
    files_per_step: int = FILES_PER_STEP,
) -> DataFrame:
    """Apply ``merge_fn`` to the rows of all valid new, modified or repaired files; return the feed's ``ledger``.

    Invalid files are recorded in the feed's ``quarantine`` and retried on every run. Source files are never modified.
    Each batch is written to the ledger last and may be replayed after a failure, so ``merge_fn`` must be idempotent.
    """
    ledger_table = ledger(workspace, feed)
    quarantine_table = quarantine(workspace, feed)
    loaded_df = ledger_table.read().filter(f"status = '{LOADED}'")
    pending_df = materialise(
        landing_zone.listing().join(
            loaded_df, ["file", "size", "modified"], "left_anti"
        )
    )
    for batch in batched(
        pending_df.select("file", "size").toLocalIterator(), files_per_step
    ):
        validation = landing_zone.check(dict(batch))
        if not validation.rows.isEmpty():
            merge_fn(validation.rows)
        status_df = materialise(
            pending_df.join(validation.verdicts, "file").exceptAll(ledger_table.read())
        )
        failed_df = with_columns(
            status_df.filter(f"status <> '{LOADED}'").select(
                "file", "status", "reason"
            ),
            resolved="false",
        )
        repaired_df = (
            quarantine_table.read()
            .filter("not resolved")
            .join(status_df.filter(f"status = '{LOADED}'"), "file", "semi")
        )
        _upsert_any(
            quarantine_table,
            failed_df.unionByName(with_columns(repaired_df, resolved="true")),
        )
        _upsert_any(ledger_table, status_df)
    if unresolved_count := quarantine_table.read().filter("not resolved").count():
        log.warning(
            "%d landed files cannot be read; see %s.",
            unresolved_count,
            quarantine_table.path,
        )
    return ledger_table.read()


def load_price_files(
    workspace: Workspace, folder: str, files_per_step: int = FILES_PER_STEP
) -> DataFrame:
    """Merge a folder's valid price files into the stored feed and quarantine the rest until they are repaired.

    Duplicate bars keep the lowest ``ingest_seq``, so a repaired file can replace a stored bar. Returns the ledger.
    """
    bars_table = feed_bars_table(workspace)

    def merge_batch(rows: DataFrame) -> None:
        # A file URI is larger than the bar itself, so sort and shuffle with an integer file number instead.
        file_numbers_df = _assign_file_numbers(rows)
        combined_df = union_with_stored_rows(
            prices.deliveries(rows.join(file_numbers_df, "file"), "number"),
            bars_table,
            bars_table.key,
            ["ingest_seq"],
        )
        updates_df = first_by(
            combined_df, bars_table.key, "struct(ingest_seq, fresh, number)"
        ).filter("fresh")
        _upsert_any(bars_table, updates_df.join(file_numbers_df, "number"))

    landing_zone = LandingZone(workspace.spark, folder, INPUT_SCHEMAS["price_feed"])
    return load_files(
        workspace, "price_feed", landing_zone, merge_batch, files_per_step
    )


def update_from_files(
    workspace: Workspace, files_per_step: int = FILES_PER_STEP
) -> DataFrame:
    """Merge valid input Parquet files into the price, news and signal tables; return the files still quarantined.

    Each landed table has a ledger and a quarantine table under ``landed_<table>``. Once a file is repaired, its bars
    are backfilled and its dividends are applied to bars stored without them, so the tables converge to the state
    they would have had if no file had been corrupt.
    """

    def load_table(
        table: str, merge_fn: Callable[[Workspace, DataFrame], None]
    ) -> DataFrame:
        feed = f"landed_{table}"
        folder = f"{workspace.inputs.folder}/{table}.parquet"
        if workspace.inputs.has(table):
            landing_zone = LandingZone(workspace.spark, folder, INPUT_SCHEMAS[table])
            load_files(
                workspace,
                feed,
                landing_zone,
                partial(merge_fn, workspace),
                files_per_step,
            )
        unresolved_df = quarantine(workspace, feed).read().filter("not resolved")
        return unresolved_df.selectExpr(
            f"'{table}' as feed", "file", "status", "reason"
        )

    def load_bars() -> DataFrame:
        unresolved_df = load_table("dividend_feed", merge_dividends)
        merge_with_dividends = partial(
            merge_prices, dividend_feed=merged_dividends_table(workspace).read()
        )
        return unresolved_df.unionByName(load_table("price_feed", merge_with_dividends))

    other_loaders = partial(load_table, "news_pages", merge_news), partial(
        load_table, "scorer_replies", merge_replies
    )
    return union_all(run_concurrently(workspace.spark, load_bars, *other_loaders))


def tables(workspace: Workspace) -> list[StoredTable]:
    """Return the auxiliary tables these jobs maintain in addition to the workspace's main tables."""
    feeds = ("price_feed", *(f"landed_{table}" for table in _LANDED_TABLES))
    tracking_tables = (
        get_table(workspace, feed)
        for feed in feeds
        for get_table in (ledger, quarantine)
    )
    return [
        feed_bars_table(workspace),
        merged_dividends_table(workspace),
        *tracking_tables,
    ]


def _assign_file_numbers(rows: DataFrame) -> DataFrame:
    """Number a batch's files in name order. The result is small enough to broadcast as a lookup table."""
    file_names = rows.select("file").distinct().toArrow().sort_by("file")
    numbered_files = file_names.append_column(
        "number", pa.array(range(len(file_names)), pa.int32())
    )
    return broadcast(rows.sparkSession.createDataFrame(numbered_files))


def _upsert_any(table: StoredTable, rows: DataFrame) -> None:
    with cached(rows):
        if rows.count():
            table.upsert(rows)
