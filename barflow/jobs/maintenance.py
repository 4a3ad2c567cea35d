"""Workspace maintenance jobs: bucketing and compaction."""

from barflow.jobs import landed_files
from barflow.jobs.signals import (
    live_replies,
    prompts_table,
    rejected_replies,
    spent_replies,
)
from barflow.sources import files
from barflow.sources.bucketed import BucketedTable
from barflow.sources.stored_table import SCHEMA_SUFFIX
from barflow.workspace import Workspace


def lay_out_by_symbol(workspace: Workspace, buckets: int | None = None) -> None:
    """Write copies of the prices and processed tables bucketed by symbol, so downstream jobs avoid a shuffle.

    The update and process jobs append their changes to each copy as delta layers, which ``compact`` merges.
    """
    for table in (workspace.prices, workspace.processed):
        table.lay_out(buckets)


def compact(workspace: Workspace) -> list[str]:
    """Compact batch job updates into one commit per table and return all superseded folders.

    The caller is responsible for deleting these folders once every job that was already running has
    finished. Streams compact their own tables.
    """
    spark = workspace.spark
    scoring_tables = (
        get_table(workspace)
        for get_table in (prompts_table, live_replies, rejected_replies, spent_replies)
    )
    for table in (
        *workspace.stores(),
        *scoring_tables,
        *landed_files.tables(workspace),
    ):
        table.compact()
    schema_paths = files.glob_paths(spark, f"{workspace.root}/{{*,*/*}}{SCHEMA_SUFFIX}")
    tables = (
        BucketedTable(spark, path.removesuffix(SCHEMA_SUFFIX), key=())
        for path in schema_paths
    )
    return [folder for table in tables for folder in table.superseded()]
