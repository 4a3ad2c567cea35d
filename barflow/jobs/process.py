"""Build the processed table and export training data from it."""

import json
from functools import partial

from pyspark.sql import DataFrame

from barflow.functions.series import DAILY
from barflow.operators.evaluation import compute_actual_returns
from barflow.operators.features import compute_processed_changes
from barflow.operators.frames import with_columns, aggregate_by, union_all
from barflow.operators.scaling import apply_scalers, fit_scalers
from barflow.operators.sequences import split_recent_history, build_sequence_windows
from barflow.session import cached, materialise, run_concurrently
from barflow.settings import (
    ALL_FEATURES,
    HORIZONS,
    SEQ_LEN,
    TARGETS,
    TEST_SIZE,
    TRAIN_YEARS,
)
from barflow.sources import files
from barflow.sources.lookups import histories
from barflow.sources.schemas import double_columns_ddl
from barflow.sources.stored_table import StoredTable, partition_by_month
from barflow.workspace import DAY_KEY, Workspace


def process_data(workspace: Workspace) -> DataFrame:
    """Overwrite the processed table with features computed from all stored bars, and return it."""
    workspace.prices.catch_up()
    processed = workspace.processed.replace(workspace.fresh_features())
    workspace.processed.catch_up()
    return processed


def process_new_bars(workspace: Workspace) -> DataFrame:
    """Upsert only the rows added or changed by unprocessed bars, and return them with an ``is_new`` flag.

    Late-arriving signals for older days are not picked up; run ``process_data`` to include them.
    """
    workspace.prices.catch_up()
    changes = materialise(
        compute_processed_changes(
            workspace.prices.read(),
            workspace.signals.read(),
            workspace.processed.read(),
        )
    )
    workspace.processed.upsert(changes)
    workspace.processed.catch_up()
    return changes


def refresh_actuals(workspace: Workspace) -> StoredTable:
    """Refresh and return the table of actual forward returns for each stored bar, partitioned by month.

    If prices are unchanged, no data is read. An incremental refresh reads only the changed symbols and writes only
    the days whose returns a changed bar can affect.
    """
    spark, prices = workspace.spark, workspace.prices
    table = workspace.table(
        "actuals",
        DAY_KEY,
        f"symbol string, date date, {double_columns_ddl(TARGETS)}",
        partition=partition_by_month(),
    )
    checkpoint_dir = f"{table.path}/_price_versions"
    current_version = prices.version()
    last_version = max(map(int, files.children(spark, checkpoint_dir)), default=None)
    if last_version == current_version:
        return table
    if not last_version or prices.rewritten_since(last_version):
        table.replace(compute_actual_returns(prices.read()))
    else:
        changes = aggregate_by(
            prices.written_since(last_version), ["symbol"], first_change="min(date)"
        )
        returns = with_columns(
            compute_actual_returns(histories(prices, changes)),
            reach=DAILY.later("date", max(HORIZONS)),
        )
        table.upsert(
            returns.join(changes, "symbol").filter(
                "reach is null or reach >= first_change"
            )
        )
    files.write_text(spark, f"{checkpoint_dir}/{current_version}", "")
    return table


def scalers_table(workspace: Workspace, dataset: str) -> StoredTable:
    """Return a dataset's scalers table, in the format expected by ``apply_scalers`` and ``unscale_targets``."""
    return workspace.table(f"{dataset}/scalers", ["symbol"])


def export_tensors(
    workspace: Workspace,
    seq_len: int = SEQ_LEN,
    train_years: int = TRAIN_YEARS,
    test_size: int = TEST_SIZE,
) -> DataFrame:
    """Write scaled windows of all features to ``tensors/train`` and ``tensors/test``, and return them.

    The scalers are written to ``tensors/scalers``. Each export gets its own subdirectory in all three tables, and
    ``tensors/manifest.json`` points external readers to the directories of the last complete export.
    """
    tables = {
        side: workspace.table(f"tensors/{side}", DAY_KEY) for side in ("train", "test")
    }
    tables["scalers"] = scalers_table(workspace, "tensors")
    with cached(
        split_recent_history(workspace.processed.read(), train_years, test_size)
    ) as split:
        scalers = tables["scalers"].replace(fit_scalers(split, ALL_FEATURES, TARGETS))
        scaled = apply_scalers(split, scalers, ALL_FEATURES, TARGETS).select(
            *DAY_KEY, "side", "features", "targets"
        )

        def export_split(side: str) -> DataFrame:
            windows = build_sequence_windows(
                scaled.filter(f"side = '{side}'"), seq_len
            ).drop("first_date")
            return tables[side].replace(windows)

        exported_dfs = run_concurrently(
            workspace.spark,
            partial(export_split, "train"),
            partial(export_split, "test"),
        )
    manifest = {name: table.folders()[0] for name, table in tables.items()}
    files.write_text(
        workspace.spark, f"{workspace.root}/tensors/manifest.json", json.dumps(manifest)
    )
    return union_all(exported_dfs)
