"""Multi-stage pipelines for the initial deployment from landed data and for later challenger retraining."""

import datetime
import logging
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from barflow.jobs.landed_files import update_from_files
from barflow.jobs.monitoring import monitor_production
from barflow.jobs.process import process_data
from barflow.jobs.signals import generate_signals, request_signals
from barflow.jobs.training import (
    choose_champions,
    retrain_challenger,
    train_candidates,
    train_production,
)
from barflow.jobs.update_data import update_data
from barflow.models.run_records import DATASET_NAME
from barflow.operators.frames import with_columns, aggregate_by, union_all
from barflow.operators.run_settings import describe_feature_set
from barflow.session import with_scheduler_pool, run_concurrently
from barflow.settings import TARGETS
from barflow.sources.inputs import empty_table
from barflow.workspace import Workspace

log = logging.getLogger(__name__)

RETRY_SECONDS = 300.0


def retraining_cycle(
    workspace: Workspace,
    run_date: datetime.date,
    retry_seconds: float = RETRY_SECONDS,
    by_file: bool = False,
) -> DataFrame:
    """Update the stored tables, score the news, build features and retrain; return one row per instrument.

    Stages exchange data through workspace tables. Each is idempotent, so an interrupted pipeline can simply be
    rerun. An unreadable landed file raises an error unless ``by_file`` is set, which ingests through
    ``update_from_files``. In that mode the counts also include rows that replaced existing ones.
    """
    stores = [
        ("bars_added", workspace.prices),
        *(("articles_added", store) for store in workspace.news.values()),
        ("signals_added", workspace.signals),
    ]
    versions = [store.version() for _, store in stores]

    update_job, scoring_job = (
        (update_from_files, request_signals)
        if by_file
        else (update_data, generate_signals)
    )
    _retried(lambda: update_job(workspace), retry_seconds)
    _retried(lambda: scoring_job(workspace, run_date), retry_seconds)
    processed_df = _retried(lambda: process_data(workspace), retry_seconds)
    comparison_df = _retried(
        lambda: retrain_challenger(workspace, run_date), retry_seconds
    )

    changes = [
        (name, store.written_since(version))
        for (name, store), version in zip(stores, versions, strict=True)
    ]
    counts_df = _count_by_symbol(
        [
            *changes,
            ("processed_rows", processed_df),
            ("complete_rows", processed_df.dropna()),
        ]
    )
    symbols_df = (
        workspace.inputs.read("instruments")
        .select("symbol")
        .join(counts_df, "symbol", "left")
        .fillna(0)
    )
    return symbols_df.join(
        comparison_df.select("symbol", "end_date", "old_loss", "new_loss", "promoted"),
        "symbol",
        "left",
    )


def first_deployment(
    workspace: Workspace, run_date: datetime.date, retry_seconds: float = RETRY_SECONDS
) -> DataFrame:
    """Bootstrap a workspace: ingest data, build features, select champions and train them for production.

    Existing runs and model versions are not imported. Returns one row per instrument, with its champion and
    production model if it had candidates. As with ``retraining_cycle``, an interrupted pipeline can simply be rerun.
    """
    for table in (workspace.runs, workspace.registry):
        if not table.version():
            table.replace(empty_table(workspace.spark, table.schema))

    _retried(lambda: update_data(workspace), retry_seconds)
    processed_df = _retried(lambda: process_data(workspace), retry_seconds)
    candidates_df = _retried(
        lambda: train_candidates(workspace, run_date), retry_seconds
    )
    champions_df = _retried(lambda: choose_champions(workspace), retry_seconds)
    production_df = _retried(
        lambda: train_production(workspace, run_date), retry_seconds
    )

    champion_runs_df = champions_df.join(
        workspace.registered_runs(), ["symbol", "run_id"]
    )
    champion_runs_df = with_columns(
        champion_runs_df, **describe_feature_set("bundle.features")
    )
    models_df = champion_runs_df.join(
        production_df.filter(f"target = '{TARGETS[0]}'"), "symbol", "left"
    ).selectExpr(
        "symbol",
        "version as champion_version",
        "new_version as production_version",
        *("extras", "with_signals", "bundle.seq_len", "fit.weight_decay", "val_loss"),
        f"{DATASET_NAME} as dataset_name",
        *("data_period", "windows", "baseline_mse", "train_mse"),
    )
    counts_df = _count_by_symbol(
        [("processed_rows", processed_df), ("candidates", candidates_df)]
    )
    symbols_df = (
        workspace.inputs.read("instruments")
        .select("symbol")
        .join(counts_df, "symbol", "left")
        .fillna(0)
    )
    return symbols_df.join(models_df, "symbol", "left")


def concurrent_model_jobs(
    workspace: Workspace, run_date: datetime.date, retry_seconds: float = RETRY_SECONDS
) -> DataFrame:
    """Run monitoring, retraining and production training concurrently; return one row per registered symbol.

    All three load their models from the same initial registry snapshot and write to the shared tables as separate
    applications would. A failed job is retried once, and the others run to completion regardless of its outcome.
    """
    spark = workspace.spark
    registry_snapshot = workspace.registry.read()
    tasks = (
        with_scheduler_pool(
            spark,
            job.__name__,
            partial(
                _retried,
                partial(job, workspace, run_date, log=registry_snapshot),
                retry_seconds,
            ),
        )
        for job in (monitor_production, retrain_challenger, train_production)
    )
    monitoring_df, comparison_df, production_df = run_concurrently(spark, *tasks)

    is_first_horizon = f"target = '{TARGETS[0]}'"
    version_count = "count(distinct version) filter (where action = 'register')"
    summary_df = aggregate_by(
        registry_snapshot, ["symbol"], versions_before=version_count
    ).filter("versions_before > 0")
    for details_df in (
        aggregate_by(
            workspace.registry.read(), ["symbol"], versions_after=version_count
        ),
        monitoring_df.filter(is_first_horizon).selectExpr(
            "symbol", "samples as monitor_samples", "mae as monitor_mae"
        ),
        comparison_df.selectExpr(
            "symbol", "old_loss", "new_loss", "new_version as challenger_version"
        ),
        production_df.filter(is_first_horizon).selectExpr(
            "symbol", "windows as production_windows", "new_version"
        ),
    ):
        summary_df = summary_df.join(details_df, "symbol", "left")
    return summary_df.selectExpr(
        *(
            "symbol",
            "versions_before",
            "versions_after",
            "monitor_samples",
            "monitor_mae",
            "old_loss",
            "new_loss",
        ),
        *(
            "production_windows",
            "challenger_version",
            "new_version as production_version",
        ),
    )


def _retried(stage: Callable[[], DataFrame], retry_seconds: float) -> DataFrame:
    """Run a stage, retrying once after ``retry_seconds``. A second failure propagates to the caller."""
    try:
        return stage()
    except Exception:
        log.exception(
            "A stage failed; trying it once more in %s seconds.", retry_seconds
        )
    time.sleep(retry_seconds)
    return stage()


def _count_by_symbol(named_dfs: list[tuple[str, DataFrame]]) -> DataFrame:
    tagged_df = union_all(
        df.withColumnRenamed("stock", "symbol").selectExpr(
            "symbol", f"'{name}' as counted"
        )
        for name, df in named_dfs
    )
    return aggregate_by(
        tagged_df,
        ["symbol"],
        **{name: f"count_if(counted = '{name}')" for name, _ in named_dfs},
    )
