"""Command-line interface with one subcommand per job. Run ``python -m barflow --help`` to list them."""

import argparse
import datetime
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame

from barflow.jobs import (
    boosted_training,
    cycle,
    landed_files,
    maintenance,
    monitoring,
    next_close,
    pooled_training,
    process,
    promotion,
    registration,
    signals,
    training,
    update_data,
)
from barflow.models.boosted import BOOSTING_GRID, BoostingParams, build_boosting_grid
from barflow.models.language_model import CallLimits
from barflow.models.price_level import PriceTrainingConfig
from barflow.models.recurrent import TrainingConfig, build_network_grid
from barflow.session import build_session
from barflow.settings import MAX_EPOCHS, RELATIVE_EARLY_STOPPING, SEARCH_GRID
from barflow.streaming import closed_days, rollups, stores
from barflow.streaming.batches import StreamOptions
from barflow.workspace import Workspace

STREAMS = {
    "prices": stores.stream_prices,
    "news": stores.stream_news,
    "signals": stores.stream_signals,
    "daily-bars": rollups.stream_daily_bars,
    "closed-days": closed_days.stream_closed_days,
    "indicators": rollups.stream_latest_indicators,
    "predictions": rollups.stream_prediction_monitor,
}

# Omitted options fall back to the job's own defaults.
OPTIONS = {
    "run_date": {
        "type": datetime.date.fromisoformat,
        "help": "the day of the run (default: today); it ends the days to fetch or score, but only dates the "
        "records of training and monitoring, which always use all stored bars",
    },
    "lookback": {"type": int, "help": "how many earlier days of news a prompt holds"},
    "alias": {
        "help": "the registry alias of the model to start from, or to give to a new kind of model"
    },
    "aliases": {"nargs": "+", "help": "the registry aliases of the models to use"},
    "kind": {
        "required": True,
        "help": "the name under which the serving jobs know how to load the model",
    },
    "kinds": {
        "type": pkgutil.resolve_name,
        "help": "module:name of a mapping like barflow.models.kinds.KINDS",
    },
    "model_path": {
        "required": True,
        "help": "the saved model, where the cluster can read it",
    },
    "per_symbol": {
        "action": "store_true",
        "help": "the model path is a folder with a file named after each symbol",
    },
    "trees": {"type": int, "nargs": "+", "help": "trees per horizon"},
    "max_depth": {
        "type": int,
        "nargs": "+",
        "help": "splits from a tree's root to a leaf",
    },
    "learning_rate": {
        "type": float,
        "nargs": "+",
        "help": "the share of the remaining error that a tree corrects",
    },
    "at_once": {"type": int, "help": "how many settings are fitted side by side"},
    "min_days": {
        "type": int,
        "help": "on how many days a challenger must have been compared",
    },
    "retraining_days": {
        "type": int,
        "nargs": "+",
        "help": "the days of each month on which models are retrained",
    },
    "folder": {"required": True, "help": "a landing folder of Parquet files"},
    "by_file": {
        "action": "store_true",
        "help": "update as update-from-files does, so that no damaged file stops it",
    },
    "buckets": {
        "type": int,
        "help": "how many buckets of symbols to write (default: one per shuffle partition)",
    },
    "train_years": {"type": int, "help": "how many trailing years to train on"},
    "test_size": {"type": int, "help": "rows to hold out, besides the warm-up"},
    "test_share": {"type": float, "help": "the share of rows to hold out"},
    "seq_len": {"type": int, "help": "rows per window"},
    "weight_decay": {
        "type": float,
        "help": "the share of the loss weight that the nearest horizon takes",
    },
    "max_epochs": {"type": int},
    "patience": {
        "type": int,
        "help": "epochs or trees without a gain before training stops",
    },
    "batch_size": {"type": int},
    "symbols_per_task": {
        "type": int,
        "help": "how many symbols one task trains a network on",
    },
    "projection_size": {"type": int, "nargs": "+"},
    "hidden_size": {"type": int, "nargs": "+"},
    "num_layers": {"type": int, "nargs": "+"},
    "lr": {"type": float, "nargs": "+"},
    "family": {"choices": pooled_training.MODEL_FAMILIES},
    "cutoff": {
        "type": datetime.date.fromisoformat,
        "required": True,
        "help": "learn from the days before this",
    },
    "model": {
        "required": True,
        "help": "module:function that returns a function from prompt to reply",
    },
    "requests_per_second": {"type": float, "help": "the limit for the whole cluster"},
    "connections": {"type": int, "help": "how many tasks call the model at once"},
    "retry_seconds": {"type": float, "help": "how long to wait before trying again"},
    "csv_path": {
        "required": True,
        "help": "a CSV file of daily bars, or a folder of them",
    },
    "symbol": {"help": "the instrument, if the files have no symbol column"},
    "final": {
        "action": "store_true",
        "help": "fit on everything instead of validating",
    },
    "name": {"required": True, "choices": list(STREAMS)},
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "files_per_batch": {"type": int},
    "compact_every": {
        "type": int,
        "help": "batches between two compactions of the stream's tables",
    },
    "plan": {
        "required": True,
        "help": "a function of barflow.plans, such as indicators.macd",
    },
}


def _pop_settings(settings: type, options: dict):
    """Pop the options that match the fields of the ``settings`` dataclass and build an instance from them."""
    return settings(
        **{
            field.name: options.pop(field.name)
            for field in fields(settings)
            if field.name in options
        }
    )


def _score_live(
    workspace: Workspace, run_date: datetime.date, model: str, **options
) -> DataFrame:
    """Score the news for every pending day with a language model and store the valid scores."""
    limits = _pop_settings(CallLimits, options)
    return signals.score_news_live(
        workspace, run_date, pkgutil.resolve_name(model), limits, **options
    )


def _train_recurrent(workspace: Workspace, **options) -> DataFrame:
    """Train recurrent networks on all symbols' windows, over a grid of sizes and learning rates."""
    settings = _pop_settings(TrainingConfig, options)
    return pooled_training.train_recurrent(
        workspace, build_network_grid(SEARCH_GRID | options), settings
    )


def _pop_boosting_settings(options: dict) -> BoostingParams:
    params, *extra_params = build_boosting_grid(
        {axis: options.pop(axis) for axis in BOOSTING_GRID if axis in options}
    )
    if extra_params:
        raise ValueError(
            "Give one value per setting, or use search-boosting to try several."
        )
    return params


def _train_boosted(
    workspace: Workspace, run_date: datetime.date, **options
) -> DataFrame:
    """Train boosted trees on all symbols' windows and register the model as each symbol's challenger."""
    params = _pop_boosting_settings(options)
    return boosted_training.train_boosted(workspace, run_date, params, **options)


def _train_boosted_with_early_stopping(
    workspace: Workspace,
    run_date: datetime.date,
    patience: int = RELATIVE_EARLY_STOPPING.patience,
    **options,
) -> DataFrame:
    """Train boosted trees with early stopping on the holdout loss and register the best iteration."""
    options.setdefault("trees", [MAX_EPOCHS])
    params = _pop_boosting_settings(options)
    early_stopping = replace(RELATIVE_EARLY_STOPPING, patience=patience)
    return boosted_training.boost_until_stop(
        workspace, run_date, params, early_stopping, **options
    )


def _grid_search_boosting(
    workspace: Workspace, run_date: datetime.date, **options
) -> DataFrame:
    """Fit, test and rank boosted trees over a grid of sizes, depths and learning rates."""
    grid = build_boosting_grid(
        {axis: options.pop(axis, values) for axis, values in BOOSTING_GRID.items()}
    )
    return boosted_training.search_boosting(workspace, run_date, grid, **options)


def _run_next_close(workspace: Workspace, **options) -> DataFrame:
    """Validate the price-level model on bars from CSV files, or fit it on the full dataset."""
    settings = _pop_settings(PriceTrainingConfig, options)
    return next_close.run_next_close_experiment(workspace, training=settings, **options)


def _run_stream(workspace: Workspace, name: str, **pace) -> None:
    """Run the named streaming query over its landing files until it terminates."""
    STREAMS[name](workspace, StreamOptions(**pace)).awaitTermination()


def _compact(workspace: Workspace) -> None:
    """Compact the updated partitions of each table and list the folders that can then be deleted."""
    for folder in maintenance.compact(workspace):
        print(folder)


def _compute_report(
    workspace: Workspace, plan: str, run_date: datetime.date
) -> DataFrame:
    """Compute the named report from the input tables."""
    plan_fn = pkgutil.resolve_name(f"barflow.plans.{plan}")
    date_kwargs = (
        {"run_date": run_date}
        if "run_date" in inspect.signature(plan_fn).parameters
        else {}
    )
    return plan_fn(workspace.spark, workspace.inputs.folder, **date_kwargs)


_CALL_LIMITS = ("requests_per_second", "connections", "retry_seconds")
_WINDOWS = ("seq_len", "train_years", "test_size")
_NETWORK_AXES = ("projection_size", "hidden_size", "num_layers", "lr")

COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "plan-downloads": (update_data.plan_downloads, ["run_date"]),
    "update-data": (update_data.update_data, []),
    "update-from-files": (landed_files.update_from_files, []),
    "load-price-files": (landed_files.load_price_files, ["folder"]),
    "generate-signals": (signals.generate_signals, ["run_date", "lookback"]),
    "validate-replies": (signals.validate_replies, []),
    "score-live": (_score_live, ["run_date", "lookback", "model", *_CALL_LIMITS]),
    "learn-scorer": (signals.learn_news_scorer, ["cutoff"]),
    "score-learned": (signals.score_news_learned, ["run_date"]),
    "process-data": (process.process_data, []),
    "process-new-bars": (process.process_new_bars, []),
    "export-tensors": (process.export_tensors, _WINDOWS),
    "train-candidates": (
        training.train_candidates,
        ["run_date", "train_years", "test_size"],
    ),
    "choose-champions": (training.choose_champions, []),
    "train-production": (
        training.train_production,
        ["run_date", "alias", "train_years"],
    ),
    "retrain": (
        training.retrain_challenger,
        ["run_date", "alias", "train_years", "test_size"],
    ),
    "deploy": (cycle.first_deployment, ["run_date", "retry_seconds"]),
    "cycle": (cycle.retraining_cycle, ["run_date", "retry_seconds", "by_file"]),
    "model-jobs": (cycle.concurrent_model_jobs, ["run_date", "retry_seconds"]),
    "train-boosted": (_train_boosted, ["run_date", *BOOSTING_GRID, "alias", *_WINDOWS]),
    "boost-until-stop": (
        _train_boosted_with_early_stopping,
        ["run_date", *BOOSTING_GRID, "patience", "alias", *_WINDOWS],
    ),
    "search-boosting": (
        _grid_search_boosting,
        ["run_date", *BOOSTING_GRID, "at_once", "alias", *_WINDOWS],
    ),
    "register-model": (
        registration.register_model,
        ["run_date", "kind", "model_path", "alias", "per_symbol", "kinds"],
    ),
    "promote": (promotion.promote_challengers, ["min_days", "kinds"]),
    "backtest": (training.backtest_retraining, ["retraining_days", "train_years"]),
    "publish-registry": (training.publish_registry, []),
    "forecast": (monitoring.forecast_latest, ["alias"]),
    "monitor": (monitoring.monitor_production, ["run_date", "alias"]),
    "forecast-models": (monitoring.forecast_models, ["aliases", "kinds"]),
    "monitor-models": (monitoring.monitor_models, ["run_date", "aliases", "kinds"]),
    "evaluate": (
        monitoring.evaluate_models,
        ["run_date", "aliases", "train_years", "test_size", "kinds"],
    ),
    "measure-reliance": (
        monitoring.measure_reliance,
        ["aliases", "train_years", "test_size", "kinds"],
    ),
    "log-forecasts": (monitoring.log_production_forecasts, []),
    "publish-best-epochs": (monitoring.publish_best_epochs, []),
    "train-symbols": (training.train_symbol_forecasters, ["run_date", "seq_len"]),
    "train-pooled": (pooled_training.train_pooled, ["test_share", "seq_len"]),
    "train-by-epochs": (
        pooled_training.train_by_epochs,
        ["max_epochs", "weight_decay", "seq_len"],
    ),
    "train-recurrent": (
        _train_recurrent,
        [*_NETWORK_AXES, "max_epochs", "batch_size", "seq_len", "symbols_per_task"],
    ),
    "forecast-pooled": (pooled_training.forecast_pooled, ["family"]),
    "next-close": (
        _run_next_close,
        ["csv_path", "symbol", "final", "seq_len", "max_epochs", "patience"],
    ),
    "stream": (_run_stream, ["name", "every", "files_per_batch", "compact_every"]),
    "lay-out": (maintenance.lay_out_by_symbol, ["buckets"]),
    "compact": (_compact, []),
    "report": (_compute_report, ["plan", "run_date"]),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "barflow", description="Market data, news signals and return forecasters."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in COMMANDS.items():
        summary = job.__doc__.splitlines()[0].replace("``", "")
        command = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        command.add_argument(
            "--inputs", required=True, help="the folder of input tables"
        )
        command.add_argument(
            "--workspace",
            required=job is not _compute_report,
            help="the folder of stored tables",
        )
        command.add_argument(
            "--output",
            help="a new folder for the whole result; without it, a few rows are shown",
        )
        for option in options:
            command.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
        command.set_defaults(
            job=job,
            **({"run_date": datetime.date.today()} if "run_date" in options else {}),
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, inputs, root, output = (
        options.pop(name, None) for name in ("job", "inputs", "workspace", "output")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session()
    result = job(
        Workspace(spark, inputs, root) if root else Workspace.scratch(spark, inputs),
        **options,
    )
    if result is None:
        return
    if output:
        result.write.parquet(output)
    else:
        result.show()
