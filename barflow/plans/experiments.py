"""Plans that analyse the hyperparameters and loss curves of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs.monitoring import publish_best_epochs
from barflow.operators import loss_curves, run_settings
from barflow.settings import ABSOLUTE_EARLY_STOPPING, RELATIVE_EARLY_STOPPING
from barflow.sources.inputs import InputReader
from barflow.workspace import Workspace


def candidate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full search grid with the finished run count per combination, so a search can be resumed."""
    return run_settings.compute_grid_progress(
        InputReader(spark, data_dir).read("model_runs")
    )


def recover_run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's typed parameters from its saved config, falling back to its logged string parameters."""
    params_df = run_settings.parse_run_params(
        InputReader(spark, data_dir).read("model_runs")
    )
    return params_df.select("run_id", "source", *run_settings.PARAM_TYPES)


def early_stop_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping for each run with a patience of 10 epochs and a minimum improvement of 0.1%."""
    return loss_curves.simulate_early_stopping(
        InputReader(spark, data_dir).read("run_metrics"), RELATIVE_EARLY_STOPPING
    )


def early_stop_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping for each run with a patience of 15 epochs and a minimum improvement of 0.001."""
    return loss_curves.simulate_early_stopping(
        InputReader(spark, data_dir).read("run_metrics"), ABSOLUTE_EARLY_STOPPING
    )


def best_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics from each run's best epoch, as published with the ``final_`` prefix."""
    return publish_best_epochs(Workspace.scratch(spark, data_dir))


def candidate_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each symbol's finished candidate runs by two-day test loss at the best epoch."""
    read = InputReader(spark, data_dir).read
    return loss_curves.build_candidate_leaderboard(
        read("model_runs"), read("run_metrics")
    )


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise validation loss by hyperparameter value across all symbols."""
    read = InputReader(spark, data_dir).read
    return loss_curves.summarise_hyperparameter_effects(
        read("model_runs"), read("run_metrics")
    )
