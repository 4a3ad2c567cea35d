"""Plans that run each training job in a scratch workspace."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs import (
    boosted_training,
    cycle,
    monitoring,
    next_close,
    pooled_training,
    training,
)
from barflow.plans import SNAPSHOT_DATE
from barflow.workspace import Workspace


def train_candidates(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Train a return forecaster for each symbol and candidate configuration, and report the losses."""
    return training.train_candidates(Workspace.scratch(spark, data_dir), run_date)


def choose_champions(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Train candidates and return the best one for each symbol, with its registered version."""
    workspace = Workspace.scratch(spark, data_dir)
    training.train_candidates(workspace, run_date)
    return training.choose_champions(workspace)


def train_production(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Retrain each symbol's champion on all recent rows and register it as the production model."""
    return training.train_production(Workspace.scratch(spark, data_dir), run_date)


def retrain_challenger(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Compare each production model with a retrained version, which is registered only if it performs better."""
    return training.retrain_challenger(Workspace.scratch(spark, data_dir), run_date)


def retraining_cycle(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Run the full pipeline (update, score news, process and retrain) and summarise the changes per instrument."""
    return cycle.retraining_cycle(
        Workspace.scratch(spark, data_dir), run_date, retry_seconds=0
    )


def first_deployment(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Bootstrap a champion and a production model for each instrument from landed downloads and an empty registry."""
    return cycle.first_deployment(
        Workspace.scratch(spark, data_dir), run_date, retry_seconds=0
    )


def concurrent_model_jobs(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Run monitoring, retraining and production training concurrently, and return each symbol's model versions."""
    return cycle.concurrent_model_jobs(
        Workspace.scratch(spark, data_dir), run_date, retry_seconds=0
    )


def train_boosted_challenger(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Train boosted trees on full input windows, register them as each symbol's challenger and return their forecasts."""
    return boosted_training.train_boosted(Workspace.scratch(spark, data_dir), run_date)


def boost_until_stop(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the loss per boosting iteration until early stopping; the best iteration becomes the challenger."""
    return boosted_training.boost_until_stop(
        Workspace.scratch(spark, data_dir), run_date
    )


def search_model_settings(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Every size, depth and learning rate of the boosted forecaster's grid, ranked by its two-day test loss."""
    return boosted_training.search_boosting(
        Workspace.scratch(spark, data_dir), run_date
    )


def backtest_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily forecasts from a walk-forward backtest that retrains every third day on point-in-time data."""
    return training.backtest_retraining(Workspace.scratch(spark, data_dir))


def evaluation_runs(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the errors of each symbol's saved production and challenger models on its latest holdout windows."""
    return monitoring.evaluate_models(Workspace.scratch(spark, data_dir), run_date)


def symbol_forecasters(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Train one multi-horizon model per symbol and return its forecasts alongside the actual returns."""
    return training.train_symbol_forecasters(
        Workspace.scratch(spark, data_dir), run_date
    )


def pooled_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single model across all symbols and return its forecasts for the most recent 20% of each symbol's data."""
    return pooled_training.train_pooled(Workspace.scratch(spark, data_dir))


def pooled_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's next returns with the saved pooled model, including symbols with no model of their own."""
    workspace = Workspace.scratch(spark, data_dir)
    pooled_training.train_pooled(workspace)
    return pooled_training.forecast_pooled(workspace)


def train_by_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single model across all symbols with early stopping and return its loss curve."""
    return pooled_training.train_by_epochs(Workspace.scratch(spark, data_dir))


def recurrent_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss curve of each recurrent network in the search grid, trained on all windows with early stopping."""
    return pooled_training.train_recurrent(Workspace.scratch(spark, data_dir))


def next_close_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price-level model's validation forecasts, with its error and that of a constant baseline."""
    workspace = Workspace.scratch(spark, data_dir)
    return next_close.validate(workspace, workspace.inputs.read("daily_bars"))


def next_close_final_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each symbol's price-level model without a holdout set and return its training loss."""
    workspace = Workspace.scratch(spark, data_dir)
    return next_close.fit_final(workspace, workspace.inputs.read("daily_bars"))
