"""Plans for the model registry, model serving and monitoring."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs import monitoring
from barflow.jobs.boosted_training import train_boosted
from barflow.jobs.process import process_data
from barflow.jobs.promotion import promote_challengers
from barflow.jobs.training import publish_registry, retrain_challenger, train_production
from barflow.models import serving
from barflow.operators import registry
from barflow.operators.features import build_processed_table
from barflow.operators.loss_curves import get_last_losses
from barflow.plans import SNAPSHOT_DATE
from barflow.settings import MODEL_ALIASES
from barflow.sources.inputs import InputReader
from barflow.workspace import Workspace


def _build_processed_table(inputs: InputReader) -> DataFrame:
    return build_processed_table(inputs.read("daily_bars"), inputs.read("news_signals"))


def _create_processed_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """Create a workspace with precomputed features, so chained jobs do not each recompute them for all bars."""
    workspace = Workspace.scratch(spark, data_dir)
    process_data(workspace)
    return workspace


def _load_production_models(inputs: InputReader) -> DataFrame:
    return serving.get_models_by_alias(
        inputs.read("registry_log"), inputs.read("model_runs")
    )


def registry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current model versions with their stages, aliases and evaluation tag."""
    return publish_registry(Workspace.scratch(spark, data_dir))


def resolve_model_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each instrument's aliases to model versions, including the last losses logged by each run."""
    read = InputReader(spark, data_dir).read
    return registry.build_alias_report(
        read("instruments"),
        read("registry_log"),
        get_last_losses(read("run_metrics")),
        MODEL_ALIASES,
    )


def model_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed input and output columns of each registered version, including inputs missing from the schema."""
    inputs = InputReader(spark, data_dir)
    return serving.get_model_signatures(
        inputs.read("registry_log"),
        inputs.read("model_runs"),
        _build_processed_table(inputs).schema,
    )


def forecast_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each instrument's 2, 5 and 14-day returns with its production model, or report why it cannot be scored."""
    inputs = InputReader(spark, data_dir)
    return serving.forecast_latest(
        inputs.read("instruments"),
        _build_processed_table(inputs),
        _load_production_models(inputs),
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each symbol's full history with every registered version, so versions can be compared on the same days."""
    inputs = InputReader(spark, data_dir)
    return serving.score_history(
        _build_processed_table(inputs),
        inputs.read("registry_log"),
        inputs.read("model_runs"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each production model's feature drift since training, standardised with the model's own scaler."""
    inputs = InputReader(spark, data_dir)
    return serving.compute_feature_drift(
        _build_processed_table(inputs), _load_production_models(inputs)
    )


def monitor_production(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute each production model's error and direction accuracy on the days after its training period."""
    return monitoring.monitor_production(Workspace.scratch(spark, data_dir), run_date)


def monitor_mixed_models(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Forecast every day since training with the linear production models and newly trained boosted challengers."""
    workspace = _create_processed_workspace(spark, data_dir)
    train_boosted(workspace, run_date)
    return monitoring.monitor_models(workspace, run_date)


def forecast_mixed_models(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Forecast each symbol's returns with its production model and a new boosted challenger, or report why it cannot be scored."""
    workspace = _create_processed_workspace(spark, data_dir)
    train_boosted(workspace, run_date)
    return monitoring.forecast_models(workspace)


def evaluate_mixed_models(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Evaluate the linear production models and reloaded boosted challengers on the latest windows, and record the results."""
    workspace = _create_processed_workspace(spark, data_dir)
    train_boosted(workspace, run_date)
    return monitoring.evaluate_models(workspace, run_date)


def feature_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feature ablation: compute each production model's test loss per target with and without each feature."""
    return monitoring.measure_reliance(
        Workspace.scratch(spark, data_dir), ["production"]
    )


def promote_mixed_models(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Compare each production model with a newly trained boosted challenger, and promote the challenger if it performs better."""
    workspace = _create_processed_workspace(spark, data_dir)
    train_boosted(workspace, run_date)
    return promote_challengers(workspace)


def retrain_mixed_models(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Train boosted challengers on one year of data, promote those that perform better, then run scheduled retraining.

    Each production model, linear or boosted, is compared with a refit on the last two years using the same hyperparameters.
    """
    workspace = _create_processed_workspace(spark, data_dir)
    train_boosted(workspace, run_date, train_years=1)
    promote_challengers(workspace)
    return retrain_challenger(workspace, run_date)


def train_boosted_production(
    spark: SparkSession, data_dir: str, run_date: datetime.date = SNAPSHOT_DATE
) -> DataFrame:
    """Refit boosted champions without a holdout set, register them for production and return their training errors."""
    workspace = _create_processed_workspace(spark, data_dir)
    train_boosted(workspace, run_date, alias="champion")
    return train_production(workspace, run_date)
