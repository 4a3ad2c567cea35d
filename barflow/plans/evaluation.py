"""Plans that evaluate logged forecasts against actuals."""

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs.monitoring import log_production_forecasts
from barflow.operators import evaluation, profiles
from barflow.sources.inputs import InputReader
from barflow.workspace import Workspace


def _load_forecast_days(reader: InputReader) -> DataFrame:
    return evaluation.build_daily_forecasts(
        reader.read("predictions"), reader.read("daily_bars")
    )


def target_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and directional accuracy for each run and horizon."""
    return evaluation.compute_target_errors(
        evaluation.build_forecast_pairs(
            _load_forecast_days(InputReader(spark, data_dir))
        )
    )


def weighted_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's loss on scaled targets, with geometrically decaying weights across horizons."""
    reader = InputReader(spark, data_dir)
    return evaluation.compute_weighted_loss(
        _load_forecast_days(reader), reader.read("model_runs")
    )


def batch_mean_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the loss averaged over batches of 64 with the true per-row mean."""
    read = InputReader(spark, data_dir).read
    return evaluation.compute_batch_mean_loss(read("predictions"), read("daily_bars"))


def monitor_metric_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production forecasts as the long-format daily metric log used by monitoring charts."""
    return log_production_forecasts(Workspace.scratch(spark, data_dir))


def promotion_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each finished retraining run outperforms the production model on shared forecast dates."""
    read = InputReader(spark, data_dir).read
    return evaluation.decide_promotions(
        read("predictions"),
        read("daily_bars"),
        read("model_runs"),
        read("registry_log"),
    )


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail quantiles of forecast errors, since outliers dominate the mean."""
    reader = InputReader(spark, data_dir)
    return profiles.compute_error_quantiles(
        _load_forecast_days(reader), reader.read("model_runs")
    )
