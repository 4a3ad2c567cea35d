"""Train models on windows pooled across all symbols."""

import hashlib
from dataclasses import asdict, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barflow.functions.horizons import horizon_weights
from barflow.functions.literals import literal
from barflow.models import linear, pooled, recurrent
from barflow.models.arrays import ddl_to_arrow_schema
from barflow.models.network import Network
from barflow.models.recurrent import LOSSES, TRAIN_LOSSES
from barflow.operators.evaluation import build_forecast_pairs
from barflow.operators.frames import drop_null_rows, with_columns
from barflow.operators.metric_log import build_final_metric_rows, build_metric_rows
from barflow.operators.sequences import (
    build_latest_windows,
    split_recent_history,
    collect_symbol_histories,
)
from barflow.operators.splits import split_by_ratio
from barflow.session import cached, run_concurrently
from barflow.settings import (
    ALL_FEATURES,
    MAX_EPOCHS,
    RELATIVE_EARLY_STOPPING,
    SEQ_LEN,
    TARGETS,
    TEST_FRACTION,
    WEIGHT_DECAY,
)
from barflow.sources.schemas import double_columns_ddl
from barflow.sources.stored_table import StoredTable
from barflow.workspace import DAY_KEY, Workspace

MODEL_FAMILIES = ("pooled", "by_epochs", "recurrent")

_LOSS_CURVE_SCHEMA = f"epoch int, train_windows bigint, test_windows bigint, {double_columns_ddl(LOSSES)}, is_best boolean"
_NETWORK_SCHEMA = "projection_size int, hidden_size int, num_layers int, lr double"
_MODEL_SCHEMA = (
    f"run_id string, seq_len int, {_NETWORK_SCHEMA}, loss double, weights array<double>"
)


def load_model_family(workspace: Workspace, family: str) -> tuple[DataFrame, DataFrame]:
    """Load the saved models for one of the ``MODEL_FAMILIES`` and the per-symbol scalers they were trained with."""
    family_df = _family_table(workspace, family).read()
    scaler_columns = StructType.fromDDL(pooled.SCALERS_SCHEMA).names
    return family_df.filter("symbol is null").drop(*scaler_columns), family_df.filter(
        "symbol is not null"
    ).select(*scaler_columns)


def train_pooled(
    workspace: Workspace, test_share: float = TEST_FRACTION, seq_len: int = SEQ_LEN
) -> DataFrame:
    """Fit one linear model, save it under ``pooled``, and return its forecasts for each symbol's test split."""
    split = split_by_ratio(
        drop_null_rows(workspace.processed.read(), (*ALL_FEATURES, *TARGETS)),
        test_share,
    )
    forecasts_table = workspace.table("pooled/forecasts", DAY_KEY)
    with cached(collect_symbol_histories(split)) as histories:
        train_moments, _ = pooled.compute_split_moments(histories, seq_len)
        weights = pooled.fit_ridge(train_moments)
        forecasts, _ = run_concurrently(
            workspace.spark,
            lambda: forecasts_table.replace(
                pooled.forecast_test_windows(histories, weights, seq_len)
            ),
            lambda: _save_linear(workspace, "pooled", weights, seq_len, histories),
        )
    return build_forecast_pairs(forecasts)


def train_by_epochs(
    workspace: Workspace,
    max_epochs: int = MAX_EPOCHS,
    weight_decay: float = WEIGHT_DECAY,
    seq_len: int = SEQ_LEN,
) -> DataFrame:
    """Train one linear model with early stopping, save its best epoch under ``by_epochs``, and return the loss curve."""
    with cached(
        collect_symbol_histories(split_recent_history(workspace.processed.read()))
    ) as histories:
        train_moments, test_moments = pooled.compute_split_moments(histories, seq_len)
        counts = {
            "train_windows": linear.get_window_count(train_moments),
            "test_windows": linear.get_window_count(test_moments),
        }
        if not all(counts.values()):
            return _create_local_df(workspace.spark, [], _LOSS_CURVE_SCHEMA).drop(
                *TRAIN_LOSSES
            )
        loss_weights = horizon_weights(weight_decay)
        epochs = linear.run_gradient_descent(
            train_moments,
            test_moments,
            loss_weights,
            RELATIVE_EARLY_STOPPING,
            max_epochs,
        )
        best_epoch = epochs[linear.best_epoch(epochs)]
        rows = []
        for epoch_number, epoch in enumerate(epochs, start=1):
            train_loss = epoch.train_errors @ loss_weights / len(TARGETS)
            losses = (
                train_loss,
                epoch.watched_loss,
                *epoch.watched_errors,
                *epoch.train_errors,
            )
            rows.append(
                dict(
                    zip(LOSSES, losses, strict=True),
                    epoch=epoch_number,
                    is_best=epoch is best_epoch,
                    **counts,
                )
            )
        curve = _create_local_df(workspace.spark, rows, _LOSS_CURVE_SCHEMA)
        run_concurrently(
            workspace.spark,
            lambda: _save_linear(
                workspace, "by_epochs", best_epoch.weights, seq_len, histories
            ),
            lambda: _log_loss_curves(
                workspace,
                with_columns(
                    curve, run_id=f"'{_deterministic_run_id(best_epoch.weights)}'"
                ),
            ),
        )
    return curve.drop(*TRAIN_LOSSES)


def train_recurrent(
    workspace: Workspace,
    networks: list[Network] | None = None,
    config: recurrent.TrainingConfig = recurrent.TrainingConfig(),
) -> DataFrame:
    """Train recurrent networks (the full search grid by default) and return their loss curves.

    Every epoch is checkpointed, so rerunning the same search on the same data resumes where it stopped, even with a
    higher ``max_epochs``. On completion, each network's best weights are saved under ``recurrent``.
    """
    networks = networks or recurrent.build_network_grid()
    with cached(
        collect_symbol_histories(split_recent_history(workspace.processed.read()))
    ) as histories:
        data_hash = histories.selectExpr("bit_xor(xxhash64(*))").first()[0]
        search_id = _digest(
            repr((networks, replace(config, max_epochs=0), data_hash)).encode()
        )
        search = recurrent.GridSearch(
            histories,
            networks,
            config,
            f"{workspace.root}/recurrent/search_{search_id}",
        )
        search.run()
        network_rows = [
            {
                "network": index,
                "run_id": _digest(f"{search_id}{index}".encode()),
                **asdict(network),
            }
            for index, network in enumerate(networks)
        ]
        hyperparams = _create_local_df(
            workspace.spark,
            network_rows,
            f"network int, run_id string, {_NETWORK_SCHEMA}",
        )
        is_best = (
            "epoch = min_by(epoch, struct(val_loss, epoch)) over (partition by network)"
        )
        curves = with_columns(
            hyperparams.join(search.curves.read(), "network"), is_best=is_best
        )
        best_rows = with_columns(
            curves.filter("is_best"), loss="val_loss", seq_len=literal(config.seq_len)
        )
        if best_epochs := dict(best_rows.select("network", "epoch").collect()):
            _save_model_family(
                workspace,
                "recurrent",
                best_rows.join(search.weights_at(best_epochs), "network"),
                histories,
            )
            _log_loss_curves(workspace, curves)
    return curves.drop("network", "run_id")


def forecast_pooled(workspace: Workspace, family: str = "pooled") -> DataFrame:
    """Forecast each symbol's next returns with the best saved model in a pooled model family."""
    models, scalers = load_model_family(workspace, family)
    best_model = models.orderBy("loss").first()
    if best_model is None:
        raise LookupError(f"No {family} model has been trained in {workspace.root}.")
    network = best_model.hidden_size and Network(
        best_model.projection_size,
        best_model.hidden_size,
        best_model.num_layers,
        best_model.lr,
    )
    predict = partial(
        network.apply if network else pooled.apply_linear, np.array(best_model.weights)
    )
    windows = build_latest_windows(
        workspace.processed.read(), ALL_FEATURES, [best_model.seq_len]
    )
    return pooled.forecast_latest_windows(windows, scalers, predict)


def _create_local_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, ddl_to_arrow_schema(schema))
    ).coalesce(1)


def _digest(data: bytes) -> str:
    return hashlib.blake2b(data, digest_size=16).hexdigest()


def _deterministic_run_id(weights: np.ndarray) -> str:
    """Derive the run ID from the model weights so that retries do not log duplicates."""
    return _digest(weights.astype(np.float32).tobytes())


def _family_table(workspace: Workspace, family: str) -> StoredTable:
    return workspace.table(
        f"{family}/models",
        ["symbol", "run_id"],
        f"{_MODEL_SCHEMA}, {pooled.SCALERS_SCHEMA}",
    )


def _save_model_family(
    workspace: Workspace, family: str, models: DataFrame, histories: DataFrame
) -> None:
    """Overwrite a family's models and scalers in a single commit."""
    _family_table(workspace, family).replace(
        models.unionByName(pooled.scalers(histories), allowMissingColumns=True)
    )


def _save_linear(
    workspace: Workspace,
    family: str,
    weights: np.ndarray,
    seq_len: int,
    histories: DataFrame,
) -> None:
    model = {
        "run_id": _deterministic_run_id(weights),
        "seq_len": seq_len,
        "weights": weights.ravel(),
    }
    _save_model_family(
        workspace,
        family,
        _create_local_df(workspace.spark, [model], _MODEL_SCHEMA),
        histories,
    )


def _log_loss_curves(workspace: Workspace, curves: DataFrame) -> None:
    """Log per-epoch losses, and also log the best epoch's losses as the final metrics."""
    runs = with_columns(curves, symbol="string(null)")
    loss_exprs = {name: name for name in LOSSES}
    workspace.metrics.upsert(
        build_metric_rows(runs, loss_exprs, step="epoch").unionByName(
            build_final_metric_rows(runs.filter("is_best"), loss_exprs)
        )
    )
