"""Data-parallel training of recurrent networks on all symbols' windows.

Symbols are hashed into shards of a fixed target size, and each task trains one network on one shard for an epoch.
The replicas' weights are averaged chunk by chunk, weighted by window count (McMahan et al., 2017).
Weights are checkpointed to a table after every epoch, so an interrupted search loses at most one epoch.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barflow.functions.horizons import horizon_weights, horizon_weighted_loss
from barflow.functions.literals import literal, is_in
from barflow.models.linear import EarlyStopping
from barflow.models.network import SCORING_BATCH_SIZE, Network
from barflow.models.pooled import iter_histories
from barflow.operators.frames import with_columns, aggregate_by, union_all
from barflow.settings import (
    MAX_EPOCHS,
    RELATIVE_EARLY_STOPPING,
    SEARCH_GRID,
    SEQ_LEN,
    TARGETS,
    WEIGHT_DECAY,
    EarlyStoppingRule,
)
from barflow.sources.schemas import double_columns_ddl
from barflow.sources.stored_table import StoredTable

TRAIN_LOSSES, TEST_LOSSES = (
    [f"{target}_{side}_loss" for target in TARGETS] for side in ("train", "test")
)
LOSSES = ("train_loss", "val_loss", *TEST_LOSSES, *TRAIN_LOSSES)

_CURVES = f"network int, epoch int, train_windows bigint, test_windows bigint, {double_columns_ddl(LOSSES)}"
# Stored with each weight chunk: the training window count and the sum of squared errors per target.
_ERRORS = "network int, windows bigint, errors array<double>"
_CHUNKS = f"{_ERRORS}, chunk int, weights array<float>"
# Approximate number of values in one chunk, summed over all shards' replicas.
_AVERAGED_AT_ONCE = 4_000_000
# Over-partition so that two long-running tasks rarely hash to the same partition.
_PARTITIONS_PER_TASK = 3

_TRAIN, _TEST = 0, 1
_ADAM_DECAYS, _ADAM_EPSILON = (0.9, 0.999), 1e-8


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each network trains until the ``stop`` rule triggers or it reaches ``max_epochs``."""

    max_epochs: int = MAX_EPOCHS
    stop: EarlyStoppingRule = RELATIVE_EARLY_STOPPING
    batch_size: int = 64
    seq_len: int = SEQ_LEN
    weight_decay: float = WEIGHT_DECAY
    symbols_per_task: int = 256
    seed: int = 0


def build_network_grid(grid: dict[str, Sequence] = SEARCH_GRID) -> list[Network]:
    """Every combination of the grid's projection sizes, hidden sizes, layer counts and learning rates."""
    axes = (
        grid[name] for name in ("projection_size", "hidden_size", "num_layers", "lr")
    )
    return [Network(*values) for values in product(*axes)]


class GridSearch:
    """Train ``networks`` on the cached output of ``collect_symbol_histories``, checkpointing to ``folder``.

    The ``network`` column of the checkpoint tables is an index into ``networks``.
    """

    def __init__(
        self,
        histories_df: DataFrame,
        networks: Sequence[Network],
        training: TrainingConfig,
        folder: str,
    ):
        self.histories = histories_df
        self.networks = networks
        self.training = training
        self.folder = folder
        self.spark = histories_df.sparkSession
        self.curves = StoredTable(
            self.spark, f"{folder}/curves", ["network", "epoch"], _CURVES
        )

    def run(self) -> None:
        """Resume from the last checkpoint. No epoch is recorded unless there are both train and test windows."""
        max_seq_len_expr = "least(max(train_rows), max(size(dates) - train_rows))"
        num_symbols, max_seq_len = self.histories.selectExpr(
            "count(*)", max_seq_len_expr
        ).first()
        if not num_symbols or max_seq_len < self.training.seq_len:
            return
        num_shards = math.ceil(num_symbols / self.training.symbols_per_task)
        while (epoch := self.curves.version() + 1) <= self.training.max_epochs and (
            active_ids := self._unstopped()
        ):
            self._run_epoch(epoch, active_ids, num_shards)

    def weights_at(self, epochs: dict[int, int]) -> DataFrame:
        """Return the full ``weights`` of each ``network`` at the epoch that ``epochs`` maps it to."""
        chunks_df = union_all(
            self._weights(epoch).read().filter(f"network = {network_id}")
            for network_id, epoch in epochs.items()
        )
        sorted_chunks_expr = "sort_array(collect_list(struct(chunk, weights)))"
        return aggregate_by(
            chunks_df, ["network"], weights=f"flatten({sorted_chunks_expr}.weights)"
        )

    def _weights(self, epoch: int) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/epoch_{epoch}", ["network", "chunk"], _CHUNKS
        )

    def _unstopped(self) -> list[int]:
        early_stoppers = [EarlyStopping(self.training.stop) for _ in self.networks]
        val_losses = self.curves.read().select("epoch", "network", "val_loss").collect()
        stopped_ids = {
            network_id
            for _, network_id, loss in sorted(val_losses)
            if early_stoppers[network_id].ends_at(loss)
        }
        return [
            network_id
            for network_id in range(len(self.networks))
            if network_id not in stopped_ids
        ]

    def _run_epoch(self, epoch: int, active_ids: list[int], shares: int) -> None:
        def apply_per_shard(
            shard_fn: Callable, weights: DataFrame, schema: str
        ) -> DataFrame:
            sharded_df = with_columns(
                self.histories, share=f"pmod(hash(symbol), {shares})"
            )
            sharded_df = with_columns(
                sharded_df, network=f"explode({literal(active_ids)})"
            )
            replicas_df = with_columns(
                weights.filter(is_in("network", active_ids)),
                share=f"explode(sequence(0, {shares - 1}))",
            )
            keys = ("network", "share")
            left, right = (
                df.repartition(
                    _PARTITIONS_PER_TASK * len(active_ids) * shares, *keys
                ).groupBy(*keys)
                for df in (sharded_df, replicas_df)
            )
            task_fn = partial(shard_fn, self.networks, self.training)
            return left.cogroup(right).applyInArrow(
                lambda key, rows, chunks: task_fn(key, rows, chunks), schema
            )

        trained_df = apply_per_shard(
            partial(_train_shard, epoch, shares),
            self._weights(epoch - 1).read(),
            _CHUNKS,
        )
        averaged_df = self._weights(epoch).replace(
            trained_df.groupBy("network", "chunk").applyInArrow(
                _average_replicas, _CHUNKS
            )
        )
        train_loss_df = _aggregate_mean_errors(
            averaged_df.filter("chunk = 0"), "train_windows", TRAIN_LOSSES
        )
        test_loss_df = _aggregate_mean_errors(
            apply_per_shard(_evaluate_shard, averaged_df, _ERRORS),
            "test_windows",
            TEST_LOSSES,
        )
        decay = literal(self.training.weight_decay)
        losses_df = with_columns(
            train_loss_df.join(test_loss_df, "network"),
            epoch=literal(epoch),
            train_loss=f"{horizon_weighted_loss(TRAIN_LOSSES, decay)} / {len(TARGETS)}",
            val_loss=horizon_weighted_loss(TEST_LOSSES, decay),
        )
        self.curves.append(losses_df)


def _aggregate_mean_errors(
    error_sums_df: DataFrame, windows: str, loss_columns: Sequence[str]
) -> DataFrame:
    mean_exprs = {
        name: f"sum(errors[{i}]) / sum(windows)" for i, name in enumerate(loss_columns)
    }
    return aggregate_by(
        error_sums_df, ["network"], **{windows: "sum(windows)"}, **mean_exprs
    )


def _train_shard(
    epoch: int,
    shares: int,
    networks: Sequence[Network],
    training: TrainingConfig,
    key: tuple,
    rows: pa.Table,
    chunks: pa.Table,
) -> pa.Table:
    """Train one network on one shard for an epoch and return its updated weights in chunks."""
    network_id, shard_id = (part.as_py() for part in key)
    network = networks[network_id]
    rng = np.random.default_rng([training.seed, epoch, shard_id])
    weights = (
        _concat_weight_chunks(chunks)
        if len(chunks)
        else network.initial_weights(np.random.default_rng(training.seed))
    )
    trainer = _AdamTrainer(
        network,
        weights,
        np.float32(horizon_weights(training.weight_decay))[:, None],
        rng,
    )
    batches = _iter_mini_batches(
        rows, _TRAIN, training.seq_len, training.batch_size, rng
    )
    error_sums = _error_sums(
        network_id, (trainer.step(windows, labels) for windows, labels in batches)
    )
    weight_chunks = np.array_split(
        trainer.weights,
        min(math.ceil(weights.size * shares / _AVERAGED_AT_ONCE), weights.size),
    )
    chunk_ids = np.arange(len(weight_chunks), dtype=np.int32)
    return (
        error_sums.take(0 * chunk_ids)
        .append_column("chunk", [chunk_ids])
        .append_column("weights", pa.array(weight_chunks))
    )


def _evaluate_shard(
    networks: Sequence[Network],
    training: TrainingConfig,
    key: tuple,
    rows: pa.Table,
    chunks: pa.Table,
) -> pa.Table:
    network_id = key[0].as_py()
    weights = _concat_weight_chunks(chunks)
    batches = _iter_mini_batches(rows, _TEST, training.seq_len, SCORING_BATCH_SIZE)
    return _error_sums(
        network_id,
        (
            networks[network_id].run(weights, windows)[0] - labels
            for windows, labels in batches
        ),
    )


def _average_replicas(copies: pa.Table) -> pa.Table:
    window_counts = copies["windows"].to_numpy()
    errors = pc.list_flatten(copies["errors"]).to_numpy().reshape(len(copies), -1)
    weights = pc.list_flatten(copies["weights"]).to_numpy().reshape(len(copies), -1)
    return pa.table(
        {
            "network": copies["network"][:1],
            "windows": [window_counts.sum()],
            "errors": [errors.sum(axis=0)],
            "chunk": copies["chunk"][:1],
            "weights": [np.float32(window_counts @ weights / window_counts.sum())],
        }
    )


def _concat_weight_chunks(chunks: pa.Table) -> np.ndarray:
    return pc.list_flatten(chunks.sort_by("chunk")["weights"]).to_numpy()


def _error_sums(place: int, batches: Iterator[np.ndarray]) -> pa.Table:
    """Sum the squared errors of batches shaped (targets, windows) into one row with the ``_ERRORS`` schema."""
    num_windows = 0
    squared_error_sums = np.zeros(len(TARGETS))
    for errors in batches:
        num_windows = num_windows + errors.shape[1]
        squared_error_sums = squared_error_sums + (errors**2).sum(axis=1)
    return pa.table(
        {
            "network": np.int32([place]),
            "windows": [num_windows],
            "errors": [squared_error_sums],
        }
    )


def _iter_mini_batches(
    rows: pa.Table,
    side: int,
    seq_len: int,
    size: int,
    rng: np.random.Generator | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (windows, labels) batches of the train or test split, shuffled across symbols if ``rng`` is given."""
    histories = list(iter_histories(rows.sort_by("symbol").to_batches()))
    if not histories:
        return
    features = np.vstack(
        [history.features[side] for history in histories], dtype=np.float32
    )
    targets = np.vstack(
        [history.targets[side] for history in histories], dtype=np.float32
    )
    row_positions = np.concatenate(
        [np.arange(len(history.features[side])) for history in histories]
    )
    window_ends = np.flatnonzero(row_positions >= seq_len - 1)
    if rng:
        rng.shuffle(window_ends)
    for start in range(0, len(window_ends), size):
        batch_ends = window_ends[start : start + size]
        yield features[np.arange(1 - seq_len, 1)[:, None] + batch_ends].mT, targets[
            batch_ends
        ].T


class _AdamTrainer:
    """Update a task-local copy of one network's weights with the Adam optimiser (Kingma and Ba, 2015)."""

    def __init__(
        self,
        network: Network,
        weights: np.ndarray,
        loss_weights: np.ndarray,
        rng: np.random.Generator,
    ):
        self.network = network
        self.weights = weights.copy()
        self.loss_weights = loss_weights
        self.random = rng
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)
        self.steps = 0

    def step(self, windows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Run one optimiser step on a mini-batch and return its forecast errors."""
        forecasts, backward = self.network.run(self.weights, windows, self.random)
        errors = forecasts - labels
        gradient = backward(2 * self.loss_weights * errors / errors.size)
        beta1, beta2 = _ADAM_DECAYS
        self.steps += 1
        self.mean += (1 - beta1) * (gradient - self.mean)
        self.square += (1 - beta2) * (gradient**2 - self.square)
        denominator = np.sqrt(self.square / (1 - beta2**self.steps)) + _ADAM_EPSILON
        self.weights -= (
            self.network.lr / (1 - beta1**self.steps) * self.mean / denominator
        )
        return errors
