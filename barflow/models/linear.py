"""The banded linear forecaster.

Each window is split into three bands: the last row, the four preceding rows, and all older rows. The
model has one weight per target, feature and band mean. A few hundred windows are enough to fit that
many weights, but not enough to fit one weight per row.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from barflow.settings import CONSTANT_STDDEV_THRESHOLD, MAX_EPOCHS, EarlyStoppingRule

MODEL_NAME = "banded_linear"
BANDS = 3
RECENT_ROWS = 4
# Returns are mostly noise, so regularise heavily: the penalty is equivalent to this many zero-effect windows.
RIDGE_PENALTY = 200.0
_MOMENTUM = 0.9


def fit_scaler(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's mean and population standard deviation, using a scale of 1 for constant columns."""
    mean = values.mean(axis=0)
    stddev = (values - values[0]).std(axis=0)
    return mean, np.where(
        stddev > np.abs(mean) * CONSTANT_STDDEV_THRESHOLD, stddev, 1.0
    )


def compute_band_means(rows: np.ndarray, seq_len: int) -> np.ndarray:
    """Return the column means of the older, recent and last bands for each sliding window of ``seq_len`` rows."""
    num_recent = min(seq_len - 1, RECENT_ROWS)
    num_older = seq_len - 1 - num_recent
    prefix_sums = np.vstack([np.zeros(rows.shape[1]), rows.cumsum(axis=0)])
    end_idx = np.arange(seq_len - 1, len(rows))
    return np.hstack(
        [
            (
                prefix_sums[end_idx - num_recent]
                - prefix_sums[end_idx - num_recent - num_older]
            )
            / max(num_older, 1),
            (prefix_sums[end_idx] - prefix_sums[end_idx - num_recent])
            / max(num_recent, 1),
            rows[end_idx],
        ]
    )


def row_weights_expr(band_weights: str, features: str, seq_len: str) -> str:
    """Build a SQL expression that expands band weights into the per-row weights stored in a model bundle."""

    def expand_band(index: int, rows: str) -> str:
        weights = f"slice(target, {index} * {features} + 1, {features})"
        return f"array_repeat(transform({weights}, weight -> weight / greatest({rows}, 1)), {rows})"

    num_recent = f"least({seq_len} - 1, {RECENT_ROWS})"
    bands = ", ".join(
        [
            expand_band(0, f"{seq_len} - 1 - {num_recent}"),
            expand_band(1, num_recent),
            expand_band(2, "1"),
        ]
    )
    return f"transform({band_weights}, target -> flatten(concat({bands})))"


def moments(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of the inputs, the targets and a column of ones, in that order.

    It is additive across any partitioning of the windows, and is sufficient to compute the exact
    squared error of any linear model.
    """
    columns = np.column_stack([inputs, targets, np.ones(len(inputs))])
    return columns.T @ columns


def get_window_count(moment_matrix: np.ndarray) -> int:
    return int(moment_matrix[-1, -1])


def compute_mse(moment_matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the per-target MSE from a ``moments`` matrix, for ``weights`` of shape (..., target, input)."""
    num_inputs = weights.shape[-1]
    gram = moment_matrix[:num_inputs, :num_inputs]
    cross = moment_matrix[num_inputs:-1, :num_inputs]
    target_squares = moment_matrix.diagonal()[num_inputs:-1]
    return (
        np.maximum(
            ((weights @ gram - 2 * cross) * weights).sum(axis=-1) + target_squares, 0
        )
        / moment_matrix[-1, -1]
    )


def solve_ridge(
    moment_matrix: np.ndarray,
    loss_weights: Sequence,
    input_indices: np.ndarray | slice = slice(None),
) -> np.ndarray:
    """Solve weighted ridge regression on the selected inputs, returning weights of shape (..., target, input).

    ``moment_matrix`` is the ``moments`` of the training windows. ``loss_weights`` may be a batch of weightings.
    """
    loss_weight = np.asarray(loss_weights)[..., None, None]
    num_inputs = len(moment_matrix) - loss_weight.shape[-3] - 1
    normal_matrix = (
        loss_weight
        * moment_matrix[:num_inputs, :num_inputs][input_indices][:, input_indices]
    )
    np.einsum("...ii->...i", normal_matrix)[...] += RIDGE_PENALTY
    return np.linalg.solve(
        normal_matrix,
        loss_weight * moment_matrix[num_inputs:-1, :num_inputs][:, input_indices, None],
    )[..., 0]


class Epoch(NamedTuple):
    weights: np.ndarray
    train_errors: np.ndarray
    watched_errors: np.ndarray
    watched_loss: float


class EarlyStopping:
    """Track a loss across epochs and decide when to stop according to an ``EarlyStoppingRule``."""

    def __init__(self, rule: EarlyStoppingRule):
        self.rule, self.bar, self.misses = rule, np.inf, 0

    def ends_at(self, loss: float) -> bool:
        if loss <= self.bar:
            self.bar, self.misses = loss * self.rule.factor - self.rule.margin, 0
        else:
            self.misses += 1
        return self.misses >= self.rule.patience


def run_gradient_descent(
    train: np.ndarray,
    validation: np.ndarray,
    loss_weights: Sequence[float],
    rule: EarlyStoppingRule,
    max_epochs: int = MAX_EPOCHS,
) -> list[Epoch]:
    """Run full-batch gradient descent with Nesterov momentum, given the ``moments`` of two sets of windows.

    Fits on ``train`` and stops early when the weighted loss on ``validation`` stops improving.
    """
    num_inputs = len(train) - len(loss_weights) - 1
    gram, cross = np.split(train[:-1, :num_inputs] / train[-1, -1], [num_inputs])
    # Use half the maximum step size the curvature allows, scaled down for targets with lower loss weights.
    step_size = np.divide(loss_weights, max(loss_weights))[:, None] / (
        2 * max(np.linalg.norm(gram, 2), 1)
    )
    weights = lookahead = np.zeros_like(cross)
    epochs, early_stopping = [], EarlyStopping(rule)
    while len(epochs) < max_epochs:
        prev_weights, weights = weights, lookahead - step_size * (
            lookahead @ gram - cross
        )
        lookahead = weights + _MOMENTUM * (weights - prev_weights)
        errors = [
            compute_mse(split_moments, weights) for split_moments in (train, validation)
        ]
        epochs.append(Epoch(weights, *errors, float(errors[1] @ loss_weights)))
        if early_stopping.ends_at(epochs[-1].watched_loss):
            break
    return epochs


def best_epoch(epochs: Sequence[Epoch]) -> int:
    """Return the index of the first epoch with the lowest monitored loss (``watched_loss``)."""
    return int(np.argmin([epoch.watched_loss for epoch in epochs]))
