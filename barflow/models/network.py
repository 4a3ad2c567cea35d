"""Forward and backward passes of the recurrent network for one mini-batch. See ``recurrent`` for distributed training.

Architecture: a batch-normalised projection of each row, stacked LSTMs, and a two-layer head on the last step.
Activations have shape (step, unit, window). Each layer returns its output and a backward function that
takes the output gradient, stores the layer's weight gradient and returns the input gradient.
"""

from dataclasses import dataclass

import numpy as np

from barflow.settings import ALL_FEATURES, TARGETS

SCORING_BATCH_SIZE = 256

# Dropout rates applied during training, after the projection and after each later layer.
_PROJECTION_DROPOUT, _DROPOUT = 0.1, 0.2
_NORM_MOMENTUM, _NORM_EPSILON = 0.1, 1e-5


@dataclass(frozen=True)
class Network:
    """One hyperparameter configuration. Weights are stored separately, as a single flat vector."""

    projection_size: int
    hidden_size: int
    num_layers: int
    lr: float

    def _shapes(self) -> dict[str, tuple[int, int]]:
        """Return each weight matrix's shape by layer name. The last column is the bias, except for batch norm."""
        projection = self.projection_size
        hidden = self.hidden_size
        shapes = {
            "projection": (projection, len(ALL_FEATURES) + 1),
            "norm": (4, projection),
        }
        for layer in range(self.num_layers):
            shapes[f"lstm{layer}"] = (
                4 * hidden,
                (hidden if layer else projection) + hidden + 1,
            )
        return shapes | {
            "head": (hidden // 2, hidden + 1),
            "output": (len(TARGETS), hidden // 2 + 1),
        }

    def matrices(self, flat_weights: np.ndarray) -> dict[str, np.ndarray]:
        shapes = self._shapes()
        chunks = np.split(
            flat_weights,
            np.cumsum([rows * columns for rows, columns in shapes.values()])[:-1],
        )
        return {
            name: chunk.reshape(shapes[name])
            for name, chunk in zip(shapes, chunks, strict=True)
        }

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        chunks = [
            rng.uniform(-1, 1, shape).ravel() / np.sqrt(shape[1])
            for shape in self._shapes().values()
        ]
        flat_weights = np.concatenate(chunks).astype(np.float32)
        self.matrices(flat_weights)["norm"][:] = [[1], [0], [0], [1]]
        return flat_weights

    def apply(self, weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return forecasts of shape (window, target) for ``windows`` of shape (window, row, feature)."""
        batches = (
            windows[start : start + SCORING_BATCH_SIZE]
            for start in range(0, len(windows), SCORING_BATCH_SIZE)
        )
        return np.vstack(
            [self.run(weights, batch.transpose(1, 2, 0))[0].T for batch in batches]
        )

    def run(
        self,
        weights: np.ndarray,
        windows: np.ndarray,
        rng: np.random.Generator | None = None,
    ):
        """Run the forward pass and return forecasts of shape (target, window) and a backward function.

        The backward function maps the gradient of the forecasts to the gradient of the weights.
        Passing ``rng`` enables training mode: dropout is applied and batch norm updates its running statistics.
        """
        gradient = np.zeros_like(weights)
        layer_weights, layer_grads = self.matrices(weights), self.matrices(gradient)
        activations, backward_fns = windows, []

        def apply_layer(layer, *args):
            nonlocal activations
            activations, backward_fn = layer(activations, *args)
            backward_fns.append(backward_fn)

        apply_layer(_dense, layer_weights["projection"], layer_grads["projection"])
        apply_layer(
            _batch_norm, layer_weights["norm"], layer_grads["norm"], rng is not None
        )
        apply_layer(
            _apply_mask,
            (activations > 0) * _dropout_mask(activations, _PROJECTION_DROPOUT, rng),
        )
        for layer in range(self.num_layers):
            if layer:
                apply_layer(_apply_mask, _dropout_mask(activations, _DROPOUT, rng))
            apply_layer(
                _lstm, layer_weights[f"lstm{layer}"], layer_grads[f"lstm{layer}"]
            )
        apply_layer(_last_step)
        apply_layer(_dense, layer_weights["head"], layer_grads["head"])
        apply_layer(
            _apply_mask, (activations > 0) * _dropout_mask(activations, _DROPOUT, rng)
        )
        apply_layer(_dense, layer_weights["output"], layer_grads["output"])

        def backward(grad_output: np.ndarray) -> np.ndarray:
            grad_output = grad_output[None]
            for backward_fn in reversed(backward_fns):
                grad_output = backward_fn(grad_output)
            return gradient

        return activations[0], backward


def _dense(x, weights, gradient):
    def backward(grad_output):
        gradient[:, :-1], gradient[:, -1] = (grad_output @ x.mT).sum(
            axis=0
        ), grad_output.sum(axis=0).sum(axis=1)
        return weights[:, :-1].T @ grad_output

    return weights[:, :-1] @ x + weights[:, -1:], backward


def _dropout_mask(x, rate, rng):
    if rng is None:
        return np.float32(1)
    return (rng.random(x.shape, np.float32) >= rate) / np.float32(1 - rate)


def _apply_mask(x, mask):
    return x * mask, lambda grad_output: grad_output * mask


def _last_step(x):
    return x[-1:], lambda grad_output: np.concatenate(
        [np.zeros_like(x[1:]), grad_output]
    )


def _batch_norm(x, weights, gradient, training):
    """Apply batch normalisation. The rows of ``weights`` are gamma, beta, running mean and running variance."""
    gamma, beta, mean, variance = weights[:, :, None]
    if training:
        mean = x.mean(axis=(0, 2))[:, None]
        variance = x.var(axis=(0, 2))[:, None]
        weights[2:] += _NORM_MOMENTUM * (np.hstack([mean, variance]).T - weights[2:])
    stddev = np.sqrt(variance + _NORM_EPSILON)
    x_norm = (x - mean) / stddev

    def backward(grad_output):
        gradient[0], gradient[1] = (grad_output * x_norm).sum(
            axis=(0, 2)
        ), grad_output.sum(axis=(0, 2))
        mean_grad_gamma, mean_grad_beta = gradient[:2, :, None] / (
            x.shape[0] * x.shape[2]
        )
        return (
            gamma / stddev * (grad_output - mean_grad_beta - x_norm * mean_grad_gamma)
        )

    return gamma * x_norm + beta, backward


def _lstm(x, weights, gradient):
    """Apply an LSTM layer. ``weights`` maps [input, hidden state, 1] to the three gates and the cell candidate."""
    hidden_size = len(weights) // 4
    input_size = x.shape[1]
    batch_size = x.shape[2]
    hidden_states = np.zeros((len(x) + 1, hidden_size, batch_size), x.dtype)
    cell = hidden_states[0]
    ones = np.ones((1, batch_size), x.dtype)
    cache = []
    for t, x_t in enumerate(x):
        combined = np.concatenate([x_t, hidden_states[t], ones])
        gates_tanh = np.tanh(weights @ combined).reshape(4, hidden_size, batch_size)
        # (1 + tanh) / 2 is a sigmoid, so a single tanh call covers the three gates and the candidate.
        input_gate, forget_gate, output_gate = 0.5 + 0.5 * gates_tanh[:3]
        prev_cell, cell = cell, forget_gate * cell + input_gate * gates_tanh[3]
        cell_tanh = np.tanh(cell)
        hidden_states[t + 1] = output_gate * cell_tanh
        cache.append((combined, gates_tanh, prev_cell, cell_tanh))

    def backward(grad_output):
        grad_input = np.empty_like(x)
        grad_hidden = 0
        grad_cell = 0
        for t in reversed(range(len(x))):
            combined, gates_tanh, prev_cell, cell_tanh = cache[t]
            input_gate, forget_gate, output_gate = 0.5 + 0.5 * gates_tanh[:3]
            grad_hidden = grad_hidden + grad_output[t]
            grad_cell = grad_cell + grad_hidden * output_gate * (
                1 - cell_tanh * cell_tanh
            )
            grad_gates = 0.5 - 0.5 * gates_tanh * gates_tanh
            grad_gates[0] *= grad_cell * gates_tanh[3]
            grad_gates[1] *= grad_cell * prev_cell
            grad_gates[2] *= grad_hidden * cell_tanh
            grad_gates[3] *= grad_cell * input_gate * 2
            grad_gates = grad_gates.reshape(-1, batch_size)
            gradient[:] += grad_gates @ combined.T
            grad_combined = weights.T @ grad_gates
            grad_input[t], grad_hidden, grad_cell = (
                grad_combined[:input_size],
                grad_combined[input_size:-1],
                grad_cell * forget_gate,
            )
        return grad_input

    return hidden_states[1:], backward
