"""Tests for serving ONNX networks, using synthetic weights."""

import numpy as np
import pytest

from barflow.jobs.monitoring import evaluate_models, monitor_models
from barflow.jobs.process import export_tensors
from barflow.models.onnx_networks import INFERENCE_BATCH_SIZE, open_network
from barflow.settings import ALL_FEATURES
from tests.builders import column, make_nonlinear_df
from tests.onnx_files import network, node

SEQ_LEN = 4
FEATURES = len(ALL_FEATURES)
HIDDEN = 5


class ReferenceLSTM:
    """A single-layer LSTM with a linear head, available as an ONNX model and as a NumPy reference implementation."""

    def __init__(self, seed: int):
        shapes = {
            "inward": (1, 4 * HIDDEN, FEATURES),
            "onward": (1, 4 * HIDDEN, HIDDEN),
            "head": (HIDDEN, 3),
        }
        rng = np.random.default_rng(seed)
        self.weights = {
            name: rng.normal(0, 0.4, shape).astype("float32")
            for name, shape in shapes.items()
        }

    def file(self, batch: int | str = "batch", seq_len: int | str = SEQ_LEN) -> bytes:
        nodes = [
            node("Transpose", ["windows"], ["steps"], perm=[1, 0, 2]),
            node(
                "LSTM", ["steps", "inward", "onward"], ["", "last"], hidden_size=HIDDEN
            ),
            node("Flatten", ["last"], ["state"], axis=2),
            node("MatMul", ["state", "head"], ["forecasts"]),
        ]
        return network(nodes, self.weights, [batch, seq_len, FEATURES])

    def forecast(self, window: np.ndarray) -> np.ndarray:
        hidden_state = cell_state = np.zeros(HIDDEN)
        for row in window:
            *gates, candidate = np.split(
                self.weights["inward"][0] @ row
                + self.weights["onward"][0] @ hidden_state,
                4,
            )
            input_gate, output_gate, forget_gate = 1 / (1 + np.exp(-np.array(gates)))
            cell_state = forget_gate * cell_state + input_gate * np.tanh(candidate)
            hidden_state = output_gate * np.tanh(cell_state)
        return hidden_state @ self.weights["head"]


@pytest.fixture
def tensors(spark, workspace):
    workspace.processed.replace(make_nonlinear_df(spark, "ABC", 150))
    return export_tensors(workspace, SEQ_LEN)


@pytest.mark.parametrize(
    ("batch", "seq_len"),
    [("batch", "rows"), ("batch", SEQ_LEN), (1, SEQ_LEN), (64, SEQ_LEN)],
)
@pytest.mark.parametrize("count", [1, INFERENCE_BATCH_SIZE + 3])
def test_inference_handles_any_window_count_and_exported_batch_size(
    batch, seq_len, count
):
    model = ReferenceLSTM(0)
    windows = np.random.default_rng(1).normal(size=(count, SEQ_LEN, FEATURES))
    forecasts = open_network(model.file(batch, seq_len))(windows.reshape(count, -1))
    np.testing.assert_allclose(forecasts, list(map(model.forecast, windows)), atol=1e-5)


def test_flat_float64_input_keeps_precision_and_non_float_input_is_rejected():
    rng = np.random.default_rng(2)
    nodes = [node("MatMul", ["windows", "head"], ["forecasts"])]
    head = rng.normal(size=(7, 3))
    windows = rng.normal(size=(9, 7))
    forecasts = open_network(network(nodes, {"head": head}, ["batch", 7], "float64"))(
        windows
    )
    np.testing.assert_allclose(forecasts, windows @ head, atol=1e-13)
    with pytest.raises(ValueError, match="floating-point"):
        open_network(
            network(nodes, {"head": head.astype("int64")}, ["batch", 7], "int64")
        )
