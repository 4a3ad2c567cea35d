"""Networks in the ONNX format, which PyTorch, TensorFlow and scikit-learn can all export. Needs ``onnxruntime``."""

from collections.abc import Callable

import numpy as np

from barflow.settings import ALL_FEATURES

# A recurrent network keeps every step of every window that it is given, so it gets only so many at a time.
INFERENCE_BATCH_SIZE = 256

_ONNX_DTYPES = {
    "tensor(float16)": np.float16,
    "tensor(float)": np.float32,
    "tensor(double)": np.float64,
}


def open_network(content: bytes) -> Callable[[np.ndarray], np.ndarray]:
    """The predictor of a network whose file holds its weights, and whose first output is the scaled forecasts.

    Its one input takes windows either flat or as rows of features, oldest first. A network that was exported for a
    fixed number of windows gets just that many at a time, the last batch filled up with zeros.
    """
    import onnxruntime

    options = onnxruntime.SessionOptions()
    # A task has one core, and by default each would start a thread for every core of its machine.
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        content, options, providers=["CPUExecutionProvider"]
    )
    given, *others = session.get_inputs()
    if others or given.type not in _ONNX_DTYPES or len(given.shape) not in (2, 3):
        raise ValueError(
            "A network must have one input, of floating-point numbers in two or three dimensions."
        )
    fixed = isinstance(given.shape[0], int)
    output = session.get_outputs()[0].name
    size = given.shape[0] if fixed else INFERENCE_BATCH_SIZE
    layout = (-1,) if len(given.shape) == 2 else (-1, len(ALL_FEATURES))

    def run(windows: np.ndarray) -> np.ndarray:
        batch = (
            np.pad(windows, [(0, size - len(windows)), (0, 0)]) if fixed else windows
        )
        batch = batch.reshape(len(batch), *layout).astype(_ONNX_DTYPES[given.type])
        return session.run([output], {given.name: batch})[0][: len(windows)]

    return lambda windows: np.concatenate(
        [run(windows[at : at + size]) for at in range(0, len(windows), size)]
    )
