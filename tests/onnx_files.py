"""Helpers for serialising small ONNX models. Field numbers follow the ONNX protobuf schema."""

import numpy as np

_ELEMENT_TYPES = {"float32": 1, "int64": 7, "float64": 11}
_INTEGER_ATTRIBUTE, _INTEGERS_ATTRIBUTE = 2, 7
_FORMAT_VERSION, _OPERATOR_SET = 8, 17


def node(
    op_type: str, inputs: list[str], outputs: list[str], **attributes: int | list[int]
) -> bytes:
    encoded_attributes = [
        (
            _encode_message({1: name, 3: value, 20: _INTEGER_ATTRIBUTE})
            if isinstance(value, int)
            else _encode_message({1: name, 8: value, 20: _INTEGERS_ATTRIBUTE})
        )
        for name, value in attributes.items()
    ]
    return _encode_message({1: inputs, 2: outputs, 4: op_type, 5: encoded_attributes})


def network(
    nodes: list[bytes],
    weights: dict[str, np.ndarray],
    input_shape: list,
    dtype: str = "float32",
) -> bytes:
    """Serialise a model with input ``windows`` and output ``forecasts``. Strings in ``input_shape`` are dynamic dimensions."""
    initializers = [
        _encode_message(
            {
                1: list(values.shape),
                2: _ELEMENT_TYPES[values.dtype.name],
                8: name,
                9: values.tobytes(),
            }
        )
        for name, values in weights.items()
    ]
    encoded_shape = _encode_message(
        {
            1: [
                _encode_message({1 if isinstance(dim, int) else 2: dim})
                for dim in input_shape
            ]
        }
    )
    input_info = _encode_message(
        {
            1: "windows",
            2: _encode_message(
                {1: _encode_message({1: _ELEMENT_TYPES[dtype], 2: encoded_shape})}
            ),
        }
    )
    output_info = _encode_message(
        {
            1: "forecasts",
            2: _encode_message({1: _encode_message({1: _ELEMENT_TYPES[dtype]})}),
        }
    )
    graph = _encode_message(
        {1: nodes, 2: "forecaster", 5: initializers, 11: input_info, 12: output_info}
    )
    return _encode_message(
        {1: _FORMAT_VERSION, 7: graph, 8: _encode_message({2: _OPERATOR_SET})}
    )


def _encode_message(fields: dict) -> bytes:
    encoded = b""
    for field_number, values in fields.items():
        for value in values if isinstance(values, list) else [values]:
            if isinstance(value, int):
                encoded += _encode_varint(field_number << 3) + _encode_varint(value)
            else:
                payload = value.encode() if isinstance(value, str) else value
                encoded += (
                    _encode_varint(field_number << 3 | 2)
                    + _encode_varint(len(payload))
                    + payload
                )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
