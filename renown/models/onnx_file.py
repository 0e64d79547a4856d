"""Serialization of small models to ONNX format, without the ``onnx`` package.

The numbers below are the field numbers of the public ``onnx.proto`` definition.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_IR_VERSION = 8
_OPSET_VERSION = 17
_ELEMENT_TYPES = {"float32": 1, "int32": 6, "int64": 7}


def _encode_varint(value: int) -> bytes:
    value %= 1 << 64
    groups = [
        (value >> shift) & 0x7F for shift in range(0, max(value.bit_length(), 1), 7)
    ]
    return bytes([group | 0x80 for group in groups[:-1]] + groups[-1:])


def _encode_field(field_number: int, *values: int | str | bytes) -> bytes:
    """Encode a protobuf field, repeated once per value."""
    encoded = b""
    for value in values:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _encode_value_info(name: str, dtype: str, shape: Sequence[int | str]) -> bytes:
    dimensions = [
        _encode_field(1 if isinstance(size, int) else 2, size) for size in shape
    ]
    tensor_type = _encode_field(1, _ELEMENT_TYPES[dtype]) + _encode_field(
        2, _encode_field(1, *dimensions)
    )
    return _encode_field(1, name) + _encode_field(2, _encode_field(1, tensor_type))


def _encode_attribute(name: str, value: int) -> bytes:
    return _encode_field(1, name) + _encode_field(3, value) + _encode_field(20, 2)


class OnnxModelWriter:
    """Builds an ONNX graph that outputs two ``logits`` per text."""

    def __init__(self) -> None:
        self._entries: list[bytes] = []

    def input(
        self,
        name: str,
        dtype: str = "int64",
        shape: Sequence[int | str] = ("batch", "tokens"),
    ) -> str:
        """Declare an input and return its name."""
        self._entries.append(_encode_field(11, _encode_value_info(name, dtype, shape)))
        return name

    def apply(self, op_type: str, *inputs: str | np.ndarray, **attributes: int) -> str:
        """Add a node that takes named tensors or constant arrays, and return its output name."""
        input_names = [
            value if isinstance(value, str) else self._constant(value)
            for value in inputs
        ]
        output_name = f"{op_type}_{len(self._entries)}"
        encoded_attrs = [
            _encode_attribute(name, value) for name, value in attributes.items()
        ]
        node = (
            _encode_field(1, *input_names)
            + _encode_field(2, output_name)
            + _encode_field(4, op_type)
            + _encode_field(5, *encoded_attrs)
        )
        self._entries.append(_encode_field(1, node))
        return output_name

    def finish(self, logits: str) -> bytes:
        """Serialize the model, using the tensor named by ``logits`` as the graph output."""
        identity_node = _encode_field(
            1,
            _encode_field(1, logits)
            + _encode_field(2, "logits")
            + _encode_field(4, "Identity"),
        )
        output = _encode_field(
            12, _encode_value_info("logits", "float32", ("batch", 2))
        )
        graph = b"".join(
            [*self._entries, identity_node, output, _encode_field(2, "sentiment")]
        )
        return (
            _encode_field(1, _IR_VERSION)
            + _encode_field(7, graph)
            + _encode_field(8, _encode_field(2, _OPSET_VERSION))
        )

    def _constant(self, array: np.ndarray) -> str:
        name = f"constant_{len(self._entries)}"
        header = _encode_field(1, *array.shape) + _encode_field(
            2, _ELEMENT_TYPES[array.dtype.name]
        )
        data = array.astype(array.dtype.newbyteorder("<")).tobytes()
        self._entries.append(
            _encode_field(5, header + _encode_field(8, name) + _encode_field(9, data))
        )
        return name
