"""Serialize arrays into single binary values, so Spark can shuffle and persist them without a row per element."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa

# A shard stores and receives ``(tag, data)`` parts, and sends ``(shard, tag, data)`` messages.
MessagePart = tuple[int, bytes]
Message = tuple[int, int, bytes]


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    if values.dtype.kind != "i" or not values.size:
        return values
    return values.astype(
        np.min_scalar_type(min(int(values.min()), -1 - int(values.max()), -1)),
        copy=False,
    )


def _to_byte_planes(values: np.ndarray) -> tuple[str, str, np.ndarray]:
    """Downcast and group bytes by column and significance, since similar bytes compress better when adjacent."""
    downcast = np.ascontiguousarray(_downcast_integers(values))
    planes = (
        downcast.reshape(-1)
        .view(np.uint8)
        .reshape(*downcast.shape, downcast.itemsize)
        .T
    )
    return values.dtype.str, downcast.dtype.str, np.ascontiguousarray(planes)


def _from_byte_planes(
    original_dtype: str, stored_dtype: str, planes: np.ndarray
) -> np.ndarray:
    values = (
        np.stack(list(planes), axis=-1)
        .reshape(-1)
        .view(stored_dtype)
        .reshape(planes.shape[1:])
    )
    return values.T.astype(original_dtype, order="C", copy=False)


def pack(*arrays: np.ndarray | pa.Array) -> bytes:
    """Serialize and losslessly compress arrays."""
    serialized = pickle.dumps(
        [
            _to_byte_planes(array) if isinstance(array, np.ndarray) else array
            for array in arrays
        ]
    )
    return len(serialized).to_bytes(8) + pa.compress(serialized, "zstd", asbytes=True)


def unpack(data: bytes) -> list[np.ndarray | pa.Array]:
    """Decompress and deserialize the arrays written by ``pack``."""
    serialized = pa.decompress(
        memoryview(data)[8:], int.from_bytes(data[:8]), "zstd", asbytes=True
    )
    return [
        _from_byte_planes(*array) if isinstance(array, tuple) else array
        for array in pickle.loads(serialized)
    ]


def to_sorted_parts(parts: pa.ListScalar) -> list[MessagePart]:
    """Convert an ``array<struct<tag, data>>`` to a list sorted by tag, so that arrival order does not matter."""
    pairs = zip(
        parts.values.field("tag").to_pylist(), parts.values.field("data").to_pylist()
    )
    return sorted(pairs, key=lambda part: part[0])


def messages_to_table(messages: list[Message]) -> pa.Table:
    """Convert messages to an Arrow table with ``shard``, ``tag`` and ``data`` columns."""
    schema = {"shard": pa.int64(), "tag": pa.int64(), "data": pa.binary()}
    return pa.table(
        {
            name: pa.array([row[i] for row in messages], schema[name])
            for i, name in enumerate(schema)
        }
    )
