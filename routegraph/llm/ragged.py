"""Ragged arrays stored as a flat array plus offsets (``bounds``): list i is ``flat[bounds[i]:bounds[i + 1]]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive lists with the given sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of every element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def parent_indices_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each element at ``positions``."""
    return np.searchsorted(bounds, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = bounds_of(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each list, or 0 for an empty list."""
    totals = np.zeros(
        len(bounds) - 1, np.float64 if flat.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(flat, bounds[non_empty], dtype=totals.dtype)
    return totals


def to_lists(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def to_binaries(flat: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow binary array with one value per list."""
    offsets = np.asarray(bounds, np.int64) * flat.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binaries(values: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow strings or binaries to a ragged array of ``dtype``. Nulls become empty lists."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize
