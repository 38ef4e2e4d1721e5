"""Conversions between Arrow batches and numpy arrays, for the few steps that run in Python tasks."""

import numpy as np
import pyarrow as pa


def to_numbers(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a numpy array. Nulls become NaN."""
    return values.to_numpy(zero_copy_only=False)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return to_numbers(vectors.flatten()).reshape(
        len(vectors), -1 if len(vectors) else 0
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to a single binary value, avoiding per-element overhead in the JVM."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix))
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(binary_type, len(matrix), [None, buffer]).cast(
        pa.binary()
    )


def from_bytes(packed: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize a binary column produced by :func:`to_bytes` into a matrix."""
    values = np.frombuffer(b"".join(to_numbers(packed)), dtype)
    return values.reshape(len(packed), -1 if len(packed) else 0)


def group_rows(labels: np.ndarray) -> list[np.ndarray]:
    """Return the row indices for each distinct label."""
    order = np.argsort(labels, kind="stable")
    return (
        np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)
        if len(order)
        else []
    )
