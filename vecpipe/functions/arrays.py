"""Conversions between Arrow list columns and dense NumPy matrices.

Executors receive vector columns as Arrow ``list<double>`` batches. These helpers
turn one batch into a ``rows x width`` matrix without a per-row Python loop, and
back, so every kernel in the library does one NumPy call per batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def as_array(column) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        return column.combine_chunks()
    return column


def list_lengths(column: pa.Array) -> np.ndarray:
    """Element count of every row; NULL rows count as -1."""
    column = as_array(column)
    lengths = column.value_lengths().fill_null(-1)
    return lengths.to_numpy(zero_copy_only=False).astype(np.int64)


def to_matrix(column, width: int | None = None, what: str = "vector") -> np.ndarray:
    """Dense float64 matrix of a list column whose rows all have one width.

    NULL rows, NULL elements and ragged rows raise: they have no dense form and
    silently dropping them would misalign rows.
    """
    column = as_array(column)
    n = len(column)
    if column.null_count:
        raise ValueError(f"{what}: NULL vector in input")
    lengths = list_lengths(column)
    if n == 0:
        return np.zeros((0, width or 0), dtype=np.float64)
    d = int(lengths[0]) if width is None else int(width)
    if (lengths != d).any():
        bad = int(lengths[lengths != d][0])
        raise ValueError(f"{what}: expected width {d}, got a row of width {bad}")
    values = column.flatten()
    if values.null_count:
        raise ValueError(f"{what}: NULL element in input")
    return values.to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(n, d)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """``list<double>`` Arrow array with one row per matrix row."""
    matrix = np.ascontiguousarray(matrix, dtype=np.float64)
    n, d = matrix.shape
    offsets = pa.array((np.arange(n + 1, dtype=np.int64) * d).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.reshape(-1)))
