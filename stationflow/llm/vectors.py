"""Vectors in Arrow columns as numpy matrices, and back."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_and_width(vectors: DataFrame, vector_col: str) -> tuple[int, int]:
    """Number of rows and length of the longest vector; zeros for an empty table."""
    rows, width = vectors.agg(F.count(F.lit(1)), F.max(F.size(vector_col))).first()
    return rows, max(width or 0, 0)


def dense(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A list column as a matrix, and which of its rows are vectors of finite numbers. Shorter vectors end in zeros."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    usable = np.isfinite(out).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)
    return out, usable


def packed(matrix: np.ndarray) -> pa.Array:
    """Each row's bytes."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def unpacked(column: pa.ChunkedArray, dtype: str, n: int) -> np.ndarray:
    """The ``n``-column matrix whose rows :func:`packed` turned into ``column``."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), n)
