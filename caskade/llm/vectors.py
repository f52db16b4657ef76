"""Embedding columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """True for vectors that have components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, kind: str) -> np.ndarray:
    """Rows of a binary column, equally long, as a matrix of numbers of type ``kind``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, kind).reshape(len(column), -1)


def packed(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a binary column."""
    rows = np.ascontiguousarray(rows)
    size = rows.shape[1] * rows.itemsize if len(rows) else 0
    ends = np.arange(len(rows) + 1, dtype=np.int32) * size
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def list_matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column, equally long and without nulls, as a matrix of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))
