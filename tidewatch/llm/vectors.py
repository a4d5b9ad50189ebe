"""Vectors as float64 matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` without null, zero or non-finite vectors, one row
    per id; of rows that share an id the smallest vector counts."""
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", v.cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The rows of an Arrow list column as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def unit(m: np.ndarray) -> np.ndarray:
    m = m / np.abs(m).max(axis=1, keepdims=True)  # so that no square overflows
    return m / np.sqrt((m * m).sum(axis=1, keepdims=True))
