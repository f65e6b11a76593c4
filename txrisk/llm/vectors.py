"""Vectors of whole numbers: exact sums and products, whatever the order of work."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_number_vectors(embeddings: DataFrame, factor: int) -> DataFrame:
    """``embeddings`` with ``vector``: floor(factor * x) of each component.

    Rows whose embedding is NULL or has a component that is NULL, NaN or infinite are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(float(factor)) * x.cast("double")))
    return embeddings.where(F.col("embedding").isNotNull() & finite).withColumn("vector", scaled)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of lists as rows of ``width`` components; shorter lists end in zeros."""
    values, ends = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    if len(values) == len(ends) * width and (ends == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(ends), width), np.int64)
    out[np.arange(width) < ends[:, None]] = values
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``.

    Floating-point matrix products are several times as fast and just as exact while
    no sum can pass 2**53.
    """
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T
