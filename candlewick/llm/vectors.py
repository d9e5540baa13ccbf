"""Embedding vectors as whole numbers, so that sums and products are exact on any machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components beyond this size, up or down, are taken for this one, so that 64-bit sums can't overflow.
LARGEST = 1 << 27


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and vector, its components times ``scale`` rounded down.

    ``vectors`` has vec_id and embedding. Vectors that are null, or hold a null or a number
    that is not finite, are left out.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    doubles = F.col("embedding").cast("array<double>")
    scaled = F.transform(doubles, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(LARGEST)), F.lit(-LARGEST))))
    return vectors.where(whole).select(F.col("vec_id").cast("bigint"), scaled.cast("array<int>").alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The column's vectors as rows of 64-bit integers; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if (lengths == width).all():
        return values.reshape(-1, width)
    rows = np.zeros((len(lengths), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def exact_type(width: int, largest: int) -> type:
    """The number type in which inner products of such vectors are exact; floats are faster."""
    return np.float64 if width * largest**2 < 1 << 51 else np.int64
