"""Embedding vectors as blocks of exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vectors: DataFrame, limit: float, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of rows whose vector holds numbers below ``limit`` in size only.

    Rows with a null vector, or with a null, NaN or infinite entry, are left out.
    """
    def usable(x: Column) -> Column:
        # NaN is above every number in comparisons, so it fails too.
        return F.coalesce(F.abs(x) < limit, F.lit(False))

    return vectors.select(F.col(id_col).alias("vec_id"),
                          F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("vector").isNotNull() & F.forall("vector", usable))


def as_matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A column of equally long vectors as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
