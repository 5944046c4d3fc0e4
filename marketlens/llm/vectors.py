"""Embedding columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector_col: str) -> Column:
    """Whether a vector is present, not all zero, and has only finite components."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def common_length(df: DataFrame, vector_col: str) -> int:
    """The most frequent vector length, the smaller one of a tie; 0 without vectors."""
    found = df.groupBy(F.size(vector_col).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found[0] if found else 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """Vectors of one length without nulls, one per row, in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
