"""Bounded, repeatable samples for fitting models, and moving arrays to the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashed_share(id_col: str, share: float | Column, salt: int = 11) -> Column:
    """True for about this share of the ids, always the same ones."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(salt)), F.lit(1_000_000)) < F.lit(1_000_000) * share


def array_rows(df: DataFrame, *dtypes) -> list[tuple]:
    """Rows of a bounded frame, their binary columns as NumPy arrays of the given types in turn."""
    table = df.toArrow()
    columns, kinds = [], iter(dtypes)
    for column in table.columns:
        values = column.to_pylist()
        if str(column.type).endswith("binary"):
            kind = next(kinds)
            values = [np.frombuffer(v, kind) for v in values]
        columns.append(values)
    return list(zip(*columns)) if columns else []
