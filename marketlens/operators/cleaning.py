"""Null handling, de-duplication and type narrowing of listing tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.schema import (BRAND, CATEGORY, DESCRIPTION, ID, ITEM_ID, LABEL, MISSING,
                               SELLER, ZERO_FILL_MARKERS)


def fill_sentinel(df: DataFrame, columns: tuple[str, ...] = (BRAND, CATEGORY, DESCRIPTION),
                  value: str = MISSING) -> DataFrame:
    """Missing brand, category and description become ``value``; empty strings are kept."""
    present = [c for c in columns if c in df.columns]
    return df.fillna(value, subset=present) if present else df


def zero_fill_columns(df: DataFrame, markers: tuple[str, ...] = ZERO_FILL_MARKERS,
                      exclude: tuple[str, ...] = ()) -> list[str]:
    """Numeric columns whose name contains one of ``markers`` (case-sensitive), in table order."""
    out = []
    for f in df.schema.fields:
        if not isinstance(f.dataType, T.NumericType) or f.name in exclude:
            continue
        if any(m in f.name for m in markers):
            out.append(f.name)
    return out


def fill_zero_by_name(df: DataFrame, markers: tuple[str, ...] = ZERO_FILL_MARKERS,
                      exclude: tuple[str, ...] = ()) -> DataFrame:
    """Zero-fills the numeric columns chosen by name; others (such as ages) keep their nulls.

    The markers include ``count``, which also matches ``PriceDiscounted``.
    """
    cols = zero_fill_columns(df, markers, exclude)
    return df.fillna(0, subset=cols) if cols else df


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (nulls compare equal)."""
    return df.dropDuplicates()


def deduplicate_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Distinct rows and the number of rows removed, from one aggregation.

    Rows are counted per distinct row; the counted table (as large as the result) is
    checkpointed, so the removed-row total and the returned rows read it instead of running
    the de-duplication twice.
    """
    from marketlens.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    cols = [F.col(f"`{c}`") for c in df.columns]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).checkpoint(eager=True)
    removed = counted.agg(F.sum(F.col("_copies") - 1)).first()[0] or 0
    return counted.drop("_copies"), int(removed)


@dataclass(frozen=True)
class ColumnRoles:
    """Which columns of a filled, derived listing table are scaled and which target-encoded."""
    scale: list[str]
    encode: list[str]


def select_feature_columns(df: DataFrame,
                           exclude: tuple[str, ...] = (ID, LABEL, ITEM_ID, SELLER),
                           encode: tuple[str, ...] = (BRAND, SELLER, CATEGORY)) -> ColumnRoles:
    """Scaled columns: numeric columns except keys and label, in table order; encoded: ``encode``."""
    scale = [f.name for f in df.schema.fields
             if isinstance(f.dataType, T.NumericType) and f.name not in exclude]
    return ColumnRoles(scale=scale, encode=[c for c in encode if c in df.columns])


def roles_table(spark, roles: ColumnRoles) -> DataFrame:
    rows = [(i + 1, c, "scale") for i, c in enumerate(roles.scale)]
    rows += [(i + 1, c, "encode") for i, c in enumerate(roles.encode)]
    return spark.createDataFrame(rows, "position int, column string, role string")


# Integer types and their (min, max) bounds, narrowest first.
INTEGER_BOUNDS: list[tuple[str, int, int]] = [
    ("byte", -128, 127),
    ("short", -32768, 32767),
    ("int", -2147483648, 2147483647),
    ("long", -9223372036854775808, 9223372036854775807),
]
# Largest finite 32-bit float.
FLOAT_MAX = 3.4028234663852886e38


def profile_numeric(df: DataFrame) -> DataFrame:
    """Min, max and the narrowest type strictly containing them, per numeric column.

    One aggregation pass computes every column's bounds; the result has one row per column.
    """
    numeric = [f for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    if not numeric:
        return df.sparkSession.createDataFrame([], "column string, min double, max double, target_type string")
    aggs = []
    for f in numeric:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        aggs += [F.min(c).alias(f"min_{len(aggs)}"), F.max(c).alias(f"max_{len(aggs) + 1}")]
    stats = df.agg(*aggs)
    entries = []
    for i, f in enumerate(numeric):
        lo, hi = F.col(f"min_{2 * i}"), F.col(f"max_{2 * i + 1}")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            target = F.when(lo.isNull(), F.lit(f.dataType.simpleString())).when(
                (lo > -FLOAT_MAX) & (hi < FLOAT_MAX), F.lit("float")).otherwise(F.lit("double"))
        else:
            target = F.lit(f.dataType.simpleString().replace("bigint", "long").replace("tinyint", "byte")
                           .replace("smallint", "short").replace("integer", "int"))
            chain = None
            for name, tmin, tmax in INTEGER_BOUNDS:
                cond = (lo.cast("decimal(20,0)") > F.lit(tmin).cast("decimal(20,0)")) & (
                    hi.cast("decimal(20,0)") < F.lit(tmax).cast("decimal(20,0)"))
                chain = F.when(cond, F.lit(name)) if chain is None else chain.when(cond, F.lit(name))
            target = F.when(lo.isNull(), target).otherwise(chain.otherwise(F.lit("long")))
        entries.append(F.struct(F.lit(f.name).alias("column"), lo.cast("double").alias("min"),
                                hi.cast("double").alias("max"),
                                target.alias("target_type")))
    return stats.select(F.inline(F.array(*entries)))


def downcast(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Casts each profiled column to its chosen type (the profile is one row per column)."""
    types = {r["column"]: r["target_type"] for r in profile.collect()}
    return df.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) if c in types else F.col(f"`{c}`")
                       for c in df.columns])
