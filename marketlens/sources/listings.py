"""Reading raw listing tables under an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.schema import LABEL, listing_schema


def _nan_free(name: str, type_sql: str) -> str:
    x = f"CAST(`{name}` AS {type_sql})"
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END AS `{name}`"


def clean_nans(df: DataFrame) -> DataFrame:
    """Turns NaN into null in every float or double column, in one projection."""
    exprs = [_nan_free(f.name, f.dataType.simpleString())
             if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else f"`{f.name}`"
             for f in df.schema.fields]
    return df.selectExpr(*exprs)


def conform(df: DataFrame, schema: T.StructType, nan_to_null_floats: bool = True) -> DataFrame:
    """Selects and casts the schema's columns by name, in schema order, optionally turning NaN
    into null on the way, all in one projection."""
    exprs = []
    for f in schema.fields:
        t = f.dataType.simpleString()
        if nan_to_null_floats and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(_nan_free(f.name, t))
        else:
            exprs.append(f"CAST(`{f.name}` AS {t}) AS `{f.name}`")
    return df.selectExpr(*exprs)


def read_listings(spark: SparkSession, path: str, labelled: bool | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Reads a raw listing table (Parquet or headed CSV) under the explicit listing schema.

    ``labelled=None`` keeps the label column when the source has one. NaN in double columns
    becomes null; text is left exactly as stored, so empty strings stay empty strings.
    CSV is read with quoting for embedded commas, quotes and line breaks; such files are not
    splittable, so convert them to Parquet once before heavy use.
    """
    if fmt == "csv":
        schema = listing_schema(True if labelled is None else labelled)
        raw = (spark.read.option("header", True).option("multiLine", True)
               .option("escape", '"').option("quote", '"')
               .option("nanValue", "NaN").option("emptyValue", "")
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .option("enforceSchema", False)
               .schema(schema).csv(path))
    else:
        raw = spark.read.format(fmt).load(path)
        if labelled is None:
            labelled = LABEL in raw.columns
        schema = listing_schema(labelled)
    return conform(raw, schema)
