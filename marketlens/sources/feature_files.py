"""Feature tables as headed CSV folders, read back under an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.schema import feature_schema

# How a missing value is written; cleaned texts never contain a backslash.
NULL_MARKER = "\\N"


def write_feature_csv(df: DataFrame, folder: str) -> None:
    """Writes ``df`` with a header row and no index column, replacing what ``folder`` held.

    Texts holding commas, quotes or line breaks are quoted with doubled quotes inside; empty
    strings are written as "" and missing values as the marker NULL_MARKER, so the two stay
    apart when read back.
    """
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", NULL_MARKER).csv(folder))


def read_feature_csv(spark: SparkSession, folder: str, labelled: bool = True) -> DataFrame:
    """Reads a feature CSV folder with the feature table's explicit schema."""
    return (spark.read.option("header", True).option("multiLine", True).option("quote", '"')
            .option("escape", '"').option("emptyValue", "").option("nullValue", NULL_MARKER)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("enforceSchema", False)
            .schema(feature_schema(labelled)).csv(folder))
