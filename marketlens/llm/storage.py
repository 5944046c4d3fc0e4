"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.joins import value_bytes
from marketlens.session import new_work_dir

# Largest side of a join that is broadcast (bytes of its values).
BROADCAST_BYTES = 32 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps read only the columns they need, a lost executor costs no recomputation, and
    every reader sees the same rows.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_side(df: DataFrame) -> DataFrame:
    """``df`` as a side to join: broadcast if measured to be small, and else left to a shuffle join."""
    return F.broadcast(df) if value_bytes(df) <= BROADCAST_BYTES else df


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the quarter that no model learns labels from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
