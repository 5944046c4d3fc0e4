"""Image assets: listing the files of a folder and keeping listings that have one."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.schema import ITEM_ID

log = logging.getLogger(__name__)


def with_folder_and_stem(files: DataFrame, path: str = "path") -> DataFrame:
    """Adds ``folder`` (path up to and including the last '/'), ``file_name`` and ``asset_id``.

    The stem drops the last '.' and what follows, unless that '.' starts the name, so
    '._5.png' gives '._5', '.DS_Store' stays and 'Thumbs.db' gives 'Thumbs'.
    """
    p = F.col(path)
    return (files
            .withColumn("folder", F.regexp_extract(p, r"^(.*/)", 1))
            .withColumn("file_name", F.regexp_extract(p, r"([^/]*)$", 1))
            .withColumn("asset_id", F.regexp_extract(F.col("file_name"), r"^(.+?)(\.[^.]*)?$", 1)))


def list_assets(files: DataFrame, path: str = "path") -> DataFrame:
    """Distinct (folder, asset_id) pairs of a file listing. Only ``path`` is read, so a
    ``binaryFile`` or Parquet listing never loads file contents."""
    return with_folder_and_stem(files.select(path), path).select("folder", "asset_id").distinct()


def list_folder(spark, folder: str) -> DataFrame:
    """File listing of a folder via the ``binaryFile`` source (path, modificationTime, length, content)."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder)


def folder_assets(files: DataFrame, folder: str, path: str = "path") -> DataFrame:
    """Distinct asset ids of files directly inside ``folder`` (given with or without a trailing '/')."""
    prefix = folder if folder.endswith("/") else folder + "/"
    return (list_assets(files.filter(F.startswith(F.col(path), F.lit(prefix))), path)
            .filter(F.col("folder") == prefix).select("asset_id"))


def named_folder_assets(files: DataFrame, folder_name: str, path: str = "path") -> DataFrame:
    """Distinct asset ids of files whose folder's last segment is ``folder_name``
    (such as ``train_images``), wherever that folder lives."""
    return (list_assets(files, path)
            .filter(F.endswith(F.col("folder"), F.lit(f"/{folder_name}/")))
            .select("asset_id").distinct())


def filter_with_assets(df: DataFrame, assets: DataFrame, key: str = ITEM_ID,
                       strict: bool = False) -> DataFrame:
    """Keeps rows whose ``key``, as decimal text, names an asset.

    If there are no assets at all (an empty or missing folder), every row is kept, with a
    warning; ``strict=True`` raises instead. The membership test is a left-semi join, which
    AQE turns into a broadcast when the asset list is small and a shuffle join otherwise.
    """
    if key not in df.columns:
        log.warning("column %s absent; the asset filter keeps every row", key)
        return df
    if assets.limit(1).count() == 0:
        if strict:
            raise ValueError("no assets found")
        log.warning("no assets found; the asset filter keeps every row")
        return df
    ids = assets.select(F.col("asset_id").alias("_asset_key")).distinct()
    return (df.withColumn("_asset_key", F.col(key).cast("string"))
            .join(ids, "_asset_key", "left_semi").drop("_asset_key"))


def asset_coverage(df: DataFrame, assets: DataFrame, key: str = ITEM_ID) -> DataFrame:
    """One row: rows_before, rows_removed, rows_kept of the asset filter (0 removed without assets)."""
    if assets.limit(1).count() == 0:
        return df.agg(F.count(F.lit(1)).alias("rows_before")).select(
            "rows_before", F.lit(0).cast("long").alias("rows_removed"), F.col("rows_before").alias("rows_kept"))
    ids = assets.select(F.col("asset_id").alias("_asset_key")).distinct().withColumn("_has", F.lit(True))
    marked = df.select(F.col(key).cast("string").alias("_asset_key")).join(ids, "_asset_key", "left")
    return marked.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.col("_has").isNull()).alias("rows_removed"),
        F.count_if(F.col("_has").isNotNull()).alias("rows_kept"))
