"""Loading the tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.assets import named_folder_assets
from marketlens.sources.listings import read_listings

# Image folder names of labelled and unlabelled listings.
TRAIN_IMAGES = "train_images"
TEST_IMAGES = "test_images"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, read as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spreads a table read as fewer partitions than the cluster has cores (a small file with
    one row group) over all cores before per-row text work; a table already read as many
    partitions, as large tables are, is left as it is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_listings(spark, table_path(data_dir, "listings"), labelled=True))


def test_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_listings(spark, table_path(data_dir, "test_listings"), labelled=False))


def image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "image_files")


def image_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file listing without contents (only the path column is read)."""
    return image_files(spark, data_dir).select("path")


def train_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_folder_assets(image_paths(spark, data_dir), TRAIN_IMAGES)


def test_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_folder_assets(image_paths(spark, data_dir), TEST_IMAGES)


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "stop_words")


def lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "lemmas")


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "run_metrics")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "predictions")


def head_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "head_weights")


def wordpieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "wordpieces")


def networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model files by name; a fixed few, whatever the number of listings."""
    return table(spark, data_dir, "networks")


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """What happened to orders: accepted, delivered or returned units of an item."""
    return table(spark, data_dir, "order_events")


def decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When listings were judged, and as what."""
    return table(spark, data_dir, "decisions")
