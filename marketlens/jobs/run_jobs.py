"""Training-run log jobs over a data folder. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import runs as RU
from marketlens.plans import tables as tb
from marketlens.session import new_work_dir
from marketlens.sources.run_files import write_history_csv


def _consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.consolidate(tb.run_metrics(spark, data_dir))


def consolidate_run_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the consolidated log (replacing earlier output) and returns it read back."""
    out = out_dir or new_work_dir(spark, "consolidated_log")
    _consolidated(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def running_metric_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.running_means(_consolidated(spark, data_dir))


def epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch history; also exported as one headed CSV file set per run."""
    history = RU.epoch_history(_consolidated(spark, data_dir))
    out = new_work_dir(spark, "epoch_history")
    history.write.mode("overwrite").parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    write_history_csv(table, f"{out}/csv")
    return table


def top_k_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.top_k_epochs(RU.epoch_history(_consolidated(spark, data_dir)), k=7, monitor="min loss/valid")


def early_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.early_stop_report(RU.epoch_history(_consolidated(spark, data_dir)), patience=10)


def step_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.step_throughput(_consolidated(spark, data_dir))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    consolidated = _consolidated(spark, data_dir)
    return RU.run_leaderboard(RU.epoch_history(consolidated), consolidated)
