"""Export of run histories as headed text files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_history_csv(history: DataFrame, folder: str) -> None:
    """Writes the epoch history as headed CSV, one sub-folder per run (``run_id=<id>``)."""
    (history.repartition("run_id").sortWithinPartitions("run_id", "epoch")
     .write.mode("overwrite").partitionBy("run_id").option("header", True).csv(folder))
