"""Per-epoch metric summaries maintained while training runs are still writing their logs.

The steps of an epoch are cut into blocks of ``STEPS_PER_BLOCK``. The stream remembers the rows of every
block, so a restarted step counts only with its latest value and a late row still counts. Each
micro-batch writes new totals for the blocks that it touches, under its own number; a batch that runs
again after a stop replaces what it wrote. Its cost depends on those blocks, not on the history.
Reading takes each block's newest totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.runs import consolidate, metric_column
from marketlens.schema import RUN_LOG_SCHEMA, RUN_METRICS, RUN_PHASES
from marketlens.streaming.intake import limit_batches

STEPS_PER_BLOCK = 1_000
BLOCK_KEY = ["run_id", "epoch", "phase", "metric", "block"]


def read_log_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = limit_batches(spark.readStream.schema(RUN_LOG_SCHEMA), files_per_trigger)
    return reader.parquet(source)


def block_of(step):
    return F.floor(step / STEPS_PER_BLOCK)


def block_totals(log: DataFrame) -> DataFrame:
    """Sum and number of the non-null values in each block, every step counting once with its latest value."""
    return (consolidate(log).groupBy(*BLOCK_KEY[:-1], block_of(F.col("step")).alias("block"))
            .agg(F.sum("value").alias("total"), F.count("value").alias("n_values")))


def maintain_summaries(log: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts keeping the totals under ``out`` current with an arriving log."""
    def write_totals(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("run_id", "epoch", "phase", "metric", F.inline("rows"))
        block_totals(rows).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    blocks = (log.groupBy(*BLOCK_KEY[:-1], block_of(F.col("step")).alias("block"))
              .agg(F.collect_set(F.struct("step", "ts", "value", "n")).alias("rows")))
    writer = (blocks.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_totals))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_summaries(spark: SparkSession, out: str) -> DataFrame:
    """The mean of every metric and phase per (run_id, epoch), with ``latest`` on each run's highest epoch."""
    newest = (spark.read.parquet(out).groupBy(*BLOCK_KEY)
              .agg(F.max_by(F.struct("total", "n_values"), "batch").alias("_t")).select(*BLOCK_KEY, "_t.*"))
    means = []
    for metric in RUN_METRICS:
        for phase in RUN_PHASES:
            wanted = (F.col("metric") == metric) & (F.col("phase") == phase)
            means.append(F.try_divide(F.sum(F.when(wanted, F.col("total"))), F.sum(F.when(wanted, F.col("n_values"))))
                         .alias(metric_column(metric, phase)))
    return (newest.groupBy("run_id", "epoch").agg(*means)
            .withColumn("latest", F.col("epoch") == F.max("epoch").over(Window.partitionBy("run_id"))))
