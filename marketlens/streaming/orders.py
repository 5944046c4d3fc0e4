"""Daily activity of items, kept current while order events still arrive.

The stream remembers the ids of all events it has seen, so a repeated event counts once however late
it comes. Each micro-batch adds the sums of its new events to the daily table under its own number; a
batch that runs again after a stop replaces what it wrote. Its cost depends on the batch, not on the history.
With very many events, let the session keep stream state in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.orders import DAY_MICROS, is_fake_return, order_value
from marketlens.schema import ITEM_ID, ORDER_EVENT_SCHEMA
from marketlens.streaming.intake import limit_batches

UNITS: list[str] = ["accepted_units", "delivered_units", "returned_units", "fake_units"]
VALUES: list[str] = ["delivered_value", "returned_value"]


def read_event_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = limit_batches(spark.readStream.schema(ORDER_EVENT_SCHEMA), files_per_trigger)
    return reader.parquet(source)


def daily_sums(events: DataFrame) -> DataFrame:
    """Units and values per item and UTC day of distinct events; other events than the three counted give a row of zeros."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(DAY_MICROS)).cast("int"))
    units, event = F.coalesce(F.col("units"), F.lit(0)).cast("long"), F.col("event")
    sums = [F.sum(F.when(event == kind, units).otherwise(0)).alias(f"{kind}_units") for kind in ("accepted", "delivered", "returned")]
    sums.append(F.sum(F.when(is_fake_return(), units).otherwise(0)).alias("fake_units"))
    sums += [F.sum(F.when(event == kind, order_value()).otherwise(0)).cast("decimal(38,10)").alias(f"{kind}_value") for kind in ("delivered", "returned")]
    return events.groupBy(ITEM_ID, day.alias("day")).agg(*sums)


def maintain_daily_activity(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts adding arriving events to the daily table under ``out``."""
    def add(batch: DataFrame, batch_id: int) -> None:
        daily_sums(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = (stream.dropDuplicates(["event_id"]).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(add))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_activity(spark: SparkSession, out: str) -> DataFrame:
    """The daily table as it stands: one row per item and day."""
    return (spark.read.parquet(out).groupBy(ITEM_ID, "day")
            .agg(*[F.sum(c).alias(c) for c in UNITS], *[F.sum(c).cast("double").alias(c) for c in VALUES]))
