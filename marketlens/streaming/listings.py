"""Continuous feature building and scoring of arriving unlabelled listings.

The stream reads listing files as they land in a folder (or match a glob), joins them against
fixed inputs (the image assets, the fitted state, the category medians of the fitted rows) and
appends features or scores to a Parquet table. Every output row depends only on its input row
and the fixed inputs, so no streaming state is needed; the file sink's commit log and the
checkpoint make a stop and restart neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.scoring import decide_and_score, linear_logit
from marketlens.plans.features import FeatureState, transform_features
from marketlens.schema import ID, listing_schema
from marketlens.streaming.intake import limit_batches


def read_listing_stream(spark: SparkSession, source: str, labelled: bool = False,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Raw listings arriving under ``source`` (a folder or a glob), with the explicit schema."""
    from marketlens.sources.listings import conform
    reader = limit_batches(spark.readStream.schema(listing_schema(labelled)), files_per_trigger)
    return conform(reader.parquet(source), listing_schema(labelled))


def feature_stream(stream: DataFrame, assets: DataFrame, state: FeatureState, stop_words: DataFrame | None,
                   lemmas: DataFrame | None) -> DataFrame:
    """Features of each arriving row, with fitted category medians (stream-static joins only)."""
    return transform_features(stream, assets, state, stop_words, lemmas, fitted_medians=True)


def score_stream(features: DataFrame, weights: DataFrame) -> DataFrame:
    """id, logit, probability and predicted of each arriving feature row."""
    return decide_and_score(linear_logit(features, weights)).select(ID, "logit", "probability", "predicted")


def append_to_table(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Starts appending ``stream`` to the Parquet table ``out`` with exactly-once file commits."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now or not processing_time \
        else writer.trigger(processingTime=processing_time)
    return writer.start(out)
