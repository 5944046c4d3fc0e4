"""Streaming jobs over a data folder. Each takes (spark, data_dir), runs its stream until the
available input is processed, and returns the output table read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs.feature_jobs import fit_and_save_state
from marketlens.plans import features as FP
from marketlens.plans import tables as tb
from marketlens.schema import UNLABELLED_FEATURE_COLUMNS
from marketlens.session import new_work_dir
from marketlens.streaming import listings as SL
from marketlens.streaming import orders as SO
from marketlens.streaming import runs as SR


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly the table's file, as the stream source (streams read folders)."""
    path = tb.table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def _state(spark: SparkSession, data_dir: str, out: str) -> FP.FeatureState:
    fit_and_save_state(spark, data_dir, out, with_medians=True)
    return FP.read_state(spark, f"{out}/state")


def stream_transform_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "stream_transform")
    state = _state(spark, data_dir, out)
    stream = SL.read_listing_stream(spark, table_glob(data_dir, "test_listings"))
    features = SL.feature_stream(stream, tb.test_assets(spark, data_dir), state, tb.stop_words(spark, data_dir),
                                 tb.lemmas(spark, data_dir))
    SL.append_to_table(features, f"{out}/features", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/features").select(*UNLABELLED_FEATURE_COLUMNS)


def stream_score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "stream_score")
    state = _state(spark, data_dir, out)
    stream = SL.read_listing_stream(spark, table_glob(data_dir, "test_listings"))
    features = SL.feature_stream(stream, tb.test_assets(spark, data_dir), state, tb.stop_words(spark, data_dir),
                                 tb.lemmas(spark, data_dir))
    scores = SL.score_stream(features, tb.head_weights(spark, data_dir))
    SL.append_to_table(scores, f"{out}/scores", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/scores")


def stream_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "stream_runs")
    log = SR.read_log_stream(spark, table_glob(data_dir, "run_metrics"))
    SR.maintain_summaries(log, f"{out}/totals", f"{out}/checkpoint").awaitTermination()
    return SR.read_summaries(spark, f"{out}/totals")


def stream_item_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "stream_orders")
    events = SO.read_event_stream(spark, table_glob(data_dir, "order_events"))
    SO.maintain_daily_activity(events, f"{out}/daily", f"{out}/checkpoint").awaitTermination()
    return SO.read_daily_activity(spark, f"{out}/daily")
