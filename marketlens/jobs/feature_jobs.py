"""Feature-table jobs over a data folder: fit, transform, persist state, write and score.

Each job writes what it produces under a fresh folder of the shared checkpoint location and
returns the table read back from there, so the returned DataFrame does not recompute the
cleaning and fitting.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.scoring import decide_and_score, linear_logit, main_reasons
from marketlens.plans import features as FP
from marketlens.plans import tables as tb
from marketlens.schema import ID, feature_schema
from marketlens.session import new_work_dir
from marketlens.sources.feature_files import read_feature_csv, write_feature_csv

log = logging.getLogger(__name__)


def fit_and_write(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Fits features on labelled listings; writes the feature table and the state under
    ``out_dir``; logs the asset filter's counts. Returns the written feature table."""
    listings = tb.listings(spark, data_dir)
    assets = tb.train_assets(spark, data_dir)
    features, state = FP.fit_features(listings, assets, tb.stop_words(spark, data_dir), tb.lemmas(spark, data_dir))
    features.write.mode("overwrite").parquet(f"{out_dir}/train_features")
    FP.write_state(state, f"{out_dir}/state")
    written = spark.read.parquet(f"{out_dir}/train_features")
    before, kept = listings.count(), written.count()
    log.info("asset filter: before %d, removed %d, kept %d", before, before - kept, kept)
    return written


def fit_and_save_state(spark: SparkSession, data_dir: str, out_dir: str, with_medians: bool = False) -> None:
    """Fits on labelled listings and writes only the state under ``out_dir``, with category medians
    for row-at-a-time transforms if asked."""
    state = FP.fit_state(tb.listings(spark, data_dir), tb.train_assets(spark, data_dir), tb.stop_words(spark, data_dir),
                         tb.lemmas(spark, data_dir), with_medians=with_medians)
    FP.write_state(state, f"{out_dir}/state")


def transform_and_write(spark: SparkSession, data_dir: str, out_dir: str, state_dir: str | None = None) -> DataFrame:
    """Transforms unlabelled listings with the state saved under ``state_dir`` (by default
    ``out_dir/state``); writes and returns the test feature table."""
    state = FP.read_state(spark, state_dir or f"{out_dir}/state")
    features = FP.transform_features(tb.test_listings(spark, data_dir), tb.test_assets(spark, data_dir), state,
                                     tb.stop_words(spark, data_dir), tb.lemmas(spark, data_dir))
    features.write.mode("overwrite").parquet(f"{out_dir}/test_features")
    return spark.read.parquet(f"{out_dir}/test_features")


def fit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_write(spark, data_dir, new_work_dir(spark, "fit_features"))


def transform_features(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Features of unlabelled listings from a saved state; without one, it is fitted first."""
    out = new_work_dir(spark, "transform_features")
    if state_dir is None:
        fit_and_save_state(spark, data_dir, out)
    return transform_and_write(spark, data_dir, out, state_dir)


def prepare_datasets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled features and state first, then unlabelled features from that saved state; both
    tables stacked with a ``split`` column. Rerunning into the same ``out_dir`` replaces them."""
    out = out_dir or new_work_dir(spark, "prepare_datasets")
    train = fit_and_write(spark, data_dir, out)
    test = transform_and_write(spark, data_dir, out)
    return (train.select(F.lit("train").alias("split"), "*")
            .unionByName(test.select(F.lit("test").alias("split"), "*"), allowMissingColumns=True)
            .select("split", *feature_schema(True).fieldNames()))


def save_load_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits, writes the state, reads it back and returns it as one table."""
    out = new_work_dir(spark, "state")
    fit_and_save_state(spark, data_dir, out)
    return FP.state_table(FP.read_state(spark, f"{out}/state"))


def write_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the labelled feature table as headed CSV and returns it read back."""
    out = new_work_dir(spark, "write_features")
    features = fit_and_write(spark, data_dir, out)
    write_feature_csv(features, f"{out}/csv")
    return read_feature_csv(spark, f"{out}/csv", labelled=True)


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    test = transform_features(spark, data_dir)
    return linear_logit(test, tb.head_weights(spark, data_dir)).select(ID, "logit")


def predict_listings(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Scores unlabelled listings end to end with a saved or newly fitted state and the linear
    head; writes and returns id, logit, probability, predicted."""
    out = new_work_dir(spark, "predict_listings")
    test = transform_features(spark, data_dir, state_dir)
    scores = decide_and_score(linear_logit(test, tb.head_weights(spark, data_dir))).select(
        ID, "logit", "probability", "predicted")
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def explain_predictions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The three main reasons why the linear head finds an unlabelled listing suspicious."""
    return main_reasons(transform_features(spark, data_dir, state_dir), tb.head_weights(spark, data_dir))
