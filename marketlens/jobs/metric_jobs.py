"""Evaluation jobs over the scores that runs gave labelled listings. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import metrics as M
from marketlens.operators.calibration import calibrate
from marketlens.operators.scoring import decide_and_score
from marketlens.plans import tables as tb
from marketlens.schema import CATEGORY, ID, MISSING

RUN = ["run_id"]


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.scored_rows(tb.predictions(spark, data_dir))


def _per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_metrics(_scored(spark, data_dir), RUN)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_counts(_scored(spark, data_dir), RUN).select("run_id", "label", "predicted", "rows")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_run(spark, data_dir).select("run_id", "rows", "accuracy")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_run(spark, data_dir).select("run_id", "rows", "precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_run(spark, data_dir).select("run_id", "rows", "recall")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_run(spark, data_dir).select("run_id", "rows", "f1")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_run(spark, data_dir).select("run_id", "rows", "loss")


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.calibration_error(_scored(spark, data_dir), RUN).select("run_id", "rows", "ece")


def batch_averaged_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.batch_averaged_metrics(_scored(spark, data_dir), RUN, "batch_no").select(
        "run_id", "metric", "batches", "weighted_mean", "unweighted_mean")


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run: used rows and each metric averaged over batches, weighted by batch rows."""
    scored = _scored(spark, data_dir)
    per_batch = M.classification_metrics(scored, ["run_id", "batch_no"])
    weighted = {m: (F.sum(F.col(m) * F.col("rows")) / F.sum("rows")).alias(m) for m in M.METRICS}
    return per_batch.groupBy("run_id").agg(F.sum("rows").alias("rows"), *weighted.values()).select(
        "run_id", "rows", *M.METRICS)


def metrics_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 per run and product category of the scored listing."""
    categories = (tb.listings(spark, data_dir).select(ID, F.coalesce(F.col(CATEGORY), F.lit(MISSING)).alias("category"))
                  .dropDuplicates([ID]))
    scored = _scored(spark, data_dir).join(categories, ID, "inner")
    return M.classification_metrics(scored, ["run_id", "category"]).select("run_id", "category", "rows", "accuracy", "f1")


def decide_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return decide_and_score(tb.predictions(spark, data_dir)).select("run_id", ID, "logit", "probability", "predicted")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per run of every class that rounded logits or labels name."""
    return M.class_report(tb.predictions(spark, data_dir), RUN)


def choose_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run the logit threshold that best separates counterfeits, and how well logits rank them."""
    return M.best_thresholds(tb.predictions(spark, data_dir), "run_id")


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score of a run with a probability that matches the counterfeit rates seen among the run's labelled rows."""
    scores = tb.predictions(spark, data_dir).select("run_id", ID, "logit", "label")
    return calibrate(scores.where(~F.isnan("logit")).dropDuplicates(["run_id", ID]), "run_id")
