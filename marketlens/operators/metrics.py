"""Classification metrics of scored rows, per run or any other grouping.

Every metric comes from one aggregation of confusion counts per group, so the cost is a single
partially aggregated shuffle whatever the number of rows. Classes are 0 and 1, and predicted = 1
when the logit is above 0, except in ``class_report``, which takes any whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.features import binary_cross_entropy, decide, sigmoid
from marketlens.operators.joins import lookup_join
from marketlens.operators.ranking import running_position

METRICS: tuple[str, ...] = ("loss", "accuracy", "precision", "recall", "f1")


def scored_rows(df: DataFrame, label: str = "label", logit: str = "logit") -> DataFrame:
    """Rows usable for metrics (label present, logit not NaN) with ``predicted``."""
    return (df.filter(F.col(label).isNotNull() & ~F.isnan(F.col(logit)))
            .withColumn("predicted", decide(logit)))


def confusion_aggs(label: str = "label", predicted: str = "predicted") -> list[Column]:
    y, p = F.col(label), F.col(predicted)
    return [F.count_if((y == 0) & (p == 0)).alias("c00"), F.count_if((y == 0) & (p == 1)).alias("c01"),
            F.count_if((y == 1) & (p == 0)).alias("c10"), F.count_if((y == 1) & (p == 1)).alias("c11"),
            F.count(F.lit(1)).alias("rows")]


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def metric_columns() -> dict[str, Column]:
    """accuracy, precision, recall and f1 from the confusion counts c00, c01, c10, c11 and rows.

    precision of a class never predicted is 1; f1 of a class with no support and no
    predictions is 0; both are weighted by class support.
    """
    c00, c01, c10, c11, n = (F.col(c) for c in ("c00", "c01", "c10", "c11", "rows"))
    s0, s1 = c00 + c01, c10 + c11
    p0, p1 = c00 + c10, c01 + c11
    prec0 = F.when(p0 == 0, F.lit(1.0)).otherwise(_ratio(c00, p0))
    prec1 = F.when(p1 == 0, F.lit(1.0)).otherwise(_ratio(c11, p1))
    f10 = F.when(s0 + p0 == 0, F.lit(0.0)).otherwise(_ratio(2 * c00, s0 + p0))
    f11 = F.when(s1 + p1 == 0, F.lit(0.0)).otherwise(_ratio(2 * c11, s1 + p1))
    return {
        "accuracy": _ratio(c00 + c11, n),
        "precision": _ratio(prec0 * s0 + prec1 * s1, n),
        "recall": _ratio(c00 + c11, n),
        "f1": _ratio(f10 * s0 + f11 * s1, n),
    }


def classification_metrics(scored: DataFrame, group_cols: list[str], label: str = "label",
                           logit: str = "logit") -> DataFrame:
    """rows, loss, accuracy, precision, recall and f1 per group, from one aggregation."""
    agg = scored.groupBy(*group_cols).agg(*confusion_aggs(label),
                                          F.avg(binary_cross_entropy(logit, label)).alias("loss"))
    return agg.select(*group_cols, "rows", "loss", *[v.alias(k) for k, v in metric_columns().items()],
                      "c00", "c01", "c10", "c11")


def confusion_counts(scored: DataFrame, group_cols: list[str], label: str = "label") -> DataFrame:
    """Rows per group and (label, predicted) pair of 0 and 1, zero counts included."""
    agg = scored.groupBy(*group_cols).agg(*confusion_aggs(label))
    pairs = [(0, 0, "c00"), (0, 1, "c01"), (1, 0, "c10"), (1, 1, "c11")]
    return agg.select(*group_cols, F.inline(F.array(*[
        F.struct(F.lit(a).alias(label), F.lit(b).alias("predicted"), F.col(c).alias("rows"))
        for a, b, c in pairs])))


def calibration_error(scored: DataFrame, group_cols: list[str], bins: int = 15, label: str = "label",
                      logit: str = "logit") -> DataFrame:
    """Expected calibration error over ``bins`` equal-width confidence bins, per group."""
    p = sigmoid(logit)
    conf = F.greatest(p, 1 - p)
    binned = scored.select(*group_cols, F.least(F.floor(conf * bins), F.lit(bins - 1)).alias("_bin"),
                           conf.alias("_conf"), (F.col("predicted") == F.col(label)).cast("double").alias("_ok"))
    per_bin = binned.groupBy(*group_cols, "_bin").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_ok").alias("_acc"), F.avg("_conf").alias("_c"))
    return per_bin.groupBy(*group_cols).agg(
        F.sum("_n").alias("rows"),
        (F.sum(F.col("_n") * F.abs(F.col("_acc") - F.col("_c"))) / F.sum("_n")).alias("ece"))


def batch_averaged_metrics(scored: DataFrame, group_cols: list[str], batch_col: str,
                           label: str = "label", logit: str = "logit") -> DataFrame:
    """Metrics per batch, then per group and metric: batches, the mean weighted by batch rows
    and the plain mean over batches."""
    per_batch = classification_metrics(scored, [*group_cols, batch_col], label, logit)
    long = per_batch.select(*group_cols, "rows", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])))
    return long.groupBy(*group_cols, "metric").agg(
        F.count(F.lit(1)).alias("batches"),
        (F.sum(F.col("value") * F.col("rows")) / F.sum("rows")).alias("weighted_mean"),
        F.avg("value").alias("unweighted_mean"))


def class_report(df: DataFrame, group_cols: list[str], label: str = "label", logit: str = "logit") -> DataFrame:
    """Precision, recall and F1 of every class when logits are rounded to whole numbers.

    Halves round to the even number. Classes are all labels and all rounded logits of a group.
    Rows without a label, and logits that are NaN or beyond 10^15, are left out. A class never
    predicted has precision 1, one without rows recall 1. Rows are counted per pair of label and
    prediction first, so only these counts are shuffled again.
    """
    used = df.filter(F.col(label).isNotNull() & F.col(logit).between(-1e15, 1e15))
    pairs = (used.groupBy(*group_cols, F.col(label).cast("long").alias("_y"), F.rint(logit).cast("long").alias("_p"))
             .agg(F.count(F.lit(1)).alias("_n")))
    sides = pairs.select(*group_cols, F.inline(F.array(
        F.struct(F.col("_y").alias("class"), F.col("_n").alias("_s"), F.lit(0).cast("long").alias("_q"),
                 F.when(F.col("_y") == F.col("_p"), F.col("_n")).otherwise(0).alias("_c")),
        F.struct(F.col("_p").alias("class"), F.lit(0).cast("long").alias("_s"), F.col("_n").alias("_q"),
                 F.lit(0).cast("long").alias("_c")))))
    counts = sides.groupBy(*group_cols, "class").agg(
        F.sum("_s").alias("support"), F.sum("_q").alias("predicted_rows"), F.sum("_c").alias("correct"))
    support, predicted, correct = F.col("support"), F.col("predicted_rows"), F.col("correct")
    return counts.select(
        "*", F.when(predicted == 0, 1.0).otherwise(_ratio(correct, predicted)).alias("precision"),
        F.when(support == 0, 1.0).otherwise(_ratio(correct, support)).alias("recall"),
        _ratio(2 * correct, support + predicted).alias("f1"))


def best_thresholds(df: DataFrame, group: str, label: str = "label", logit: str = "logit") -> DataFrame:
    """Per group the logit threshold with the greatest F1 (the highest of several), and the AUC.

    Rows whose logit is at least the threshold are flagged; label 1 is positive. Rows without a
    label or with a NaN logit are left out. Rows are reduced to counts per distinct logit, and
    running counts over those come from the chunked ranks, so a group of any size is spread over
    many tasks. Without positives the threshold and its measures are null; without either class
    the AUC is.
    """
    used = df.filter(F.col(label).isNotNull() & ~F.isnan(logit))
    score = (F.col(logit) + F.lit(0.0)).alias("_z")  # negative zero becomes zero
    counts = used.groupBy(group, score).agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(label) == 1).alias("_pos"))
    ranked = running_position(counts, [group], [F.col("_z").desc()], out="_rows_above", weight="_n")
    ranked = running_position(ranked, [group], [F.col("_z").desc()], out="_pos_above", weight="_pos")
    totals = counts.groupBy(group).agg(F.sum("_n").alias("rows"), F.sum("_pos").alias("positives"))
    found, flagged = F.col("_pos_above") + F.col("_pos"), F.col("_rows_above") + F.col("_n")
    f1 = _ratio(2 * found, flagged + F.col("positives"))
    negatives = F.col("_n") - F.col("_pos")
    won = negatives.cast("double") * (F.col("_pos_above") + F.col("_pos") / 2)  # positives above a negative, ties half
    best = (lookup_join(ranked, totals, group).groupBy(group).agg(
        F.first("rows").alias("rows"), F.first("positives").alias("positives"), F.sum(won).alias("_won"),
        F.max(F.struct(f1.alias("f1"), F.col("_z").alias("threshold"), _ratio(found, flagged).alias("precision"),
                       _ratio(found, F.col("positives")).alias("recall"))).alias("_best")))
    pairs = F.col("positives").cast("double") * (F.col("rows") - F.col("positives"))
    return best.select(group, "rows", "positives", F.try_divide("_won", pairs).alias("auc"), *[
        F.when(F.col("positives") > 0, F.col(f"_best.{c}")).alias(c) for c in ("threshold", "precision", "recall", "f1")])
