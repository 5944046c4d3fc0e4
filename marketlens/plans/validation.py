"""How the classifier does on listings it has not seen: every listing is scored by a model fitted without it.

Listings are dealt into folds by id. What each fold's model may know, namely the scaler and the target
encodings of the other folds, comes from one pass: sums per fold, and the totals less a fold's own share.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators import metrics as M
from marketlens.operators.encoders import SMOOTHING, encoder_values
from marketlens.operators.joins import lookup_join
from marketlens.operators.models import train_logistic
from marketlens.operators.ranking import running_position
from marketlens.operators.sampling import seeded_key
from marketlens.schema import ENCODED_COLUMNS, ID, LABEL, SCALED_INPUTS
from marketlens.session import write_once

log = logging.getLogger(__name__)

# Models fitted at the same time, so that their small steps fill the cluster together.
FITTED_AT_ONCE = 4


def assign_folds(df: DataFrame, folds: int = 10, seed: int = 123) -> DataFrame:
    """``id`` and ``fold`` (from 1) of every distinct id; folds differ in size by one id at most and don't depend on labels."""
    ids = df.select(ID).distinct().withColumn("_key", seeded_key(seed, ID))
    ranked = running_position(ids, [], [F.col("_key"), F.col(ID)], out="_place")
    return ranked.select(ID, (F.col("_place") % folds + 1).cast("int").alias("fold"))


def moments_without_fold(df: DataFrame, columns: list[str], folds: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and population deviations of all columns over the rows outside each fold (folds by columns).

    Missing values don't count. A column that is constant there has deviation 1.
    """
    values = [F.col(f"`{c}`").cast("double") for c in columns]
    sums = df.groupBy("fold").agg(*[f(v) for f in (F.count, F.avg, F.var_pop) for v in values]).collect()
    count, mean, variance = np.zeros((3, folds, len(columns)))
    for row in sums:
        count[row["fold"] - 1], mean[row["fold"] - 1], variance[row["fold"] - 1] = \
            np.array([v or 0 for v in row[1:]], float).reshape(3, -1)
    others = ~np.eye(folds, dtype=bool)
    rows = np.maximum(others @ count, 1)
    means = others @ (count * mean) / rows
    spread = others @ (count * variance) + np.stack([(count * (mean - m) ** 2)[o].sum(0) for m, o in zip(means, others)])
    deviation = np.sqrt(spread / rows)
    return means, np.where(deviation > 1e-12 * np.maximum(1, np.abs(means)), deviation, 1)


def encodings_without_fold(df: DataFrame, columns: list[str], folds: int, smoothing: float = SMOOTHING) -> DataFrame:
    """``column``, ``value`` and ``encoded``: for each fold, the value's smoothed label rate over the rows outside it."""
    totals = {r["fold"]: r for r in df.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("y")).collect()}
    rows, positives = (sum(r[c] for r in totals.values()) for c in ("n", "y"))
    long = df.select("fold", F.col(LABEL).alias("y"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])))
    own = [f(F.when(F.col("fold") == k, F.col("y"))).alias(f"{name}{k}") for k in range(1, folds + 1) for f, name in ((F.count, "n"), (F.sum, "y"))]
    sums = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"), *own)

    def encoded(k: int) -> Column:
        rest = rows - totals[k]["n"] if k in totals else rows
        rate = (positives - (totals[k]["y"] if k in totals else 0)) / max(rest, 1)
        n, y = F.col("n") - F.col(f"n{k}"), F.col("y") - F.coalesce(F.col(f"y{k}"), F.lit(0))
        return (y + F.lit(smoothing * rate)) / (n + F.lit(smoothing))

    return sums.select("column", "value", F.array(*[encoded(k) for k in range(1, folds + 1)]).alias("encoded"))


def cross_validate(prepared: DataFrame, out_dir: str, folds: int = 10, seed: int = 123, reg: float = 0.01) -> DataFrame:
    """``id``, ``resolution``, ``fold`` and ``probability`` of every row of a prepared, labelled listing table.

    Each fold's rows are scored by a logistic regression fitted on the other folds, as are its scaler and
    encodings, so a listing's label never reaches its own fold. Log loss, accuracy, precision, recall and F1
    of every fold are written to ``out_dir/fold_metrics`` and logged. An empty table gives no rows.
    """
    values = encoder_values(prepared, ENCODED_COLUMNS).select(ID, LABEL, *[F.col(f"`{c}`") for c in SCALED_INPUTS], *ENCODED_COLUMNS)
    dealt = write_once(values.join(assign_folds(values, folds, seed), ID), "dealt-listings")
    encodings = write_once(encodings_without_fold(dealt, ENCODED_COLUMNS, folds), "fold-encodings")
    rows = dealt
    for column in ENCODED_COLUMNS:
        lookup = encodings.where(F.col("column") == column).select(F.col("value").alias(column), F.col("encoded").alias(f"{column}_te"))
        rows = lookup_join(rows, lookup, column)
    rows = write_once(rows.drop(*ENCODED_COLUMNS), "encoded-listings")
    means, deviations = moments_without_fold(rows, SCALED_INPUTS, folds)

    def score_fold(fold: int) -> DataFrame:
        scaled = [F.coalesce((F.col(f"`{c}`") - F.lit(float(m))) / F.lit(float(d)), F.lit(0.0))
                  for c, m, d in zip(SCALED_INPUTS, means[fold - 1], deviations[fold - 1])]
        inputs = F.array(*scaled, *[F.col(f"{c}_te")[fold - 1] for c in ENCODED_COLUMNS])
        data = rows.select(ID, LABEL, "fold", F.col(LABEL).cast("double").alias("label"), array_to_vector(inputs).alias("features"))
        model = train_logistic(data.where(F.col("fold") != fold), reg=reg)
        return model.transform(data.where(F.col("fold") == fold)).select(
            ID, LABEL, "fold", vector_to_array("rawPrediction")[1].alias("logit"), vector_to_array("probability")[1].alias("probability"))

    present = [r["fold"] for r in rows.select("fold").distinct().orderBy("fold").collect()]
    if not present:
        return rows.select(ID, LABEL, "fold", F.lit(None).cast("double").alias("probability"))
    with ThreadPoolExecutor(FITTED_AT_ONCE) as pool:
        parts = list(pool.map(score_fold, present))
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.union(part)
    scored = write_once(scored, "cross-validated")
    per_fold = M.classification_metrics(M.scored_rows(scored, LABEL), ["fold"], LABEL).select("fold", "rows", *M.METRICS)
    per_fold.coalesce(1).write.parquet(f"{out_dir}/fold_metrics")
    for row in prepared.sparkSession.read.parquet(f"{out_dir}/fold_metrics").orderBy("fold").collect():
        log.info("fold %d: %s", row["fold"], row.asDict())
    return scored.select(ID, LABEL, "fold", "probability")
