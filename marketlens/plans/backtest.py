"""How the classifier would have done in practice: each month's decisions scored with what was known before that month."""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators import metrics as M
from marketlens.operators.encoders import SMOOTHING, encoder_values
from marketlens.operators.joins import lookup_join
from marketlens.operators.models import train_logistic
from marketlens.operators.orders import ACTIVITY_COLUMNS
from marketlens.plans.validation import FITTED_AT_ONCE
from marketlens.schema import ENCODED_COLUMNS, ID, LABEL
from marketlens.session import write_once

log = logging.getLogger(__name__)


def known_categories(activity: DataFrame, listings: DataFrame) -> DataFrame:
    """Adds brand, seller and category of each decision's listing; the placeholder where they are missing."""
    lookup = listings.select(ID, *ENCODED_COLUMNS).dropDuplicates([ID])
    return encoder_values(lookup_join(activity, lookup, ID), ENCODED_COLUMNS)


def earlier_excess(rows: DataFrame, columns: list[str], months: int, smoothing: float = SMOOTHING) -> DataFrame:
    """``column``, ``value`` and ``excess``: by how much the log-odds of the value's smoothed label rate lay above the overall ones before each month.

    ``rows`` have their month's number (from 0) in ``period``. One pass serves all months; before the first one, all is 0.
    """
    totals = {r["period"]: r for r in rows.groupBy("period").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("y")).collect()}
    long = rows.select("period", F.col(LABEL).alias("y"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])))

    def excess(month: int) -> Column:
        known = [totals[k] for k in range(month)]
        rate = (sum(r["y"] for r in known) + 1) / (sum(r["n"] for r in known) + 2)
        before = F.col("period") < month
        own = (F.coalesce(F.sum(F.when(before, F.col("y"))), F.lit(0)) + F.lit(smoothing * rate)) / (F.count_if(before) + F.lit(smoothing))
        return F.ln(own / (1 - own)) - F.lit(math.log(rate / (1 - rate)))

    return long.groupBy("column", "value").agg(F.array(*[excess(k) for k in range(months)]).alias("excess"))


def score_month(rows: DataFrame, period: int, reg: float) -> DataFrame:
    """Scores one month's decisions with a logistic regression fitted on all earlier ones.

    If these have one class only, every row gets their smoothed rate, (positives + 1) / (rows + 2).
    """
    earlier, current = rows.where(F.col("period") < period), rows.where(F.col("period") == period)
    count, positives = earlier.agg(F.count(F.lit(1)), F.sum(LABEL)).first()
    keep = [ID, "decided_at", LABEL, "month"]
    if positives in (0, count):
        rate = F.lit((positives + 1) / (count + 2))
        return current.select(*keep, F.ln(rate / (1 - rate)).alias("logit"), rate.alias("probability"))
    scored = train_logistic(earlier, reg=reg, standardize=False).transform(current)
    return scored.select(*keep, vector_to_array("rawPrediction")[1].alias("logit"), vector_to_array("probability")[1].alias("probability"))


def backtest(activity: DataFrame, listings: DataFrame, out_dir: str, reg: float = 0.001) -> DataFrame:
    """``id``, ``decided_at``, ``resolution`` and ``probability`` of every decision after the first month (UTC) present.

    A label reaches only the scores of later months: every row, those to fit on included, carries the rates of its
    brand, seller and category as known before its own month. Log loss, accuracy, precision, recall and F1 of every
    month are written to ``out_dir/month_metrics`` and logged. With fewer than two months there are no rows.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("decided_at") / 86_400).cast("int"))
    rows = write_once(known_categories(activity, listings).withColumn("month", F.trunc(day, "month")), "judged-listings")
    months = [r["month"] for r in rows.select("month").distinct().orderBy("month").collect()]
    if len(months) < 2:
        return rows.limit(0).select(ID, "decided_at", LABEL, F.lit(None).cast("double").alias("probability"))
    rows = rows.withColumn("period", F.array_position(F.array(*[F.lit(m) for m in months]), F.col("month")).cast("int") - 1)
    history = write_once(earlier_excess(rows, ENCODED_COLUMNS, len(months)), "earlier-rates")
    for column in ENCODED_COLUMNS:
        lookup = history.where(F.col("column") == column).select(F.col("value").alias(column), F.col("excess").alias(f"{column}_te"))
        rows = lookup_join(rows, lookup, column)
    # counts and revenue span several orders of magnitude
    inputs = F.array(*[F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in ACTIVITY_COLUMNS],
                     *[F.get(f"{c}_te", F.col("period")) for c in ENCODED_COLUMNS])
    rows = write_once(rows.select(ID, "decided_at", LABEL, "month", "period", F.col(LABEL).cast("double").alias("label"),
                                  inputs.alias("inputs")), "backtest-examples").withColumn("features", array_to_vector("inputs"))
    with ThreadPoolExecutor(FITTED_AT_ONCE) as pool:
        parts = list(pool.map(lambda period: score_month(rows, period, reg), range(1, len(months))))
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.union(part)
    scored = write_once(scored, "backtested")
    per_month = M.classification_metrics(M.scored_rows(scored, LABEL), ["month"], LABEL).select("month", "rows", *M.METRICS)
    per_month.coalesce(1).write.parquet(f"{out_dir}/month_metrics")
    for row in activity.sparkSession.read.parquet(f"{out_dir}/month_metrics").orderBy("month").collect():
        log.info("%s: %s", row["month"], row.asDict())
    return scored.select(ID, "decided_at", LABEL, "probability")
