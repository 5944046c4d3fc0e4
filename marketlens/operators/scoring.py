"""Scoring feature rows with a linear head and turning logits into decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.features import decide, sigmoid
from marketlens.schema import ID, KEYWORDS


def head_terms(weights: DataFrame, columns: list[str], feature: str = "feature",
               weight: str = "weight") -> tuple[float, list[tuple[str, str, float]]]:
    """The intercept of a head and, for each feature, its name there, the column meant and its weight.

    A head may name keyword flags by their keyword (``has_копия_scaled``); those resolve to the
    table's transliterated flag columns (``has_kopiya_scaled``). Unknown names raise.
    """
    rows = weights.select(feature, weight).collect()  # one row per feature column
    alias = {f"has_{w}": f"has_{k}" for k, w in KEYWORDS.items()}
    intercept, terms = 0.0, []
    present = set(columns)
    for r in rows:
        name, w = r[0], r[1]
        if name == "intercept":
            intercept += w
            continue
        col = name
        if col not in present:
            for cyr, lat in alias.items():
                if col.startswith(cyr):
                    col = lat + col[len(cyr):]
                    break
        if col not in present:
            raise ValueError(f"head weight names unknown column {name!r}")
        terms.append((name, col, w))
    return intercept, terms


def linear_logit(df: DataFrame, weights: DataFrame, out: str = "logit") -> DataFrame:
    """Adds ``out`` = intercept + sum of weight * column, a null value counting as 0.

    The head is small and inlined as literals, so scoring is one projection with no join.
    """
    intercept, terms = head_terms(weights, df.columns)
    expr = " + ".join([f"CAST({intercept!r} AS DOUBLE)"] +
                      [f"CAST({w!r} AS DOUBLE) * coalesce(CAST(`{c}` AS DOUBLE), 0D)" for _, c, w in terms])
    return df.withColumn(out, F.expr(expr))


def decide_and_score(df: DataFrame, logit: str = "logit") -> DataFrame:
    """Adds probability = sigmoid(logit) and predicted = 1 if logit > 0 else 0."""
    return df.withColumn("probability", sigmoid(logit)).withColumn("predicted", decide(logit))


def main_reasons(df: DataFrame, weights: DataFrame, top: int = 3, least: float = 1e-9) -> DataFrame:
    """The features that raise each listing's logit most: id, rank, feature, value, contribution and logit.

    A feature contributes its weight times its value, null counting as 0. Only contributions above
    ``least`` are reasons, so a listing may have fewer than ``top`` or none. Ties go by feature name.
    Rows with equal ids are explained once.
    """
    _, terms = head_terms(weights, df.columns)
    contributions = F.array(*[
        F.struct((-F.lit(w) * F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0))).alias("against"),
                 F.lit(name).alias("feature"), F.col(f"`{c}`").cast("double").alias("value")) for name, c, w in terms])
    reasons = F.slice(F.sort_array(F.filter(contributions, lambda t: t["against"] < -least)), 1, top)
    return (linear_logit(df.dropDuplicates([ID]), weights).select(ID, "logit", F.posexplode(reasons).alias("place", "reason"))
            .select(ID, (F.col("place") + 1).alias("rank"), "reason.feature", "reason.value",
                    (-F.col("reason.against")).alias("contribution"), "logit"))
