"""Fitted transforms: standard scaling and smoothed target encoding, with their state tables.

Both fits are single aggregation passes whose output is bounded by the number of columns
(scaler) or of distinct category values (encoder). The state is a plain table, so it can be
written, read back and applied to any other listing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import lookup_join
from marketlens.schema import BRAND, CATEGORY, LABEL, MISSING, SELLER

SCALER_STATE = "column string, n long, mean double, scale double"
ENCODER_STATE = "column string, value string, n long, encoded double, global_mean double"
SMOOTHING = 20.0


def fit_scaler(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: n non-null values, mean and population standard deviation as ``scale``.

    The columns are unpivoted to (column, x) and aggregated by column name, so the plan stays
    small however many columns are scaled; partial aggregation leaves one row per column and
    task to shuffle. A constant column (min = max) or one with no values gets scale 1, so it
    scales to 0 rather than dividing by a rounding residue. NaN counts as missing.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("x")) for c in columns])))
    x = F.when(~F.isnan("x"), F.col("x"))
    stats = long.groupBy("column").agg(F.count(x).alias("n"), F.avg(x).alias("mean"),
                                       F.stddev_pop(x).alias("_s"), F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    scale = F.when((F.col("n") == 0) | (F.col("_lo") == F.col("_hi")) | (F.col("_s") == 0),
                   F.lit(1.0)).otherwise(F.col("_s"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return (names.join(stats, "column", "left")
            .select("column", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean",
                    F.coalesce(scale, F.lit(1.0)).alias("scale")))


def scaler_params(state: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float]]:
    """Collects the (bounded, one row per column) scaler state; fails if a column is missing."""
    params = {r["column"]: (r["mean"], r["scale"]) for r in state.select("column", "mean", "scale").collect()}
    missing = [c for c in columns if c not in params]
    if missing:
        raise ValueError(f"scaler state lacks columns: {missing}")
    return params


def apply_scaler(df: DataFrame, state: DataFrame, columns: list[str], suffix: str = "_scaled",
                 keep: list[str] | None = None) -> DataFrame:
    """``<c>_scaled = (x - mean) / scale`` in one projection with the statistics as literals."""
    params = scaler_params(state, columns)
    scaled = []
    for c in columns:
        mean, scale = params[c]
        x = F.col(f"`{c}`").cast("double")
        x = F.when(~F.isnan(x), x)
        expr = (x - F.lit(mean).cast("double")) / F.lit(scale if scale else 1.0).cast("double")
        scaled.append(expr.alias(f"{c}{suffix}"))
    base = [F.col(f"`{c}`") for c in (keep if keep is not None else df.columns)]
    return df.select(*base, *scaled)


def encoder_values(df: DataFrame, columns: list[str] = (BRAND, SELLER, CATEGORY)) -> DataFrame:
    """Category values as text: sellers as decimal text, null values as the sentinel."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit(MISSING)))
    return out


def fit_target_encoder(df: DataFrame, columns: list[str] = (BRAND, SELLER, CATEGORY),
                       label: str = LABEL, smoothing: float = SMOOTHING) -> DataFrame:
    """Per (column, value): n rows and ``(n*m + s*g) / (n + s)`` where m is the value's label
    mean, g the global one and s the smoothing weight.

    The columns are unpivoted to (column, value, label) and aggregated in one pass; partial
    aggregation makes a value that holds many rows no more costly than any other. Null values
    form no entry. The global mean is a scalar aggregate computed first.
    """
    columns = list(columns)
    y = F.col(label).cast("double")
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"), y.alias("y"))
        for c in columns])))
    per_value = (long.filter(F.col("value").isNotNull())
                 .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("_sum")))
    g = F.lit(df.agg(F.avg(y)).first()[0]).cast("double")
    return per_value.select(
        "column", "value", "n",
        ((F.col("_sum") + F.lit(smoothing) * g) / (F.col("n") + F.lit(smoothing))).alias("encoded"),
        g.alias("global_mean"))


def apply_target_encoder(df: DataFrame, state: DataFrame, columns: list[str] = (BRAND, SELLER, CATEGORY),
                         suffix: str = "_te", global_mean: float | None = None) -> DataFrame:
    """Adds ``<c>_te``: the fitted encoding of the row's value, or the global mean when the
    value was never seen (or is null). Fails if the state lacks a column.

    Each column is a skew-safe lookup join against that column's slice of the state.
    """
    columns = list(columns)
    summary = dict(map(tuple, state.groupBy("column").agg(F.first("global_mean")).collect()))
    missing = [c for c in columns if c not in summary]
    if missing:
        raise ValueError(f"encoder state lacks columns: {missing}")
    g = next(iter(summary.values())) if global_mean is None else global_mean
    out = df
    for c in columns:
        lookup = (state.filter(F.col("column") == c)
                  .select(F.col("value").alias(f"_v_{c}"), F.col("encoded").alias(f"{c}{suffix}")))
        out = out.withColumn(f"_v_{c}", F.col(c).cast("string"))
        out = lookup_join(out, lookup, f"_v_{c}", "left").drop(f"_v_{c}")
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(g).cast("double")))
    return out


def unseen_categories(train: DataFrame, test: DataFrame,
                      columns: list[str] = (BRAND, SELLER, CATEGORY)) -> DataFrame:
    """Per column: distinct test values absent from train, test rows holding them, all test rows."""
    columns = list(columns)

    def unpivot(df):
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])))

    seen = unpivot(train).distinct().withColumn("_seen", F.lit(True))
    test_counts = unpivot(test).groupBy("column", "value").agg(F.count(F.lit(1)).alias("_rows"))
    marked = test_counts.join(seen, ["column", "value"], "left")
    per_col = marked.groupBy("column").agg(
        F.count_if(F.col("_seen").isNull()).alias("unseen_values"),
        F.coalesce(F.sum(F.when(F.col("_seen").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("unseen_rows"),
        F.sum("_rows").cast("long").alias("test_rows"))
    names = test.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    total = test.count()
    return (names.join(per_col, "column", "left")
            .select("column", F.coalesce("unseen_values", F.lit(0)).cast("long").alias("unseen_values"),
                    F.coalesce("unseen_rows", F.lit(0)).cast("long").alias("unseen_rows"),
                    F.lit(total).cast("long").alias("test_rows")))
