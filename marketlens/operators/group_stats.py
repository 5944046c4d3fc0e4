"""Per-group medians and the price-to-category-median ratio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import lookup_join
from marketlens.schema import CATEGORY, MISSING, PRICE
from marketlens.session import checkpoint_root


# The middle of a group is looked for between these quantiles of a sketch, whose ranks are off by one in SKETCH_ACCURACY at most.
AROUND_MIDDLE = (0.499, 0.501)
SKETCH_ACCURACY = 10_000


def exact_group_median(df: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values for an even count).

    A mergeable sketch first gives every group a narrow range that must hold its middle. A second
    pass counts what lies below the range and each value inside it, so only these few values are
    ordered, and a group holding a third of the rows costs no more than any other.
    Null values are ignored; a group with none has no row. The result (one row per
    group) is checkpointed, so sizing and joining it does not repeat the counting.
    """
    checkpoint_root(df.sparkSession)
    rows = df.filter(F.col(value).isNotNull()).select(group, F.col(value).alias("_value"))
    ranges = (rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_value", AROUND_MIDDLE, SKETCH_ACCURACY).alias("_range"))
              .select(group, "_n", F.col("_range")[0].alias("_from"), F.col("_range")[1].alias("_to")).checkpoint(eager=True))
    inside = F.when(F.col("_value") >= F.col("_from"), F.col("_value"))
    counts = (lookup_join(rows, ranges, group, "inner").filter(F.col("_value") <= F.col("_to"))
              .groupBy(group, "_n", inside.alias("_v")).agg(F.count(F.lit(1)).alias("_cnt")))
    earlier = Window.partitionBy(group).orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_cnt")), F.col("_v")))

    middle = ranked.groupBy(group).agg(at(F.floor((F.col("_n") - 1) / 2)).alias("_lo"), at(F.ceil((F.col("_n") - 1) / 2)).alias("_hi"))
    return middle.select(group, ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias(out)).checkpoint(eager=True)


def approx_group_median(df: DataFrame, group: str, value: str, out: str = "median",
                        accuracy: int = 10_000) -> DataFrame:
    """Approximate median per group from a mergeable quantile sketch (rank error 1/accuracy).

    The sketch is built with partial aggregation, so its cost does not depend on group size.
    """
    return df.groupBy(group).agg(F.percentile_approx(F.col(value), 0.5, accuracy).cast("double").alias(out))


def price_vs_group_median(df: DataFrame, price: str = PRICE, category: str = CATEGORY,
                          approximate: bool = False, medians: DataFrame | None = None) -> DataFrame:
    """Adds ``category``, ``category_median`` and ``price_vs_cat_median`` = price / (median + 1).

    Price null or NaN counts as 0; a null category is '__MISSING__'. Medians are those of
    ``df`` itself unless a fitted ``medians`` table (category, category_median) is passed.
    """
    prepared = df.withColumn("_price", F.coalesce(F.when(~F.isnan(price), F.col(price)), F.lit(0.0))) \
                 .withColumn("_category", F.coalesce(F.col(category), F.lit(MISSING)))
    if medians is None:
        fn = approx_group_median if approximate else exact_group_median
        medians = fn(prepared, "_category", "_price", "category_median")
    else:
        medians = medians.select(F.col("category").alias("_category"), "category_median")
    joined = lookup_join(prepared, medians, "_category", "left")
    ratio = F.try_divide(F.col("_price"), F.col("category_median") + 1)
    return (joined.withColumn("price_vs_cat_median", ratio)
            .withColumnRenamed("_category", "category")
            .drop("_price"))
