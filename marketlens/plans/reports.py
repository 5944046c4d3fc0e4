"""Reports over listing tables: riskiest listings, class balance and per-feature label rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import features as fx
from marketlens.functions import text as tx
from marketlens.operators.assets import filter_with_assets
from marketlens.operators.cleaning import fill_sentinel
from marketlens.operators.encoders import apply_target_encoder, fit_target_encoder
from marketlens.operators.group_stats import price_vs_group_median
from marketlens.operators.ranking import running_position
from marketlens.operators.text import clean_columns
from marketlens.schema import (BRAND, CATEGORY, DESCRIPTION, ID, ITEM_ID, KEYWORDS, LABEL, MISSING, NAME, PRICE,
                               SELLER)
from marketlens.session import checkpoint_root, write_once


def riskiest_listings(listings: DataFrame, assets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` listings with the highest brand target encoding, then the lowest price against
    their category median, then the lowest id.

    Both statistics use every kept row, repeated rows included; each listing id is ranked once.
    The kept rows are narrowed to the five columns used and checkpointed, so the encoder fit,
    the median ranking and the final join read them once. The final ordering keeps only the
    best row per task before one small merge (``TakeOrderedAndProject``), so nothing is
    globally sorted.
    """
    checkpoint_root(listings.sparkSession)
    kept = filter_with_assets(listings.select(ID, ITEM_ID, BRAND, CATEGORY, PRICE, LABEL), assets)
    filled = fill_sentinel(kept).withColumn(BRAND, tx.normalize_text(BRAND)).checkpoint(eager=True)
    state = fit_target_encoder(filled, [BRAND], LABEL)
    priced = price_vs_group_median(filled)
    encoded = apply_target_encoder(priced.select(ID, BRAND, "price_vs_cat_median"), state, [BRAND])
    per_id = encoded.dropDuplicates([ID])
    top = per_id.orderBy(F.col("brand_name_te").desc(), F.col("price_vs_cat_median").asc(), F.col(ID).asc()).limit(k)
    order = Window.orderBy(F.col("brand_name_te").desc(), F.col("price_vs_cat_median").asc(), F.col(ID).asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), ID, BRAND, "brand_name_te",
                      "price_vs_cat_median")


def class_balance(listings: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows, positives, negatives, positive rate and negatives per positive (null without positives)."""
    y = F.col(label)
    agg = listings.agg(F.count(F.lit(1)).alias("rows"), F.count_if(y == 1).alias("positives"),
                       F.count_if(y == 0).alias("negatives"))
    return agg.select("rows", "positives", "negatives",
                      F.try_divide(F.col("positives").cast("double"), F.col("rows")).alias("positive_rate"),
                      F.try_divide(F.col("negatives").cast("double"), F.col("positives")).alias("negatives_per_positive"))


def feature_label_rates(listings: DataFrame, stop_words: DataFrame | None, lemmas: DataFrame | None,
                        label: str = LABEL) -> DataFrame:
    """Counterfeit rate per value of the keyword, brand-match and fake-return features.

    The features are unpivoted into (feature, value, label) and counted in one aggregation.
    """
    filled = fill_sentinel(listings)
    cleaned = clean_columns(filled, [DESCRIPTION, NAME], stop_words, lemmas).withColumn(BRAND, tx.normalize_text(BRAND))
    feats = {**{f"has_{w}": fx.keyword_flag(DESCRIPTION, w) for w in KEYWORDS.values()},
             "brand_in_name_score": fx.brand_match_score(BRAND, NAME),
             "has_fake_returns": fx.positive("item_count_fake_returns90")}
    long = cleaned.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("feature"), expr.cast("double").alias("value"), F.col(label).alias("_y"))
        for name, expr in feats.items()])))
    return (long.groupBy("feature", "value")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_y") == 1).alias("positives"))
            .withColumn("positive_rate", F.col("positives") / F.col("rows")))


def seller_risk_report(listings: DataFrame, label: str = LABEL, smoothing: float = 20.0) -> DataFrame:
    """Sellers ranked by their smoothed counterfeit rate (the seller target encoding), then by
    listing count, then by seller id; with rows, positives, raw rate and fake-return rows.

    One partially aggregated pass per seller (a mega-seller costs no more than any other); the
    ranking over sellers uses the chunked rank, never one task for all sellers.
    """
    seller = F.coalesce(F.col(SELLER).cast("string"), F.lit(MISSING)).alias("seller")
    y = F.col(label)
    g = listings.agg(F.avg(y.cast("double"))).first()[0]
    per = listings.groupBy(seller).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y == 1).alias("positives"),
        F.count_if(fx.positive("item_count_fake_returns90") == 1).alias("fake_return_rows"))
    te = (F.col("positives") + F.lit(smoothing) * F.lit(g)) / (F.col("rows") + F.lit(smoothing))
    scored = per.withColumn("positive_rate", F.col("positives") / F.col("rows")).withColumn("seller_te", te)
    ranked = running_position(scored, [], [F.col("seller_te").desc(), F.col("rows").desc(), F.col("seller").asc()],
                              out="_pos")
    return ranked.select((F.col("_pos") + 1).cast("long").alias("rank"), "seller", "rows", "positives",
                         "positive_rate", "fake_return_rows", "seller_te")


def duplicate_item_ids(listings: DataFrame) -> DataFrame:
    """Items listed under more than one listing id: ItemID, the number of distinct ids, and the
    smallest and largest of them (exact copies of one listing do not count)."""
    return (listings.groupBy(ITEM_ID)
            .agg(F.countDistinct(ID).alias("listings"), F.min(ID).alias("first_id"), F.max(ID).alias("last_id"))
            .filter(F.col("listings") > 1))


def category_spelling_variants(listings: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Categories written in several ways that differ only by case or edge spaces, with their row
    counts in both tables, so that the variants can be merged before encoding."""
    both = (listings.select(F.col(CATEGORY).alias("value"), F.lit(1).alias("labelled"))
            .union(unlabelled.select(CATEGORY, F.lit(0))).where("value is not null"))
    values = (both.groupBy("value").agg(F.sum("labelled").alias("labelled_rows"), F.sum(1 - F.col("labelled")).alias("unlabelled_rows"))
              .withColumn("merged", F.trim(F.lower("value"))))
    spellings = F.count("*").over(Window.partitionBy("merged"))
    return values.withColumn("_n", spellings).where("_n > 1").select("merged", "value", "labelled_rows", "unlabelled_rows")


def feature_drift(listings: DataFrame, unlabelled: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric column the missing shares in both tables, and the greatest distance between the
    two cumulative distributions (the Kolmogorov-Smirnov statistic).

    A large distance warns that a model fitted on one table may not fit the other. NaN counts as
    missing; the distance is null if a table has no value. Values are counted first, and
    running counts over distinct values come from the chunked ranks, so no column is sorted in one task.
    """
    def counted(df: DataFrame, a: int, b: int) -> DataFrame:
        x = [F.col(f"`{c}`").cast("double") for c in columns]
        values = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), (F.when(~F.isnan(v), v) + F.lit(0.0)).alias("x")) for c, v in zip(columns, x)])))
        n = F.count(F.lit(1))
        return values.groupBy("column", "x").agg((n * a).alias("a"), (n * b).alias("b"))

    counts = counted(listings, 1, 0).union(counted(unlabelled, 0, 1)).groupBy("column", "x").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    counts = write_once(counts, "value-counts")
    known = F.col("x").isNotNull()
    totals = counts.groupBy("column").agg(*[F.sum(F.when(w, F.col(c)).otherwise(0)).alias(f"{c}_{name}")
                                            for c in "ab" for name, w in (("known", known), ("missing", ~known))])
    ranked = running_position(counts.where(known), ["column"], [F.col("x")], out="a_below", weight="a")
    ranked = running_position(ranked, ["column"], [F.col("x")], out="b_below", weight="b")
    # one row per column, so they fit in every task
    gap = F.abs(F.try_divide(F.col("a_below") + F.col("a"), F.col("a_known")) - F.try_divide(F.col("b_below") + F.col("b"), F.col("b_known")))
    gaps = ranked.join(F.broadcast(totals), "column").groupBy("column").agg(F.max(gap).alias("distance"))
    names = listings.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return (names.join(totals, "column", "left").join(gaps, "column", "left")
            .select("column", *[F.try_divide(F.col(f"{c}_missing"), F.col(f"{c}_missing") + F.col(f"{c}_known")).alias(f"{name}_missing")
                                for c, name in (("a", "labelled"), ("b", "unlabelled"))], "distance"))
