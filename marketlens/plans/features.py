"""Feature tables: labelled listings to features plus fitted state, and unlabelled listings to the
same features from that state.

Steps, in order: keep listings that have an image asset; fill missing text with the sentinel and
counts with 0; clean description and name (markup, normalisation, stop words, lemmas); normalise
the brand; derive price, length, keyword, brand-match and flag columns; scale 48 numeric columns
and target-encode brand, seller and category. The order matters: the fills come before the
derived columns, so the presence flags are taken after the fills unless asked otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import features as fx
from marketlens.functions import text as tx
from marketlens.operators.assets import filter_with_assets
from marketlens.operators.cleaning import fill_sentinel, fill_zero_by_name
from marketlens.operators.encoders import (apply_scaler, apply_target_encoder, encoder_values,
                                           fit_scaler, fit_target_encoder)
from marketlens.operators.group_stats import exact_group_median, price_vs_group_median
from marketlens.operators.text import clean_columns
from marketlens.schema import (BRAND, CATEGORY, DESCRIPTION, ENCODED_COLUMNS, ENCODED_OUTPUTS, FEATURE_COLUMNS,
                               KEYWORDS, LABEL, MISSING, NAME, PRICE, SCALED_INPUTS, SCALED_OUTPUTS,
                               UNLABELLED_FEATURE_COLUMNS)
from marketlens.session import write_once

MEDIANS_SCHEMA = "category string, category_median double"
OVERALL_SCHEMA = "fitted boolean, overall_median double"


@dataclass
class FeatureState:
    """What fitting learns from labelled listings and transforming reuses.

    scaler: column, n, mean, scale. encoder: column, value, n, encoded, global_mean.
    medians: category, category_median of the fitted rows, plus the overall median, for jobs
    that must transform one row at a time (streams).
    """
    scaler: DataFrame
    encoder: DataFrame
    medians: DataFrame | None = None
    overall_median: float | None = None


def derive_features(df: DataFrame, stop_words: DataFrame | None, lemmas: DataFrame | None,
                    presence_before_fill: bool = False, medians: DataFrame | None = None,
                    default_median: float | None = None) -> DataFrame:
    """Fills, cleans and derives every feature input of the listing table (no scaling yet).

    With ``medians``, the category median comes from that table (categories absent from it use
    ``default_median``); otherwise from the table's own rows.
    """
    if presence_before_fill:
        df = df.withColumn("_has_ratings", fx.present("rating_1_count")).withColumn("_has_brand", fx.present(BRAND))
    df = fill_zero_by_name(fill_sentinel(df))
    df = clean_columns(df, [DESCRIPTION, NAME], stop_words, lemmas)
    df = df.withColumn(BRAND, tx.normalize_text(BRAND))
    if medians is not None:
        df = price_vs_group_median(df, medians=medians)
        if default_median is not None:
            price = F.coalesce(F.when(~F.isnan(PRICE), F.col(PRICE)), F.lit(0.0))
            df = df.withColumn("price_vs_cat_median", F.coalesce(
                F.col("price_vs_cat_median"), F.try_divide(price, F.lit(default_median + 1.0))))
    else:
        df = price_vs_group_median(df)
    derived = {
        "name_len": fx.name_length(NAME),
        "name_word_count": fx.word_count(NAME),
        **{f"has_{k}": fx.keyword_flag(DESCRIPTION, w) for k, w in KEYWORDS.items()},
        "brand_in_name_score": fx.brand_match_score(BRAND, NAME),
        "has_ratings": F.col("_has_ratings") if presence_before_fill else fx.present("rating_1_count"),
        "has_brand": F.col("_has_brand") if presence_before_fill else fx.present(BRAND),
        "has_fake_returns": fx.positive("item_count_fake_returns90"),
    }
    df = df.withColumns(derived)
    drop = ["category", "category_median"] + (["_has_ratings", "_has_brand"] if presence_before_fill else [])
    return df.drop(*drop)


def fit(prepared: DataFrame, with_medians: bool = False) -> FeatureState:
    """Fits the scaler on the 48 numeric inputs and the encoder on brand, seller and category;
    with ``with_medians`` also the category medians that row-at-a-time transforms use.

    The state tables are small and checkpointed once, so applying, writing and reporting them
    never re-aggregates the prepared table.
    """
    scaler = fit_scaler(prepared, SCALED_INPUTS).checkpoint(eager=True)
    encoder = fit_target_encoder(encoder_values(prepared, ENCODED_COLUMNS), ENCODED_COLUMNS, LABEL) \
        .checkpoint(eager=True)
    if not with_medians:
        return FeatureState(scaler, encoder)
    price = F.coalesce(F.when(~F.isnan(PRICE), F.col(PRICE)), F.lit(0.0))
    priced = prepared.select(F.coalesce(F.col(CATEGORY), F.lit(MISSING)).alias("category"), price.alias("_p"))
    medians = exact_group_median(priced, "category", "_p", "category_median")
    overall = exact_group_median(priced.withColumn("_all", F.lit(1)), "_all", "_p", "m").first()
    return FeatureState(scaler, encoder, medians, overall[1] if overall else None)


def transform(prepared: DataFrame, state: FeatureState, labelled: bool, half: bool = False) -> DataFrame:
    """Scales and encodes a prepared table with ``state``; returns the feature table columns.

    ``half`` rounds the scaled and encoded values to half precision, as a table stored with
    16-bit floats holds them."""
    scaled = apply_scaler(prepared, state.scaler, SCALED_INPUTS)
    values = encoder_values(scaled, ENCODED_COLUMNS)
    encoded = apply_target_encoder(values, state.encoder, ENCODED_COLUMNS)
    cols = FEATURE_COLUMNS if labelled else UNLABELLED_FEATURE_COLUMNS
    numeric = set(SCALED_OUTPUTS + ENCODED_OUTPUTS)
    return encoded.select(*[fx.half_precision(f"`{c}`").alias(c) if half and c in numeric else F.col(f"`{c}`")
                            for c in cols])


def fit_features(listings: DataFrame, assets: DataFrame, stop_words: DataFrame | None,
                 lemmas: DataFrame | None, presence_before_fill: bool = False,
                 stable: bool = True, with_medians: bool = False,
                 half: bool = False) -> tuple[DataFrame, FeatureState]:
    """Labelled raw listings to the feature table and the fitted state.

    Statistics use the kept rows, repeated rows included. The prepared table is written once, so
    the text is cleaned once and each fitting pass reads only its own columns.
    """
    kept = filter_with_assets(listings, assets)
    prepared = derive_features(kept, stop_words, lemmas, presence_before_fill)
    if stable:
        prepared = write_once(prepared, "prepared-listings")
    state = fit(prepared, with_medians)
    return transform(prepared, state, labelled=True, half=half), state


def fit_state(listings: DataFrame, assets: DataFrame, stop_words: DataFrame | None, lemmas: DataFrame | None,
              presence_before_fill: bool = False, with_medians: bool = False) -> FeatureState:
    """The state that ``fit_features`` fits, without the feature table: only the columns that are
    scaled or encoded are written, no texts."""
    prepared = derive_features(filter_with_assets(listings, assets), stop_words, lemmas, presence_before_fill)
    return fit(write_once(prepared.select(*SCALED_INPUTS, *ENCODED_COLUMNS, LABEL), "fitting-columns"), with_medians)


def transform_features(listings: DataFrame, assets: DataFrame, state: FeatureState,
                       stop_words: DataFrame | None, lemmas: DataFrame | None,
                       presence_before_fill: bool = False, fitted_medians: bool = False,
                       half: bool = False) -> DataFrame:
    """Unlabelled raw listings to the feature table using ``state``; nothing is refitted.

    Category medians are the table's own (as the labelled side does), or with
    ``fitted_medians`` those of the state, which makes every row's output independent of the
    other rows (needed for streams).
    """
    kept = filter_with_assets(listings, assets)
    if fitted_medians:
        prepared = derive_features(kept, stop_words, lemmas, presence_before_fill,
                                   medians=state.medians, default_median=state.overall_median)
    else:
        prepared = derive_features(kept, stop_words, lemmas, presence_before_fill)
    return transform(prepared, state, labelled=False, half=half)


def write_state(state: FeatureState, folder: str) -> None:
    """Writes the state as small Parquet tables under ``folder`` (replacing earlier state)."""
    state.scaler.coalesce(1).write.mode("overwrite").parquet(f"{folder}/scaler")
    state.encoder.write.mode("overwrite").parquet(f"{folder}/encoder")
    spark = state.scaler.sparkSession
    medians = state.medians if state.medians is not None else spark.createDataFrame([], MEDIANS_SCHEMA)
    medians.write.mode("overwrite").parquet(f"{folder}/medians")
    (spark.createDataFrame([(state.medians is not None, state.overall_median)], OVERALL_SCHEMA)
     .coalesce(1).write.mode("overwrite").parquet(f"{folder}/overall_median"))


def read_state(spark: SparkSession, folder: str) -> FeatureState:
    """Reads state written by ``write_state``."""
    scaler = spark.read.schema("column string, n long, mean double, scale double").parquet(f"{folder}/scaler")
    encoder = spark.read.schema(
        "column string, value string, n long, encoded double, global_mean double").parquet(f"{folder}/encoder")
    medians = spark.read.schema(MEDIANS_SCHEMA).parquet(f"{folder}/medians")
    fitted, overall = spark.read.schema(OVERALL_SCHEMA).parquet(f"{folder}/overall_median").first()
    medians = medians if fitted else None
    return FeatureState(scaler, encoder, medians, overall)


def state_table(state: FeatureState) -> DataFrame:
    """The state as one table: scaler rows (value '', global_mean null) and encoder rows
    (mean holds the encoded value, scale null)."""
    scaler = state.scaler.select(F.lit("scaler").alias("state"), "column", F.lit("").alias("value"), "n",
                                 "mean", "scale", F.lit(None).cast("double").alias("global_mean"))
    encoder = state.encoder.select(F.lit("encoder").alias("state"), "column", "value", "n",
                                   F.col("encoded").alias("mean"), F.lit(None).cast("double").alias("scale"),
                                   "global_mean")
    return scaler.unionByName(encoder)
