"""Jobs over the raw listing tables of a data folder. Each takes (spark, data_dir)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import features as fx
from marketlens.functions import text as tx
from marketlens.operators import assets as A
from marketlens.operators import cleaning as C
from marketlens.operators import encoders as E
from marketlens.operators import group_stats as G
from marketlens.operators import text as TX
from marketlens.plans import reports
from marketlens.plans import tables as tb
from marketlens.schema import (BRAND, CATEGORY, DESCRIPTION, ENCODED_COLUMNS, ID, KEYWORDS, LABEL, NAME,
                               NUMERIC_COLUMNS)

log = logging.getLogger(__name__)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled raw listings under the explicit schema, NaN as null."""
    return tb.listings(spark, data_dir)


def deduplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings without exact repeated rows; logs how many rows were removed."""
    out, removed = C.deduplicate_counted(tb.listings(spark, data_dir))
    log.info("deduplicate_listings removed %d rows", removed)
    return out


def fill_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.fill_sentinel(tb.listings(spark, data_dir)).select(ID, BRAND, CATEGORY, DESCRIPTION)


def fill_zero_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.fill_zero_by_name(tb.listings(spark, data_dir)).select(ID, *NUMERIC_COLUMNS)


def list_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.list_assets(tb.image_paths(spark, data_dir))


def filter_with_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.filter_with_assets(tb.listings(spark, data_dir), tb.train_assets(spark, data_dir))


def asset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    train = A.asset_coverage(tb.listings(spark, data_dir), tb.train_assets(spark, data_dir))
    test = A.asset_coverage(tb.test_listings(spark, data_dir), tb.test_assets(spark, data_dir))
    return (train.select(F.lit("train").alias("split"), "*")
            .unionByName(test.select(F.lit("test").alias("split"), "*")))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.fill_sentinel(tb.listings(spark, data_dir)).select(ID, tx.normalize_text(BRAND).alias(BRAND))


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.listings(spark, data_dir).select(ID, tx.strip_html(DESCRIPTION).alias(DESCRIPTION))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = C.fill_sentinel(tb.listings(spark, data_dir))
    return TX.remove_stopwords(filled, tb.stop_words(spark, data_dir), DESCRIPTION, "tokens").select(ID, "tokens")


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = C.fill_sentinel(tb.listings(spark, data_dir))
    tokens = TX.remove_stopwords(filled, tb.stop_words(spark, data_dir), DESCRIPTION, "tokens").select(ID, "tokens")
    return TX.lemmatize_tokens(tokens, tb.lemmas(spark, data_dir), "tokens", "lemmas").select(ID, "lemmas")


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = C.fill_sentinel(tb.listings(spark, data_dir))
    return TX.clean_columns(filled, [DESCRIPTION, NAME], tb.stop_words(spark, data_dir), tb.lemmas(spark, data_dir))


def clean_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir).select(ID, DESCRIPTION, NAME)


def concat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir).select(ID, tx.concat_text(DESCRIPTION, NAME).alias("text"))


def token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = C.fill_sentinel(tb.listings(spark, data_dir))
    return TX.token_vocabulary(filled, tb.stop_words(spark, data_dir), tb.lemmas(spark, data_dir))


def text_length_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir).select(ID, fx.name_length(NAME).alias("name_len"),
                                            fx.word_count(NAME).alias("name_word_count"))


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir).select(
        ID, *[fx.keyword_flag(DESCRIPTION, w).alias(f"has_{k}") for k, w in KEYWORDS.items()])


def brand_match_score(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, data_dir)
    return cleaned.select(ID, fx.brand_match_score(tx.normalize_text(BRAND), NAME).alias("brand_in_name_score"))


def presence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.listings(spark, data_dir).select(ID, fx.present("rating_1_count").alias("has_ratings"),
                                               fx.present(BRAND).alias("has_brand"))


def positive_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.listings(spark, data_dir).select(ID, fx.positive("item_count_fake_returns90").alias("has_fake_returns"))


def price_vs_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.price_vs_group_median(tb.listings(spark, data_dir)).select(
        ID, "category", "category_median", "price_vs_cat_median")


def approx_price_vs_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.price_vs_group_median(tb.listings(spark, data_dir), approximate=True).select(
        ID, "category", "category_median", "price_vs_cat_median")


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.fit_scaler(C.fill_zero_by_name(tb.listings(spark, data_dir)), NUMERIC_COLUMNS)


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    state = E.fit_scaler(C.fill_zero_by_name(tb.listings(spark, data_dir)), NUMERIC_COLUMNS)
    test = C.fill_zero_by_name(tb.test_listings(spark, data_dir))
    return E.apply_scaler(test, state, NUMERIC_COLUMNS, keep=[ID])


def _encoder_input(df: DataFrame) -> DataFrame:
    filled = C.fill_sentinel(df).withColumn(BRAND, tx.normalize_text(BRAND))
    return E.encoder_values(filled, ENCODED_COLUMNS)


def fit_target_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.fit_target_encoder(_encoder_input(tb.listings(spark, data_dir)), ENCODED_COLUMNS, LABEL)


def apply_target_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    state = E.fit_target_encoder(_encoder_input(tb.listings(spark, data_dir)), ENCODED_COLUMNS, LABEL)
    test = _encoder_input(tb.test_listings(spark, data_dir))
    return E.apply_target_encoder(test, state, ENCODED_COLUMNS).select(
        ID, *[f"{c}_te" for c in ENCODED_COLUMNS])


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.unseen_categories(_encoder_input(tb.listings(spark, data_dir)),
                               _encoder_input(tb.test_listings(spark, data_dir)), ENCODED_COLUMNS)


def downcast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles the numeric columns and writes the listing table cast to the chosen types."""
    from marketlens.session import new_work_dir
    raw = tb.listings(spark, data_dir)
    profile = C.profile_numeric(raw)
    profile = spark.createDataFrame(profile.collect(), profile.schema)
    C.downcast(raw, profile).write.mode("overwrite").parquet(new_work_dir(spark, "downcast"))
    return profile


def select_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column roles of the filled, derived listing table; keyword flags are reported under their
    keyword (has_копия), the name the scoring head uses. Roles follow from the columns' types alone, so
    they are taken from a table with the listings' schema and no rows."""
    from marketlens.plans.features import derive_features
    empty = spark.createDataFrame([], tb.listings(spark, data_dir).schema)
    derived = derive_features(empty, tb.stop_words(spark, data_dir), tb.lemmas(spark, data_dir))
    roles = C.select_feature_columns(derived)
    by_keyword = {f"has_{k}": f"has_{w}" for k, w in KEYWORDS.items()}
    return C.roles_table(spark, C.ColumnRoles([by_keyword.get(c, c) for c in roles.scale], roles.encode))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.class_balance(tb.listings(spark, data_dir))


def feature_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feature_label_rates(tb.listings(spark, data_dir), tb.stop_words(spark, data_dir),
                                       tb.lemmas(spark, data_dir))


def riskiest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.riskiest_listings(tb.listings(spark, data_dir), tb.train_assets(spark, data_dir))


def seller_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.seller_risk_report(tb.listings(spark, data_dir))


def duplicate_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_item_ids(tb.listings(spark, data_dir))


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_spelling_variants(tb.listings(spark, data_dir), tb.test_listings(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feature_drift(tb.listings(spark, data_dir), tb.test_listings(spark, data_dir), NUMERIC_COLUMNS)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.operators.sampling import stratified_split as split
    return split(tb.listings(spark, data_dir).select(ID, LABEL), share=0.1, seed=123).select(ID, LABEL, "part")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.operators.sampling import assign_batches as batches
    return batches(tb.listings(spark, data_dir).select(ID), 64, order=[ID]).select(ID, "batch_id")

