"""Column names, roles and the explicit schema of raw listing tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 37 numeric activity, rating, price and age columns of a raw listing, in file order.
NUMERIC_COLUMNS: list[str] = [
    "rating_1_count", "rating_2_count", "rating_3_count", "rating_4_count", "rating_5_count",
    "comments_published_count", "photos_published_count", "videos_published_count",
    "PriceDiscounted", "item_time_alive",
    "item_count_fake_returns7", "item_count_fake_returns30", "item_count_fake_returns90",
    "item_count_sales7", "item_count_sales30", "item_count_sales90",
    "item_count_returns7", "item_count_returns30", "item_count_returns90",
    "GmvTotal7", "GmvTotal30", "GmvTotal90",
    "ExemplarAcceptedCountTotal7", "ExemplarAcceptedCountTotal30", "ExemplarAcceptedCountTotal90",
    "OrderAcceptedCountTotal7", "OrderAcceptedCountTotal30", "OrderAcceptedCountTotal90",
    "ExemplarReturnedCountTotal7", "ExemplarReturnedCountTotal30", "ExemplarReturnedCountTotal90",
    "ExemplarReturnedValueTotal7", "ExemplarReturnedValueTotal30", "ExemplarReturnedValueTotal90",
    "ItemVarietyCount", "ItemAvailableCount", "seller_time_alive",
]

KEY_COLUMNS: list[str] = ["id", "ItemID", "SellerID"]
TEXT_COLUMNS: list[str] = ["brand_name", "name_rus", "description", "CommercialTypeName4"]
LABEL = "resolution"
ID = "id"
ITEM_ID = "ItemID"
SELLER = "SellerID"
BRAND = "brand_name"
NAME = "name_rus"
DESCRIPTION = "description"
CATEGORY = "CommercialTypeName4"
PRICE = "PriceDiscounted"

# Placeholder that missing brand, category and description take so they form their own category.
MISSING = "__MISSING__"

# Name fragments that mark a numeric column as zero-fillable (case-sensitive substrings).
ZERO_FILL_MARKERS: tuple[str, ...] = ("rating", "count", "Count", "Gmv", "Exemplar", "Order")

# Keywords of the description flags: flag suffix -> keyword (copy, replica, analogue, compatible).
KEYWORDS: dict[str, str] = {
    "kopiya": "копия",
    "replika": "реплика",
    "analog": "аналог",
    "sovmestimyy": "совместимый",
}

# Derived feature columns, in the order they join the scaled feature block.
DERIVED_COLUMNS: list[str] = (
    ["price_vs_cat_median", "name_len", "name_word_count"]
    + [f"has_{k}" for k in KEYWORDS]
    + ["brand_in_name_score", "has_ratings", "has_brand", "has_fake_returns"]
)

SCALED_INPUTS: list[str] = NUMERIC_COLUMNS + DERIVED_COLUMNS
ENCODED_COLUMNS: list[str] = [BRAND, SELLER, CATEGORY]
SCALED_OUTPUTS: list[str] = [f"{c}_scaled" for c in SCALED_INPUTS]
ENCODED_OUTPUTS: list[str] = [f"{c}_te" for c in ENCODED_COLUMNS]

# Leading columns of the feature table; the label is absent for unlabelled listings.
FEATURE_HEAD: list[str] = [ID, NAME, ITEM_ID, LABEL, DESCRIPTION]
FEATURE_COLUMNS: list[str] = FEATURE_HEAD + SCALED_OUTPUTS + ENCODED_OUTPUTS
UNLABELLED_FEATURE_COLUMNS: list[str] = [c for c in FEATURE_COLUMNS if c != LABEL]

# Model input order of the tabular vector: raw ItemID, the scaled block, then the encodings.
VECTOR_COLUMNS: list[str] = [ITEM_ID] + SCALED_OUTPUTS + ENCODED_OUTPUTS


def listing_schema(labelled: bool = True) -> T.StructType:
    """Explicit schema of a raw listing table (45 columns, 44 without the label)."""
    fields = [
        T.StructField(ID, T.LongType()),
        T.StructField(ITEM_ID, T.LongType()),
        T.StructField(SELLER, T.LongType()),
        T.StructField(BRAND, T.StringType()),
        T.StructField(NAME, T.StringType()),
        T.StructField(DESCRIPTION, T.StringType()),
        T.StructField(CATEGORY, T.StringType()),
    ]
    fields += [T.StructField(c, T.DoubleType()) for c in NUMERIC_COLUMNS]
    if labelled:
        fields.append(T.StructField(LABEL, T.IntegerType()))
    return T.StructType(fields)


LISTING_COLUMNS: list[str] = listing_schema(True).fieldNames()


def feature_schema(labelled: bool = True) -> T.StructType:
    """Schema of the feature table written by the feature jobs."""
    fields = [
        T.StructField(ID, T.LongType()),
        T.StructField(NAME, T.StringType()),
        T.StructField(ITEM_ID, T.LongType()),
    ]
    if labelled:
        fields.append(T.StructField(LABEL, T.IntegerType()))
    fields.append(T.StructField(DESCRIPTION, T.StringType()))
    fields += [T.StructField(c, T.DoubleType()) for c in SCALED_OUTPUTS + ENCODED_OUTPUTS]
    return T.StructType(fields)


RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("step", T.LongType()),
    T.StructField("phase", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])

ORDER_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField(ITEM_ID, T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("units", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("ts", T.TimestampType()),
])

RUN_METRICS: tuple[str, ...] = ("loss", "accuracy", "precision", "recall", "f1")
RUN_PHASES: tuple[str, ...] = ("train", "valid")
