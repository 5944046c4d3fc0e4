"""Listing sources and the asset filter's fallbacks."""

import os
import tempfile

from pyspark.sql import functions as F

from marketlens.operators.assets import asset_coverage, filter_with_assets, list_assets
from marketlens.sources.listings import clean_nans, read_listings


def _canon(rows):
    return sorted((tuple(v for v in r) for r in rows), key=repr)


def test_csv_listings_in_cyrillic_folder_match_parquet(spark, small_dir):
    parquet = read_listings(spark, os.path.join(small_dir, "listings.parquet"))
    folder = os.path.join(tempfile.mkdtemp(prefix="listings-"), "подделки", "train.csv")
    (parquet.write.option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").csv(folder))
    back = read_listings(spark, folder, labelled=True, fmt="csv")
    assert back.schema == parquet.schema
    text = ["id", "brand_name", "name_rus", "description", "CommercialTypeName4"]
    # empty strings and nulls share one spelling in this CSV; compare the rest exactly
    a = parquet.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in text]).collect()
    b = back.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in text]).collect()
    assert _canon(a) == _canon(b)
    nums = [c for c in parquet.columns if c not in text[1:]]
    assert _canon(parquet.select(*nums).collect()) == _canon(back.select(*nums).collect())


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(1, float("nan"), "x"), (2, 3.0, "")], "id long, PriceDiscounted double, s string")
    got = {r.id: (r.PriceDiscounted, r.s) for r in clean_nans(df).collect()}
    assert got == {1: (None, "x"), 2: (3.0, "")}


def test_asset_filter_fallbacks(spark):
    listings = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4)], "id long, ItemID long")
    files = spark.createDataFrame([("file:/x/imgs/1.png",), ("file:/x/imgs/2.jpg",), ("file:/x/imgs/3.png",),
                                   ("file:/x/imgs/._4.png",)], "path string")
    assets = list_assets(files).select("asset_id")
    assert sorted(r.id for r in filter_with_assets(listings, assets).collect()) == [1, 2, 3]
    empty = assets.limit(0)
    assert filter_with_assets(listings, empty).count() == 4
    cov = asset_coverage(listings, empty).first()
    assert (cov.rows_before, cov.rows_removed, cov.rows_kept) == (4, 0, 4)
    cov = asset_coverage(listings, assets).first()
    assert (cov.rows_before, cov.rows_removed, cov.rows_kept) == (4, 1, 3)


def test_folder_listing_through_binary_file_source(spark):
    from marketlens.operators.assets import folder_assets, list_folder
    root = os.path.join(tempfile.mkdtemp(prefix="assets-"), "витрина", "train_images")
    os.makedirs(root)
    # made-up image files for the test; their bytes do not matter to the listing
    for name in ("1.png", "2.jpg", "3.PNG", "Thumbs.db"):
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(b"x")
    files = list_folder(spark, root)
    got = sorted(r.asset_id for r in folder_assets(files, "file:" + root).collect())
    assert got == ["1", "2", "3", "Thumbs"]
