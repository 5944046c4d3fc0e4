"""Medians, scaling, target encoding, type narrowing, splits and skew-safe joins."""

import math

import pandas as pd
from pyspark.sql import functions as F

from marketlens.operators import joins as J
from marketlens.operators.cleaning import fill_zero_by_name, profile_numeric
from marketlens.operators.encoders import apply_scaler, apply_target_encoder, fit_scaler, fit_target_encoder
from marketlens.operators.group_stats import exact_group_median, price_vs_group_median


def test_price_vs_median_golden(spark):
    df = spark.createDataFrame([(1, "a", 10.0), (2, "a", 20.0), (3, "a", 30.0), (4, "a", None)],
                               "id long, CommercialTypeName4 string, PriceDiscounted double")
    out = price_vs_group_median(fill_zero_by_name(df)).orderBy("id").collect()
    assert [r.category_median for r in out] == [15.0] * 4
    assert [round(r.price_vs_cat_median, 6) for r in out] == [0.625, 1.25, 1.875, 0.0]


def test_exact_median_matches_pandas_under_skew(spark):
    rows = [("hot", float(i % 997)) for i in range(5000)] + [("hot", None)] * 3
    rows += [("b", 1.0), ("b", 2.0), ("c", 5.0), ("d", 2.0), ("d", 2.0), ("d", 9.0), ("d", 10.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    for parts in (1, 7):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        got = {r.g: r.median for r in exact_group_median(df, "g", "v").collect()}
        expect = pd.DataFrame(rows, columns=["g", "v"]).groupby("g")["v"].median().to_dict()
        assert got == expect
    spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_scaler_golden(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0), (None, 5.0)], "x double, c double")
    state = fit_scaler(df, ["x", "c"])
    s = {r.column: r for r in state.collect()}
    assert s["x"].n == 4 and s["x"].mean == 4.0 and round(s["x"].scale, 6) == 3.535534
    assert s["c"].scale == 1.0
    out = apply_scaler(df, state, ["x", "c"]).collect()
    assert out[4].x_scaled is None
    assert all(r.c_scaled == 0.0 for r in out)


def test_scaled_columns_have_zero_mean_unit_deviation(spark):
    df = spark.createDataFrame([(float(i * i % 17),) for i in range(200)], "x double")
    out = apply_scaler(df, fit_scaler(df, ["x"]), ["x"])
    m, s = out.agg(F.avg("x_scaled"), F.stddev_pop("x_scaled")).first()
    assert abs(m) < 1e-9 and abs(s - 1) < 1e-9


def test_target_encoder_golden(spark):
    train = spark.createDataFrame([("a", 1), ("a", 1), ("a", 0), ("b", 0), ("b", 0)], "brand_name string, resolution int")
    state = fit_target_encoder(train, ["brand_name"], "resolution")
    enc = {r.value: round(r.encoded, 6) for r in state.collect()}
    assert enc == {"a": 0.434783, "b": 0.363636}
    test = spark.createDataFrame([("a",), ("c",), (None,)], "brand_name string")
    got = [round(r.brand_name_te, 6) for r in apply_target_encoder(test, state, ["brand_name"]).collect()]
    assert sorted(got) == sorted([0.434783, 0.4, 0.4])


def test_encoder_raises_on_missing_column(spark):
    train = spark.createDataFrame([("a", 1)], "brand_name string, resolution int")
    state = fit_target_encoder(train, ["brand_name"], "resolution")
    test = spark.createDataFrame([("a", "s")], "brand_name string, SellerID string")
    try:
        apply_target_encoder(test, state, ["brand_name", "SellerID"])
    except ValueError:
        return
    raise AssertionError("expected a missing-column error")


def test_downcast_profile_golden(spark):
    df = spark.createDataFrame([(0, 0, -128, 0.1), (126, 127, 0, 1e39)], "a long, b long, c long, d double")
    got = {r.column: r.target_type for r in profile_numeric(df).collect()}
    assert got == {"a": "byte", "b": "short", "c": "short", "d": "double"}


def test_lookup_join_hot_path_matches_broadcast(spark):
    fact = spark.createDataFrame([("hot", i) for i in range(300)] + [("k%d" % i, i) for i in range(50)]
                                 + [("none", 1)], "k string, v int")
    lookup = spark.createDataFrame([("hot", 1.5)] + [("k%d" % i, float(i)) for i in range(50)], "k string, e double")
    a = sorted(map(tuple, J.lookup_join(fact, lookup, "k").collect()), key=str)
    b = sorted(map(tuple, J.lookup_join(fact, lookup, "k", broadcast_bytes=0, hot_share=0.1).collect()), key=str)
    assert a == b and len(a) == 351


def test_deduplicate_counted_treats_nulls_as_equal(spark):
    from marketlens.operators.cleaning import deduplicate_counted
    from marketlens.sources.listings import clean_nans
    df = clean_nans(spark.createDataFrame([(1, None, float("nan")), (1, None, None), (1, "a", 2.0), (2, "a", 2.0)],
                                          "id long, s string, x double"))
    out, removed = deduplicate_counted(df)
    assert removed == 1 and out.count() == 3
