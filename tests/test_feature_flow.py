"""The feature fit and transform flow against a direct pandas computation, and the approximate
median's rank guarantee."""

import os
import re
import tempfile

import numpy as np
import pandas as pd
import pytest

from marketlens.jobs import feature_jobs, listing_jobs
from marketlens.schema import FEATURE_COLUMNS, KEYWORDS, NUMERIC_COLUMNS


def _norm(x):
    if not isinstance(x, str):
        return ""
    return re.sub(r"[^a-zа-яё0-9]+", " ", x.lower()).strip()


def _clean(x, stops, lemmas):
    if not isinstance(x, str):
        return ""
    x = re.sub(r"&[a-zA-Z0-9#]+;", " ", re.sub(r"<[^>]+>", " ", x))
    return " ".join(lemmas.get(w, w) for w in _norm(x).split(" ") if w and w not in stops)


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _brand_score(brand, name):
    if not brand:
        return -1.0
    if brand in name:
        return 1.0
    words = [w for w in name.split(" ") if w]
    return 0.5 if words and min(_lev(brand, w) for w in words) <= 2 else 0.0


INPUTS = NUMERIC_COLUMNS + ["price_vs_cat_median", "name_len", "name_word_count"] + \
    [f"has_{k}" for k in KEYWORDS] + ["brand_in_name_score", "has_ratings", "has_brand", "has_fake_returns"]


def prepared(folder, table="listings", split="train"):
    raw = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
    files = pd.read_parquet(os.path.join(folder, "image_files.parquet"), columns=["path"])
    stops = set(pd.read_parquet(os.path.join(folder, "stop_words.parquet"))["word"])
    lem = pd.read_parquet(os.path.join(folder, "lemmas.parquet"))
    lemmas = dict(zip(lem["token"], lem["lemma"]))
    train = files[files.path.str.contains(f"/{split}_images/")].path.str.extract(r"([^/]*)$")[0]
    stems = set(train.str.replace(r"(?<=.)\.[^.]*$", "", regex=True))
    df = raw[raw.ItemID.astype(str).isin(stems)].copy() if stems else raw.copy()
    for c in ["brand_name", "CommercialTypeName4", "description"]:
        df[c] = df[c].where(df[c].notna(), "__MISSING__")
    for c in NUMERIC_COLUMNS:
        if c not in ("item_time_alive", "seller_time_alive"):
            df[c] = df[c].fillna(0.0)
    df["description"] = [_clean(x, stops, lemmas) for x in df.description]
    df["name_rus"] = [_clean(x, stops, lemmas) for x in df.name_rus]
    df["brand_name"] = [_norm(x) for x in df.brand_name]
    med = df.groupby("CommercialTypeName4")["PriceDiscounted"].transform("median")
    df["price_vs_cat_median"] = df.PriceDiscounted / (med + 1)
    df["name_len"] = df.name_rus.str.len()
    df["name_word_count"] = [len([w for w in n.split(" ") if w]) for n in df.name_rus]
    for k, w in KEYWORDS.items():
        df[f"has_{k}"] = df.description.str.lower().str.contains(w, regex=False).astype(int)
    df["brand_in_name_score"] = [_brand_score(b, n) for b, n in zip(df.brand_name, df.name_rus)]
    df["has_ratings"] = df.rating_1_count.notna().astype(int)
    df["has_brand"] = df.brand_name.notna().astype(int)
    df["has_fake_returns"] = (df.item_count_fake_returns90.fillna(0) > 0).astype(int)
    df["SellerID"] = df.SellerID.map(lambda v: "__MISSING__" if pd.isna(v) else str(int(v)))
    return df


def fitted_state(df):
    scale = {}
    for c in INPUTS:
        x = df[c].astype(float)
        sd = x.std(ddof=0)
        scale[c] = (x.mean(), 1.0 if (x.count() == 0 or x.min() == x.max() or sd == 0) else sd)
    g = df.resolution.mean()
    enc = {}
    for c in ["brand_name", "SellerID", "CommercialTypeName4"]:
        stats = df.groupby(c)["resolution"].agg(["sum", "count"])
        enc[c] = (stats["sum"] + 20 * g) / (stats["count"] + 20)
    return scale, enc, g


def apply_state(df, state, columns):
    scale, enc, g = state
    out = {f"{c}_scaled": (df[c].astype(float) - m) / sd for c, (m, sd) in scale.items()}
    out.update({f"{c}_te": df[c].map(e).fillna(g) for c, e in enc.items()})
    df = pd.concat([df, pd.DataFrame(out, index=df.index)], axis=1)
    return df[columns]


def expected_features(folder):
    df = prepared(folder)
    return apply_state(df, fitted_state(df), FEATURE_COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fit_features_matches_pandas(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    got = feature_jobs.fit_features(spark, path).toPandas()
    exp = expected_features(path)
    assert len(got) == len(exp)
    key = ["id", "name_rus", "description", "PriceDiscounted_scaled"]
    got = got.sort_values(key).reset_index(drop=True)
    exp = exp.sort_values(key).reset_index(drop=True)
    for c in FEATURE_COLUMNS:
        if got[c].dtype.kind == "f" or exp[c].dtype.kind == "f":
            assert np.allclose(got[c].astype(float), exp[c].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            assert (got[c].values == exp[c].values).all(), c


def test_approx_median_rank_bound(spark, small_dir):
    out = listing_jobs.approx_price_vs_group_median(spark, small_dir)
    raw = pd.read_parquet(os.path.join(small_dir, "listings.parquet"))
    raw["category"] = raw.CommercialTypeName4.fillna("__MISSING__")
    raw["price"] = raw.PriceDiscounted.fillna(0.0)
    medians = {r.category: r.category_median for r in out.select("category", "category_median").distinct().collect()}
    for cat, prices in raw.groupby("category")["price"]:
        v, n = medians[cat], len(prices)
        assert (prices < v).sum() <= 0.51 * n and (prices > v).sum() <= 0.51 * n
        assert v in set(prices)


def _compare(got, exp, columns):
    assert len(got) == len(exp)
    key = ["id", "name_rus", "description"]
    got = got.sort_values(key).reset_index(drop=True)
    exp = exp.sort_values(key).reset_index(drop=True)
    for c in columns:
        if got[c].dtype.kind == "f" or exp[c].dtype.kind == "f":
            assert np.allclose(got[c].astype(float), exp[c].astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            assert (got[c].values == exp[c].values).all(), c


def test_transform_features_matches_pandas(spark, small_dir):
    from marketlens.schema import UNLABELLED_FEATURE_COLUMNS
    state = fitted_state(prepared(small_dir))
    exp = apply_state(prepared(small_dir, "test_listings", "test"), state, UNLABELLED_FEATURE_COLUMNS)
    got = feature_jobs.transform_features(spark, small_dir).toPandas()
    _compare(got, exp, UNLABELLED_FEATURE_COLUMNS)


def test_feature_csv_round_trip(spark, small_dir):
    written = feature_jobs.fit_features(spark, small_dir).toPandas()
    back = feature_jobs.write_features(spark, small_dir).toPandas()
    _compare(back, written, FEATURE_COLUMNS)
    assert back.description.notna().all() and back.name_rus.notna().all()


def test_feature_label_rates_matches_pandas(spark, small_dir):
    df = prepared(small_dir)
    raw = pd.read_parquet(os.path.join(small_dir, "listings.parquet"))
    full = prepared_all(small_dir)
    feats = {f"has_{w}": full[f"has_{k}"] for k, w in KEYWORDS.items()}
    feats.update({"brand_in_name_score": full.brand_in_name_score, "has_fake_returns": full.has_fake_returns})
    expected = {}
    for name, values in feats.items():
        for v, grp in full.groupby(values.astype(float)):
            expected[(name, float(v))] = (len(grp), int((grp.resolution == 1).sum()))
    got = {(r.feature, r.value): (r.rows, r.positives) for r in listing_jobs.feature_label_rates(spark, small_dir).collect()}
    assert got == expected and len(raw) == len(full) and len(df) <= len(full)


def prepared_all(folder):
    """The prepared listing table without the image filter."""
    files_dir = tempfile.mkdtemp(prefix="no-images-")
    for name in ("listings", "stop_words", "lemmas"):
        os.symlink(os.path.join(folder, f"{name}.parquet"), os.path.join(files_dir, f"{name}.parquet"))
    pd.DataFrame({"path": pd.Series([], dtype=str)}).to_parquet(os.path.join(files_dir, "image_files.parquet"))
    return prepared(files_dir)


def test_downcast_profile_matches_pandas(spark, small_dir):
    raw = pd.read_parquet(os.path.join(small_dir, "listings.parquet"))
    got = {r.column: (r.min, r.max, r.target_type) for r in listing_jobs.downcast_numeric(spark, small_dir).collect()}
    bounds = [("byte", -128, 127), ("short", -32768, 32767), ("int", -2 ** 31, 2 ** 31 - 1), ("long", -2 ** 63, 2 ** 63 - 1)]
    for c in ["id", "ItemID", "SellerID", "resolution"] + NUMERIC_COLUMNS:
        x = raw[c].dropna()
        if c in NUMERIC_COLUMNS:
            x = x[~np.isnan(x.astype(float))]
            kind = "float" if len(x) and x.min() > -3.4028234663852886e38 and x.max() < 3.4028234663852886e38 else "double"
        else:
            kind = next((n for n, lo, hi in bounds if x.min() > lo and x.max() < hi), "long")
        assert got[c][2] == kind, c
        assert (got[c][0], got[c][1]) == (float(x.min()), float(x.max())), c


def test_state_round_trip_matches_pandas(spark, small_dir):
    scale, enc, g = fitted_state(prepared(small_dir))
    rows = feature_jobs.save_load_state(spark, small_dir).collect()
    scaler = {r.column: r for r in rows if r.state == "scaler"}
    encoder = {(r.column, r.value): r for r in rows if r.state == "encoder"}
    assert set(scaler) == set(INPUTS)
    for c, (m, sd) in scale.items():
        assert np.isclose(scaler[c].mean, m, rtol=1e-12, atol=1e-12) and np.isclose(scaler[c].scale, sd, rtol=1e-12)
        assert scaler[c].value == "" and scaler[c].global_mean is None
    assert len(encoder) == sum(len(e) for e in enc.values())
    for c, e in enc.items():
        for v, x in e.items():
            r = encoder[(c, v)]
            assert np.isclose(r.mean, x, rtol=1e-12) and r.scale is None and np.isclose(r.global_mean, g)


def test_predictions_match_pandas(spark, small_dir):
    from marketlens.schema import UNLABELLED_FEATURE_COLUMNS
    state = fitted_state(prepared(small_dir))
    feats = apply_state(prepared(small_dir, "test_listings", "test"), state, UNLABELLED_FEATURE_COLUMNS)
    head = pd.read_parquet(os.path.join(small_dir, "head_weights.parquet"))
    alias = {f"has_{w}": f"has_{k}" for k, w in KEYWORDS.items()}
    logit = pd.Series(0.0, index=feats.index)
    for name, w in zip(head.feature, head.weight):
        if name == "intercept":
            logit += w
            continue
        col = next((lat + name[len(cyr):] for cyr, lat in alias.items() if name.startswith(cyr)), name)
        logit += w * feats[col].fillna(0.0)
    expected = sorted(zip(feats.id, logit.round(9)))
    got = feature_jobs.predict_listings(spark, small_dir).collect()
    assert sorted((r.id, round(r.logit, 9)) for r in got) == expected
    for r in got:
        assert r.predicted == int(r.logit > 0) and np.isclose(r.probability, 1 / (1 + np.exp(-r.logit)))


def test_column_roles(spark, small_dir):
    from marketlens.jobs.listing_jobs import select_feature_columns
    from marketlens.schema import NUMERIC_COLUMNS
    rows = sorted((r.role, r.position, r["column"]) for r in select_feature_columns(spark, small_dir).collect())
    derived = ["price_vs_cat_median", "name_len", "name_word_count", "has_копия", "has_реплика", "has_аналог", "has_совместимый",
               "brand_in_name_score", "has_ratings", "has_brand", "has_fake_returns"]
    expected = [("encode", i + 1, c) for i, c in enumerate(("brand_name", "SellerID", "CommercialTypeName4"))]
    assert rows == expected + [("scale", i + 1, c) for i, c in enumerate(NUMERIC_COLUMNS + derived)]
