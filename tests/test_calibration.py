"""Calibrated scores and the reasons behind them."""

import random

from pyspark.sql import functions as F

from marketlens.operators.calibration import calibrate
from marketlens.operators.scoring import linear_logit, main_reasons

SCORES = "run_id long, id long, logit double, label int"


def test_known_case(spark):
    rows = [(1, 1, 1.0, 0), (1, 2, 2.0, 1), (1, 3, 3.0, 0), (1, 4, 4.0, 1), (1, 5, 2.7, None), (1, 6, -9.0, None), (2, 7, 1.0, None), (1, 8, float("nan"), 1)]
    got = {r["id"]: r["calibrated"] for r in calibrate(spark.createDataFrame(rows, SCORES), "run_id").collect()}
    assert got == {1: 0.0, 2: 0.5, 3: 0.5, 4: 1.0, 5: 0.5, 6: 0.0, 7: None}


def test_calibrated_scores_rise_and_keep_the_mean(spark):
    rng = random.Random(3)
    rows = [(int(i % 10 == 0), i, float(z := rng.randint(-40, 40)) / 8, int(rng.random() < (z + 50) / 100)) for i in range(3000)]
    got = calibrate(spark.createDataFrame(rows, SCORES), "run_id").toPandas()
    assert len(got) == len(rows)
    for _, run in got.groupby("run_id"):
        run = run.sort_values("logit")
        assert run["calibrated"].is_monotonic_increasing
        assert abs(run["calibrated"].mean() - run["label"].mean()) < 1e-9


def test_main_reasons(spark):
    weights = spark.createDataFrame([("intercept", -1.0), ("b", 2.0), ("a", 1.0), ("c", 1.0), ("d", -1.0), ("has_копия_scaled", 3.0)], "feature string, weight double")
    df = spark.createDataFrame([(1, 2.0, 1.0, 2.0, -5.0, 0.5), (1, 2.0, 1.0, 2.0, -5.0, 0.5), (2, None, 0.0, -1.0, 1.0, 1.0), (3, -1.0, 0.0, 0.0, 0.0, None)],
                               "id long, a double, b double, c double, d double, has_kopiya_scaled double")
    got = [tuple(r) for r in main_reasons(df, weights).orderBy("id", "rank").collect()]
    logits = {r["id"]: r["logit"] for r in linear_logit(df, weights).collect()}
    assert got == [(1, 1, "d", -5.0, 5.0, logits[1]), (1, 2, "a", 2.0, 2.0, logits[1]), (1, 3, "b", 1.0, 2.0, logits[1]),
                   (2, 1, "has_копия_scaled", 1.0, 3.0, logits[2])]
