"""Evaluation metrics and run-log queries on small hand-made rows."""

import datetime as dt
import math


from marketlens.functions.features import binary_cross_entropy, decide, sigmoid
from marketlens.operators import metrics as M


def test_weighted_metrics_golden(spark):
    df = spark.createDataFrame([(1, 0, -1.0), (1, 0, -2.0), (1, 0, -0.5), (1, 1, -3.0)], "run_id long, label int, logit double")
    r = M.classification_metrics(M.scored_rows(df), ["run_id"]).first()
    assert (r.accuracy, r.precision, r.recall, round(r.f1, 6)) == (0.75, 0.8125, 0.75, 0.642857)


def test_confusion_includes_zero_cells(spark):
    df = spark.createDataFrame([(1, 0, -1.0), (1, 0, float("nan")), (1, None, 2.0)], "run_id long, label int, logit double")
    rows = {(r.label, r.predicted): r.rows for r in M.confusion_counts(M.scored_rows(df), ["run_id"]).collect()}
    assert rows == {(0, 0): 1, (0, 1): 0, (1, 0): 0, (1, 1): 0}


def test_calibration_golden(spark):
    logit = lambda p: math.log(p / (1 - p))
    df = spark.createDataFrame([(1, 1, logit(0.9)), (1, 0, logit(0.9)), (1, 0, logit(0.3)), (1, 0, logit(0.3))],
                               "run_id long, label int, logit double")
    r = M.calibration_error(M.scored_rows(df), ["run_id"]).first()
    assert round(r.ece, 6) == 0.35


def test_log_loss_and_decisions_golden(spark):
    df = spark.createDataFrame([(0.0, 1), (2.0, 1), (-1000.0, 1)], "z double, y int")
    got = [round(r[0], 6) for r in df.select(binary_cross_entropy("z", "y")).collect()]
    assert got == [0.693147, 0.126928, 1000.0]
    z = spark.createDataFrame([(v,) for v in (-2.3, -0.5, 0.5, 0.6, 1.5, float("nan"))], "z double")
    rows = z.select(decide("z"), sigmoid("z")).collect()
    assert [r[0] for r in rows] == [0, 0, 1, 1, 1, 0]
    assert math.isnan(rows[-1][1])


def test_batch_weighted_and_unweighted(spark):
    rows = [(1, 0, 0, -1.0)] * 32 + [(1, 0, 1, -1.0)] * 32 + [(1, 1, 0, -1.0)] * 16
    df = spark.createDataFrame(rows, "run_id long, batch_no int, label int, logit double")
    out = {r.metric: r for r in M.batch_averaged_metrics(M.scored_rows(df), ["run_id"], "batch_no").collect()}
    assert round(out["accuracy"].weighted_mean, 6) == 0.6 and round(out["accuracy"].unweighted_mean, 6) == 0.75


def test_class_report_rounds_halves_to_even(spark):
    df = spark.createDataFrame([(1, 0, -2.3), (1, 0, -0.5), (1, 0, 0.5), (1, 1, 0.6), (1, 1, 1.5), (1, None, 7.0), (1, 1, float("nan"))],
                               "run_id long, label int, logit double")
    rows = {r["class"]: tuple(r)[2:] for r in M.class_report(df, ["run_id"]).collect()}
    assert set(rows) == {-2, 0, 1, 2}
    assert rows[-2] == (0, 1, 0, 0.0, 1.0, 0.0) and rows[1] == (2, 1, 1, 1.0, 0.5, 2 / 3)
    assert sum(r[0] for r in rows.values()) == sum(r[1] for r in rows.values()) == 5


def test_best_threshold_with_ties_and_a_single_class(spark):
    df = spark.createDataFrame([(1, 1, 3.0), (1, 1, 2.0), (1, 0, 2.0), (1, 0, 1.0), (2, 0, 1.0), (2, 0, float("nan")), (3, 1, 1.0)],
                               "run_id long, label int, logit double")
    rows = {r.run_id: tuple(r)[1:] for r in M.best_thresholds(df, "run_id").collect()}
    assert tuple(round(v, 6) for v in rows[1]) == (4, 2, 0.875, 2.0, 0.666667, 1.0, 0.8)
    assert rows[2] == (1, 0, None, None, None, None, None) and rows[3] == (1, 1, None, 1.0, 1.0, 1.0, 1.0)


def test_drift_between_two_small_tables(spark):
    from marketlens.plans.reports import feature_drift
    a = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, float("nan")), (None, None)], "x double, y double")
    b = spark.createDataFrame([(3.0, 1.0), (4.0, 2.0)], "x double, y double")
    rows = {r["column"]: tuple(r)[1:] for r in feature_drift(a, b, ["x", "y"]).collect()}
    assert rows["x"][:2] == (0.25, 0.0) and round(rows["x"][2], 6) == 0.666667
    assert rows["y"] == (1.0, 0.0, None)


def _history(spark, losses):
    rows = [(1, e + 1, v) for e, v in enumerate(losses)]
    return spark.createDataFrame(rows, "run_id long, epoch int, loss_valid double")


def test_parity_options(spark):
    from marketlens.functions.features import half_precision
    z = spark.createDataFrame([(v,) for v in (-2.3, -0.5, 0.5, 0.6, 1.5)], "z double")
    assert [r[0] for r in z.select(decide("z", round_logit=True)).collect()] == [-2, 0, 0, 1, 2]
    x = spark.createDataFrame([(0.1,), (1234.567,), (0.0,), (None,), (-3.0,)], "x double")
    import numpy as np
    got = [r[0] for r in x.select(half_precision("x")).collect()]
    assert got[:2] == [0.0999755859375, 1235.0] and got[2] == 0.0 and got[3] is None
    assert got[4] == float(np.float16(-3.0))
    vals = np.random.default_rng(3).normal(0, 50, 500)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    assert [r[0] for r in df.select(half_precision("x")).collect()] == [float(np.float16(v)) for v in vals]
