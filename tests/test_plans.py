"""Plan checks: feature building stays in the JVM, scans are pruned and filtered, and windows
over listing-sized tables are partitioned."""

import re

from marketlens.jobs import metric_jobs
from marketlens.plans import features as FP
from marketlens.plans import tables as tb

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_flow_runs_without_python(spark, small_dir):
    feats, state = FP.fit_features(tb.listings(spark, small_dir), tb.train_assets(spark, small_dir),
                                   tb.stop_words(spark, small_dir), tb.lemmas(spark, small_dir))
    test = FP.transform_features(tb.test_listings(spark, small_dir), tb.test_assets(spark, small_dir), state,
                                 tb.stop_words(spark, small_dir), tb.lemmas(spark, small_dir))
    for df in (feats, test):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan[:2000]


def test_scans_are_pruned_and_filtered(spark, small_dir):
    df = metric_jobs.metrics_by_group(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s.count(":") <= 4 for s in schemas), schemas
    assert "PushedFilters: [IsNotNull(label)" in plan or "IsNotNull(label)" in plan


def test_no_global_window_over_listings(spark, small_dir):
    feats, _ = FP.fit_features(tb.listings(spark, small_dir), tb.train_assets(spark, small_dir),
                               tb.stop_words(spark, small_dir), tb.lemmas(spark, small_dir))
    plan = _plan(feats)
    for spec in re.findall(r"Window \[[^\n]*\], \[([^\]]*)\]", plan):
        assert spec.strip(), "a window without partition columns"
