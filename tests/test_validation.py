"""Cross-validation on made-up listings: folds, what each model may know, and labels that stay out of their fold."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.plans import validation as VA
from marketlens.schema import BRAND, CATEGORY, ID, LABEL, SCALED_INPUTS, SELLER
from marketlens.session import new_work_dir


@pytest.fixture(scope="module")
def prepared(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(230):
        label = int(rng.random() < (0.6 if i % 7 == 0 else 0.15))
        x = rng.normal(size=len(SCALED_INPUTS)) + label
        x[0] = 5.0
        rows.append((i, label, f"b{i % 7}", i % 11, None if i % 13 == 0 else f"c{i % 3}", *[None if j == 9 and i % 4 == 0 else float(v) for j, v in enumerate(x)]))
    rows += rows[:5]
    schema = f"{ID} long, {LABEL} int, {BRAND} string, {SELLER} long, {CATEGORY} string, " + ", ".join(f"`{c}` double" for c in SCALED_INPUTS)
    return spark.createDataFrame(rows, schema)


def scores(prepared, folds=4):
    out = new_work_dir(prepared.sparkSession, "validation-test")
    return VA.cross_validate(prepared, out, folds=folds).toPandas(), prepared.sparkSession.read.parquet(f"{out}/fold_metrics")


def test_every_row_is_scored_without_its_own_label(spark, prepared):
    before, metrics = scores(prepared)
    assert len(before) == 235 and before.probability.between(0, 1).all() and metrics.count() == 4
    ids = before.drop_duplicates(["id", "fold"])
    assert len(ids) == 230 and np.ptp(ids.fold.value_counts()) <= 1
    loss = -np.log(np.where(before.resolution == 1, before.probability, 1 - before.probability)).mean()
    rate = before.resolution.mean()
    assert loss < -(rate * np.log(rate) + (1 - rate) * np.log(1 - rate))
    changed = 17
    after, _ = scores(prepared.withColumn(LABEL, F.when(F.col(ID) == changed, 1 - F.col(LABEL)).otherwise(F.col(LABEL))))
    both = before.drop_duplicates("id").merge(after.drop_duplicates("id"), on=["id", "fold"])
    own = both.fold == both.fold[both.id == changed].iloc[0]
    moved = (both.probability_x - both.probability_y).abs()
    assert len(both) == 230 and moved[own].max() < 1e-6 < moved[~own].max()


def test_statistics_without_a_fold_equal_those_of_the_other_rows(spark, prepared):
    df = prepared.join(VA.assign_folds(prepared, 3), ID).cache()
    frame, columns = df.toPandas(), SCALED_INPUTS
    means, deviations = VA.moments_without_fold(df, columns, 3)
    encodings = {(r.column, r.value): r.encoded for r in VA.encodings_without_fold(df, [BRAND], 3).collect()}
    for k in (1, 2, 3):
        rest = frame[frame.fold != k]
        assert np.allclose(means[k - 1], rest[columns].mean())
        assert np.allclose(deviations[k - 1][1:], rest[columns].std(ddof=0)[1:]) and deviations[k - 1][0] == 1
        for brand, values in rest.groupby(BRAND)[LABEL]:
            assert np.isclose(encodings[(BRAND, brand)][k - 1], (values.sum() + 20 * rest[LABEL].mean()) / (len(values) + 20))


def test_no_listings_give_no_rows(prepared):
    assert VA.cross_validate(prepared.limit(0), new_work_dir(prepared.sparkSession, "validation-test")).count() == 0
