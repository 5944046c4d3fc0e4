"""Model jobs: classifier laws, the trainer's validation rows, encoders and augmentation."""

import os

import numpy as np
import pandas as pd

from marketlens.jobs import listing_jobs, model_jobs


def _log_loss(y, p):
    p = np.clip(p, 1e-15, 1 - 1e-15)
    return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


def test_classifier_laws(spark, small_dir):
    got = model_jobs.train_classifier(spark, small_dir).toPandas()
    assert np.isfinite(got.probability).all() and got.probability.between(0, 1).all()
    split = listing_jobs.stratified_split(spark, small_dir).toPandas()
    train_rate = split[split.part == "train"].resolution.mean()
    assert _log_loss(got.label.values, got.probability.values) < _log_loss(got.label.values, np.full(len(got), train_rate))


def test_build_examples_shapes(spark, small_dir):
    rows = model_jobs.build_examples(spark, small_dir).limit(3).collect()
    for r in rows:
        assert len(r.image) == 3 * 384 * 384 and len(r.input_ids) == 512 and len(r.attention_mask) == 512
        assert len(r.tabular) == 52 and r.label in (0.0, 1.0)
        assert np.isfinite(np.asarray(r.image, dtype=np.float32)).all()
