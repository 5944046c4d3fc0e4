"""Streams over files that arrive in two rounds, with a stop and restart in between, end with
exactly the rows a batch run over all files gives."""

import os
import re
import tempfile
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.jobs import stream_jobs
from marketlens.plans import features as FP
from marketlens.plans import tables as tb
from marketlens.schema import UNLABELLED_FEATURE_COLUMNS
from marketlens.streaming import listings as SL
from marketlens.streaming import runs as SR


def _split_files(src: str, folder: str, parts: int) -> list[str]:
    df = pd.read_parquet(src)
    names = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        df.iloc[i::parts].to_parquet(path, index=False)
        names.append(path)
    return names


def _canon(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


def test_feature_stream_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-test-")
    incoming, staged = os.path.join(work, "in"), os.path.join(work, "staged")
    os.makedirs(incoming)
    os.makedirs(staged)
    parts = _split_files(os.path.join(small_dir, "test_listings.parquet"), staged, 3)
    listings, assets = tb.listings(spark, small_dir), tb.train_assets(spark, small_dir)
    stop, lem = tb.stop_words(spark, small_dir), tb.lemmas(spark, small_dir)
    _, state = FP.fit_features(listings, assets, stop, lem, with_medians=True)
    test_assets = tb.test_assets(spark, small_dir)

    def run_once():
        stream = SL.read_listing_stream(spark, incoming, files_per_trigger=1)
        features = SL.feature_stream(stream, test_assets, state, stop, lem)
        SL.append_to_table(features, os.path.join(work, "out"), os.path.join(work, "cp")).awaitTermination()

    for p in parts[:2]:
        os.rename(p, os.path.join(incoming, os.path.basename(p)))
    run_once()
    os.rename(parts[2], os.path.join(incoming, os.path.basename(parts[2])))
    run_once()
    got = spark.read.parquet(os.path.join(work, "out")).select(*UNLABELLED_FEATURE_COLUMNS).collect()
    batch = FP.transform_features(tb.test_listings(spark, small_dir), test_assets, state, stop, lem,
                                  fitted_medians=True).collect()
    assert _canon(got) == _canon(batch)


@pytest.mark.parametrize("job, table", [
    ("stream_running_metrics", "run_metrics"),
    ("stream_item_activity", "order_events"),
    ("stream_score_listings", "test_listings"),
    ("stream_transform_listings", "test_listings"),
])
def test_small_files_share_a_batch(spark, small_dir, tmp_path, job, table):
    for name in os.listdir(small_dir):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(small_dir, name), tmp_path / name)
    os.makedirs(tmp_path / f"{table}.parquet")
    _split_files(os.path.join(small_dir, f"{table}.parquet"), str(tmp_path / f"{table}.parquet"), 3)
    written = getattr(stream_jobs, job)(spark, str(tmp_path)).inputFiles()[0]
    work = re.match(r"file:/*(/.*/stream_[a-z]+-[0-9a-f]+)/", written)[1]
    assert [n for n in os.listdir(f"{work}/checkpoint/commits") if n.isdigit()] == ["0"]


def test_run_summary_batch_rewrites_only_touched_blocks(spark):
    work = tempfile.mkdtemp(prefix="stream-blocks-test-")
    incoming, out = os.path.join(work, "in"), os.path.join(work, "out")
    schema = "run_id long, epoch int, step long, phase string, metric string, value double, n long, ts timestamp"
    steps = [(1, 1, s, "train", "loss", float(s % 7), 64, datetime(2026, 1, 5)) for s in range(5_000)]
    # step 4,200 is logged again with a later time, step 4,201 with an earlier one, step 4,202 loses its value
    again = [(1, 1, 4_200, "train", "loss", 1e9, 64, datetime(2026, 1, 6)),
             (1, 1, 4_201, "train", "loss", 5e9, 64, datetime(2026, 1, 4)),
             (1, 1, 4_202, "train", "loss", None, 64, datetime(2026, 1, 6))]
    for rows in (steps, again):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(incoming)
        SR.maintain_summaries(SR.read_log_stream(spark, incoming), out, os.path.join(work, "cp")).awaitTermination()
    written = {r["batch"]: r["count"] for r in spark.read.parquet(out).groupBy("batch").count().collect()}
    assert written == {0: 5, 1: 1}
    values = [float(s % 7) for s in range(5_000) if s not in (4_200, 4_202)] + [1e9]
    (row,) = SR.read_summaries(spark, out).collect()
    assert abs(row["loss_train"] - sum(values) / len(values)) < 1e-6
    assert row["loss_valid"] is None and row["latest"]
