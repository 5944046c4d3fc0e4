"""Scores of a month come from earlier months only."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from marketlens.operators.orders import ACTIVITY_COLUMNS
from marketlens.plans.backtest import backtest
from marketlens.session import new_work_dir

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_labels_reach_later_months_only(spark):
    # decisions made up for the test: listings with many fake returns are mostly counterfeits; January has none
    rng = random.Random(5)
    rows = []
    for i in range(800):
        day, fakes = rng.randint(0, 119), rng.choice([0, 0, 0, 9])
        rows.append((i, START + timedelta(days=day), int(day > 30 and rng.random() < (0.8 if fakes else 0.05)), float(fakes)))
    df = spark.createDataFrame(rows, "id long, decided_at timestamp, resolution int, fakes double")
    activity = df.select("id", "decided_at", "resolution", *[F.col("fakes").alias(c) for c in ACTIVITY_COLUMNS])
    listings = spark.range(700).select("id", F.lit("b").alias("brand_name"), (F.col("id") % 9).alias("SellerID"), F.lit(None).cast("string").alias("CommercialTypeName4"))

    def scores(table):
        out = new_work_dir(spark, "backtest-test")
        got = {r["id"]: r for r in backtest(table, listings, out).collect()}
        return got, {str(r["month"]): r for r in spark.read.parquet(f"{out}/month_metrics").collect()}

    got, months = scores(activity)
    assert set(got) == {r[0] for r in rows if r[1].month > 1}
    january = sum(r[1].month == 1 for r in rows)
    assert all(abs(got[r[0]]["probability"] - 1 / (january + 2)) < 1e-12 for r in rows if r[1].month == 2)
    assert sorted(months) == ["2026-02-01", "2026-03-01", "2026-04-01"] and months["2026-04-01"]["loss"] < 0.45
    flipped, _ = scores(activity.withColumn("resolution", F.when(F.month("decided_at") == 3, 1 - F.col("resolution")).otherwise(F.col("resolution"))))
    apart = {m: max(abs(got[r[0]]["probability"] - flipped[r[0]]["probability"]) for r in rows if r[1].month == m) for m in (2, 3, 4)}
    assert apart[2] < 1e-9 and apart[3] < 1e-6 and apart[4] > 0.1
    assert backtest(activity.where("decided_at < '2026-02-01'"), listings, new_work_dir(spark, "backtest-test")).count() == 0
