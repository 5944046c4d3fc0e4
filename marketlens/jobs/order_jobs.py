"""Jobs over order events and the decisions made about listings. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import orders as OR
from marketlens.plans import tables as tb
from marketlens.plans.backtest import backtest
from marketlens.session import new_work_dir


def activity_at_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, returns and revenue of every judged listing as they stood when it was judged."""
    return OR.activity_at_decision(tb.decisions(spark, data_dir), tb.order_events(spark, data_dir))


def backtest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's judged listings, scored by a model fitted only on what was known before that month."""
    return backtest(activity_at_decision(spark, data_dir), tb.listings(spark, data_dir), new_work_dir(spark, "backtest_model"))
