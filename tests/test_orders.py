"""Activity of items from order events: windows, copies and a stream that stops and restarts."""

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

from marketlens.operators.orders import ACTIVITY_COLUMNS, activity_at_decision
from marketlens.schema import ORDER_EVENT_SCHEMA
from marketlens.streaming import orders as SO

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
DECISIONS = "id long, ItemID long, decided_at timestamp, resolution int"


def made_up_events(n, seed=1):
    """Random events made up for the test: one item has most of them, orders repeat, moments tie."""
    rng = random.Random(seed)
    return [(i, rng.choice([None, *range(n // 3)]), rng.choice([1, 1, 1, 2, 3]), rng.choice(["accepted", "delivered", "returned", "other"]),
             rng.choice([None, "fake", "size"]), rng.randint(1, 3), rng.choice([None, float("nan"), 0.1, 19.99]),
             START + timedelta(days=rng.randint(0, 120))) for i in range(n)]


def brute_force(item, moment, events):
    out = []
    for kind, part in [("fake", "orders"), ("delivered", "orders"), ("returned", "orders"), ("delivered", "value"), ("accepted", "units"),
                       ("accepted", "orders"), ("returned", "units"), ("returned", "value")]:
        for days in (7, 30, 90):
            seen = [e for e in events if e[2] == item and moment - timedelta(days=days) <= e[7] < moment
                    and (e[3] == kind or kind == "fake" and e[3] == "returned" and e[4] == "fake")]
            price = [e[6] if e[6] and e[6] == e[6] else 0 for e in seen]
            out.append({"orders": len({e[1] for e in seen} - {None}), "units": sum(e[5] for e in seen),
                        "value": sum(e[5] * p for e, p in zip(seen, price))}[part])
    return out


def test_activity_equals_brute_force(spark):
    events = made_up_events(600)
    decisions = [(i, i % 4 + 1, START + timedelta(days=i * 3), i % 2) for i in range(50)]
    got = activity_at_decision(spark.createDataFrame(decisions + decisions[:5], DECISIONS),
                               spark.createDataFrame(events + events[::7], ORDER_EVENT_SCHEMA)).collect()
    assert len(got) == len(decisions)
    for row in got:
        _, item, moment, label = decisions[row["id"]]
        assert (row["ItemID"], row["resolution"]) == (item, label)
        assert [round(row[c], 6) for c in ACTIVITY_COLUMNS] == [round(v, 6) for v in brute_force(item, moment, events)]


def test_activity_without_events(spark):
    decisions = spark.createDataFrame([(1, 1, START, 0)], DECISIONS)
    none = spark.createDataFrame([], ORDER_EVENT_SCHEMA)
    assert [activity_at_decision(decisions, none).first()[c] for c in ACTIVITY_COLUMNS] == [0.0] * 24
    assert activity_at_decision(decisions.limit(0), none).count() == 0


def test_daily_activity_survives_a_restart(spark):
    events = made_up_events(300, seed=2)
    work = tempfile.mkdtemp(prefix="orders-test-")
    incoming = os.path.join(work, "in")
    arriving = [events[200:], events[100:250], events[:150]]  # late, and partly twice

    def run_once():
        SO.maintain_daily_activity(SO.read_event_stream(spark, incoming, 1), f"{work}/daily", f"{work}/checkpoint").awaitTermination()

    for part in arriving:
        spark.createDataFrame(part, ORDER_EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
        run_once()
    got = SO.read_daily_activity(spark, f"{work}/daily")
    whole = SO.daily_sums(spark.createDataFrame(events, ORDER_EVENT_SCHEMA)).withColumns(
        {c: SO.F.col(c).cast("double") for c in SO.VALUES})
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.select(got.columns).collect()))
    assert sum(r["accepted_units"] for r in got.collect()) == sum(e[5] for e in events if e[3] == "accepted")
