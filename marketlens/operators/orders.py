"""What raw order events say about items: sales, returns and revenue as they stood at any moment.

Activity before a moment is a running total over the item's timeline. An event adds to it when it
happens and takes itself back when it leaves the window, so the cost is a few rows per event, however
often an item is judged, and a very busy item's timeline is cut over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import lookup_join
from marketlens.operators.ranking import running_totals
from marketlens.schema import ID, ITEM_ID, LABEL

WINDOW_DAYS: tuple[int, ...] = (7, 30, 90)
DAY_MICROS = 24 * 3600 * 1_000_000

# Activity columns, without their window: the kind of event that they count, and what they sum of it.
ACTIVITY: dict[str, tuple[str, str]] = {
    "item_count_fake_returns": ("fake", "orders"),
    "item_count_sales": ("delivered", "orders"),
    "item_count_returns": ("returned", "orders"),
    "GmvTotal": ("delivered", "value"),
    "ExemplarAcceptedCountTotal": ("accepted", "units"),
    "OrderAcceptedCountTotal": ("accepted", "orders"),
    "ExemplarReturnedCountTotal": ("returned", "units"),
    "ExemplarReturnedValueTotal": ("returned", "value"),
}
ACTIVITY_COLUMNS: list[str] = [f"{name}{days}" for name in ACTIVITY for days in WINDOW_DAYS]


def order_value() -> Column:
    """Units times price as a decimal, so that sums don't depend on their order; 0 unless the price is a finite number."""
    return F.coalesce((F.col("units") * F.col("price")).try_cast("decimal(28,10)"), F.lit(0).cast("decimal(28,10)"))


def is_fake_return() -> Column:
    return F.coalesce((F.col("event") == "returned") & (F.col("reason") == "fake"), F.lit(False))


def activity_changes(events: DataFrame) -> DataFrame:
    """Rows ``ItemID, at, days, kind, orders, units, value``: by how much an item's activity changes right after ``at``.

    An order with several events of a kind counts once for as long as any of them lies in the window.
    """
    kinds = F.array_compact(F.array("event", F.when(is_fake_return(), F.lit("fake"))))
    rows = (events.where(F.col("event").isin("accepted", "delivered", "returned")).dropDuplicates(["event_id"])
            .select(ITEM_ID, "order_id", F.when(F.col("order_id").isNull(), F.col("event_id")).alias("alone"), F.unix_micros("ts").alias("ts"),
                    F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"), order_value().alias("value"), F.explode(kinds).alias("kind")))
    order = Window.partitionBy(ITEM_ID, "order_id", "alone", "kind").orderBy("ts")
    rows = rows.withColumns({"since": F.col("ts") - F.lag("ts").over(order), "until": F.lead("ts").over(order) - F.col("ts")})

    def change(days: int, gap: str, sign: int) -> Column:
        length = F.lit(days * DAY_MICROS)
        counts = F.col("order_id").isNotNull() & (F.col(gap).isNull() | (F.col(gap) > length))
        return F.struct((F.col("ts") if sign > 0 else F.col("ts") + length).alias("at"), F.lit(days).alias("days"), "kind",
                        F.when(counts, F.lit(sign)).otherwise(0).cast("long").alias("orders"),
                        (F.col("units") * sign).alias("units"), (F.col("value") * sign).cast("decimal(28,10)").alias("value"))

    changes = F.array(*[change(days, gap, sign) for days in WINDOW_DAYS for gap, sign in (("since", 1), ("until", -1))])
    return rows.select(ITEM_ID, F.inline(changes))


def activity_at_decision(decisions: DataFrame, events: DataFrame) -> DataFrame:
    """Every decision with the item's activity in the 7, 30 and 90 days before it.

    Only events before ``decided_at`` count, so later ones change nothing. Decisions with equal id and time,
    and events with equal ids, are copies and count once. Without events a value is 0.
    """
    judged = decisions.dropDuplicates([ID, "decided_at"]).select(ID, ITEM_ID, "decided_at", LABEL)
    known = lookup_join(events, judged.select(ITEM_ID).distinct(), ITEM_ID, "left_semi")
    timeline = (activity_changes(known).withColumn("is_change", F.lit(True))
                .unionByName(judged.withColumns({"at": F.unix_micros("decided_at"), "is_change": F.lit(False)}), allowMissingColumns=True))
    sums = {f"{name}{days}": F.when((F.col("kind") == kind) & (F.col("days") == days), F.col(part))
            for name, (kind, part) in ACTIVITY.items() for days in WINDOW_DAYS}
    # a decision comes before the changes of its own moment
    totals = running_totals(timeline, [ITEM_ID], ["at", "is_change"], sums)
    return totals.where(~F.col("is_change")).select(
        ID, ITEM_ID, "decided_at", LABEL, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ACTIVITY_COLUMNS])
