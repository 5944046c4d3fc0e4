"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links every node's neighbours (the larger ones, or else the smaller ones) to its smallest neighbour."""
    if large:
        ends = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    centres = ends.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("a", "m").alias("m"))
    moved = ends.join(centres, F.col("a") == F.col("of"))
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            centres.select(F.col("of").alias("a"), F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to over any number of steps.

    ``links`` has two columns of longs; nodes without links do not appear. Alternating large and
    small stars shortens all paths at once, so few rounds are needed, and a node with very many
    neighbours is only ever aggregated or split by a join, never gathered.
    """
    a, b = links.columns
    current = written(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        current = written(_star(_star(current, large=True), large=False), "links")
    stars = current.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
