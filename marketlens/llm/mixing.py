"""Mixing document sources to target shares by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
# Documents per slice of a source; a slice is ordered in one task.
SLICE_ROWS = 2_000


def source_targets(sizes: DataFrame, source_col: str, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """One row per source: its size, documents and target.

    Sources take the weights in turn, in code point order with null last, and share the total size
    of all sources by weight. A target stops at ``max_repeats`` times the source's size; what is
    left is shared again. That fills all sources to one level per weight, so the level follows
    from running sums over the sources ordered by the level at which each is full.
    """
    totals = sizes.groupBy(source_col).agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    by_name = Window.orderBy(F.col(source_col).asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    by_level = Window.orderBy("full_at", "place")
    everything = Window.partitionBy()
    filled = (totals.withColumn("place", F.row_number().over(by_name) - 1)
              .withColumn("weight", weight.cast("double"))
              .withColumn("cap", F.col("source_size").cast("double") * max_repeats)
              .withColumn("full_at", F.col("cap") / F.col("weight"))
              .withColumn("full_before", F.sum("cap").over(by_level) - F.col("cap"))
              .withColumn("open_weight", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("total", F.sum("source_size").over(everything))
              .withColumn("level", (F.col("total") - F.col("full_before")) / F.col("open_weight")))
    reached = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))).over(everything)
    return filled.select(source_col, "source_size", "documents",
                         F.least("cap", reached["level"] * F.col("weight")).alias("target"))


def mix_sources(df: DataFrame, *, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3, seed: int = 7, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per document with ``copies``, how often the mix holds it.

    ``size`` is its number of words, ``source_size`` the words of its source, ``target`` the words
    the mix wants from that source (see ``source_targets``), ``taken`` the words it takes from this
    document: ``copies * size``.

    Within a source every document has the same expected number of copies. Their running sum,
    shifted by one random offset for the source, crosses some whole numbers; a document is taken
    once for each that it crosses. Neighbours in the order have similar sizes, so the words taken
    miss the target by about one document in each slice of ``SLICE_ROWS``. Reruns agree.

    Null texts and texts without words have size 0. Rows without a source form a source of their
    own. Repeated rows are separate documents. A source without words has target 0 and is not
    taken. An empty table gives no rows. Columns named in ``carried`` are returned as well, so that
    rows can be told apart when ids are null or repeated.
    """
    sizes = written(df.select(F.col(id_col), F.col(source_col), *carried,
                              F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                    "document-sizes")
    targets = source_targets(sizes, source_col, weights, max_repeats).withColumnRenamed(source_col, "_source")
    same = sizes[source_col].eqNullSafe(F.col("_source"))
    slices = F.ceil(F.col("documents") / SLICE_ROWS)
    sliced = (sizes.join(targets, same).drop("_source")
              .withColumn("_slice", F.pmod(F.xxhash64(id_col, "size", F.lit(seed)), slices)))
    earlier = Window.partitionBy(source_col).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(source_col, "_slice").agg(F.count("*").alias("_rows"))
              .select(F.col(source_col).alias("_source"), F.col("_slice").alias("_of"),
                      F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy(source_col, "_slice").orderBy("size", id_col)
    ranked = sliced.withColumn("_place", F.row_number().over(within))
    placed = ranked.join(starts, ranked[source_col].eqNullSafe(starts["_source"]) & (ranked["_slice"] == starts["_of"]))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.coalesce(F.col(source_col), F.lit("")), F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    last = F.col("_before") + F.col("_place")
    crossed = F.floor(last * expected + offset) - F.floor((last - 1) * expected + offset)
    return (placed.withColumn("copies", F.least(crossed, F.lit(max_repeats)).cast("int"))
            .select(id_col, source_col, "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies", *carried))
