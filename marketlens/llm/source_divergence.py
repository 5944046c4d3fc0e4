"""How far the sources of a language differ in the words they use.

Words are dealt to ranges of term ids. For each range, every source gets a segment tree over its
counts. Equal subtrees are stored once, whatever sources they belong to, so two sources are compared by walking
their trees together: each pair of nodes they meet is priced once, however often it occurs.
Words that neither source uses, the most frequent case, collapse into a few nodes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import join_side, written

# Runs of ASCII letters and all characters beyond ASCII, in UTF-8 with A-Z lower-cased.
TERM = re.compile(rb"[a-z\x80-\xff]+")
BREAK = re.compile(rb"[^a-z\x80-\xff]")
BYTES_AT_ONCE = 1 << 20
# Distinct terms held by a task before their counts are passed on.
TERMS_HELD = 200_000
# Terms of a range (a power of two) and sources compared within one task.
TERMS_PER_RANGE = 1_024
SOURCES_PER_BLOCK = 256
# Shares of terms are whole numbers of billionths.
UNIT = 1_000_000_000
NO_TERM = -1
DIFFERENCES = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def terms(text: bytes) -> Iterator[bytes]:
    """The terms of a text, found in stretches that end between terms."""
    text, start = text.lower(), 0
    while start < len(text):
        stop = BREAK.search(text, start + BYTES_AT_ONCE)
        stop = stop.end() if stop else len(text)
        yield from TERM.findall(text, start, stop)
        start = stop


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source, summed over many documents."""
    def packed() -> pa.RecordBatch:
        keys, values = list(zip(*held)) if held else ((), (), ()), np.array(list(held.values()), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(keys[0], pa.string()), pa.array(keys[1], pa.string()), pa.array(keys[2], pa.binary()).cast(pa.string()),
                                           pa.array(values[:, 0]), pa.array(values[:, 1])], names=["lang", "source", "term", "n", "documents"])

    held: dict[tuple, list[int]] = {}
    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.large_binary())):
            counts: dict[bytes, int] = {}
            for term in terms(text.as_py()):
                counts[term] = counts.get(term, 0) + 1
            for term, n in counts.items():
                sums = held.setdefault((lang, source, term), [0, 0])
                sums[0] += n
                sums[1] += 1
            if len(held) > TERMS_HELD:
                yield packed()
                held.clear()
    yield packed()


def share(count: Column, total: Column, kept: Column) -> Column:
    """A term's smoothed share of all occurrences in billionths, at least 1, without rounding errors at any size."""
    wide = "decimal(38,0)"
    return F.call_function("div", F.lit(UNIT).cast(wide) * (count + 2).cast("decimal(20,0)"), (total + 2 * kept).cast("decimal(20,0)")) + 1


def shares(counts: np.ndarray, total: int, kept: int) -> np.ndarray:
    """``share`` of many counts; Python's own integers step in where 64 bits don't suffice."""
    wide = counts + 2 if counts.max(initial=0) < 9 * UNIT else (counts + 2).astype(object)
    return (1 + UNIT * wide // (total + 2 * kept)).astype(np.int64)


class SharedTrees:
    """Segment trees over rows of counts, one tree per source, in which equal subtrees are one node.

    ``levels`` holds the children (left, right) of the nodes, from the leaves' parents to the roots; leaves are
    places in ``counts``. ``roots`` names each source's root.
    """

    def __init__(self, table: np.ndarray):
        self.counts, nodes = np.unique(table, return_inverse=True)
        nodes = nodes.reshape(table.shape)
        self.levels = []
        while nodes.shape[1] > 1:
            known = nodes.max() + 1
            pairs = nodes[:, 0::2] * known + nodes[:, 1::2]
            distinct, merged = np.unique(pairs, return_inverse=True)
            self.levels.append(np.stack(np.divmod(distinct, known)))
            nodes = merged.reshape(pairs.shape)
        self.roots = nodes[:, 0]

    def divergence(self, one: int, others: np.ndarray, prices: np.ndarray) -> np.ndarray:
        """The summed difference of one source from each of ``others``; ``prices`` has the share of every count in every source."""
        pair, a, b = np.arange(len(others)), np.full(len(others), self.roots[one]), self.roots[others]
        times = np.ones(len(others), np.int64)
        for children in reversed(self.levels):
            pair, a, b, times = np.tile(pair, 2), children[:, a].ravel(), children[:, b].ravel(), np.tile(times, 2)
            # equal pairs of nodes are followed once, with the number of places where they occur
            key = (pair * (a.max() + 1) + a) * (b.max() + 1) + b
            _, first, same = np.unique(key, return_index=True, return_inverse=True)
            pair, a, b = pair[first], a[first], b[first]
            times = np.bincount(same.ravel(), times).astype(np.int64)
        p, q = prices[one][a], prices[others[pair], b]
        value = np.where(self.counts[a] == NO_TERM, 0, (p - q) ** 2 // (p + q)) * times
        sums = np.zeros(len(others), np.int64)
        np.add.at(sums, pair, value)
        return sums


def compare_sources(rows: pa.Table) -> pa.Table:
    """Differences of all pairs of sources over one range of terms; each source has a row without a term that brings its totals."""
    lang, low, high = (rows[c][0].as_py() for c in ("lang", "low", "high"))
    unset = pc.is_null(rows["term"])
    heads, cells = rows.filter(unset), rows.filter(pc.invert(unset))
    names, here = heads["source"].to_pylist(), heads["here"][0].as_py()
    column = {term: i for i, term in enumerate(pc.unique(cells["term"]).to_pylist())}
    line = {name: i for i, name in enumerate(names)}
    table = np.zeros((len(names), 1 << max(0, here - 1).bit_length()), np.int64)
    table[:, here:] = NO_TERM
    table[[line[s] for s in cells["source"].to_pylist()], [column[t] for t in cells["term"].to_pylist()]] = cells["n"].to_numpy()
    trees = SharedTrees(table)
    prices = np.stack([shares(trees.counts, t, k) if k else np.ones(len(trees.counts), np.int64) for t, k in zip(heads["total"].to_pylist(), heads["kept"].to_pylist())])
    blocks, result = heads["block"].to_numpy(), []
    for one in range(len(names)):
        others = np.arange(one + 1, len(names)) if low == high else np.flatnonzero(blocks == high) if blocks[one] == low else np.zeros(0, np.int64)
        if len(others):
            result.append(pa.table({"lang": [lang] * len(others), "source": [names[one]] * len(others), "item": [names[i] for i in others],
                                    "value": trees.divergence(one, others, prices)}))
    return pa.concat_tables([DIFFERENCES.empty_table(), *result])


def audit_sources(df: DataFrame, *, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                  min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """How much every source of a language differs from each other one, and the terms it overuses most.

    A language keeps the terms that at least ``min_documents`` of its documents hold. A term's share in a source is
    ``p = 1 + floor(10**9 * (count + 2) / (occurrences + 2 * kept terms))``, and two shares differ by
    ``floor((p - q)**2 / (p + q))``. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: with part ``pair``,
    ``item`` is each other source and ``value`` the sum of the differences over all kept terms; with part ``term``, ``item`` is one of
    the ``top_terms`` terms that are more frequent in the source than in its whole language. Ranks go down by value, then up by item.

    Null texts, languages and sources count as empty strings. Sources without terms take part; in a language
    that keeps no term all values are 0. Repeated rows are separate documents. An empty table gives no rows.
    """
    docs = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = docs.mapInArrow(count_terms, "lang string, source string, term string, n long, documents long")
    counts = written(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "source-terms")
    kept = written(counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("documents").alias("documents"))
                   .where(F.col("documents") >= min_documents).drop("documents"), "kept-terms")
    used = written(counts.drop("documents").join(join_side(kept), ["lang", "term"]), "used-terms")
    languages = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n_lang").alias("total_lang"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = written(docs.select("lang", "source").distinct().join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
                     .fillna(0, ["kept", "total", "total_lang"]), "sources")
    return pairs_of_sources(groups, used, kept).union(overused_terms(groups, used, top_terms))


def pairs_of_sources(groups: DataFrame, used: DataFrame, kept: DataFrame) -> DataFrame:
    """Part ``pair``: the terms of a language in ranges, its sources in blocks; each task compares two blocks over one range."""
    layout = join_side(written(groups.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES_PER_BLOCK).alias("blocks"),
                                                          F.greatest(F.lit(1), F.ceil(F.max("kept") / TERMS_PER_RANGE)).alias("ranges")), "term-ranges"))
    range_of = F.pmod(F.xxhash64("term"), F.col("ranges"))
    in_range = kept.join(layout, "lang").groupBy("lang", range_of.alias("range")).agg(F.count("*").alias("here"))

    def meeting(frame: DataFrame, *columns: Column) -> DataFrame:
        """Every row once for each block of sources that its own is compared with."""
        block = F.pmod(F.xxhash64("source"), F.col("blocks"))
        return (frame.withColumn("block", block).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                .select("lang", "range", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"), "source", "block", *columns))

    unset = F.lit(None).cast("long")
    heads = (groups.join(layout, "lang").withColumn("range", F.explode(F.sequence(F.lit(0).cast("long"), F.col("ranges") - 1)))
             .join(in_range, ["lang", "range"], "left").fillna(0, ["here"]))
    heads = meeting(heads, F.lit(None).cast("string").alias("term"), unset.alias("n"), F.col("total"), F.col("kept"), F.col("here"))
    cells = meeting(used.join(layout, "lang").withColumn("range", range_of), F.col("term"), F.col("n"), unset, unset, unset)
    parts = heads.union(cells).groupBy("lang", "range", "low", "high").applyInArrow(compare_sources, "lang string, source string, item string, value long")
    sums = written(parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "source-pairs")
    both = sums.union(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    return ranked(both, "pair")


def overused_terms(groups: DataFrame, used: DataFrame, top_terms: int) -> DataFrame:
    """Part ``term``: a source's shares against those of its language."""
    p, q = F.col("p"), F.col("q")
    priced = (used.join(join_side(groups), ["lang", "source"])
              .select("lang", "source", F.col("term").alias("item"), share(F.col("n"), F.col("total"), F.col("kept")).alias("p"),
                      share(F.col("n_lang"), F.col("total_lang"), F.col("kept")).alias("q"))
              .where(p > q).select("lang", "source", "item", F.expr("(p - q) * (p - q) div (p + q)").alias("value")))
    return ranked(priced, "term").where(F.col("rank") <= top_terms)


def ranked(frame: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return frame.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
