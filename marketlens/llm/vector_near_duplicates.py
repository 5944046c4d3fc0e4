"""Near-duplicate embeddings by lattice hashing.

Each of several tables projects the unit vectors at random into blocks of eight dimensions and
rounds every block to the nearest point of the E8 lattice, the densest packing there, so that near
vectors mostly share a cell. A vector also enters the neighbouring cells it nearly fell into. Pairs
from shared cells are verified by cosine. Links are counted inside the groups that they form.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.shingle_join import shared_keys
from marketlens.llm.storage import written
from marketlens.llm.text_blocks import mix
from marketlens.llm.vectors import common_length, matrix, usable

# Tables per block of dimensions, and the fewest in all. With these, at least 98 % of random pairs at
# cosine 0.9 share a cell, whatever the number of blocks.
TABLES_PER_BLOCK = 9
FEWEST_TABLES = 14
PROBES = 2
GROUP_BLOCK = 1_024


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points whose coordinates have an even sum."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(1)
    rows = np.flatnonzero(near.sum(1) % 2 != 0)
    near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
    return near


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest E8 point of each row, a runner-up, and how much farther that one is (squared).

    E8 consists of the even integer points and of those shifted by one half; the nearest point of
    each half are the two candidates. Coordinates are returned doubled, as integers.
    """
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    far_whole, far_half = ((x - whole) ** 2).sum(1), ((x - half) ** 2).sum(1)
    first = (far_whole <= far_half)[:, None]
    return (np.where(first, whole, half) * 2).astype(np.int64), (np.where(first, half, whole) * 2).astype(np.int64), np.abs(far_whole - far_half)


def table_count(blocks: int) -> int:
    return max(FEWEST_TABLES, TABLES_PER_BLOCK * blocks)


def cells(unit: np.ndarray, table: int, blocks: int) -> np.ndarray:
    """The home cell of each vector in one table, then its ``PROBES`` likeliest neighbours."""
    length = unit.shape[1]
    directions = np.linalg.qr(np.random.default_rng(1_000 + table).normal(size=(length, length)))[0]
    directions = np.resize(directions, (max(length, 8 * blocks), length)) if length < 8 * blocks else directions
    scale = 2 / np.sqrt(blocks) * np.sqrt(length / 8)
    home, other, gap = [], [], []
    factors = mix(np.arange(8, dtype=np.uint64), 9) | np.uint64(1)
    for block in range(blocks):
        near, next_near, farther = lattice_points(unit @ directions[8 * block:8 * block + 8].T * scale)
        for hashed, points in ((home, near), (other, next_near)):
            hashed.append(mix((points.astype(np.uint64) * factors).sum(1, dtype=np.uint64), 10 + block))
        gap.append(farther)
    base = np.sum(home, axis=0, dtype=np.uint64)
    found = [base]
    ranked = np.argsort(np.array(gap), axis=0, kind="stable")
    for probe in range(min(PROBES, blocks)):
        block, row = ranked[probe], np.arange(len(unit))
        found.append(base - np.array(home)[block, row] + np.array(other)[block, row])
    return mix(np.stack(found, 1), 50 + table)


def near_duplicates(df: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9) -> DataFrame:
    """Per row ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their cosine, in double precision, is at least ``least``. ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks that row. Equal vectors are handled as one with a number of copies, so a vector
    that many rows share costs no more than another. The search is approximate: a link is missed
    only if the vectors share no cell in any table and no other links connect them.

    Rows whose vector is null, zero, of an unusual length, or holds null or non-finite components link with nothing.
    An empty table gives no rows; ids must not be null and are longs.
    """
    good = df.where(usable(vector_col)).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    length = common_length(good, "v")
    good = good.where(F.size("v") == length)
    named = good.select("id", F.xxhash64("v").alias("h1"), F.xxhash64(F.lit(1), "v").alias("h2"))
    classes = written(named.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vector-classes")
    vectors = written(good.join(classes.select(F.col("first").alias("id"), "copies"), "id").dropDuplicates(["id"]), "distinct-vectors")
    distinct = vectors.count()
    # more blocks make finer cells, so that their number keeps up with that of vectors
    blocks = max(1, min(length // 8, round(np.log(distinct + 1) / 5)))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, ids = matrix(batch.column(1), length), batch.column(0).to_numpy()
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            for table in range(table_count(blocks)):
                found = cells(x, table, blocks).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), pa.array(np.repeat(ids, found.shape[1]))], names=["key", "print"])

    cell_rows = written(shared_keys(vectors.select("id", "v").mapInArrow(placed, "key long, print long")), "shared-cells")

    def linked(pairs: DataFrame) -> DataFrame:
        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, y = matrix(batch.column(2), length), matrix(batch.column(3), length)
                cosine = (x * y).sum(1) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
                yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(cosine >= least))

        left, right = (vectors.select(F.col("id").alias(f"{s}_id"), F.col("v").alias(f"{s}_v")) for s in "ab")
        return (pairs.join(right, F.col("b") == F.col("b_id")).join(left, F.col("a") == F.col("a_id"))
                .select("a", "b", "a_v", "b_v").mapInArrow(compare, "a long, b long"))

    firsts = cell_rows.where("print != first").select(F.col("first").alias("a"), F.col("print").alias("b")).distinct()
    links = written(linked(firsts), "vector-links")
    groups = components(links)
    links = links.union(cell_links(cell_rows.where("print != first"), vectors, groups, length, least))
    groups = written(components(links), "vector-groups")
    counted = group_links(vectors, groups, length, least)

    members = (df.select(F.col(id_col), F.xxhash64(vector_col).alias("h1"), F.xxhash64(F.lit(1), vector_col).alias("h2"),
                         (usable(vector_col) & (F.size(vector_col) == length)).alias("_good")))
    whole = (classes.join(groups, F.col("first") == F.col("node"), "left").join(counted, F.col("first") == F.col("of"), "left")
             .select(F.col("h1").alias("_h1"), F.col("h2").alias("_h2"), F.coalesce("component", "first").alias("_component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links")))
    matched = members.join(whole, F.col("_good") & (F.col("h1") == F.col("_h1")) & (F.col("h2") == F.col("_h2")), "left")
    component = F.coalesce("_component", F.col(id_col))
    return matched.select(id_col, F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                          (component == F.col(id_col)).alias("kept"))


def cell_links(cell_rows: DataFrame, vectors: DataFrame, groups: DataFrame, length: int, least: float) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all vectors of a cell that are linked but not yet in one group.

    Every vector of a cell is compared with every other. Large cells are cut into blocks of about
    ``GROUP_BLOCK`` vectors, and each pair of blocks is compared on its own. A comparison yields at most
    one pair per vector, enough to connect what its links connect.
    """
    placed = written(cell_rows.select("key", "print").join(groups, F.col("print") == F.col("node"), "left")
                     .select("key", "print", F.coalesce("component", "print").alias("component")), "placed-vectors")
    open_cells = (placed.groupBy(F.col("key").alias("_key"))
                  .agg(F.ceil(F.count("*") / GROUP_BLOCK).alias("parts"), F.min("component").alias("_low"), F.max("component").alias("_high"))
                  .where("_low != _high").select("_key", "parts"))
    part = F.pmod(F.xxhash64("print"), F.col("parts"))
    blocks = (placed.join(open_cells, F.col("key") == F.col("_key"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select(F.xxhash64("key", F.least(part, "other"), F.greatest(part, "other")).alias("block"), "print", "component"))

    def connect(ids: np.ndarray, component: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = (x @ x.T >= least) & (component[:, None] != component)
        rows = np.flatnonzero(near.any(1))
        near, lowest = near[np.ix_(rows, rows)] | np.eye(len(rows), dtype=bool), np.arange(len(rows))
        while len(rows):
            lower = np.where(near, lowest, len(rows)).min(1)
            if (lower == lowest).all():
                break
            lowest = lower[lower]
        return ids[rows[lowest]], ids[rows]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows arrive sorted by block; the last block of a batch may go on in the next one
        held = [np.zeros(0, np.int64)] * 3 + [np.zeros((0, length))]
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                x = matrix(batch.column(3), length)
                new = [*(batch.column(c).to_numpy() for c in range(3)), x / np.linalg.norm(x, axis=1, keepdims=True)]
                held = [np.concatenate(both) for both in zip(held, new)]
            block = held[0]
            starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]]) if len(block) else np.zeros(0, np.int64)
            ends = starts[1:] if batch is not None else np.r_[starts[1:], len(block)]
            found = [connect(*(column[first:last] for column in held[1:])) for first, last in zip(starts, ends)]
            if found:
                a, b = (np.concatenate(side) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"]).filter(pa.array(a != b))
                held = [column[ends[-1]:] for column in held]

    return (blocks.join(vectors.select("id", "v"), F.col("print") == F.col("id")).select("block", "print", "component", "v")
            .repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long"))


def group_links(vectors: DataFrame, groups: DataFrame, length: int, least: float) -> DataFrame:
    """For each distinct vector of a group, the rows that its linked vectors stand for.

    Large groups are cut into blocks of about ``GROUP_BLOCK`` vectors, and every pair of blocks is
    counted in a task of its own, so no task holds a whole group and no pair is written out.
    """
    sizes = groups.groupBy(F.col("component").alias("_of")).agg(F.ceil(F.count("*") / GROUP_BLOCK).alias("parts"))
    inside = (vectors.join(groups, F.col("id") == F.col("node")).join(sizes, F.col("component") == F.col("_of"))
              .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .select("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id", "copies", "v"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.array(rows["v"].tolist(), np.float64).reshape(-1, length)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        part, copies, ids = rows["part"].to_numpy(), rows["copies"].to_numpy(), rows["id"].to_numpy()
        low, high = part == rows["low"].iloc[0], part == rows["high"].iloc[0]
        near = x[low] @ x[high].T >= least
        near &= ids[low][:, None] != ids[high][None, :]
        found = [pd.DataFrame({"of": ids[low], "links": near @ copies[high]})]
        if rows["low"].iloc[0] != rows["high"].iloc[0]:
            found.append(pd.DataFrame({"of": ids[high], "links": copies[low] @ near}))
        return pd.concat(found)

    return (inside.groupBy("component", "low", "high").applyInPandas(count, "of long, links long")
            .groupBy("of").agg(F.sum("links").alias("links")))
