"""Nearest neighbours in probed lists, with distances computed only as far as needed.

Vectors are dealt to lists by their nearest centre, and a query looks into the lists whose centres
are nearest. All vectors are rotated at random, so a few dimensions already estimate a distance.
Inside a list the scan goes through blocks of dimensions, and after each block a hypothesis test
drops the candidates that are too far to matter. Survivors are measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.samples import array_rows, hashed_share
from marketlens.llm.storage import written
from marketlens.llm.vectors import common_length, matrix, usable

COLUMNS_PER_BLOCK = 16
ROWS_PER_SCAN = 512
# Allowed error of an estimated distance; larger values drop fewer candidates by mistake.
TOLERANCE = 2.1


class Lists:
    """Centres of the lists, the rotation, and how many lists a query must probe."""

    def __init__(self, sample: np.ndarray, rows: int, k: int, recall: float):
        rng = np.random.default_rng(0)
        self.rotation = np.linalg.qr(rng.normal(size=(sample.shape[1], sample.shape[1])))[0]
        # equal vectors count once, so a vector that many rows share neither gets several centres nor sets the probes
        sample = np.unique(sample, axis=0) @ self.rotation
        count = int(np.clip(rows // 512, 1, min(1_024, max(1, len(sample) // 16))))
        self.centres = sample[rng.choice(len(sample), count, replace=False)]
        for _ in range(8):
            owner = self.nearest(sample, 1)[:, 0]
            sums = np.zeros_like(self.centres)
            np.add.at(sums, owner, sample)
            filled = np.bincount(owner, minlength=count)
            self.centres = np.where(filled[:, None] > 0, sums / np.maximum(filled, 1)[:, None], self.centres)
        self.centres = self.centres[np.unique(self.nearest(sample, 1))]
        self.probes = self.needed_probes(sample, rng.choice(len(sample), min(256, len(sample)), replace=False), k, recall)

    def nearest(self, rotated: np.ndarray, lists: int) -> np.ndarray:
        far = (self.centres ** 2).sum(1) - 2 * rotated @ self.centres.T
        return np.argsort(far, axis=1, kind="stable")[:, :lists]

    def probed(self, rotated: np.ndarray, sizes: np.ndarray, k: int) -> list[list[int]]:
        """The lists to search for each query: the nearest ``probes`` that hold vectors, and more until they hold ``k`` others."""
        order = self.nearest(rotated, len(self.centres))
        held = sizes[order]
        filled = held > 0
        enough = (np.cumsum(held, axis=1) - held > k) & (np.cumsum(filled, axis=1) - filled >= self.probes)
        return [lists[wanted].tolist() for lists, wanted in zip(order, filled & ~enough)]

    def needed_probes(self, sample: np.ndarray, chosen: np.ndarray, k: int, recall: float) -> int:
        """The number of lists that hold a share ``recall`` of the chosen rows' true neighbours, by brute force on the sample."""
        queries = sample[chosen]
        far = (sample ** 2).sum(1) - 2 * queries @ sample.T
        far[np.arange(len(queries)), chosen] = np.inf
        neighbours = np.argsort(far, axis=1)[:, :min(k, max(1, len(sample) - 1))]
        owner = self.nearest(sample, 1)[:, 0]
        place = np.argsort(self.nearest(queries, len(self.centres)), axis=1)
        return int(np.quantile(np.take_along_axis(place, owner[neighbours], axis=1), recall, method="higher")) + 1


def scan(query: np.ndarray, blocks: list[np.ndarray], first: int, last: int, limit: float) -> np.ndarray:
    """Rows of a stretch of candidates that may lie within the squared distance ``limit``."""
    alive, partial, seen = np.arange(first, last), np.zeros(last - first), 0
    for block in blocks:
        part = query[seen:seen + block.shape[1]]
        partial += ((block[alive] - part) ** 2).sum(1)
        seen += block.shape[1]
        if np.isfinite(limit):
            slack = (1 + TOLERANCE / np.sqrt(seen)) ** 2 if seen < len(query) else 1 + 1e-9
            stays = partial * (len(query) / seen) <= limit * slack
            alive, partial = alive[stays], partial[stays]
            if not len(alive):
                break
    return alive


def best_in_list(queries: pd.DataFrame, candidates: pd.DataFrame, rotation: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest candidates of every query, measured on the original vectors."""
    length = len(rotation)
    x, ids = (np.array(candidates["v"].tolist(), np.float64).reshape(-1, length), candidates["id"].to_numpy())
    q, names = (np.array(queries["q_v"].tolist(), np.float64).reshape(-1, length), queries["q_id"].to_numpy())
    rotated, turned = x @ rotation, q @ rotation
    blocks = [np.ascontiguousarray(rotated[:, c:c + COLUMNS_PER_BLOCK]) for c in range(0, length, COLUMNS_PER_BLOCK)]
    found = []
    for name, original, query in zip(names, q, turned):
        near, far, limit = np.zeros(0, np.int64), np.zeros(0), np.inf
        for first in range(0, len(x), ROWS_PER_SCAN):
            rows = scan(query, blocks, first, min(first + ROWS_PER_SCAN, len(x)), limit)
            rows = rows[ids[rows] != name]
            near = np.r_[near, ids[rows]]
            far = np.r_[far, np.sqrt(((x[rows] - original) ** 2).sum(1))]
            order = np.lexsort((near, far))[:k]
            near, far = near[order], far[order]
            limit = far[-1] ** 2 if len(far) == k else np.inf
        found.append(pd.DataFrame({"query_id": name, "vec_id": near, "score": far}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(df: DataFrame, is_query: Column, *, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
                       recall: float = 0.97, sample_rows: int = 20_000) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of the nearest rows.

    Queries are the rows of ``df`` that meet ``is_query``; candidates are all rows but the query's own.
    Ties go to the smaller id. Centres are fitted on about ``sample_rows`` rows; every row is in the
    index. The search is approximate and aims at finding a share ``recall`` of the true neighbours.

    Rows whose vector is null, zero, of an unusual length, or holds null or non-finite components take no part.
    A query has fewer than ``k`` rows only if the table has fewer candidates. Ids are longs and unique.
    """
    good = df.where(usable(vector_col)).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), is_query.alias("asks"))
    length = common_length(good, "v")
    good = good.where(F.size("v") == length)
    rows = good.count()
    if not rows:
        return df.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in matrix(batch.column(1), length)], pa.binary())], names=["id", "v"])

    chosen = good.where(hashed_share("id", min(1.0, sample_rows / rows)) | F.lit(rows <= 100)).select("id", "v")
    sample = sorted(array_rows(chosen.mapInArrow(packed, "id long, v binary"), np.float64), key=lambda r: r[0])
    lists = Lists(np.array([r[1] for r in sample]), rows, k, recall)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = lists.nearest(matrix(batch.column(1), length) @ lists.rotation, 1)[:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near)], names=["id", "v", "asks", "list"])

    vector_type = df.schema[vector_col].dataType.simpleString()
    placed = written(good.mapInArrow(assign, f"id long, v {vector_type}, asks boolean, list long"), "vector-lists")
    sizes = np.zeros(len(lists.centres), np.int64)
    for row in placed.groupBy("list").agg(F.count("*").alias("rows")).collect():
        sizes[row["list"]] = row["rows"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probed = lists.probed(matrix(batch.column(1), length) @ lists.rotation, sizes, k)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(probed, pa.list_(pa.int64()))], names=["id", "v", "lists"])

    asking = written(placed.where("asks").select("id", "v").mapInArrow(probe, f"id long, v {vector_type}, lists array<long>"), "vector-queries")
    held = placed.groupBy("list").agg(F.ceil(F.count("*") / 4_096).alias("parts"))
    asked = asking.select(F.explode("lists").alias("list")).groupBy("list").agg(F.ceil(F.count("*") / 1_024).alias("turns"))
    # one row per list, and there are at most 1,024 lists
    cuts = F.broadcast(held.join(asked, "list"))

    def spread(frame: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        """A row's own block of its list, once for every block of the other side."""
        return (frame.join(cuts, "list").withColumn(own, F.pmod(F.xxhash64("id"), F.col(own_count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_count) - 1)))
                .select("list", "part", "turn", "id", "v"))

    candidates = spread(placed.select("id", "v", "list"), "part", "parts", "turn", "turns")
    queries = spread(asking.select("id", "v", F.explode("lists").alias("list")), "turn", "turns", "part", "parts")
    queries = queries.toDF("q_list", "q_part", "q_turn", "id", "v").select("*", F.col("id").alias("q_id"), F.col("v").alias("q_v")).drop("id", "v")
    rotation = lists.rotation

    def search(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        return best_in_list(q, c, rotation, k)

    found = queries.groupBy("q_list", "q_part", "q_turn").cogroup(candidates.groupBy("list", "part", "turn")).applyInPandas(search, "query_id long, vec_id long, score double")
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
