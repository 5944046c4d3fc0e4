"""Hard negatives for contrastive training, scored with several candidates in one number.

Vectors are rounded to whole numbers. For scoring, the components of a few candidates are made
non-negative and put side by side into separate bit fields of one wide number. Multiplying that number
by an anchor's component multiplies all of them at once, and the summed products come apart again into exact
inner products. Wide numbers are held in doubles, which are exact up to 53 bits, so the sums run as one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import written
from marketlens.llm.vectors import common_length, matrix

EXACT_BITS = 53
ANCHORS_PER_BLOCK = 8_192
CANDIDATES_PER_BLOCK = 8_192
# Anchors scored at once inside a block.
ANCHORS_AT_ONCE = 256
# Longest vector whose inner products always fit into a long.
LONGEST = float(1 << 31)


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of every anchor (rows) with every candidate (columns), as 64-bit integers."""
    if not anchors.size or not candidates.size:
        return np.zeros((len(anchors), len(candidates)), np.int64)
    bias = max(0, -int(candidates.min()))
    # no field's sum, nor any of its partial sums, is larger than this
    reach = int(np.abs(anchors).sum(1).max()) * (int(candidates.max()) + bias)
    width = reach.bit_length() + 1
    fields = EXACT_BITS // width
    if not fields:
        return anchors @ candidates.T
    rows = -(-len(candidates) // fields)
    padded = np.zeros((rows * fields, candidates.shape[1]), np.int64)
    padded[:len(candidates)] = candidates + bias
    shifts = width * np.arange(fields)
    wide = (padded.reshape(fields, rows, -1) << shifts[:, None, None]).sum(0)
    half = 1 << (width - 1)
    sums = (anchors.astype(np.float64) @ wide.T.astype(np.float64)).astype(np.int64) + (half << shifts).sum()
    split = (sums[:, None, :] >> shifts[:, None]) & ((1 << width) - 1)
    scores = split.reshape(len(anchors), -1)[:, :len(candidates)] - half
    return scores - bias * anchors.sum(1)[:, None]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, the smaller id first among equal ones."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def columns_of(block: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a block, by id."""
    block = block.sort_by("id")
    vectors = np.frombuffer(b"".join(block["v"].to_pylist()), np.int32).astype(np.int64)
    return block["id"].to_numpy(), block["label"].to_numpy(), vectors.reshape(block.num_rows, length)


def scored(anchors: pa.Table, candidates: pa.Table, length: int, same_label: bool) -> Iterator[tuple]:
    """For every anchor its place, its id, and the ids and scores of the others with its label, or of all with another one."""
    a_ids, a_labels, a_vectors = columns_of(anchors, length)
    c_ids, c_labels, c_vectors = columns_of(candidates, length)
    groups = [(np.arange(len(a_ids)), np.arange(len(c_ids)))]
    if same_label:
        groups = [(np.flatnonzero(a_labels == label), np.flatnonzero(c_labels == label)) for label in np.unique(a_labels)]
    for asking, offered in groups:
        ids, labels, vectors = c_ids[offered], c_labels[offered], c_vectors[offered]
        for first in range(0, len(asking), ANCHORS_AT_ONCE):
            some = asking[first:first + ANCHORS_AT_ONCE]
            for place, row in zip(some, packed_scores(a_vectors[some], vectors)):
                allowed = ids != a_ids[place] if same_label else labels != a_labels[place]
                yield place, a_ids[place], ids[allowed], row[allowed]


def whole_vectors(df: DataFrame, id_col: str, label: Column, vector_col: str, asks: Column, scale: int) -> tuple[DataFrame, int]:
    """Rows that take part, their vectors as 32-bit integers ``floor(scale * x)``, and the vectors' length."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + F.pow(F.abs(x.cast("double") * scale) + 1, 2)))
    good = (df.where(finite & (norm < LONGEST) & label.isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label"), asks.alias("asks"), v.alias("v")))
    length = common_length(good, "v")

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(scale * matrix(batch.column(3), length)).astype("<i4")
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([r.tobytes() for r in whole], pa.binary())], names=["id", "label", "asks", "v"])

    return good.where(F.size("v") == length).mapInArrow(rounded, "id long, label long, asks boolean, v binary"), length


def mine_hard_negatives(df: DataFrame, is_anchor: Column, *, id_col: str = "vec_id", label: Column | str = "label", vector_col: str = "embedding",
                        positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the highest scoring negatives within the positive's band.

    A score is the inner product of two vectors rounded to ``floor(scale * x)``. An anchor is a row whose ``id_col``
    meets ``is_anchor``; its positives are the ``positives`` other rows of its label with the highest scores; its
    negatives are rows of other labels whose score lies between ``band`` percent of the positive's. Ties go to
    the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``.

    Rows without a label, without a vector, with null or non-finite components, with vectors of an unusual
    length or longer than 2**31 after rounding (their scores might not fit into a long) take no part. Equal rows under different
    ids are separate; ids must be unique. A positive without negatives in its band has no rows, nor has an empty table.
    """
    label = F.col(label) if isinstance(label, str) else label
    rounded, length = whole_vectors(df, id_col, label, vector_col, is_anchor, scale)
    rows = written(rounded, "whole-vectors")
    asking = written(rows.where("asks"), "anchors")
    # every anchor block meets every candidate block in a task of its own
    turns = max(1, -(-asking.count() // ANCHORS_PER_BLOCK))
    parts = max(1, -(-rows.count() // CANDIDATES_PER_BLOCK))

    def blocks(frame: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    candidates = blocks(rows, "part", parts, "turn", turns).groupBy("part", "turn")

    def nearest_of_label(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found = [np.zeros((0, 3), np.int64)]
        for _, name, ids, scores in scored(anchors, others, length, same_label=True):
            places = best(scores, ids, positives)
            found.append(np.column_stack([np.full(len(places), name), ids[places], scores[places]]))
        return pa.table(list(np.concatenate(found).T), names=["anchor_id", "positive_id", "positive_score"])

    def top(frame: DataFrame, group: list[str], score: str, other: str, k: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(score), other)
        return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = blocks(asking, "turn", turns, "part", parts).groupBy("part", "turn").cogroup(candidates).applyInArrow(
        nearest_of_label, "anchor_id long, positive_id long, positive_score long")
    near = top(near, ["anchor_id"], "positive_score", "positive_id", positives)
    pairs = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = written(asking.join(pairs, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchors-with-positives")
    low, high = band

    def within_band(anchors: pa.Table, others: pa.Table) -> pa.Table:
        found = [np.zeros((0, 5), np.int64)]
        wanted = anchors.sort_by("id")["positives"].to_pylist()
        for place, name, ids, scores in scored(anchors, others, length, same_label=False):
            for positive in wanted[place]:
                score = positive["positive_score"]
                inside = np.flatnonzero((scores >= -(-low * score // 100)) & (scores <= high * score // 100))
                inside = inside[best(scores[inside], ids[inside], negatives)]
                head = np.tile([name, positive["positive_id"], score], (len(inside), 1))
                found.append(np.column_stack([head, ids[inside], scores[inside]]))
        return pa.table(list(np.concatenate(found).T), names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    hard = blocks(paired, "turn", turns, "part", parts).groupBy("part", "turn").cogroup(candidates).applyInArrow(
        within_band, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (top(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
