"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Positive-unlabelled learning: nobody has to confirm that a text is harmless. The risk of a
classifier on harmless texts is its risk on unlabelled texts minus the part that toxic texts must
have in it, given their share of all texts; this estimate is kept from falling below zero, which
is where a flexible model would start to overfit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.samples import array_rows, hashed_share
from marketlens.llm.text_blocks import blocks

BUCKETS = 1 << 20
TERMS = 2_048
STEM_BYTES = (4, 5, 6, 7, 8, 9)


@dataclass
class ToxicityModel:
    """Weights of the hashed words that tell toxic texts, averaged over several classifiers."""

    terms: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def table(self) -> np.ndarray:
        table = np.zeros((len(self.bias), BUCKETS), np.float32)
        table[:, self.terms] = self.weights
        return table


def word_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For every text the sorted buckets of its words and of the beginnings of its words.

    Words are taken in lower case and without punctuation. Beginnings of ``STEM_BYTES`` bytes let a
    word count in all its inflected forms.
    """
    for block in blocks(texts):
        starts, ends = block.word_spans(letters_only=True)
        hashes, owners = [block.hashes(starts, ends)], [np.searchsorted(block.bounds, starts, "right")]
        for length in STEM_BYTES:
            longer = ends - starts > length
            hashes.append(block.hashes(starts[longer], starts[longer] + length))
            owners.append(owners[0][longer])
        buckets = np.concatenate(hashes) & np.uint64(BUCKETS - 1)
        keys = np.sort(np.concatenate(owners).astype(np.uint64) << np.uint64(32) | buckets)
        if len(keys):
            keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
        firsts = np.searchsorted(keys, np.arange(1, len(block) + 2, dtype=np.uint64) << np.uint64(32))
        buckets = (keys & np.uint64(BUCKETS - 1)).astype(np.int32)
        for a, b in zip(firsts[:-1], firsts[1:]):
            yield buckets[a:b]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling_terms(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Words in at least two toxic texts, and clearly more often there than in unlabelled ones."""
    in_toxic = np.bincount(np.concatenate(toxic), minlength=BUCKETS)
    in_all = np.bincount(np.concatenate([*unlabelled, np.zeros(0, np.int32)]), minlength=BUCKETS)
    a, b = in_toxic / len(toxic), (in_all + 1) / (len(unlabelled) + 2)
    excess = (a - b) / np.sqrt(b * (1 - np.minimum(b, 0.999)) / len(toxic))
    terms = np.flatnonzero((in_toxic >= 2) & (excess > 5) & (a > 4 * b))
    return np.sort(terms[np.argsort(-excess[terms], kind="stable")][:TERMS])


def fit_classifier(toxic: np.ndarray, unlabelled: np.ndarray, share: float, rng: np.random.Generator, *,
                   steps: int = 300, rate: float = 0.05, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """A linear classifier with the least non-negative positive-unlabelled risk under logistic loss."""
    w, bias = np.zeros(toxic.shape[1]), np.log(share / (1 - share))
    moment, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        p = toxic[rng.integers(0, len(toxic), min(len(toxic), 256))]
        u = unlabelled[rng.integers(0, len(unlabelled), min(len(unlabelled), 1024))]
        sp, su = sigmoid(p @ w + bias), sigmoid(u @ w + bias)
        harmless_risk = -np.log1p(-np.minimum(su, 1 - 1e-9)).mean() + share * np.log1p(-np.minimum(sp, 1 - 1e-9)).mean()
        as_toxic = share * np.r_[p.T @ (sp - 1), (sp - 1).sum()] / len(p)
        as_harmless = np.r_[u.T @ su, su.sum()] / len(u) - share * np.r_[p.T @ sp, sp.sum()] / len(p)
        gradient = as_toxic + as_harmless if harmless_risk >= 0 else -as_harmless
        gradient[:-1] += penalty * w
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        change = rate * moment / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        w, bias = w - change[:-1], bias - change[-1]
    return w, bias


def fit_toxicity_model(df: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "toxic", max_toxic: int = 3_000, max_unlabelled: int = 9_000,
                       classifiers: int = 3) -> ToxicityModel:
    """Learns from texts whose ``label_col`` is 1 and from texts of any kind.

    The share of toxic texts comes from all rows of ``labels``; texts come from samples of about
    ``max_toxic`` confirmed ones and ``max_unlabelled`` others. Without confirmed toxic texts every
    score is near 0.
    """
    counts = labels.where(F.col(label_col).isNotNull()).agg(
        F.count("*"), F.sum((F.col(label_col) == 1).cast("long"))).first()
    known, confirmed = counts[0], counts[1] or 0
    rows = df.agg(F.count("*")).first()[0]
    nothing = ToxicityModel(np.zeros(0, np.int64), np.zeros((1, 0)), np.array([-5.0]))
    if not confirmed:
        return nothing
    ids = (labels.where((F.col(label_col) == 1) & hashed_share(id_col, min(1.0, max_toxic / confirmed)))
           .select(F.col(id_col).alias("_id")).distinct().withColumn("_toxic", F.lit(True)))
    # at most about max_toxic ids, so they fit in every task
    sample = (df.select(id_col, text_col).join(F.broadcast(ids), F.col(id_col) == F.col("_id"), "left")
              .withColumn("_unlabelled", hashed_share(id_col, min(1.0, max_unlabelled / max(1, rows)), 5))
              .where(F.col("_toxic") | F.col("_unlabelled")).select(text_col, F.coalesce("_toxic", F.lit(False)), "_unlabelled"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in word_sets(batch.column(0))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), sets], names=["toxic", "any", "words"])

    found = array_rows(sample.mapInArrow(words, "toxic boolean, any boolean, words binary"), np.int32)
    found.sort(key=lambda r: (r[0], len(r[2]), r[2].tobytes()))
    toxic, unlabelled = [r[2] for r in found if r[0]], [r[2] for r in found if r[1]]
    if not toxic or not unlabelled:
        return nothing
    terms = telling_terms(toxic, unlabelled)
    if not len(terms):
        return nothing

    def held(sets: list[np.ndarray]) -> np.ndarray:
        return np.array([np.isin(terms, s, assume_unique=True) for s in sets], np.float32)

    share = min(0.9, max(1e-4, confirmed / known))
    p, u = held(toxic), held(unlabelled)
    fitted = [fit_classifier(p, u, share, np.random.default_rng(k)) for k in range(classifiers)]
    return ToxicityModel(terms, np.array([w for w, _ in fitted]), np.array([b for _, b in fitted]))


def text_scores(texts: pa.Array, table: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """The mean probability that the classifiers give each text."""
    return np.array([sigmoid(table[:, s].sum(axis=1, dtype=np.float64) + model.bias).mean() for s in word_sets(texts)], float)


def score_toxicity(df: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.3) -> DataFrame:
    """Per row ``score``, the probability that the text is toxic, and ``predicted``, 1 from ``threshold`` on.

    Null and empty texts hold no words and get the score of a text without telling words. Equal
    texts get equal scores. Only the id and the text are read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text_scores(batch.column(1), table, model))],
                                             names=[id_col, "score"])

    kind = df.schema[id_col].dataType.simpleString()
    return (df.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def without_toxic(df: DataFrame, model: ToxicityModel, *, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """The rows of ``df`` whose text scores below ``threshold``; null texts stay."""
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = model.table()
        for batch in texts:
            yield pa.array(text_scores(batch, table, model))

    return df.where(score(F.col(text_col)) < threshold)
