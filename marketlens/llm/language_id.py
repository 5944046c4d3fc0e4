"""Language identification with a sparse linear model over character n-grams.

Texts become TF-IDF weights of hashed runs of one to three characters. A multinomial logistic
regression is fitted by follow-the-regularised-leader updates with an elastic-net penalty, which
keeps most weights at exactly zero, and its confidence is then calibrated by one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.samples import array_rows, hashed_share

BUCKETS = 1 << 15
CHARS_AT_ONCE = 1 << 20
UNDECIDED = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of hashed character runs of the whole text; None if it has no letter.

    Runs of other characters count as one space, upper case as lower case.
    """
    counts, seen, carry = np.zeros(BUCKETS, np.int64), False, np.array([32], np.uint32)
    for at in range(0, len(text or ""), CHARS_AT_ONCE):
        points = np.frombuffer(text[at:at + CHARS_AT_ONCE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = letters()[points]
        seen |= bool(letter.any())
        points = np.r_[carry, np.where(letter, points, np.uint32(32))]
        kept = np.r_[True, (points[1:] != 32) | (points[:-1] != 32)]
        points = points[kept].astype(np.uint32)
        for n, factor in ((1, 0x9E3779B1), (2, 0x85EBCA77), (3, 0xC2B2AE3D)):
            if len(points) >= n:
                runs = np.zeros(len(points) - n + 1, np.uint32)
                for k in range(n):
                    runs = (runs ^ points[k:k + len(runs)]) * np.uint32(factor)
                counts += np.bincount((runs >> np.uint32(17)).astype(np.int64), minlength=BUCKETS)
        carry = points[-2:]
    return counts if seen else None


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # language by bucket; bias last
    temperature: float = 1.0

    def features(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[buckets]
        return values / max(1e-12, np.linalg.norm(values))

    def logits(self, buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
        return self.weights[:, buckets] @ values + self.weights[:, -1]

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNDECIDED, 0.0
        buckets = np.flatnonzero(counts)
        chances = softmax(self.logits(buckets, self.features(buckets, counts[buckets])) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max())
    return raised / raised.sum()


def follow_the_leader(examples: list[tuple[int, np.ndarray, np.ndarray]], model: LanguageModel, *, epochs: int = 3,
                      alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> None:
    """Fits ``model.weights``: each example updates only the buckets it has."""
    leader, squares = np.zeros(model.weights.shape), np.zeros(model.weights.shape)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for at in order.permutation(len(examples)):
            label, buckets, values = examples[at]
            where, x = np.r_[buckets, BUCKETS], np.r_[values, 1.0]
            z, n = leader[:, where], squares[:, where]
            w = -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)
            error = softmax(w @ x)
            error[label] -= 1
            gradient = error[:, None] * x
            leader[:, where] = z + gradient - (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / alpha * w
            squares[:, where] = n + gradient ** 2
    model.weights = -np.sign(leader) * np.maximum(np.abs(leader) - l1, 0) / ((beta + np.sqrt(squares)) / alpha + l2)


def best_temperature(logits: list[np.ndarray], labels: list[int]) -> float:
    """The temperature that makes held-back labels likeliest."""
    if not labels:
        return 1.0

    def loss(t: float) -> float:
        return -sum(np.log(softmax(row / t)[label] + 1e-12) for row, label in zip(logits, labels))

    return min(np.geomspace(0.05, 5, 40), key=loss)


def fit_language_model(df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       max_documents: int = 4_000) -> LanguageModel:
    """Learns languages from labelled rows; rows without a language are left out.

    Weights are fitted on a sample of about ``max_documents`` rows, in equal parts for each
    language as far as it has them; a fifth of them only sets the temperature. How many documents
    hold an n-gram is counted over all labelled rows. Without labelled rows the model knows no
    language.
    """
    labelled = df.select(id_col, text_col, lang_col).where(F.col(lang_col).isNotNull())
    known = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    languages = sorted(known)
    empty = LanguageModel(languages, np.ones(BUCKETS), np.zeros((len(languages), BUCKETS + 1)))
    if not known:
        return empty

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    total += counts > 0
                    rows += 1
        held = np.r_[np.flatnonzero(total), BUCKETS]
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(np.r_[total, rows][held])], names=["bucket", "n"])

    counted = (labelled.select(text_col).mapInArrow(document_counts, "bucket long, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    holding = np.zeros(BUCKETS + 1)
    holding[counted.column(0).to_numpy()] = counted.column(1).to_numpy()
    empty.idf = np.log((1 + holding[-1]) / (1 + holding[:-1])) + 1

    def sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, np.flatnonzero(c).astype(np.int32), c) for lang, c in
                    zip(batch.column(1).to_pylist(), (ngram_counts(t.as_py()) for t in batch.column(0))) if c is not None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1].tobytes() for r in rows], pa.binary()),
                 pa.array([r[2][r[1]].astype(np.int32).tobytes() for r in rows], pa.binary())],
                names=["lang", "buckets", "counts"])

    wanted = max(1, max_documents // len(known))
    shares = F.coalesce(*[F.when(F.col(lang_col) == k, F.lit(min(1.0, wanted / n))) for k, n in known.items()])
    sample = labelled.where(hashed_share(id_col, shares)).select(text_col, lang_col)
    rows = array_rows(sample.mapInArrow(sample_counts, "lang string, buckets binary, counts binary"), np.int32, np.int32)
    rows = sorted(rows, key=lambda r: (r[0], r[1].tobytes(), r[2].tobytes()))
    examples = [(languages.index(lang), buckets, empty.features(buckets, counts)) for lang, buckets, counts in rows]
    held_back = examples[::5] if len(examples) >= 50 else []
    follow_the_leader([e for k, e in enumerate(examples) if k % 5 or not held_back], empty)
    empty.temperature = best_temperature([empty.logits(b, v) for _, b, v in held_back], [e[0] for e in held_back])
    return empty


def identify_languages(df: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``lang_pred``, one of the learned languages, and ``score``, its calibrated probability.

    A null text and one without letters give ``und`` with score 0, as does every text if the model
    learned no language. Ties go to the first language in code point order. Repeated rows are each
    scored; only the id and the text are read.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())],
                                             names=[id_col, "lang_pred", "score"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")
