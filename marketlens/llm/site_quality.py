"""Document quality from the text and from the sites that documents come from.

A classifier turns each text's form (letter cases, symbols, repetition, word lengths) into a
probability of being good. Hosts, and paths within hosts, then get posterior quality rates from the
summed evidence of their documents. Sites with few documents shrink toward the level above them:
paths toward their host, hosts toward the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.samples import array_rows, hashed_share
from marketlens.llm.storage import join_side, written
from marketlens.llm.text_blocks import blocks

# Kinds of bytes whose shares describe a text; each string is one kind.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".,;:", "!?", "'\"()-",
         "|<>{}[]\\/=_~^`", "#$%&*+@"]
KIND_OF_BYTE = np.full(256, len(KINDS), np.int64)  # other bytes: letters beyond ASCII
for _number, _kind in enumerate(KINDS):
    KIND_OF_BYTE[list(_kind.encode())] = _number


@dataclass
class QualityModel:
    """A logistic regression over standardised text measures."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # bias last
    rate: float

    def predict(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(design(measures, self.mean, self.scale) @ self.weights, -12, 12)))


def design(measures: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    x = np.clip((measures - mean) / scale, -6, 6)
    return np.c_[x, x ** 2, np.ones(len(x))]


def text_measures(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of each kind of byte, words, repetition and word length."""
    rows = []
    for block in blocks(texts):
        owner = np.repeat(np.arange(len(block)), np.diff(block.bounds))
        kinds = len(KINDS) + 1
        shares = np.bincount(owner * kinds + KIND_OF_BYTE[block.data], minlength=len(block) * kinds)
        shares = shares.reshape(len(block), kinds) / np.maximum(np.diff(block.bounds), 1)[:, None]
        hashes, firsts = block.word_hashes()
        repeated = np.r_[0, np.cumsum(np.r_[False, hashes[1:] == hashes[:-1]])]
        words = np.diff(firsts)
        again = (repeated[firsts[1:]] - repeated[firsts[:-1]]) / np.maximum(words, 1)
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(firsts[:-1], firsts[1:])])
        rows.append(np.c_[shares, again, distinct / np.maximum(words, 1) ** 0.8, np.log1p(words),
                          np.log1p(np.diff(block.bounds) / np.maximum(words, 1))])
    return np.concatenate(rows) if rows else np.zeros((0, len(KINDS) + 5))


def fit_quality_model(df: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", max_documents: int = 20_000) -> QualityModel:
    """Learns from a sample of about ``max_documents`` rows of ``labels`` (1 good, 0 bad).

    Without labels of both kinds, every text gets the rate of good labels, or 1 if there is none.
    """
    known = labels.where(F.col(label_col).isNotNull())
    rows = known.count()
    sample = (known.where(hashed_share(id_col, min(1.0, max_documents / max(1, rows))))
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = text_measures(batch.column(0))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([m.tobytes() for m in measures], pa.binary())],
                                             names=["label", "measures"])

    # at most about max_documents ids and labels, so they fit in every task
    texts = df.select(id_col, text_col).join(F.broadcast(sample), F.col(id_col) == F.col("_id")).select(text_col, "_label")
    found = array_rows(texts.mapInArrow(measure, "label int, measures binary"), np.float64)
    found.sort(key=lambda r: (r[0], r[1].tobytes()))
    y = np.array([r[0] for r in found], float)
    width = len(KINDS) + 5
    if not 0 < y.sum() < len(y):
        rate = float(y.mean()) if len(y) else 1.0
        bias = np.log((rate + 1e-3) / (1 - rate + 1e-3))
        return QualityModel(np.zeros(width), np.ones(width), np.r_[np.zeros(2 * width), bias], rate)
    x = np.array([r[1] for r in found])
    mean, scale = x.mean(0), x.std(0) + 1e-3
    z, w = design(x, mean, scale), np.zeros(2 * width + 1)
    ridge = np.r_[np.full(2 * width, 1.0), 1e-6]
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(z @ w, -12, 12)))
        curve = np.maximum(p * (1 - p), 1e-4)
        step = np.linalg.solve((z * curve[:, None]).T @ z + np.diag(ridge), z.T @ (y - p) - ridge * w)
        w += step * min(1.0, 3 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return QualityModel(mean, scale, w, float(y.mean()))


def with_evidence(df: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The same rows with ``evidence``: the classifier's probability that the text is good."""
    @F.arrow_udf("double")
    def evidence(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(model.predict(text_measures(batch)))

    return df.withColumn("evidence", evidence(F.col(text_col)))


def shrunken_rates(groups: DataFrame, above: Column, within: str) -> DataFrame:
    """Adds ``posterior``: a group's rate of good documents, shrunk toward the level above.

    ``groups`` has ``good`` (summed evidence), ``n`` and ``spread`` (summed squared evidence). The
    weight of the level above, in documents, is the ratio of the variance inside groups to that
    between them, so it is large when groups hardly differ.
    """
    rate = F.col("good") / F.col("n")
    inside = F.sum(F.col("spread") - F.col("good") * rate) / F.greatest(F.sum(F.col("n") - 1), F.lit(1))
    between = F.sum(F.col("n") * (rate - above) ** 2) / F.sum("n") - inside * F.count("*") / F.sum("n")
    strength = groups.agg(inside.alias("inside"), between.alias("between")).first()
    within_groups, across = strength["inside"] or 0.0, max(strength["between"] or 0.0, 1e-6)
    weight = min(max(within_groups / across, 1.0), 1e6)
    return groups.withColumn(within, (F.col("good") + weight * above) / (F.col("n") + weight))


def site_posteriors(df: DataFrame, host: Column, path: Column) -> tuple[DataFrame, float]:
    """One row per host and path with ``site_quality``, and the rate of the whole corpus.

    Documents without a path count for their host only. Everything comes from one grouped sum, written once.
    """
    sites = written(df.groupBy(host.alias("_host"), path.alias("_path"))
                    .agg(F.sum("evidence").alias("good"), F.sum(F.col("evidence") ** 2).alias("spread"), F.count("*").alias("n")), "site-evidence")
    hosts = sites.groupBy("_host").agg(*[F.sum(c).alias(c) for c in ("good", "spread", "n")])
    total = hosts.agg(F.sum("good"), F.sum("n")).first()
    overall = float(total[0] / total[1]) if total[1] else 1.0
    hosts = shrunken_rates(hosts, F.lit(overall), "host_quality").select(F.col("_host").alias("_of"), "host_quality")
    both = sites.join(hosts, F.col("_host").eqNullSafe(F.col("_of"))).drop("_of")
    paths = shrunken_rates(both.where(F.col("_path").isNotNull()), F.col("host_quality"), "site_quality")
    return (paths.select("_host", "_path", "host_quality", "site_quality").unionByName(
        both.where(F.col("_path").isNull()).select("_host", "_path", "host_quality", F.col("host_quality").alias("site_quality"))),
        overall)


def rate_documents(df: DataFrame, model: QualityModel, *, text_col: str = "text", source_col: str = "source",
                   threshold: float = 0.5) -> DataFrame:
    """The same rows with ``evidence``, ``host_quality``, ``site_quality``, ``score`` and ``keep``.

    ``source_col`` names where a document comes from, such as ``host`` or ``host/path/page``; an
    address scheme before it is ignored. The score is the text's evidence with its odds moved by
    how far the site's odds lie from the corpus's. ``keep`` is ``score >= threshold``.

    Null texts are rated as empty ones, rows without a source share one host. Repeated rows get
    equal ratings. An empty table stays empty.
    """
    address = F.regexp_replace(F.col(source_col), r"^[a-zA-Z][a-zA-Z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(address, r"^([^/?#]*)", 1))
    path = F.nullif(F.regexp_extract(address, r"^[^/?#]*/([^/?#]+)", 1), F.lit(""))
    sites, overall = site_posteriors(with_evidence(df.select(text_col, source_col), model, text_col), host, path)
    rated = with_evidence(df, model, text_col).withColumns({"_h": host, "_p": path})

    def odds(p: Column) -> Column:
        p = F.greatest(F.least(p, F.lit(0.999)), F.lit(0.001))
        return F.log(p / (1 - p))

    score = 1 / (1 + F.exp(-(odds(F.col("evidence")) + odds(F.col("site_quality")) - odds(F.lit(overall)))))
    return (rated.join(join_side(written(sites, "site-quality")), F.col("_h").eqNullSafe(F.col("_host")) & F.col("_p").eqNullSafe(F.col("_path")), "left")
            .withColumn("score", score).withColumn("keep", F.col("score") >= threshold)
            .drop("_h", "_p", "_host", "_path"))
