"""The operators of this package applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame over every row of its table. The
tokenizer file is found in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (hard_negatives, language_id, mixing, packing, personal_data, shingle_join, site_quality, source_divergence,
                            token_counts, toxicity, vector_near_duplicates, vector_search, web_archive)
from marketlens.llm.storage import held_out, table
from marketlens.session import new_work_dir


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and how much of it fits into 1,024 tokens."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_path())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    documents = table(spark, data_dir, "documents")
    model = language_id.fit_language_model(documents.where(~held_out()))
    return (language_id.identify_languages(documents, model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_path())


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix with weights 5, 2 and 1 takes each document."""
    return (mixing.mix_sources(table(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the confirmed toxic ones."""
    documents = table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(documents, table(spark, data_dir, "labels").where(~held_out()))
    return (toxicity.score_toxicity(documents, model)
            .select("doc_id", held_out().alias("held_out"), "score", "predicted"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return vector_search.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document from its text and its source, and whether to keep it."""
    documents = table(spark, data_dir, "documents")
    model = site_quality.fit_quality_model(documents, table(spark, data_dir, "labels").where(~held_out()))
    return (site_quality.rate_documents(documents.select("doc_id", "text", "source"), model)
            .select("doc_id", held_out().alias("held_out"), "evidence", "host_quality", "site_quality", "score", "keep"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from WARC archives through their capture index."""
    captures = web_archive.archive_pages(table(spark, data_dir, "pages"), new_work_dir(spark, "web-archive"))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return vector_near_duplicates.near_duplicates(table(spark, data_dir, "embeddings"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their runs of five words."""
    return shingle_join.similar_texts(table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stand in every document: counts of the four plain kinds, a digest of their places, and all places."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    plain = ("email", "ip", "card", "phone")
    rows = found.withColumn("_plain", F.filter("spans", lambda s: s["kind"].isin(*plain)))

    def count(kind: str) -> Column:
        return F.size(F.filter("_plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return rows.select("doc_id", *map(count, plain), F.sha2(personal_data.listed(F.col("_plain")), 256).alias("base_sha256"),
                       personal_data.listed(F.col("spans")).alias("spans"), F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh row counts under the next label, so that close rows differ in label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, label=label)


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the sources of every language differ in their words, and the words each source overuses."""
    return source_divergence.audit_sources(table(spark, data_dir, "documents"))
