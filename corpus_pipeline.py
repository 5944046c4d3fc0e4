"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)`` and returns what it
keeps; ``run`` applies them to the documents of a data folder and writes every stage's result to the
shared folder, so a lost executor never costs more than the stage at hand. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import mixing, packing, shingle_join, site_quality, toxicity
from marketlens.llm.queries import tokenizer_path
from marketlens.llm.storage import held_out, join_side, table, written


def apart(docs: DataFrame) -> DataFrame:
    """The documents with ``document_`` before every column name, so that no column an operator adds can clash with theirs."""
    return docs.toDF(*[f"document_{c}" for c in docs.columns])


def together(docs: DataFrame) -> DataFrame:
    """The documents' own columns under their own names."""
    return docs.select(*[F.col(f"`{c}`").alias(c.removeprefix("document_")) for c in docs.columns if c.startswith("document_")])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose text and source speak for low quality.

    Null texts are rated as empty ones, null sources share one host. Repeated rows stay or go together; without
    documents or labels nothing is dropped.
    """
    model = site_quality.fit_quality_model(docs, table(spark, data_dir, "labels").where(~held_out()))
    return together(site_quality.rate_documents(apart(docs), model, text_col="document_text", source_col="document_source").where("keep"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are probably toxic. Null and empty texts stay, repeated rows stay or go together."""
    model = toxicity.fit_toxicity_model(docs, table(spark, data_dir, "labels").where(~held_out()))
    return toxicity.without_toxic(docs, model)


def numbered(docs: DataFrame) -> DataFrame:
    """The documents, set apart, with a number for each row in ``_row``, written so that every reader sees the same numbers."""
    return written(apart(docs).withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the smallest id, null last.

    Null texts and texts without words are in no group and stay.
    """
    rows = numbered(docs)
    groups = written(shingle_join.similar_texts(rows, id_col="_row", text_col="document_text").where("_row != component_id")
                     .select("_row", "component_id"), "similar-rows")
    members = groups.union(groups.select("component_id", "component_id").distinct()).toDF("_member", "component_id")
    doc_id = F.col("document_doc_id")
    named = rows.select("_row", doc_id).join(join_side(members), F.col("_row") == F.col("_member"))
    named = written(named.select("component_id", F.struct(doc_id.isNull().alias("unnamed"), doc_id, "_row").alias("place")), "similar-documents")
    kept = named.groupBy("component_id").agg(F.min("place")["_row"].alias("_kept"))
    copies = named.select(F.col("place")["_row"].alias("_row")).join(kept, F.col("_row") == F.col("_kept"), "left_anti")
    return together(rows.join(join_side(written(copies, "copied-documents")), "_row", "left_anti"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents until sources have their shares of the corpus.

    Documents without words have no size and are taken like others of their source; null sources are one source.
    """
    rows = numbered(docs)
    decided = mixing.mix_sources(rows, id_col="document_doc_id", source_col="document_source", text_col="document_text", carried=("_row",))
    taken = decided.where("copies > 0").select(F.col("_row").alias("_taken"), "copies")
    return together(rows.join(join_side(written(taken, "taken-documents")), F.col("_row") == F.col("_taken"))
                    .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places the tokens of every document in sequences of 2,048 tokens; a null text has only the closing one."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
