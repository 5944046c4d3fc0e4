"""Model input, encoder and training jobs over a data folder. Each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import text as tx
from marketlens.jobs.feature_jobs import fit_and_write, transform_and_write, transform_features
from marketlens.jobs.listing_jobs import concat_text, stratified_split
from marketlens.operators import images as IM
from marketlens.operators import models as MD
from marketlens.operators import networks as NW
from marketlens.operators.assets import filter_with_assets
from marketlens.operators.tokenize import tokenize_fixed as tokenize
from marketlens.plans import multimodal as MM
from marketlens.plans import tables as tb
from marketlens.plans import training as TR
from marketlens.plans import validation as VA
from marketlens.plans.features import derive_features
from marketlens.schema import DESCRIPTION, ID, ITEM_ID, LABEL, NAME
from marketlens.session import new_work_dir, write_once


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_write(spark, data_dir, new_work_dir(spark, "features"))


def tokenize_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = concat_text(spark, data_dir)
    return tokenize(texts, "text", tb.wordpieces(spark, data_dir)).select(ID, "input_ids", "attention_mask")


def assemble_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.assemble_vector(_features(spark, data_dir)).select(ID, "tabular", "label")


def _examples(spark: SparkSession, data_dir: str, features: DataFrame) -> DataFrame:
    """Feature rows with tokens, tabular vector, label and the attached (raw) image pixels."""
    with_text = features.withColumn("_text", tx.concat_text(DESCRIPTION, NAME))
    tokens = tokenize(with_text, "_text", tb.wordpieces(spark, data_dir))
    vectors = MD.assemble_vector(tokens)
    return IM.attach_images(vectors.select(ID, ITEM_ID, "input_ids", "attention_mask", "tabular", "label"),
                            tb.image_files(spark, data_dir), tb.TRAIN_IMAGES, black_pixels=False)


def build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example per labelled feature row: image tensor, token ids, mask, tabular vector, label."""
    examples = _examples(spark, data_dir, _features(spark, data_dir))
    return IM.image_tensors(examples, IM.MODEL_SIZE, keep=(ID, "input_ids", "attention_mask", "tabular", "label")) \
        .select(ID, "image", "input_ids", "attention_mask", "tabular", "label")


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    encoder = NW.load_network(tb.networks(spark, data_dir), "text_encoder")
    return NW.embed_text(tokenize_fixed(spark, data_dir), encoder).select(ID, "text_vec")


def embed_images(spark: SparkSession, data_dir: str) -> DataFrame:
    encoder = NW.load_network(tb.networks(spark, data_dir), "image_encoder")
    return NW.embed_images(tb.spread(tb.image_files(spark, data_dir)), encoder)


def _labelled_vectors(spark: SparkSession, data_dir: str, features: DataFrame) -> DataFrame:
    return MM.example_vectors(features, tb.image_files(spark, data_dir), tb.TRAIN_IMAGES,
                              tb.wordpieces(spark, data_dir), tb.networks(spark, data_dir))


def _unlabelled_vectors(spark: SparkSession, data_dir: str, features: DataFrame) -> DataFrame:
    return MM.example_vectors(features, tb.image_files(spark, data_dir), tb.TEST_IMAGES,
                              tb.wordpieces(spark, data_dir), tb.networks(spark, data_dir))


def fuse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabular, text and image vectors of every labelled feature row, concatenated in that order."""
    examples = MD.fuse_features(_labelled_vectors(spark, data_dir, _features(spark, data_dir)))
    return examples.select(ID, "fused", F.col(LABEL).cast("float").alias("label"))


def score_multimodal(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Scores unlabelled listings with the given three-input network, from a saved or newly fitted feature state."""
    features = transform_features(spark, data_dir, state_dir)
    return MM.score(_unlabelled_vectors(spark, data_dir, features), tb.networks(spark, data_dir))


def evaluate_multimodal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the given three-input network over labelled listings, whole and without each input."""
    examples = write_once(_labelled_vectors(spark, data_dir, _features(spark, data_dir)), "labelled-vectors")
    return MM.reliance(examples, tb.networks(spark, data_dir))


def train_multimodal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains a classifier on features, text and image together; scores held-out and unlabelled listings."""
    out = new_work_dir(spark, "train_multimodal")
    labelled = _labelled_vectors(spark, data_dir, fit_and_write(spark, data_dir, out))
    unlabelled = _unlabelled_vectors(spark, data_dir, transform_and_write(spark, data_dir, out))
    return MM.train_and_score(spark, labelled, unlabelled, stratified_split(spark, data_dir), out)


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.train_classifier(_features(spark, data_dir), stratified_split(spark, data_dir))


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "train_model")
    return TR.train_model(spark, _features(spark, data_dir), stratified_split(spark, data_dir), out)


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled listing with an image, scored by a model fitted without its tenth of the listings."""
    kept = filter_with_assets(tb.listings(spark, data_dir), tb.train_assets(spark, data_dir))
    prepared = derive_features(kept, tb.stop_words(spark, data_dir), tb.lemmas(spark, data_dir))
    return VA.cross_validate(prepared, new_work_dir(spark, "cross_validate_model"))


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains three epochs, stops as an interrupted run would, resumes to the end, and returns
    the run's epoch history (each epoch exactly once)."""
    out = new_work_dir(spark, "resume_training")
    features = _features(spark, data_dir)
    parts = stratified_split(spark, data_dir)
    TR.train_model(spark, features, parts, out, stop_after=3)
    TR.train_model(spark, features, parts, out)
    return spark.read.parquet(f"{out}/history")
