"""Named corpus jobs: (spark, folder of Parquet tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpanel.llm import decontamination, language_model, licences, minhash_groups, mixing, near_copies, private_data, quality, repeats, token_alignment, whitening


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the folder's tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, those in passages of 35 words that repeat anywhere, and a digest of the rest."""
    found = repeats.without_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of near copies that it belongs to."""
    return near_copies.near_copies(table(spark, folder, "documents"))


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's probability under a language model of six sevenths of the documents."""
    docs = table(spark, folder, "documents")
    return language_model.scored(docs, "crc32(cast(doc_id as string)) % 7 = 2")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the share of each item that is there."""
    return decontamination.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mix = mixing.mixed(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, by a model that a quarter of the labels is kept from."""
    docs, held_out = table(spark, folder, "documents").select("doc_id", "text"), F.expr("crc32(cast(doc_id as string)) % 4 = 2")
    model = quality.learned(docs, table(spark, folder, "labels"), held_out)
    score = F.col("quality_score")
    return quality.scored(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: strict finds by kind, a digest of these, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = private_data.with_spans(docs, private_data.learned(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [private_data.count(F.col("base_spans"), kind).alias(f"n_{kind}") for kind, *_ in private_data.STRICT]
    return found.select("doc_id", *counts, F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families that documents name."""
    return licences.notices_found(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its group of near duplicates by word pairs, and whether it is the one to keep."""
    found = minhash_groups.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight leading principal components, at unit variance."""
    return whitening.whitened(table(spark, folder, "embeddings"))


def token_alignment_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, how a byte-level and a sentencepiece tokenizer line up, and how common their token pairs are.

    ``tokenizer_dir`` (by default that of the environment variable TOKENIZER_DIR) holds both vocabularies.
    """
    files = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.alignment_counts(table(spark, folder, "documents"), f"{files}/byte_bpe_50k.tiktoken", f"{files}/piece_bpe_32k.model")
