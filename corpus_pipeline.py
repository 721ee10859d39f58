"""The corpus pipeline: documents in, a clean, deduplicated, redacted and mixed training set out.

Every stage takes (spark, docs, folder of the run's tables) and returns the documents that
it keeps, with their columns; the last adds what the mix decided. ``run`` applies them in
order and stores what each one keeps, so a stage is computed once and a lost executor costs
no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpanel.llm import decontamination, mixing, near_copies, private_data, quality
from shiftpanel.llm.storage import stored

#: Documents less likely than this to be good are rejected.
LEAST_QUALITY = 0.5


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier, learned from the folder's labels, accepts."""
    model = quality.learned(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.lit(False))
    return quality.scored(docs, model).where(F.col("quality_score") >= LEAST_QUALITY).drop("quality_score")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Documents without a doc_id are compared like all others, under a number from their text
    that is larger than any real id; so they stay only where no near copy has an id.
    """
    key = "_".join(["key", *docs.columns])  # a name that no column has
    numbered = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), F.expr("shiftrightunsigned(xxhash64(text), 2) + 4611686018427387904")))
    groups = near_copies.near_copies(numbered.select(F.col(key).alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(key)).distinct()
    return numbered.join(first, key, "left_semi").dropDuplicates([key, "text"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that contain no item of the folder's benchmark.

    What is found counts for a doc_id together with its text, so it also holds for documents
    without an id, and not for other texts under the same one.
    """
    key = F.xxhash64("doc_id", "text")
    leaks = decontamination.contained_items(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    found = leaks.select(F.col("doc_id").alias("leaking")).distinct()
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["leaking"], "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; n_chars follows where it exists."""
    found = private_data.with_spans(docs, private_data.learned(docs))
    clean = found.withColumn("text", private_data.redacted(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def mix_of_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with the number of copies."""
    return mixing.mixed(docs).where("copies > 0")


STAGES = [
    ("quality classifier", good_documents),
    ("near copies", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("source mix", mix_of_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
