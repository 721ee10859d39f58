"""Minhash fingerprints of whole texts, and the search for similar ones by signature bands.

A fingerprint has the 16-bit tails of the least values that a number of universal hash
functions take over the text's shingles; the share of equal ones estimates the Jaccard
similarity of the shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from shiftpanel.llm.blocks import pieces
from shiftpanel.llm.words import mixed, shingle_sets, shingles, words

#: Hash functions, and minima in a band of the search.
HASHES, BAND = 128, 4

_FACTORS, _TERMS = np.random.default_rng(29).integers(1, 2**63, (2, HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhashes(texts: pa.Array, k: int = 5) -> np.ndarray:
    """A row of HASHES 16-bit minima for every text; zeros for a text without words."""
    every, first = shingles(words(texts, lower=True), k)
    out = np.zeros((len(texts), HASHES), np.uint16)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        for i, (factor, term) in enumerate(zip(_FACTORS, _TERMS)):
            least = np.minimum.reduceat(every * factor + term, first[filled])
            out[filled, i] = (mixed(least) >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    return out


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with a binary fingerprint for each text column in ``columns`` (text column: new name).

    The text columns themselves are left out. Null, empty and blank texts have the same
    fingerprint, of zeros; equal texts have equal ones; other columns stay; an empty table
    stays empty.
    """
    rest = [f for f in df.schema.fields if f.name not in columns]
    schema = StructType([*rest, *(StructField(name, BinaryType()) for name in columns.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 1 << 20, next(iter(columns))):
                made = [pa.array([r.tobytes() for r in minhashes(part.column(c))], pa.binary()) for c in columns]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in rest), *made], names=schema.names)

    return df.mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal minima of two fingerprints, 0 to 1; null if one is missing."""
    piece = lambda x, i: F.substring(x, 2 * i + 1, 2)
    equal = F.lit(0)
    for i in range(HASHES):
        equal = equal + (piece(a, i) == piece(b, i)).cast("int")
    return equal / F.lit(float(HASHES))


def similar(docs: DataFrame, t: float = 0.75, k: int = 5) -> DataFrame:
    """Pairs (doc_id, least_id, similarity): documents similar to the first one they share a band with.

    Bands of minima are joined on their values, each document with the smallest doc_id of its
    band only, so common bands stay cheap; the whole shingle sets of a pair decide. Texts
    without words, null ids and pairs of one id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    marks = with_fingerprints(docs, {"text": "mark"}).where(F.col("mark") != F.lit(bytes(2 * HASHES)))
    bands = F.array(*(F.xxhash64(F.lit(i), F.substring("mark", 2 * BAND * i + 1, 2 * BAND)) for i in range(HASHES // BAND)))
    banded = marks.select("doc_id", F.explode(bands).alias("band"))
    least = banded.groupBy("band").agg(F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = banded.join(least, "band").where("doc_id > least_id").select("doc_id", "least_id").distinct()
    whole = pairs.join(docs, "doc_id").join(docs.select(F.col("doc_id").alias("least_id"), F.col("text").alias("other")), "least_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (x, fx), (y, fy) = (shingle_sets(words(batch.column(c), lower=True), k) for c in ("text", "other"))
            common = np.array([len(np.intersect1d(x[a:b], y[c:d], assume_unique=True)) for a, b, c, d in zip(fx, fx[1:], fy, fy[1:])])
            share = common / np.maximum(1, np.diff(fx) + np.diff(fy) - common)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("least_id"), pa.array(share)], names=["doc_id", "least_id", "similarity"])

    return whole.select("doc_id", "least_id", "text", "other").mapInArrow(compare, "doc_id long, least_id long, similarity double").where(F.col("similarity") >= t).distinct()
