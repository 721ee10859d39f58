"""Text quality classifier: a support vector machine on naive Bayes features.

Features are indicators of byte n-grams, each scaled by the log ratio of its shares among
good and bad texts. The linear hinge-loss model is fitted by dual coordinate descent on a
bounded sample of labelled documents; a part of the sample that the fit doesn't see turns
margins into probabilities. Every document is then scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shiftpanel.llm.blocks import pieces
from shiftpanel.llm.words import buffers

#: Bytes in a feature's n-gram, and the number of features.
GRAM, FEATURES = 3, 1 << 16
#: Labelled documents to learn from at most.
SAMPLE = 6000


class Model(NamedTuple):
    """Feature weights, bias, and the slope and offset from margin to log odds."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct n-grams of every text, as 16-bit numbers; shorter texts have none."""
    data, bounds = buffers(texts)
    gram = np.zeros(max(len(data) - GRAM + 1, 0), np.uint32)
    for j in range(GRAM):
        gram = gram * np.uint32(0x01000193) + data[j : j + len(gram)]
    gram = ((gram * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)
    out, seen = [], np.zeros(FEATURES, bool)
    for a, b in zip(bounds, bounds[1:]):
        own = gram[a : max(a, b - GRAM + 1)]
        seen[own] = True
        out.append(np.flatnonzero(seen).astype(np.uint16) if len(own) > 8192 else np.unique(own))
        seen[own] = False
    return out


def _margin(rows: list[np.ndarray], weights: np.ndarray, bias: float) -> np.ndarray:
    return np.array([weights[r].sum() / max(1.0, len(r)) ** 0.5 for r in rows]) + bias


def fit(rows: list[np.ndarray], good: np.ndarray, rounds: int = 12, cost: float = 1.0, seed: int = 0) -> Model:
    """Fits weights to four fifths of the rows and the probabilities to the rest.

    With one class only, or none, every text gets the same probability.
    """
    share = (good.sum() + 1) / (len(good) + 2)
    if len(rows) < 10 or good.all() or not good.any():
        return Model(np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    fitted = np.arange(len(rows)) % 5 > 0
    count = np.ones((2, FEATURES))
    for r, y in zip(rows, good):
        count[int(y), r] += 1
    ratio = np.log(count[1] / count[1].sum()) - np.log(count[0] / count[0].sum())
    scaled = [ratio[r] / max(1.0, len(r)) ** 0.5 for r in rows]
    norm = np.array([float(x @ x) + 1 for x in scaled])
    limit = cost * np.where(good, 0.5 / share, 0.5 / (1 - share))
    sign, alpha = np.where(good, 1.0, -1.0), np.zeros(len(rows))
    w, bias, rng = np.zeros(FEATURES), 0.0, np.random.default_rng(seed)
    for _ in range(rounds):
        for i in rng.permutation(np.flatnonzero(fitted)):
            r, x = rows[i], scaled[i]
            slack = 1 - sign[i] * (float(w[r] @ x) + bias)
            new = min(max(alpha[i] + slack / norm[i], 0.0), limit[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                w[r] += step * x
                bias += step
                alpha[i] = new
    w *= ratio
    margin, y = _margin([r for r, f in zip(rows, fitted) if not f], w, bias), good[~fitted].astype(float)
    slope, offset = 1.0, 0.0
    for _ in range(50):  # Newton steps of a logistic regression on the margin, slightly drawn to slope 1
        p = 1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))
        v = p * (1 - p) + 1e-6
        grad = np.array([((p - y) * margin).sum() + 0.5 * (slope - 1), (p - y).sum() + 0.05 * offset])
        hess = np.array([[(v * margin * margin).sum() + 0.5, (v * margin).sum()], [(v * margin).sum(), v.sum() + 0.05]])
        slope, offset = np.array([slope, offset]) - np.linalg.solve(hess, grad)
    return Model(w, bias, max(float(slope), 0.05), float(offset))


def learned(docs: DataFrame, labels: DataFrame, held_out: Column, sample: int = SAMPLE) -> Model:
    """A model of ``labels`` (doc_id, quality) without the held-out ones, from ``sample`` documents at most.

    The sample goes by a hash of the doc_id. Labels that are null, or contradict each other, don't count.
    """
    known = labels.where(~held_out & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
    chosen = known.where("quality = most").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "quality": part.column("quality"), "grams": pa.array([f.tobytes() for f in features(part.column("text"))], pa.binary())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("long").alias("quality"))), "doc_id")
    found = texts.mapInArrow(run, "doc_id long, quality long, grams binary").dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    return fit([np.frombuffer(x.as_buffer(), np.uint16) for x in found.column("grams")], found.column("quality").to_numpy() > 0)


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column quality_score: the probability, 0 to 1, that the text is good.

    Only the text counts. Null, empty and very short texts get the model's prior belief; an
    empty table stays empty. A column quality_score in ``docs`` is replaced.
    """
    docs = docs.drop("quality_score")
    schema = StructType([*docs.schema.fields, StructField("quality_score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                odds = model.slope * _margin(features(part.column("text")), model.weights, model.bias) + model.offset
                score = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], names=[*part.schema.names, "quality_score"])

    return docs.mapInArrow(run, schema)
