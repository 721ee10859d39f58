"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation of the centred rows.

For the centred rows X, unit vectors v (one entry a dimension) and u (one entry a row) are
found in turn from Xv and X'u, so that X is bidiagonal between them; the singular vectors
of that small matrix give those of X. A left vector u is never stored: it is Xw for some w
with one entry a dimension, so one pass over the rows gives both products, and the inner
products that full reorthogonalisation needs are those of short vectors. Only sums with one
entry a dimension leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftpanel.llm.storage import stored

#: Entries are counted in steps of 1 / SCALE, from -SHIFT steps on.
SCALE, SHIFT = 1024, 100_000
#: Share of the largest singular value below which a residual, or a component, counts as none.
TINY = 1e-13


def whole_entries(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, x): the vectors in whole steps, without those that are null, empty or hold null, NaN or infinite entries.

    If vectors differ in length, the most common length counts (the larger one if tied).
    """
    real = lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))
    doubles = df.select(key, F.col(vector).cast("array<double>").alias("c")).where((F.size("c") > 0) & F.forall("c", real))
    steps = stored(doubles.select(key, F.transform("c", lambda e: F.floor(e * SCALE).cast("long") + SHIFT).alias("x")), "vectors")
    lengths = steps.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return steps.where(F.size("x") == (lengths["length"] if lengths else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(rows: DataFrame, run: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of what ``run`` gives for some of them: ``size`` doubles."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += run(_matrix(batch.column("x")))
        yield pa.RecordBatch.from_arrays([pa.array(total[i : i + 1]) for i in range(size)], names=names)

    names = [f"v{i}" for i in range(size)]
    if not size:
        return np.zeros(0)
    sums = rows.select("x").mapInArrow(partial, ", ".join(f"{name} double" for name in names)).agg(*(F.sum(name) for name in names))
    return np.array([value or 0.0 for value in sums.first()])


def _orthogonal(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its parts along ``others``; twice, for what rounding leaves."""
    for _ in range(2):
        for other in others:
            vector = vector - (other @ vector) * other
    return vector


def principal_directions(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X, squared, and their right singular vectors as rows.

    ``product(z)`` is X'Xz. A step that leads nowhere new goes on from a fresh direction. The
    search ends when all ``size`` dimensions are covered, or when the wanted vectors have
    settled and also stay so after a fresh start, which finds repeated values.
    """
    fresh, start = np.random.default_rng(12), None
    right, w, back, alpha, beta = [], [], [], [], []
    settled = False
    while len(right) < size:
        if start is None:
            start, link = _orthogonal(fresh.standard_normal(size), right), 0.0
            start = start / np.linalg.norm(start)
        right.append(start)
        z = start - link * w[-1] if w else start  # Xz = Xv minus its part along the last left vector
        there = product(z)
        for _ in range(2):
            for x, b in zip(w, back):
                along = x @ there
                z, there = z - along * x, there - along * b
        norm = np.sqrt(max(0.0, z @ there))
        scale = max([norm, *alpha])
        alpha.append(norm)
        beta.append(link)
        if norm <= TINY * scale or not scale:
            alpha[-1] = 0.0
            w.append(np.zeros(size))
            back.append(np.zeros(size))
            start = None
            continue
        w.append(z / norm)
        back.append(there / norm)
        after = _orthogonal(back[-1], right)
        link = float(np.linalg.norm(after))
        small = np.diag(alpha) + np.diag(beta[1:], 1)
        ends = np.linalg.svd(small)[0][-1, :wanted]
        start = after / link if link > TINY * scale else None
        if len(right) > wanted and (np.abs(link * ends) <= TINY * scale).all():
            if settled:
                break
            settled, start = True, None
    if not right:
        return np.zeros(0), np.zeros((0, size))
    _, values, turned = np.linalg.svd(np.diag(alpha) + np.diag(beta[1:], 1))
    kept = int((values[:wanted] > 1e-7 * values[0]).sum()) if values[0] else 0
    return values[:kept] ** 2, turned[:kept] @ np.array(right)


def whitened(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """Every vector along the leading principal components, scaled to unit variance there.

    Entries are first counted in whole steps (``whole_entries`` says which vectors are left out).
    Returns one row for each vector and component, numbered from 1 by falling variance: the key,
    component, n (vectors), deviation (the vector's squared distance from the mean, times n
    squared; exact), whitened, explained (the component's share of the variance) and
    identity_error (the largest entry of the whitened vectors' covariance minus the identity).
    Components without variance are left out, so equal vectors, like an empty table, give no
    rows. Repeated keys count as separate vectors; other columns are ignored. Raises
    OverflowError if a deviation exceeds a long.
    """
    rows = whole_entries(df, key, vector)
    first = rows.first()
    size = len(first["x"]) if first else 0
    n = rows.count()
    sums = {r["at"]: r["total"] for r in rows.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("total")).collect()}
    total = np.array([sums[i] for i in range(size)], np.int64)
    centred = lambda x: (n * x - total) / max(n, 1)
    variance = _summed(rows, lambda x: np.array([(centred(x) ** 2).sum()]), 1)[0] / max(n, 1)
    values, directions = principal_directions(lambda z: _summed(rows, lambda x: centred(x).T @ (centred(x) @ z), size), size, components)
    k, values = len(values), values / max(n, 1)
    scaled = lambda x: (centred(x) @ directions.T) / np.sqrt(values)
    spread = _summed(rows, lambda x: np.concatenate([(scaled(x).T @ scaled(x)).ravel(), scaled(x).sum(0)]), k * k + k) / max(n, 1)
    covariance = spread[: k * k].reshape(k, k) - np.outer(spread[k * k :], spread[k * k :])
    error = float(np.abs(covariance - np.eye(k)).max()) if k else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not k or not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            apart = n * x - total
            if (apart.astype(float) ** 2).sum(1).max() >= 2.0**63:
                raise OverflowError("a vector's deviation, times the squared number of vectors, exceeds a long")
            each = lambda values: pa.array(np.repeat(values, k))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key).take(each(np.arange(len(x)))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    each(np.full(len(x), n)),
                    each((apart**2).sum(1)),
                    pa.array(scaled(x).ravel()),
                    pa.array(np.tile(values / variance, len(x))),
                    each(np.full(len(x), error)),
                ],
                names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    made = f"`{key}` {df.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInArrow(run, made)
