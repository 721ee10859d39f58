"""Which municipalities adopt early: a discrete-time hazard model of adoption.

Each municipality is observed every year until it adopts. The log odds of adopting in a
year are a constant of that year plus the municipality's base values times their
coefficients, fitted by reweighted least squares; every step is one pass over the rows that
sums a small matrix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftpanel.operators.inference import sums_by
from shiftpanel.session import materialize

BASE_YEARS = (2014, 2015)
TERMS = ("log_matricula", "participacion", "log_ingreso")
#: Steps of the fit, and the share of its first information below which a direction has no finite estimate.
STEPS, FLAT = 100, 1e-9


def rows_at_risk(panel: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(anio, adopts, TERMS): municipalities after the base years, until they adopt, beside their base values.

    Municipalities that lack a base value, or have a mean of 0 or less where a logarithm is
    taken, are left out, as are years in which all or none adopt.
    """
    base = F.col("anio").isin(*BASE_YEARS)
    size = panel.where(base).groupBy("cod_mpio").agg(F.avg("matricula_total").alias("matricula"))
    work = outcomes.where(base).groupBy("cod_mpio").agg(F.avg("participacion").alias("participacion"), F.avg("ingreso").alias("ingreso"))
    known = size.join(work, "cod_mpio").where("matricula > 0 and ingreso > 0 and participacion is not null")
    values = known.select("cod_mpio", F.log("matricula").alias("log_matricula"), "participacion", F.log("ingreso").alias("log_ingreso"))
    risk = panel.where((F.col("anio") > max(BASE_YEARS)) & ((F.col("gname") == 0) | (F.col("anio") <= F.col("gname"))))
    rows = materialize(risk.select("cod_mpio", "anio", (F.col("anio") == F.col("gname")).cast("double").alias("adopts")).join(values, "cod_mpio"), "at_risk")
    mixed = rows.groupBy("anio").agg(F.min("adopts").alias("least"), F.max("adopts").alias("most")).where("least < most")
    return rows.join(mixed.select("anio"), "anio", "left_semi")


def fitted(rows: DataFrame, terms: tuple[str, ...] = TERMS) -> tuple[np.ndarray, np.ndarray] | None:
    """Maximum-likelihood coefficients of ``terms`` and their standard errors; None without a unique finite maximum."""
    years = sorted(row["anio"] for row in rows.select("anio").distinct().collect())
    spread = rows.agg(*(F.avg(t).alias(f"mean_{t}") for t in terms), *(F.stddev_pop(t).alias(f"sd_{t}") for t in terms)).first()
    if not years or any(not spread[f"sd_{t}"] for t in terms):
        return None
    mean, scale = (np.array([spread[f"{of}_{t}"] for t in terms]) for of in ("mean", "sd"))
    size = len(terms) + len(years)
    ready = rows.withColumn("model", F.lit("adoption"))

    def step(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slope and information of the log likelihood at the coefficients ``at``."""

        def run(_: str, some: pd.DataFrame) -> np.ndarray:
            x = np.hstack([(some[list(terms)].to_numpy(float) - mean) / scale, some["anio"].to_numpy()[:, None] == np.array(years)])
            expected = 1 / (1 + np.exp(-np.clip(x @ at, -700, 700)))
            return np.concatenate([x.T @ (some["adopts"].to_numpy(float) - expected), ((x.T * (expected * (1 - expected))) @ x).ravel()])

        both = sums_by(ready, "model", run)["adoption"]
        return both[:size], both[size:].reshape(size, size)

    at = np.zeros(size)
    slope, information = step(at)
    values, directions = np.linalg.eigh(information)
    if values[0] <= FLAT * values[-1]:
        return None
    whiten = directions / np.sqrt(values)
    for _ in range(STEPS):
        move = np.linalg.solve(information, slope)
        at = at + move / max(1.0, np.abs(move).max() / 2)
        slope, information = step(at)
        if np.linalg.eigvalsh(whiten.T @ information @ whiten)[0] <= FLAT:
            return None
        if np.abs(move).max() < 1e-9:
            return at[: len(terms)] / scale, np.sqrt(np.diag(np.linalg.inv(information))[: len(terms)]) / scale
    return None


def early_adoption_model(panel: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How base values of municipalities move the odds of adopting in a year: one row for each value.

    ``coeficiente`` and ``error_estandar`` are null where no unique finite maximum exists.
    """
    rows = materialize(rows_at_risk(panel, outcomes), "hazard_rows")
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("adopts"), F.lit(0.0)).alias("adoptions")).first()
    found = fitted(rows)
    estimates = [(None, None)] * len(TERMS) if found is None else [(float(c), float(e)) for c, e in zip(*found)]
    return panel.sparkSession.createDataFrame(
        [(term, *estimate, counts["n"], int(counts["adoptions"])) for term, estimate in zip(TERMS, estimates)],
        "termino string, coeficiente double, error_estandar double, filas bigint, adopciones bigint")
