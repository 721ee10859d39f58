"""Least squares with unit and year fixed effects on the adoption panel.

The model is ``y_it = a_i + l_t + x_it' b + e_it`` for units ``i`` observed in
years ``t``. Unit effects are absorbed exactly by demeaning every column within
its unit (a window over the unit key; a unit has at most one row per year, so
no group is large). Year effects enter as dummies for every panel year but the
first, demeaned the same way. Years are a short calendar list, so the number of
regressors ``p`` is bounded by years and cohorts, never by the row count.

Cross products are summed per partition with numpy (``mapInPandas``) into one
``(p + 1) x (p + 1)`` block per partition; the blocks are added with a grouped
sum over matrix positions, and only the final block reaches the driver, where
the ``p x p`` system is solved. Standard errors are clustered by unit: each
unit's score ``sum_t x_it e_it`` comes from one grouped sum, and the outer
products of the scores are added the same way.

Two estimators are built on it:

* ``twfe_effect`` -- the coefficient of "adopted by year t" (the usual two-way
  fixed-effects estimate, kept as a robustness comparison for ATT(g, t));
* ``sun_abraham`` -- the interaction-weighted event study: one coefficient per
  (cohort, year) with never-treated controls and each cohort's last
  pre-adoption year as reference, averaged over cohorts at each relative year
  with weights equal to each cohort's share of the units observed there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNIT = "cod_mpio"
YEAR = "anio"
COHORT = "gname"

from shiftpanel.session import materialize

DEFAULT_OUTCOME = "matricula_total"


@dataclass
class Fit:
    """Solved least-squares fit: names, estimates and clustered covariance of the regressors."""

    names: list[str]
    coef: np.ndarray
    cov: np.ndarray
    identified: np.ndarray
    n_obs: int
    n_units: int


def _outer_sum(df: DataFrame, vec: str, width: int) -> np.ndarray:
    """Sum over all rows of ``v v'`` for the array column ``vec`` of length ``width``."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                m = np.stack(batch[vec].to_numpy()).astype(float)
                acc += m.T @ m
        yield pd.DataFrame({"block": [acc.ravel().tolist()]})

    blocks = df.select(vec).mapInPandas(partial, "block array<double>")
    cells = (
        blocks.select(F.posexplode("block").alias("pos", "value"))
        .groupBy("pos")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    out = np.zeros(width * width)
    for row in cells:
        out[row["pos"]] = row["value"]
    return out.reshape(width, width)


def estimation_rows(rows: DataFrame, outcome: str, unit: str = UNIT) -> DataFrame:
    """Rows with a non-null outcome, of units that keep at least two such rows."""
    kept = rows.filter(F.col(outcome).isNotNull())
    n = F.count(F.lit(1)).over(Window.partitionBy(unit))
    return kept.withColumn("_rows_of_unit", n).filter(F.col("_rows_of_unit") > 1).drop("_rows_of_unit")


def identified_terms(gram: np.ndarray) -> np.ndarray:
    """Which coefficients the normal equations determine.

    A term that is constant within units, or takes part in a linear dependence
    with other terms, has no estimate of its own.
    """
    size = np.sqrt(np.diag(gram))
    live = size > 1e-6 * max(size.max(initial=0.0), 1.0)
    out = live.copy()
    idx = np.flatnonzero(live)
    if len(idx):
        values, vectors = np.linalg.eigh(gram[np.ix_(idx, idx)] / np.outer(size[idx], size[idx]))
        free = vectors[:, values < 1e-9 * values.max()]
        out[idx] = np.abs(free).max(axis=1, initial=0.0) < 1e-5
    return out


def fit_fixed_effects(rows: DataFrame, outcome: str, regressors: Sequence[tuple[str, Column]],
                      years: Sequence[int], unit: str = UNIT, year: str = YEAR) -> Fit:
    """OLS of ``outcome`` on ``regressors`` with unit and year effects; clustered by unit.

    ``rows`` holds one row per unit and year. Rows with a null outcome are left
    out; units left with a single row carry no information once their effect is
    absorbed and are left out as well.
    """
    year_terms = [(f"year_{y}", (F.col(year) == F.lit(y)).cast("double")) for y in list(years)[1:]]
    terms = list(regressors) + year_terms
    names = [n for n, _ in terms]
    p = len(terms)
    cols = [f"_x{j}" for j in range(p)]

    sized = estimation_rows(rows, outcome, unit).select(
        F.col(unit).alias("_unit"),
        F.col(outcome).cast("double").alias("_y"),
        *[c.cast("double").alias(cols[j]) for j, (_, c) in enumerate(terms)],
    )
    w = Window.partitionBy("_unit")
    demeaned = materialize(sized.select(
        "_unit",
        *[(F.col(c) - F.avg(c).over(w)).alias(c) for c in cols + ["_y"]],
    ), "demeaned")
    gram = _outer_sum(demeaned.select(F.array(*cols, "_y").alias("v")), "v", p + 1)
    counts = demeaned.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("_unit").alias("g")).first()
    n_obs, n_units = int(counts["n"]), int(counts["g"])
    xtx, xty = gram[:p, :p], gram[:p, p]
    identified = identified_terms(xtx)
    coef = np.full(p, np.nan)
    cov = np.full((p, p), np.nan)
    if identified.any():
        bread = np.linalg.pinv(xtx, hermitian=True)
        b = bread @ xty
        resid = F.col("_y")
        for c, bj in zip(cols, b):
            resid = resid - F.col(c) * F.lit(float(bj))
        scores = demeaned.groupBy("_unit").agg(F.array(*[F.sum(F.col(c) * resid) for c in cols]).alias("s"))
        meat = _outer_sum(scores, "s", p)
        dof = n_obs - int(np.linalg.matrix_rank(xtx, hermitian=True))
        correction = (n_units / (n_units - 1) if n_units > 1 else np.nan) * (
            (n_obs - 1) / dof if dof > 0 else np.nan
        )
        both = np.ix_(identified, identified)
        coef[identified] = b[identified]
        cov[both] = (correction * bread @ meat @ bread)[both]
    return Fit(names, coef, cov, identified, n_obs, n_units)


def _years_and_cohorts(panel: DataFrame) -> tuple[list[int], list[int]]:
    rows = panel.select(YEAR, COHORT).distinct().collect()
    years = sorted({r[0] for r in rows if r[0] is not None})
    cohorts = sorted({r[1] for r in rows if r[1] is not None and r[1] > 0})
    return years, cohorts


def adopted(cohort: str = COHORT, year: str = YEAR) -> Column:
    """1 in the adoption year and after for adopting units, else 0."""
    return ((F.col(cohort) > 0) & (F.col(year) >= F.col(cohort))).cast("double")


def twfe_effect(panel: DataFrame, outcome: str = DEFAULT_OUTCOME, treatment: Column | None = None) -> DataFrame:
    """Two-way fixed-effects estimate of ``treatment`` on ``outcome``, with unit-clustered standard error.

    The treatment is having adopted by the year of the row unless another column is given.

    Columns: outcome, estimate, std_error, t_stat, n_obs, n_units, n_years. The estimate is null
    where the panel does not determine it, as without units that adopt at another time or never.
    """
    years, _ = _years_and_cohorts(panel)
    fit = fit_fixed_effects(panel, outcome, [("treatment", adopted() if treatment is None else treatment)], years)
    est, var = float(fit.coef[0]), float(fit.cov[0, 0])
    se = float(np.sqrt(var)) if np.isfinite(var) and var >= 0 else None
    est_out = est if np.isfinite(est) else None
    t = est / se if se and est_out is not None else None
    schema = ("outcome string, estimate double, std_error double, t_stat double, n_obs bigint, "
              "n_units bigint, n_years int")
    return panel.sparkSession.createDataFrame(
        [(outcome, est_out, se, t, fit.n_obs, fit.n_units, len(years))], schema
    )


def _cohort_bases(years: list[int], cohorts: list[int]) -> dict[int, int]:
    bases = {}
    for g in cohorts:
        before = [y for y in years if y < g]
        if before:
            bases[g] = before[-1]
    return bases


def _known(value: float) -> float | None:
    """The estimate, or null where the panel does not determine it."""
    return float(value) if np.isfinite(value) else None


SUN_ABRAHAM_SCHEMA = ("g int, e int, t int, base int, n_obs bigint, catt double, catt_se double, "
                      "weight double, iw_att double, iw_se double")


def sun_abraham(panel: DataFrame, outcome: str = DEFAULT_OUTCOME) -> DataFrame:
    """Interaction-weighted event-study estimates by cohort and relative year.

    Sample: never-treated units (gname 0) and units of every cohort that has a
    panel year before its adoption (always-treated cohorts are left out).
    Regressors: one dummy per (cohort g, year t) for every panel year t except
    the cohort's reference year (its last year before g). ``catt`` is the
    coefficient of cohort g at relative year e = t - g. ``iw_att`` averages the
    cohorts' ``catt`` at e with ``weight`` = the cohort's share of the units
    observed at e (``n_obs``); ``iw_se`` treats the weights as fixed.
    Estimates that the panel does not determine are null, as are averages that need them.
    """
    spark = panel.sparkSession
    years, cohorts = _years_and_cohorts(panel)
    bases = _cohort_bases(years, cohorts)
    if not bases:
        return spark.createDataFrame([], SUN_ABRAHAM_SCHEMA)
    sample = panel.filter((F.col(COHORT) == 0) | F.col(COHORT).isin(list(bases)))
    cells = [(g, t) for g in bases for t in years if t != bases[g]]
    regressors = [
        (f"cohort_{g}_year_{t}", ((F.col(COHORT) == g) & (F.col(YEAR) == t)).cast("double"))
        for g, t in cells
    ]
    fit = fit_fixed_effects(sample, outcome, regressors, years)
    observed = {
        (r[COHORT], r[YEAR]): r["n"]
        for r in estimation_rows(sample, outcome).filter(F.col(COHORT) > 0)
        .groupBy(COHORT, YEAR).agg(F.count(F.lit(1)).alias("n")).collect()
    }

    by_e: dict[int, list[int]] = {}
    for j, (g, t) in enumerate(cells):
        if observed.get((g, t), 0) > 0:
            by_e.setdefault(t - g, []).append(j)

    rows = []
    for e, js in sorted(by_e.items()):
        n = np.array([observed[cells[j]] for j in js], dtype=float)
        w = n / n.sum()
        iw = _known(w @ fit.coef[js])
        v = float(w @ fit.cov[np.ix_(js, js)] @ w)
        iw_se = float(np.sqrt(v)) if np.isfinite(v) and v >= 0 else None
        for k, j in enumerate(js):
            g, t = cells[j]
            cv = float(fit.cov[j, j])
            rows.append((g, e, t, bases[g], int(n[k]), _known(fit.coef[j]),
                         float(np.sqrt(cv)) if np.isfinite(cv) and cv >= 0 else None,
                         float(w[k]), iw, iw_se))
    return spark.createDataFrame(rows, SUN_ABRAHAM_SCHEMA)
