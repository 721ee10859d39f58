"""Fixed-effects regressions of mothers' work, and all estimates side by side with one kind of error.

The regressions run on the outcome panel of ``survey.outcome_panel``, one for each outcome.
``with_left_out_errors`` computes four estimates of the effect of adoption. Each of them
depends on the municipalities only through sums, so leaving one out means taking its part
from the sums: one pass adds the sums up, a second one solves them without each municipality.
The size of the sums depends on the numbers of years and cohorts, not on that of rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftpanel.functions.codes import department_of
from shiftpanel.operators import effects, inference, regression, survey

#: A municipality's part in each sum (one row each), and the estimate that sums give (NaN: none).
Estimator = tuple[Callable[[np.ndarray, np.ndarray], np.ndarray], Callable[[np.ndarray], float]]


def effect_on_each(outcomes: DataFrame, treatment: Column | None = None) -> DataFrame:
    """Two-way fixed-effects coefficient of ``treatment`` (by default adoption) for each outcome of mothers.

    ``filas`` and ``municipios`` count what the fit uses: rows with a value, of municipalities
    with two such rows or more. Errors are clustered by municipality.
    """
    fits = [
        regression.twfe_effect(outcomes, name, treatment).select(
            F.col("outcome").alias("resultado"), F.col("n_obs").alias("filas"), F.col("n_units").alias("municipios"),
            F.col("estimate").alias("efecto"), F.col("std_error").alias("error_estandar"))
        for name in survey.OUTCOMES
    ]
    return reduce(DataFrame.unionByName, fits)


def event_study(outcomes: DataFrame) -> DataFrame:
    """``regression.sun_abraham`` for each outcome of mothers."""
    fits = [regression.sun_abraham(outcomes, name).select(F.lit(name).alias("resultado"), "*") for name in survey.OUTCOMES]
    return reduce(DataFrame.unionByName, fits)


def exposed_rows(outcomes: DataFrame, panel: DataFrame) -> DataFrame:
    """Outcome rows before adoption, with the coverage of the rest of their department as ``exposicion``.

    Coverage is in per cent of the pupils of the department's other municipalities, adopters
    or not. Rows without other municipalities, or whose others have no pupils, are left out.
    """
    place = [department_of("cod_mpio").alias("cod_dpto"), "anio"]
    totals = panel.groupBy(*place).agg(F.sum("matricula_total").alias("all_pupils"), F.sum("matricula_unica").alias("all_single"))
    own = panel.select("cod_mpio", *place, "matricula_total", "matricula_unica").join(totals, ["cod_dpto", "anio"])
    others = F.col("all_pupils") - F.col("matricula_total")
    rest = own.filter(others > 0).select("cod_mpio", "anio", (100 * (F.col("all_single") - F.col("matricula_unica")) / others).alias("exposicion"))
    before = (F.col("gname") == 0) | (F.col("anio") < F.col("gname"))
    return outcomes.filter(before).join(rest, ["cod_mpio", "anio"])


# Estimates from sums --------------------------------------------------------------------------

def group_time(years: np.ndarray, cohorts: list[int]) -> Estimator:
    """Mean of the group-time effects from adoption on, weighted by the cohorts' municipalities."""
    grid = np.array([c for c in effects.cells(years.tolist(), cohorts) if c[1] >= c[0]], int).reshape(-1, 3)
    g, t, base = grid.T

    def parts(y: np.ndarray, gname: np.ndarray) -> np.ndarray:
        change = y[:, np.searchsorted(years, t)] - y[:, np.searchsorted(years, base)]
        known, change, member = ~np.isnan(change), np.nan_to_num(change), gname[:, None] == g
        treated, control = known & member, known & (gname == 0)[:, None]
        return np.hstack([change * treated, treated, change * control, control, member])

    def estimate(sums: np.ndarray) -> float:
        gain, treated, drift, control, size = sums.reshape(5, -1)
        there = (treated > 0.5) & (control > 0.5)
        if not there.any():
            return np.nan
        return float(np.average(gain[there] / treated[there] - drift[there] / control[there], weights=size[there]))

    return parts, estimate


def _within(y: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each municipality's cross products of ``terms`` and ``y`` around its own means, and the cells that count."""
    used = ~np.isnan(y)
    used &= used.sum(1, keepdims=True) > 1
    columns = np.concatenate([terms, np.nan_to_num(y)[:, :, None]], 2) * used[:, :, None]
    means = columns.sum(1) / np.maximum(used.sum(1), 1)[:, None]
    apart = (columns - means[:, None, :]) * used[:, :, None]
    return np.einsum("utp,utq->upq", apart, apart).reshape(len(y), -1), used


def _coefficients(products: np.ndarray) -> np.ndarray:
    """Least-squares coefficients from summed cross products; NaN where the rows do not settle one."""
    width = int(np.sqrt(len(products)))
    gram, right = products.reshape(width, width)[:-1, :-1], products.reshape(width, width)[:-1, -1]
    gram = np.where(np.abs(gram) < 1e-9, 0.0, gram)
    fit = np.linalg.pinv(gram, hermitian=True, rcond=1e-10) @ right
    return np.where(regression.identified_terms(gram), fit, np.nan)


def _year_terms(years: np.ndarray, units: int) -> np.ndarray:
    return np.broadcast_to(np.eye(len(years))[:, 1:], (units, len(years), len(years) - 1))


def two_way(years: np.ndarray, cohorts: list[int]) -> Estimator:
    """The coefficient of adoption in ``regression.twfe_effect``."""

    def parts(y: np.ndarray, gname: np.ndarray) -> np.ndarray:
        adopted = (gname[:, None] > 0) & (years >= gname[:, None])
        return _within(y, np.concatenate([adopted[:, :, None], _year_terms(years, len(y))], 2))[0]

    return parts, lambda sums: float(_coefficients(sums)[0])


def interaction_weighted(years: np.ndarray, cohorts: list[int]) -> Estimator:
    """Mean of the cohorts' effects in ``regression.sun_abraham`` from adoption on, weighted by rows."""
    grid = np.array(effects.cells(years.tolist(), cohorts), int).reshape(-1, 3)
    g, t, _ = grid.T

    def parts(y: np.ndarray, gname: np.ndarray) -> np.ndarray:
        y = np.where(((gname == 0) | np.isin(gname, g))[:, None], y, np.nan)
        cells = (gname[:, None, None] == g) & (years[:, None] == t)
        products, used = _within(y, np.concatenate([cells, _year_terms(years, len(y))], 2))
        return np.hstack([(cells & used[:, :, None]).sum(1), products])

    def estimate(sums: np.ndarray) -> float:
        rows, fit = sums[: len(g)], _coefficients(sums[len(g) :])[: len(g)]
        there = (t >= g) & (rows > 0.5) & ~np.isnan(fit)
        return float(np.average(fit[there], weights=rows[there])) if there.any() else np.nan

    return parts, estimate


def two_stage(years: np.ndarray, cohorts: list[int]) -> Estimator:
    """Mean over all treated rows of the effects in ``inference.two_stage_effects``."""
    n = len(years)

    def parts(y: np.ndarray, gname: np.ndarray) -> np.ndarray:
        known, untreated = ~np.isnan(y), (gname[:, None] == 0) | (years < gname[:, None])
        base, y = known & untreated, np.nan_to_num(y)
        share = base / np.maximum(base.sum(1), 1)[:, None]
        apart = y - (y * share).sum(1)[:, None]
        gram = np.eye(n) * base[:, :, None] - share[:, :, None] * base[:, None, :]
        # Treated cells by the first untreated year of their municipality, which tells what they are linked with.
        first = np.eye(n)[base.argmax(1)] * base.any(1)[:, None]
        treated = first[:, :, None] * (known & ~untreated)[:, None, :]
        pieces = [gram, apart * base, base[:, :, None] * base[:, None, :], treated, treated * apart[:, None, :], treated[..., None] * share[:, None, None, :]]
        return np.hstack([p.reshape(len(y), -1) for p in pieces])

    def estimate(sums: np.ndarray) -> float:
        gram, right, linked, rows, apart, share = np.split(sums, np.cumsum([n * n, n, n * n, n * n, n * n]))
        by_year = np.linalg.pinv(gram.reshape(n, n), hermitian=True, rcond=1e-10) @ right
        group = inference.linked_years(np.round(linked.reshape(n, n)))
        rows = np.round(rows.reshape(n, n)) * (group[:, None] == group)
        if not rows.any():
            return np.nan
        effect = apart.reshape(n, n) - rows * by_year + share.reshape(n, n, n) @ by_year
        return float(effect[rows > 0].sum() / rows.sum())

    return parts, estimate


ESTIMATORS = {"grupo_tiempo": group_time, "twfe": two_way, "sun_abraham": interaction_weighted, "dos_etapas": two_stage}


def with_left_out_errors(outcomes: DataFrame) -> DataFrame:
    """Four estimates of the effect of adoption for each outcome, with errors from leaving municipalities out.

    The standard error is that of the jackknife: each municipality is left out in turn. Both
    columns are null where there is nothing to average, the error also where fewer than two
    estimates remain. The years compared stay those of the whole panel.
    """
    wide, years = inference.by_municipality(outcomes)
    cohorts = sorted(row["gname"] for row in wide.filter("gname > 0").select("gname").distinct().collect())
    schema = "resultado string, estimador string, efecto double, error_estandar double"
    if not len(years):
        return outcomes.sparkSession.createDataFrame([], schema)
    built = {name: make(years, cohorts) for name, make in ESTIMATORS.items()}
    wide = wide.repartition(outcomes.sparkSession.sparkContext.defaultParallelism, "cod_mpio")

    def each(some: pd.DataFrame) -> list[np.ndarray]:
        y, gname = np.stack(some["y"].to_numpy()).astype(float), some["gname"].to_numpy(int)
        return [parts(y, gname).astype(float) for parts, _ in built.values()]

    totals = inference.sums_by(wide, "resultado", lambda _, some: np.concatenate([p.sum(0) for p in each(some)]))
    widths = [p.shape[1] for p in each(pd.DataFrame({"y": [np.full(len(years), np.nan)], "gname": [0]}))]
    sums = {name: np.split(x, np.cumsum(widths)[:-1]) for name, x in totals.items()}
    whole = {name: [estimate(s) for (_, estimate), s in zip(built.values(), x)] for name, x in sums.items()}

    def left_out(name: str, some: pd.DataFrame) -> np.ndarray:
        """Per estimator: how many estimates remain, and the sums of their distances to the whole one and of the squares."""
        out = []
        for (_, estimate), parts, total, all_in in zip(built.values(), each(some), sums[name], whole[name]):
            apart = np.array([estimate(total - part) for part in parts]) - all_in
            apart = apart[~np.isnan(apart)]
            out.append([len(apart), apart.sum(), (apart**2).sum()])
        return np.array(out, float).ravel()

    rows = []
    for name, x in inference.sums_by(wide, "resultado", left_out).items():
        for estimator, effect, (m, total, squares) in zip(built, whole[name], x.reshape(-1, 3)):
            known = not np.isnan(effect)
            error = float(np.sqrt((m - 1) / m * max(squares - total**2 / m, 0.0))) if known and m >= 2 else None
            rows.append((name, estimator, effect if known else None, error))
    return outcomes.sparkSession.createDataFrame(rows, schema)
