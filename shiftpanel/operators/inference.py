"""Inference on what adoption does to mothers' work: dynamic effects, prior trends, two-stage effects.

All functions take the outcome panel of ``survey.outcome_panel``. It is reshaped to one row
for each outcome and municipality, with the values by year. Tasks reduce these rows to sums
whose size depends on the number of years and cohorts only; the small systems of equations
between two passes are solved from those sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftpanel.operators import survey
from shiftpanel.session import materialize

#: Share of the largest eigenvalue below which a covariance has no inverse.
SINGULAR = 1e-12


def sums_by(rows: DataFrame, key: str, run: Callable[[str, pd.DataFrame], np.ndarray]) -> dict[str, np.ndarray]:
    """For every value of ``key``, the sum of the vectors that ``run`` makes of some of its rows at a time."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, some in batch.groupby(key):
                totals[value] = totals.get(value, 0.0) + run(value, some)
        for value, total in totals.items():
            yield pd.DataFrame({"key": value, "at": np.arange(len(total)), "value": total})

    found: dict[str, dict[int, float]] = {}
    summed = rows.mapInPandas(partial, "key string, at long, value double").groupBy("key", "at").agg(F.sum("value").alias("value"))
    for row in summed.collect():
        found.setdefault(row["key"], {})[row["at"]] = row["value"]
    return {value: np.array([x[i] for i in range(len(x))]) for value, x in found.items()}


def by_municipality(outcomes: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """One row (resultado, cod_mpio, gname, y) for each outcome and municipality, and the years that ``y`` is ordered by.

    Years without a value are NaN.
    """
    years = sorted(row["anio"] for row in outcomes.select("anio").distinct().collect())
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("resultado"), F.col(name).cast("double").alias("y")) for name in survey.OUTCOMES)))
    long = outcomes.select("cod_mpio", "gname", "anio", each.alias("one")).select("cod_mpio", "gname", "anio", "one.*")
    values = [F.coalesce(F.max(F.when(F.col("anio") == year, F.col("y"))), F.lit(float("nan"))) for year in years]
    wide = long.groupBy("resultado", "cod_mpio", "gname").agg(F.array(*values).cast("array<double>").alias("y"))
    return materialize(wide, "outcomes_by_municipality"), np.array(years, int)


def _values(some: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.stack(some["y"].to_numpy()).astype(float), some["gname"].to_numpy(int)


# Group-time effects -----------------------------------------------------------------------

def effects_with_covariance(outcomes: DataFrame) -> dict[str, tuple[pd.DataFrame, np.ndarray]]:
    """Per outcome the rows of ``survey.adoption_effects`` and their covariance.

    The covariance adds up, over municipalities, the products of their influences. A
    treated municipality's influence on an effect is the distance of its change from the
    treated mean, divided by their number; that of a control counts likewise with a minus.
    """
    effects = {name: some.sort_values(["g", "t"]).reset_index(drop=True) for name, some in survey.adoption_effects(outcomes).toPandas().groupby("resultado")}
    wide, years = by_municipality(outcomes)

    def changes(name: str, some: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The change behind every effect, and whether the municipality is treated there, or a control."""
        y, gname = _values(some)
        rows = effects[name]
        change = y[:, np.searchsorted(years, rows["t"])] - y[:, np.searchsorted(years, rows["base"])]
        known = ~np.isnan(change)
        return np.nan_to_num(change), known & (gname[:, None] == rows["g"].to_numpy()), known & (gname[:, None] == 0)

    def sums(name: str, some: pd.DataFrame) -> np.ndarray:
        change, treated, control = changes(name, some)
        return np.concatenate([(change * treated).sum(0), (change * control).sum(0)])

    wide = wide.where(F.col("resultado").isin(list(effects)))
    totals = sums_by(wide, "resultado", sums)

    def products(name: str, some: pd.DataFrame) -> np.ndarray:
        change, treated, control = changes(name, some)
        n = effects[name][["n_tratados", "n_controles"]].to_numpy(float).T
        means = totals[name].reshape(2, -1) / n
        influence = treated * (change - means[0]) / n[0] - control * (change - means[1]) / n[1]
        return (influence.T @ influence).ravel()

    covariance = sums_by(wide, "resultado", products)
    return {name: (rows, covariance[name].reshape(len(rows), -1)) for name, rows in effects.items()}


def event_effects(outcomes: DataFrame) -> DataFrame:
    """Effect on each outcome by years since adoption ``e``, with its standard error.

    Effects of cohorts are averaged by their number of municipalities; negative ``e`` are placebos.
    """
    cohorts = {row["gname"]: row["n"] for row in outcomes.groupBy("gname").agg(F.count_distinct("cod_mpio").alias("n")).collect()}
    out = []
    for name, (rows, covariance) in effects_with_covariance(outcomes).items():
        since, size = (rows["t"] - rows["g"]).to_numpy(), rows["g"].map(cohorts).to_numpy(float)
        for e in np.unique(since):
            weight = np.where(since == e, size, 0.0) / size[since == e].sum()
            out.append((name, int(e), int((since == e).sum()), float(weight @ rows["efecto"]), float(np.sqrt(weight @ covariance @ weight))))
    return outcomes.sparkSession.createDataFrame(out, "resultado string, e int, cohortes bigint, efecto double, error_estandar double")


def chi_squared_tail(x: float, freedom: int) -> float:
    """The probability that a chi-squared variable with ``freedom`` degrees of freedom exceeds ``x``."""
    half = x / 2
    if half <= 0:
        return 1.0
    odd = freedom % 2
    tail, powers = odd * math.erfc(math.sqrt(half)), (i + odd / 2 for i in range(freedom // 2))
    return min(1.0, tail + sum(math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in powers))


def pre_trend_test(outcomes: DataFrame) -> DataFrame:
    """Joint test for each outcome that all effects before adoption are zero.

    ``estadistico`` and ``p_valor`` are null where the effects' covariance has no inverse.
    """
    out = []
    for name, (rows, covariance) in effects_with_covariance(outcomes).items():
        before = np.flatnonzero(rows["t"] < rows["g"])
        if not len(before):
            continue
        effect, spread = rows["efecto"].to_numpy(float)[before], covariance[np.ix_(before, before)]
        values, directions = np.linalg.eigh(spread)
        statistic = None if values[0] <= SINGULAR * values[-1] else float(((directions.T @ effect) ** 2 / values).sum())
        out.append((name, len(before), statistic, None if statistic is None else chi_squared_tail(statistic, len(before))))
    return outcomes.sparkSession.createDataFrame(out, "resultado string, efectos bigint, estadistico double, p_valor double")


# Two-stage effects ------------------------------------------------------------------------

def linked_years(together: np.ndarray) -> np.ndarray:
    """A label for every year: the first year that it is linked with through municipalities observed in both."""
    reach = np.eye(len(together)) + together > 0
    for _ in reach:
        reach = reach @ reach
    return reach.argmax(1)


def two_stage_effects(outcomes: DataFrame) -> DataFrame:
    """Effect on each outcome by years since adoption, against what untreated rows lead to expect.

    A constant for each municipality and for each year is fitted to the untreated rows: those
    of municipalities that never adopt, and those before adoption. The effect of a treated row
    is its value minus its two constants; rows whose sum of constants the untreated rows don't
    settle are left out. The standard error is clustered by municipality and allows for the
    first fit.
    """
    wide, years = by_municipality(outcomes)
    n_years = len(years)

    def parts(some: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Values, untreated and treated cells, and the weight of an untreated cell in its municipality's mean."""
        y, gname = _values(some)
        untreated = (gname[:, None] == 0) | (years < gname[:, None])
        known = ~np.isnan(y)
        base = known & untreated
        return np.nan_to_num(y), base, known & ~untreated & base.any(1)[:, None], base / np.maximum(base.sum(1), 1)[:, None]

    def normal_equations(name: str, some: pd.DataFrame) -> np.ndarray:
        y, base, _, share = parts(some)
        apart = np.where(base, y - (y * share).sum(1)[:, None], 0.0)
        linked = base.astype(float).T @ base
        return np.concatenate([(np.diag(base.sum(0)) - share.T @ base).ravel(), apart.sum(0), linked.ravel()])

    first, solved = sums_by(wide, "resultado", normal_equations), {}
    for name, x in first.items():
        gram, right, linked = np.split(x, [n_years**2, n_years**2 + n_years])
        inverse = np.linalg.pinv(gram.reshape(n_years, -1), hermitian=True, rcond=1e-10)
        solved[name] = inverse, inverse @ right, linked_years(linked.reshape(n_years, -1))

    events = np.arange(0, (years[-1] - years[0] if n_years else 0) + 1)

    def effects(name: str, some: pd.DataFrame):
        """Residuals of untreated cells, effects of treated ones, and the treated cells of every event year."""
        y, base, treated, share = parts(some)
        _, by_year, group = solved[name]
        own = ((y - by_year) * share).sum(1)
        left = y - by_year - own[:, None]
        treated &= group[base.argmax(1)][:, None] == group
        at = treated[:, None, :] & (years - some["gname"].to_numpy(int)[:, None] == events[:, None, None]).transpose(1, 0, 2)
        return np.where(base, left, 0.0), np.where(treated, left, 0.0), at, share

    def totals(name: str, some: pd.DataFrame) -> np.ndarray:
        _, effect, at, share = effects(name, some)
        per_year = at.sum(0) - np.einsum("ie,it->et", at.sum(2), share)
        return np.concatenate([at.sum((0, 2)), (at * effect[:, None, :]).sum((0, 2)), per_year.ravel()])

    means = {}
    for name, x in sums_by(wide, "resultado", totals).items():
        rows, total, per_year = np.split(x, [len(events), 2 * len(events)])
        held = np.maximum(rows, 1)
        means[name] = rows, total / held, (per_year.reshape(len(events), -1) / held[:, None]) @ solved[name][0]

    def squares(name: str, some: pd.DataFrame) -> np.ndarray:
        residual, effect, at, _ = effects(name, some)
        rows, mean, on_years = means[name]
        own = (at * (effect[:, None, :] - mean[:, None])).sum(2) / np.maximum(rows, 1)
        return ((own - residual @ on_years.T) ** 2).sum(0)

    spread = sums_by(wide, "resultado", squares)
    out = [(name, int(e), int(rows[i]), float(mean[i]), float(np.sqrt(spread[name][i]))) for name, (rows, mean, _) in means.items() for i, e in enumerate(events) if rows[i]]
    return outcomes.sparkSession.createDataFrame(out, "resultado string, e int, filas bigint, efecto double, error_estandar double")
