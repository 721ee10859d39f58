"""Regressions of mothers' work, exposure to neighbours, and errors from leaving municipalities out."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftpanel.operators import inference, labour_models, survey
from tests.test_inference import SCHEMA, made_up


@pytest.fixture(scope="module")
def outcomes(spark):
    return spark.createDataFrame(made_up(units=25), SCHEMA).repartition(3)


def estimates(outcomes):
    """The four estimates by outcome, each from the function that returns its single effects."""
    sizes = {r.gname: r.n for r in outcomes.groupBy("gname").agg(F.count_distinct("cod_mpio").alias("n")).collect()}
    mean = lambda pairs: sum(x * n for x, n in pairs) / sum(n for _, n in pairs) if pairs else None
    att, events, stages = survey.adoption_effects(outcomes).collect(), labour_models.event_study(outcomes).collect(), inference.two_stage_effects(outcomes).collect()
    out = {(r.resultado, "twfe"): r.efecto for r in labour_models.effect_on_each(outcomes).collect()}
    for name in survey.OUTCOMES:
        out[name, "grupo_tiempo"] = mean([(r.efecto, sizes[r.g]) for r in att if r.resultado == name and r.t >= r.g])
        out[name, "sun_abraham"] = mean([(r.catt, r.n_obs) for r in events if r.resultado == name and r.e >= 0 and r.catt is not None])
        out[name, "dos_etapas"] = mean([(r.efecto, r.filas) for r in stages if r.resultado == name])
    return out


def test_report_equals_estimates_and_leaves_each_municipality_out(spark, outcomes):
    got = {(r.resultado, r.estimador): r for r in labour_models.with_left_out_errors(outcomes).collect()}
    want = estimates(outcomes)
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key].efecto == (None if value is None else pytest.approx(value, rel=1e-7)), key
        assert (got[key].error_estandar is None) == (value is None)

    # Errors against estimates that are computed anew from the other municipalities' values.
    rows = [r for r in outcomes.collect() if r.participacion is not None]
    years, units = np.array(sorted({r.anio for r in rows})), sorted({(r.cod_mpio, r.gname) for r in rows})
    y = np.full((len(units), len(years)), np.nan)
    for r in rows:
        y[units.index((r.cod_mpio, r.gname)), np.searchsorted(years, r.anio)] = r.participacion
    gname = np.array([g for _, g in units])
    for name, make in labour_models.ESTIMATORS.items():
        parts, estimate = make(years, sorted(set(gname[gname > 0].tolist())))
        left = np.array([estimate(parts(np.delete(y, u, 0), np.delete(gname, u)).sum(0)) for u in range(len(units))])
        left = left[~np.isnan(left)]
        error = np.sqrt((len(left) - 1) / len(left) * ((left - left.mean()) ** 2).sum())
        assert got["participacion", name].error_estandar == pytest.approx(error, rel=1e-6), name


def test_leaving_one_out_equals_estimates_without_it(outcomes):
    """The estimate from sums, against the single functions on a panel that lacks a municipality."""
    fewer = outcomes.filter("cod_mpio <> '00003'")
    got = {(r.resultado, r.estimador): r.efecto for r in labour_models.with_left_out_errors(fewer).collect()}
    assert {k: v and round(v, 7) for k, v in got.items()} == {k: v and round(v, 7) for k, v in estimates(fewer).items()}


def test_no_outcomes_give_no_report(spark):
    assert labour_models.with_left_out_errors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_exposure_is_coverage_of_the_other_municipalities(spark):
    panel = spark.createDataFrame(
        [("05001", 2014, 100.0, 10.0), ("05002", 2014, 50.0, 20.0), ("05003", 2014, 150.0, 0.0), ("08001", 2014, 10.0, 5.0),
         ("11001", 2014, 10.0, 5.0), ("11002", 2014, 0.0, 0.0)], "cod_mpio string, anio int, matricula_total double, matricula_unica double")
    outcomes = spark.createDataFrame([("05001", 2014, 0), ("05002", 2014, 2015), ("05003", 2014, 2014), ("08001", 2014, 0), ("11001", 2014, 0), ("11002", 2014, 0)],
                                     "cod_mpio string, anio int, gname int")
    got = {r.cod_mpio: r.exposicion for r in labour_models.exposed_rows(outcomes, panel).collect()}
    assert got == {"05001": 10.0, "05002": 4.0, "11002": 50.0}


def test_effect_of_a_planted_exposure(spark):
    rng = np.random.default_rng(2)
    rows = [(f"{u:05d}", t, 0, x := float(rng.random()), u + t + 3 * x, None, 1.0, -x) for u in range(9) for t in (2014, 2015, 2016)]
    df = spark.createDataFrame(rows, "cod_mpio string, anio int, gname int, exposicion double, participacion double, informalidad double, horas double, ingreso double")
    got = {r.resultado: r for r in labour_models.effect_on_each(df, F.col("exposicion")).collect()}
    assert got["participacion"].efecto == pytest.approx(3) and got["ingreso"].efecto == pytest.approx(-1)
    assert (got["participacion"].filas, got["participacion"].municipios) == (27, 9)
    assert got["informalidad"].efecto is None and got["horas"].efecto == pytest.approx(0, abs=1e-9)
