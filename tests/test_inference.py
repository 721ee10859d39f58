"""Dynamic effects, trend test, two-stage effects and hazard model against direct computations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shiftpanel.operators import hazard, inference, survey

YEARS = [2014, 2015, 2016, 2018, 2019]
SCHEMA = "cod_mpio string, anio int, gname int, participacion double, informalidad double, horas double, ingreso double"


def made_up(trend=0.0, units=60):
    """An unbalanced panel made up for the tests; ``trend`` grows before adoption and only among adopters."""
    rng, rows = np.random.default_rng(5), []
    for u in range(units):
        gname = [0, 0, 2016, 2018, 2019][u % 5]
        for t in YEARS:
            if rng.random() < 0.15:
                continue
            y = u % 7 + 0.5 * (t - 2014) + 0.1 * rng.standard_normal() + (trend * (t - 2014) if gname else 0)
            y += 2.0 + 0.3 * (t - gname) if gname and t >= gname else 0
            rows.append((f"{u:05d}", t, gname, y, None if rng.random() < 0.3 else y * y, -3 * y, None))
    # The only unit of its cohort: it is treated from the first year on, so nothing settles its constant.
    return [*rows, ("90000", 2014, 2014, 1.0, 1.0, 1.0, 1.0), ("90000", 2015, 2014, 1.0, 1.0, 1.0, 1.0)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def outcomes(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def direct_two_stage(cells):
    """Effects and standard errors by event year, with one dummy for every unit and year."""
    base = [c for c in cells if c[2] == 0 or c[1] < c[2]]
    if not base:
        return {}
    units, years = sorted({c[0] for c in base}), sorted({c[1] for c in base})
    design = lambda some: np.array([[float(c[0] == u) for u in units] + [float(c[1] == t) for t in years] for c in some])
    x, y = design(base), np.array([c[3] for c in base])
    inverse = np.linalg.pinv(x.T @ x)
    fit = inverse @ x.T @ y
    out = {}
    for e in range(6):
        treated = [c for c in cells if c[2] and c[1] - c[2] == e and c[0] in units and c[1] in years]
        if not treated:
            continue
        z = design(treated)
        effect = np.array([c[3] for c in treated]) - z @ fit
        weights = -x @ inverse @ z.mean(0)
        score = dict.fromkeys({c[0] for c in cells}, 0.0)
        for c, w, r in zip(base, weights, y - x @ fit):
            score[c[0]] += w * r
        for c, r in zip(treated, effect - effect.mean()):
            score[c[0]] += r / len(treated)
        out[e] = len(treated), effect.mean(), math.sqrt(sum(s * s for s in score.values()))
    return out


def test_two_stage_effects_are_those_of_direct_least_squares(outcomes, rows):
    got = inference.two_stage_effects(outcomes).collect()
    for i, name in enumerate(survey.OUTCOMES):
        want = direct_two_stage([(*r[:3], r[3 + i]) for r in rows if r[3 + i] is not None])
        assert {r.e: (r.filas, pytest.approx(r.efecto), pytest.approx(r.error_estandar)) for r in got if r.resultado == name} == want
    assert next(r.efecto for r in got if (r.resultado, r.e) == ("participacion", 0)) == pytest.approx(2, abs=0.15)


def direct_influences(cells):
    """{(g, t): (effect, {unit: influence})} of one outcome."""
    value = {(c[0], c[1]): c[3] for c in cells}
    cohort, out = {c[0]: c[2] for c in cells}, {}
    for g in {g for g in cohort.values() if g > YEARS[0]}:
        base = max(y for y in YEARS if y < g)
        for t in YEARS:
            change = {u: value[u, t] - value[u, base] for u in cohort if (u, t) in value and (u, base) in value}
            sides = [{u: c for u, c in change.items() if cohort[u] == own} for own in (g, 0)]
            if t != base and all(sides):
                means = [sum(s.values()) / len(s) for s in sides]
                out[g, t] = means[0] - means[1], {u: sign * (c - m) / len(s) for s, m, sign in zip(sides, means, (1, -1)) for u, c in s.items()}
    return out


def test_event_effects_and_their_errors(outcomes, rows):
    got = {(r.resultado, r.e): r for r in inference.event_effects(outcomes).collect()}
    size = {g: len({r[0] for r in rows if r[2] == g}) for g in {r[2] for r in rows}}
    seen = 0
    for i, name in enumerate(survey.OUTCOMES):
        found = direct_influences([(*r[:3], r[3 + i]) for r in rows if r[3 + i] is not None])
        for e in {t - g for g, t in found}:
            at = {k: v for k, v in found.items() if k[1] - k[0] == e}
            total = sum(size[g] for g, _ in at)
            units = {u for _, own in at.values() for u in own}
            spread = sum(sum(size[g] * own.get(u, 0) for (g, _), (_, own) in at.items()) ** 2 for u in units)
            row = got[name, e]
            assert (row.cohortes, row.efecto, row.error_estandar) == (
                len(at), pytest.approx(sum(size[g] * a for (g, _), (a, _) in at.items()) / total), pytest.approx(math.sqrt(spread) / total))
            seen += 1
    assert seen == len(got) > 15


def test_trend_test_rejects_a_trend_and_accepts_none(spark, outcomes):
    flat = {r.resultado: r for r in inference.pre_trend_test(outcomes).collect()}
    steep = {r.resultado: r for r in inference.pre_trend_test(spark.createDataFrame(made_up(trend=0.3), SCHEMA)).collect()}
    assert flat["participacion"].p_valor > 0.01 > 1e-6 > steep["participacion"].p_valor
    assert flat["horas"].estadistico == pytest.approx(flat["participacion"].estadistico)  # -3 times the same values
    assert "ingreso" not in flat and flat["participacion"].efectos == 6


def test_too_few_municipalities_give_no_statistic(spark):
    few = [(u, t, g, float(hash(u) % 5 + t * (1 + g)), None, None, None) for u, g in (("1", 2018), ("2", 0)) for t in YEARS]
    rows = inference.pre_trend_test(spark.createDataFrame(few, SCHEMA)).collect()
    assert [(r.efectos, r.estadistico, r.p_valor) for r in rows] == [(2, None, None)]
    empty = spark.createDataFrame([], SCHEMA)
    assert all(run(empty).count() == 0 for run in (inference.pre_trend_test, inference.event_effects, inference.two_stage_effects))


def test_chi_squared_tail_at_known_points():
    for x, freedom in ((3.841459, 1), (5.991465, 2), (7.814728, 3), (18.307038, 10), (24.995790, 15)):
        assert inference.chi_squared_tail(x, freedom) == pytest.approx(0.05, rel=1e-5)
    assert inference.chi_squared_tail(0.0, 4) == 1.0


def at_risk(spark, adopts, n=4000):
    rng, rows = np.random.default_rng(3), []
    for _ in range(n):
        x, year = rng.standard_normal(3) * (1, 0.1, 2) + (8, 0.5, 13), int(rng.integers(2016, 2020))
        rows.append((year, float(adopts(rng, x, year)), *map(float, x)))
    return spark.createDataFrame(rows, "anio int, adopts double, log_matricula double, participacion double, log_ingreso double")


def test_hazard_model_recovers_planted_coefficients(spark):
    odds = lambda x, year: -2 + 0.2 * (year - 2016) + 0.8 * (x[0] - 8) - 3 * (x[1] - 0.5) + 0.1 * (x[2] - 13)
    found, errors = hazard.fitted(at_risk(spark, lambda rng, x, year: rng.random() < 1 / (1 + math.exp(-odds(x, year)))))
    assert (np.abs(found - (0.8, -3, 0.1)) < 3.5 * errors).all() and (errors < (0.1, 0.7, 0.05)).all()


def test_hazard_model_without_a_finite_maximum(spark):
    assert hazard.fitted(at_risk(spark, lambda rng, x, year: x[0] > 8, 300)) is None
    assert hazard.fitted(at_risk(spark, lambda rng, x, year: rng.random() < 0.5, 300).selectExpr(
        "anio", "adopts", "log_matricula", "participacion", "2 * log_matricula + participacion as log_ingreso")) is None


def test_municipalities_at_risk(spark):
    panel = spark.createDataFrame(
        [(u, t, size, g) for u, g, size in (("a", 2016, 10.0), ("b", 0, 20.0), ("c", 2015, 5.0), ("d", 0, 0.0)) for t in YEARS],
        "cod_mpio string, anio int, matricula_total double, gname int")
    work = spark.createDataFrame([(u, 2014, 0, 0.5, None, None, 100.0) for u in "abcd"], SCHEMA)
    rows = hazard.rows_at_risk(panel, work).collect()
    assert sorted((r.cod_mpio, r.anio, r.adopts) for r in rows) == [("a", 2016, 1.0), ("b", 2016, 0.0)]
    model = hazard.early_adoption_model(panel, work).collect()
    assert [(r.termino, r.coeficiente, r.filas, r.adopciones) for r in model] == [(t, None, 2, 1) for t in hazard.TERMS]


def test_mothers_are_of_working_age_with_children_of_school_age(spark):
    """Households made up for the test: (household, relation, sex, age)."""
    people = [(1, 1, 2, 56), (1, 3, 1, 10), (2, 1, 2, 30), (2, 3, 1, 5), (3, 2, 2, 18), (3, 3, 2, 6), (4, 1, 2, 55), (4, 3, 1, 17), (5, 1, 1, 40), (5, 3, 1, 9), (6, 1, 2, 17), (6, 3, 1, 6)]
    persons = spark.createDataFrame([(i, h, 2016, "05001", r, s, a, 1.0) for i, (h, r, s, a) in enumerate(people)],
                                    "persona_id long, hogar_id long, anio int, cod_mpio string, parentesco int, sexo int, edad int, factor double")
    work = spark.createDataFrame([(i, "ocupado", True, 40.0, 1.0) for i in range(len(people))],
                                 "persona_id long, condicion string, informal boolean, horas_semana double, ingreso_mes double")
    panel = spark.createDataFrame([("05001", 2016, 1.0, 2016, 2016)], "cod_mpio string, anio int, cobertura_ju double, anio_adopcion int, gname int")
    assert [r.madres for r in survey.outcome_panel(persons, work, panel).collect()] == [2]
