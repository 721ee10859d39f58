"""Fixed-effects regressions checked against a direct least-squares fit with unit dummies."""

from __future__ import annotations

import numpy as np
import pytest

from shiftpanel.operators import effects, regression

YEARS = [2014, 2015, 2016, 2018]

# (unit, year, outcome, gname): made up for the tests. Unbalanced on purpose: a
# missing year, a null outcome, a unit with one usable row and an
# always-treated cohort (2014).
ROWS = [
    ("00001", 2014, 10.0, 2016), ("00001", 2015, 12.0, 2016), ("00001", 2016, 20.0, 2016),
    ("00001", 2018, 23.0, 2016),
    ("00002", 2014, 8.0, 2016), ("00002", 2015, 9.0, 2016), ("00002", 2018, 17.5, 2016),
    ("00003", 2014, 5.0, 0), ("00003", 2015, 6.0, 0), ("00003", 2016, 7.0, 0), ("00003", 2018, 9.0, 0),
    ("00004", 2014, 4.0, 0), ("00004", 2015, 4.0, 0), ("00004", 2016, 6.0, 0), ("00004", 2018, None, 0),
    ("00005", 2014, 3.0, 2015), ("00005", 2015, 9.0, 2015), ("00005", 2016, 9.5, 2015),
    ("00005", 2018, 12.0, 2015),
    ("00006", 2014, 7.0, 2018), ("00006", 2015, 7.5, 2018), ("00006", 2016, 8.5, 2018),
    ("00006", 2018, 14.0, 2018),
    ("00007", 2015, 11.0, 0), ("00007", 2016, None, 0),
    ("00008", 2014, 2.0, 2014), ("00008", 2015, 4.0, 2014), ("00008", 2016, 5.0, 2014),
    ("00009", 2014, 6.0, 0), ("00009", 2015, 8.0, 0), ("00009", 2016, 7.5, 0), ("00009", 2018, 11.0, 0),
    ("00010", 2014, 9.0, 2015), ("00010", 2015, 13.0, 2015), ("00010", 2016, 14.0, 2015),
]


def panel(spark, rows=ROWS):
    return spark.createDataFrame(rows, "cod_mpio string, anio int, matricula_total double, gname int")


def usable(rows):
    kept = [r for r in rows if r[2] is not None]
    count = {}
    for r in kept:
        count[r[0]] = count.get(r[0], 0) + 1
    return [r for r in kept if count[r[0]] > 1]


def dummy_fit(rows, regressors):
    """OLS with explicit unit and year dummies and the unit-clustered sandwich (small-sample corrected)."""
    rows = usable(rows)
    units = sorted({r[0] for r in rows})
    years = sorted({r[1] for r in rows})
    x = np.array([[f(r) for f in regressors] + [float(r[1] == y) for y in years[1:]] for r in rows])
    d = np.array([[float(r[0] == u) for u in units] for r in rows])
    full = np.hstack([x, d])
    y = np.array([r[2] for r in rows])
    beta, *_ = np.linalg.lstsq(full, y, rcond=None)
    e = y - full @ beta
    bread = np.linalg.pinv(full.T @ full)
    meat = np.zeros((full.shape[1], full.shape[1]))
    for u in units:
        idx = [i for i, r in enumerate(rows) if r[0] == u]
        s = full[idx].T @ e[idx]
        meat += np.outer(s, s)
    n, g, k = len(rows), len(units), x.shape[1]
    cov = g / (g - 1) * (n - 1) / (n - k) * bread @ meat @ bread
    return beta[: x.shape[1]], cov[: x.shape[1], : x.shape[1]], n, g


def test_twfe_matches_dummy_regression(spark):
    got = regression.twfe_effect(panel(spark)).collect()[0]
    beta, cov, n, g = dummy_fit(ROWS, [lambda r: float(r[3] > 0 and r[1] >= r[3])])
    assert got.estimate == pytest.approx(beta[0], rel=1e-9, abs=1e-9)
    assert got.std_error == pytest.approx(np.sqrt(cov[0, 0]), rel=1e-7)
    assert (got.n_obs, got.n_units, got.n_years) == (n, g, len(YEARS))


def test_sun_abraham_matches_dummy_regression(spark):
    got = regression.sun_abraham(panel(spark)).collect()
    bases = {2015: 2014, 2016: 2015, 2018: 2016}
    sample = [r for r in ROWS if r[3] == 0 or r[3] in bases]
    cells = [(g, t) for g in bases for t in YEARS if t != bases[g]]
    # a cohort-year with no usable row has an all-zero dummy; leave it out of the direct fit
    present = {(r[3], r[1]) for r in usable(sample)}
    cells = [c for c in cells if c in present]
    fs = [lambda r, g=g, t=t: float(r[3] == g and r[1] == t) for g, t in cells]
    beta, cov, _, _ = dummy_fit(sample, fs)
    want = {c: (beta[j], np.sqrt(cov[j, j])) for j, c in enumerate(cells)}
    assert {(r.g, r.t) for r in got} == set(cells)
    for r in got:
        assert r.e == r.t - r.g and r.base == bases[r.g]
        assert r.catt == pytest.approx(want[(r.g, r.t)][0], rel=1e-8, abs=1e-8)
        assert r.catt_se == pytest.approx(want[(r.g, r.t)][1], rel=1e-6)

    n_obs = {}
    for r in usable(sample):
        if r[3] > 0:
            n_obs[(r[3], r[1])] = n_obs.get((r[3], r[1]), 0) + 1
    for e in {r.e for r in got}:
        at = [r for r in got if r.e == e]
        total = sum(n_obs[(r.g, r.t)] for r in at)
        iw = sum(n_obs[(r.g, r.t)] / total * want[(r.g, r.t)][0] for r in at)
        js = [cells.index((r.g, r.t)) for r in at]
        w = np.array([n_obs[(r.g, r.t)] / total for r in at])
        iw_se = float(np.sqrt(w @ cov[np.ix_(js, js)] @ w))
        for r in at:
            assert r.n_obs == n_obs[(r.g, r.t)]
            assert r.iw_att == pytest.approx(iw, rel=1e-8, abs=1e-8)
            assert r.iw_se == pytest.approx(iw_se, rel=1e-6)


def test_sun_abraham_equals_group_time_att_on_a_balanced_panel(spark):
    balanced = [r for r in ROWS if r[0] in {"00001", "00003", "00005", "00006", "00009"}]
    p = panel(spark, balanced)
    sa = {(r.g, r.t): r.catt for r in regression.sun_abraham(p).collect()}
    att = {(r.g, r.t): r.att for r in effects.group_time_att(p).collect()}
    assert set(sa) == set(att)
    for k, v in att.items():
        assert sa[k] == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_no_adopting_cohort_gives_empty_event_study(spark):
    never = [r for r in ROWS if r[3] == 0]
    assert regression.sun_abraham(panel(spark, never)).count() == 0
    got = regression.twfe_effect(panel(spark, never)).collect()[0]
    assert got.estimate is None and got.std_error is None


def test_effects_that_the_panel_cannot_tell_are_null(spark):
    """One cohort and no other units: adoption cannot be told from the years (made-up figures)."""
    rows = [(f"0500{u}", y, 10.0 * u + y % 7 + (8.0 if y >= 2016 else 0.0), 2016)
            for u in range(1, 5) for y in (2014, 2015, 2016, 2018)]
    panel = spark.createDataFrame(rows, "cod_mpio string, anio int, matricula_total double, gname int")
    one = regression.twfe_effect(panel).first()
    assert (one.estimate, one.std_error, one.t_stat, one.n_obs) == (None, None, None, 16)
    event = regression.sun_abraham(panel).collect()
    assert len(event) == 3
    assert all(r.catt is None and r.iw_att is None for r in event)
