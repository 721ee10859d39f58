"""Group-time effects and their bootstrap on a small made-up panel."""

from __future__ import annotations

from pyspark.sql import functions as F

from shiftpanel.operators import effects

# (unit, year, outcome, gname): made up for the tests
ROWS = [
    ("00001", 2014, 10.0, 2016), ("00001", 2015, 12.0, 2016), ("00001", 2016, 20.0, 2016),
    ("00002", 2014, 8.0, 2016), ("00002", 2015, 9.0, 2016), ("00002", 2016, 15.0, 2016),
    ("00003", 2014, 5.0, 0), ("00003", 2015, 6.0, 0), ("00003", 2016, 7.0, 0),
    ("00004", 2014, 4.0, 0), ("00004", 2015, 4.0, 0), ("00004", 2016, 6.0, 0),
    ("00005", 2014, 3.0, 2015), ("00005", 2015, 9.0, 2015), ("00005", 2016, 9.0, 2015),
]


def panel(spark):
    return spark.createDataFrame(ROWS, "cod_mpio string, anio int, matricula_total double, gname int")


def brute_att(g, t, base, not_yet=False):
    y = {(u, a): v for u, a, v, _ in ROWS}
    gn = {u: c for u, _, _, c in ROWS}

    def change(u):
        return y[(u, t)] - y[(u, base)]
    treated = [change(u) for u in gn if gn[u] == g]
    controls = [change(u) for u in gn if gn[u] == 0 or (not_yet and gn[u] > t and gn[u] > g)]
    return sum(treated) / len(treated) - sum(controls) / len(controls)


def test_group_time_att_matches_direct_means(spark):
    got = {(r.g, r.t): (r.base, r.att) for r in effects.group_time_att(panel(spark)).collect()}
    assert got[(2016, 2016)] == (2015, brute_att(2016, 2016, 2015))
    assert got[(2016, 2014)] == (2015, brute_att(2016, 2014, 2015))
    assert got[(2015, 2016)] == (2014, brute_att(2015, 2016, 2014))
    assert set(got) == {(2016, 2014), (2016, 2016), (2015, 2015), (2015, 2016)}


def test_not_yet_controls_include_later_cohorts(spark):
    got = {(r.g, r.t): r.att for r in effects.group_time_att(panel(spark), not_yet=True).collect()}
    assert abs(got[(2015, 2015)] - brute_att(2015, 2015, 2014, not_yet=True)) < 1e-12


def test_bootstrap_is_reproducible_and_centred(spark):
    first = effects.bootstrap_att(panel(spark), draws=99).orderBy("kind", "g", "t", "e").collect()
    second = effects.bootstrap_att(panel(spark), draws=99).orderBy("kind", "g", "t", "e").collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in second]
    point = {(r.g, r.t): r.att for r in effects.group_time_att(panel(spark)).collect()}
    for r in first:
        if r.kind == "group_time":
            assert r.att == point[(r.g, r.t)]
            assert r.se is None or r.se >= 0
            assert r.lower <= r.upper


def test_poisson_weights_have_unit_mean(spark):
    units = spark.createDataFrame([(f"{n:05d}",) for n in range(400)], "cod_mpio string")
    stats = effects.unit_weights(units, 50, 3).agg(F.avg("w"), F.var_samp("w")).first()
    assert abs(stats[0] - 1.0) < 0.05 and abs(stats[1] - 1.0) < 0.1
