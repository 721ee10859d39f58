"""Group-time average treatment effects on the adoption panel.

ATT(g, t) compares, for adoption cohort g, the mean change of an outcome from
the cohort's base year b (the last panel year before g; years are irregular)
to year t with the same change among control units.

Each unit is folded into one row holding a year -> outcome map (at most one
entry per panel year). The (g, t) cells are a short literal list built from
the panel's distinct years and cohorts, and every unit is expanded only over
the cells it can take part in, so the work is linear in the number of units.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftpanel.operators.linkage import PANEL_CTES

DEFAULT_OUTCOME = "matricula_total"


def _years_and_cohorts(panel: DataFrame) -> tuple[list[int], list[int]]:
    rows = panel.select("anio", "gname").distinct().collect()
    years = sorted({r[0] for r in rows if r[0] is not None})
    cohorts = sorted({r[1] for r in rows if r[1] is not None and r[1] > 0})
    return years, cohorts


def cells(years: list[int], cohorts: list[int]) -> list[tuple[int, int, int]]:
    """(g, t, base) for every cohort with a base year and every panel year t other than the base."""
    out = []
    for g in cohorts:
        before = [y for y in years if y < g]
        if not before:
            continue
        base = before[-1]
        out.extend((g, t, base) for t in years if t != base)
    return out


def unit_outcomes(panel: DataFrame, outcome: str) -> DataFrame:
    """One row per unit: its gname and a map year -> outcome (non-null outcomes only)."""
    rows = panel.filter(F.col(outcome).isNotNull())
    return rows.groupBy("cod_mpio").agg(
        F.max("gname").alias("gname"),
        F.map_from_entries(F.collect_list(F.struct("anio", F.col(outcome).cast("double")))).alias("y"),
    )


def _changes(units: DataFrame, grid: list[tuple[int, int, int]]) -> DataFrame:
    """Expand each unit over the (g, t, base) grid with its change y[t] - y[base] (null if missing)."""
    cell = F.explode(F.array(*[
        F.struct(F.lit(g).alias("g"), F.lit(t).alias("t"), F.lit(b).alias("base")) for g, t, b in grid
    ]))
    expanded = units.select("cod_mpio", "gname", "y", cell.alias("c")).select(
        "cod_mpio", "gname", "y", "c.g", "c.t", "c.base"
    )
    change = F.element_at("y", F.col("t")) - F.element_at("y", F.col("base"))
    return expanded.withColumn("d", change).filter(F.col("d").isNotNull()).drop("y")


def _att(changes: DataFrame, control: F.Column) -> DataFrame:
    treated = F.col("gname") == F.col("g")
    out = changes.groupBy("g", "t", "base").agg(
        F.count_if(treated).alias("n_treated"),
        F.count_if(control).alias("n_control"),
        F.avg(F.when(treated, F.col("d"))).alias("_mt"),
        F.avg(F.when(control, F.col("d"))).alias("_mc"),
    )
    return out.filter((F.col("n_treated") > 0) & (F.col("n_control") > 0)).select(
        "g", "t", "base", "n_treated", "n_control", (F.col("_mt") - F.col("_mc")).alias("att")
    )


def group_time_att(panel: DataFrame, outcome: str = DEFAULT_OUTCOME, not_yet: bool = False) -> DataFrame:
    """ATT(g, t) with never-treated controls, or never- plus not-yet-treated controls."""
    years, cohorts = _years_and_cohorts(panel)
    grid = cells(years, cohorts)
    spark = panel.sparkSession
    if not grid:
        return spark.createDataFrame(
            [], "g int, t int, base int, n_treated bigint, n_control bigint, att double"
        )
    changes = _changes(unit_outcomes(panel, outcome), grid)
    never = F.col("gname") == 0
    if not_yet:
        later = (F.col("gname") > F.col("t")) & (F.col("gname") > F.col("g"))
        control = never | later
    else:
        control = never
    keep = (F.col("gname") == F.col("g")) | control
    return _att(changes.filter(keep), control)


def event_time_att(att: DataFrame, panel: DataFrame) -> DataFrame:
    """Cohort-size weighted mean of ATT(g, t) at each event time e = t - g."""
    sizes = panel.groupBy(F.col("gname").alias("g")).agg(F.count_distinct("cod_mpio").alias("n_g"))
    rows = att.join(sizes, "g", "inner").withColumn("e", F.col("t") - F.col("g"))
    return rows.groupBy("e").agg(
        F.count(F.lit(1)).alias("cohorts"),
        (F.sum(F.col("n_g") * F.col("att")) / F.sum("n_g")).alias("att"),
    )


# Reference SQL (DuckDB dialect): the same effects stated with joins on the
# panel, outcome = matricula_total.

def _att_sql(control: str) -> str:
    return f"""WITH {PANEL_CTES},
years AS (SELECT DISTINCT anio FROM panel),
cohorts AS (
  SELECT g, (SELECT max(anio) FROM years WHERE anio < g) AS base
  FROM (SELECT DISTINCT gname AS g FROM panel WHERE gname > 0)),
grid AS (
  SELECT c.g, y.anio AS t, c.base FROM cohorts c JOIN years y ON y.anio <> c.base
  WHERE c.base IS NOT NULL),
units AS (SELECT DISTINCT cod_mpio, gname FROM panel),
changes AS (
  SELECT gr.g, gr.t, gr.base, u.cod_mpio, u.gname, pt.matricula_total - pb.matricula_total AS d
  FROM grid gr
  JOIN units u ON u.gname = gr.g OR ({control})
  JOIN panel pt ON pt.cod_mpio = u.cod_mpio AND pt.anio = gr.t
  JOIN panel pb ON pb.cod_mpio = u.cod_mpio AND pb.anio = gr.base
  WHERE pt.matricula_total IS NOT NULL AND pb.matricula_total IS NOT NULL),
cells AS (
  SELECT g, t, base,
         count(*) FILTER (WHERE gname = g) AS n_treated,
         count(*) FILTER (WHERE gname <> g) AS n_control,
         avg(d) FILTER (WHERE gname = g) - avg(d) FILTER (WHERE gname <> g) AS att
  FROM changes GROUP BY g, t, base)
"""


GROUP_TIME_ATT_SQL = _att_sql("u.gname = 0") + """SELECT * FROM cells WHERE n_treated > 0 AND n_control > 0"""

GROUP_TIME_ATT_NOT_YET_SQL = _att_sql("u.gname = 0 OR (u.gname > gr.t AND u.gname > gr.g)") + \
    """SELECT * FROM cells WHERE n_treated > 0 AND n_control > 0"""

EVENT_TIME_ATT_SQL = _att_sql("u.gname = 0") + """,
att AS (SELECT * FROM cells WHERE n_treated > 0 AND n_control > 0),
sizes AS (SELECT gname AS g, count(DISTINCT cod_mpio) AS n_g FROM panel GROUP BY gname)
SELECT a.t - a.g AS e, count(*) AS cohorts, sum(s.n_g * a.att) / sum(s.n_g) AS att
FROM att a JOIN sizes s ON s.g = a.g GROUP BY a.t - a.g"""


# Bootstrap inference ---------------------------------------------------------

BOOTSTRAP_DRAWS = 199
BOOTSTRAP_SEED = 17


def _poisson_one(u: F.Column, top: int = 9) -> F.Column:
    """Poisson(1) draw from a uniform in [0, 1) by the inverse distribution function."""
    expr = None
    cumulative = 0.0
    for k in range(top):
        cumulative += math.exp(-1.0) / math.factorial(k)
        expr = F.when(u < F.lit(cumulative), F.lit(k)) if expr is None else expr.when(u < F.lit(cumulative), F.lit(k))
    return expr.otherwise(F.lit(top))


def unit_weights(units: DataFrame, draws: int, seed: int) -> DataFrame:
    """Poisson(1) resampling weight of every unit in every draw.

    The uniform comes from a hash of (unit, draw, seed), so a draw is the same
    wherever and however often it is computed (a lost task recomputes the same
    weights).
    """
    draw = F.explode(F.array(*[F.lit(b) for b in range(draws)])).alias("draw")
    expanded = units.select("cod_mpio", draw)
    mask = (1 << 53) - 1
    hashed = F.xxhash64(F.col("cod_mpio"), F.col("draw"), F.lit(seed))
    u = hashed.bitwiseAND(F.lit(mask)).cast("double") / F.lit(float(1 << 53))
    return expanded.withColumn("w", _poisson_one(u).cast("double"))


def sample_sd(values: F.Column) -> F.Column:
    """Sample standard deviation of an array of doubles, summed in array order (null below 2 values)."""
    n = F.size(values).cast("double")
    mean = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / n
    squares = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n >= 2, F.sqrt(squares / (n - 1.0)))


def bootstrap_att(panel: DataFrame, outcome: str = DEFAULT_OUTCOME, draws: int = BOOTSTRAP_DRAWS,
                  seed: int = BOOTSTRAP_SEED, level: float = 0.95) -> DataFrame:
    """Standard errors and percentile bands of ATT(g, t) and of the event-time effects.

    Units are resampled with Poisson(1) weights (a distributed form of drawing
    units with replacement). Each draw recomputes the weighted treated and
    control mean changes of every (g, t) cell, and the cohort-size weighted
    event-time averages. Work is units x cells x draws rows; units are panel
    municipalities, so it does not grow with the enrolment files.

    Columns: kind ('group_time' or 'event_time'), g, t, e, att (point estimate),
    se (standard deviation over draws), lower, upper (percentile band), draws.
    """
    years, cohorts = _years_and_cohorts(panel)
    grid = cells(years, cohorts)
    spark = panel.sparkSession
    schema = ("kind string, g int, t int, e int, att double, se double, lower double, upper double, "
              "draws int")
    if not grid:
        return spark.createDataFrame([], schema)
    units = unit_outcomes(panel, outcome)
    changes = _changes(units, grid).filter((F.col("gname") == F.col("g")) | (F.col("gname") == 0))
    weights = unit_weights(units.select("cod_mpio"), draws, seed)
    weighted = changes.join(weights, "cod_mpio", "inner")
    treated = F.col("gname") == F.col("g")
    control = F.col("gname") == 0
    per_draw = weighted.groupBy("g", "t", "draw").agg(
        F.sum(F.when(treated, F.col("w") * F.col("d"))).alias("_st"),
        F.sum(F.when(treated, F.col("w"))).alias("_wt"),
        F.sum(F.when(control, F.col("w") * F.col("d"))).alias("_sc"),
        F.sum(F.when(control, F.col("w"))).alias("_wc"),
    ).withColumn("att_b", F.try_divide("_st", "_wt") - F.try_divide("_sc", "_wc"))

    sizes = units.join(weights, "cod_mpio", "inner").filter(F.col("gname") > 0).groupBy(
        F.col("gname").alias("g"), "draw"
    ).agg(F.sum("w").alias("n_g"))
    event_draws = (
        per_draw.filter(F.col("att_b").isNotNull())
        .join(sizes, ["g", "draw"], "inner")
        .withColumn("e", F.col("t") - F.col("g"))
        .groupBy("e", "draw")
        # At most one term per cohort, sorted by cohort, so the weighted sum is
        # added in the same order on every run.
        .agg(F.sort_array(F.collect_list(F.struct("g", "n_g", "att_b"))).alias("_c"))
        .select("e", "draw", F.try_divide(
            F.aggregate("_c", F.lit(0.0), lambda acc, c: acc + c["n_g"] * c["att_b"]),
            F.aggregate("_c", F.lit(0.0), lambda acc, c: acc + c["n_g"]),
        ).alias("att_b"))
    )

    lo, hi = (1.0 - level) / 2.0, 1.0 - (1.0 - level) / 2.0

    def summary(df: DataFrame, keys: list[str]) -> DataFrame:
        # A group holds one value per draw (``draws`` of them, a parameter), so
        # the values are sorted and the standard deviation is summed in that
        # fixed order: the same seed gives the same bits on every run, whatever
        # order the partitions arrive in.
        q = F.percentile(F.col("att_b"), F.array(F.lit(lo), F.lit(hi)))
        per_key = df.filter(F.col("att_b").isNotNull()).groupBy(*keys).agg(
            F.sort_array(F.collect_list("att_b")).alias("_v"), q.alias("_q"),
        )
        return per_key.select(
            *keys, sample_sd(F.col("_v")).alias("se"), F.col("_q")[0].alias("lower"),
            F.col("_q")[1].alias("upper"), F.size("_v").alias("draws"),
        )

    point = group_time_att(panel, outcome)
    gt = point.join(summary(per_draw, ["g", "t"]), ["g", "t"], "left").select(
        F.lit("group_time").alias("kind"), "g", "t", (F.col("t") - F.col("g")).alias("e"),
        "att", "se", "lower", "upper", "draws",
    )
    et = event_time_att(point, panel).join(summary(event_draws, ["e"]), "e", "left").select(
        F.lit("event_time").alias("kind"), F.lit(None).cast("int").alias("g"), F.lit(None).cast("int").alias("t"),
        "e", "att", "se", "lower", "upper", "draws",
    )
    return gt.unionByName(et)
