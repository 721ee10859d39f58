"""Adoption cohorts, the department roll-up and threshold sensitivity.

All inputs here are panels: one row per unit and year, a few thousand rows
whatever the size of the enrolment files, so windows over a unit and the
replication of the panel over a handful of thresholds stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftpanel.functions.codes import department_of, percent, round_half_up, sum_or_zero
from shiftpanel.operators.linkage import DEFAULT_THRESHOLD, PANEL_CTES, adoption_year

THRESHOLDS = (5.0, 7.5, 10.0, 15.0)
"""Coverage thresholds (percent) of the sensitivity sweep."""

NEVER = "nunca"

DEPARTMENT_COLUMNS = ["cod_dpto", "anio", "matricula_total", "matricula_unica", "cobertura_ju", "gname"]


def department_panel(panel: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Roll municipalities up to departments: re-sum counts, recompute coverage (a ratio of sums)."""
    dept = (
        panel.groupBy(department_of("cod_mpio").alias("cod_dpto"), "anio")
        .agg(
            sum_or_zero("matricula_total").alias("matricula_total"),
            sum_or_zero("matricula_unica").alias("matricula_unica"),
        )
        .withColumn("cobertura_ju", percent("matricula_unica", "matricula_total"))
    )
    return adoption_year(dept, threshold, "cod_dpto").select(*DEPARTMENT_COLUMNS)


def cohort_sizes(panel: DataFrame, unit: str, name: str) -> DataFrame:
    """Number of distinct units per adoption cohort (gname)."""
    return panel.groupBy("gname").agg(F.count_distinct(unit).alias(name))


def department_cohorts(dept: DataFrame) -> DataFrame:
    """Departments per cohort, with the number of departments on every row.

    Every department has one gname, so the total is the sum over the (few)
    cohort rows.
    """
    sizes = cohort_sizes(dept, "cod_dpto", "departamentos")
    total = F.sum("departamentos").over(Window.partitionBy())
    return sizes.withColumn("total_departamentos", total.cast("bigint"))


def threshold_sweep(panel: DataFrame, unit: str, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """First year each unit's rounded coverage reaches each threshold (0 = never).

    Each panel row is expanded once per threshold (a literal list of a few
    values), then grouped by threshold and unit.
    """
    levels = F.explode(F.array(*[F.lit(float(t)) for t in thresholds]))
    crossed = F.when(F.col("cobertura_ju") >= F.col("umbral"), F.col("anio"))
    return (
        panel.select(unit, "anio", "cobertura_ju", levels.alias("umbral"))
        .groupBy("umbral", unit)
        .agg(F.coalesce(F.min(crossed), F.lit(0)).cast("int").alias("gname"))
    )


def cohort_label(gname: str = "gname"):
    return F.when(F.col(gname) == 0, F.lit(NEVER)).otherwise(F.col(gname).cast("string"))


def sweep_wide(sweep: DataFrame) -> DataFrame:
    """Units per threshold and cohort, one column per occurring cohort, 0 when none.

    Pivot values are the cohorts present (a handful of years plus ``nunca``),
    read from the small sweep table.
    """
    labelled = sweep.withColumn("cohorte", cohort_label())
    cohorts = sorted({r[0] for r in labelled.select("cohorte").distinct().collect()},
                     key=lambda c: (c == NEVER, c))
    wide = labelled.groupBy("umbral").pivot("cohorte", cohorts).agg(F.count(F.lit(1)))
    return wide.na.fill(0, cohorts).select("umbral", *[F.col(f"`{c}`").cast("bigint").alias(c) for c in cohorts])


def never_treated_max(sweep: DataFrame, dept: DataFrame, names: DataFrame) -> DataFrame:
    """Units that never reach a threshold, with their highest yearly coverage."""
    top = dept.groupBy("cod_dpto").agg(F.max("cobertura_ju").alias("cobertura_maxima"))
    return (
        sweep.filter(F.col("gname") == 0)
        .join(top, "cod_dpto", "left")
        .join(names.select("cod_dpto", "dpto"), "cod_dpto", "left")
        .select("umbral", "cod_dpto", "dpto", "cobertura_maxima")
    )


def published(dept: DataFrame, survey: DataFrame) -> DataFrame:
    """Department panel rows of departments the labour survey publishes."""
    flags = survey.filter(F.col("en_encuesta")).select("cod_dpto")
    return dept.join(flags, "cod_dpto", "left_semi")


def survey_department_cohorts(dept: DataFrame, survey: DataFrame) -> DataFrame:
    """Each department's cohort with its name and the survey flag (false when absent)."""
    units = dept.select("cod_dpto", "gname").distinct()
    return units.join(survey.select("cod_dpto", "dpto", "en_encuesta"), "cod_dpto", "left").select(
        "cod_dpto", "dpto", "gname", F.coalesce("en_encuesta", F.lit(False)).alias("en_encuesta")
    )


def survey_cohort_counts(cohorts: DataFrame) -> DataFrame:
    return cohorts.filter("en_encuesta").groupBy("gname").agg(F.count(F.lit(1)).alias("departamentos"))


def wide_by_year(df: DataFrame, ids: Sequence[str], value: str, years: Sequence[int]) -> DataFrame:
    """One row per id, one column per year (named by its digits) holding ``value``.

    ``years`` is the explicit, sorted list of years in the panel.
    """
    names = [str(y) for y in years]
    wide = df.groupBy(*ids).pivot("anio", list(years)).agg(F.first(value))
    return wide.select(*ids, *[F.col(f"`{n}`").cast("double").alias(n) for n in names])


def panel_years(panel: DataFrame) -> list[int]:
    """Distinct years of a panel (a handful), ascending."""
    return sorted(r[0] for r in panel.select("anio").distinct().collect() if r[0] is not None)


def survey_coverage_wide(dept: DataFrame, survey: DataFrame) -> DataFrame:
    years = panel_years(dept)
    rows = published(dept, survey).join(survey.select("cod_dpto", "dpto"), "cod_dpto", "left")
    return wide_by_year(rows, ["cod_dpto", "dpto"], "cobertura_ju", years)


def not_yet_treated_controls(dept: DataFrame, survey: DataFrame) -> DataFrame:
    """Per cohort g and later year t: cohort size, never-treated and not-yet-treated controls.

    Controls per year come from expanding every unit over the panel's (few)
    years; cohorts are expanded the same way and joined on t.
    """
    sub = published(dept, survey)
    years = panel_years(sub)
    units = sub.select("cod_dpto", "gname").distinct()
    each_year = F.explode(F.array(*[F.lit(y) for y in years])) if years else F.lit(None).cast("int")
    controls = (
        units.select("gname", each_year.alias("t"))
        .groupBy("t")
        .agg(
            F.count_if(F.col("gname") == 0).alias("n_never"),
            F.count_if((F.col("gname") == 0) | (F.col("gname") > F.col("t"))).alias("n_controls"),
        )
    )
    cohorts = units.filter("gname > 0").groupBy(F.col("gname").alias("g")).agg(
        F.count(F.lit(1)).alias("n_cohort")
    )
    cells = cohorts.select("g", "n_cohort", each_year.alias("t")).filter("t >= g")
    return cells.join(controls, "t", "inner").select("g", "t", "n_cohort", "n_never", "n_controls")


def adoption_reversals(panel: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Post-adoption years whose coverage falls back below the threshold."""
    return panel.filter(
        (F.col("gname") > 0) & (F.col("anio") > F.col("gname"))
        & F.col("cobertura_ju").isNotNull() & (F.col("cobertura_ju") < F.lit(float(threshold)))
    ).select("cod_mpio", "anio", "gname", "cobertura_ju")


def yearly_expansion(panel: DataFrame) -> DataFrame:
    """Per year: units, units with any single-shift enrolment, mean coverage (nulls skipped)."""
    return panel.groupBy("anio").agg(
        F.count(F.lit(1)).alias("municipios"),
        F.count_if(F.col("cobertura_ju") > 0).alias("con_ju"),
        round_half_up(F.avg("cobertura_ju"), 2).alias("cobertura_media"),
    )


def cohort_baseline_profile(panel: DataFrame) -> DataFrame:
    """Cohorts compared on their first panel year's enrolment and coverage."""
    first_year = panel.agg(F.min("anio")).first()[0]
    marked = panel.withColumn("_at_f", F.col("anio") == F.lit(first_year))
    return marked.groupBy("gname").agg(
        F.count_distinct("cod_mpio").alias("units"),
        F.count_distinct(F.when(F.col("_at_f"), F.col("cod_mpio"))).alias("units_first_year"),
        F.avg(F.when(F.col("_at_f"), F.col("matricula_total"))).alias("mean_matricula"),
        F.avg(F.when(F.col("_at_f"), F.col("cobertura_ju"))).alias("mean_cobertura"),
    )


# Reference SQL (DuckDB dialect) for the cohort queries; the department panel
# is built from the municipal panel of the linkage SQL.

DEPARTMENT_CTES = PANEL_CTES + """,
dept_counts AS (
  SELECT substr(cod_mpio, 1, 2) AS cod_dpto, anio,
         coalesce(sum(matricula_total), 0) AS matricula_total,
         coalesce(sum(matricula_unica), 0) AS matricula_unica
  FROM panel GROUP BY substr(cod_mpio, 1, 2), anio),
dept_coverage AS (
  SELECT *, CASE WHEN matricula_total <> 0 THEN CAST(round(CAST(
           100.0 * matricula_unica / matricula_total AS DECIMAL(28,10)), 2) AS DOUBLE) END AS cobertura_ju
  FROM dept_counts),
dept AS (
  SELECT cod_dpto, anio, matricula_total, matricula_unica, cobertura_ju,
         CAST(coalesce(min(CASE WHEN cobertura_ju >= 5 THEN anio END) OVER (PARTITION BY cod_dpto), 0) AS INTEGER) AS gname
  FROM dept_coverage),
survey_dept AS (
  SELECT * FROM dept WHERE cod_dpto IN (SELECT cod_dpto FROM survey_departments WHERE en_encuesta)),
levels AS (SELECT * FROM (VALUES (5.0), (7.5), (10.0), (15.0)) v(umbral)),
sweep AS (
  SELECT CAST(l.umbral AS DOUBLE) AS umbral, s.cod_dpto,
         CAST(coalesce(min(CASE WHEN s.cobertura_ju >= l.umbral THEN s.anio END), 0) AS INTEGER) AS gname
  FROM survey_dept s, levels l
  GROUP BY l.umbral, s.cod_dpto)"""

DEPARTMENT_PANEL_SQL = f"WITH {DEPARTMENT_CTES}\nSELECT * FROM dept"

ADOPTION_COHORTS_SQL = f"""WITH {PANEL_CTES}
SELECT gname, count(DISTINCT cod_mpio) AS municipios FROM panel GROUP BY gname"""

DEPARTMENT_COHORTS_SQL = f"""WITH {DEPARTMENT_CTES}
SELECT gname, count(DISTINCT cod_dpto) AS departamentos,
       (SELECT count(DISTINCT cod_dpto) FROM dept) AS total_departamentos
FROM dept GROUP BY gname"""

YEARLY_EXPANSION_SQL = f"""WITH {PANEL_CTES}
SELECT anio, count(*) AS municipios, count(*) FILTER (WHERE cobertura_ju > 0) AS con_ju,
       CAST(round(CAST(avg(cobertura_ju) AS DECIMAL(28,10)), 2) AS DOUBLE) AS cobertura_media
FROM panel GROUP BY anio"""

THRESHOLD_SWEEP_SQL = f"WITH {DEPARTMENT_CTES}\nSELECT * FROM sweep"

THRESHOLD_SWEEP_WIDE_SQL = f"""WITH {DEPARTMENT_CTES},
labelled AS (
  SELECT umbral, CASE WHEN gname = 0 THEN 'nunca' ELSE CAST(gname AS VARCHAR) END AS cohorte FROM sweep)
SELECT * FROM (PIVOT labelled ON cohorte USING count(*) GROUP BY umbral)"""

NEVER_TREATED_MAX_COVERAGE_SQL = f"""WITH {DEPARTMENT_CTES}
SELECT s.umbral, s.cod_dpto, sd.dpto,
       (SELECT max(d.cobertura_ju) FROM dept d WHERE d.cod_dpto = s.cod_dpto) AS cobertura_maxima
FROM sweep s LEFT JOIN survey_departments sd ON sd.cod_dpto = s.cod_dpto
WHERE s.gname = 0"""

MUNICIPAL_THRESHOLD_SWEEP_SQL = f"""WITH {DEPARTMENT_CTES}
SELECT CAST(l.umbral AS DOUBLE) AS umbral, p.cod_mpio,
       CAST(coalesce(min(CASE WHEN p.cobertura_ju >= l.umbral THEN p.anio END), 0) AS INTEGER) AS gname
FROM panel p, levels l GROUP BY l.umbral, p.cod_mpio"""

SURVEY_DEPARTMENT_COHORTS_SQL = f"""WITH {DEPARTMENT_CTES}
SELECT d.cod_dpto, s.dpto, d.gname, coalesce(s.en_encuesta, false) AS en_encuesta
FROM (SELECT DISTINCT cod_dpto, gname FROM dept) d
LEFT JOIN survey_departments s ON s.cod_dpto = d.cod_dpto"""

SURVEY_COHORT_COUNTS_SQL = f"""WITH {DEPARTMENT_CTES}
SELECT gname, count(*) AS departamentos
FROM (SELECT DISTINCT cod_dpto, gname FROM survey_dept) GROUP BY gname"""

SURVEY_COVERAGE_WIDE_SQL = f"""WITH {DEPARTMENT_CTES},
named AS (
  SELECT d.cod_dpto, s.dpto, d.anio, d.cobertura_ju
  FROM survey_dept d JOIN survey_departments s ON s.cod_dpto = d.cod_dpto)
SELECT * FROM (PIVOT named ON anio USING first(cobertura_ju) GROUP BY cod_dpto, dpto)"""

NOT_YET_TREATED_CONTROLS_SQL = f"""WITH {DEPARTMENT_CTES},
units AS (SELECT DISTINCT cod_dpto, gname FROM survey_dept),
years AS (SELECT DISTINCT anio AS t FROM survey_dept),
cohort AS (SELECT gname AS g, count(*) AS n_cohort FROM units WHERE gname > 0 GROUP BY gname)
SELECT c.g, y.t, c.n_cohort,
       (SELECT count(*) FROM units u WHERE u.gname = 0) AS n_never,
       (SELECT count(*) FROM units u WHERE u.gname = 0 OR u.gname > y.t) AS n_controls
FROM cohort c JOIN years y ON y.t >= c.g"""

ADOPTION_REVERSALS_SQL = f"""WITH {PANEL_CTES}
SELECT cod_mpio, anio, gname, cobertura_ju FROM panel
WHERE gname > 0 AND anio > gname AND cobertura_ju < 5"""

COHORT_BASELINE_PROFILE_SQL = f"""WITH {PANEL_CTES},
first_year AS (SELECT min(anio) AS f FROM panel)
SELECT gname, count(DISTINCT cod_mpio) AS units,
       count(DISTINCT CASE WHEN anio = (SELECT f FROM first_year) THEN cod_mpio END) AS units_first_year,
       avg(CASE WHEN anio = (SELECT f FROM first_year) THEN matricula_total END) AS mean_matricula,
       avg(CASE WHEN anio = (SELECT f FROM first_year) THEN cobertura_ju END) AS mean_cobertura
FROM panel GROUP BY gname"""
