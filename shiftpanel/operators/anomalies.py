"""Neighbour-year anomaly reports on a panel.

A unit-year is compared with the mean of its previous and next *available*
years (the year axis is irregular, so neighbours are rows, not calendar
years). The panel has one row per unit and year, so the unit window is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftpanel.functions.codes import (
    department_of,
    embedded_department,
    joined_years,
    round_half_up,
    sum_or_zero,
)
from shiftpanel.operators.cohorts import DEPARTMENT_CTES, wide_by_year
from shiftpanel.operators.landing import CURRENT_ENROLMENT_CTES

INFINITY = float("inf")


def neighbour_ratio(panel: DataFrame, unit: str) -> DataFrame:
    """Add ``vecinos`` (mean pupils of the neighbouring rows) and ``razon`` (pupils / vecinos).

    razon is rounded to 2 decimals; with vecinos = 0 it is +Infinity when the
    unit has pupils, null when it has none; null when the unit has one year.
    """
    w = Window.partitionBy(unit).orderBy("anio")
    prev = F.lag("matricula_total").over(w)
    nxt = F.lead("matricula_total").over(w)
    out = panel.withColumn("_p", prev).withColumn("_n", nxt)
    have = F.col("_p").isNotNull().cast("int") + F.col("_n").isNotNull().cast("int")
    total = F.coalesce(F.col("_p"), F.lit(0.0)) + F.coalesce(F.col("_n"), F.lit(0.0))
    out = out.withColumn("vecinos", F.try_divide(total, have.cast("double")))
    ratio = (
        F.when(F.col("vecinos").isNull(), F.lit(None).cast("double"))
        .when(F.col("vecinos") == 0,
              F.when(F.col("matricula_total") > 0, F.lit(INFINITY)))
        .otherwise(round_half_up(F.try_divide(F.col("matricula_total"), F.col("vecinos")), 2))
    )
    return out.withColumn("razon", ratio).drop("_p", "_n")


def municipal_names(codes: DataFrame) -> DataFrame:
    """cod_mpio -> nom_mpio, dpto from the official list (a fixed reference table)."""
    return codes.select("cod_mpio", "nom_mpio", "dpto")


def department_names(codes: DataFrame) -> DataFrame:
    """cod_dpto -> dpto: distinct pairs of the official list."""
    return codes.select("cod_dpto", "dpto").distinct()


def neighbour_ratio_municipal(panel: DataFrame, codes: DataFrame) -> DataFrame:
    rated = neighbour_ratio(panel, "cod_mpio")
    return rated.join(municipal_names(codes), "cod_mpio", "left").select(
        "cod_mpio", "nom_mpio", "dpto", "anio", "matricula_total", "vecinos", "razon", "cobertura_ju"
    )


def neighbour_ratio_department(dept: DataFrame, codes: DataFrame) -> DataFrame:
    rated = neighbour_ratio(dept, "cod_dpto")
    return rated.join(department_names(codes), "cod_dpto", "left").select(
        "cod_dpto", "dpto", "anio", "matricula_total", "vecinos", "razon", "cobertura_ju"
    )


def outlier_years(rated: DataFrame, low: float = 0.90, high: float = 1.10) -> DataFrame:
    """Rows whose razon is below ``low`` or above ``high`` (+Infinity counts as above)."""
    return rated.filter((F.col("razon") < low) | (F.col("razon") > high))


def moves_by_year(rated: DataFrame, fall: float = 0.70, rise: float = 1.30) -> DataFrame:
    """Per year: units, falls below ``fall``, rises above ``rise``, pupils missing in the falls."""
    falls = F.col("razon") < fall
    return rated.groupBy("anio").agg(
        F.count(F.lit(1)).alias("municipios"),
        F.count_if(falls).alias("caen_30"),
        F.count_if(F.col("razon") > rise).alias("suben_30"),
        round_half_up(sum_or_zero(F.when(falls, F.col("vecinos") - F.col("matricula_total"))), 0)
        .alias("alumnos_que_faltan"),
    )


def largest_drops(rated: DataFrame, k: int = 25, fall: float = 0.70) -> DataFrame:
    """The ``k`` unit-years with the most pupils missing; ties by code then year.

    A top-k report: ``orderBy().limit()`` plans as TakeOrderedAndProject, a
    per-partition top-k merged on one task, never a full sort.
    """
    drops = rated.filter(F.col("razon") < fall).withColumn(
        "faltan", round_half_up(F.col("vecinos") - F.col("matricula_total"), 0)
    )
    return drops.orderBy(F.desc("faltan"), F.asc("cod_mpio"), F.asc("anio")).limit(k)


def raw_department_by_file(rows: DataFrame, department: str) -> DataFrame:
    """Raw sites and pupils per delivered file name for one embedded department.

    A conditional aggregate over every file, so a file without such sites still
    gives a row with zeros.
    """
    inside = embedded_department("sede_codigo") == F.lit(department)
    return rows.groupBy("file_name").agg(
        F.max("anio").alias("anio"),
        F.count_distinct(F.when(inside, F.col("sede_codigo"))).alias("sedes"),
        sum_or_zero(F.when(inside, F.col("matricula"))).alias("matricula"),
    )


def unbalanced_units(panel: DataFrame, codes: DataFrame) -> DataFrame:
    """Units present in fewer years than the panel has, with the years they have."""
    n_years = panel.select("anio").distinct().count()
    per_unit = panel.groupBy("cod_mpio").agg(
        F.count(F.lit(1)).alias("anios"), joined_years("anio").alias("presentes")
    )
    return (
        per_unit.filter(F.col("anios") < F.lit(n_years))
        .join(municipal_names(codes), "cod_mpio", "left")
        .select("cod_mpio", "anios", "presentes", "nom_mpio", "dpto")
    )


def department_enrolment_wide(panel: DataFrame, department: str, years: list[int]) -> DataFrame:
    """Pupils of every municipality of one department, one column per panel year."""
    rows = panel.filter(department_of("cod_mpio") == F.lit(department))
    return wide_by_year(rows, ["cod_mpio"], "matricula_total", years)


# Reference SQL (DuckDB dialect) for the neighbour-year reports.

def _ratio_sql(source: str, unit: str) -> str:
    return f"""
  SELECT *,
         CASE WHEN vecinos IS NULL THEN NULL
              WHEN vecinos = 0 THEN CASE WHEN matricula_total > 0 THEN CAST('Infinity' AS DOUBLE) END
              ELSE CAST(round(CAST(matricula_total / vecinos AS DECIMAL(28,10)), 2) AS DOUBLE) END AS razon
  FROM (
    SELECT *, (coalesce(p, 0) + coalesce(n, 0))
              / nullif(CAST(p IS NOT NULL AS INTEGER) + CAST(n IS NOT NULL AS INTEGER), 0) AS vecinos
    FROM (SELECT *, lag(matricula_total) OVER (PARTITION BY {unit} ORDER BY anio) AS p,
                    lead(matricula_total) OVER (PARTITION BY {unit} ORDER BY anio) AS n
          FROM {source}))"""


RATIO_CTES = DEPARTMENT_CTES + f""",
mun_rated AS ({_ratio_sql('panel', 'cod_mpio')}),
mun_ratio AS (
  SELECT r.cod_mpio, c.nom_mpio, c.dpto, r.anio, r.matricula_total, r.vecinos, r.razon, r.cobertura_ju
  FROM mun_rated r LEFT JOIN municipality_codes c ON c.cod_mpio = r.cod_mpio),
dept_rated AS ({_ratio_sql('dept', 'cod_dpto')}),
dept_ratio AS (
  SELECT r.cod_dpto, n.dpto, r.anio, r.matricula_total, r.vecinos, r.razon, r.cobertura_ju
  FROM dept_rated r LEFT JOIN (SELECT DISTINCT cod_dpto, dpto FROM municipality_codes) n
    ON n.cod_dpto = r.cod_dpto)"""

NEIGHBOUR_RATIO_MUNICIPAL_SQL = f"WITH {RATIO_CTES}\nSELECT * FROM mun_ratio"

NEIGHBOUR_RATIO_DEPARTMENT_SQL = f"WITH {RATIO_CTES}\nSELECT * FROM dept_ratio"

NEIGHBOUR_RATIO_DEPARTMENT_WIDE_SQL = f"""WITH {RATIO_CTES}
SELECT * FROM (PIVOT (SELECT cod_dpto, dpto, anio, razon FROM dept_ratio)
               ON anio USING first(razon) GROUP BY cod_dpto, dpto)"""

DEPARTMENT_OUTLIER_YEARS_SQL = f"""WITH {RATIO_CTES}
SELECT * FROM dept_ratio WHERE razon < 0.90 OR razon > 1.10"""

NEIGHBOUR_MOVES_BY_YEAR_SQL = f"""WITH {RATIO_CTES}
SELECT anio, count(*) AS municipios,
       count(*) FILTER (WHERE razon < 0.70) AS caen_30,
       count(*) FILTER (WHERE razon > 1.30) AS suben_30,
       CAST(round(CAST(coalesce(sum(CASE WHEN razon < 0.70 THEN vecinos - matricula_total END), 0)
                  AS DECIMAL(28,10)), 0) AS DOUBLE) AS alumnos_que_faltan
FROM mun_ratio GROUP BY anio"""

LARGEST_DROPS_SQL = f"""WITH {RATIO_CTES}
SELECT *, CAST(round(CAST(vecinos - matricula_total AS DECIMAL(28,10)), 0) AS DOUBLE) AS faltan
FROM mun_ratio WHERE razon < 0.70
ORDER BY faltan DESC, cod_mpio, anio LIMIT 25"""

RAW_DEPARTMENT_BY_FILE_SQL = f"""WITH {CURRENT_ENROLMENT_CTES}
SELECT file_name, max(anio) AS anio,
       count(DISTINCT CASE WHEN substr(sede_codigo, 2, 2) = '05' THEN sede_codigo END) AS sedes,
       coalesce(sum(CASE WHEN substr(sede_codigo, 2, 2) = '05' THEN matricula END), 0) AS matricula
FROM typed_rows GROUP BY file_name"""

UNBALANCED_UNITS_SQL = f"""WITH {RATIO_CTES},
per_unit AS (
  SELECT cod_mpio, count(*) AS anios, string_agg(CAST(anio AS VARCHAR), ' ' ORDER BY anio) AS presentes
  FROM panel GROUP BY cod_mpio)
SELECT u.cod_mpio, u.anios, u.presentes, c.nom_mpio, c.dpto
FROM per_unit u LEFT JOIN municipality_codes c ON c.cod_mpio = u.cod_mpio
WHERE u.anios < (SELECT count(DISTINCT anio) FROM panel)"""

DEPARTMENT_ENROLMENT_WIDE_SQL = f"""WITH {RATIO_CTES}
SELECT * FROM (PIVOT (SELECT cod_mpio, anio, matricula_total FROM panel)
               ON anio USING first(matricula_total) GROUP BY cod_mpio)
WHERE substr(cod_mpio, 1, 2) = '05'"""

