"""Profiles of the panel, the raw files and the reference lists.

Small diagnostic reports a data team reads before trusting a run: code shapes,
length tables, distributions, and slices for inspection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftpanel.functions.codes import (
    department_of,
    embedded_department,
    embedded_municipality,
    file_year,
    is_digits,
    number_to_code,
    round_half_up,
    site_code,
    sum_or_zero,
)
from shiftpanel.operators.landing import CURRENT_ENROLMENT_CTES, FILE_YEAR_SQL
from shiftpanel.operators.linkage import PANEL_CTES


def _distinct_with_null(c: str):
    """Distinct values where a null counts as one more value."""
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))


# Official list -------------------------------------------------------------

def code_list_profile(codes: DataFrame) -> DataFrame:
    return codes.agg(
        F.count(F.lit(1)).alias("filas"),
        _distinct_with_null("cod_mpio").cast("bigint").alias("codigos"),
        F.count_if(is_digits("cod_mpio", 5)).alias("codigos_5_digitos"),
        _distinct_with_null("cod_dpto").cast("bigint").alias("departamentos"),
    )


def code_list_types(codes: DataFrame) -> DataFrame:
    return codes.groupBy("tipo_municipio").agg(F.count(F.lit(1)).alias("n"))


def department_list_rows(codes: DataFrame, department: str) -> DataFrame:
    return codes.filter(F.col("cod_dpto") == F.lit(department)).select("cod_mpio", "nom_mpio", "tipo_municipio")


# Raw directory -------------------------------------------------------------

def directory_profile(site_directory: DataFrame) -> DataFrame:
    """Per directory year, on raw values: rows, distinct sites, blank and 5-character codes."""
    muni = F.col("codigointernomuni")
    return site_directory.groupBy(file_year("file_name").alias("anio")).agg(
        F.count(F.lit(1)).alias("filas"),
        _distinct_with_null("sede_codigo").cast("bigint").alias("sedes_unicas"),
        F.count_if(muni.isNull() | (muni == "")).alias("muni_en_blanco"),
        F.count_if(F.length(muni) == 5).alias("muni_5_caracteres"),
    )


def _raw_mismatch_rows(site_directory: DataFrame) -> DataFrame:
    muni = F.col("codigointernomuni")
    return site_directory.filter(muni.isNotNull() & (muni != "")).select(
        file_year("file_name").alias("anio"),
        embedded_municipality("sede_codigo").alias("cod5"),
        "codigointernomuni",
        "codigointernodepto",
        "depto",
    )


def embedded_vs_directory(site_directory: DataFrame) -> DataFrame:
    rows = _raw_mismatch_rows(site_directory)
    return rows.groupBy("anio").agg(
        F.count_if(F.col("cod5") == F.col("codigointernomuni")).alias("coinciden"),
        F.count_if(F.col("cod5") != F.col("codigointernomuni")).alias("difieren"),
        F.count_if(department_of("cod5") != F.col("codigointernodepto")).alias("cambian_de_dpto"),
    )


def mismatch_by_department(site_directory: DataFrame) -> DataFrame:
    rows = _raw_mismatch_rows(site_directory).filter(F.col("cod5") != F.col("codigointernomuni"))
    return rows.groupBy("anio", "codigointernodepto", "depto").agg(F.count(F.lit(1)).alias("n"))


def directory_names_for_code(site_directory: DataFrame, code: str) -> DataFrame:
    rows = site_directory.filter(F.col("codigointernomuni") == F.lit(code))
    return rows.groupBy(file_year("file_name").alias("anio"), "codigointernomuni", "muni", "depto").agg(
        F.count(F.lit(1)).alias("n")
    )


# Panel ---------------------------------------------------------------------

def coverage_summary(panel: DataFrame) -> DataFrame:
    """Minimum, quartiles (linear interpolation), mean and maximum of coverage.

    ``percentile`` is exact: it interpolates between order statistics at
    position 1 + p (n - 1), like the usual default of statistics packages.
    """
    cov = panel.filter(F.col("cobertura_ju").isNotNull())
    q = F.percentile(F.col("cobertura_ju"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = cov.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("cobertura_ju").alias("minimo"),
        q.alias("_q"),
        F.avg("cobertura_ju").alias("media"),
        F.max("cobertura_ju").alias("maximo"),
    )
    return out.select(
        "n",
        "minimo",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("mediana"),
        "media",
        F.col("_q")[2].alias("q3"),
        "maximo",
    )


def departments_present(panel: DataFrame) -> DataFrame:
    return panel.groupBy(department_of("cod_mpio").alias("cod_dpto")).agg(
        F.count_distinct("cod_mpio").alias("municipios")
    )


def code_length_table(panel: DataFrame) -> DataFrame:
    codes = panel.select("cod_mpio").distinct()
    return codes.groupBy(F.length("cod_mpio").alias("longitud")).agg(F.count("cod_mpio").alias("codigos"))


def years_per_code_histogram(panel: DataFrame) -> DataFrame:
    per_code = panel.groupBy("cod_mpio").agg(F.count(F.lit(1)).alias("anios"))
    return per_code.groupBy("anios").agg(F.count(F.lit(1)).alias("codigos"))


def codes_under_prefix(panel: DataFrame, prefix: str) -> DataFrame:
    return panel.filter(F.col("cod_mpio").startswith(prefix)).select("cod_mpio").distinct()


def panel_slice(panel: DataFrame, codes: Sequence[str | None]) -> DataFrame:
    wanted = [c for c in codes if c is not None]
    return panel.filter(F.col("cod_mpio").isin(wanted))


def full_coverage_units(panel: DataFrame) -> DataFrame:
    return panel.filter(F.col("cobertura_ju") == 100.0).select(
        "cod_mpio", "anio", "matricula_total", "matricula_unica"
    )


# Enrolment rows --------------------------------------------------------------

def invalid_prefix_codes(current: DataFrame, codes: DataFrame) -> DataFrame:
    """Embedded municipality codes whose department prefix is not an official department."""
    depts = codes.select(F.col("cod_dpto").alias("_d")).distinct()
    rows = current.join(depts, department_of("cod_embebido") == F.col("_d"), "left_anti")
    yearly = rows.groupBy("cod_embebido", "anio").agg(sum_or_zero("matricula").alias("m"))
    return yearly.groupBy("cod_embebido").agg(
        F.count(F.lit(1)).alias("anios"), round_half_up(F.avg("m"), 0).alias("matricula_media")
    )


def site_code_lengths(enrolment: DataFrame) -> DataFrame:
    code = site_code("sede_codigo", "sede_codigo_num")
    return enrolment.groupBy("file_name", F.length(code).alias("longitud")).agg(F.count(F.lit(1)).alias("filas"))


def site_code_samples(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` smallest distinct site codes of each year and embedded department.

    Distinct codes first (map-side dedup), then a rank inside each group;
    only the top ``k`` of a group survive, whatever its size.
    """
    codes = current.filter(F.col("sede_codigo").isNotNull()).select(
        "anio", embedded_department("sede_codigo").alias("dpto_embebido"), "sede_codigo"
    ).distinct()
    w = Window.partitionBy("anio", "dpto_embebido").orderBy("sede_codigo")
    return codes.withColumn("orden", F.row_number().over(w)).filter(F.col("orden") <= k)


def site_code_text(enrolment: DataFrame) -> DataFrame:
    nums = enrolment.filter(F.col("sede_codigo_num").isNotNull()).groupBy("sede_codigo_num").agg(
        F.count(F.lit(1)).alias("filas")
    )
    text = number_to_code("sede_codigo_num")
    return nums.select(
        "sede_codigo_num", text.alias("texto"), embedded_municipality(text).alias("cod_embebido"), "filas"
    )


def naive_number_text(c: str):
    """Text that a general-purpose number formatter gives a 12-digit code.

    With 15 significant digits and the shorter of fixed and exponent notation,
    a code whose significant digits fit in six (e.g. 108001000000) is written
    ``1.08001e+11``: its municipality part (characters 2-6) then starts with a
    dot. Codes with more significant digits stay in fixed notation.
    """
    digits = number_to_code(c)
    significant = F.regexp_replace(digits, "0+$", "")
    exponent = F.length(digits) - 1
    tail = F.substring(significant, 2, 1000)
    mantissa = F.when(F.length(significant) > 1, F.concat(F.substring(significant, 1, 1), F.lit("."), tail))
    sci = F.concat(F.coalesce(mantissa, significant), F.lit("e+"), F.lpad(exponent.cast("string"), 2, "0"))
    return F.when(F.length(sci) < F.length(digits), sci).otherwise(digits)


def dotted_codes_by_year(enrolment: DataFrame) -> DataFrame:
    """Per file year, site codes delivered as numbers that naive formatting turns into ``x.xxxxxe+11``."""
    rows = enrolment.filter(F.col("sede_codigo_num").isNotNull()).select(
        file_year("file_name").alias("anio"), "sede_codigo_num"
    )
    naive = naive_number_text("sede_codigo_num")
    dotted = F.substring(naive, 2, 1) == F.lit(".")
    return rows.groupBy("anio").agg(
        F.count(F.lit(1)).alias("filas_numericas"),
        F.count_distinct("sede_codigo_num").alias("codigos_numericos"),
        F.count_if(dotted).alias("filas_con_punto"),
        F.count_distinct(F.when(dotted, F.col("sede_codigo_num"))).alias("codigos_con_punto"),
    )


def approx_sites_per_department(current: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact rows and pupils with an approximate distinct count of sites (HyperLogLog++).

    ``relative_error`` is the standard error of the sketch; 0.01 keeps every
    group well within 5 percent of the exact count.
    """
    return current.groupBy("anio", embedded_department("sede_codigo").alias("cod_dpto")).agg(
        F.count(F.lit(1)).alias("filas"),
        sum_or_zero("matricula").alias("matricula"),
        F.approx_count_distinct("sede_codigo", relative_error).alias("sedes"),
    )


# Reference SQL (DuckDB dialect) for the profiles.

CODE_LIST_PROFILE_SQL = """
SELECT count(*) AS filas,
       count(DISTINCT cod_mpio) + max(CAST(cod_mpio IS NULL AS INTEGER)) AS codigos,
       count(*) FILTER (WHERE regexp_matches(cod_mpio, '^[0-9]{5}$')) AS codigos_5_digitos,
       count(DISTINCT cod_dpto) + max(CAST(cod_dpto IS NULL AS INTEGER)) AS departamentos
FROM municipality_codes"""

CODE_LIST_TYPES_SQL = "SELECT tipo_municipio, count(*) AS n FROM municipality_codes GROUP BY tipo_municipio"

DEPARTMENT_LIST_ROWS_SQL = """
SELECT cod_mpio, nom_mpio, tipo_municipio FROM municipality_codes WHERE cod_dpto = '05'"""

DIRECTORY_PROFILE_SQL = f"""
SELECT {FILE_YEAR_SQL} AS anio, count(*) AS filas,
       count(DISTINCT sede_codigo) + max(CAST(sede_codigo IS NULL AS INTEGER)) AS sedes_unicas,
       count(*) FILTER (WHERE codigointernomuni IS NULL OR codigointernomuni = '') AS muni_en_blanco,
       count(*) FILTER (WHERE length(codigointernomuni) = 5) AS muni_5_caracteres
FROM site_directory GROUP BY 1"""

_RAW_MISMATCH = f"""
WITH raw AS (
  SELECT {FILE_YEAR_SQL} AS anio, substr(sede_codigo, 2, 5) AS cod5,
         codigointernomuni, codigointernodepto, depto
  FROM site_directory WHERE codigointernomuni IS NOT NULL AND codigointernomuni <> '')"""

EMBEDDED_VS_DIRECTORY_SQL = _RAW_MISMATCH + """
SELECT anio, count(*) FILTER (WHERE cod5 = codigointernomuni) AS coinciden,
       count(*) FILTER (WHERE cod5 <> codigointernomuni) AS difieren,
       count(*) FILTER (WHERE substr(cod5, 1, 2) <> codigointernodepto) AS cambian_de_dpto
FROM raw GROUP BY anio"""

MISMATCH_BY_DEPARTMENT_SQL = _RAW_MISMATCH + """
SELECT anio, codigointernodepto, depto, count(*) AS n
FROM raw WHERE cod5 <> codigointernomuni GROUP BY anio, codigointernodepto, depto"""

DIRECTORY_NAMES_FOR_CODE_SQL = f"""
SELECT {FILE_YEAR_SQL} AS anio, codigointernomuni, muni, depto, count(*) AS n
FROM site_directory WHERE codigointernomuni = '22183' GROUP BY ALL"""

COVERAGE_SUMMARY_SQL = f"""WITH {PANEL_CTES}
SELECT count(*) AS n, min(cobertura_ju) AS minimo,
       quantile_cont(cobertura_ju, 0.25) AS q1, quantile_cont(cobertura_ju, 0.5) AS mediana,
       avg(cobertura_ju) AS media, quantile_cont(cobertura_ju, 0.75) AS q3, max(cobertura_ju) AS maximo
FROM panel WHERE cobertura_ju IS NOT NULL"""

DEPARTMENTS_PRESENT_SQL = f"""WITH {PANEL_CTES}
SELECT substr(cod_mpio, 1, 2) AS cod_dpto, count(DISTINCT cod_mpio) AS municipios FROM panel GROUP BY 1"""

CODE_LENGTH_TABLE_SQL = f"""WITH {PANEL_CTES}
SELECT CAST(length(cod_mpio) AS INTEGER) AS longitud, count(DISTINCT cod_mpio) AS codigos FROM panel GROUP BY 1"""

YEARS_PER_CODE_HISTOGRAM_SQL = f"""WITH {PANEL_CTES}
SELECT anios, count(*) AS codigos FROM (SELECT cod_mpio, count(*) AS anios FROM panel GROUP BY cod_mpio)
GROUP BY anios"""

CODES_UNDER_PREFIX_SQL = f"""WITH {PANEL_CTES}
SELECT DISTINCT cod_mpio FROM panel WHERE starts_with(cod_mpio, '05')"""

PANEL_SLICE_SQL = f"""WITH {PANEL_CTES}
SELECT * FROM panel WHERE cod_mpio IN ('05001', '94061', '47443')"""

FULL_COVERAGE_UNITS_SQL = f"""WITH {PANEL_CTES}
SELECT cod_mpio, anio, matricula_total, matricula_unica FROM panel WHERE cobertura_ju = 100"""

INVALID_PREFIX_CODES_SQL = f"""WITH {CURRENT_ENROLMENT_CTES},
yearly AS (
  SELECT cod_embebido, anio, coalesce(sum(matricula), 0) AS m FROM current_rows
  WHERE substr(cod_embebido, 1, 2) NOT IN (SELECT cod_dpto FROM municipality_codes)
     OR cod_embebido IS NULL
  GROUP BY cod_embebido, anio)
SELECT cod_embebido, count(*) AS anios,
       CAST(round(CAST(avg(m) AS DECIMAL(28,10)), 0) AS DOUBLE) AS matricula_media
FROM yearly GROUP BY cod_embebido"""

SITE_CODE_LENGTHS_SQL = """
SELECT file_name,
       CAST(length(coalesce(sede_codigo, CAST(TRY_CAST(sede_codigo_num AS DECIMAL(38,0)) AS VARCHAR))) AS INTEGER)
         AS longitud,
       count(*) AS filas
FROM enrolment GROUP BY 1, 2"""

SITE_CODE_SAMPLES_SQL = f"""WITH {CURRENT_ENROLMENT_CTES},
codes AS (SELECT DISTINCT anio, substr(sede_codigo, 2, 2) AS dpto_embebido, sede_codigo
          FROM current_rows WHERE sede_codigo IS NOT NULL)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY anio, dpto_embebido ORDER BY sede_codigo)
                 AS INTEGER) AS orden
  FROM codes) WHERE orden <= 5"""

SITE_CODE_TEXT_SQL = """
SELECT sede_codigo_num, CAST(TRY_CAST(sede_codigo_num AS DECIMAL(38,0)) AS VARCHAR) AS texto,
       substr(CAST(TRY_CAST(sede_codigo_num AS DECIMAL(38,0)) AS VARCHAR), 2, 5) AS cod_embebido,
       count(*) AS filas
FROM enrolment WHERE sede_codigo_num IS NOT NULL GROUP BY sede_codigo_num"""
