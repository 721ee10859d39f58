"""Landing of the yearly enrolment files and site directories.

A delivered file is identified by ``(file_name, delivered_at)``. Its year is the
integer in the first four characters of the name. For each year only the
latest delivery is current; earlier deliveries of that year are superseded
as a whole (a late correction replaces the early file entirely).

Panels, audits and input rules need no single enrolment rows. They share one
aggregate, ``site_facts``: a row per delivered file and site with the sums of
both measure layouts. Which file is current and which layout it uses follow
from that aggregate, so a job reads the enrolment once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftpanel.functions.codes import (
    SINGLE_SHIFT,
    SITE_CODE_LENGTH,
    clean_code,
    embedded_municipality,
    file_year,
    site_code,
    trim_unicode,
)
from shiftpanel.session import materialize

DELIVERY_KEY = ["file_name", "delivered_at"]

ENROLMENT_COLUMNS = [
    "anio",
    "file_name",
    "periodo_anio",
    "sede_codigo",
    "cod_embebido",
    "jornada_codigo",
    "grado_codigo",
    "matricula",
    "observacion",
]

DIRECTORY_COLUMNS = ["anio", "sede_codigo", "cod_caratula", "cod_mpio"]


def has_sex_count() -> Column:
    """The row carries a count of boys or of girls."""
    return F.col("jorntra_cantidad_hombre").isNotNull() | F.col("jorntra_cantidad_mujer").isNotNull()


def deliveries(enrolment: DataFrame) -> DataFrame:
    """One row per delivered enrolment file.

    Columns: file_name, delivered_at, anio, filas, layout_a (the file carries a
    non-null ``sedealum_cantidad``), layout_b (it carries a non-null sex count),
    actual (it is the latest delivery of its year).
    """
    per_file = enrolment.groupBy(*DELIVERY_KEY).agg(
        F.count(F.lit(1)).alias("filas"),
        F.max(F.col("sedealum_cantidad").isNotNull()).alias("layout_a"),
        F.max(has_sex_count()).alias("layout_b"),
    )
    return mark_current(per_file.withColumn("anio", file_year("file_name")))


def mark_current(files: DataFrame) -> DataFrame:
    """Flag ``actual`` on a table of deliveries: the latest delivery of each year.

    One row per delivered file, so the window over the year is small.
    """
    latest = F.max("delivered_at").over(Window.partitionBy("anio"))
    actual = F.col("anio").isNotNull() & (F.col("delivered_at") == latest)
    return files.drop("actual").withColumn("actual", actual)


def measure(layout_a: Column) -> Column:
    """Pupils of a row: layout A carries one count, layout B boys plus girls (null if either is)."""
    both = F.col("jorntra_cantidad_hombre") + F.col("jorntra_cantidad_mujer")
    return F.when(layout_a, F.col("sedealum_cantidad")).otherwise(both)


def site_facts(enrolment: DataFrame) -> DataFrame:
    """One row per delivered file and site: rows, the sums of both measure layouts, rows of a wrong year.

    Partial sums on the map side keep a hot site or municipality small before
    the exchange.
    """
    rows = enrolment.select(
        file_year("file_name").alias("anio"),
        *DELIVERY_KEY,
        site_code("sede_codigo", "sede_codigo_num").alias("sede_codigo"),
        "periodo_anio",
        (F.col("jornada_codigo") == F.lit(SINGLE_SHIFT)).alias("single"),
        measure(F.lit(True)).alias("a"),
        measure(F.lit(False)).alias("b"),
        has_sex_count().alias("sexes"),
    )
    bad_year = F.col("periodo_anio").isNull() | (F.col("periodo_anio") != F.col("anio"))
    return rows.groupBy("anio", *DELIVERY_KEY, "sede_codigo").agg(
        F.count(F.lit(1)).alias("filas"),
        F.sum("a").alias("sum_a"),
        F.sum("b").alias("sum_b"),
        F.sum(F.when(F.col("single"), F.col("a"))).alias("unica_a"),
        F.sum(F.when(F.col("single"), F.col("b"))).alias("unica_b"),
        F.max(F.col("a").isNotNull()).alias("has_a"),
        F.max("sexes").alias("has_b"),
        F.count_if(bad_year).alias("anio_malo"),
    )


def ledger(facts: DataFrame) -> DataFrame:
    """The deliveries behind ``facts``, as in ``deliveries``, with their rows of a wrong year or site code."""
    bad_code = F.col("sede_codigo").isNull() | (F.length("sede_codigo") != SITE_CODE_LENGTH)
    return mark_current(facts.groupBy("anio", *DELIVERY_KEY).agg(
        F.sum("filas").alias("filas"),
        F.max("has_a").alias("layout_a"),
        F.max("has_b").alias("layout_b"),
        F.sum("anio_malo").alias("anio_malo"),
        F.sum(F.when(bad_code, F.col("filas")).otherwise(0)).alias("codigo_malo"),
    ))


def stored_facts(enrolment: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``site_facts`` and their ``ledger``, both written once to the shared folder."""
    facts = materialize(site_facts(enrolment), "site_facts")
    return facts, materialize(ledger(facts), "ledger")


def site_totals(facts: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file in ``files`` and site: rows, pupils and single-shift pupils by the file's layout.

    Sums skip nulls and stay null when a site has no counted pupil at all.
    """
    rows = facts.join(files.select(*DELIVERY_KEY, "layout_a", "actual"), DELIVERY_KEY)
    return rows.select(
        "anio", *DELIVERY_KEY, "actual", "sede_codigo", "filas",
        F.when(F.col("layout_a"), F.col("sum_a")).otherwise(F.col("sum_b")).alias("matricula"),
        F.when(F.col("layout_a"), F.col("unica_a")).otherwise(F.col("unica_b")).alias("matricula_unica"),
    )


def with_delivery(enrolment: DataFrame, files: DataFrame) -> DataFrame:
    """Keep the rows of the deliveries in ``files`` and attach their facts (anio, layout, actual).

    ``files`` has one row per delivered file; where it is a stored table, the
    planner knows its size and broadcasts it while it is small.
    """
    return enrolment.join(files.select(*DELIVERY_KEY, "anio", "layout_a", "actual"), DELIVERY_KEY)


def typed_rows(rows: DataFrame) -> DataFrame:
    """Site code text, embedded municipality and measure for rows carrying delivery facts."""
    code = site_code("sede_codigo", "sede_codigo_num")
    return rows.withColumn("sede_codigo", code).select(
        "anio",
        "file_name",
        "delivered_at",
        "periodo_anio",
        "sede_codigo",
        embedded_municipality("sede_codigo").alias("cod_embebido"),
        "jornada_codigo",
        "grado_codigo",
        measure(F.col("layout_a")).alias("matricula"),
        "observacion",
    )


def current_enrolment(enrolment: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Rows of the current file of every year, typed: the landed enrolment table.

    Repeated rows stay (they count as enrolment). Files whose name carries no
    year are left out.
    """
    if files is None:
        files = materialize(deliveries(enrolment), "ledger")
    return typed_rows(with_delivery(enrolment, files.filter("actual"))).select(*ENROLMENT_COLUMNS)


def enrolment_years(files: DataFrame) -> list[int]:
    """Years that have a current enrolment file (bounded by the calendar), ascending."""
    return sorted(r[0] for r in files.filter("actual").select("anio").distinct().collect())


def directory_rows(site_directory: DataFrame) -> DataFrame:
    """Directory rows with their file year, trimmed site code and cleaned municipality code."""
    return site_directory.select(
        file_year("file_name").alias("anio"),
        "file_name",
        "periodo_anio",
        F.nullif(trim_unicode("sede_codigo"), F.lit("")).alias("sede_codigo"),
        clean_code("codigointernomuni").alias("cod_caratula"),
    )


def apply_crosswalk(df: DataFrame, crosswalk: DataFrame, code: str = "cod_caratula",
                    out: str = "cod_mpio") -> DataFrame:
    """Replace old municipality codes by their current code; others pass unchanged.

    The crosswalk is a reference list of a few rows; the planner broadcasts it
    by its size.
    """
    pairs = crosswalk.select(F.col("cod_original").alias("_old"), F.col("cod_vigente").alias("_new"))
    joined = df.join(pairs, F.col(code) == F.col("_old"), "left")
    return joined.withColumn(out, F.coalesce("_new", F.col(code))).drop("_old", "_new")


def in_years(years: list[int]) -> Column:
    """``anio`` is one of ``years`` (a short list of calendar years)."""
    return F.col("anio").isin(list(years)) if years else F.lit(False)


def clean_directory(site_directory: DataFrame, crosswalk: DataFrame, years: list[int] | None = None) -> DataFrame:
    """The cleaned directory: one row per kept directory row of a year with enrolment.

    Columns: anio, sede_codigo, cod_caratula, cod_mpio. ``years`` restricts the
    directory to the years that are linked.
    """
    rows = directory_rows(site_directory).filter(F.col("sede_codigo").isNotNull())
    if years is not None:
        rows = rows.filter(in_years(years))
    return apply_crosswalk(rows, crosswalk).select(*DIRECTORY_COLUMNS)


# Reference SQL (DuckDB dialect) over the input tables registered as views.
# It states what the landing returns, independently of the plan above, and
# the tests compare both.

FILE_YEAR_SQL = (
    "CASE WHEN regexp_matches(substr(file_name, 1, 4), '^[0-9]{4}$') "
    "THEN CAST(substr(file_name, 1, 4) AS INTEGER) END"
)

TRIM_SQL = r"'^[\x{09}-\x{0D}\x{85}\p{Z}]+|[\x{09}-\x{0D}\x{85}\p{Z}]+$'"

CURRENT_ENROLMENT_CTES = f"""
deliveries AS (
  SELECT file_name, delivered_at, {FILE_YEAR_SQL} AS anio,
         count(*) AS filas,
         bool_or(sedealum_cantidad IS NOT NULL) AS layout_a,
         bool_or(jorntra_cantidad_hombre IS NOT NULL OR jorntra_cantidad_mujer IS NOT NULL) AS layout_b
  FROM enrolment
  GROUP BY file_name, delivered_at),
ledger AS (
  SELECT d.*,
         d.anio IS NOT NULL AND d.delivered_at = max(d.delivered_at) OVER (PARTITION BY d.anio) AS actual
  FROM deliveries d),
typed_rows AS (
  SELECT l.anio, e.file_name, e.delivered_at, e.periodo_anio,
         coalesce(e.sede_codigo, CAST(TRY_CAST(e.sede_codigo_num AS DECIMAL(38,0)) AS VARCHAR)) AS sede_codigo,
         e.jornada_codigo, e.grado_codigo,
         CASE WHEN l.layout_a THEN e.sedealum_cantidad
              ELSE e.jorntra_cantidad_hombre + e.jorntra_cantidad_mujer END AS matricula,
         e.observacion, l.actual
  FROM enrolment e
  JOIN ledger l ON e.file_name = l.file_name AND e.delivered_at = l.delivered_at),
current_rows AS (
  SELECT anio, file_name, periodo_anio, sede_codigo, substr(sede_codigo, 2, 5) AS cod_embebido,
         jornada_codigo, grado_codigo, matricula, observacion
  FROM typed_rows WHERE actual)"""

DIRECTORY_CTES = f"""
directory_rows AS (
  SELECT {FILE_YEAR_SQL} AS anio, file_name, periodo_anio,
         nullif(regexp_replace(sede_codigo, {TRIM_SQL}, '', 'g'), '') AS sede_codigo,
         nullif(regexp_replace(codigointernomuni, {TRIM_SQL}, '', 'g'), '') AS muni
  FROM site_directory),
clean_directory AS (
  SELECT anio, file_name, periodo_anio, sede_codigo,
         CASE WHEN length(muni) < 5 THEN lpad(muni, 5, '0') ELSE muni END AS cod_caratula
  FROM directory_rows),
directory AS (
  SELECT c.anio, c.sede_codigo, c.cod_caratula, coalesce(x.cod_vigente, c.cod_caratula) AS cod_mpio
  FROM clean_directory c
  LEFT JOIN code_crosswalk x ON x.cod_original = c.cod_caratula
  WHERE c.sede_codigo IS NOT NULL AND c.anio IN (SELECT anio FROM ledger WHERE actual))"""

LAND_ENROLMENT_SQL = f"""
WITH {CURRENT_ENROLMENT_CTES}
SELECT * FROM current_rows"""

LAND_SITE_DIRECTORY_SQL = f"""
WITH {CURRENT_ENROLMENT_CTES}, {DIRECTORY_CTES}
SELECT anio, sede_codigo, cod_caratula, cod_mpio FROM directory"""

LANDING_LEDGER_SQL = f"""
WITH {CURRENT_ENROLMENT_CTES}
SELECT file_name, delivered_at AS entregado, anio, filas, actual FROM ledger"""
