"""Input checks, evaluated for all years at once.

Each check is one aggregate over its table; the results are unioned into one
small ``violations`` table (regla, file_name, n) so that a run can list every
failure together and stop before writing anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftpanel.functions.codes import (
    SITE_CODE_LENGTH,
    file_year,
    is_digits,
    site_code,
    trim_unicode,
)
from shiftpanel.operators import landing
from shiftpanel.operators.landing import CURRENT_ENROLMENT_CTES, DIRECTORY_CTES, FILE_YEAR_SQL, TRIM_SQL

VIOLATION_COLUMNS = ["regla", "file_name", "n"]


class QualityError(RuntimeError):
    """Raised when input rules fail; carries every failure found."""

    def __init__(self, failures: list[tuple]):
        self.failures = failures
        lines = "\n".join(f"  {r[0]} {r[1] or '-'}: {r[2]}" for r in failures)
        super().__init__(f"{len(failures)} input rule(s) failed:\n{lines}")


def _rule(df: DataFrame, name: str, n: str = "n") -> DataFrame:
    return df.filter(F.col(n) > 0).select(
        F.lit(name).alias("regla"), F.col("file_name").cast("string"), F.col(n).cast("bigint").alias("n")
    )


def _rules(df: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """Several rules over one per-file table, in one pass: a row per failing (rule, file).

    Reading the table once keeps its aggregate whole; one select per rule would
    let column pruning split it into one aggregate (and one scan) per rule.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("regla"), c.cast("bigint").alias("n"))
                      for name, c in counts.items()])
    return (
        df.select(F.col("file_name").cast("string").alias("file_name"), F.inline(pairs))
        .filter(F.col("n") > 0)
        .select(*VIOLATION_COLUMNS)
    )


def directory_file_checks(site_directory: DataFrame, years: list[int]) -> DataFrame:
    """Per directory file of a linked year: rows of another year, bad codes, repeated sites."""
    rows = landing.directory_rows(site_directory).filter(landing.in_years(years))
    other_year = F.col("periodo_anio").isNotNull() & (F.col("periodo_anio") != F.col("anio"))
    bad_code = F.col("cod_caratula").isNotNull() & ~is_digits("cod_caratula", 5)
    per_file = rows.groupBy("file_name").agg(
        F.count_if(other_year).alias("otro_anio"),
        F.count_if(bad_code).alias("codigo_malo"),
    )
    listed = rows.filter(F.col("sede_codigo").isNotNull())
    repeated = listed.groupBy("anio", "sede_codigo").agg(F.count(F.lit(1)).alias("veces")).filter("veces > 1")
    per_file_repeats = (
        listed.select("anio", "sede_codigo", "file_name").distinct()
        .join(repeated, ["anio", "sede_codigo"], "left_semi")
        .groupBy("file_name").agg(F.count(F.lit(1)).alias("repetidas"))
    )
    return per_file.join(per_file_repeats, "file_name", "left").na.fill(0, ["repetidas"])


def crosswalk_problems(crosswalk: DataFrame, codes: DataFrame) -> DataFrame:
    """Crosswalk rows that break its rules: an old code twice, a new code not in the list.

    Null values count as values (null-safe comparison).
    """
    repeated = (
        crosswalk.groupBy("cod_original").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        .select(F.lit("original_repetido").alias("regla"), F.col("cod_original").alias("codigo"), "n")
    )
    listed = codes.select(F.col("cod_mpio").alias("_listed"))
    unknown = (
        crosswalk.join(listed, F.col("cod_vigente").eqNullSafe(F.col("_listed")), "left_anti")
        .groupBy("cod_vigente").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("vigente_desconocido").alias("regla"), F.col("cod_vigente").alias("codigo"), "n")
    )
    return repeated.unionByName(unknown)


def violations(enrolment: DataFrame, site_directory: DataFrame, crosswalk: DataFrame,
               codes: DataFrame) -> DataFrame:
    """Every failing input rule as one row (regla, file_name, n); empty when all pass."""
    _, files = landing.stored_facts(enrolment)
    return rule_rows(files, site_directory, crosswalk, codes)


def directory_rules(site_directory: DataFrame, years: list[int]) -> DataFrame:
    """Failing rules of the directory files of ``years``."""
    return _rules(directory_file_checks(site_directory, years), {
        "caratula_anio": F.col("otro_anio"), "caratula_repetida": F.col("repetidas"),
        "caratula_codigo": F.col("codigo_malo")})


def crosswalk_rules(crosswalk: DataFrame, codes: DataFrame) -> DataFrame:
    """Failing rules of the crosswalk; they name no file."""
    rule = F.when(F.col("regla") == "original_repetido", "equivalencia_repetida").otherwise("equivalencia_destino")
    return (
        crosswalk_problems(crosswalk, codes).groupBy(rule.alias("regla")).agg(F.count(F.lit(1)).alias("n"))
        .select("regla", F.lit(None).cast("string").alias("file_name"), "n")
    )


def rule_rows(files: DataFrame, site_directory: DataFrame, crosswalk: DataFrame, codes: DataFrame,
              years: list[int] | None = None, listed_years: list[int] = ()) -> DataFrame:
    """The violations table of the deliveries in ``files`` (a ``landing.ledger``) and the other inputs.

    ``years`` are those with enrolment, if ``files`` does not hold all of them;
    ``listed_years`` have a directory already, besides ``site_directory``.
    """
    current = files.filter("actual")
    no_year = files.filter(F.col("anio").isNull()).groupBy("file_name").agg(F.sum("filas").alias("n"))
    no_measure = F.when(~(F.col("layout_a") | F.col("layout_b")), 1).otherwise(0)
    dir_years = landing.directory_rows(site_directory).select("anio").distinct()
    no_directory = current.filter(~landing.in_years(listed_years)).join(dir_years, "anio", "left_anti")
    parts = [
        _rule(no_year, "enrolment_sin_anio"),
        _rules(current, {"enrolment_anio": F.col("anio_malo"), "enrolment_codigo": F.col("codigo_malo"),
                         "enrolment_sin_matricula": no_measure}),
        _rule(no_directory.select("file_name", F.lit(1).alias("n")), "caratula_faltante"),
        directory_rules(site_directory, landing.enrolment_years(files) if years is None else years),
        crosswalk_rules(crosswalk, codes),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raise_if_any(found: DataFrame) -> None:
    """Stop the run, listing all failures, when the violations table is not empty.

    The table has at most a few rows per rule and file.
    """
    rows = [tuple(r) for r in found.collect()]
    if rows:
        raise QualityError(sorted(rows, key=lambda r: (r[0], r[1] or "")))


def file_year_check(enrolment: DataFrame, site_directory: DataFrame) -> DataFrame:
    """Files whose name has no year, and years delivered by more than one file name."""
    def one(df: DataFrame, table: str) -> DataFrame:
        names = df.select("file_name").distinct().withColumn("anio", file_year("file_name"))
        return (
            names.groupBy("anio").agg(
                F.count(F.lit(1)).alias("archivos"),
                F.array_join(F.sort_array(F.collect_list("file_name")), " ").alias("nombres"),
            )
            .filter(F.col("anio").isNull() | (F.col("archivos") > 1))
            .select(F.lit(table).alias("tabla"), "anio", "archivos", "nombres")
        )

    return one(enrolment, "enrolment").unionByName(one(site_directory, "site_directory"))


def _other_year() -> Column:
    """The row names a year, and it is not the file's; in a file without a year every year differs."""
    return F.col("periodo_anio").isNotNull() & ~F.col("periodo_anio").eqNullSafe(F.col("anio"))


def enrolment_year_check(enrolment: DataFrame) -> DataFrame:
    """Per enrolment file name: rows, rows without year, rows of another year, and whether current."""
    per_delivery = enrolment.withColumn("anio", file_year("file_name")).groupBy("anio", *landing.DELIVERY_KEY).agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(F.col("periodo_anio").isNull()).alias("sin_anio"),
        F.count_if(_other_year()).alias("otro_anio"),
    )
    return landing.mark_current(per_delivery).groupBy("file_name", "anio").agg(
        *[F.sum(c).alias(c) for c in ("filas", "sin_anio", "otro_anio")], F.max("actual").alias("vigente"))


def enrolment_site_code_check(enrolment: DataFrame) -> DataFrame:
    """Per enrolment file name: rows and rows whose site code is null or not 12 characters."""
    code = site_code("sede_codigo", "sede_codigo_num")
    bad = code.isNull() | (F.length(code) != SITE_CODE_LENGTH)
    return (
        enrolment.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("filas"), F.count_if(bad).alias("malas"))
        .withColumn("ok", F.col("malas") == 0)
    )


def directory_year_check(site_directory: DataFrame) -> DataFrame:
    """Per directory file: its own year values against the year in its name."""
    rows = site_directory.select("file_name", "periodo_anio", file_year("file_name").alias("anio"))
    out = rows.groupBy("file_name").agg(
        F.first("anio").alias("anio"),
        F.collect_set("periodo_anio").alias("_years"),
        F.count_if(_other_year()).alias("filas_otro_anio"),
    )
    listed = F.when(F.size("_years") > 0, F.array_join(F.sort_array("_years"), " "))
    return out.select(
        "file_name", "anio", listed.alias("anios_en_archivo"), "filas_otro_anio",
        (F.col("filas_otro_anio") == 0).alias("ok"),
    )


def directory_duplicate_sites(site_directory: DataFrame) -> DataFrame:
    """Sites listed more than once among the directory files of a year; a blank municipality is a value."""
    rows = site_directory.select(
        file_year("file_name").alias("anio"),
        F.nullif(trim_unicode("sede_codigo"), F.lit("")).alias("sede_codigo"),
        trim_unicode("codigointernomuni").alias("muni"),
    ).filter(F.col("sede_codigo").isNotNull())
    return (
        rows.groupBy("anio", "sede_codigo")
        .agg(F.count(F.lit(1)).alias("veces"), F.count_distinct("muni").alias("municipios"))
        .filter("veces > 1")
    )


def directory_bad_codes(site_directory: DataFrame) -> DataFrame:
    """Cleaned directory municipality codes that are not five digits, by year."""
    rows = landing.directory_rows(site_directory)
    bad = F.col("cod_caratula").isNotNull() & ~is_digits("cod_caratula", 5)
    return rows.filter(bad).groupBy("anio", "cod_caratula").agg(F.count(F.lit(1)).alias("filas"))


def measure_layout_by_file(enrolment: DataFrame) -> DataFrame:
    """Measure layout of each file name and how many of its rows lack a usable measure.

    One pass: per file, whether each layout's columns ever carry a value and
    how many rows miss each layout's measure; the layout then picks its count.
    """
    a_missing = F.col("sedealum_cantidad").isNull()
    b_missing = F.col("jorntra_cantidad_hombre").isNull() | F.col("jorntra_cantidad_mujer").isNull()
    per_file = enrolment.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("filas"),
        F.max(~a_missing).alias("a"),
        F.max(F.col("jorntra_cantidad_hombre").isNotNull() | F.col("jorntra_cantidad_mujer").isNotNull()).alias("b"),
        F.count_if(a_missing).alias("sin_a"),
        F.count_if(b_missing).alias("sin_b"),
    )
    layout = F.when(F.col("a"), F.lit("A")).when(F.col("b"), F.lit("B"))
    missing = F.when(F.col("a"), F.col("sin_a")).when(F.col("b"), F.col("sin_b")).otherwise(F.col("filas"))
    return per_file.select("file_name", layout.alias("layout"), "filas", missing.alias("sin_matricula"))


def missing_directory_years(enrolment: DataFrame, site_directory: DataFrame) -> DataFrame:
    """Years with a current enrolment file and no directory file of the same year."""
    current = landing.deliveries(enrolment).filter("actual")
    dir_years = site_directory.select(file_year("file_name").alias("anio")).distinct()
    return current.join(dir_years, "anio", "left_anti").select("anio", "file_name")


def file_manifest(enrolment: DataFrame, site_directory: DataFrame) -> DataFrame:
    """Each year's current enrolment file paired with that year's directory file."""
    current = landing.deliveries(enrolment).filter("actual")
    dir_files = (
        site_directory.select("file_name").distinct().withColumn("anio", file_year("file_name"))
        .groupBy("anio").agg(
            F.count(F.lit(1)).alias("archivos_caratula"),
            F.min("file_name").alias("_one"),
        )
    )
    out = current.join(dir_files, "anio", "left")
    return out.select(
        "anio",
        F.col("file_name").alias("archivo_matricula"),
        F.col("delivered_at").alias("entregado"),
        F.coalesce("archivos_caratula", F.lit(0)).cast("bigint").alias("archivos_caratula"),
        F.when(F.col("archivos_caratula") == 1, F.col("_one")).alias("archivo_caratula"),
    )


def department_name_variants(site_directory: DataFrame) -> DataFrame:
    """Department codes the directories spell with more than one name."""
    code = F.nullif(trim_unicode("codigointernodepto"), F.lit(""))
    padded = F.when(F.length(code) < 2, F.lpad(code, 2, "0")).otherwise(code)
    return (
        site_directory.select(padded.alias("cod_dpto"), "depto")
        .filter(F.col("cod_dpto").isNotNull())
        .groupBy("cod_dpto").agg(F.count_distinct("depto").alias("variantes"))
        .filter("variantes > 1")
    )


# Reference SQL (DuckDB dialect) for the checks.

QUALITY_VIOLATIONS_SQL = f"""WITH {CURRENT_ENROLMENT_CTES}, {DIRECTORY_CTES},
current_files AS (SELECT * FROM ledger WHERE actual),
linked_dir AS (SELECT * FROM clean_directory WHERE anio IN (SELECT anio FROM current_files)),
repeats AS (
  SELECT anio, sede_codigo FROM linked_dir WHERE sede_codigo IS NOT NULL
  GROUP BY anio, sede_codigo HAVING count(*) > 1),
rules AS (
  SELECT 'enrolment_sin_anio' AS regla, file_name, sum(filas) AS n FROM ledger WHERE anio IS NULL GROUP BY file_name
  UNION ALL
  SELECT 'enrolment_anio', file_name, count(*) FILTER (WHERE periodo_anio IS NULL OR periodo_anio <> anio)
  FROM typed_rows WHERE actual GROUP BY file_name, delivered_at
  UNION ALL
  SELECT 'enrolment_codigo', file_name, count(*) FILTER (WHERE sede_codigo IS NULL OR length(sede_codigo) <> 12)
  FROM typed_rows WHERE actual GROUP BY file_name, delivered_at
  UNION ALL
  SELECT 'enrolment_sin_matricula', file_name, 1 FROM current_files WHERE NOT (layout_a OR layout_b)
  UNION ALL
  SELECT 'caratula_faltante', file_name, 1 FROM current_files
  WHERE anio NOT IN (SELECT anio FROM directory_rows WHERE anio IS NOT NULL)
  UNION ALL
  SELECT 'caratula_anio', file_name, count(*) FILTER (WHERE periodo_anio IS NOT NULL AND periodo_anio <> anio)
  FROM linked_dir GROUP BY file_name
  UNION ALL
  SELECT 'caratula_repetida', d.file_name, count(DISTINCT d.sede_codigo)
  FROM linked_dir d JOIN repeats r ON r.anio = d.anio AND r.sede_codigo = d.sede_codigo GROUP BY d.file_name
  UNION ALL
  SELECT 'caratula_codigo', file_name,
         count(*) FILTER (WHERE cod_caratula IS NOT NULL AND NOT regexp_matches(cod_caratula, '^[0-9]{{5}}$'))
  FROM linked_dir GROUP BY file_name
  UNION ALL
  SELECT 'equivalencia_repetida', NULL, count(*) FROM (
    SELECT cod_original FROM code_crosswalk GROUP BY cod_original HAVING count(*) > 1)
  UNION ALL
  SELECT 'equivalencia_destino', NULL, count(*) FROM (
    SELECT DISTINCT cod_vigente FROM code_crosswalk x
    WHERE NOT EXISTS (SELECT 1 FROM municipality_codes c WHERE c.cod_mpio IS NOT DISTINCT FROM x.cod_vigente)))
SELECT regla, file_name, CAST(n AS BIGINT) AS n FROM rules WHERE n > 0"""

CROSSWALK_VALIDATION_SQL = """
SELECT 'original_repetido' AS regla, cod_original AS codigo, count(*) AS n
FROM code_crosswalk GROUP BY cod_original HAVING count(*) > 1
UNION ALL
SELECT 'vigente_desconocido', cod_vigente, count(*) FROM code_crosswalk x
WHERE NOT EXISTS (SELECT 1 FROM municipality_codes c WHERE c.cod_mpio IS NOT DISTINCT FROM x.cod_vigente)
GROUP BY cod_vigente"""

FILE_YEAR_CHECK_SQL = f"""
WITH names AS (
  SELECT DISTINCT 'enrolment' AS tabla, file_name FROM enrolment
  UNION ALL
  SELECT DISTINCT 'site_directory', file_name FROM site_directory)
SELECT tabla, {FILE_YEAR_SQL} AS anio, count(*) AS archivos,
       string_agg(file_name, ' ' ORDER BY file_name) AS nombres
FROM names GROUP BY tabla, 2
HAVING {FILE_YEAR_SQL} IS NULL OR count(*) > 1"""

ENROLMENT_YEAR_CHECK_SQL = f"""WITH {CURRENT_ENROLMENT_CTES}
SELECT file_name, max(anio) AS anio, count(*) AS filas,
       count(*) FILTER (WHERE periodo_anio IS NULL) AS sin_anio,
       count(*) FILTER (WHERE periodo_anio IS NOT NULL AND periodo_anio IS DISTINCT FROM anio) AS otro_anio,
       bool_or(actual) AS vigente
FROM typed_rows GROUP BY file_name"""

ENROLMENT_SITE_CODE_CHECK_SQL = """
WITH c AS (SELECT file_name, coalesce(sede_codigo, CAST(TRY_CAST(sede_codigo_num AS DECIMAL(38,0)) AS VARCHAR)) AS s
           FROM enrolment)
SELECT file_name, count(*) AS filas, count(*) FILTER (WHERE s IS NULL OR length(s) <> 12) AS malas,
       count(*) FILTER (WHERE s IS NULL OR length(s) <> 12) = 0 AS ok
FROM c GROUP BY file_name"""

DIRECTORY_YEAR_CHECK_SQL = f"""
WITH d AS (SELECT file_name, periodo_anio, {FILE_YEAR_SQL} AS anio FROM site_directory),
per_file AS (
  SELECT file_name, max(anio) AS anio,
         string_agg(DISTINCT CAST(periodo_anio AS VARCHAR), ' ' ORDER BY CAST(periodo_anio AS VARCHAR)) AS anios_en_archivo,
         count(*) FILTER (WHERE periodo_anio IS NOT NULL AND (anio IS NULL OR periodo_anio <> anio)) AS filas_otro_anio
  FROM d GROUP BY file_name)
SELECT file_name, anio, anios_en_archivo, filas_otro_anio, filas_otro_anio = 0 AS ok FROM per_file"""

DIRECTORY_DUPLICATE_SITES_SQL = f"""
WITH d AS (
  SELECT {FILE_YEAR_SQL} AS anio,
         nullif(regexp_replace(sede_codigo, {TRIM_SQL}, '', 'g'), '') AS sede_codigo,
         regexp_replace(codigointernomuni, {TRIM_SQL}, '', 'g') AS muni
  FROM site_directory)
SELECT anio, sede_codigo, count(*) AS veces, count(DISTINCT muni) AS municipios
FROM d WHERE sede_codigo IS NOT NULL GROUP BY anio, sede_codigo HAVING count(*) > 1"""

DIRECTORY_BAD_CODES_SQL = f"""WITH {CURRENT_ENROLMENT_CTES}, {DIRECTORY_CTES}
SELECT anio, cod_caratula, count(*) AS filas FROM clean_directory
WHERE cod_caratula IS NOT NULL AND NOT regexp_matches(cod_caratula, '^[0-9]{{5}}$')
GROUP BY anio, cod_caratula"""

MEASURE_LAYOUT_BY_FILE_SQL = """
WITH per_file AS (
  SELECT file_name,
         CASE WHEN bool_or(sedealum_cantidad IS NOT NULL) THEN 'A'
              WHEN bool_or(jorntra_cantidad_hombre IS NOT NULL OR jorntra_cantidad_mujer IS NOT NULL) THEN 'B'
         END AS layout
  FROM enrolment GROUP BY file_name)
SELECT e.file_name, p.layout, count(*) AS filas,
       count(*) FILTER (WHERE CASE p.layout
           WHEN 'A' THEN e.sedealum_cantidad IS NULL
           WHEN 'B' THEN e.jorntra_cantidad_hombre IS NULL OR e.jorntra_cantidad_mujer IS NULL
           ELSE true END) AS sin_matricula
FROM enrolment e JOIN per_file p ON p.file_name = e.file_name
GROUP BY e.file_name, p.layout"""

MISSING_DIRECTORY_YEARS_SQL = f"""WITH {CURRENT_ENROLMENT_CTES}
SELECT anio, file_name FROM ledger
WHERE actual AND anio NOT IN (
  SELECT {FILE_YEAR_SQL} FROM site_directory WHERE {FILE_YEAR_SQL} IS NOT NULL)"""

FILE_MANIFEST_SQL = f"""WITH {CURRENT_ENROLMENT_CTES},
dir_files AS (
  SELECT {FILE_YEAR_SQL} AS anio, count(DISTINCT file_name) AS archivos_caratula,
         min(file_name) AS one_file
  FROM site_directory GROUP BY 1)
SELECT l.anio, l.file_name AS archivo_matricula, l.delivered_at AS entregado,
       coalesce(d.archivos_caratula, 0) AS archivos_caratula,
       CASE WHEN d.archivos_caratula = 1 THEN d.one_file END AS archivo_caratula
FROM ledger l LEFT JOIN dir_files d ON d.anio = l.anio
WHERE l.actual"""

DEPARTMENT_NAME_VARIANTS_SQL = f"""
WITH d AS (
  SELECT nullif(regexp_replace(codigointernodepto, {TRIM_SQL}, '', 'g'), '') AS t, depto FROM site_directory),
p AS (SELECT CASE WHEN length(t) < 2 THEN lpad(t, 2, '0') ELSE t END AS cod_dpto, depto FROM d WHERE t IS NOT NULL)
SELECT cod_dpto, count(DISTINCT depto) AS variantes FROM p GROUP BY cod_dpto HAVING count(DISTINCT depto) > 1"""
