"""Linking enrolment to each year's site directory, and the outputs of that link.

Plan shape (the same for every output of this module):

1. enrolment is read once, into stored facts per delivered file and site; the
   current files' facts give one row per (anio, sede_codigo), so a hot site or
   municipality never reaches one task as raw rows;
2. that site-year table is left-joined to the cleaned directory on
   (anio, sede_codigo). The aggregate is already hash-partitioned on exactly
   those keys, so only the directory side is exchanged (or broadcast by AQE
   when it is small at run time);
3. the joined site-year rows ("linked") feed the panel, the audit, the
   unmatched list, the recode report and the mass balance.

Each enrolment row meets every directory row of the same year and site, as a
relational left join does; the quality rules reject directories that list a
site twice, and the mass balance detects the doubling if they are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftpanel.functions.codes import (
    department_of,
    embedded_municipality,
    joined_years,
    percent,
    round_half_up,
    sum_or_zero,
)
from shiftpanel.operators import landing

DEFAULT_THRESHOLD = 5.0

PANEL_COLUMNS = [
    "cod_mpio",
    "anio",
    "matricula_total",
    "matricula_unica",
    "cobertura_ju",
    "anio_adopcion",
    "gname",
]

ABSENT = "sede_ausente_de_la_caratula"
NO_MUNICIPALITY = "caratula_sin_municipio"


def site_years(totals: DataFrame) -> DataFrame:
    """One row per (anio, sede_codigo) of the current files: rows, pupils, single-shift pupils.

    ``totals`` is ``landing.site_totals``. Sums skip nulls and stay null when a
    site has no counted pupil at all.
    """
    return totals.filter("actual").groupBy("anio", "sede_codigo").agg(
        *[F.sum(c).alias(c) for c in ("filas", "matricula", "matricula_unica")]
    )


def link(sites: DataFrame, directory: DataFrame) -> DataFrame:
    """Left-join site-years to the cleaned directory and derive the audit flags."""
    dir_side = directory.select(
        "anio", "sede_codigo", "cod_caratula", "cod_mpio", F.lit(True).alias("en_caratula")
    )
    linked = sites.join(dir_side, ["anio", "sede_codigo"], "left")
    listed = F.coalesce(F.col("en_caratula"), F.lit(False))
    matched = listed & F.col("cod_mpio").isNotNull()
    embedded = embedded_municipality("sede_codigo")
    return linked.select(
        "anio",
        "sede_codigo",
        embedded.alias("cod_embebido"),
        "filas",
        "matricula",
        "matricula_unica",
        "cod_caratula",
        "cod_mpio",
        listed.alias("en_caratula"),
        matched.alias("emparejada"),
        (matched & (F.col("cod_caratula") != embedded)).alias("reasignada"),
        (matched & (department_of("cod_caratula") != department_of(embedded))).alias("cambia_dpto"),
    )


def linked_sites(enrolment: DataFrame, site_directory: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Current enrolment linked to its year's directory, one row per site-year (and directory row)."""
    facts, files = landing.stored_facts(enrolment)
    directory = landing.clean_directory(site_directory, crosswalk, landing.enrolment_years(files))
    return link(site_years(landing.site_totals(facts, files)), directory)


def adoption_year(panel: DataFrame, threshold: float, unit: str) -> DataFrame:
    """Add ``anio_adopcion`` (first year with rounded coverage >= threshold) and ``gname`` (0 = never).

    The panel has a bounded number of rows per unit (one per year), so the
    window over the unit is cheap.
    """
    crossed = F.when(F.col("cobertura_ju") >= F.lit(float(threshold)), F.col("anio"))
    first = F.min(crossed).over(Window.partitionBy(unit))
    return panel.withColumn("anio_adopcion", first).withColumn(
        "gname", F.coalesce(F.col("anio_adopcion"), F.lit(0)).cast("int")
    )


def municipal_panel(linked: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Municipality-year totals, single-shift totals, coverage and adoption year."""
    panel = (
        linked.filter("emparejada")
        .groupBy("cod_mpio", "anio")
        .agg(
            sum_or_zero("matricula").alias("matricula_total"),
            sum_or_zero("matricula_unica").alias("matricula_unica"),
        )
        .withColumn("cobertura_ju", percent("matricula_unica", "matricula_total"))
    )
    return adoption_year(panel, threshold, "cod_mpio").select(*PANEL_COLUMNS)


def join_audit(linked: DataFrame) -> DataFrame:
    """One row per year: sites and pupils unmatched, reassigned, or moved to another department.

    First collapse to one row per site-year (no exchange: ``linked`` is already
    partitioned on that key after the join), then count flags per year; this
    avoids the Expand that several conditional distinct counts would need.
    """
    unmatched = ~F.col("emparejada")
    per_site = linked.groupBy("anio", "sede_codigo").agg(
        F.max("matricula").alias("matricula"),
        F.max(unmatched).alias("u"),
        F.max("reasignada").alias("r"),
        F.max("cambia_dpto").alias("c"),
        F.sum(F.when(unmatched, F.col("matricula"))).alias("mu"),
        F.sum(F.when(F.col("reasignada"), F.col("matricula"))).alias("mr"),
        F.sum(F.when(F.col("cambia_dpto"), F.col("matricula"))).alias("mc"),
    )
    site = F.col("sede_codigo").isNotNull()
    return per_site.groupBy("anio").agg(
        F.count("sede_codigo").alias("sedes"),
        F.count_if(site & F.col("u")).alias("sin_mpio"),
        F.count_if(site & F.col("r")).alias("reasignadas"),
        F.count_if(site & F.col("c")).alias("cambian_dpto"),
        sum_or_zero("matricula").alias("matricula"),
        sum_or_zero("mu").alias("matr_sin_mpio"),
        sum_or_zero("mr").alias("matr_reasignada"),
        sum_or_zero("mc").alias("matr_cambia_dpto"),
    )


def unmatched_sites(linked: DataFrame) -> DataFrame:
    """Sites per year that get no municipality, with their pupils and the reason."""
    return (
        linked.filter(~F.col("emparejada"))
        .groupBy("anio", "sede_codigo")
        .agg(
            sum_or_zero("matricula").alias("matricula"),
            F.max("en_caratula").alias("_listed"),
        )
        .select(
            "anio",
            "sede_codigo",
            "matricula",
            F.when(F.col("_listed"), F.lit(NO_MUNICIPALITY)).otherwise(F.lit(ABSENT)).alias("motivo"),
        )
    )


def recode_report(linked: DataFrame) -> DataFrame:
    """Per year, the old codes the crosswalk replaced, for how many sites and pupils."""
    moved = linked.filter(F.col("emparejada") & (F.col("cod_mpio") != F.col("cod_caratula")))
    return moved.groupBy(
        "anio", F.col("cod_caratula").alias("cod_original"), F.col("cod_mpio").alias("cod_vigente")
    ).agg(
        F.count_distinct("sede_codigo").alias("sedes"),
        sum_or_zero("matricula").alias("matricula"),
    )


def reassigned_sites(linked: DataFrame) -> DataFrame:
    """Sites the directory places outside the municipality embedded in their code."""
    return (
        linked.filter("reasignada")
        .groupBy("anio", "sede_codigo", "cod_embebido", "cod_caratula", "cod_mpio", "cambia_dpto")
        .agg(sum_or_zero("matricula").alias("matricula"))
        .select("anio", "sede_codigo", "cod_embebido", "cod_caratula", "cod_mpio", "cambia_dpto", "matricula")
    )


def year_totals(sites: DataFrame) -> DataFrame:
    """Pupils per year over current enrolment rows (before the join)."""
    return sites.groupBy("anio").agg(sum_or_zero("matricula").alias("matricula"))


def mass_balance(sites: DataFrame, linked: DataFrame, panel: DataFrame) -> DataFrame:
    """Per year: panel pupils plus unmatched pupils must equal all pupils of the current file."""
    unmatched = linked.filter(~F.col("emparejada")).groupBy("anio").agg(
        sum_or_zero("matricula").alias("matricula_sin_mpio")
    )
    in_panel = panel.groupBy("anio").agg(sum_or_zero("matricula_total").alias("matricula_panel"))
    out = (
        year_totals(sites)
        .join(in_panel, "anio", "left")
        .join(unmatched, "anio", "left")
        .na.fill(0.0, ["matricula_panel", "matricula_sin_mpio"])
    )
    gap = F.abs(F.col("matricula_panel") + F.col("matricula_sin_mpio") - F.col("matricula"))
    return out.select(
        "anio",
        "matricula",
        "matricula_panel",
        "matricula_sin_mpio",
        (gap <= F.lit(1.5e-8) * F.abs(F.col("matricula"))).alias("cuadra"),
    )


def change_sources(sites: DataFrame, linked: DataFrame) -> DataFrame:
    """Each unit's change of enrolment since its previous panel year, split by what its sites did.

    A site of the unit in both years gives ``permanecen``. One there only now has
    opened (``abren``) or, if it had enrolment anywhere in the previous year, has
    moved in (``llegan``); one there only before has closed (``cierran``) or moved
    out (``salen``). The parts add up to ``cambio``. Every site-year is compared
    with one other year only, by keys of site and year.
    """
    inside = linked.filter("emparejada").groupBy("cod_mpio", "anio", "sede_codigo").agg(
        sum_or_zero("matricula").alias("m"))
    by_year = Window.partitionBy("cod_mpio").orderBy("anio")
    steps = inside.select("cod_mpio", "anio").distinct().select(
        "cod_mpio", "anio", F.lag("anio").over(by_year).alias("previo"), F.lead("anio").over(by_year).alias("sigue"))
    zero = F.lit(0.0)
    views = F.array(
        F.struct(F.col("anio").alias("al"), F.col("previo").alias("del"), F.col("m").alias("now"),
                 zero.alias("before"), F.lit(1).alias("is_now"), F.lit(0).alias("was")),
        F.struct(F.col("sigue").alias("al"), F.col("anio").alias("del"), zero.alias("now"),
                 F.col("m").alias("before"), F.lit(0).alias("is_now"), F.lit(1).alias("was")),
    )
    compared = (
        inside.join(steps, ["cod_mpio", "anio"]).select("cod_mpio", "sede_codigo", F.inline(views))
        .filter(F.col("al").isNotNull() & F.col("del").isNotNull())
        .groupBy("cod_mpio", "al", "del", "sede_codigo")
        .agg((F.sum("now") - F.sum("before")).alias("d"), F.max("is_now").alias("is_now"), F.max("was").alias("was"))
    )
    elsewhere = sites.select(F.col("sede_codigo").alias("_site"), F.col("anio").alias("_year"),
                             F.lit(True).alias("seen")).distinct()
    other = F.when(F.col("was") == 0, F.col("del")).when(F.col("is_now") == 0, F.col("al"))
    known = compared.withColumn("other", other).join(
        elsewhere, (F.col("sede_codigo") == F.col("_site")) & (F.col("other") == F.col("_year")), "left")
    seen = F.col("seen").isNotNull()
    parts = {
        "permanecen": F.col("other").isNull(),
        "abren": (F.col("was") == 0) & ~seen,
        "llegan": (F.col("was") == 0) & seen,
        "cierran": (F.col("is_now") == 0) & ~seen,
        "salen": (F.col("is_now") == 0) & seen,
    }
    return known.groupBy("cod_mpio", F.col("al").alias("anio"), F.col("del").alias("anio_previo")).agg(
        F.sum("d").alias("cambio"), *[sum_or_zero(F.when(c, F.col("d"))).alias(n) for n, c in parts.items()]
    )


def codes_missing_from_list(panel: DataFrame, codes: DataFrame, code: str = "cod_mpio") -> DataFrame:
    """Panel codes absent from the official list, with their years and mean yearly pupils.

    The official list is a fixed reference table (about 1,100 rows).
    """
    listed = codes.select(F.col("cod_mpio").alias("_listed"))
    missing = panel.join(listed, F.col(code) == F.col("_listed"), "left_anti")
    return missing.groupBy(code).agg(
        joined_years("anio").alias("anios"),
        round_half_up(F.avg("matricula_total"), 0).alias("matricula_media"),
    )


def directory_code_panel(linked: DataFrame) -> DataFrame:
    """Yearly pupils per municipality code as typed in the directory (crosswalk not applied)."""
    return (
        linked.filter("emparejada")
        .groupBy("cod_caratula", "anio")
        .agg(sum_or_zero("matricula").alias("matricula_total"))
    )


def list_codes_not_in_panel(codes: DataFrame, panel: DataFrame) -> DataFrame:
    """Official codes that never appear in the panel."""
    present = panel.select("cod_mpio").distinct()
    return codes.join(present, "cod_mpio", "left_anti").select("cod_mpio", "nom_mpio", "dpto", "tipo_municipio")


# Reference SQL (DuckDB dialect): every enrolment row meets the directory row
# of its year and site, stated at row level without the site-year
# pre-aggregation of the plan above.

LINKED_CTES = f"""{landing.CURRENT_ENROLMENT_CTES}, {landing.DIRECTORY_CTES},
linked_rows AS (
  SELECT r.*, d.cod_caratula, d.cod_mpio,
         d.sede_codigo IS NOT NULL AS en_caratula,
         d.sede_codigo IS NOT NULL AND d.cod_mpio IS NOT NULL AS emparejada
  FROM current_rows r
  LEFT JOIN directory d ON r.anio = d.anio AND r.sede_codigo = d.sede_codigo)"""

PANEL_CTES = f"""{LINKED_CTES},
panel_counts AS (
  SELECT cod_mpio, anio,
         coalesce(sum(matricula), 0) AS matricula_total,
         coalesce(sum(CASE WHEN jornada_codigo = 6 THEN matricula END), 0) AS matricula_unica
  FROM linked_rows WHERE emparejada
  GROUP BY cod_mpio, anio),
panel_coverage AS (
  SELECT *, CASE WHEN matricula_total <> 0 THEN CAST(round(CAST(
           100.0 * matricula_unica / matricula_total AS DECIMAL(28,10)), 2) AS DOUBLE) END AS cobertura_ju
  FROM panel_counts),
panel AS (
  SELECT cod_mpio, anio, matricula_total, matricula_unica, cobertura_ju,
         CAST(min(CASE WHEN cobertura_ju >= 5 THEN anio END) OVER (PARTITION BY cod_mpio) AS INTEGER) AS anio_adopcion,
         CAST(coalesce(min(CASE WHEN cobertura_ju >= 5 THEN anio END) OVER (PARTITION BY cod_mpio), 0) AS INTEGER) AS gname
  FROM panel_coverage)"""

TREATMENT_PANEL_SQL = f"""
WITH {PANEL_CTES}
SELECT * FROM panel"""

JOIN_AUDIT_SQL = f"""
WITH {LINKED_CTES},
flags AS (
  SELECT *, emparejada AND cod_caratula <> cod_embebido AS reasignada,
         emparejada AND substr(cod_caratula, 1, 2) <> substr(cod_embebido, 1, 2) AS cambia_dpto
  FROM linked_rows),
totals AS (
  SELECT anio, count(DISTINCT sede_codigo) AS sedes, coalesce(sum(matricula), 0) AS year_total
  FROM current_rows GROUP BY anio)
SELECT f.anio, t.sedes,
       count(DISTINCT CASE WHEN NOT f.emparejada THEN f.sede_codigo END) AS sin_mpio,
       count(DISTINCT CASE WHEN f.reasignada THEN f.sede_codigo END) AS reasignadas,
       count(DISTINCT CASE WHEN f.cambia_dpto THEN f.sede_codigo END) AS cambian_dpto,
       t.year_total AS matricula,
       coalesce(sum(CASE WHEN NOT f.emparejada THEN f.matricula END), 0) AS matr_sin_mpio,
       coalesce(sum(CASE WHEN f.reasignada THEN f.matricula END), 0) AS matr_reasignada,
       coalesce(sum(CASE WHEN f.cambia_dpto THEN f.matricula END), 0) AS matr_cambia_dpto
FROM flags f JOIN totals t ON f.anio = t.anio
GROUP BY f.anio, t.sedes, t.year_total"""

UNMATCHED_SITES_SQL = f"""
WITH {LINKED_CTES}
SELECT anio, sede_codigo, coalesce(sum(matricula), 0) AS matricula,
       CASE WHEN bool_or(en_caratula) THEN '{NO_MUNICIPALITY}' ELSE '{ABSENT}' END AS motivo
FROM linked_rows WHERE NOT emparejada
GROUP BY anio, sede_codigo"""

RECODE_REPORT_SQL = f"""
WITH {LINKED_CTES}
SELECT anio, cod_caratula AS cod_original, cod_mpio AS cod_vigente,
       count(DISTINCT sede_codigo) AS sedes, coalesce(sum(matricula), 0) AS matricula
FROM linked_rows WHERE emparejada AND cod_mpio <> cod_caratula
GROUP BY anio, cod_caratula, cod_mpio"""

REASSIGNED_SITES_SQL = f"""
WITH {LINKED_CTES}
SELECT anio, sede_codigo, cod_embebido, cod_caratula, cod_mpio,
       substr(cod_caratula, 1, 2) <> substr(cod_embebido, 1, 2) AS cambia_dpto,
       coalesce(sum(matricula), 0) AS matricula
FROM linked_rows WHERE emparejada AND cod_caratula <> cod_embebido
GROUP BY ALL"""

MASS_BALANCE_CHECK_SQL = f"""
WITH {PANEL_CTES},
totals AS (SELECT anio, coalesce(sum(matricula), 0) AS matricula FROM current_rows GROUP BY anio),
in_panel AS (SELECT anio, sum(matricula_total) AS matricula_panel FROM panel GROUP BY anio),
unmatched AS (SELECT anio, coalesce(sum(matricula), 0) AS matricula_sin_mpio
              FROM linked_rows WHERE NOT emparejada GROUP BY anio)
SELECT t.anio, t.matricula, coalesce(p.matricula_panel, 0) AS matricula_panel,
       coalesce(u.matricula_sin_mpio, 0) AS matricula_sin_mpio,
       abs(coalesce(p.matricula_panel, 0) + coalesce(u.matricula_sin_mpio, 0) - t.matricula)
         <= 1.5e-8 * abs(t.matricula) AS cuadra
FROM totals t LEFT JOIN in_panel p ON t.anio = p.anio LEFT JOIN unmatched u ON t.anio = u.anio"""

INVALID_CODES_REPORT_SQL = f"""
WITH {PANEL_CTES}
SELECT cod_mpio, string_agg(CAST(anio AS VARCHAR), ' ' ORDER BY anio) AS anios,
       CAST(round(CAST(avg(matricula_total) AS DECIMAL(28,10)), 0) AS DOUBLE) AS matricula_media
FROM panel WHERE cod_mpio NOT IN (SELECT cod_mpio FROM municipality_codes)
GROUP BY cod_mpio"""

PANEL_CODES_NOT_IN_LIST_SQL = f"""
WITH {LINKED_CTES},
typed AS (SELECT cod_caratula, anio, coalesce(sum(matricula), 0) AS matricula_total
          FROM linked_rows WHERE emparejada GROUP BY cod_caratula, anio)
SELECT cod_caratula, string_agg(CAST(anio AS VARCHAR), ' ' ORDER BY anio) AS anios,
       CAST(round(CAST(avg(matricula_total) AS DECIMAL(28,10)), 0) AS DOUBLE) AS matricula_media
FROM typed WHERE cod_caratula NOT IN (SELECT cod_mpio FROM municipality_codes)
GROUP BY cod_caratula"""

LIST_CODES_NOT_IN_PANEL_SQL = f"""
WITH {PANEL_CTES}
SELECT cod_mpio, nom_mpio, dpto, tipo_municipio FROM municipality_codes
WHERE cod_mpio NOT IN (SELECT cod_mpio FROM panel)"""
