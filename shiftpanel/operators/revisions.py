"""What a corrected delivery of a year's enrolment file changes in the treatment panel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftpanel.operators import landing, linkage

#: Panel columns that are compared, and the name that their two values get.
COMPARED = {"matricula_total": "matricula", "matricula_unica": "unica", "cobertura_ju": "cobertura", "gname": "gname"}


def first_deliveries(files: DataFrame) -> DataFrame:
    """``files`` with ``actual`` marking the earliest delivery of each year instead of the latest."""
    first = F.min("delivered_at").over(Window.partitionBy("anio"))
    return files.withColumn("actual", F.col("anio").isNotNull() & (F.col("delivered_at") == first))


def redelivery_changes(facts: DataFrame, files: DataFrame, directory: DataFrame,
                       threshold: float = linkage.DEFAULT_THRESHOLD) -> DataFrame:
    """Panel rows of redelivered years that differ between the first and the latest delivery.

    ``facts`` and ``files`` are those of ``landing.stored_facts``. Both panels come from these
    sums by site, so the enrolment rows are not read again. Each value is given before and
    after (``_antes``, ``_despues``), null where that panel lacks the row. An adoption year can
    change in one year because of a correction to another; years with one file are left out.
    """
    def panel(version: DataFrame, suffix: str) -> DataFrame:
        sites = linkage.site_years(landing.site_totals(facts, version))
        found = linkage.municipal_panel(linkage.link(sites, directory), threshold)
        return found.select("cod_mpio", "anio", *[F.col(c).alias(f"{name}_{suffix}") for c, name in COMPARED.items()])

    again = files.groupBy("anio").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anio")
    both = panel(first_deliveries(files), "antes").join(panel(files, "despues"), ["cod_mpio", "anio"], "full")
    differs = reduce(lambda a, b: a | b, [~F.col(f"{n}_antes").eqNullSafe(F.col(f"{n}_despues")) for n in COMPARED.values()])
    return both.filter(differs).join(again, "anio", "left_semi").select(
        "cod_mpio", "anio", *[f"{n}_{suffix}" for n in COMPARED.values() for suffix in ("antes", "despues")])


REDELIVERY_CHANGES_SQL = f"""
WITH antes AS (
  WITH {linkage.PANEL_CTES.replace("max(d.delivered_at)", "min(d.delivered_at)")} SELECT * FROM panel),
despues AS (WITH {linkage.PANEL_CTES} SELECT * FROM panel),
again AS (
  SELECT anio FROM (SELECT DISTINCT file_name, delivered_at, {landing.FILE_YEAR_SQL} AS anio FROM enrolment)
  GROUP BY anio HAVING count(*) > 1)
SELECT coalesce(a.cod_mpio, d.cod_mpio) AS cod_mpio, coalesce(a.anio, d.anio) AS anio,
       a.matricula_total AS matricula_antes, d.matricula_total AS matricula_despues,
       a.matricula_unica AS unica_antes, d.matricula_unica AS unica_despues,
       a.cobertura_ju AS cobertura_antes, d.cobertura_ju AS cobertura_despues,
       a.gname AS gname_antes, d.gname AS gname_despues
FROM antes a FULL JOIN despues d ON a.cod_mpio = d.cod_mpio AND a.anio = d.anio
WHERE coalesce(a.anio, d.anio) IN (SELECT anio FROM again)
  AND (a.matricula_total IS DISTINCT FROM d.matricula_total OR a.matricula_unica IS DISTINCT FROM d.matricula_unica
       OR a.cobertura_ju IS DISTINCT FROM d.cobertura_ju OR a.gname IS DISTINCT FROM d.gname)"""
