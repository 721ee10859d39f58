"""Landing jobs: write the current enrolment rows and the cleaned directory by year.

Enrolment landing keeps a ledger of every delivered file (one row per
delivery). A run lands only deliveries the ledger has not recorded:

* the years whose current delivery is new are rewritten with dynamic
  partition overwrite, so a later delivery replaces all rows of its year and
  untouched years are not rewritten;
* the ledger is recorded after the rows, as a new numbered version; a stop
  between the two re-lands the same years on restart (an overwrite, so nothing
  is doubled), and a stop before the rows leaves nothing behind;
* files whose name carries no year are recorded with a null year and reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpanel.operators import landing, quality
from shiftpanel.session import materialize, read_if_there, write_parts

LEDGER_COLUMNS = ["file_name", "delivered_at", "filas", "layout_a", "layout_b", "anio"]
LEDGER_SCHEMA = ("file_name string, delivered_at timestamp, filas bigint, layout_a boolean, layout_b boolean, "
                 "anio int, actual boolean, version bigint")
LANDED_SCHEMA = ("file_name string, periodo_anio int, sede_codigo string, cod_embebido string, "
                 "jornada_codigo double, grado_codigo int, matricula double, observacion string, anio int")


def read_ledger(spark: SparkSession, target: str) -> tuple[DataFrame, int]:
    """The newest recorded ledger under ``target`` and its number; empty and 0 before the first landing."""
    versions = read_if_there(spark, f"{target}/ledger", LEDGER_SCHEMA)
    newest = versions.agg(F.max("version")).first()[0] or 0
    return versions.filter(F.col("version") == newest).drop("version"), newest


def land_enrolment_table(spark: SparkSession, enrolment: DataFrame, target: str) -> DataFrame:
    """Land new deliveries of ``enrolment`` under ``target``; returns the recorded ledger.

    Rows go to ``target/enrolment`` partitioned by ``anio``; the ledger to
    ``target/ledger``.
    """
    delivered = landing.deliveries(enrolment).select(*LEDGER_COLUMNS)
    recorded, number = read_ledger(spark, target)
    fresh = materialize(
        delivered.join(recorded.select(*landing.DELIVERY_KEY), landing.DELIVERY_KEY, "left_anti"), "deliveries")
    merged = materialize(landing.mark_current(recorded.select(*LEDGER_COLUMNS).unionByName(fresh)), "ledger")
    changed = materialize(merged.filter("actual").join(fresh.select(*landing.DELIVERY_KEY), landing.DELIVERY_KEY,
                                                       "left_semi"), "changed")
    if not changed.isEmpty():
        write_parts(landing.current_enrolment(enrolment, changed), "anio", f"{target}/enrolment")
    if not fresh.isEmpty():
        (merged.select(*LEDGER_COLUMNS, "actual").withColumn("version", F.lit(number + 1))
         .write.mode("append").partitionBy("version").parquet(f"{target}/ledger"))
    return read_ledger(spark, target)[0]


def landed_enrolment(spark: SparkSession, target: str) -> DataFrame:
    """The rows landed under ``target``."""
    return read_if_there(spark, f"{target}/enrolment", LANDED_SCHEMA).select(*landing.ENROLMENT_COLUMNS)


def files_without_year(ledger: DataFrame) -> DataFrame:
    """Recorded deliveries whose name carries no year (they are never landed)."""
    return ledger.filter(F.col("anio").isNull()).select("file_name", "delivered_at", "filas")


def land_directory_table(spark: SparkSession, site_directory: DataFrame, crosswalk: DataFrame,
                         codes: DataFrame, years: list[int], target: str) -> DataFrame:
    """Validate the directories of ``years`` and the crosswalk, then write the cleaned rows by year.

    Nothing is written when any rule fails; every failure is listed.
    """
    quality.raise_if_any(quality.directory_rules(site_directory, years)
                         .unionByName(quality.crosswalk_rules(crosswalk, codes)))
    cleaned = landing.clean_directory(site_directory, crosswalk, years)
    write_parts(cleaned, "anio", f"{target}/directory")
    landed = read_if_there(spark, f"{target}/directory", "sede_codigo string, cod_caratula string, "
                           "cod_mpio string, anio int")
    return landed.select(*landing.DIRECTORY_COLUMNS)
