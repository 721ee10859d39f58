"""The evaluation run: check every input, then write all outputs together.

Order of work:

1. enrolment is reduced once to stored facts per file and site; every input
   rule is evaluated on them and on the other inputs, and any failure stops the
   run before anything is written, with all failures listed;
2. the linked site-year table is written to the shared checkpoint folder:
   it feeds five outputs, and cutting its lineage means a lost executor
   recomputes from the checkpoint, not from the raw files;
3. the mass balance and the code-list check run on small aggregates and stop
   the run on any mismatch;
4. the five outputs are written into a new version folder, and only then a
   pointer to that version is added. Pointers are never replaced: a run that
   stops at any moment leaves the earlier version readable.

The run also keeps its landing state (delivery ledger, site-year facts,
cleaned directory). Facts and directory are kept by year, outside the version
folders, and each version names the folder that holds each of its years; so a
later delivery is merged without writing untouched years again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpanel.operators import cohorts, landing, linkage, quality
from shiftpanel.session import checkpoint_dir, materialize, read_if_there, scratch_dir
from shiftpanel.sources.input_check import require_inputs
from shiftpanel.sources.tables import Inputs

OUTPUTS = ("panel_municipal", "panel_departamento", "auditoria", "sedes_sin_municipio", "recodificados")
REPORTS = ("auditoria", "sedes_sin_municipio", "recodificados")
"""Outputs that people read; they are written as CSV too, under ``csv``."""
POINTERS = "versions"
POINTER_SCHEMA = "number bigint, version string"
STATE_SCHEMAS = {
    "site_years": "anio int, sede_codigo string, filas bigint, matricula double, matricula_unica double",
    "directory": "anio int, sede_codigo string, cod_caratula string, cod_mpio string",
}
YEAR_PARTS = 16
"""Tasks that write one year of the state at most, so that a year gives few and even files."""


class BalanceError(RuntimeError):
    """Panel plus unmatched pupils do not add up to all pupils of a year."""


class UnknownCodeError(RuntimeError):
    """Panel municipality codes are missing from the official list; ``report`` is the table of all of them."""

    def __init__(self, total: int, report: str):
        self.report = report
        super().__init__(f"{total} panel code(s) not in the official list; all are listed in {report}")


def check_balance(balance: DataFrame) -> None:
    """Stop when any year's mass balance fails (one row per year)."""
    bad = [r.asDict() for r in balance.filter(~F.col("cuadra")).collect()]
    if bad:
        raise BalanceError(f"mass balance fails for {len(bad)} year(s): {bad}")


def check_codes(missing: DataFrame) -> None:
    """Stop when panel codes are missing from the official list, leaving a table of all of them."""
    report = scratch_dir(missing.sparkSession, "unknown_codes")
    missing.write.parquet(report)
    total = missing.sparkSession.read.parquet(report).count()
    if total:
        raise UnknownCodeError(total, report)


def read_latest(spark: SparkSession, output: str) -> str | None:
    """Version folder named by the newest pointer, or None before the first run."""
    newest = read_if_there(spark, f"{output}/{POINTERS}", POINTER_SCHEMA).orderBy(F.desc("number")).first()
    return newest.version if newest else None


def write_latest(spark: SparkSession, output: str, version: str) -> None:
    """Add a pointer in one small commit, after every output of the version is written."""
    last = read_if_there(spark, f"{output}/{POINTERS}", POINTER_SCHEMA).agg(F.max("number")).first()[0]
    pointer = spark.createDataFrame([((last or 0) + 1, version)], POINTER_SCHEMA)
    pointer.coalesce(1).write.mode("append").parquet(f"{output}/{POINTERS}")


def state_years(spark: SparkSession, output: str, version: str) -> dict[str, dict[int, str]]:
    """For each state table of a version, the version whose folder holds each year."""
    held = {name: {} for name in STATE_SCHEMAS}
    for r in spark.read.parquet(f"{output}/{version}/years").collect():
        held[r.name][r.anio] = r.version
    return held


def read_state(spark: SparkSession, output: str, name: str, held: dict[int, str]) -> DataFrame:
    """The rows of a state table for the years in ``held``."""
    root = f"{output}/state/{name}"
    if not held:
        return spark.createDataFrame([], STATE_SCHEMAS[name])
    paths = [f"{root}/version={version}/anio={year}" for year, version in sorted(held.items())]
    rows = spark.read.option("basePath", root).parquet(*paths)
    return rows.select(*[c.split()[0] for c in STATE_SCHEMAS[name].split(", ")])


def write_outputs(spark: SparkSession, output: str, frames: dict[str, DataFrame], ledger: DataFrame,
                  state: dict[str, DataFrame], kept: dict[str, dict[int, str]]) -> tuple[str, dict[str, int]]:
    """Write a new version with every output, then point to it; returns its name and row counts.

    ``state`` has the years that are new or replaced, ``kept`` says where the others are.
    """
    version = f"v-{uuid.uuid4().hex}"
    base = f"{output}/{version}"
    counts = {}
    for name, df in frames.items():
        df.write.parquet(f"{base}/{name}")
        written = spark.read.parquet(f"{base}/{name}")
        counts[name] = written.count()
        if name in REPORTS:
            written.write.option("header", True).csv(f"{base}/csv/{name}")
    years = []
    for name, df in state.items():
        held = kept[name] | {r.anio: version for r in df.select("anio").distinct().collect()}
        years += [(name, year, where) for year, where in held.items()]
        spread = df.repartition("anio", F.pmod(F.hash("sede_codigo"), F.lit(YEAR_PARTS)))
        spread.write.partitionBy("anio").parquet(f"{output}/state/{name}/version={version}")
    spark.createDataFrame(years, "name string, anio int, version string").coalesce(1).write.parquet(f"{base}/years")
    ledger.write.parquet(f"{base}/ledger")
    write_latest(spark, output, version)
    return version, counts


def build_outputs(sites: DataFrame, directory: DataFrame, codes: DataFrame,
                  threshold: float) -> dict[str, DataFrame]:
    """The five outputs from stored site-years and directory; checks run first."""
    linked = materialize(linkage.link(sites, directory), "linked")
    panel = materialize(linkage.municipal_panel(linked, threshold), "panel")
    check_balance(linkage.mass_balance(sites, linked, panel))
    check_codes(linkage.codes_missing_from_list(panel, codes))
    return {
        "panel_municipal": panel,
        "panel_departamento": cohorts.department_panel(panel, threshold),
        "auditoria": linkage.join_audit(linked),
        "sedes_sin_municipio": linkage.unmatched_sites(linked),
        "recodificados": linkage.recode_report(linked),
    }


def evaluation_run(spark: SparkSession, folder: str, output: str | None = None,
                   threshold: float = linkage.DEFAULT_THRESHOLD) -> DataFrame:
    """Check all inputs of ``folder``, then write the five outputs under ``output``.

    Without ``output`` they go to a new folder under the shared checkpoint
    folder. Returns one row per output: (salida, filas).
    """
    require_inputs(spark, folder)
    _, counts = evaluate(Inputs(spark, folder), output or scratch_dir(spark, "evaluation"), threshold)
    return spark.createDataFrame([(k, counts[k]) for k in OUTPUTS], "salida string, filas bigint")


def evaluate(i: Inputs, output: str, threshold: float = linkage.DEFAULT_THRESHOLD, every_file: bool = False,
             found: DataFrame | None = None) -> tuple[str, dict[str, int]]:
    """The evaluation run over tables at hand; returns the version written and its row counts.

    With ``every_file`` all files of a year are current together and none
    replaces another. ``found`` are failures found before, listed with the others.
    """
    checkpoint_dir(i.spark)
    facts, files = landing.stored_facts(i.enrolment)
    if every_file:
        files = files.withColumn("actual", F.col("anio").isNotNull())
    problems = quality.rule_rows(files, i.site_directory, i.code_crosswalk, i.municipality_codes)
    quality.raise_if_any(problems if found is None else problems.unionByName(found))
    sites = materialize(linkage.site_years(landing.site_totals(facts, files)), "site_years")
    directory = materialize(landing.clean_directory(i.site_directory, i.code_crosswalk,
                                                    landing.enrolment_years(files)), "directory")
    frames = build_outputs(sites, directory, i.municipality_codes, threshold)
    state = {"site_years": sites, "directory": directory}
    return write_outputs(i.spark, output, frames, files, state, {name: {} for name in state})
