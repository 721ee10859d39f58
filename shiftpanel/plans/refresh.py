"""Merge newly delivered yearly files into a written evaluation run.

Only the affected years are recomputed:

* a year is affected when its current enrolment delivery is new (a new year,
  or a later delivery that supersedes the earlier file), or when a new
  directory file for it arrives;
* site-year facts of an affected year come from its new delivery, or from the
  stored facts when only its directory changed; untouched years keep their
  stored facts, panel rows and audit rows;
* adoption years are recomputed for every unit from the merged panel (a small
  table: one row per unit and year), since a new or corrected year can move
  them.

The result is written as a new version of the run and the pointer moves in one
step, so a failed refresh leaves the previous version in place, and applying
the same delivery twice gives the same panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftpanel.operators import cohorts, landing, linkage, quality
from shiftpanel.plans.evaluation import (
    check_balance,
    check_codes,
    read_latest,
    read_state,
    state_years,
    write_outputs,
)
from shiftpanel.session import checkpoint_dir, materialize


def _in_years(df: DataFrame, years: set[int], keep: bool) -> DataFrame:
    cond = landing.in_years(sorted(years))
    return df.filter(cond if keep else ~cond)


def incremental_year_refresh(spark: SparkSession, output: str, new_enrolment: DataFrame,
                             new_directory: DataFrame, crosswalk: DataFrame, codes: DataFrame,
                             threshold: float = linkage.DEFAULT_THRESHOLD) -> DataFrame:
    """Merge new enrolment deliveries and directory files into the run under ``output``.

    Returns the refreshed municipal panel.
    """
    checkpoint_dir(spark)
    version = read_latest(spark, output)
    if version is None:
        raise RuntimeError(f"no evaluation run found under {output}")
    base = f"{output}/{version}"
    held = state_years(spark, output, version)
    old_files = spark.read.parquet(f"{base}/ledger")

    # Deliveries not seen before; both ledgers have one row per delivered file.
    facts, delivered = landing.stored_facts(new_enrolment)
    fresh = delivered.join(old_files.select(*landing.DELIVERY_KEY), landing.DELIVERY_KEY, "left_anti")
    ledger = materialize(landing.mark_current(old_files.unionByName(fresh)), "ledger")
    fresh_files = materialize(
        ledger.join(fresh.select(*landing.DELIVERY_KEY), landing.DELIVERY_KEY, "left_semi"), "fresh_files")
    years = landing.enrolment_years(ledger)

    # The rules of a full run, over the new files.
    quality.raise_if_any(quality.rule_rows(fresh_files, new_directory, crosswalk, codes, years,
                                           sorted(held["directory"])))

    # Affected years: a handful of integers.
    new_sites = materialize(linkage.site_years(landing.site_totals(facts, fresh_files)), "site_years")
    new_dir = materialize(landing.clean_directory(new_directory, crosswalk, years), "directory")
    enrolment_changed = set(landing.enrolment_years(fresh_files))
    directory_changed = {r.anio for r in new_dir.select("anio").distinct().collect()}
    affected = enrolment_changed | directory_changed

    def stored_years(name: str, changed: set[int]) -> DataFrame:
        """The stored rows of affected years that no new file replaces."""
        return read_state(spark, output, name,
                          {y: v for y, v in held[name].items() if y in affected - changed})

    sites = new_sites.unionByName(stored_years("site_years", enrolment_changed))
    directory = new_dir.unionByName(stored_years("directory", directory_changed))

    # Affected years are linked again; the others keep their stored rows.
    linked = materialize(linkage.link(sites, directory), "linked")
    counts = linkage.municipal_panel(linked, threshold).drop("anio_adopcion", "gname")
    old_panel = spark.read.parquet(f"{base}/panel_municipal").drop("anio_adopcion", "gname")
    merged_counts = _in_years(old_panel, affected, keep=False).unionByName(counts)
    panel = materialize(
        linkage.adoption_year(merged_counts, threshold, "cod_mpio").select(*linkage.PANEL_COLUMNS), "panel")
    check_balance(linkage.mass_balance(sites, linked, _in_years(panel, affected, keep=True)))
    check_codes(linkage.codes_missing_from_list(panel, codes))

    def merged(name: str, fresh_rows: DataFrame) -> DataFrame:
        kept = _in_years(spark.read.parquet(f"{base}/{name}"), affected, keep=False)
        return kept.unionByName(fresh_rows.select(*kept.columns))

    frames = {
        "panel_municipal": panel,
        "panel_departamento": cohorts.department_panel(panel, threshold),
        "auditoria": merged("auditoria", linkage.join_audit(linked)),
        "sedes_sin_municipio": merged("sedes_sin_municipio", linkage.unmatched_sites(linked)),
        "recodificados": merged("recodificados", linkage.recode_report(linked)),
    }
    kept = {
        "site_years": {y: v for y, v in held["site_years"].items() if y not in enrolment_changed},
        "directory": {y: v for y, v in held["directory"].items() if y not in directory_changed},
    }
    new_version, _ = write_outputs(spark, output, frames, ledger, {"site_years": new_sites, "directory": new_dir},
                                   kept)
    return spark.read.parquet(f"{output}/{new_version}/panel_municipal")
