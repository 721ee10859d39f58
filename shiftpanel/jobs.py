"""Named jobs: each reads the tables of a run folder and returns a DataFrame.

Every job takes ``(spark, folder)`` plus optional parameters with defaults, so
it can be scheduled by name. ``folder`` holds one Parquet dataset per table
(``enrolment``, ``site_directory``, ``municipality_codes``, ``code_crosswalk``,
``survey_departments``). Nothing is collected except tiny lists (years,
cohorts) that shape a pivot or a grid.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftpanel.operators import (
    anomalies,
    cohorts,
    effects,
    hazard,
    inference,
    labour_models,
    landing,
    linkage,
    profiling,
    quality,
    revisions,
    survey,
)
from shiftpanel.plans import landing_run
from shiftpanel.session import materialize, scratch_dir
from shiftpanel.sources import raw_files
from shiftpanel.sources.tables import Inputs

THRESHOLD = linkage.DEFAULT_THRESHOLD
DEPARTMENT = "05"
"""Department used by the single-department reports unless another is given."""
SLICE_CODES = ("05001", "94061", "47443")
"""Municipalities shown by the panel slice unless others are given."""
UNKNOWN_CODE = "22183"
"""Typed municipality code looked up in the directories unless another is given."""


# Shared building blocks -----------------------------------------------------

def _linked(i: Inputs) -> DataFrame:
    return linkage.linked_sites(i.enrolment, i.site_directory, i.code_crosswalk)


def _sites_and_directory(i: Inputs) -> tuple[DataFrame, DataFrame]:
    facts, files = landing.stored_facts(i.enrolment)
    return (linkage.site_years(landing.site_totals(facts, files)),
            landing.clean_directory(i.site_directory, i.code_crosswalk, landing.enrolment_years(files)))


def _panel(i: Inputs, threshold: float = THRESHOLD) -> DataFrame:
    return linkage.municipal_panel(_linked(i), threshold)


def _department(i: Inputs, threshold: float = THRESHOLD) -> DataFrame:
    return cohorts.department_panel(_panel(i), threshold)


def _shared_panel(i: Inputs, threshold: float = THRESHOLD) -> DataFrame:
    """The municipal panel for jobs that read it more than once (or list its years first).

    The panel is small (one row per municipality and year) but comes from every
    current enrolment row; it is written once under the shared checkpoint
    folder so that each later read does not aggregate the enrolment again.
    """
    return materialize(_panel(i, threshold), "panel")


def _shared_department(i: Inputs, threshold: float = THRESHOLD) -> DataFrame:
    return cohorts.department_panel(_shared_panel(i, threshold), threshold)


def _current(i: Inputs) -> DataFrame:
    return landing.current_enrolment(i.enrolment)


# Landing --------------------------------------------------------------------

def land_enrolment(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land the current rows of every year's latest enrolment file under ``target``, by year.

    A later run with the same ``target`` lands only files that are new to it.
    Without one, the rows go to a new folder under the shared checkpoint folder.
    """
    target = target or scratch_dir(spark, "landed")
    landing_run.land_enrolment_table(spark, Inputs(spark, folder).enrolment, target)
    return landing_run.landed_enrolment(spark, target)


def land_site_directory(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Check the directories of the years with enrolment, then land them cleaned (trimmed, padded, recoded)."""
    i = Inputs(spark, folder)
    years = landing.enrolment_years(landing.deliveries(i.enrolment))
    return landing_run.land_directory_table(spark, i.site_directory, i.code_crosswalk, i.municipality_codes, years,
                                            target or scratch_dir(spark, "landed"))


def landing_ledger(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land the enrolment files as ``land_enrolment`` does; returns the record of all delivered files."""
    recorded = landing_run.land_enrolment_table(spark, Inputs(spark, folder).enrolment,
                                                target or scratch_dir(spark, "landed"))
    return recorded.select("file_name", F.col("delivered_at").alias("entregado"), "anio", "filas", "actual")


def land_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all raw enrolment files, typed and written once."""
    return materialize(raw_files.land_enrolment_files(Inputs(spark, folder).raw_files), "landed_enrolment")


def land_raw_directories(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all raw site directory files, codes as typed, written once."""
    return materialize(raw_files.land_directory_files(Inputs(spark, folder).raw_files), "landed_directories")


def raw_column_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every required column that a raw file lacks."""
    return raw_files.missing_columns(Inputs(spark, folder).raw_files)


# Panel and its audits ---------------------------------------------------------

def treatment_panel(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    return _panel(Inputs(spark, folder), threshold)


def join_audit(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.join_audit(_linked(Inputs(spark, folder)))


def unmatched_sites(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.unmatched_sites(_linked(Inputs(spark, folder)))


def recode_report(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.recode_report(_linked(Inputs(spark, folder)))


def reassigned_sites(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.reassigned_sites(_linked(Inputs(spark, folder)))


def mass_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    sites, directory = _sites_and_directory(i)
    linked = linkage.link(sites, directory)
    return linkage.mass_balance(sites, linked, linkage.municipal_panel(linked))


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities whose enrolment, coverage or adoption year a corrected enrolment file changed."""
    i = Inputs(spark, folder)
    facts, files = landing.stored_facts(i.enrolment)
    directory = landing.clean_directory(i.site_directory, i.code_crosswalk, landing.enrolment_years(files))
    return revisions.redelivery_changes(facts, files, directory)


def enrolment_change_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Each municipality's change of enrolment, by sites that stayed, opened, closed or moved."""
    sites, directory = _sites_and_directory(Inputs(spark, folder))
    return linkage.change_sources(sites, materialize(linkage.link(sites, directory), "linked"))


def invalid_codes_report(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return linkage.codes_missing_from_list(_panel(i), i.municipality_codes)


def panel_codes_not_in_list(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    typed = linkage.directory_code_panel(_linked(i))
    return linkage.codes_missing_from_list(typed, i.municipality_codes, "cod_caratula")


def list_codes_not_in_panel(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return linkage.list_codes_not_in_panel(i.municipality_codes, _panel(i))


def department_panel(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    return _department(Inputs(spark, folder), threshold)


# Quality ----------------------------------------------------------------------

def quality_violations(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return quality.violations(i.enrolment, i.site_directory, i.code_crosswalk, i.municipality_codes)


def crosswalk_validation(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return quality.crosswalk_problems(i.code_crosswalk, i.municipality_codes)


def file_year_check(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return quality.file_year_check(i.enrolment, i.site_directory)


def enrolment_year_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.enrolment_year_check(Inputs(spark, folder).enrolment)


def enrolment_site_code_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.enrolment_site_code_check(Inputs(spark, folder).enrolment)


def directory_year_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.directory_year_check(Inputs(spark, folder).site_directory)


def directory_duplicate_sites(spark: SparkSession, folder: str) -> DataFrame:
    return quality.directory_duplicate_sites(Inputs(spark, folder).site_directory)


def directory_bad_codes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.directory_bad_codes(Inputs(spark, folder).site_directory)


def measure_layout_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return quality.measure_layout_by_file(Inputs(spark, folder).enrolment)


def missing_directory_years(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return quality.missing_directory_years(i.enrolment, i.site_directory)


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return quality.file_manifest(i.enrolment, i.site_directory)


def department_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.department_name_variants(Inputs(spark, folder).site_directory)


# Cohorts and sensitivity --------------------------------------------------------

def adoption_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_sizes(_panel(Inputs(spark, folder)), "cod_mpio", "municipios")


def department_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.department_cohorts(_department(Inputs(spark, folder)))


def yearly_expansion(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.yearly_expansion(_panel(Inputs(spark, folder)))


def _survey_sweep(i: Inputs, dept: DataFrame | None = None) -> DataFrame:
    published = cohorts.published(_department(i) if dept is None else dept, i.survey_departments)
    return cohorts.threshold_sweep(published, "cod_dpto")


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return _survey_sweep(Inputs(spark, folder))


def threshold_sweep_wide(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return cohorts.sweep_wide(_survey_sweep(i, _shared_department(i)))


def never_treated_max_coverage(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    dept = _shared_department(i)
    return cohorts.never_treated_max(_survey_sweep(i, dept), dept, i.survey_departments)


def municipal_threshold_sweep(spark: SparkSession, folder: str,
                              thresholds: Sequence[float] = cohorts.THRESHOLDS) -> DataFrame:
    return cohorts.threshold_sweep(_panel(Inputs(spark, folder)), "cod_mpio", thresholds)


def survey_department_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return cohorts.survey_department_cohorts(_department(i), i.survey_departments)


def survey_cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return cohorts.survey_cohort_counts(cohorts.survey_department_cohorts(_department(i), i.survey_departments))


def survey_coverage_wide(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return cohorts.survey_coverage_wide(_shared_department(i), i.survey_departments)


def not_yet_treated_controls(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return cohorts.not_yet_treated_controls(_shared_department(i), i.survey_departments)


def adoption_reversals(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    return cohorts.adoption_reversals(_panel(Inputs(spark, folder), threshold), threshold)


def cohort_baseline_profile(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.cohort_baseline_profile(_shared_panel(Inputs(spark, folder)))


# Survey ---------------------------------------------------------------------------

def survey_outcome_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Work of mothers with children of school age, by municipality and year, beside the treatment panel."""
    i = Inputs(spark, folder)
    return survey.outcome_panel(i.survey_persons, i.survey_work, _shared_panel(i))


def _shared_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(survey_outcome_panel(spark, folder), "outcomes")


def mothers_labour_effects(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Effect of single-shift adoption on each outcome of mothers, by cohort and year.

    The effects by years since adoption are written as Parquet to ``target``, which must not
    exist yet; by default to a new folder under the shared checkpoint folder.
    """
    outcomes = _shared_outcomes(spark, folder)
    inference.event_effects(outcomes).write.mode("error").parquet(target or scratch_dir(spark, "event_effects"))
    return survey.adoption_effects(outcomes)


def mothers_event_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of adoption on each outcome of mothers by years since adoption, with standard errors."""
    return inference.event_effects(_shared_outcomes(spark, folder))


def pre_trend_test(spark: SparkSession, folder: str) -> DataFrame:
    """Joint test for each outcome of mothers that nothing changed before adoption."""
    return inference.pre_trend_test(_shared_outcomes(spark, folder))


def two_stage_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of adoption on each outcome of mothers against what untreated rows lead to expect."""
    return inference.two_stage_effects(_shared_outcomes(spark, folder))


def twfe_adoption_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Two-way fixed-effects estimate of adoption on each outcome of mothers (robustness comparison)."""
    return labour_models.effect_on_each(_shared_outcomes(spark, folder))


def sun_abraham_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Interaction-weighted event study of each outcome of mothers, by cohort and relative year."""
    return labour_models.event_study(_shared_outcomes(spark, folder))


def spillover_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Whether coverage in the rest of the department moves mothers' work before their municipality adopts."""
    i = Inputs(spark, folder)
    panel = _shared_panel(i)
    outcomes = survey.outcome_panel(i.survey_persons, i.survey_work, panel)
    return labour_models.effect_on_each(materialize(labour_models.exposed_rows(outcomes, panel), "exposed"), F.col("exposicion"))


def labour_effects_report(spark: SparkSession, folder: str, thresholds: Sequence[float] = (5.0, 10.0),
                          target: str | None = None) -> DataFrame:
    """The study's result table: effects on mothers' work by adoption threshold, outcome and estimator.

    Under ``target`` (by default a new folder under the shared checkpoint folder) it writes, for
    each threshold, the outcome panel, the effects by years since adoption and the test of prior
    trends, and last the result table, which it returns. Enrolment and survey are read once.
    """
    target = (target or scratch_dir(spark, "labour_effects")).rstrip("/")
    i = Inputs(spark, folder)
    panel = _shared_panel(i)
    measured = materialize(survey.outcome_panel(i.survey_persons, i.survey_work, panel), "outcomes")
    found = []
    for threshold in map(float, thresholds):
        def stored(name: str, rows: DataFrame) -> DataFrame:
            path = f"{target}/{name}/umbral={threshold}"
            rows.write.mode("error").parquet(path)
            return spark.read.parquet(path)

        adoption = linkage.adoption_year(panel.drop("anio_adopcion", "gname"), threshold, "cod_mpio")
        outcomes = stored("outcome_panel", measured.drop("anio_adopcion", "gname").join(
            adoption.select("cod_mpio", "anio", "anio_adopcion", "gname"), ["cod_mpio", "anio"]))
        stored("event_effects", inference.event_effects(outcomes))
        stored("pre_trend_test", inference.pre_trend_test(outcomes))
        found.append(labour_models.with_left_out_errors(outcomes).select(F.lit(threshold).alias("umbral"), "*"))
    reduce(DataFrame.unionByName, found).write.mode("error").parquet(f"{target}/result")
    return spark.read.parquet(f"{target}/result")


def early_adoption_model(spark: SparkSession, folder: str) -> DataFrame:
    """Whether larger or richer municipalities, or those where more mothers work, adopted earlier."""
    i = Inputs(spark, folder)
    panel = _shared_panel(i)
    return hazard.early_adoption_model(panel, materialize(survey.outcome_panel(i.survey_persons, i.survey_work, panel), "outcomes"))


# Effects --------------------------------------------------------------------------

def group_time_att(spark: SparkSession, folder: str, outcome: str = effects.DEFAULT_OUTCOME) -> DataFrame:
    return effects.group_time_att(_shared_panel(Inputs(spark, folder)), outcome)


def group_time_att_not_yet(spark: SparkSession, folder: str,
                           outcome: str = effects.DEFAULT_OUTCOME) -> DataFrame:
    return effects.group_time_att(_shared_panel(Inputs(spark, folder)), outcome, not_yet=True)


def event_time_att(spark: SparkSession, folder: str, outcome: str = effects.DEFAULT_OUTCOME) -> DataFrame:
    panel = _shared_panel(Inputs(spark, folder))
    return effects.event_time_att(effects.group_time_att(panel, outcome), panel)


def att_bootstrap_inference(spark: SparkSession, folder: str, outcome: str = effects.DEFAULT_OUTCOME,
                            draws: int = effects.BOOTSTRAP_DRAWS, seed: int = effects.BOOTSTRAP_SEED) -> DataFrame:
    return effects.bootstrap_att(_shared_panel(Inputs(spark, folder)), outcome, draws, seed)


# Anomalies ----------------------------------------------------------------------

def neighbour_ratio_municipal(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return anomalies.neighbour_ratio_municipal(_panel(i), i.municipality_codes)


def neighbour_ratio_department(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return anomalies.neighbour_ratio_department(_department(i), i.municipality_codes)


def neighbour_ratio_department_wide(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    dept = _shared_department(i)
    rated = anomalies.neighbour_ratio_department(dept, i.municipality_codes)
    return cohorts.wide_by_year(rated, ["cod_dpto", "dpto"], "razon", cohorts.panel_years(dept))


def department_outlier_years(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.outlier_years(neighbour_ratio_department(spark, folder))


def neighbour_moves_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.moves_by_year(neighbour_ratio_municipal(spark, folder))


def largest_drops(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    return anomalies.largest_drops(neighbour_ratio_municipal(spark, folder), k)


def raw_department_by_file(spark: SparkSession, folder: str, department: str = DEPARTMENT) -> DataFrame:
    i = Inputs(spark, folder)
    return anomalies.raw_department_by_file(landing.site_totals(*landing.stored_facts(i.enrolment)), department)


def unbalanced_units(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return anomalies.unbalanced_units(_shared_panel(i), i.municipality_codes)


def department_enrolment_wide(spark: SparkSession, folder: str, department: str = DEPARTMENT) -> DataFrame:
    panel = _shared_panel(Inputs(spark, folder))
    return anomalies.department_enrolment_wide(panel, department, cohorts.panel_years(panel))


# Profiles -----------------------------------------------------------------------

def coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.coverage_summary(_panel(Inputs(spark, folder)))


def departments_present(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.departments_present(_panel(Inputs(spark, folder)))


def code_length_table(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.code_length_table(_panel(Inputs(spark, folder)))


def years_per_code_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.years_per_code_histogram(_panel(Inputs(spark, folder)))


def invalid_prefix_codes(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return profiling.invalid_prefix_codes(_current(i), i.municipality_codes)


def codes_under_prefix(spark: SparkSession, folder: str, prefix: str = DEPARTMENT) -> DataFrame:
    return profiling.codes_under_prefix(_panel(Inputs(spark, folder)), prefix)


def panel_slice(spark: SparkSession, folder: str, codes: Sequence[str | None] = SLICE_CODES) -> DataFrame:
    return profiling.panel_slice(_panel(Inputs(spark, folder)), codes)


def full_coverage_units(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.full_coverage_units(_panel(Inputs(spark, folder)))


def site_code_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.site_code_lengths(Inputs(spark, folder).enrolment)


def site_code_samples(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return profiling.site_code_samples(_current(Inputs(spark, folder)), k)


def site_code_text(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.site_code_text(Inputs(spark, folder).enrolment)


def dotted_codes_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.dotted_codes_by_year(Inputs(spark, folder).enrolment)


def approx_sites_per_department(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_sites_per_department(_current(Inputs(spark, folder)))


def code_list_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.code_list_profile(Inputs(spark, folder).municipality_codes)


def code_list_types(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.code_list_types(Inputs(spark, folder).municipality_codes)


def department_list_rows(spark: SparkSession, folder: str, department: str = DEPARTMENT) -> DataFrame:
    return profiling.department_list_rows(Inputs(spark, folder).municipality_codes, department)


def directory_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.directory_profile(Inputs(spark, folder).site_directory)


def embedded_vs_directory(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.embedded_vs_directory(Inputs(spark, folder).site_directory)


def mismatch_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.mismatch_by_department(Inputs(spark, folder).site_directory)


def directory_names_for_code(spark: SparkSession, folder: str, code: str = UNKNOWN_CODE) -> DataFrame:
    return profiling.directory_names_for_code(Inputs(spark, folder).site_directory, code)
