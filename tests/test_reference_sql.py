"""Every query with a reference SQL statement gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import pytest

from shiftpanel import jobs
from shiftpanel.operators import anomalies, cohorts, effects, landing, linkage, profiling, quality, revisions
from tests.conftest import assert_same, data_dir, duck

CASES = {
    "land_enrolment": (jobs.land_enrolment, landing.LAND_ENROLMENT_SQL),
    "land_site_directory": (jobs.land_site_directory, landing.LAND_SITE_DIRECTORY_SQL),
    "landing_ledger": (jobs.landing_ledger, landing.LANDING_LEDGER_SQL),
    "treatment_panel": (jobs.treatment_panel, linkage.TREATMENT_PANEL_SQL),
    "join_audit": (jobs.join_audit, linkage.JOIN_AUDIT_SQL),
    "unmatched_sites": (jobs.unmatched_sites, linkage.UNMATCHED_SITES_SQL),
    "recode_report": (jobs.recode_report, linkage.RECODE_REPORT_SQL),
    "reassigned_sites": (jobs.reassigned_sites, linkage.REASSIGNED_SITES_SQL),
    "mass_balance_check": (jobs.mass_balance_check, linkage.MASS_BALANCE_CHECK_SQL),
    "invalid_codes_report": (jobs.invalid_codes_report, linkage.INVALID_CODES_REPORT_SQL),
    "panel_codes_not_in_list": (jobs.panel_codes_not_in_list, linkage.PANEL_CODES_NOT_IN_LIST_SQL),
    "list_codes_not_in_panel": (jobs.list_codes_not_in_panel, linkage.LIST_CODES_NOT_IN_PANEL_SQL),
    "redelivery_changes": (jobs.redelivery_changes, revisions.REDELIVERY_CHANGES_SQL),
    "department_panel": (jobs.department_panel, cohorts.DEPARTMENT_PANEL_SQL),
    "adoption_cohorts": (jobs.adoption_cohorts, cohorts.ADOPTION_COHORTS_SQL),
    "department_cohorts": (jobs.department_cohorts, cohorts.DEPARTMENT_COHORTS_SQL),
    "yearly_expansion": (jobs.yearly_expansion, cohorts.YEARLY_EXPANSION_SQL),
    "threshold_sweep": (jobs.threshold_sweep, cohorts.THRESHOLD_SWEEP_SQL),
    "threshold_sweep_wide": (jobs.threshold_sweep_wide, cohorts.THRESHOLD_SWEEP_WIDE_SQL),
    "never_treated_max_coverage": (jobs.never_treated_max_coverage, cohorts.NEVER_TREATED_MAX_COVERAGE_SQL),
    "municipal_threshold_sweep": (jobs.municipal_threshold_sweep, cohorts.MUNICIPAL_THRESHOLD_SWEEP_SQL),
    "survey_department_cohorts": (jobs.survey_department_cohorts, cohorts.SURVEY_DEPARTMENT_COHORTS_SQL),
    "survey_cohort_counts": (jobs.survey_cohort_counts, cohorts.SURVEY_COHORT_COUNTS_SQL),
    "survey_coverage_wide": (jobs.survey_coverage_wide, cohorts.SURVEY_COVERAGE_WIDE_SQL),
    "not_yet_treated_controls": (jobs.not_yet_treated_controls, cohorts.NOT_YET_TREATED_CONTROLS_SQL),
    "adoption_reversals": (jobs.adoption_reversals, cohorts.ADOPTION_REVERSALS_SQL),
    "cohort_baseline_profile": (jobs.cohort_baseline_profile, cohorts.COHORT_BASELINE_PROFILE_SQL),
    "neighbour_ratio_municipal": (jobs.neighbour_ratio_municipal, anomalies.NEIGHBOUR_RATIO_MUNICIPAL_SQL),
    "neighbour_ratio_department": (jobs.neighbour_ratio_department, anomalies.NEIGHBOUR_RATIO_DEPARTMENT_SQL),
    "neighbour_ratio_department_wide": (
        jobs.neighbour_ratio_department_wide, anomalies.NEIGHBOUR_RATIO_DEPARTMENT_WIDE_SQL),
    "department_outlier_years": (jobs.department_outlier_years, anomalies.DEPARTMENT_OUTLIER_YEARS_SQL),
    "neighbour_moves_by_year": (jobs.neighbour_moves_by_year, anomalies.NEIGHBOUR_MOVES_BY_YEAR_SQL),
    "largest_drops": (jobs.largest_drops, anomalies.LARGEST_DROPS_SQL),
    "raw_department_by_file": (jobs.raw_department_by_file, anomalies.RAW_DEPARTMENT_BY_FILE_SQL),
    "unbalanced_units": (jobs.unbalanced_units, anomalies.UNBALANCED_UNITS_SQL),
    "department_enrolment_wide": (jobs.department_enrolment_wide, anomalies.DEPARTMENT_ENROLMENT_WIDE_SQL),
    "code_list_profile": (jobs.code_list_profile, profiling.CODE_LIST_PROFILE_SQL),
    "code_list_types": (jobs.code_list_types, profiling.CODE_LIST_TYPES_SQL),
    "department_list_rows": (jobs.department_list_rows, profiling.DEPARTMENT_LIST_ROWS_SQL),
    "directory_profile": (jobs.directory_profile, profiling.DIRECTORY_PROFILE_SQL),
    "embedded_vs_directory": (jobs.embedded_vs_directory, profiling.EMBEDDED_VS_DIRECTORY_SQL),
    "mismatch_by_department": (jobs.mismatch_by_department, profiling.MISMATCH_BY_DEPARTMENT_SQL),
    "directory_names_for_code": (jobs.directory_names_for_code, profiling.DIRECTORY_NAMES_FOR_CODE_SQL),
    "coverage_summary": (jobs.coverage_summary, profiling.COVERAGE_SUMMARY_SQL),
    "departments_present": (jobs.departments_present, profiling.DEPARTMENTS_PRESENT_SQL),
    "code_length_table": (jobs.code_length_table, profiling.CODE_LENGTH_TABLE_SQL),
    "years_per_code_histogram": (jobs.years_per_code_histogram, profiling.YEARS_PER_CODE_HISTOGRAM_SQL),
    "codes_under_prefix": (jobs.codes_under_prefix, profiling.CODES_UNDER_PREFIX_SQL),
    "panel_slice": (jobs.panel_slice, profiling.PANEL_SLICE_SQL),
    "full_coverage_units": (jobs.full_coverage_units, profiling.FULL_COVERAGE_UNITS_SQL),
    "invalid_prefix_codes": (jobs.invalid_prefix_codes, profiling.INVALID_PREFIX_CODES_SQL),
    "site_code_lengths": (jobs.site_code_lengths, profiling.SITE_CODE_LENGTHS_SQL),
    "site_code_samples": (jobs.site_code_samples, profiling.SITE_CODE_SAMPLES_SQL),
    "site_code_text": (jobs.site_code_text, profiling.SITE_CODE_TEXT_SQL),
    "quality_violations": (jobs.quality_violations, quality.QUALITY_VIOLATIONS_SQL),
    "crosswalk_validation": (jobs.crosswalk_validation, quality.CROSSWALK_VALIDATION_SQL),
    "file_year_check": (jobs.file_year_check, quality.FILE_YEAR_CHECK_SQL),
    "enrolment_year_check": (jobs.enrolment_year_check, quality.ENROLMENT_YEAR_CHECK_SQL),
    "enrolment_site_code_check": (jobs.enrolment_site_code_check, quality.ENROLMENT_SITE_CODE_CHECK_SQL),
    "directory_year_check": (jobs.directory_year_check, quality.DIRECTORY_YEAR_CHECK_SQL),
    "directory_duplicate_sites": (jobs.directory_duplicate_sites, quality.DIRECTORY_DUPLICATE_SITES_SQL),
    "directory_bad_codes": (jobs.directory_bad_codes, quality.DIRECTORY_BAD_CODES_SQL),
    "measure_layout_by_file": (jobs.measure_layout_by_file, quality.MEASURE_LAYOUT_BY_FILE_SQL),
    "missing_directory_years": (jobs.missing_directory_years, quality.MISSING_DIRECTORY_YEARS_SQL),
    "file_manifest": (jobs.file_manifest, quality.FILE_MANIFEST_SQL),
    "department_name_variants": (jobs.department_name_variants, quality.DEPARTMENT_NAME_VARIANTS_SQL),
    "group_time_att": (jobs.group_time_att, effects.GROUP_TIME_ATT_SQL),
    "group_time_att_not_yet": (jobs.group_time_att_not_yet, effects.GROUP_TIME_ATT_NOT_YET_SQL),
    "event_time_att": (jobs.event_time_att, effects.EVENT_TIME_ATT_SQL),
}

FOLDERS = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    if name == "land_site_directory" and folder == "odd":
        # Its directories repeat sites, so landing has to stop.
        with pytest.raises(quality.QualityError, match="caratula_repetida"):
            job(spark, path)
        return
    assert_same(job(spark, path), duck(path), sql)
