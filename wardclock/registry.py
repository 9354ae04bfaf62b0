"""Registry of batch jobs by name. Each job takes a SparkSession and a source location, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardclock.analysis import (
    antibiotics,
    bedside,
    features,
    incidence,
    onset,
    screening,
)
from wardclock.audits import features as feature_audits
from wardclock.audits import losses
from wardclock.audits import sources as source_audits
from wardclock.challenge import comparison, files
from wardclock.cleaning import drug_names, units
from wardclock.models import imputation, lagged, outcomes, phenotypes, risk
from wardclock.plans import extraction, reports, run, study
from wardclock.sources import tables

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Extraction": (
        tables.load_sources,
        extraction.icu_cohort,
        extraction.antibiotic_hours,
        extraction.sepsis_onsets,
        extraction.clean_chart_measurements,
        extraction.assign_labs_to_stays,
        extraction.hourly_medians_long,
        extraction.approx_hourly_medians,
        extraction.vitals_hourly,
        extraction.vitals_basic,
        extraction.vitals_pressure,
        extraction.vitals_respiratory,
        extraction.labs_hourly,
        extraction.labs_blood_gas,
        extraction.labs_liver_kidney,
        extraction.labs_metabolic,
        extraction.labs_electrolyte_cardiac,
        extraction.labs_hematology,
        extraction.align_panels,
        extraction.sepsis_dataset,
        extraction.sepsis_dataset_custom,
        extraction.sepsis_dataset_point_in_time,
    ),
    "Checks and reports": (
        reports.check_label_times,
        reports.check_early_labels,
        reports.check_antibiotics,
        reports.check_antibiotics_by_label,
        reports.check_time_window,
        reports.report_summary,
        reports.report_antibiotic_counts,
        reports.report_top_combinations,
    ),
    "Audits": (
        source_audits.source_integrity_audit,
        losses.cohort_attrition,
        losses.lost_hours_audit,
        losses.clip_antibiotic_orders,
        losses.onset_audit,
        losses.measurement_disposition,
        losses.recover_unlinked_labs,
        source_audits.item_unit_inventory,
        source_audits.approx_item_quantiles,
        source_audits.approx_distinct_patients,
        feature_audits.pressure_mapping_audit,
        feature_audits.synonym_item_agreement,
        feature_audits.plausible_range_refit,
        feature_audits.measurement_gaps,
        feature_audits.late_result_leakage,
        feature_audits.dataset_integrity_audit,
        feature_audits.feature_drift,
    ),
    "Cleaning": (
        units.harmonize_measurement_units,
        units.sepsis_dataset_harmonized,
        drug_names.resolve_antibiotic_names,
    ),
    "Analysis": (
        features.feature_profile,
        features.feature_correlations,
        features.first_day_summary,
        bedside.vitals_at_lab_draws,
        onset.onset_aligned_trajectories,
        onset.values_at_onset,
        onset.matched_onset_controls,
        onset.label_horizon_sweep,
        incidence.sepsis_incidence_cube,
        incidence.sepsis_free_survival,
        incidence.summary_rate_intervals,
        screening.sirs_screening,
        screening.screening_evaluation,
        screening.hypotension_episodes,
        antibiotics.time_to_antibiotics,
        antibiotics.antibiotic_courses,
        antibiotics.antibiotic_regimen_changes,
        antibiotics.antibiotic_days_of_therapy,
        antibiotics.antibiotic_frequent_sets,
    ),
    "Outside challenge": (
        files.load_challenge_files,
        files.export_challenge_files,
        comparison.compare_with_challenge,
        comparison.cohort_raking_weights,
        comparison.screening_utility,
    ),
    "Models": (
        risk.sepsis_risk_logistic,
        risk.risk_feature_attribution,
        risk.risk_cross_validation,
        risk.sepsis_risk_model,
        risk.challenge_transfer_model,
        imputation.impute_hourly_features,
        lagged.lagged_feature_graph,
        phenotypes.stay_phenotypes,
        outcomes.antibiotic_effect_estimate,
        outcomes.sepsis_mortality_hazard,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}
