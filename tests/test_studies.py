"""Test the analyses and audits on synthetic stays against hand-calculated results."""

from datetime import date

import pytest

from tests.hospitals import (
    CELSIUS,
    FAHRENHEIT,
    HEART_RATE,
    LACTATE,
    SYSTOLIC,
    HospitalBuilder,
    timestamp_at,
    collect_sorted_rows,
)
from wardclock.analysis import antibiotics, features, incidence, onset, screening
from wardclock.audits import features as feature_audits
from wardclock.audits import losses, sources

CUFF_SYSTOLIC = 220179
DIASTOLIC = 220051
MEAN_PRESSURE = 220052
WHITE_CELLS = 51301


@pytest.fixture(scope="module")
def ward(tmp_path_factory):
    """Sepsis onset is at 20:30 for stay 1, exactly at discharge for stay 2 and too early for stay 3. Stay 4 is too short."""
    hospital = HospitalBuilder()
    hospital.admit(1, "08:00", timestamp_at("12:00", day=1), age=44, gender="M")
    hospital.admit(2, "08:30", "18:30", age=45)
    hospital.admit(3, "08:00", "16:00", age=80, unit="SICU")
    hospital.admit(4, "08:00", "09:00")
    hospital.add(
        "icustays", stay_id=5, subject_id=4, hadm_id=4, intime="09:00", outtime="09:30"
    )
    hospital.suspect(1, "20:30", "21:00")
    hospital.suspect(2, "18:30", "18:30")
    hospital.suspect(3, "11:59", "12:00")
    hospital.suspect(4, "08:30", "08:30")

    hospital.chart(1, "09:00", HEART_RATE, 100, stored="09:05")
    hospital.chart(1, "09:30", HEART_RATE, 120, stored="10:00")
    hospital.chart(1, "09:00", CELSIUS, 37)
    hospital.chart(1, "09:00", FAHRENHEIT, 104)
    for time, pressure in [
        ("09:00", 100),
        ("13:00", 85),
        ("14:00", 80),
        (timestamp_at("09:00", 1), 89),
        (timestamp_at("10:00", 1), 90),
    ]:
        hospital.chart(1, time, SYSTOLIC, pressure)
    hospital.chart(1, "09:00", DIASTOLIC, 70)
    hospital.chart(1, "09:00", MEAN_PRESSURE, 80)
    hospital.lab(1, "09:20", WHITE_CELLS, 13, storetime="09:59")
    hospital.lab(1, "14:20", LACTATE, 4, storetime="16:00")
    hospital.chart(2, "08:45", HEART_RATE, 60, stored="08:45")
    hospital.chart(2, "13:00", HEART_RATE, 70, stored="13:00")
    hospital.chart(2, "13:00", SYSTOLIC, 140)
    hospital.chart(3, "10:00", HEART_RATE, 90)
    hospital.chart(3, "10:00", SYSTOLIC, 116)
    hospital.chart(3, "10:00", CUFF_SYSTOLIC, 124)
    hospital.chart(3, "10:30", HEART_RATE, 999)
    hospital.chart(3, "10:40", HEART_RATE, None)
    hospital.chart(3, "16:01", HEART_RATE, 80)
    hospital.chart(4, "08:30", HEART_RATE, 80)
    hospital.chart(4, "08:30", HEART_RATE, 80)
    hospital.lab(4, "09:00", LACTATE, 1, hadm_id=None, valueuom=" MMOL/L")
    hospital.add(
        "item_dictionary", itemid=LACTATE, item_label="Lactate", unitname="mmol/L"
    )

    hospital.order(1, "Alfa", "19:10", "21:00")
    hospital.order(1, "Alfa", "22:00", "22:10")
    hospital.order(1, "Beta", "22:00", timestamp_at("00:30", day=1))
    hospital.order(2, "Alfa; Beta", "07:00", "09:10")
    hospital.order(4, "Alfa", "08:00", None)
    return hospital.write(tmp_path_factory.mktemp("ward"))


def approx_rows(*expected: tuple) -> list:
    return [pytest.approx(row) for row in expected]


def test_sirs_signs_carry_forward_for_exactly_4_or_24_hours(spark, ward):
    scores = screening.sirs_screening(spark, ward).filter("stay_id = 1")
    assert collect_sorted_rows(
        scores.select("hour", "temp_sign", "hr_sign", "wbc_sign", "sirs_score")
    ) == [
        (timestamp_at("09:00"), 1, 1, 1, 3),
        (timestamp_at("13:00"), 1, 1, 1, 3),
        (timestamp_at("14:00"), 0, 0, 1, 1),
        (timestamp_at("09:00", 1), 0, 0, 1, 1),
        (timestamp_at("10:00", 1), 0, 0, 0, 0),
    ]


def test_screening_evaluates_alarms_against_labels_and_onsets(spark, ward):
    assert collect_sorted_rows(
        screening.screening_evaluation(spark, ward)
    ) == approx_rows(
        (1, 1, 3, 2, 1, 1 / 3, 1 / 4, 1, 11.5),
        (2, 0, 2, 3, 2, 0, 1 / 2, 1, 11.5),
        (3, 0, 2, 3, 2, 0, 1 / 2, 1, 11.5),
        (4, 0, 0, 3, 4, 0, 1, 0, None),
    )


def test_hypotension_requires_two_consecutive_hours_below_90(spark, ward):
    assert collect_sorted_rows(screening.hypotension_episodes(spark, ward)) == [
        (1, timestamp_at("13:00"), timestamp_at("14:00"), 2, 80, 4, 0, 0)
    ]


def test_survival_counts_onset_at_discharge_as_event(spark, ward):
    assert collect_sorted_rows(incidence.sepsis_free_survival(spark, ward)) == [
        (0, 8, 1, 0, 1, 1.0),
        (1, 10, 2, 1, 0, 0.5),
        (1, 13, 1, 1, 0, 0.0),
    ]


def test_incidence_cube_includes_all_subtotals(spark, ward):
    cube = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(incidence.sepsis_incidence_cube(spark, ward))
    }
    assert len(cube) == 20
    assert cube["all", "all", "all"] == pytest.approx((3, 3, 2, 0, 2 / 3, 10))
    assert cube["medical", "all", "all"] == (2, 2, 2, 0, 1, 19)
    assert cube["all", "F", "45-64"] == (1, 1, 1, 0, 1, 10)


def test_time_to_antibiotics_reports_active_and_next_orders(spark, ward):
    assert collect_sorted_rows(antibiotics.time_to_antibiotics(spark, ward)) == [
        (1, timestamp_at("20:30"), True, timestamp_at("22:00"), "Alfa", 1.5),
        (2, timestamp_at("18:30"), False, None, None, None),
    ]


def test_courses_merge_orders_in_adjacent_hours(spark, ward):
    assert collect_sorted_rows(antibiotics.antibiotic_courses(spark, ward)) == [
        (1, "Alfa", 1, timestamp_at("19:00"), timestamp_at("22:00"), 4, 2),
        (1, "Beta", 1, timestamp_at("22:00"), timestamp_at("00:00", 1), 3, 1),
        (2, "Alfa; Beta", 1, timestamp_at("08:00"), timestamp_at("09:00"), 2, 1),
    ]


def test_regimen_changes_treat_name_containing_separator_as_one_drug(spark, ward):
    assert collect_sorted_rows(antibiotics.antibiotic_regimen_changes(spark, ward)) == [
        (1, timestamp_at("19:00"), "start", "Alfa", None, 1),
        (1, timestamp_at("22:00"), "widen", "Beta", None, 2),
        (1, timestamp_at("23:00"), "narrow", None, "Alfa", 1),
        (1, timestamp_at("01:00", 1), "stop", None, "Beta", 0),
        (2, timestamp_at("08:00"), "start", "Alfa; Beta", None, 1),
        (2, timestamp_at("10:00"), "stop", None, "Alfa; Beta", 0),
    ]


def test_frequent_sets_distinguish_name_containing_separator_from_drug_pair(
    spark, ward
):
    assert collect_sorted_rows(
        antibiotics.antibiotic_frequent_sets(spark, ward)
    ) == approx_rows(
        ("Alfa", 1, 4, 4 / 8, 1),
        ("Alfa; Beta", 1, 2, 2 / 8, 1),
        ("Alfa; Beta", 2, 1, 1 / 8, 2 / 3),
        ("Beta", 1, 3, 3 / 8, 1),
    )


def test_days_of_therapy_counts_each_drug_separately(spark, ward):
    assert collect_sorted_rows(antibiotics.antibiotic_days_of_therapy(spark, ward)) == [
        ("MICU", date(2150, 3, 1), 3, 3, 4, 4000 / 3),
        ("SICU", date(2150, 3, 1), 1, 0, 0, 0),
    ]


def test_trajectories_use_clock_hour_offsets_from_onset(spark, ward):
    pressures = onset.onset_aligned_trajectories(spark, ward).filter("feature = 'sbp'")
    assert collect_sorted_rows(
        pressures.select("hours_from_onset", "median_value")
    ) == [
        (-11, 100),
        (-7, 85),
        (-6, 80),
        (-5, 140),
        (13, 89),
        (14, 90),
    ]


def test_values_at_onset_use_latest_reading_and_aggregate_ties(spark, ward):
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(onset.values_at_onset(spark, ward))
    }
    assert len(actual) == 2 * 34
    assert actual[1, "hr"] == (timestamp_at("09:30"), 120, 660)
    assert actual[1, "temp"] == (timestamp_at("09:00"), 38.5, 690)
    assert actual[1, "sbp"] == (timestamp_at("14:00"), 80, 390)
    assert actual[2, "lactate"] == (None, None, None)


def test_longer_lead_or_shorter_warmup_increases_positive_labels(spark, ward):
    sweep = {
        row[:2]: row[2:5]
        for row in collect_sorted_rows(onset.label_horizon_sweep(spark, ward))
    }
    assert (sweep[0, 4], sweep[6, 4], sweep[12, 4]) == ((2, 2, 1), (2, 3, 2), (2, 5, 2))
    assert (sweep[12, 0], sweep[12, 8]) == ((3, 7, 3), (2, 2, 1))


def test_controls_are_at_risk_at_case_onset_and_ranked_by_age_then_admission_gap(
    spark, tmp_path
):
    hospital = HospitalBuilder()
    hospital.admit(1, "08:00", "23:00")
    hospital.suspect(1, "18:00", "18:00")
    for stay_id, day, age, end in [
        (2, 9, 50, "18:00"),
        (3, 0, 50, "17:59"),
        (4, 1, 51, "23:00"),
        (5, -1, 49, "23:00"),
    ]:
        hospital.admit(stay_id, timestamp_at("08:00", day), timestamp_at(end, day), age)
    hospital.admit(6, "08:00", "23:00")
    hospital.suspect(6, "18:00", None)
    hospital.admit(7, "08:00", "23:00", gender="M")
    hospital.admit(8, "08:00", "23:00", age=60)
    hospital.admit(9, "08:00", "23:00", age=61)
    same_patient = {"subject_id": 1, "hadm_id": 1, "first_careunit": "MICU"}
    hospital.add(
        "icustays",
        stay_id=10,
        **same_patient,
        intime=timestamp_at("08:00", 2),
        outtime=timestamp_at("23:00", 2),
    )
    assert collect_sorted_rows(
        onset.matched_onset_controls(spark, hospital.write(tmp_path))
    ) == [
        (1, 2, 1, 0, timestamp_at("18:00"), timestamp_at("18:00", 9)),
        (1, 4, 2, 1, timestamp_at("18:00"), timestamp_at("18:00", 1)),
        (1, 5, 3, 1, timestamp_at("18:00"), timestamp_at("18:00", -1)),
        (1, 8, 4, 10, timestamp_at("18:00"), timestamp_at("18:00")),
    ]


def test_feature_profile_includes_quartiles_and_unmeasured_features(spark, ward):
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            features.feature_profile(spark, ward, ["hr", "ptt"])
        )
    }
    assert profile["hr", 0] == pytest.approx(
        (4, 2, 2, 0.5, 100, 200**0.5, 90, 95, 100, 105, 110)
    )
    assert profile["ptt", 1] == (3, 0, 0, 1, *[None] * 7)


def test_correlation_requires_three_paired_hours(spark, ward):
    assert collect_sorted_rows(
        features.feature_correlations(spark, ward, ["sbp", "hr", "wbc"])
    ) == approx_rows(
        ("hr", "sbp", 3, -1), ("hr", "wbc", 1, None), ("sbp", "wbc", 1, None)
    )


def test_first_day_window_ends_24_hours_after_admission(spark, ward):
    summary = features.first_day_summary(spark, ward, ["sbp"]).filter("stay_id = 1")
    assert collect_sorted_rows(summary) == [
        (1, "sbp", 3, 100, 80, 80, 100, 265 / 3, timestamp_at("09:00"))
    ]


def test_cohort_attrition_counts_stays_at_each_step(spark, ward):
    assert collect_sorted_rows(losses.cohort_attrition(spark, ward)) == [
        (1, "all_stays", 5, 4, 0),
        (2, "linked", 5, 4, 0),
        (3, "long_enough", 3, 3, 2),
        (4, "adult", 3, 3, 0),
        (5, "has_hours", 3, 3, 0),
        (6, "has_positive", 2, 2, 1),
    ]


def test_lost_hours_include_partial_first_hour(spark, ward):
    assert collect_sorted_rows(losses.lost_hours_audit(spark, ward)) == [
        (1, "vitals", 29, 5, 0, 0, 6),
        (2, "vitals", 10, 1, 1, 0, 2),
        (3, "vitals", 9, 1, 0, 0, 0),
    ]


def test_orders_are_clipped_or_have_rejection_reason(spark, ward):
    assert collect_sorted_rows(
        losses.clip_antibiotic_orders(spark, ward)
        .filter("stay_id > 1")
        .drop("starttime", "stoptime")
    ) == [
        (2, "Alfa; Beta", "kept", timestamp_at("08:30"), timestamp_at("09:10"), 2),
        (4, "Alfa", "no_cohort_stay", None, None, None),
    ]


def test_onsets_are_accepted_or_have_rejection_reason(spark, ward):
    outcomes = collect_sorted_rows(
        losses.onset_audit(spark, ward).select("stay_id", "outcome")
    )
    assert outcomes == [
        (1, "accepted"),
        (2, "accepted"),
        (3, "too_early"),
        (4, "no_cohort_stay"),
    ]


def test_measurement_disposition_covers_all_heart_rate_rows(spark, ward):
    outcomes = losses.measurement_disposition(spark, ward).filter(
        f"itemid = {HEART_RATE}"
    )
    assert collect_sorted_rows(
        outcomes.select("outcome", "row_count", "item_share")
    ) == [
        ("no_stay", 2, 0.2),
        ("no_value", 1, 0.1),
        ("out_of_range", 1, 0.1),
        ("outside_stay", 1, 0.1),
        ("used", 5, 0.5),
    ]


def test_unlinked_lab_on_stay_boundary_is_assigned_to_later_stay(spark, ward):
    assert collect_sorted_rows(losses.recover_unlinked_labs(spark, ward)) == [
        (2, 4, 4, 5, LACTATE, timestamp_at("09:00"), 2)
    ]


def test_source_audit_detects_overlapping_stays_duplicates_and_unlinked_labs(
    spark, ward
):
    violations = sources.source_integrity_audit(spark, ward).filter("violations > 0")
    assert collect_sorted_rows(violations) == [
        ("chart_repeat", 22, 1),
        ("lab_unlinked", 3, 1),
        ("stay_overlap", 5, 2),
    ]


def test_units_are_trimmed_and_lowercased_before_comparison(spark, ward):
    assert collect_sorted_rows(
        sources.item_unit_inventory(spark, ward).filter(f"itemid = {LACTATE}")
    ) == [
        ("labevents", LACTATE, "(none)", 1, 1, 1, "Lactate", "lactate", False),
        ("labevents", LACTATE, "mmol/l", 1, 1, 1, "Lactate", "lactate", True),
    ]


def test_pressures_are_consistent_only_with_swapped_mapping(spark, ward):
    assert collect_sorted_rows(
        feature_audits.pressure_mapping_audit(spark, ward)
    ) == approx_rows(("as_given", 1, 0, 50 / 3, 0), ("exchanged", 1, 1, 0, 0))


def test_synonym_items_are_compared_after_unit_conversion(spark, ward):
    paired = feature_audits.synonym_item_agreement(spark, ward).filter(
        "paired_hours > 0"
    )
    assert collect_sorted_rows(paired) == [
        ("sbp", SYSTOLIC, CUFF_SYSTOLIC, 1, 8, 8, None),
        ("temp", FAHRENHEIT, CELSIUS, 1, -3, 3, None),
    ]


def test_measurement_gaps_use_distinct_timestamps_per_stay(spark, ward):
    assert collect_sorted_rows(
        feature_audits.measurement_gaps(spark, ward)
    ) == approx_rows(
        ("hr", 2, 2, 142.5, 232.5, 255, 1), ("sbp", 4, 1, 150, 870, 1140, 2)
    )


def test_value_stored_exactly_at_hour_end_is_late(spark, ward):
    leakage = {
        row[0]: row[1:]
        for row in collect_sorted_rows(feature_audits.late_result_leakage(spark, ward))
    }
    assert (leakage["hr"], leakage["wbc"], leakage["lactate"]) == (
        (4, 1, 1, 2, 2),
        (1, 0, 0, 1, 0),
        (1, 1, 0, 0, 1),
    )


def test_feature_drift_detects_unit_change(spark, tmp_path):
    # Lactate is 2 mmol/L throughout, but in the last quarter it is reported as 18 mg/dL.
    hospital = HospitalBuilder()
    for stay_id, value in enumerate([2, 2, 2, 18]):
        hospital.admit(
            stay_id,
            timestamp_at("08:00", 91 * stay_id),
            timestamp_at("20:00", 91 * stay_id),
        )
        hospital.lab(stay_id, timestamp_at("09:00", 91 * stay_id), LACTATE, value)
    drift = feature_audits.feature_drift(
        spark, hospital.write(tmp_path), ["lactate"]
    ).orderBy("quarter_start")
    assert [row.mean_shift for row in drift.collect()] == pytest.approx(
        [-(3**-0.5)] * 3 + [3**0.5]
    )
