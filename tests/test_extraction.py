"""Tests for extraction edge cases and parameters."""

import random

import pytest

from tests.comparison import assert_same_rows
from tests.hospitals import (
    HEART_RATE,
    LACTATE,
    SYSTOLIC,
    HospitalBuilder,
    timestamp_at,
    make_random_hospital,
    collect_sorted_rows,
)
from wardclock import (
    STANDARD_CATALOGUE,
    FeatureCatalogue,
    FeatureRule,
    Settings,
    sepsis_dataset,
)
from wardclock.catalogue import CHART, FEATURES, LAB, MAX_RULES, load_catalogue
from wardclock.operators.joins import expand_to_hours
from wardclock.plans.extraction import (
    align_hours,
    antibiotic_hours,
    assign_labs_to_stays,
    exposure_periods,
    icu_cohort,
    sepsis_dataset_point_in_time,
    vitals_hourly,
)
from wardclock.sources.tables import REQUIRED_COLUMNS


def test_falls_back_to_labs_when_vitals_are_only_in_partial_first_hour(spark, tmp_path):
    hospital = HospitalBuilder()
    hospital.admit(1, "08:30", "20:00")
    hospital.chart(1, "08:45", HEART_RATE, 80)
    hospital.lab(1, "08:50", LACTATE, 1)
    hospital.lab(1, "11:10", LACTATE, 2)
    dataset_df = sepsis_dataset(
        spark, hospital.write(tmp_path), features=["hr", "lactate"]
    )
    assert collect_sorted_rows(dataset_df.select("hour", "hr", "lactate")) == [
        (timestamp_at("11:00"), None, 2.0)
    ]


def test_antibiotic_orders_at_stay_boundaries(spark, tmp_path):
    hospital = HospitalBuilder()
    hospital.admit(1, "08:00", "20:00")
    hospital.order(1, "stops at admission", "06:00", "08:00")
    hospital.order(1, "starts at discharge", "20:00", "22:00")
    hospital.order(1, "starts a day before", timestamp_at("08:00", day=-1), "08:01")
    hospital.order(1, "starts longer before", timestamp_at("07:59", day=-1), "12:00")
    hospital.order(1, "inverted within an hour", "10:40", "10:10")
    hospital.order(1, "inverted across hours", "11:10", "10:40")
    exposure_df = antibiotic_hours(spark, hospital.write(tmp_path))
    assert collect_sorted_rows(exposure_df.select("hour", "antibiotics_used")) == [
        (timestamp_at("08:00"), "starts a day before"),
        (timestamp_at("10:00"), "inverted within an hour"),
    ]


def test_two_onsets_in_one_stay_duplicate_hourly_rows(spark, tmp_path):
    hospital = HospitalBuilder()
    hospital.admit(1, "08:00", "23:00")
    hospital.chart(1, "13:00", HEART_RATE, 80)
    hospital.suspect(1, "14:00", "14:00")
    hospital.suspect(1, "22:00", "22:00")
    dataset_df = sepsis_dataset(spark, hospital.write(tmp_path), features=())
    assert collect_sorted_rows(dataset_df.select("hour", "sepsislabel")) == [
        (timestamp_at("13:00"), 0),
        (timestamp_at("13:00"), 1),
    ]


def test_custom_catalogue_adds_columns_and_swaps_pressures(spark, tmp_path):
    hospital = HospitalBuilder()
    hospital.admit(1, "08:00", "20:00")
    for item_id, value in [(SYSTOLIC, 120), (220051, 60), (7, 12), (7, 99)]:
        hospital.chart(1, "09:00", item_id, value)
    catalogue = FeatureCatalogue(
        (*STANDARD_CATALOGUE.rules, FeatureRule(7, CHART, "neuro", "coma_score", 3, 15))
    )
    dataset_df = sepsis_dataset(
        spark, hospital.write(tmp_path), catalogue=catalogue.exchanging("map", "dbp")
    )
    assert dataset_df.columns[10:-4] == [*FEATURES, "coma_score"]
    assert collect_sorted_rows(
        dataset_df.select("sbp", "dbp", "map", "coma_score")
    ) == [(120, 60, 80, 12)]


def test_column_subset_matches_projection_of_full_dataset(spark, disorderly_tables):
    full_table = sepsis_dataset(spark, disorderly_tables).toArrow()
    subset_df = sepsis_dataset(spark, disorderly_tables, features=["map", "lactate"])
    assert subset_df.columns[10:-4] == ["map", "lactate"]
    assert_same_rows(subset_df.toArrow(), full_table.select(subset_df.columns))
    minimal_df = sepsis_dataset(
        spark, disorderly_tables, features=(), with_antibiotics=False
    )
    assert minimal_df.columns[9:] == ["hour", "sepsislabel"]
    assert_same_rows(minimal_df.toArrow(), full_table.select(minimal_df.columns))
    with pytest.raises(ValueError, match="unknown features"):
        sepsis_dataset(spark, disorderly_tables, features=["pulse"])


def test_single_scan_vitals_match_aligned_panels(spark, disorderly_tables):
    panels = {
        name: vitals_hourly(spark, disorderly_tables, name)
        for name in ("basic", "pressure", "respiratory")
    }
    aligned_df = align_hours(**panels).select(
        "stay_id", "hour", *(f"{name}.*" for name in panels)
    )
    single_scan_df = vitals_hourly(spark, disorderly_tables)
    assert_same_rows(
        single_scan_df.toArrow(), aligned_df.select(single_scan_df.columns).toArrow()
    )
    with pytest.raises(ValueError, match="unknown panel"):
        vitals_hourly(spark, disorderly_tables, "cardiac")


def test_dataset_is_independent_of_row_order_partitioning_and_time_zone(
    spark, disorderly_tables, tmp_path
):
    other_session = spark.newSession()
    hospital = make_random_hospital(seed=7)
    other_session.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    for records in hospital.tables.values():
        random.Random(1).shuffle(records)
    shuffled_dir = hospital.write(tmp_path / "shuffled")
    for table in REQUIRED_COLUMNS:
        spark.read.parquet(f"{shuffled_dir}/{table}.parquet").repartition(
            5
        ).write.parquet(f"{tmp_path}/{table}.parquet")
    expected_df = sepsis_dataset(spark, disorderly_tables)
    assert_same_rows(
        sepsis_dataset(other_session, str(tmp_path)).toArrow(), expected_df.toArrow()
    )


def test_job_does_not_modify_session_config(without_broadcast, disorderly_tables):
    session = without_broadcast.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_conf = session.conf.getAll
    sepsis_dataset(session, disorderly_tables)
    assert session.conf.getAll == original_conf


def test_point_in_time_dataset_uses_values_only_once_available(spark, tmp_path):
    hospital = HospitalBuilder()
    hospital.admit(1, "08:30", "20:00")
    hospital.chart(1, "09:10", HEART_RATE, 70, stored="09:59:59.999999")
    hospital.chart(1, "09:20", HEART_RATE, 150, stored="10:00")
    hospital.chart(1, "10:20", HEART_RATE, 150, stored=None)
    hospital.chart(1, "11:00", HEART_RATE, 80, stored="10:55")
    hospital.lab(1, "09:15", LACTATE, 4, storetime="11:30")
    hospital.lab(1, "09:15", LACTATE, 9, storetime=None)
    hospital.lab(1, None, LACTATE, 9, storetime="09:30")
    dataset_df = sepsis_dataset_point_in_time(spark, hospital.write(tmp_path))
    assert len(dataset_df.columns) == 48
    assert collect_sorted_rows(
        dataset_df.select("hour", "iculos", "hr", "lactate")
    ) == [
        (timestamp_at("09:00"), 0.5, 70, None),
        (timestamp_at("11:00"), 2.5, 80, 4),
    ]


def test_point_in_time_labs_must_be_drawn_during_stay_and_do_not_require_vitals(
    spark, tmp_path
):
    hospital = HospitalBuilder()
    hospital.admit(1, "08:00", "20:00")
    hospital.lab(1, "09:10", LACTATE, 9, storetime="09:30")
    hospital.lab(1, timestamp_at("09:10", day=-14), LACTATE, 1, storetime="09:40")
    hospital.lab(1, "19:00", LACTATE, 5, storetime="21:00")
    hospital.chart(1, "18:00", HEART_RATE, 80, stored="18:00")
    dataset_df = sepsis_dataset_point_in_time(spark, hospital.write(tmp_path))
    assert collect_sorted_rows(dataset_df.select("hour", "hr", "lactate")) == [
        (timestamp_at("09:00"), None, 9),
        (timestamp_at("18:00"), 80, None),
    ]


def test_late_arriving_events_do_not_change_earlier_point_in_time_rows(
    spark, disorderly_tables, tmp_path
):
    cutoff = timestamp_at("01:00")
    hospital = make_random_hospital(seed=7)
    for table in (CHART, LAB):
        hospital.tables[table] = [
            row
            for row in hospital.tables[table]
            if row["storetime"] and row["storetime"] < cutoff
        ]
    as_of_cutoff, with_all_events = (
        sepsis_dataset_point_in_time(spark, source_dir)
        .filter(f"hour < TIMESTAMP_NTZ '{cutoff}'")
        .toArrow()
        for source_dir in (hospital.write(tmp_path), disorderly_tables)
    )
    assert as_of_cutoff.num_rows > 50
    assert_same_rows(as_of_cutoff, with_all_events)


def test_standard_catalogue_matches_rules_table_and_is_used_when_table_is_missing(
    spark, sample_tables, tmp_path
):
    assert set(load_catalogue(spark, sample_tables).rules) == set(
        STANDARD_CATALOGUE.rules
    )
    assert load_catalogue(spark, str(tmp_path)) == STANDARD_CATALOGUE


def test_plausible_ranges_are_in_converted_units():
    assert STANDARD_CATALOGUE.plausible_ranges()["temp"] == (30, 45)


@pytest.mark.parametrize(
    ("rules", "complaint"),
    [
        ([FeatureRule(1, CHART, "p", "a", 0, 1)] * 2, "only one rule"),
        ([FeatureRule(1, "notes", "p", "a", 0, 1)], "unknown table"),
        ([FeatureRule(1, CHART, "p", "a'b", 0, 1)], "plain column name"),
        ([FeatureRule(1, CHART, "p", "glucose", 0, 1)], "already comes from labevents"),
        (
            [
                FeatureRule(item_id, CHART, "p", "a", 0, 1)
                for item_id in range(MAX_RULES + 1)
            ],
            "at most",
        ),
    ],
)
def test_rejects_invalid_catalogues(rules, complaint):
    with pytest.raises(ValueError, match=complaint):
        FeatureCatalogue(tuple(rules))


@pytest.mark.parametrize("values", [{"lead_hours": -1}, {"min_age": 70, "max_age": 60}])
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        Settings(**values)


def test_lab_assignment_counts_matching_stays(spark, tmp_path):
    hospital = HospitalBuilder()
    hospital.admit(1, "08:00", "12:00")
    hospital.add(
        "icustays", stay_id=2, subject_id=1, hadm_id=1, intime="12:00", outtime="14:00"
    )
    for time in ("09:30", "12:00", "14:01"):
        hospital.lab(1, time, LACTATE, None)
    assigned_df = assign_labs_to_stays(spark, hospital.write(tmp_path))
    assert collect_sorted_rows(assigned_df.drop("itemid", "charttime", "valuenum")) == [
        (0, 1, 1.5, 1),
        (1, 1, 4, 2),
        (1, 2, 0, 2),
    ]


def test_expanded_exposure_periods_match_antibiotic_hours(spark, disorderly_tables):
    orders_df = spark.read.parquet(f"{disorderly_tables}/antibiotic.parquet")
    cohort_df = icu_cohort(spark, disorderly_tables)
    periods_df = exposure_periods(orders_df, cohort_df).withColumnRenamed(
        "hour", "first_hour"
    )
    hourly_df = antibiotic_hours(spark, disorderly_tables)
    assert collect_sorted_rows(
        expand_to_hours(periods_df, "first_hour", "last_hour").select(hourly_df.columns)
    ) == collect_sorted_rows(hourly_df)
