"""Tests that data quality checks detect invalid data, and that checks and reports handle ties and empty input."""

import pytest
from pyspark.sql import functions as F

from tests.hospitals import timestamp_at, frame, collect_sorted_rows
from wardclock import STANDARD_CATALOGUE
from wardclock.audits.features import audit_dataset
from wardclock.plans import reports
from wardclock.plans.extraction import STAY_COLUMNS

DATASET_SCHEMA = (
    "stay_id bigint, hour timestamp_ntz, sepsislabel int, antibiotic_flag int, antibiotic_count bigint,"
    " antibiotics_used string"
)


@pytest.fixture
def cohort(spark):
    schema = "stay_id bigint, icu_intime timestamp_ntz, icu_outtime timestamp_ntz"
    return frame(spark, schema, [(1, timestamp_at("08:00"), timestamp_at("20:00"))])


def test_checks_count_early_labels_and_hours_outside_the_stay(spark, cohort):
    stay_hours = [(1, "07:00"), (1, "11:00"), (1, "12:00"), (2, "08:00")]
    invalid_df = frame(
        spark,
        DATASET_SCHEMA,
        [(stay_id, timestamp_at(hour), 1, 0, 0, None) for stay_id, hour in stay_hours],
    )
    assert reports.early_labels(invalid_df, cohort).first()[1:] == (2,)
    assert reports.hours_in_stay(invalid_df, cohort).first()[1:] == (3, 2, 66.67)


def test_empty_dataset_returns_zero_counts_and_null_rates(spark, cohort):
    empty_df = frame(spark, DATASET_SCHEMA, [])
    assert reports.label_times(empty_df).first()[1:] == (0, 0, None, None)
    assert reports.early_labels(empty_df, cohort).first()[1:] == (0,)
    assert reports.antibiotic_use(empty_df).first()[1:] == (0, None, 0, None, None)
    assert reports.hours_in_stay(empty_df, cohort).first()[1:] == (0, 0, None)
    assert reports.summary(empty_df).first()[1:] == (0, 0, None, 0, None, None, 0, None)
    assert reports.antibiotic_use_by_label(empty_df).isEmpty()
    assert reports.antibiotic_counts(empty_df).isEmpty()
    assert reports.top_combinations(empty_df).isEmpty()


def test_top_combinations_break_ties_by_name_and_compute_percentages_over_all_non_null_lists(
    spark,
):
    drug_lists = ["z", "z", "b", "a", "", None]
    dataset_df = frame(
        spark,
        DATASET_SCHEMA,
        [
            (stay_id, timestamp_at("09:00"), 0, 1, 1, drugs)
            for stay_id, drugs in enumerate(drug_lists)
        ],
    )
    top_df = reports.top_combinations(dataset_df, k=3)
    assert [row[1:] for row in top_df.collect()] == [
        ("z", 2, 2, 40.0),
        ("", 1, 1, 20.0),
        ("a", 1, 1, 20.0),
    ]


def test_integrity_audit_detects_each_violation_type(spark):
    valid_row = {
        "age": 50,
        "hour": timestamp_at("09:00"),
        "hr": 80.0,
        "flag": 1,
        "drugs": "Alfa",
        "sepsislabel": 1,
    }
    next_hour_row = {**valid_row, "hour": timestamp_at("10:00")}
    overrides = [
        {},
        {"hour": timestamp_at("09:00")},
        {"hour": timestamp_at("09:30")},
        {"sepsislabel": 0},
        {"age": None},
        {"hr": 301.0},
    ]
    overrides += [{"flag": 0}, {"drugs": None}]
    rows = [
        (stay_id, *row.values())
        for stay_id, override in enumerate(overrides)
        for row in (valid_row, {**next_hour_row, **override})
    ]
    schema = (
        "stay_id bigint, age int, hour timestamp_ntz, hr double, antibiotic_flag int, antibiotics_used string,"
        " sepsislabel int"
    )
    dataset_df = frame(spark, schema, rows)
    constant_columns = {
        name: F.lit(1)
        for name in (*STAY_COLUMNS, "antibiotic_count")
        if name not in dataset_df.columns
    }
    assert collect_sorted_rows(
        audit_dataset(dataset_df.withColumns(constant_columns), STANDARD_CATALOGUE)
    ) == [
        ("exposure_inconsistent", 16, 2),
        ("hour_off_the_clock", 16, 1),
        ("implausible_value", 16, 1),
        ("label_falls", 16, 1),
        ("repeated_hour", 16, 1),
        ("stay_facts_change", 16, 1),
    ]
