"""Test the dataset, checks and reports for six synthetic stays against hand-calculated results."""

import pytest
from pyspark.sql.types import StructType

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
from wardclock import StageStore, run_extraction
from wardclock.catalogue import FEATURES
from wardclock.plans.extraction import dataset_schema


def make_example_hospital() -> HospitalBuilder:
    hospital = HospitalBuilder()
    hospital.admit(100, "08:30", "20:30", age=62, unit="MICU/SICU")
    hospital.admit(200, "08:00", "16:00", age=18, unit="CCU")
    hospital.admit(300, "08:00", "20:00", age=90)
    hospital.admit(400, "08:00", "23:00", age=89, unit="TSICU")
    hospital.admit(500, "08:00", "15:59")
    hospital.admit(600, "08:00", "20:00", unit=None)
    for reading in [
        (100, "08:45", HEART_RATE, 70),
        (100, "09:05", HEART_RATE, 80),
        (100, "09:35", HEART_RATE, 91),
        (100, "09:50", HEART_RATE, 400),
        (100, "09:10", FAHRENHEIT, 95),
        (100, "09:20", CELSIUS, 38),
        (100, "12:10", SYSTOLIC, 120),
        (100, "12:10", 220052, 90),
        (100, "13:10", 220179, 110),
        (100, "13:10", 220180, 60),
        (100, "14:10", CELSIUS, 28),
        (100, "15:10", HEART_RATE, None),
        (100, "16:10", 999999, 1),
        (100, "20:30", 220210, 18),
        (100, "20:31", 220210, 30),
        (300, "09:00", HEART_RATE, 80),
        (400, "13:00", HEART_RATE, 100),
        (400, "14:00", HEART_RATE, 300),
    ]:
        hospital.chart(*reading)
    hospital.lab(100, "09:15", LACTATE, 2.0)
    hospital.lab(100, "10:15", LACTATE, 3.0)
    hospital.lab(100, "12:15", LACTATE, 9.0, hadm_id=None)
    hospital.lab(200, "08:00", 50803, 20)
    hospital.lab(200, "08:40", 50882, 25)
    hospital.lab(200, "13:20", 50820, 7.4)
    hospital.lab(300, "09:00", LACTATE, 1.0)
    hospital.order(100, "Vancomycin", "09:40", "12:00")
    hospital.order(100, "Vancomycin", "12:15", "12:45")
    hospital.order(100, "Cefepime", "12:30", "13:10")
    hospital.order(100, "Cefepime", "16:00", "14:00")
    hospital.order(100, "Meropenem", "19:10", None)
    hospital.order(200, "Vancomycin", timestamp_at("07:00", day=-1), None)
    hospital.order(200, None, "13:00", "13:30")
    hospital.order(600, "Cefepime", "09:00", "09:30")
    hospital.suspect(100, "15:00", "14:00")
    hospital.suspect(200, "11:00", "12:00")
    hospital.suspect(400, "20:00", timestamp_at("08:00", day=1))
    hospital.suspect(600, "13:00", timestamp_at("02:00", day=1))
    return hospital


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("example")
    stage_results = run_extraction(
        make_example_hospital().write(folder / "sources"),
        StageStore(spark, f"{folder}/out"),
    )
    return {result.name: result.frame for result in stage_results}


def test_cohort_includes_boundary_values_and_flags_care_units(results):
    assert collect_sorted_rows(
        results["icu_cohort"].select(
            "stay_id", "age", "unit1", "unit2", "hospadmtime", "iculos"
        )
    ) == [
        (100, 62, 1, 1, 2.5, 12.0),
        (200, 18, 0, 0, 2.0, 8.0),
        (400, 89, 0, 1, 2.0, 15.0),
        (600, 50, 0, 0, 2.0, 12.0),
    ]


@pytest.mark.parametrize(
    ("stage", "count"),
    [("antibiotic_hours", 9), ("vitals_hourly", 8), ("labs_hourly", 5)],
)
def test_panels_retain_hours_excluded_from_dataset(results, stage, count):
    assert results[stage].count() == count


def test_early_and_out_of_window_onsets_are_rejected(results):
    assert collect_sorted_rows(
        results["sepsis_onsets"].select("stay_id", "sepsis_time", "time_diff_hours")
    ) == [
        (100, timestamp_at("14:00"), -1.0),
        (400, timestamp_at("20:00"), 12.0),
    ]


def test_dataset_matches_expected_schema_and_rows(results):
    dataset = results["sepsis_dataset"]
    actual = {
        (row.stay_id, row.hour.hour): (
            {name: row[name] for name in FEATURES if row[name] is not None},
            *row[-4:],
        )
        for row in dataset.collect()
    }
    assert len(dataset.columns) == 48
    assert dataset.schema == StructType.fromDDL(dataset_schema())
    assert actual == {
        (100, 9): ({"hr": 85.5, "temp": 36.5, "lactate": 2.0}, 1, 1, "Vancomycin", 0),
        (100, 12): (
            {"sbp": 120, "dbp": 90, "map": 100},
            1,
            2,
            "Cefepime; Vancomycin",
            0,
        ),
        (100, 13): ({"sbp": 110, "map": 60}, 1, 1, "Cefepime", 1),
        (100, 14): ({}, 0, 0, None, 1),
        (100, 20): ({"resp": 18}, 1, 1, "Meropenem", 1),
        (200, 8): ({"hco3": 22.5}, 0, 0, None, 0),
        (200, 13): ({"ph": 7.4}, 1, 0, None, 0),
        (400, 13): ({"hr": 100}, 0, 0, None, 0),
        (400, 14): ({"hr": 300}, 0, 0, None, 1),
    }


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "check_label_times": [(4, 2, timestamp_at("13:00"), timestamp_at("20:00"))],
        "check_early_labels": [(0,)],
        "check_antibiotics": [(9, 5, 2, 55.56, 2)],
        "check_antibiotics_by_label": [(0, 5, 3, 60.0), (1, 4, 2, 50.0)],
        "check_time_window": [(9, 9, 100.0)],
        "report_summary": [(3, 9, 4, 2, 44.44, 5, 2, 55.56)],
        "report_antibiotic_counts": [(0, 1, 1, 20.0), (1, 3, 1, 60.0), (2, 1, 1, 20.0)],
        "report_top_combinations": [
            (drugs, 1, 1, 25.0)
            for drugs in ("Cefepime", "Cefepime; Vancomycin", "Meropenem", "Vancomycin")
        ],
    }.items(),
)
def test_checks_and_reports(results, name, expected):
    assert [row[1:] for row in collect_sorted_rows(results[name])] == expected
