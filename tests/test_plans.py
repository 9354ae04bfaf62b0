"""Test the physical plan properties that affect scalability, such as scans, shuffles and pruning."""

import re
from datetime import datetime

import pytest

from tests.hospitals import (
    HEART_RATE,
    LACTATE,
    HospitalBuilder,
    timestamp_at,
    collect_sorted_rows,
)
from wardclock.audits.features import gaps_between_readings
from wardclock.plans import extraction, reports


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_dataset_scans_event_tables_once_with_pushdown_and_no_python_udfs(
    either_session, sample_tables, plan_of
):
    plan = plan_of(extraction.sepsis_dataset(either_session, sample_tables))
    for table in ("chartevents", "labevents"):
        (scan,) = [node for node in plan.split("\n\n") if f"{table}.parquet" in node]
        assert "In(itemid" in scan
        assert "IsNotNull(valuenum)" in scan
        assert not re.search("storetime|valuetext|valueuom|remarks", scan)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def get_shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]


def test_events_shuffle_once_by_key_and_hour_for_large_cohort(
    without_broadcast, sample_tables, plan_of
):
    vitals_df = extraction.vitals_hourly(without_broadcast, sample_tables)
    labs_df = extraction.labs_hourly(without_broadcast, sample_tables)
    assert get_shuffle_keys(plan_of(vitals_df)) == ["stay_id, hour"] * 2
    assert get_shuffle_keys(plan_of(labs_df)) == ["subject_id, hadm_id, hour"] * 2 + [
        "stay_id, hour"
    ]


def test_cleaning_avoids_shuffle_for_small_cohort(spark, sample_tables, plan_of):
    assert "hashpartitioning" not in plan_of(
        extraction.clean_chart_measurements(spark, sample_tables)
    )


def test_reports_do_not_compute_medians(spark, sample_tables, plan_of):
    assert "valid_readings" not in plan_of(reports.report_summary(spark, sample_tables))


@pytest.mark.parametrize(
    "check",
    [reports.check_label_times, reports.check_early_labels, reports.check_time_window],
)
def test_label_and_time_checks_do_not_scan_antibiotic_orders(
    spark, sample_tables, plan_of, check
):
    assert "antibiotic" not in plan_of(check(spark, sample_tables))


def test_gaps_shuffle_readings_once_then_only_hourly_aggregates(
    spark, sample_tables, plan_of
):
    readings_df = extraction.clean_chart_measurements(
        spark, sample_tables
    ).withColumnRenamed("clean_value", "value")
    assert get_shuffle_keys(plan_of(gaps_between_readings(readings_df))) == [
        "stay_id, hour",
        "stay_id, feature",
    ]


def get_max_generated_rows(plan) -> int:
    """Return the largest output row count of any Generate node in an executed plan."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        return get_max_generated_rows(
            plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan()
        )
    num_rows = (
        plan.metrics().apply("numOutputRows").value() if name == "Generate" else 0
    )
    return max(
        num_rows,
        0,
        *(
            get_max_generated_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        ),
    )


def test_open_order_in_open_ended_stay_avoids_rescan_and_row_explosion(
    either_session, tmp_path_factory, plan_of
):
    hospital = HospitalBuilder()
    far_future = datetime(5000, 1, 1)
    hospital.admit(1, "08:00", datetime(9999, 12, 31, 23, 59))
    hospital.admit(2, "08:00", "20:00")
    for stay_id, time in [
        (1, "09:00"),
        (1, "11:00"),
        (1, far_future),
        (2, "09:00"),
        (2, far_future),
    ]:
        hospital.chart(stay_id, time, HEART_RATE, 70)
        hospital.lab(stay_id, time, LACTATE, 2)
    hospital.order(1, "Alfa", "10:00", None)
    hospital.order(1, "Beta", "11:30", "12:00")
    dataset = extraction.sepsis_dataset(
        either_session, hospital.write(tmp_path_factory.mktemp("open"))
    )
    dataset = dataset.select("stay_id", "hour", "lactate", "antibiotics_used")
    assert (
        plan_of(dataset).count("chartevents.parquet")
        == plan_of(dataset).count("labevents.parquet")
        == 1
    )
    assert collect_sorted_rows(dataset) == [
        (1, timestamp_at("09:00"), 2, None),
        (1, timestamp_at("11:00"), 2, "Alfa; Beta"),
        (1, far_future, 2, "Alfa"),
        (2, timestamp_at("09:00"), 2, None),
    ]
    assert (
        0 < get_max_generated_rows(dataset._jdf.queryExecution().executedPlan()) < 1100
    )
