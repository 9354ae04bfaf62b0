"""Tests that sketch and bootstrap estimates stay within their stated error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest

from tests.comparison import run_reference_sql
from tests.hospitals import (
    BASE_DATE,
    HEART_RATE,
    HospitalBuilder,
    frame,
    collect_sorted_rows,
)
from wardclock.analysis.incidence import bootstrap_rates, summary_rate_intervals
from wardclock.audits.features import compute_sigma_clip_bounds
from wardclock.audits.sources import approx_distinct_patients, approx_item_quantiles
from wardclock.plans.extraction import approx_hourly_medians


def test_approx_hourly_medians_are_within_rank_tolerance(spark, disorderly_tables):
    join_keys = ["stay_id", "hour", "feature"]
    readings = run_reference_sql("clean_chart_measurements", disorderly_tables).dropna(
        subset="clean_value"
    )
    joined = readings.merge(
        approx_hourly_medians(spark, disorderly_tables).toPandas(), "outer", join_keys
    )
    deviation = joined.clean_value - joined.median_estimate
    assert deviation.notna().all()
    groups = joined.assign(below=deviation < -1e-9, above=deviation > 1e-9).groupby(
        join_keys
    )
    assert groups[["below", "above"]].mean().max(axis=None) <= 0.51
    assert (groups.size() == groups.value_count.first()).all()


def test_approx_median_of_high_cardinality_hour_is_within_rank_tolerance(
    spark, tmp_path
):
    num_readings = 300_007
    hospital = HospitalBuilder()
    hospital.admit(1, BASE_DATE, "12:00")
    for i in range(num_readings):
        hospital.chart(
            1, BASE_DATE, HEART_RATE, 100 + i * 7919 % num_readings / num_readings
        )
    estimate = (
        approx_hourly_medians(spark, hospital.write(tmp_path)).first().median_estimate
    )
    assert estimate - 100 == pytest.approx(0.5, abs=0.002)


@pytest.mark.parametrize("tables", ["sample_tables", "disorderly_tables"])
def test_item_quantile_rank_error_is_within_half_a_percent(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    events = run_reference_sql("all_events", source_dir)
    values_by_item = (
        events[np.isfinite(events.valuenum)].groupby(["table_name", "itemid"]).valuenum
    )
    estimates = approx_item_quantiles(spark, source_dir).collect()
    assert len(estimates) == 5 * values_by_item.ngroups
    for row in estimates:
        values = values_by_item.get_group((row.table_name, row.itemid))
        assert row.value_count == len(values)
        assert 100 * (values < row.estimate).mean() <= row.pct + 0.5
        assert 100 * (values <= row.estimate).mean() >= row.pct - 0.5


def test_approx_distinct_patients_are_within_tolerance_per_year_and_overall(
    spark, sample_tables
):
    events = run_reference_sql("all_events", sample_tables).dropna(subset="charttime")
    rollup_events = pd.concat(
        [
            events.assign(year=events.charttime.dt.year.astype(str)),
            events.assign(year="all"),
        ]
    )
    exact_counts = rollup_events.groupby(
        ["table_name", "itemid", "year"]
    ).subject_id.agg(["size", "nunique"])
    estimates = collect_sorted_rows(approx_distinct_patients(spark, sample_tables))
    assert [row[:4] for row in estimates] == [
        (*key, size) for key, size in exact_counts["size"].items()
    ]
    assert [row[4] for row in estimates] == pytest.approx(
        list(exact_counts["nunique"]), rel=0.03, abs=1
    )


def assert_matches_reference_bootstrap(interval, patient_totals: pd.DataFrame) -> None:
    num_patients = len(patient_totals)
    resample_weights = np.random.default_rng(0).multinomial(
        num_patients, np.full(num_patients, 1 / num_patients), size=4000
    )
    rates = (resample_weights @ patient_totals["sum"].to_numpy()) / (
        resample_weights @ patient_totals["size"].to_numpy()
    )
    assert interval.patient_count == num_patients
    assert interval.rate == pytest.approx(
        patient_totals["sum"].sum() / patient_totals["size"].sum()
    )
    assert 0.01 <= (rates < interval.rate_low).mean() <= 0.05
    assert 0.95 <= (rates < interval.rate_high).mean() <= 0.99


def test_rate_intervals_match_patient_level_bootstrap(spark, sample_tables):
    dataset = run_reference_sql("sepsis_dataset", sample_tables)
    intervals = summary_rate_intervals(spark, sample_tables).collect()
    assert {row.flag_name for row in intervals} == {"sepsislabel", "antibiotic_flag"}
    for row in intervals:
        assert_matches_reference_bootstrap(
            row, dataset.groupby("subject_id")[row.flag_name].agg(["sum", "size"])
        )


def test_rate_intervals_handle_identical_patient_totals_and_ignore_row_order_and_ids(
    spark,
):
    dataset_df = spark.range(40_000).selectExpr(
        "bigint(pow(id, 0.88)) AS subject_id", "int(subject_id % 10 = 0) AS flag"
    )
    interval = bootstrap_rates(dataset_df, ["flag"]).first()
    assert_matches_reference_bootstrap(
        interval, dataset_df.toPandas().groupby("subject_id").flag.agg(["sum", "size"])
    )
    renumbered_df = dataset_df.withColumn(
        "subject_id", 7 - dataset_df.subject_id
    ).repartition(5)
    assert bootstrap_rates(renumbered_df, ["flag"]).first() == interval


def test_sigma_clipping_keeps_boundary_value_after_removing_extreme_outlier(spark):
    counts_df = frame(
        spark,
        "itemid bigint, valuenum double, count bigint",
        [(1, 7.4, 16), (1, 7.5, 1), (1, 1e15, 1)],
    )
    bounds = compute_sigma_clip_bounds(counts_df).first()
    assert (bounds.low, bounds.high, bounds.dropping_passes) == (7.4, 7.5, 1)
