"""Test that resumed and incremental runs match a full rebuild and recompute only the affected stages."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tests.hospitals import (
    HEART_RATE,
    LACTATE,
    HospitalBuilder,
    timestamp_at,
    collect_sorted_rows,
)
from wardclock import STANDARD_CATALOGUE, Settings, StageStore, run_extraction
from wardclock.catalogue import LAB
from wardclock.plans import extraction
from wardclock.plans.run import (
    summarize_results,
    refresh_extraction,
    replace_cohort_stage,
    store_dataset,
    store_input_stages,
)
from wardclock.sources.tables import REQUIRED_COLUMNS, open_sources
from wardclock.specs import load_spec_sql


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_run_resumes_from_failed_lab_stage(spark, disorderly_tables, tmp_path):
    session = spark.newSession()
    source_views = {name: name for name in REQUIRED_COLUMNS}
    sources = open_sources(session, disorderly_tables)
    failing_labs_df = sources[LAB].withColumn(
        "valuenum", F.raise_error("disk failure").cast("double")
    )
    for name, df in {**sources, LAB: failing_labs_df}.items():
        df.createTempView(name)
    with pytest.raises(Exception, match="disk failure"):
        run_extraction(source_views, StageStore(session, str(tmp_path)))
    assert not (tmp_path / "sepsis_dataset").exists()
    spark.range(5).toDF("stay_id").write.parquet(
        f"{tmp_path}/labs_hourly", mode="append"
    )
    completed_stages = [
        "icu_cohort",
        "vitals_hourly",
        "antibiotic_hours",
        "sepsis_onsets",
    ]
    mtimes_before = [get_file_mtimes(tmp_path / name) for name in completed_stages]

    sources[LAB].createOrReplaceTempView(LAB)
    results = run_extraction(
        source_views, StageStore(session, str(tmp_path), resume=True)
    )

    assert [result.name for result in results if result.reused] == completed_stages
    assert [
        get_file_mtimes(tmp_path / name) for name in completed_stages
    ] == mtimes_before
    assert_matches_sql(
        summarize_results(results).drop("reused"),
        load_spec_sql("sepsis_extraction_run"),
        disorderly_tables,
    )


def test_assembly_prunes_multi_year_open_order_to_days_with_measurements(
    either_session, tmp_path, monkeypatch
):
    hospital = HospitalBuilder()
    captured_kwargs = {}
    align_hours = extraction.align_hours
    for stay_id in (1, 2):
        hospital.admit(stay_id, "00:00", timestamp_at("23:00", day=999))
        hospital.order(stay_id, "Alfa", "00:00", None)
    hospital.chart(1, "09:00", HEART_RATE, 70)
    hospital.chart(1, timestamp_at("23:59", day=500), HEART_RATE, 80)
    hospital.lab(2, timestamp_at("00:00", day=700), LACTATE, 2)
    monkeypatch.setattr(
        extraction,
        "align_hours",
        lambda **kwargs: captured_kwargs.update(kwargs) or align_hours(**kwargs),
    )

    store = StageStore(either_session, f"{tmp_path}/out")
    inputs = store_input_stages(
        hospital.write(tmp_path / "sources"), store, Settings(), STANDARD_CATALOGUE
    )
    dataset = store_dataset(store, inputs, Settings()).frame
    assert collect_sorted_rows(
        dataset.select("stay_id", "hour", "antibiotics_used")
    ) == [
        (1, timestamp_at("09:00"), "Alfa"),
        (1, timestamp_at("23:00", day=500), "Alfa"),
        (2, timestamp_at("00:00", day=700), "Alfa"),
    ]
    assert inputs.exposure.frame.count() == 2 * 1000 * 24
    assert captured_kwargs["exposure"].count() == 3 * 24


def test_changing_label_horizon_rebuilds_only_final_dataset(
    spark, disorderly_tables, tmp_path
):
    def run_and_list_rebuilt(settings):
        store = StageStore(spark, str(tmp_path), resume=True)
        inputs = store_input_stages(
            disorderly_tables, store, settings, STANDARD_CATALOGUE
        )
        return [
            stage.name
            for stage in [*inputs, store_dataset(store, inputs, settings)]
            if not stage.reused
        ]

    assert len(run_and_list_rebuilt(Settings())) == 6
    assert run_and_list_rebuilt(Settings(lead_hours=12)) == ["sepsis_dataset"]


def test_narrower_cohort_reduces_row_counts_in_all_stages_except_labs(spark, tmp_path):
    hospital = HospitalBuilder()
    for stay_id, outtime in [
        (1, timestamp_at("08:00", day=1)),
        (2, timestamp_at("07:59", day=1)),
    ]:
        hospital.admit(stay_id, "08:00", outtime)
        hospital.chart(stay_id, "09:00", HEART_RATE, 70)
        hospital.lab(stay_id, "10:00", LACTATE, 2)
        hospital.order(stay_id, "Alfa", "12:00", "14:00")
        hospital.suspect(stay_id, "15:00", "15:00")
    assert collect_sorted_rows(
        replace_cohort_stage(spark, hospital.write(tmp_path))
    ) == [
        ("antibiotic_hours", 6, 3, True),
        ("icu_cohort", 2, 1, True),
        ("labs_hourly", 2, 2, False),
        ("sepsis_dataset", 2, 1, True),
        ("sepsis_onsets", 2, 1, True),
        ("vitals_hourly", 2, 1, True),
    ]


def test_refresh_rebuilds_only_stages_downstream_of_changed_labs(spark, tmp_path):
    hospital = HospitalBuilder()
    output_dir = tmp_path / "out"
    hospital.admit(1, "08:00", "20:00")
    hospital.chart(1, "09:00", HEART_RATE, 70)
    hospital.lab(1, "09:00", LACTATE, 2)
    source_dir = hospital.write(tmp_path / "sources")

    def refresh_and_list_reused():
        results_df = refresh_extraction(spark, source_dir, str(output_dir))
        return [
            name
            for (name,) in collect_sorted_rows(
                results_df.filter(~results_df.rebuilt).select("result_name")
            )
        ]

    assert refresh_and_list_reused() == []
    initial_mtimes = get_file_mtimes(output_dir)
    assert len(refresh_and_list_reused()) == 14
    assert get_file_mtimes(output_dir) == initial_mtimes

    hospital.tables[LAB][0]["valuenum"] = 3
    corrected_path = Path(hospital.write(tmp_path / "corrected"), "labevents.parquet")
    Path(source_dir, corrected_path.name).write_bytes(corrected_path.read_bytes())
    assert refresh_and_list_reused() == [
        "antibiotic_hours",
        "icu_cohort",
        "sepsis_onsets",
        "vitals_hourly",
    ]
    assert (
        get_file_mtimes(output_dir / "vitals_hourly").items() <= initial_mtimes.items()
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/sepsis_dataset").select("hr", "lactate")
    ) == [(70, 3)]
    report_lineage = json.loads((output_dir / "report_summary/_SOURCES").read_text())
    assert report_lineage.keys() == REQUIRED_COLUMNS.keys()
    assert report_lineage[LAB]["bytes"] == corrected_path.stat().st_size


def test_source_change_rebuilds_dependent_stages(spark, tmp_path):
    source_dir = HospitalBuilder().write(tmp_path / "sources")

    def touch_and_rebuild(*table_names, location=source_dir):
        for table in table_names:
            Path(source_dir, f"{table}.parquet").touch()
        store = StageStore(spark, f"{tmp_path}/out", resume=True)
        inputs = store_input_stages(location, store, Settings(), STANDARD_CATALOGUE)
        return " ".join(
            name for name, stage in inputs._asdict().items() if not stage.reused
        )

    assert (
        touch_and_rebuild()
        == touch_and_rebuild("icustays")
        == "cohort vitals labs exposure onsets"
    )
    for table in ("patients", "admissions"):
        assert touch_and_rebuild(table) == "cohort vitals exposure onsets"
    assert touch_and_rebuild("chartevents", "sepsis3") == "vitals onsets"
    # Changes can't be detected in a table with no backing files, so its dependent stages are always rebuilt.
    tables = open_sources(spark, source_dir)
    tables["antibiotic"] = spark.createDataFrame([], tables["antibiotic"].schema)
    assert (
        touch_and_rebuild(location=tables)
        == touch_and_rebuild(location=tables)
        == "exposure"
    )
