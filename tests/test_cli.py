"""Tests for the CLI, run in the shared test SparkSession."""

from pathlib import Path

import pytest

from tests.hospitals import (
    HEART_RATE,
    HospitalBuilder,
    timestamp_at,
    collect_sorted_rows,
)
from wardclock.cli import main
from wardclock.registry import JOBS
from wardclock.session import RECOMMENDED_SETTINGS
from wardclock.sources.tables import register_sources
from wardclock.storage.catalog import create_scratch_database


@pytest.fixture(autouse=True)
def default_settings_afterwards(spark):
    yield
    for key in RECOMMENDED_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture
def sources(spark, tmp_path):
    hospital = HospitalBuilder()
    hospital.admit(1, "08:00", "12:00")
    hospital.chart(1, "09:00", HEART_RATE, 70)
    hospital.chart(1, "09:00", 220051, 60)
    return hospital.write(tmp_path / "sources")


def test_extract_applies_settings_publishes_and_resumes(
    spark, sources, tmp_path, capsys
):
    command = [
        "extract",
        sources,
        f"{tmp_path}/out",
        "--min-stay-hours",
        "4",
        "--fix-pressures",
    ]
    main([*command, "--publish-as", "sepsis_hours"])
    assert "Final Data Summary" in capsys.readouterr().out
    assert collect_sorted_rows(
        spark.table("sepsis_hours").select("hour", "hr", "dbp")
    ) == [(timestamp_at("09:00"), 70, 60)]
    main([*command, "--resume"])
    assert capsys.readouterr().out.count(": kept") == 14


def test_study_tables_are_published_from_a_database(spark, sources):
    database = create_scratch_database(spark, "ward")
    register_sources(spark, sources, database)
    main(
        [
            "publish-study",
            database,
            database,
            "--database",
            "--buckets",
            "2",
            "--min-stay-hours",
            "4",
        ]
    )
    assert collect_sorted_rows(
        spark.table(f"{database}.sepsis_hours").select("hr")
    ) == [(70,)]


@pytest.mark.parametrize(
    ("command", "printed", "table"),
    [
        ("harmonize-units", "quarantined 2", "destination=quarantine"),
        ("resolve-drugs", "resolved_name", "links"),
        ("impute", "carried_forward_error", "hours"),
    ],
)
def test_preprocessing_command_writes_tables_and_prints_report(
    spark, sources, tmp_path, capsys, command, printed, table
):
    main([command, sources, f"{tmp_path}/out"])
    assert printed in capsys.readouterr().out
    assert (tmp_path / "out" / table).is_dir()


def test_job_command_saves_result(spark, sources, tmp_path):
    main(["job", "load_sources", sources, "--save", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 29


def test_jobs_command_lists_all_jobs(capsys):
    main(["jobs"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_missing_sources_exit_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["extract", str(tmp_path), f"{tmp_path}/out"])
    assert "icustays cannot be read" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["job", "icu_cohort", str(tmp_path)])
    assert "icustays.parquet" in capsys.readouterr().err


def test_command_cleans_up_intermediate_tables(spark, sources, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.rglob("*"))
    main(["job", "sepsis_onsets", sources, "--save", f"{tmp_path}/result"])
    assert set(checkpoint_dir.rglob("*")) == paths_before
