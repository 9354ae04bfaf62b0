"""Test the bucketing and overwrite behaviour of the published study tables."""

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
from wardclock import SourceError
from wardclock.plans.study import (
    HOURS_TABLE,
    STAYS_TABLE,
    publish_by_stay,
    publish_study_tables,
    summarize_stays,
)
from wardclock.sources.tables import register_sources
from wardclock.specs import load_spec_sql
from wardclock.storage.catalog import create_scratch_database


def test_bucketed_tables_join_and_group_by_stay_without_shuffle(
    spark, without_broadcast, disorderly_tables, capsys
):
    database = create_scratch_database(spark, "study")
    tables = publish_by_stay(
        spark, register_sources(spark, disorderly_tables, database), database, buckets=3
    )
    assert_matches_sql(tables.hours, load_spec_sql("sepsis_dataset"), disorderly_tables)
    assert len(tables.hours.inputFiles()) == len(tables.stays.inputFiles()) == 3
    summarize_stays(tables).explain()
    hours, stays = (
        without_broadcast.table(f"{database}.{name}")
        for name in (HOURS_TABLE, STAYS_TABLE)
    )
    hours.join(stays, "stay_id").explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Exchange" not in plans


def test_publish_overwrites_both_tables_on_success_and_neither_on_failure(
    spark, tmp_path
):
    hospital = HospitalBuilder()
    database = create_scratch_database(spark, "study")
    hospital.admit(1, "08:00", "20:00")
    assert collect_sorted_rows(
        publish_study_tables(spark, hospital.write(tmp_path / "first"), database)
    ) == [(1, 1, None, 0, 0, 0, 0, None)]
    for time, lactate in [("09:00", 1), ("14:45", 9), ("15:00", 4), ("16:00", 3)]:
        hospital.chart(1, time, HEART_RATE, 70)
        hospital.lab(1, time, LACTATE, lactate)
    hospital.suspect(1, "14:30", "14:30")
    hospital.order(1, "Alfa", "14:40", "15:10")
    updated_folder = hospital.write(tmp_path / "second")
    assert collect_sorted_rows(
        publish_study_tables(spark, updated_folder, database)
    ) == [(1, 1, timestamp_at("14:30"), 0, 4, 3, 1, 4)]

    source_tables = register_sources(spark, updated_folder, database)
    admissions = spark.table(source_tables["admissions"])
    with pytest.raises(SourceError, match="admissions.hospital_expire_flag is missing"):
        publish_by_stay(
            spark,
            source_tables | {"admissions": admissions.drop("hospital_expire_flag")},
            database,
        )
    failing_admissions = admissions.withColumn(
        "hospital_expire_flag", F.raise_error("disk failure").cast("int")
    )
    empty_labs = spark.table(source_tables["labevents"]).limit(0)
    with pytest.raises(Exception, match="disk failure"):
        publish_by_stay(
            spark,
            source_tables | {"admissions": failing_admissions, "labevents": empty_labs},
            database,
        )
    assert spark.table(f"{database}.{HOURS_TABLE}").filter("lactate > 0").count() == 4
