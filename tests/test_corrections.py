"""Tests that incremental corrections match a full rebuild and that erasure removes a patient from the stored files."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql
from tests.hospitals import (
    BASE_EPOCH_DAY,
    HEART_RATE,
    LACTATE,
    HospitalBuilder,
    make_arrow_table,
    timestamp_at,
    make_random_hospital,
    frame,
    collect_sorted_rows,
    corrupt_files,
)
from wardclock.catalogue import CHART
from wardclock.operators.partitions import TASK_BYTES_SETTING
from wardclock.plans.corrections import (
    CorrectableDataset,
    write_change_batch,
    build_erasure_changes,
    build_signed_changes,
)
from wardclock.sources.tables import COLUMN_TYPES, REQUIRED_COLUMNS, SCHEMAS
from wardclock.specs import load_spec_sql


def make_source_dfs(spark, hospital):
    tables = {
        name: make_arrow_table(COLUMN_TYPES[name], hospital.tables[name])
        for name in REQUIRED_COLUMNS
    }
    return {
        name: spark.createDataFrame(table, SCHEMAS[name])
        for name, table in tables.items()
        if len(table)
    }


def read_ids_from_files(directory: Path, ignored=()) -> set[int]:
    paths = [
        path
        for path in directory.rglob("*.parquet")
        if not any(str(path.parent) in ignored_path for ignored_path in ignored)
    ]
    records = [
        record for path in paths for record in pq.ParquetFile(path).read().to_pylist()
    ]
    return {
        record.get(name)
        for record in records
        for name in ("stay_id", "subject_id", "hadm_id")
    } - {None}


def test_random_inserts_deletes_and_updates_in_all_sources_match_full_rebuild(
    without_broadcast, tmp_path
):
    spark = without_broadcast
    rng = random.Random(3)
    pending = make_random_hospital(seed=11)
    current = HospitalBuilder()
    for name in REQUIRED_COLUMNS:
        rng.shuffle(pending.tables[name])
        current.tables[name] = [
            pending.tables[name].pop()
            for _ in range(len(pending.tables[name]) * 4 // 5)
        ]
    dataset = CorrectableDataset(spark, f"{tmp_path}/out")
    assert dataset.start(current.write(tmp_path / "0"))

    def perturb_row(name, row):
        timestamp_columns = {
            column
            for column, dtype in COLUMN_TYPES[name].items()
            if dtype == "timestamp_ntz" and row.get(column)
        }
        shifted_times = {
            column: row[column] + timedelta(minutes=rng.choice([-200, 0, 45]))
            for column in sorted(timestamp_columns)
        }
        return (
            row
            | shifted_times
            | ({"anchor_age": rng.choice([17, 40])} if name == "patients" else {})
        )

    for batch_id in (1, 2):
        inserts, deletes = HospitalBuilder(), HospitalBuilder()
        for name in REQUIRED_COLUMNS:
            rng.shuffle(current.tables[name])
            deletes.tables[name] = [
                current.tables[name].pop()
                for _ in range(len(current.tables[name]) // 6)
            ]
            inserts.tables[name] = pending.tables[name][batch_id - 1 :: 2]
            inserts.tables[name] += [
                perturb_row(name, row) for row in deletes.tables[name][::2]
            ]
            current.tables[name] += inserts.tables[name]
        assert dataset.apply(
            batch_id,
            build_signed_changes(
                make_source_dfs(spark, inserts), make_source_dfs(spark, deletes)
            ),
        )
        source_dir = current.write(tmp_path / str(batch_id))
        assert_matches_sql(
            dataset.read().drop("revision_count"),
            load_spec_sql("sepsis_dataset"),
            source_dir,
        )
    assert collect_sorted_rows(dataset.read().select("revision_count").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_corrections_rewrite_only_affected_rows_and_recover_from_failed_commit(
    spark, tmp_path, monkeypatch
):
    hospital = HospitalBuilder()
    erroneous_readings = HospitalBuilder()
    open_orders = HospitalBuilder()
    closed_orders = HospitalBuilder()
    for stay_id in (1, 2, 3):
        hospital.admit(stay_id, "08:00", timestamp_at("20:00", day=1))
    for value in (60, 90, 90):
        hospital.chart(1, "09:00", HEART_RATE, value)
    hospital.chart(1, timestamp_at("09:00", day=1), HEART_RATE, 65)
    erroneous_readings.chart(1, "09:00", HEART_RATE, 90)
    hospital.lab(2, "10:00", LACTATE, 2)
    for time in ("13:00", "15:00"):
        hospital.chart(3, time, HEART_RATE, 70)
    for builder in (hospital, erroneous_readings):
        builder.chart(2, "09:00", HEART_RATE, 80)
    for builder in (hospital, open_orders):
        builder.order(3, "Alfa", "12:00", None)
        builder.suspect(3, "16:00", "16:00")
    closed_orders.order(3, "Alfa", "12:00", "13:30")

    dataset, feed_dir = CorrectableDataset(spark, f"{tmp_path}/out"), f"{tmp_path}/feed"
    dataset.start(hospital.write(tmp_path / "sources"))
    write_change_batch(
        spark,
        feed_dir,
        1,
        build_signed_changes(withdrawn=make_source_dfs(spark, erroneous_readings)),
    )
    write_change_batch(
        spark,
        feed_dir,
        2,
        build_signed_changes(
            make_source_dfs(spark, closed_orders), make_source_dfs(spark, open_orders)
        ),
    )
    # No batch contains readings from the second day, so that partition must not be read again.
    corrupt_files(tmp_path, f"out/ledgers/{CHART}/day={BASE_EPOCH_DAY + 1}/*/*.parquet")
    initial_rows = collect_sorted_rows(dataset.read())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(dataset.table, "commit", lambda *_, **__: 1 / 0)
        dataset.follow(feed_dir)
    assert collect_sorted_rows(dataset.read()) == initial_rows

    dataset = CorrectableDataset(spark, f"{tmp_path}/out")
    assert (dataset.follow(feed_dir), dataset.follow(feed_dir)) == ([1, 2], [])
    columns = [
        "stay_id",
        "hour",
        "hr",
        "lactate",
        "antibiotic_flag",
        "sepsislabel",
        "revision_count",
    ]
    assert collect_sorted_rows(dataset.read().select(columns)) == [
        (1, timestamp_at("09:00"), 75, None, 0, 0, 1),
        (1, timestamp_at("09:00", day=1), 65, None, 0, 0, 0),
        (2, timestamp_at("10:00"), None, 2, 0, 0, 1),
        (3, timestamp_at("13:00"), 70, None, 1, 0, 1),
        (3, timestamp_at("15:00"), 70, None, 0, 0, 1),
    ]
    assert [dataset.table.changes(batch_id).count() for batch_id in (1, 2)] == [3, 2]
    with pytest.raises(ValueError, match="out of sequence"):
        dataset.apply(4, {})


@pytest.mark.parametrize("in_a_later_run", [False, True])
def test_erasure_removes_patient_from_files_including_previously_emptied_partitions(
    spark, tmp_path, in_a_later_run
):
    hospital = HospitalBuilder()
    deletes = HospitalBuilder()
    for stay_id in (1, 2):
        hospital.admit(stay_id, "08:00", timestamp_at("20:00", day=3))
        hospital.chart(stay_id, "13:00", HEART_RATE, 70)
        hospital.lab(stay_id, "13:00", LACTATE, 2)
        hospital.order(stay_id, "Alfa", "12:00", None)
        hospital.suspect(stay_id, "16:00", "16:00")
    source_dfs = make_source_dfs(spark, hospital)
    for builder in (hospital, deletes):
        builder.chart(2, timestamp_at("09:00", day=2), HEART_RATE, 80)

    dataset = CorrectableDataset(spark, f"{tmp_path}/out")
    dataset.start(make_source_dfs(spark, hospital))
    dataset.apply(1, build_signed_changes(withdrawn=make_source_dfs(spark, deletes)))
    if in_a_later_run:
        dataset = CorrectableDataset(spark, f"{tmp_path}/out")
    dataset.apply(
        2, build_erasure_changes(source_dfs, frame(spark, "subject_id bigint", [(2,)]))
    )

    assert collect_sorted_rows(
        dataset.read().select("stay_id", "hr", "sepsislabel", "revision_count")
    ) == [(1, 70, 1, 0)]
    assert bool(dataset.superseded()) == in_a_later_run
    assert read_ids_from_files(tmp_path / "out", ignored=dataset.superseded()) == {1}


def test_reconcile_diffs_only_changed_tables_and_resumes_interrupted_erasure(
    spark, tmp_path, monkeypatch
):
    before = HospitalBuilder()
    after = HospitalBuilder()
    for hospital, stay_ids, stop_time in [
        (before, (1, 2), None),
        (after, (1,), "12:30"),
    ]:
        for stay_id in stay_ids:
            hospital.admit(stay_id, "08:00", "20:00")
        hospital.chart(1, "13:00", HEART_RATE, 70)
        hospital.order(1, "Alfa", "12:00", stop_time)
    source_dir = before.write(tmp_path / "sources")
    dataset = CorrectableDataset(spark, f"{tmp_path}/out")
    assert (len(dataset.reconcile(source_dir)), dataset.reconcile(source_dir)) == (
        7,
        [],
    )

    snapshot_dir = after.write(tmp_path / "delivery")
    for name in ("icustays", "patients", "admissions", "antibiotic"):
        Path(source_dir, f"{name}.parquet").write_bytes(
            Path(snapshot_dir, f"{name}.parquet").read_bytes()
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(dataset.ledgers["patients"], "compact", lambda *_, **__: 1 / 0)
        dataset.reconcile(source_dir)
    assert len(dataset.reconcile(source_dir)) == 7
    assert collect_sorted_rows(
        dataset.read().select("stay_id", "hr", "antibiotic_flag", "revision_count")
    ) == [(1, 70, 0, 1)]
    assert read_ids_from_files(tmp_path / "out") == {1}
    Path(source_dir, f"{CHART}.parquet").touch()
    assert dataset.reconcile(source_dir) == [CHART]
    assert all(
        table.changes(batch_id).isEmpty()
        for table in (dataset.ledgers[CHART], dataset.table)
        for batch_id in (2, 3)
    )


def test_large_initial_load_skips_diff_and_next_snapshot_is_reconciled(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(TASK_BYTES_SETTING, "2000")
    before = HospitalBuilder()
    after = HospitalBuilder()
    for hospital, values in [(before, (60, 90, 90)), (after, (60, 90))]:
        hospital.admit(1, "08:00", "20:00")
        hospital.chart(1, "10:00", HEART_RATE, 70)
        for value in values:
            hospital.chart(1, "09:00", HEART_RATE, value)

    dataset = CorrectableDataset(session, f"{tmp_path}/out")
    with monkeypatch.context() as patch:
        patch.setattr(
            dataset.table,
            "read",
            lambda *_: pytest.fail("the first version was compared with nothing"),
        )
        dataset.reconcile(before.write(tmp_path / "before"))
    dataset.reconcile(after.write(tmp_path / "after"))
    assert collect_sorted_rows(
        dataset.ledgers[CHART].changes(1).select("valuenum", "copies")
    ) == [(90, -1)]
    assert collect_sorted_rows(
        dataset.read().select("hour", "hr", "revision_count")
    ) == [(timestamp_at("09:00"), 75, 1), (timestamp_at("10:00"), 70, 0)]
