"""Test stage persistence, resume behaviour and shared storage requirements."""

from datetime import timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.hospitals import BASE_DATE, frame, collect_sorted_rows
from wardclock import sepsis_dataset
from wardclock.plans.run import StageStore, StageSpec
from wardclock.storage.workspace import shared_folder


def run_two_stages(store, size=3):
    first = store.stage(
        StageSpec("first", lambda: store.spark.range(size), parameters=size)
    )
    return first, store.stage(
        StageSpec("second", lambda df: df.selectExpr("id * 2 AS id"), [first])
    )


def test_stages_are_reused_only_on_resume(spark, tmp_path):
    run_two_stages(StageStore(spark, str(tmp_path)))
    assert [
        stage.reused
        for stage in run_two_stages(StageStore(spark, str(tmp_path), resume=True))
    ] == [True, True]
    assert [
        stage.reused for stage in run_two_stages(StageStore(spark, str(tmp_path)))
    ] == [False, False]


def test_stage_change_rebuilds_downstream_stages(spark, tmp_path):
    run_two_stages(StageStore(spark, str(tmp_path)))
    _, second = run_two_stages(StageStore(spark, str(tmp_path), resume=True), size=2)
    assert collect_sorted_rows(second.frame) == [(0,), (2,)]


def test_resume_does_not_reuse_stages_from_older_run(spark, tmp_path):
    run_two_stages(StageStore(spark, str(tmp_path)))
    StageStore(spark, str(tmp_path))
    assert [
        stage.reused
        for stage in run_two_stages(StageStore(spark, str(tmp_path), resume=True))
    ] == [False, False]


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def make_hourly_rows(spark, num_rows):
    rows = [
        (i % 7, i % 21, BASE_DATE + timedelta(hours=-i), 0, 0) for i in range(num_rows)
    ]
    schema = "subject_id bigint, stay_id bigint, hour timestamp_ntz, antibiotic_flag int, sepsislabel int"
    return frame(spark, schema, rows), sorted(rows)


def test_failed_write_preserves_previous_stage_output(spark, tmp_path):
    run_two_stages(StageStore(spark, str(tmp_path)))
    failing_df = spark.range(8).selectExpr(
        "if(id < 7, id, raise_error('lost executor')) AS id"
    )
    with pytest.raises(Exception, match="lost executor"):
        StageStore(spark, str(tmp_path)).stage(StageSpec("first", lambda: failing_df))
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/first")) == [
        (0,),
        (1,),
        (2,),
    ]


ENTRY_SCHEMA = "key string, time timestamp_ntz, value bigint"


def entries(spark, **values):
    """Build a DataFrame with rows dated by key: 'a' on ``BASE_DATE``, 'b' on the next day, and so on."""
    rows = [
        (key, BASE_DATE + timedelta(days=ord(key) - ord("a")), value)
        for key, value in values.items()
    ]
    return frame(spark, ENTRY_SCHEMA, rows)
