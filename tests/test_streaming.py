"""Test that streaming output matches batch results regardless of arrival order, restarts and replays."""

import math
import random
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.hospitals import (
    BASE_DATE,
    make_arrow_table,
    timestamp_at,
    frame,
    collect_sorted_rows,
)
from wardclock.models.logistic import LogisticModel, Scale
from wardclock.sources.tables import COLUMN_TYPES, SCHEMAS
from wardclock.streaming.monitoring import (
    maintain_monitoring_sessions,
    maintain_shock_alerts,
    start_chart_intake,
    start_risk_scoring,
)


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after the last micro-batch was written but before it was committed to the checkpoint."""
    last_commit = max(
        path.name
        for path in (output_dir / "progress/commits").iterdir()
        if path.name.isdigit()
    )
    for name in (last_commit, f".{last_commit}.crc"):
        (output_dir / "progress/commits" / name).unlink()


def run_with_batch_replay(spark, base_dir: Path, start, **tables: list[dict]) -> str:
    """Stream each table in two halves, simulating a crash in between so that the first micro-batch is replayed."""
    output_dir = base_dir / "output"
    for batch_idx in (0, 1):
        for table, records in tables.items():
            midpoint = len(records) // 2
            (base_dir / table).mkdir(exist_ok=True)
            batch = make_arrow_table(
                COLUMN_TYPES[table],
                records[midpoint:] if batch_idx else records[:midpoint],
            )
            pq.write_table(batch, base_dir / table / f"{batch_idx}.parquet")
        stream_dfs = [
            spark.readStream.schema(SCHEMAS[table]).parquet(f"{base_dir}/{table}")
            for table in tables
        ]
        start(*stream_dfs, output=str(output_dir)).awaitTermination()
        if batch_idx == 0:
            delete_last_commit(output_dir)
    return str(output_dir)


def test_saved_model_scores_each_hour_exactly_once(spark, tmp_path):
    LogisticModel(0.0, {Scale("hr", 80.0, 10.0): math.log(3)}).to_frame(
        spark
    ).write.parquet(f"{tmp_path}/model")
    schema = "stay_id bigint, hour timestamp_ntz, hr double"
    output_dir = tmp_path / "output"
    for stay_id, heart_rate in enumerate([90.0, None]):
        frame(spark, schema, [(stay_id, BASE_DATE, heart_rate)]).write.parquet(
            f"{tmp_path}/landing", mode="append"
        )
        stream_df = spark.readStream.schema(schema).parquet(f"{tmp_path}/landing")
        start_risk_scoring(
            stream_df, f"{tmp_path}/model", str(output_dir)
        ).awaitTermination()
        if stay_id == 0:
            delete_last_commit(output_dir)
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/table")) == [
        (0, BASE_DATE, pytest.approx(0.75)),
        (1, BASE_DATE, 0.5),
    ]
