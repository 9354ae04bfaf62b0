"""Compare the as-of join with a brute-force scan of the full history for each row."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.hospitals import (
    CELSIUS,
    BASE_DATE,
    FAHRENHEIT,
    HEART_RATE,
    LACTATE,
    HospitalBuilder,
    timestamp_at,
    frame,
    collect_sorted_rows,
)
from wardclock.analysis.bedside import vitals_at_lab_draws
from wardclock.operators.asof import join_as_of


@pytest.mark.parametrize(
    ("strictly", "max_age"), [(False, None), (True, None), (False, timedelta(hours=7))]
)
def test_returns_latest_non_null_value_per_column_across_time_blocks(
    spark, strictly, max_age
):
    rng = random.Random(2)

    def sample_key_and_time():
        time = BASE_DATE + timedelta(
            hours=rng.randrange(60), days=rng.choice([0, 0, 0, 9000])
        )
        return rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *[time] * 15])

    dense_values = [1.0, 2.0, None]
    sparse_values = ["a", *[None] * 25]
    history_rows = [
        (*sample_key_and_time(), rng.choice(dense_values), rng.choice(sparse_values))
        for _ in range(150)
    ]
    query_rows = [(row_id, *sample_key_and_time()) for row_id in range(300)]

    def find_latest_match(key, time, column_index):
        observations = [
            (row[1], row[column_index])
            for row in history_rows
            if row[0] == key and all([key, time, row[1], row[column_index]])
        ]
        candidates = [
            (event_time, value)
            for event_time, value in observations
            if event_time < time or (event_time == time and not strictly)
        ]
        return max(
            (
                candidate
                for candidate in candidates
                if time - candidate[0] <= (max_age or timedelta.max)
            ),
            default=(None, None),
        )

    joined_df = join_as_of(
        frame(spark, "number bigint, key bigint, time timestamp_ntz", query_rows),
        frame(
            spark,
            "key bigint, time timestamp_ntz, often double, rare string",
            history_rows,
        ),
        ["key"],
        "time",
        strictly_before=strictly,
        max_age=max_age,
    )
    assert collect_sorted_rows(
        joined_df.select("number", "often_time", "often", "rare_time", "rare")
    ) == [
        (row_id, *find_latest_match(key, time, 2), *find_latest_match(key, time, 3))
        for row_id, key, time in query_rows
    ]


def test_skewed_key_is_distributed_across_partitions_without_physical_join(
    spark, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    time_expr = f"TIMESTAMP_NTZ '{BASE_DATE}' + id * INTERVAL 1 MINUTE AS time"
    events_df = session.range(200_000).selectExpr("1 AS key", time_expr, "id")
    joined_df = join_as_of(
        events_df.drop("id"),
        events_df.withColumn("id", F.when(F.col("id") == 0, 7)),
        ["key"],
        "time",
    )
    partition_totals = [
        total
        for _, total in joined_df.groupBy(F.spark_partition_id()).sum("id").collect()
    ]
    assert (
        sum(partition_totals) == 7 * 200_000
        and max(partition_totals) < sum(partition_totals) / 5
    )
    joined_df.explain()
    assert "Join" not in capsys.readouterr().out
    with pytest.raises(ValueError, match="already have"):
        join_as_of(events_df, events_df, ["key"], "time")


def test_lab_result_gets_median_of_latest_valid_vitals(spark, tmp_path):
    hospital = HospitalBuilder()
    hospital.admit(1, "08:00", timestamp_at("20:00", day=400))
    for time, item, value in [
        ("07:59", HEART_RATE, 50),
        ("09:00", CELSIUS, 36),
        ("09:00", FAHRENHEIT, 104),
    ]:
        hospital.chart(1, time, item, value)
    hospital.chart(1, "10:00", HEART_RATE, 70)
    hospital.chart(1, "11:00", HEART_RATE, 999)
    for time in ("08:30", "09:00", timestamp_at("09:00", day=400)):
        hospital.lab(1, time, LACTATE, None)
    vitals_df = vitals_at_lab_draws(spark, hospital.write(tmp_path))
    assert collect_sorted_rows(
        vitals_df.select("labevent_id", "hr", "hr_time", "temp", "temp_time")
    ) == [
        (0, None, None, None, None),
        (1, None, None, 38, timestamp_at("09:00")),
        (2, 70, timestamp_at("10:00"), 38, timestamp_at("09:00")),
    ]
