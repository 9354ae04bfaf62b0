"""Test that the partition count scales with input size, keeping task size and results unchanged."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from tests.hospitals import timestamp_at, collect_sorted_rows
from wardclock.audits.features import gaps_between_readings
from wardclock.operators.asof import join_as_of
from wardclock.operators.distributions import hourly_medians, hourly_panel
from wardclock.operators.joins import BROADCAST_ROWS_SETTING, range_join
from wardclock.operators.partitions import (
    TASK_BYTES_SETTING,
    spread,
    estimate_num_partitions,
)
from wardclock.plans.extraction import sepsis_dataset_point_in_time

READING_EXPRS = [
    "id % 7 AS stay_id",
    "TIMESTAMP_NTZ '2150-01-01' + make_dt_interval(0, id % 11) AS hour",
    "TIMESTAMP_NTZ '2150-01-01' + make_dt_interval(0, id % 11, pmod(hash(id), 60)) AS charttime",
    "if(id % 3 = 0, 'hr', 'sbp') AS feature",
    "if(id % 13 = 0, NULL, double(pmod(hash(id, 1), 50))) AS value",
    "xxhash64(id) AS event",
]


@pytest.fixture(scope="module")
def small_tasks(spark):
    """Return a session with a tiny target task size, so a few kilobytes count as a large input."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(TASK_BYTES_SETTING, "4000")
    return session


def get_normalized_plan(df) -> str:
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return re.sub(r"#\w+", "", plan.getvalue())


def get_explicitly_sized_shuffle_keys(df) -> list[str]:
    """Return the keys of shuffles with an explicit partition count, in reverse execution order."""
    return re.findall(
        r"hashpartitioning\((.*), \d+\), REPARTITION_BY_NUM", get_normalized_plan(df)
    )


def make_parquet_table(session, tmp_path, *exprs, count=6000):
    path = f"{tmp_path}/rows 100% {count}"
    session.range(0, count, numPartitions=2).selectExpr(*exprs).write.parquet(path)
    return session.read.parquet(path)


def test_partition_count_scales_with_input_size(spark, small_tasks, tmp_path):
    small, large = (
        make_parquet_table(small_tasks, tmp_path, "xxhash64(id) AS key", count=count)
        for count in (5000, 20_000)
    )
    assert estimate_num_partitions(large) == pytest.approx(
        4 * estimate_num_partitions(small), rel=0.2
    )
    assert spread(large, "key").rdd.getNumPartitions() == estimate_num_partitions(large)
    assert collect_sorted_rows(spread(small, "key")) == collect_sorted_rows(small)
    assert get_explicitly_sized_shuffle_keys(spread(small, "key")) == ["key"]
    assert (
        estimate_num_partitions(spark.read.parquet(f"{tmp_path}/rows 100% 5000"))
        is None
    )
    assert estimate_num_partitions(small_tasks.range(10)) is None


@pytest.fixture
def readings(spark, small_tasks, tmp_path):
    """Load the same readings in two sessions: one treats them as a large input, the other as a small one."""
    large = make_parquet_table(small_tasks, tmp_path, *READING_EXPRS)
    return large, spark.read.parquet(f"{tmp_path}/rows 100% 6000")


def test_gap_calculation_repartitions_by_input_size(readings):
    large, small = map(gaps_between_readings, readings)
    assert get_explicitly_sized_shuffle_keys(large) == [
        "stay_id, feature",
        "stay_id, hour",
    ]
    assert collect_sorted_rows(large) == collect_sorted_rows(small) != []


@pytest.mark.parametrize(
    "medians", [hourly_medians, lambda df: hourly_panel(df, ["sbp", "temp"])]
)
def test_large_input_is_shuffled_once_without_map_side_aggregation(readings, medians):
    large, small = map(medians, readings)
    _, pre_shuffle_plan = get_normalized_plan(large).split("Exchange")
    assert get_explicitly_sized_shuffle_keys(large) == ["stay_id, hour"]
    assert "Aggregate" not in pre_shuffle_plan
    assert collect_sorted_rows(large) == collect_sorted_rows(small) != []


def test_dataset_assembly_repartitions_by_input_size(
    spark, small_tasks, disorderly_tables
):
    large, small = (
        sepsis_dataset_point_in_time(session, disorderly_tables)
        for session in (small_tasks, spark)
    )
    assert get_explicitly_sized_shuffle_keys(large)[0] == "stay_id"
    assert collect_sorted_rows(large) == collect_sorted_rows(small) != []


def test_as_of_join_repartitions_by_input_size(readings):
    large, small = (
        join_as_of(
            df.select("event", "stay_id", "charttime"),
            df["stay_id", "charttime", "value"],
            ["stay_id"],
        )
        for df in readings
    )
    assert get_explicitly_sized_shuffle_keys(large) == ["stay_id, _block"] * 2
    assert collect_sorted_rows(large) == collect_sorted_rows(small) != []


@pytest.mark.parametrize(
    ("days", "keys"),
    [(0, ["stay_id, hour"] * 2), (400, ["stay_id, hour", *["stay_id, hour_slot"] * 2])],
)
def test_range_join_without_broadcast_repartitions_by_input_size(
    spark, small_tasks, readings, tmp_path, days, keys
):
    session = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", TASK_BYTES_SETTING):
        session.conf.set(name, small_tasks.conf.get(name))
    session.conf.set(BROADCAST_ROWS_SETTING, "0")
    start = "TIMESTAMP_NTZ '2150-01-01 02:30:00'"
    bounds = [
        f"{start} AS icu_intime",
        f"{start} + make_dt_interval({days}, 5) AS icu_outtime",
    ]
    make_parquet_table(session, tmp_path, "id AS stay_id", *bounds, count=5)

    def compute_medians(session):
        events, stays = (
            session.read.parquet(f"{tmp_path}/rows 100% {count}") for count in (6000, 5)
        )
        return hourly_panel(range_join(events, stays, ["stay_id"]), ["hr", "sbp"])

    large = compute_medians(session)
    small = compute_medians(spark)
    assert get_explicitly_sized_shuffle_keys(large) == keys
    assert get_normalized_plan(large).count("Exchange") == len(keys)
    assert collect_sorted_rows(large) == collect_sorted_rows(small) != []


def test_large_panel_avoids_hash_aggregation_by_value(readings):
    large, small = (hourly_panel(df, ["hr", "sbp"]) for df in readings)
    assert set(
        re.findall(r"Aggregate\(keys=\[(.*?)\]", get_normalized_plan(large))
    ) == {"stay_id, hour"}
    assert collect_sorted_rows(large) == collect_sorted_rows(small) != []


@pytest.mark.parametrize(
    ("values", "median"),
    [
        ([None], None),
        ([5, 5], 5),
        ([None, 1, 2], 1.5),
        ([1, 1, None, 9], 1),
        ([7, 1, 7, 9], 7),
        ([1, 1, 4, 4], 2.5),
    ],
)
def test_large_panel_median_handles_duplicates_and_nulls(
    small_tasks, tmp_path, values, median
):
    sql_literals = ", ".join(
        "NULL" if value is None else str(value) for value in values
    )
    value_expr = f"double(array({sql_literals})[id % {len(values)}]) AS value"
    df = make_parquet_table(
        small_tasks,
        tmp_path,
        f"id DIV {len(values)} AS stay_id",
        "0 AS hour",
        "'hr' AS feature",
        value_expr,
    )
    assert estimate_num_partitions(df)
    assert collect_sorted_rows(hourly_panel(df, ["hr"]).groupBy("hr").count()) == [
        (median, 6000 // len(values))
    ]


def test_stays_and_hourly_rows_are_copartitioned(small_tasks, disorderly_tables):
    plan = get_normalized_plan(
        sepsis_dataset_point_in_time(small_tasks, disorderly_tables)
    )
    num_hour_partitions, num_stay_partitions = re.findall(
        r"hashpartitioning\(stay_id, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert num_hour_partitions == num_stay_partitions
