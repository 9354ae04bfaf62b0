"""Test column expressions against expected values from plain Python."""

import re
from datetime import datetime

from pyspark.sql import functions as F

from tests.hospitals import timestamp_at, frame, collect_sorted_rows
from wardclock.challenge.files import plain_decimal
from wardclock.functions import (
    differs,
    floor_hour,
    hours_between,
    join_sorted_names,
    percent,
)


def test_floor_hour_handles_dst_and_pre_epoch_timestamps(spark):
    dst_gap = timestamp_at("02:30")
    dst_overlap = datetime(2024, 11, 3, 1, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59)
    times = [
        dst_gap,
        dst_overlap,
        before_epoch,
        timestamp_at("02:59:59.999999"),
        timestamp_at("03:00"),
    ]
    floored_df = frame(spark, "time timestamp_ntz", [(time,) for time in times]).select(
        "time", floor_hour("time")
    )
    assert dict(floored_df.collect()) == {
        time: time.replace(minute=0, second=0, microsecond=0) for time in times
    }


def test_hours_between_is_exact_across_dst_transition(spark):
    times = [
        ("01:00", "03:30"),
        ("02:30", "02:00"),
        ("01:00", "01:00:00.000036"),
        (None, "01:00"),
    ]
    intervals = [(timestamp_at(start), timestamp_at(end)) for start, end in times]
    durations_df = frame(spark, "a timestamp_ntz, b timestamp_ntz", intervals).select(
        hours_between("a", "b")
    )
    assert collect_sorted_rows(durations_df) == [(None,), (-0.5,), (1e-8,), (2.5,)]


def test_percent_rounds_half_up(spark):
    expected = {
        (201, 20000): 1.01,
        (1, 3): 33.33,
        (2, 3): 66.67,
        (1, 800): 0.13,
        (5, 5): 100.0,
        (0, 0): None,
    }
    counts_df = frame(spark, "part bigint, whole bigint", list(expected))
    actual_df = counts_df.select(F.struct("*"), percent(F.col("part"), F.col("whole")))
    assert {tuple(pair): value for pair, value in actual_df.collect()} == expected


def test_differs_is_null_safe_and_applies_float_tolerance(spark):
    expected = {
        (None, None): False,
        (None, 0.0): True,
        (1.0, 1.0 + 1e-10): False,
        (1.0, 1.0 + 1e-8): True,
    }
    actual_df = frame(spark, "a double, b double", list(expected)).select(
        F.struct("*"), differs("a", "b")
    )
    assert {tuple(pair): value for pair, value in actual_df.collect()} == expected


def test_join_sorted_names_sorts_by_code_point_and_keeps_empty_strings(spark):
    names = ["b", "\U0001d400", "B", "Ａ", "é", ""]
    joined_cols = [
        join_sorted_names(F.lit(value).cast("array<string>"))
        for value in (names, [""], [])
    ]
    assert tuple(spark.range(1).select(*joined_cols).first()) == (
        "; ".join(sorted(names)),
        "",
        None,
    )


def test_plain_decimal_round_trips_exactly(spark):
    magnitudes = [
        0.0,
        80.0,
        0.1 + 0.2,
        1 / 3600,
        1e-4,
        5e-324,
        1e7,
        12345678.9,
        123456789.0,
        1.7e308,
    ]
    numbers_df = frame(
        spark,
        "number double",
        [(sign * magnitude,) for magnitude in magnitudes for sign in (1, -1)],
    )
    for number, text in numbers_df.select(
        "number", plain_decimal(F.col("number"))
    ).collect():
        assert re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
        assert float(text) == number
    assert collect_sorted_rows(
        frame(spark, "number double", [(None,)]).select(plain_decimal(F.col("number")))
    ) == [(None,)]
