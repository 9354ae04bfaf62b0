"""Skew-tolerant range and lookup joins, and utilities for time intervals.

Interval tables, such as stays, grow with the data, so they are broadcast only after checking their row count. Above the
threshold, joins fall back to a shuffle that distributes hot keys across tasks.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardclock.functions import floor_hour, to_hour_index
from wardclock.operators.partitions import merge_join

# Session config for the maximum row count of a broadcast table of IDs and timestamps. The default is about 100 MB.
BROADCAST_ROWS_SETTING = "spark.wardclock.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# Bytes of text that count as one extra row towards the broadcast threshold.
_ROW_BYTES = 100

# Number of salt buckets for a lookup table too large to broadcast. The table is replicated once per bucket.
_NUM_SALTS = 32

# Days, and the hours of long intervals, are assigned to slots modulo this number.
_NUM_DAY_SLOTS = 1024
_LONG_SPAN = timedelta(days=366)

# Hours are generated in chunks of this size to avoid building large arrays for very long intervals.
_CHUNK_HOURS = 4096


def fits_in_broadcast(df: DataFrame, text_cols: Sequence[str] = ()) -> bool:
    """Scan ``df`` and return whether it can be broadcast. Columns not in ``text_cols`` are assumed fixed-width."""
    conf = df.sparkSession.conf
    max_rows = int(conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))
    if max_rows <= 0 or conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    if not text_cols:
        return df.count() <= max_rows
    weighted_count = df.agg(
        F.sum(1 + F.octet_length(F.concat_ws("", *text_cols)) / _ROW_BYTES)
    ).first()[0]
    return (weighted_count or 0) <= max_rows


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a batch or streaming ``df`` to a lookup table with few rows per key. The lookup is scanned twice.

    A small lookup is broadcast. Otherwise the join is salted with a hash of the ``salt_by`` column to mitigate skew.
    """
    if fits_in_broadcast(
        lookup,
        [name for name, dtype in lookup.dtypes if dtype in ("string", "array<string>")],
    ):
        return df.join(F.broadcast(lookup), list(on), how)
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(_NUM_SALTS)))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return salted.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def range_join(
    events: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    *,
    time_col: str = "charttime",
    start: str = "icu_intime",
    end: str = "icu_outtime",
) -> DataFrame:
    """Join each event to every interval with matching ``on`` keys that contains it, and add the event's clock ``hour``.

    Both bounds are inclusive, and nulls never match. The join key includes a time bucket, so each event is compared
    only with nearby intervals.

    * A small interval table is broadcast, and the events are not shuffled.
    * A large one is exploded into clock hours and joined on ``(*on, hour)``. This distributes a hot key across its
      hours, and the downstream hourly aggregation needs no further shuffle.
    * If any interval exceeds a year, for example because of a placeholder end date, hours are mapped to cyclic slots.
      This caps the rows per interval at the number of slots, and events are still scanned and shuffled only once.
    """
    intervals = intervals.filter(F.col(start) <= F.col(end))
    events = events.withColumn("hour", F.window(time_col, "1 hour").start)
    slotted_events = events.withColumn(
        "day_slot", F.pmod(F.unix_date(F.col(time_col).cast("date")), _NUM_DAY_SLOTS)
    )
    slotted_intervals = index_by_day(intervals, start, end)
    in_range = F.col(time_col).between(F.col(start), F.col(end))
    if fits_in_broadcast(slotted_intervals):
        return (
            slotted_events.join(F.broadcast(slotted_intervals), [*on, "day_slot"])
            .filter(in_range)
            .drop("day_slot")
        )

    # Force a sort-merge join: Spark underestimates the size of the exploded intervals and might broadcast them.
    if not has_long_span(intervals, start, end):
        return merge_join(
            events, expand_to_hours(intervals, start, end), [*on, "hour"]
        ).filter(in_range)
    hour_slot = F.pmod(to_hour_index("hour"), _NUM_DAY_SLOTS)
    capped = intervals.withColumn(
        "_cycle_end", F.least(end, F.col(start) + timedelta(hours=_NUM_DAY_SLOTS - 1))
    )
    exploded = expand_to_hours(capped, start, "_cycle_end").select(
        *intervals.columns, hour_slot.alias("hour_slot")
    )
    candidates = merge_join(
        events.withColumn("hour_slot", hour_slot), exploded, [*on, "hour_slot"]
    )
    return candidates.filter(in_range).drop("hour_slot")


def has_long_span(
    intervals: DataFrame, start: str = "icu_intime", end: str = "icu_outtime"
) -> bool:
    """Return whether any interval exceeds a year, and so has too many hours to process in one task."""
    return not intervals.filter(F.col(end) - F.col(start) > _LONG_SPAN).isEmpty()


def index_by_day(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each interval into one row per ``day_slot`` it covers. Slots wrap around, capping rows per interval."""
    first_day = F.unix_date(F.col(start).cast("date"))
    last_day = F.unix_date(F.col(end).cast("date"))
    days = F.explode(
        F.sequence(first_day, F.least(last_day, first_day + (_NUM_DAY_SLOTS - 1)))
    )
    return intervals.withColumn("day_slot", days).withColumn(
        "day_slot", F.pmod("day_slot", _NUM_DAY_SLOTS)
    )


def expand_to_hours(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each interval into one row per clock ``hour``, including the hours of both ``start`` and ``end``.

    Rows are dropped if either bound is null or ``end`` falls in an earlier hour than ``start``.
    """
    chunk, max_step = F.col("_chunk"), F.col("_last")
    return (
        intervals.withColumns(
            {
                "_first": floor_hour(start),
                "_last": to_hour_index(end) - to_hour_index(start),
            }
        )
        .withColumn(
            "_chunk",
            F.explode(
                F.when(
                    max_step >= 0, F.sequence(F.lit(0), max_step, F.lit(_CHUNK_HOURS))
                )
            ),
        )
        .withColumn(
            "_step",
            F.explode(F.sequence(chunk, F.least(chunk + (_CHUNK_HOURS - 1), max_step))),
        )
        .withColumn("hour", F.col("_first") + F.col("_step") * timedelta(hours=1))
        .drop("_first", "_last", "_chunk", "_step")
    )


def merge_intervals(
    intervals: DataFrame,
    by: Sequence[str],
    start: str,
    end: str,
    *extra_aggs: Column,
    max_gap_hours: float,
) -> DataFrame:
    """Merge intervals into runs, returning the ``by`` keys, earliest ``start``, latest ``end`` and ``extra_aggs``.

    An interval extends a run if it starts at most ``max_gap_hours`` after the latest preceding end. Each
    ``by`` group is sorted in a single task, so pre-aggregate raw events to about one interval per hour.
    """
    group_window = Window.partitionBy(*by).orderBy(start)
    prev_max_end = F.max(end).over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_opens_run", F.col(start) > prev_max_end + timedelta(hours=max_gap_hours)
        )
        .withColumn("_run", F.count_if("_opens_run").over(group_window))
        .groupBy(*by, "_run")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *extra_aggs)
        .drop("_run")
    )
