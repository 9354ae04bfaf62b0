"""Column expressions that Spark lacks: wall-clock arithmetic, exact percentages and measurement comparison.

``date_trunc`` and ``timestamp_diff`` first convert a ``timestamp_ntz`` to a zoned timestamp, which shifts any time that
falls in a daylight-saving gap. Interval arithmetic does not, so the time functions here use it and are independent of
the session time zone. Timestamps are passed as column names.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute tolerance for comparing measurements; smaller differences are floating-point noise.
TOLERANCE = 1e-9

# Predates all data, so intervals from it are positive and truncation rounds down.
_ORIGIN = "0001-01-01 00:00:00"

# Hour index (see `to_hour_index`) of the Unix epoch.
HOURS_BEFORE_1970 = 719_162 * 24


def floor_hour(time_col: str) -> Column:
    """Truncate ``time_col`` to the start of the hour."""
    origin = F.lit(_ORIGIN).cast("timestamp_ntz")
    return origin + (F.col(time_col) - origin).cast("interval hour")


def to_hour_index(time_col: str) -> Column:
    """Convert ``time_col`` to the number of whole hours since the start of year 1."""
    return (
        (F.col(time_col) - F.lit(_ORIGIN).cast("timestamp_ntz"))
        .cast("interval hour")
        .cast("bigint")
    )


def from_hour_index(hour_index: Column) -> Column:
    """Convert an index from ``to_hour_index`` back to the timestamp at the start of that hour."""
    return F.lit(_ORIGIN).cast("timestamp_ntz") + hour_index * timedelta(hours=1)


def hours_between(start: str, end: str) -> Column:
    """Return ``end - start`` in fractional hours."""
    return (F.col(end) - F.col(start)).cast("decimal(18, 6)").cast("double") / 3600


def minutes_between(start: str, end: str) -> Column:
    """Return ``end - start`` in fractional minutes."""
    return (F.col(end) - F.col(start)).cast("decimal(18, 6)").cast("double") / 60


def percent(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` for two counts, rounded half up to two decimals, or null if ``total`` is 0.

    Rounding uses integer division, so a tie such as 201 / 20000 is not affected by floating-point error.
    """
    return F.when(
        total > 0, F.call_function("div", count * 20_000 + total, total * 2) / 100
    )


def differs(left: str, right: str) -> Column:
    """Check whether two double columns differ by more than ``TOLERANCE``, or exactly one of them is null."""
    is_close = F.abs(F.col(left) - F.col(right)) <= TOLERANCE
    return ~(F.col(left).eqNullSafe(F.col(right)) | is_close.eqNullSafe(True))


def join_sorted_names(names: Column | str) -> Column:
    """Sort an array of names by code point and join them with '; '. Return null for an empty array."""
    return F.when(F.size(names) > 0, F.array_join(F.sort_array(names), "; "))
