"""An as-of join with unbounded lookback that distributes skewed keys across tasks.

Data is partitioned into time blocks. Within a block, input and history rows are sorted together and forward-filled.
Values propagate between blocks through carry-over rows, computed from one aggregated row per block. This avoids joining
each input row to its full history.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardclock.functions import to_hour_index
from wardclock.operators.partitions import repartition_if_large


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    by: Sequence[str],
    time_col: str = "charttime",
    *,
    strictly_before: bool = False,
    max_age: timedelta | None = None,
    block_hours: int = 6,
) -> DataFrame:
    """Add the latest value of each ``history`` value column to ``df``, matching on ``by`` as of each row's timestamp.

    Columns are filled independently, ignoring nulls, and ``<column>_time`` holds the matched value's timestamp. Ties go
    to the largest value. Both columns are null if there is no match, or none within ``max_age``. Null keys and
    timestamps never match, and all input rows are kept. ``history`` is scanned twice, so pass a materialised table.
    """
    value_cols = [name for name in history.columns if name not in (*by, time_col)]
    event_time = F.col(time_col)
    if conflicting_cols := set(df.columns) & {
        *value_cols,
        *(f"{name}_time" for name in value_cols),
    }:
        raise ValueError(
            f"the rows already have the columns {sorted(conflicting_cols)}"
        )
    block = F.floor(to_hour_index(time_col) / block_hours).alias("_block")
    timestamped_cols = [
        F.when(F.col(name).isNotNull(), F.struct(time_col, name)).alias(name)
        for name in value_cols
    ]
    values = history.dropna(subset=[*by, time_col]).select(
        *by, block, time_col, *timestamped_cols
    )
    # Salt rows with a null key or timestamp into separate blocks so that null does not become a hot key.
    can_match = ~F.array_contains(
        F.array(*(F.col(key).isNull() for key in (*by, time_col))), True
    )
    probe_block = F.when(can_match, block).otherwise(
        -1 - F.pmod(F.xxhash64(*df.columns), F.lit(1024))
    )
    probes = df.select(
        *by, probe_block.alias("_block"), time_col, F.struct("*").alias("_row")
    )

    prior_blocks_window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    requested_blocks = probes.select(*by, "_block", F.lit(True).alias("_is_asked"))
    carryover = (
        repartition_if_large(
            values.unionByName(requested_blocks, allowMissingColumns=True),
            *by,
            "_block",
        )
        .groupBy(*by, "_block")
        .agg(
            F.bool_or("_is_asked").alias("_is_asked"),
            *(F.max(name).alias(name) for name in value_cols),
        )
        .withColumns(
            {name: F.max(name).over(prior_blocks_window) for name in value_cols}
        )
        .filter(F.col("_is_asked"))
        .drop("_is_asked")
    )

    # Carry-over rows have a null timestamp, so they sort first in their block.
    is_probe = F.col("_row").isNotNull()
    block_window = Window.partitionBy(*by, "_block").orderBy(
        time_col, ~is_probe if strictly_before else is_probe
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matched_cols = []
    for name in value_cols:
        latest = (
            F.col(name)
            if max_age is None
            else F.when(F.col(name)[time_col] >= event_time - max_age, F.col(name))
        )
        matched_cols += [
            latest[name].alias(name),
            latest[time_col].alias(f"{name}_time"),
        ]
    combined = probes.unionByName(values, allowMissingColumns=True).unionByName(
        carryover, allowMissingColumns=True
    )
    return (
        repartition_if_large(combined, *by, "_block")
        .withColumns({name: F.max(name).over(running_window) for name in value_cols})
        .filter(is_probe)
        .select("_row.*", *matched_cols)
    )
