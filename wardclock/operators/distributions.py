"""Exact medians, ranks and quantiles, computed without collecting values into in-memory lists.

Rows are first aggregated into value counts, which reduces a high-frequency device feed to the device's resolution.

* For many small groups, such as one feature in one hour of a stay, the median is found in each group's sorted counts.
  That sort can spill to disk. For large inputs, the hourly panel sorts the raw readings instead.
* For groups too large for one task, such as all values of a feature, values are bucketed into narrow bands. Each band
  is ranked independently, and only a group's per-band totals are shuffled to a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardclock.operators.partitions import estimate_num_partitions
from wardclock.storage.workspace import new_folder

STAY_HOUR = ["stay_id", "hour"]
CELL_KEYS = [*STAY_HOUR, "feature"]

# A band spans 1/4096 on the natural log scale, about 0.02 % of its values' magnitude.
_BANDS_PER_LOG_UNIT = 4096
# Added to the logarithm to keep it positive down to the smallest double.
_LOG_OFFSET = 746


def count_values(
    readings: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group and distinct ``value``, with its ``valid_readings`` count and any ``extra_aggs``.

    ``keys`` must include the stay and hour, which the result is partitioned by. Each row counts once unless a
    ``weight`` column is given.

    Large inputs are repartitioned before aggregating. Most of their values occur once per hour, so map-side aggregation
    would hold an entire input split in memory without reducing the shuffle.
    """
    valid_count = (
        F.sum(F.nvl2("value", weight, F.lit(0))) if weight else F.count("value")
    )
    num_partitions = estimate_num_partitions(readings)
    partitioned = (
        readings.repartition(num_partitions, *STAY_HOUR) if num_partitions else readings
    )
    counts = partitioned.groupBy(*keys, "value").agg(
        valid_count.alias("valid_readings"), *extra_aggs
    )
    return counts if num_partitions else counts.repartition(*STAY_HOUR)


def median_contribution(keys: Sequence[str], weight: str = "valid_readings") -> Column:
    """Return an expression over value counts that sums to each group's median.

    A row contributes its full value if the midpoint falls within its readings, half if on their boundary, else null.
    """
    value_window = Window.partitionBy(*keys).orderBy("value")
    running_count = F.sum(weight).over(
        value_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = F.sum(weight).over(
        value_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    count, value = F.col(weight), F.col("value")
    midpoint_distance = F.abs(2 * running_count - count - total_count)
    return F.when(midpoint_distance < count, value).when(
        (midpoint_distance == count) & (count > 0), value / 2
    )


def hourly_medians(readings: DataFrame, *split_by: str) -> DataFrame:
    """Compute the count, median and range of readings per stay, hour, feature and any ``split_by`` columns.

    Groups whose readings are all masked are kept, with a null median.
    """
    keys = [*CELL_KEYS, *split_by]
    return (
        count_values(readings, keys, F.count("*").alias("readings"))
        .withColumn("part", median_contribution(keys))
        .groupBy(keys)
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("valid_readings").alias("valid_readings"),
            F.sum("part").alias("median_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def hourly_panel(
    readings: DataFrame,
    features: Sequence[str],
    joined_on: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Pivot readings to one row per observed stay and hour, with a median column for each of ``features``.

    Readings of other features still produce a row for their hour, but their values are dropped early. ``joined_on``
    lists stay columns that an upstream join may have partitioned by, so that counting can avoid another shuffle.
    ``weight`` names a column holding the number of readings each row represents.
    """
    if not features:
        return readings.select(STAY_HOUR).distinct()
    # Grouping and sorting by feature position (0 if not requested) is faster than by name.
    keys = [*STAY_HOUR, "position"]
    indexed = readings.withColumn(
        "position", F.array_position(F.lit(list(features)), F.col("feature"))
    )
    indexed = indexed.withColumn("value", F.when(F.col("position") > 0, F.col("value")))
    # Conditional sums keep one aggregation buffer per hour, whereas pivot() would first group by feature too.
    contributions = {
        name: F.when(F.col("position") == i, F.col("part"))
        for i, name in enumerate(features, 1)
    }
    if not weight and (num_partitions := estimate_num_partitions(indexed)):
        # After the shuffle, counting values would build two hash tables and barely reduce the sort input.
        counts = indexed.repartition(num_partitions, *STAY_HOUR)
        counts = counts.withColumn(
            "valid_readings", F.col("value").isNotNull().cast("int")
        )
    else:
        counts = count_values(indexed, [*keys, *joined_on], weight=weight)
    return (
        counts.withColumn("part", median_contribution(keys))
        .groupBy(STAY_HOUR)
        .agg(
            *(
                F.sum(contribution).alias(name)
                for name, contribution in contributions.items()
            )
        )
    )


def with_running_totals(
    counts: DataFrame, by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add running totals and group totals to a table with one row per ``by`` group and non-null ``value``.

    For each of ``sum_cols``, ``<column>_through`` is the cumulative sum up to and including the current value, and
    ``<column>_total`` is the sum over the whole group.
    """
    spark = counts.sparkSession
    path = new_folder(spark, "value-counts")
    counts.write.parquet(path)
    magnitude = F.floor((F.log(F.abs("value")) + _LOG_OFFSET) * _BANDS_PER_LOG_UNIT)
    band = F.coalesce(F.signum("value").cast("bigint") * magnitude, F.lit(0))
    banded = spark.read.parquet(path).withColumn(
        "_band", F.struct(*by, band.alias("number"))
    )

    running_frame = (Window.unboundedPreceding, Window.currentRow)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    group_window = Window.partitionBy(*(f"_band.{key}" for key in by)).orderBy(
        "_band.number"
    )
    band_window = (
        Window.partitionBy("_band").orderBy("value").rowsBetween(*running_frame)
    )
    offsets = (
        banded.groupBy("_band")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            "_band",
            *(
                F.sum(name)
                .over(group_window.rowsBetween(*full_frame))
                .alias(f"{name}_total")
                for name in sum_cols
            ),
            *(
                (
                    F.sum(name).over(group_window.rowsBetween(*running_frame))
                    - F.col(name)
                ).alias(f"_{name}_below")
                for name in sum_cols
            ),
        )
    )
    running_totals = {
        f"{name}_through": F.col(f"_{name}_below") + F.sum(name).over(band_window)
        for name in sum_cols
    }
    offset_cols = [f"_{name}_below" for name in sum_cols]
    return (
        banded.join(offsets, "_band")
        .withColumns(running_totals)
        .drop("_band", *offset_cols)
    )


def describe(
    df: DataFrame,
    by: Sequence[str],
    *,
    weight: Column | None = None,
    **quantiles: float,
) -> DataFrame:
    """Compute exact summary statistics of the ``value`` column per ``by`` group, ignoring nulls.

    Returns ``value_count``, ``mean_value``, ``sd_value`` (sample standard deviation), ``min_value``, ``max_value`` and
    one column per keyword in ``quantiles``, linearly interpolated between adjacent values. ``weight`` is an optional
    frequency weight; by default each row counts once.
    """
    value, frequency = F.col("value"), F.col("copies")

    def compute_quantile(probability: float) -> Column:
        position = (F.col("copies_total") - 1) * float(probability)
        lower = F.min(F.when(F.col("copies_through") > F.floor(position), value))
        upper = F.min(F.when(F.col("copies_through") > F.ceil(position), value))
        fraction = F.max(position % 1)
        return F.when(lower == upper, lower).otherwise(
            (1 - fraction) * lower + fraction * upper
        )

    counts = (
        df.filter(value.isNotNull())
        .groupBy(*by, "value")
        .agg((F.count("*") if weight is None else F.sum(weight)).alias("copies"))
        .withColumn("mass", frequency * value)
    )
    total_count = F.sum(frequency)
    sum_of_squares = F.sum(
        frequency * (value - F.col("mass_total") / F.col("copies_total")) ** 2
    )
    return (
        with_running_totals(counts, by, ["copies", "mass"])
        .groupBy(*by)
        .agg(
            total_count.alias("value_count"),
            (F.sum("mass") / total_count).alias("mean_value"),
            F.sqrt(F.try_divide(sum_of_squares, total_count - 1)).alias("sd_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(
                compute_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
        )
    )
