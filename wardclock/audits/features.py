"""Audits of the hourly features: catalogue rules, measurement timing, drift and dataset integrity."""

from collections import Counter
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardclock.audits.sources import count_violations
from wardclock.catalogue import CHART, FEATURES, LAB, FeatureCatalogue, load_catalogue
from wardclock.functions import TOLERANCE, differs, floor_hour, minutes_between
from wardclock.operators.distributions import (
    CELL_KEYS,
    STAY_HOUR,
    count_values,
    describe,
    hourly_medians,
    median_contribution,
)
from wardclock.operators.partitions import spread, repartition_if_large
from wardclock.plans.extraction import (
    COHORT_COLUMN_RENAMES,
    STAY_COLUMNS,
    chart_readings,
    icu_cohort,
    lab_readings,
    sepsis_dataset,
    vitals_pressure,
)
from wardclock.sources.tables import Location, read_source
from wardclock.storage.workspace import new_folder


def pressure_mapping_audit(spark: SparkSession, folder: Location) -> DataFrame:
    """Check whether the feature rules swap mean and diastolic pressure.

    With the correct mapping, diastolic <= mean <= systolic, and the mean is close to its standard estimate.
    """

    def score_mapping(name: str, mean: Column, diastolic: Column) -> Column:
        estimate = (F.col("sbp") + 2 * diastolic) / 3
        return F.struct(
            F.lit(name).alias("mapping"),
            F.count(mean - estimate).alias("complete_hours"),
            F.count_if(mean.between(diastolic, F.col("sbp"))).alias("ordered_hours"),
            F.avg(F.abs(mean - estimate)).alias("mean_formula_error"),
            F.count_if(mean.isNull() & estimate.isNotNull()).alias("fillable_hours"),
        )

    mappings = F.array(
        score_mapping("as_given", F.col("map"), F.col("dbp")),
        score_mapping("exchanged", F.col("dbp"), F.col("map")),
    )
    return (
        vitals_pressure(spark, folder)
        .agg(mappings.alias("mappings"))
        .select(F.inline("mappings"))
    )


def synonym_item_agreement(spark: SparkSession, folder: Location) -> DataFrame:
    """Compare the two items of a pooled feature, such as line and cuff pressure, in the hours that have both."""
    cohort = icu_cohort(spark, folder)
    catalogue = load_catalogue(spark, folder)
    items_per_feature = Counter(rule.feature for rule in catalogue.rules)
    pooled_catalogue = catalogue.for_features(
        *(name for name, count in items_per_feature.items() if count == 2)
    )
    stays = read_source(spark, folder, "icustays").withColumnsRenamed(
        COHORT_COLUMN_RENAMES
    )
    readings = chart_readings(
        read_source(spark, folder, "chartevents"), cohort, pooled_catalogue
    )
    lab_results = lab_readings(
        read_source(spark, folder, "labevents"), stays, pooled_catalogue
    )

    difference = F.max_by("median_value", "itemid") - F.min_by("median_value", "itemid")
    chart_diffs, lab_diffs = (
        hourly_medians(events.filter(F.col("value").isNotNull()), "itemid")
        .groupBy(CELL_KEYS)
        .agg(F.when(F.count("*") == 2, difference).alias("difference"))
        for events in (readings, lab_results)
    )
    agreement = (
        chart_diffs.union(lab_diffs)
        .groupBy("feature")
        .agg(
            F.count("difference").alias("paired_hours"),
            F.avg("difference").alias("mean_difference"),
            F.avg(F.abs("difference")).alias("mean_abs_difference"),
            F.stddev_samp("difference").alias("sd_difference"),
        )
    )
    rules = pooled_catalogue.to_frame(spark)
    item_pairs = rules.groupBy("feature").agg(
        F.min("itemid").alias("item_a"), F.max("itemid").alias("item_b")
    )
    return item_pairs.join(agreement, "feature", "left").fillna(0, ["paired_hours"])


def plausible_range_refit(spark: SparkSession, folder: Location) -> DataFrame:
    """Estimate each item's range by iterative sigma clipping and compare it with the catalogue's valid range."""
    catalogue = load_catalogue(spark, folder)
    path = new_folder(spark, "item-values")
    value, count = F.col("valuenum"), F.col("count")
    chart_counts, lab_counts = (
        read_source(spark, folder, table)
        .filter(
            F.col("itemid").isin(catalogue.for_table(table).itemids)
            & (F.abs(value) < float("inf"))
        )
        .groupBy("itemid", "valuenum")
        .count()
        for table in (CHART, LAB)
    )
    chart_counts.union(lab_counts).write.parquet(path)
    counts = spark.read.parquet(path)

    is_inlier = value.between(F.col("low"), F.col("high"))
    is_plausible = value.between(F.col("valid_low"), F.col("valid_high"))
    return (
        counts.join(F.broadcast(compute_sigma_clip_bounds(counts)), "itemid")
        .join(F.broadcast(catalogue.to_frame(spark)), "itemid")
        .groupBy("itemid", "feature")
        .agg(
            F.sum(count).alias("value_count"),
            F.sum(F.when(is_inlier, count).otherwise(0)).alias("kept_count"),
            F.max("dropping_passes").alias("dropping_rounds"),
            F.min(F.when(is_inlier, value)).alias("kept_low"),
            F.max(F.when(is_inlier, value)).alias("kept_high"),
            F.sum(F.when(is_inlier & ~is_plausible, count).otherwise(0)).alias(
                "kept_but_masked"
            ),
            F.sum(F.when(~is_inlier & is_plausible, count).otherwise(0)).alias(
                "dropped_but_valid"
            ),
        )
    )


def compute_sigma_clip_bounds(
    counts: DataFrame, num_stddevs: float = 4, max_iterations: int = 10
) -> DataFrame:
    """Compute each item's ``low`` and ``high`` bounds by iterative sigma clipping around the mean.

    ``counts`` has a ``count`` per catalogue item and distinct ``valuenum``, so no iteration scans raw events. The
    inliers always form an interval, so the state is one row per item and is bounded by the catalogue size.
    Moments are taken about the median for numerical stability, however extreme the dropped outliers were.
    """
    spark = counts.sparkSession
    values = counts.withColumnRenamed("valuenum", "value")
    bounds = describe(values, ["itemid"], weight=F.col("count"), median=0.5).select(
        "itemid",
        "median",
        F.col("min_value").alias("low"),
        F.col("max_value").alias("high"),
        F.lit(0).alias("dropping_passes"),
    )
    count = F.col("count")
    offset = F.col("valuenum") - F.col("median")
    mean_offset = F.sum(count * offset) / F.sum(count)
    variance = F.greatest(
        F.sum(count * offset * offset) / F.sum(count) - mean_offset * mean_offset,
        F.lit(0.0),
    )
    mean = F.col("median") + mean_offset
    max_deviation = num_stddevs * F.sqrt(variance) + TOLERANCE
    has_outliers = (F.min("valuenum") < mean - max_deviation) | (
        F.max("valuenum") > mean + max_deviation
    )
    next_bounds = [
        F.greatest(F.min("valuenum"), mean - max_deviation).alias("low"),
        F.least(F.max("valuenum"), mean + max_deviation).alias("high"),
        (F.max("dropping_passes") + has_outliers.cast("int")).alias("dropping_passes"),
        has_outliers.alias("dropping"),
    ]
    work_dir = new_folder(spark, "limits")
    for iteration in range(max_iterations):
        inliers = counts.join(F.broadcast(bounds), "itemid").filter(
            F.col("valuenum").between(F.col("low"), F.col("high"))
        )
        inliers.groupBy("itemid", "median").agg(*next_bounds).write.parquet(
            f"{work_dir}/{iteration}"
        )
        bounds = spark.read.parquet(f"{work_dir}/{iteration}")
        if bounds.filter(F.col("dropping")).isEmpty():
            break
    return bounds


def measurement_gaps(spark: SparkSession, folder: Location) -> DataFrame:
    """Summarise the time between consecutive readings per feature, to check whether an hourly grain is suitable."""
    cohort = icu_cohort(spark, folder)
    catalogue = load_catalogue(spark, folder)
    path = new_folder(spark, "gaps")
    stays = read_source(spark, folder, "icustays").withColumnsRenamed(
        COHORT_COLUMN_RENAMES
    )
    readings = chart_readings(
        read_source(spark, folder, "chartevents"), cohort, catalogue
    )
    lab_results = lab_readings(
        read_source(spark, folder, "labevents"), stays, catalogue
    )
    (
        gaps_between_readings(readings)
        .union(gaps_between_readings(lab_results))
        .withColumnRenamed("minutes", "value")
        .groupingSets(
            [("feature", "value"), ("feature", "stay_id")],
            "feature",
            "value",
            "stay_id",
        )
        .agg(F.sum("gaps").alias("gaps"))
        .write.parquet(path)
    )
    gap_counts = spark.read.parquet(path)

    feature_counts = gap_counts.groupBy("feature").agg(
        F.count("stay_id").alias("stay_count"),
        F.sum(F.when(F.col("value") > 60, F.col("gaps")).otherwise(0)).alias(
            "gaps_over_hour"
        ),
    )
    gap_stats = describe(
        gap_counts,
        ["feature"],
        weight=F.col("gaps"),
        median_minutes=0.5,
        p90_minutes=0.9,
    )
    return gap_stats.join(feature_counts, "feature").select(
        "feature",
        F.col("value_count").alias("gap_count"),
        "stay_count",
        "median_minutes",
        "p90_minutes",
        F.col("max_value").alias("max_minutes"),
        "gaps_over_hour",
    )


def gaps_between_readings(readings: DataFrame) -> DataFrame:
    """Count the ``gaps`` between distinct timestamps of valid readings, by stay, feature and length in ``minutes``.

    Readings are shuffled once, by stay and hour, so a dense stay is never sorted in one task. Each hour is aggregated
    to one row with a histogram of its gaps, which stays small because they sum to under an hour. Gaps that cross
    hours are computed from the first and last timestamps in those rows.
    """
    hourly_gaps = (
        spread(readings.filter(F.col("value").isNotNull()), *STAY_HOUR)
        .withColumn(
            "previous",
            F.lag("charttime").over(Window.partitionBy(CELL_KEYS).orderBy("charttime")),
        )
        .groupBy(*CELL_KEYS, minutes_between("previous", "charttime").alias("minutes"))
        .agg(
            F.count("*").alias("gaps"),
            F.min("charttime").alias("first"),
            F.max("charttime").alias("last"),
        )
        .groupBy(CELL_KEYS)
        .agg(
            F.collect_list(
                F.when(F.col("minutes") > 0, F.struct("minutes", "gaps"))
            ).alias("tally"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    cross_hour_gap = F.struct(
        minutes_between("previous", "first").alias("minutes"), F.lit(1).alias("gaps")
    )
    return (
        repartition_if_large(hourly_gaps, "stay_id", "feature")
        .withColumn(
            "previous",
            F.lag("last").over(
                Window.partitionBy("stay_id", "feature").orderBy("hour")
            ),
        )
        .select(
            "stay_id", "feature", F.inline(F.concat("tally", F.array(cross_hour_gap)))
        )
        .filter(F.col("minutes").isNotNull())
    )


def late_result_leakage(spark: SparkSession, folder: Location) -> DataFrame:
    """Count, per feature, the hourly values that were unknown or different when their hour ended.

    These values depend on late-arriving data, so they leak information that a model would not have at prediction time.
    """
    cohort = icu_cohort(spark, folder)
    catalogue = load_catalogue(spark, folder)
    stays = read_source(spark, folder, "icustays").withColumnsRenamed(
        COHORT_COLUMN_RENAMES
    )
    readings = chart_readings(
        read_source(spark, folder, "chartevents"), cohort, catalogue
    )
    lab_results = lab_readings(
        read_source(spark, folder, "labevents"), stays, catalogue
    )

    # Per stay, hour and feature: the median of all valid readings, and of those stored before the hour ended.
    on_time_count = F.count_if(F.col("storetime") < F.col("hour") + timedelta(hours=1))
    chart_medians, lab_medians = (
        count_values(
            events.filter(F.col("value").isNotNull()),
            CELL_KEYS,
            on_time_count.alias("on_time"),
        )
        .withColumns(
            {
                "final": median_contribution(CELL_KEYS),
                "known": median_contribution(CELL_KEYS, weight="on_time"),
            }
        )
        .groupBy(CELL_KEYS)
        .agg(
            F.sum("final").alias("final"),
            F.sum("known").alias("known"),
            F.sum(F.col("valid_readings") - F.col("on_time")).alias("late_readings"),
        )
        for events in (readings, lab_results)
    )
    return (
        chart_medians.union(lab_medians)
        .groupBy("feature")
        .agg(
            F.count("*").alias("cell_count"),
            F.count_if(F.col("known").isNull()).alias("unknown_cells"),
            F.count_if(F.col("known").isNotNull() & differs("known", "final")).alias(
                "revised_cells"
            ),
            F.count_if(~differs("known", "final")).alias("settled_cells"),
            F.sum("late_readings").alias("late_readings"),
        )
    )


def feature_drift(
    spark: SparkSession, folder: Location, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Track each feature's coverage and mean by quarter, to detect a retired item id or a change of unit.

    ``coverage_ratio`` is the quarter's coverage divided by the overall coverage. ``mean_shift`` is the quarter's mean
    minus the overall mean, in overall standard deviations; it is null for a constant feature.
    """
    quarterly_stats = (
        sepsis_dataset(spark, folder, features=features, with_antibiotics=False)
        .withColumn("quarter_start", F.trunc("hour", "quarter"))
        .unpivot("quarter_start", list(features), "feature", "value")
        .groupBy("feature", "quarter_start")
        .agg(
            F.count("*").alias("hour_count"),
            F.count("value").alias("value_count"),
            F.avg("value").alias("mean_value"),
            F.var_pop("value").alias("variance"),
        )
    )
    window = Window.partitionBy("feature")
    value_count = F.col("value_count")
    overall_coverage = F.sum(value_count).over(window) / F.sum("hour_count").over(
        window
    )
    overall_mean = F.try_divide(
        F.sum(value_count * F.col("mean_value")).over(window),
        F.sum(value_count).over(window),
    )
    sum_of_squares = F.sum(
        value_count * (F.col("variance") + F.col("shift") ** 2)
    ).over(window)
    overall_stddev = F.sqrt(
        F.try_divide(sum_of_squares, F.sum(value_count).over(window))
    )
    return quarterly_stats.withColumn(
        "shift", F.col("mean_value") - overall_mean
    ).select(
        "feature",
        "quarter_start",
        "hour_count",
        "value_count",
        F.try_divide(value_count / F.col("hour_count"), overall_coverage).alias(
            "coverage_ratio"
        ),
        "mean_value",
        F.when(overall_stddev > TOLERANCE, F.col("shift") / overall_stddev).alias(
            "mean_shift"
        ),
    )


def dataset_integrity_audit(spark: SparkSession, folder: Location) -> DataFrame:
    """Count violations of six dataset invariants that downstream users rely on. Every count should be 0."""
    catalogue = load_catalogue(spark, folder)
    return audit_dataset(sepsis_dataset(spark, folder, catalogue=catalogue), catalogue)


def audit_dataset(dataset: DataFrame, catalogue: FeatureCatalogue) -> DataFrame:
    """Return one row per invariant with its ``violations`` count, for any DataFrame with the dataset's schema.

    The checks detect errors caused by duplicate source keys, bad merges or mixed dataset versions.
    """
    stay_window = Window.partitionBy("stay_id").orderBy("hour", "sepsislabel")
    stay_attributes = F.struct(*STAY_COLUMNS)
    has_antibiotics = F.col("antibiotic_count") > 0
    is_implausible = F.lit(False)
    for name, (low, high) in catalogue.plausible_ranges().items():
        # Skip mean pressure: it may be estimated, and the valid range only applies to measured values.
        if name in dataset.columns and name != "map":
            is_implausible |= ~F.col(name).between(low - TOLERANCE, high + TOLERANCE)
    violation_conditions = {
        "repeated_hour": F.lag("hour").over(stay_window) == F.col("hour"),
        "hour_off_the_clock": F.col("hour").isNull()
        | (floor_hour("hour") != F.col("hour")),
        "label_falls": F.col("sepsislabel") < F.lag("sepsislabel").over(stay_window),
        "stay_facts_change": stay_attributes
        != F.lag(stay_attributes).over(stay_window),
        "exposure_inconsistent": (
            (has_antibiotics != F.col("antibiotics_used").isNotNull())
            | (has_antibiotics & (F.col("antibiotic_flag") == 0))
        ),
        "implausible_value": is_implausible,
    }
    flagged = dataset.withColumns({"rows": F.lit(1), **violation_conditions})
    return count_violations(
        flagged, {name: F.col(name).cast("int") for name in violation_conditions}
    )
