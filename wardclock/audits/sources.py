"""Data quality audits of the source tables: referential integrity, invalid timestamps, duplicates and item profiles.

The two event tables are aggregated separately and then unioned, so Spark does not have to hash the table name
for every row.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardclock.catalogue import CHART, LAB, load_catalogue
from wardclock.operators.joins import index_by_day
from wardclock.sources.tables import Location, read_source

ITEM_KEYS = ["table_name", "itemid"]

# A quantile sketch with this accuracy has a relative rank error of at most 1/1000.
_QUANTILE_ACCURACY = 1000
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def source_integrity_audit(spark: SparkSession, folder: Location) -> DataFrame:
    """Count violations of the twelve integrity constraints that the extraction assumes of its sources.

    Event tables are pre-aggregated by key before joining their parent table, so a hot or null key cannot cause skew.
    """
    icustays = read_source(spark, folder, "icustays")
    patients = read_source(spark, folder, "patients")
    admissions = read_source(spark, folder, "admissions")
    chartevents = read_source(spark, folder, "chartevents")
    labevents = read_source(spark, folder, "labevents")
    antibiotic = read_source(spark, folder, "antibiotic")
    sepsis3 = read_source(spark, folder, "sepsis3")

    stay_keys = icustays.select("stay_id", F.lit(True).alias("has_stay"))
    admission_keys = admissions.select(
        "hadm_id",
        F.col("subject_id").alias("owner"),
        F.lit(True).alias("has_admission"),
    )
    stays = (
        icustays.withColumn("rows", F.lit(1))
        .join(
            patients.select("subject_id", F.lit(True).alias("has_patient")),
            "subject_id",
            "left",
        )
        .join(admission_keys, "hadm_id", "left")
        .join(
            find_overlapping_stays(icustays).withColumn("overlaps", F.lit(True)),
            "stay_id",
            "left",
        )
    )
    chart_counts = (
        chartevents.groupBy("stay_id", "charttime", "itemid", "valuenum")
        .count()
        .groupBy("stay_id")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("distinct_rows"))
        .join(stay_keys, "stay_id", "left")
    )
    lab_counts = (
        labevents.groupBy("hadm_id", "subject_id")
        .agg(F.count("*").alias("rows"))
        .join(admission_keys, "hadm_id", "left")
    )
    order_counts = (
        antibiotic.groupBy("stay_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("stoptime") < F.col("starttime")).alias("inverted"),
        )
        .join(stay_keys, "stay_id", "left")
    )
    onsets = sepsis3.withColumn("rows", F.lit(1)).join(stay_keys, "stay_id", "left")

    row_count = F.col("rows")
    intime = F.col("intime")
    outtime = F.col("outtime")
    without_stay = F.when(F.col("has_stay").isNull(), row_count)
    without_admission = F.when(F.col("has_admission").isNull(), row_count)
    stay_violations = {
        "stay_without_patient": F.when(F.col("has_patient").isNull(), row_count),
        "stay_without_admission": without_admission,
        "stay_time_missing": F.when(intime.isNull() | outtime.isNull(), row_count),
        "stay_inverted": F.when(outtime < intime, row_count),
        "stay_overlap": F.when(F.col("overlaps"), row_count),
    }
    wrong_patient = F.when(F.col("subject_id") != F.col("owner"), row_count)
    check_results = [
        count_violations(stays, stay_violations),
        count_violations(
            chart_counts,
            {
                "chart_without_stay": without_stay,
                "chart_repeat": row_count - F.col("distinct_rows"),
            },
        ),
        count_violations(
            lab_counts,
            {"lab_unlinked": without_admission, "lab_wrong_patient": wrong_patient},
        ),
        count_violations(
            order_counts,
            {"order_without_stay": without_stay, "order_inverted": F.col("inverted")},
        ),
        count_violations(onsets, {"onset_without_stay": without_stay}),
    ]
    return reduce(DataFrame.union, check_results)


def find_overlapping_stays(stays: DataFrame) -> DataFrame:
    """Return the ids of stays that overlap another stay of the same admission, endpoints included.

    Overlapping stays always share a day, so the window is partitioned by admission and day. Ordered by ``intime``,
    a stay overlaps if and only if an earlier one ends at or after its start, or the next starts at or before its end.
    """
    stay_days = index_by_day(
        stays.filter(F.col("intime") <= F.col("outtime")), "intime", "outtime"
    )
    day_window = Window.partitionBy("hadm_id", "day_slot").orderBy("intime", "stay_id")
    overlaps_earlier = F.max("outtime").over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    ) >= F.col("intime")
    overlaps_next = F.lead("intime").over(day_window) <= F.col("outtime")
    return (
        stay_days.withColumn("shared", overlaps_earlier | overlaps_next)
        .filter(F.col("shared"))
        .select("stay_id")
        .distinct()
    )


def count_violations(
    group_counts: DataFrame, violations: Mapping[str, Column]
) -> DataFrame:
    """Return one summary row per check, even for empty input. Each input row represents ``rows`` source rows."""
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("checked_rows"),
            F.coalesce(F.sum(count), F.lit(0)).alias("violations"),
        )
        for name, count in violations.items()
    ]
    return group_counts.agg(F.array(checks).alias("checks")).select(F.inline("checks"))


def item_unit_inventory(spark: SparkSession, folder: Location) -> DataFrame:
    """List the items and units in use, to identify unmapped items and unexpected units."""

    def normalize_unit(unit_col: str) -> Column:
        return F.when(F.trim(unit_col) != "", F.lower(F.trim(unit_col))).otherwise(
            "(none)"
        )

    chart_counts, lab_counts = (
        read_source(spark, folder, table)
        .groupBy(
            F.lit(table).alias("table_name"),
            "itemid",
            normalize_unit("valueuom").alias("unit_text"),
            "subject_id",
        )
        .agg(F.count("*").alias("row_count"), F.count("valuenum").alias("numeric_rows"))
        for table in (CHART, LAB)
    )
    inventory = (
        chart_counts.union(lab_counts)
        .groupBy(*ITEM_KEYS, "unit_text")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("numeric_rows").alias("numeric_rows"),
            F.count("subject_id").alias("patient_count"),
        )
    )
    item_dictionary = read_source(spark, folder, "item_dictionary").select(
        "itemid", "item_label", normalize_unit("unitname").alias("expected")
    )
    rules = (
        load_catalogue(spark, folder)
        .to_frame(spark)
        .withColumnRenamed("linksto", "table_name")
    )
    return (
        inventory.join(item_dictionary, "itemid", "left")
        .join(F.broadcast(rules), ITEM_KEYS, "left")
        .withColumn("expected_unit", F.col("unit_text") == F.col("expected"))
        .select(*inventory.columns, "item_label", "feature", "expected_unit")
    )


def approx_item_quantiles(
    spark: SparkSession,
    folder: Location,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles of every item's finite raw values in one pass, with a mergeable sketch per item."""
    estimates = F.percentile_approx(
        "valuenum", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    chart_quantiles, lab_quantiles = (
        read_source(spark, folder, table)
        .filter(F.abs("valuenum") < float("inf"))
        .groupBy(F.lit(table).alias("table_name"), "itemid")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        for table in (CHART, LAB)
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("pct", "estimate")
    return (
        chart_quantiles.union(lab_quantiles)
        .select("*", by_percentile)
        .select(*ITEM_KEYS, "pct", "value_count", "estimate")
    )


def approx_distinct_patients(spark: SparkSession, folder: Location) -> DataFrame:
    """Estimate distinct patients per item and year, and merge the yearly HLL sketches for an overall count."""
    chart_sketches, lab_sketches = (
        read_source(spark, folder, table)
        .filter(F.col("charttime").isNotNull())
        .groupBy(
            F.lit(table).alias("table_name"),
            "itemid",
            F.year("charttime").alias("year"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("subject_id", _SKETCH_BITS).alias("patients"),
        )
        for table in (CHART, LAB)
    )
    return (
        chart_sketches.union(lab_sketches)
        .withColumn(
            "chart_year", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
        )
        .groupBy(*ITEM_KEYS, "chart_year")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias(
                "patient_estimate"
            ),
        )
    )
