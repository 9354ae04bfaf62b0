"""Antibiotic usage analyses: time to treatment, duration, regimen changes and frequent combinations."""

import math
from datetime import timedelta

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardclock.functions import to_hour_index, hours_between, join_sorted_names
from wardclock.operators.distributions import STAY_HOUR
from wardclock.operators.joins import merge_intervals
from wardclock.plans.extraction import (
    accept_onsets,
    align_hours,
    hourly_regimens,
    icu_cohort,
    select_valid_orders,
)
from wardclock.sources.tables import Location, read_source
from wardclock.storage.workspace import new_folder


def time_to_antibiotics(spark: SparkSession, folder: Location) -> DataFrame:
    """Return whether an antibiotic order was already active at each onset, and the delay until the next order."""
    cohort = icu_cohort(spark, folder)
    onsets = accept_onsets(read_source(spark, folder, "sepsis3"), cohort).select(
        "stay_id", "sepsis_time"
    )
    orders = select_valid_orders(read_source(spark, folder, "antibiotic"), cohort)

    starts_before_onset = F.col("starttime") < F.col("sepsis_time")
    ends_at_or_after_onset = F.coalesce("stoptime", "icu_outtime") >= F.col(
        "sepsis_time"
    )
    sort_key = F.struct(
        "starttime", F.col("antibiotic").isNull().alias("unnamed"), "antibiotic"
    )
    treatment = (
        orders.join(onsets, "stay_id")
        .groupBy("stay_id")
        .agg(
            F.bool_or(starts_before_onset & ends_at_or_after_onset).alias(
                "already_treated"
            ),
            F.min(F.when(~starts_before_onset, sort_key)).alias("next_order"),
        )
    )
    return onsets.join(treatment, "stay_id", "left").select(
        "stay_id",
        "sepsis_time",
        F.coalesce("already_treated", F.lit(False)).alias("already_treated"),
        F.col("next_order.starttime").alias("next_start"),
        F.col("next_order.antibiotic").alias("next_antibiotic"),
        hours_between("sepsis_time", "next_order.starttime").alias("delay_hours"),
    )


def antibiotic_courses(spark: SparkSession, folder: Location) -> DataFrame:
    """Merge overlapping and adjacent orders of the same drug into courses of consecutive hours."""
    named_orders = read_source(spark, folder, "antibiotic").filter(
        F.col("antibiotic").isNotNull()
    )
    group_keys = ["stay_id", "antibiotic"]
    # Pre-aggregate to at most one row per stay, drug and start hour, regardless of the number of orders.
    intervals = (
        select_valid_orders(named_orders, icu_cohort(spark, folder))
        .filter(F.col("first_hour") <= F.col("last_hour"))
        .groupBy(*group_keys, "first_hour")
        .agg(F.max("last_hour").alias("last_hour"), F.count("*").alias("order_count"))
    )
    order_count = F.sum("order_count").alias("order_count")
    return merge_intervals(
        intervals, group_keys, "first_hour", "last_hour", order_count, max_gap_hours=1
    ).select(
        *group_keys,
        F.row_number()
        .over(Window.partitionBy(group_keys).orderBy("first_hour"))
        .alias("course_no"),
        "first_hour",
        "last_hour",
        (to_hour_index("last_hour") - to_hour_index("first_hour") + 1).alias(
            "course_hours"
        ),
        "order_count",
    )


def antibiotic_regimen_changes(spark: SparkSession, folder: Location) -> DataFrame:
    """Return each stay's hourly regimen changes, classified as start, widen, narrow, switch or stop."""
    cohort = icu_cohort(spark, folder)
    named_orders = read_source(spark, folder, "antibiotic").filter(
        F.col("antibiotic").isNotNull()
    )
    regimens = hourly_regimens(select_valid_orders(named_orders, cohort))

    change_kind = (
        F.when(F.size("previous") == 0, "start")
        .when(F.size("current") == 0, "stop")
        .when(F.col("stopped").isNull(), "widen")
        .when(F.col("started").isNull(), "narrow")
        .otherwise("switch")
    )
    return (
        align_hours(
            current=regimens,
            previous=regimens.withColumn("hour", F.col("hour") + timedelta(hours=1)),
        )
        .withColumns(
            {
                name: F.coalesce(f"{name}.regimen", F.array())
                for name in ("current", "previous")
            }
        )
        .withColumn("started", join_sorted_names(F.array_except("current", "previous")))
        .withColumn("stopped", join_sorted_names(F.array_except("previous", "current")))
        .filter(F.col("started").isNotNull() | F.col("stopped").isNotNull())
        .join(cohort.select("stay_id", "icu_outtime"), "stay_id")
        .filter(F.col("hour") <= F.col("icu_outtime"))
        .select(
            *STAY_HOUR,
            change_kind.alias("change_kind"),
            "started",
            "stopped",
            F.size("current").alias("regimen_size"),
        )
    )


def antibiotic_days_of_therapy(spark: SparkSession, folder: Location) -> DataFrame:
    """Compute days of therapy per 1,000 stay-days by care unit and month; two drugs on one day count twice."""
    cohort = icu_cohort(spark, folder)
    named_orders = read_source(spark, folder, "antibiotic").filter(
        F.col("antibiotic").isNotNull()
    )
    care_units = read_source(spark, folder, "icustays").select(
        "stay_id", F.coalesce("first_careunit", F.lit("(unknown)")).alias("care_unit")
    )
    stay_days = cohort.join(care_units, "stay_id").withColumn(
        "day",
        F.explode(
            F.sequence(
                F.col("icu_intime").cast("date"), F.col("icu_outtime").cast("date")
            )
        ),
    )
    drugs_per_day = (
        select_valid_orders(named_orders, cohort)
        .filter(F.col("first_hour") <= F.col("last_hour"))
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    F.col("first_hour").cast("date"), F.col("last_hour").cast("date")
                )
            ),
        )
        .groupBy("stay_id", "day")
        .agg(F.count_distinct("antibiotic").alias("drugs"))
    )
    therapy_days = F.coalesce(F.sum("drugs"), F.lit(0))
    return (
        stay_days.join(drugs_per_day, ["stay_id", "day"], "left")
        .groupBy("care_unit", F.trunc("day", "month").alias("month_start"))
        .agg(
            F.count("*").alias("stay_days"),
            F.count("drugs").alias("treated_days"),
            therapy_days.alias("therapy_days"),
            (1000 * therapy_days / F.count("*")).alias("therapy_days_per_1000"),
        )
    )


def antibiotic_frequent_sets(
    spark: SparkSession, folder: Location, one_in: int = 500
) -> DataFrame:
    """Find frequent antibiotic itemsets with a support of at least ``1 / one_in`` of treated hours.

    Itemsets are mined with parallel FP-growth, so support includes hours in which other drugs were also given.
    ``lift`` is the ratio of observed support to the support expected if the drugs were given independently.
    """
    work_dir = new_folder(spark, "frequent-sets")
    named_orders = read_source(spark, folder, "antibiotic").filter(
        F.col("antibiotic").isNotNull()
    )
    hourly_regimens(
        select_valid_orders(named_orders, icu_cohort(spark, folder))
    ).select("regimen").write.parquet(f"{work_dir}/baskets")
    baskets = spark.read.parquet(f"{work_dir}/baskets")

    basket_count = max(baskets.count(), 1)
    # Subtract 0.5 from the minimum qualifying count so floating-point rounding cannot shift the threshold.
    min_support = (math.ceil(basket_count / one_in) - 0.5) / basket_count
    FPGrowth(itemsCol="regimen", minSupport=min_support).fit(
        baskets
    ).freqItemsets.write.parquet(f"{work_dir}/sets")
    itemsets = spark.read.parquet(f"{work_dir}/sets").withColumn(
        "hour_share", F.col("freq") / basket_count
    )

    item_support = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("name"), F.col("hour_share").alias("name_share")
    )
    return (
        itemsets.withColumn("name", F.explode("items"))
        .join(item_support, "name")
        .groupBy("items", "freq", "hour_share")
        .agg(F.product("name_share").alias("expected_share"))
        .select(
            join_sorted_names("items").alias("drug_set"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("hour_count"),
            "hour_share",
            (F.col("hour_share") / F.col("expected_share")).alias("lift"),
        )
    )
