"""Audits of the stays, hours, orders, onsets and readings dropped from the dataset, and recovery of unlinked labs."""

from datetime import timedelta
from itertools import accumulate, pairwise
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardclock.catalogue import CHART, LAB, load_catalogue
from wardclock.functions import floor_hour, to_hour_index, hours_between
from wardclock.operators.distributions import STAY_HOUR
from wardclock.operators.joins import join_lookup, range_join
from wardclock.plans.extraction import (
    ADMISSION_KEYS,
    COHORT_COLUMN_RENAMES,
    STAY_BOUNDS,
    age_at_admission,
    align_hours,
    chart_readings,
    clip_orders,
    hourly_exposure,
    icu_cohort,
    is_eligible_hour,
    lab_readings,
    onset_times,
    sepsis_dataset,
)
from wardclock.settings import DEFAULT_SETTINGS, Settings
from wardclock.sources.tables import Location, read_source
from wardclock.storage.workspace import new_folder


def cohort_attrition(
    spark: SparkSession, folder: Location, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the stays and patients remaining after each selection step, from all stays to septic stays.

    Filters are cumulative: a stay must meet the step's criterion and all earlier ones. Null is treated as false.
    """
    icustays = read_source(spark, folder, "icustays")
    patients = read_source(spark, folder, "patients")
    admissions = read_source(spark, folder, "admissions")
    dataset = sepsis_dataset(
        spark, folder, settings, features=(), with_antibiotics=False
    )

    criteria = {
        "all_stays": F.lit(True),
        "linked": F.col("has_patient") & F.col("has_admission"),
        "long_enough": hours_between("intime", "outtime") >= settings.min_stay_hours,
        "adult": age_at_admission().between(settings.min_age, settings.max_age),
        "has_hours": F.col("top_label").isNotNull(),
        "has_positive": F.col("top_label") == 1,
    }
    cumulative_filters = dict(
        zip(criteria, accumulate(criteria.values(), and_), strict=True)
    )
    per_patient = (
        icustays.join(
            patients.withColumn("has_patient", F.lit(True)), "subject_id", "left"
        )
        .join(
            admissions.select(
                "hadm_id", "admittime", F.lit(True).alias("has_admission")
            ),
            "hadm_id",
            "left",
        )
        .join(
            dataset.groupBy("stay_id").agg(F.max("sepsislabel").alias("top_label")),
            "stay_id",
            "left",
        )
        .groupBy("subject_id")
        .agg(
            *(
                F.count_if(condition).alias(step)
                for step, condition in cumulative_filters.items()
            )
        )
    )
    steps = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step_name"),
            F.sum(step).alias("stay_count"),
            F.count_if(F.col(step) > 0).alias("patient_count"),
            (F.sum(previous_step) - F.sum(step)).alias("stays_dropped"),
        )
        for step_no, (previous_step, step) in enumerate(
            pairwise(["all_stays", *criteria]), start=1
        )
    ]
    return (
        per_patient.agg(F.array(steps).alias("steps"))
        .select(F.inline("steps"))
        .fillna(0)
    )


def lost_hours_audit(spark: SparkSession, folder: Location) -> DataFrame:
    """Count, per cohort stay, the hours with measurements or antibiotics that are excluded from the dataset."""
    cohort = icu_cohort(spark, folder)
    catalogue = load_catalogue(spark, folder)
    readings = chart_readings(
        read_source(spark, folder, "chartevents"), cohort, catalogue
    )
    lab_results = lab_readings(
        read_source(spark, folder, "labevents"), cohort, catalogue
    )
    exposure = hourly_exposure(read_source(spark, folder, "antibiotic"), cohort)
    aligned = align_hours(
        vitals=readings.select(STAY_HOUR).distinct(),
        labs=lab_results.select(STAY_HOUR).distinct(),
        exposure=exposure.select(STAY_HOUR),
    )
    starts_on_the_hour = (floor_hour("icu_intime") == F.col("icu_intime")).cast("int")
    possible_hours = (
        to_hour_index("icu_outtime") - to_hour_index("icu_intime") + starts_on_the_hour
    )
    is_eligible = F.col("chosen")
    hour_source = F.when(F.bool_or(is_eligible & F.col("has_vitals")), "vitals").when(
        F.bool_or(is_eligible), "labs"
    )
    return (
        cohort.select(*STAY_BOUNDS, possible_hours.alias("possible_hours"))
        .join(aligned, "stay_id", "left")
        .withColumn("chosen", is_eligible_hour())
        .groupBy("stay_id")
        .agg(
            hour_source.otherwise("none").alias("hour_source"),
            F.max("possible_hours").alias("possible_hours"),
            F.count_if(is_eligible).alias("dataset_hours"),
            F.count_if(~is_eligible & F.col("has_vitals")).alias("lost_vitals_hours"),
            F.count_if(~is_eligible & F.col("has_labs")).alias("lost_lab_hours"),
            F.count_if(~is_eligible & F.col("has_exposure")).alias(
                "lost_antibiotic_hours"
            ),
        )
    )


def clip_antibiotic_orders(spark: SparkSession, folder: Location) -> DataFrame:
    """Return every antibiotic order clipped to its stay, or the reason the extraction drops it."""
    orders = read_source(spark, folder, "antibiotic")
    is_kept = F.col("outcome") == "kept"
    hours_covered = F.greatest(
        to_hour_index("clipped_stop") - to_hour_index("clipped_start") + 1, F.lit(0)
    )
    # Clip ward orders against an empty cohort to eliminate the join; their null stay_id would otherwise be a hot key.
    cohort = icu_cohort(spark, folder)
    on_ward = F.col("stay_id").isNull()
    clipped = clip_orders(orders.filter(~on_ward), cohort).union(
        clip_orders(orders.filter(on_ward), cohort.limit(0))
    )
    return clipped.select(
        "stay_id",
        "antibiotic",
        "starttime",
        "stoptime",
        "outcome",
        F.when(is_kept, F.col("clipped_start")).alias("clipped_start"),
        F.when(is_kept, F.col("clipped_stop")).alias("clipped_stop"),
        F.when(is_kept, hours_covered).alias("hours_covered"),
    )


def onset_audit(
    spark: SparkSession, folder: Location, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report why each suspected infection is accepted or rejected, since rejected stays are labelled negative."""
    onsets = onset_times(read_source(spark, folder, "sepsis3"), settings)
    outcome = (
        F.when(F.col("icu_intime").isNull(), "no_cohort_stay")
        .when(~F.col("sepsis3").eqNullSafe(True), "not_sepsis")
        .when(F.col("time_diff_hours").isNull(), "missing_time")
        .when(~F.col("time_window_valid"), "outside_window")
        .when(
            F.col("sepsis_time")
            < F.col("icu_intime") + timedelta(hours=settings.warmup_hours),
            "too_early",
        )
        .otherwise("accepted")
    )
    return onsets.join(icu_cohort(spark, folder, settings), "stay_id", "left").select(
        "stay_id",
        "sepsis_time",
        "time_diff_hours",
        "time_window_valid",
        outcome.alias("outcome"),
    )


def measurement_disposition(spark: SparkSession, folder: Location) -> DataFrame:
    """Count raw chart and lab events per item and outcome: used, or the reason they were masked or dropped.

    A chart reading must match a cohort stay. A lab result can match any stay of its admission, and is counted once
    even if it falls within two.
    """
    rules = (
        load_catalogue(spark, folder)
        .to_frame(spark)
        .withColumnRenamed("linksto", "table_name")
    )
    chartevents = read_source(spark, folder, "chartevents")
    labevents = read_source(spark, folder, "labevents")
    icustays = read_source(spark, folder, "icustays").withColumnsRenamed(
        COHORT_COLUMN_RENAMES
    )
    has_stay = F.lit(True).alias("has_stay")

    cohort = icu_cohort(spark, folder).select(*STAY_BOUNDS, has_stay)
    readings = join_lookup(
        chartevents, cohort, ["stay_id"], "charttime", "left"
    ).select(
        F.lit(CHART).alias("table_name"),
        "itemid",
        "valuenum",
        "has_stay",
        F.col("charttime")
        .between(F.col("icu_intime"), F.col("icu_outtime"))
        .alias("in_stay"),
    )

    # Materialise both lookups as plain join inputs, so Spark can split partitions skewed by a hot or null admission.
    draw_keys = [*ADMISSION_KEYS, "charttime"]
    work_dir = new_folder(spark, "draws")
    matched_draws = range_join(
        labevents.select(draw_keys).distinct(),
        icustays.select(*STAY_BOUNDS, *ADMISSION_KEYS),
        ADMISSION_KEYS,
    )
    matched_draws.select(
        *draw_keys, F.lit(True).alias("in_stay")
    ).distinct().write.parquet(f"{work_dir}/in-stay")
    icustays.select(*ADMISSION_KEYS, has_stay).distinct().write.parquet(
        f"{work_dir}/with-stay"
    )
    lab_results = (
        labevents.join(
            spark.read.parquet(f"{work_dir}/with-stay"), ADMISSION_KEYS, "left"
        )
        .join(spark.read.parquet(f"{work_dir}/in-stay"), draw_keys, "left")
        .select(F.lit(LAB), "itemid", "valuenum", "has_stay", "in_stay")
    )

    outcome = (
        F.when(F.col("feature").isNull(), "no_rule")
        .when(F.col("valuenum").isNull(), "no_value")
        .when(F.col("has_stay").isNull(), "no_stay")
        .when(~F.col("in_stay").eqNullSafe(True), "outside_stay")
        .when(
            ~F.col("valuenum").between(F.col("valid_low"), F.col("valid_high")),
            "out_of_range",
        )
        .otherwise("used")
    )
    item_total = F.sum("row_count").over(Window.partitionBy("table_name", "itemid"))
    return (
        readings.union(lab_results)
        .join(F.broadcast(rules), ["table_name", "itemid"], "left")
        .groupBy("table_name", "itemid", outcome.alias("outcome"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("item_share", F.col("row_count") / item_total)
    )


def recover_unlinked_labs(spark: SparkSession, folder: Location) -> DataFrame:
    """Match lab results with no admission id to a stay by patient and time, preferring the latest ICU admission."""
    labevents = read_source(spark, folder, "labevents")
    icustays = read_source(spark, folder, "icustays").withColumnsRenamed(
        COHORT_COLUMN_RENAMES
    )
    unlinked = labevents.filter(F.col("hadm_id").isNull()).drop("hadm_id")
    since_admission = (F.col("charttime") - F.col("icu_intime")).alias(
        "since_admission"
    )
    return (
        range_join(
            unlinked, icustays.select(*STAY_BOUNDS, *ADMISSION_KEYS), ["subject_id"]
        )
        .groupBy("labevent_id", "subject_id", "itemid", "charttime")
        .agg(
            F.min(F.struct(since_admission, "stay_id", "hadm_id")).alias("best"),
            F.count("*").alias("candidate_count"),
        )
        .select(
            "labevent_id",
            "subject_id",
            "best.hadm_id",
            "best.stay_id",
            "itemid",
            "charttime",
            "candidate_count",
        )
    )
