"""Sepsis incidence in the cohort: subgroup breakdowns, survival curves and confidence intervals."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardclock.functions import hours_between
from wardclock.operators.distributions import describe
from wardclock.plans.extraction import accept_onsets, icu_cohort, sepsis_dataset
from wardclock.sources.tables import Location, read_source
from wardclock.storage.workspace import new_folder


def sepsis_incidence_cube(spark: SparkSession, folder: Location) -> DataFrame:
    """Aggregate onsets, deaths and length of stay by unit, gender and age, with subtotals labelled 'all'."""
    cohort = icu_cohort(spark, folder)
    dimensions = get_stay_grouping_columns()
    path = new_folder(spark, "stay-outcomes")
    onsets = accept_onsets(read_source(spark, folder, "sepsis3"), cohort)
    admissions = read_source(spark, folder, "admissions")
    (
        cohort.join(onsets, "stay_id", "left")
        .join(admissions.select("hadm_id", "hospital_expire_flag"), "hadm_id")
        .withColumns(dimensions)
        .select(
            *dimensions,
            "subject_id",
            "sepsis_time",
            "hospital_expire_flag",
            F.col("iculos").alias("value"),
        )
        .write.parquet(path)
    )
    cube_rows = spark.read.parquet(path)
    for name in dimensions:
        cube_rows = cube_rows.withColumn(name, F.explode(F.array(name, F.lit("all"))))
    counts = cube_rows.groupBy(*dimensions).agg(
        F.count("*").alias("stay_count"),
        F.count_distinct("subject_id").alias("patient_count"),
        F.count("sepsis_time").alias("onset_stays"),
        F.count_if(F.col("hospital_expire_flag") == 1).alias("death_stays"),
        (F.count("sepsis_time") / F.count("*")).alias("onset_share"),
    )
    los_stats = describe(cube_rows, list(dimensions), median_iculos=0.5)
    return counts.join(los_stats.select(*dimensions, "median_iculos"), list(dimensions))


def get_stay_grouping_columns() -> dict[str, Column]:
    """Return the column expressions that group stays by unit type, gender and age band."""
    is_medical = F.col("unit1") == 1
    is_surgical = F.col("unit2") == 1
    age = F.col("age")
    return {
        "unit_group": (
            F.when(is_medical & is_surgical, "both")
            .when(is_medical, "medical")
            .when(is_surgical, "surgical")
            .otherwise("other")
        ),
        "gender_group": F.when(
            F.col("gender").isin("M", "F"), F.col("gender")
        ).otherwise("unknown"),
        "age_band": F.when(age < 45, "18-44")
        .when(age < 65, "45-64")
        .when(age < 80, "65-79")
        .otherwise("80-89"),
    }


def sepsis_free_survival(spark: SparkSession, folder: Location) -> DataFrame:
    """Compute Kaplan-Meier sepsis-free survival by hours in the ICU, for medical and other units."""
    cohort = icu_cohort(spark, folder)
    onsets = accept_onsets(read_source(spark, folder, "sepsis3"), cohort)
    stays = cohort.join(onsets, "stay_id", "left").withColumn(
        "ended", F.least("sepsis_time", "icu_outtime")
    )

    has_onset = F.col("ended").eqNullSafe(F.col("sepsis_time"))
    # Aggregate first, so each window partition below has at most one row per hour of the longest stay.
    event_table = stays.groupBy(
        "unit1", F.ceil(hours_between("icu_intime", "ended")).alias("elapsed_hours")
    ).agg(
        F.count_if(has_onset).alias("onset_count"),
        F.count_if(~has_onset).alias("censored_count"),
    )
    unit_window = Window.partitionBy("unit1")
    at_risk = F.sum(F.col("onset_count") + F.col("censored_count")).over(
        unit_window.orderBy(F.desc("elapsed_hours"))
    )
    survival = F.product(1 - F.col("onset_count") / F.col("at_risk")).over(
        unit_window.orderBy("elapsed_hours")
    )
    return event_table.withColumn("at_risk", at_risk).select(
        "unit1",
        "elapsed_hours",
        "at_risk",
        "onset_count",
        "censored_count",
        survival.alias("survival"),
    )


def summary_rate_intervals(spark: SparkSession, folder: Location) -> DataFrame:
    """Compute 95% confidence intervals for the label and antibiotic rates, clustered by patient."""
    return bootstrap_rates(
        sepsis_dataset(spark, folder, features=()), ["sepsislabel", "antibiotic_flag"]
    )


def bootstrap_rates(
    dataset: DataFrame, flags: Sequence[str], replicates: int = 3000
) -> DataFrame:
    """Return the rate of each 0/1 flag with a 95% percentile interval from resampling patients.

    Uses the Poisson bootstrap (Chamandy et al., 2012), in which each patient is drawn a Poisson(1) number of times.
    A group of k patients with identical row and flag counts needs only one Poisson(k) draw, as its members are
    interchangeable. The draw is seeded by those counts, so the result does not depend on row order or task retries.
    """
    count_cols = ["rows", *flags]

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(count_cols), replicates + 1), np.int64)
        patient_count = 0
        for group in (row for batch in batches for row in batch.to_pylist()):
            counts = [group[name] for name in count_cols]
            draws = np.random.default_rng(counts).poisson(
                group["count"], replicates + 1
            )
            # Replicate 0 includes every patient once, so it gives the observed rate.
            draws[0] = group["count"]
            sums += np.outer(counts, draws)
            patient_count += group["count"]
        if patient_count:
            columns = [
                np.arange(replicates + 1),
                np.full(replicates + 1, patient_count),
                *sums,
            ]
            yield pa.record_batch(columns, ["replicate", "patients", *count_cols])

    is_observed = F.col("replicate") == 0
    rate = F.try_divide("flagged", "rows")
    return (
        dataset.groupBy("subject_id")
        .agg(
            F.count("*").alias("rows"),
            *(F.count_if(F.col(flag) == 1).alias(flag) for flag in flags),
        )
        .groupBy(count_cols)
        .count()
        .mapInArrow(
            resample,
            ", ".join(
                f"`{name}` bigint" for name in ("replicate", "patients", *count_cols)
            ),
        )
        .groupBy("replicate")
        .agg(*(F.sum(name).alias(name) for name in ("patients", *count_cols)))
        .unpivot(["replicate", "patients", "rows"], list(flags), "flag_name", "flagged")
        .groupBy("flag_name")
        .agg(
            F.max("patients").alias("patient_count"),
            F.max(F.when(is_observed, rate)).alias("rate"),
            F.percentile(F.when(~is_observed, rate), 0.025).alias("rate_low"),
            F.percentile(F.when(~is_observed, rate), 0.975).alias("rate_high"),
        )
    )
