"""Sepsis onset analyses: onset-aligned features, matched controls, and sensitivity to the label horizon."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardclock.catalogue import FEATURES, load_catalogue
from wardclock.functions import to_hour_index, minutes_between
from wardclock.operators.distributions import STAY_HOUR, describe, hourly_medians
from wardclock.plans.extraction import (
    accept_onsets,
    chart_readings,
    icu_cohort,
    is_positive_hour,
    lab_readings,
    onset_times,
    sepsis_dataset,
)
from wardclock.settings import Settings
from wardclock.sources.tables import Location, read_source
from wardclock.storage.workspace import new_folder

# Each block of candidate controls has up to 2^5 child blocks.
_BLOCK_BITS = 5


def onset_aligned_trajectories(
    spark: SparkSession, folder: Location, reach_hours: int = 24
) -> DataFrame:
    """Compute each feature's hourly mean and median across septic stays, within ``reach_hours`` of onset."""
    cohort = icu_cohort(spark, folder)
    path = new_folder(spark, "septic-stays")
    onsets = accept_onsets(read_source(spark, folder, "sepsis3"), cohort)
    cohort.join(onsets, "stay_id", "left_semi").write.parquet(path)
    values = (
        sepsis_dataset(
            spark, folder, cohort=spark.read.parquet(path), with_antibiotics=False
        )
        .join(onsets, "stay_id")
        .withColumn(
            "hours_from_onset", to_hour_index("hour") - to_hour_index("sepsis_time")
        )
        .filter(F.abs("hours_from_onset") <= reach_hours)
        .unpivot("hours_from_onset", list(FEATURES), "feature", "value")
    )
    return describe(values, ["feature", "hours_from_onset"], median_value=0.5).select(
        "feature",
        F.col("hours_from_onset").cast("int"),
        F.col("value_count").alias("stay_count"),
        "mean_value",
        "median_value",
    )


def values_at_onset(
    spark: SparkSession, folder: Location, max_age_hours: float = 24
) -> DataFrame:
    """Return the latest valid reading of every feature as of each onset, with its age in minutes.

    Stays are first clipped to the lookback window before onset, so events outside it are not aggregated.
    """
    cohort = icu_cohort(spark, folder)
    catalogue = load_catalogue(spark, folder)
    path = new_folder(spark, "spans")
    onsets = accept_onsets(read_source(spark, folder, "sepsis3"), cohort)
    (
        cohort.join(onsets, "stay_id")
        .withColumn(
            "icu_intime",
            F.greatest(
                "icu_intime", F.col("sepsis_time") - timedelta(hours=max_age_hours)
            ),
        )
        .withColumn("icu_outtime", F.least("icu_outtime", "sepsis_time"))
        .write.parquet(path)
    )
    clipped_stays = spark.read.parquet(path)
    readings = chart_readings(
        read_source(spark, folder, "chartevents"), clipped_stays, catalogue
    )
    lab_results = lab_readings(
        read_source(spark, folder, "labevents"), clipped_stays, catalogue
    )

    is_valid = F.col("value").isNotNull()
    latest = (
        hourly_medians(readings.filter(is_valid), "charttime")
        .union(hourly_medians(lab_results.filter(is_valid), "charttime"))
        .groupBy("stay_id", "feature")
        .agg(
            F.max("charttime").alias("charttime"),
            F.max_by("median_value", "charttime").alias("reading"),
        )
    )
    spine = clipped_stays.select(
        "stay_id", "sepsis_time", F.explode(F.lit(list(FEATURES))).alias("feature")
    )
    age = minutes_between("charttime", "sepsis_time")
    return spine.join(latest, ["stay_id", "feature"], "left").select(
        *latest.columns, age.alias("age_minutes")
    )


def matched_onset_controls(
    spark: SparkSession, folder: Location, controls: int = 4
) -> DataFrame:
    """Match each onset to similar stays that were still sepsis-free after the same time in the ICU.

    Uses risk-set sampling to avoid length-of-stay bias in a case-control study. A control is a cohort stay of another
    patient with the case's units and gender. At its ``index_time`` (its admission plus the case's time to onset), it
    is still in the ICU and has no confirmed sepsis, accepted or not. Candidates are ranked by age difference, then
    admission time difference, then stay id. A stay may be a control for several cases and later become a case itself.
    """
    cohort = icu_cohort(spark, folder)
    sepsis3 = read_source(spark, folder, "sepsis3")
    match_cols = [
        F.struct("unit1", "unit2", "gender").alias("stratum"),
        "stay_id",
        "subject_id",
        "age",
        "icu_intime",
    ]

    cases = (
        cohort.join(accept_onsets(sepsis3, cohort), "stay_id")
        .filter(F.col("sepsis_time") <= F.col("icu_outtime"))
        .select(
            *match_cols, (F.col("sepsis_time") - F.col("icu_intime")).alias("elapsed")
        )
    )
    confirmed = (
        onset_times(sepsis3)
        .filter(F.col("sepsis3"))
        .groupBy("stay_id")
        .agg(F.min("sepsis_time").alias("onset"))
    )
    last_at_risk = F.least("icu_outtime", F.col("onset") - timedelta(microseconds=1))
    candidates = cohort.join(confirmed, "stay_id", "left").select(
        *match_cols, (last_at_risk - F.col("icu_intime")).alias("at_risk")
    )
    return match_nearest_controls(cases, candidates, controls)


def match_nearest_controls(
    cases: DataFrame, candidates: DataFrame, controls: int
) -> DataFrame:
    """Find each case's nearest candidates in its ``stratum`` that are ``at_risk`` for at least its ``elapsed`` time.

    Joining every case to all its candidates would be quadratic, so this uses an exact branch-and-bound search.
    Candidates are sorted and grouped into a tree of blocks, with one root per stratum and age. Each block stores its
    admission time and id ranges, plus the at-risk times needed to tell whether it contains a control for a case.
    Each join descends one level and prunes blocks whose lower bound on distance exceeds the upper bounds of
    ``controls`` other blocks.
    """
    spark = cases.sparkSession
    work_dir = new_folder(spark, "candidate-blocks")

    # `at_risk` is the block's maximum and belongs to `patient`; `others_at_risk` is the maximum over other patients.
    leaf_block = F.struct(
        "age",
        F.monotonically_increasing_id().alias("number"),
        F.col("icu_intime").alias("first_time"),
        F.col("icu_intime").alias("last_time"),
        F.col("stay_id").alias("low_id"),
        F.col("stay_id").alias("high_id"),
        "at_risk",
        F.col("subject_id").alias("patient"),
        F.lit(None).cast("interval day to second").alias("others_at_risk"),
    )
    sorted_candidates = candidates.orderBy("stratum", "age", "icu_intime", "stay_id")
    sorted_candidates.select("stratum", leaf_block.alias("block")).write.parquet(
        f"{work_dir}/0"
    )
    blocks = spark.read.parquet(f"{work_dir}/0")
    levels = []

    # Block numbers increase with the sort order but are not consecutive, so skip the unused bits.
    used_bits = blocks.agg(F.bit_or("block.number")).first()[0]
    while used_bits:
        shift = (used_bits & -used_bits).bit_length() - 1 + _BLOCK_BITS
        used_bits >>= shift
        at_risk_excluding_top = F.transform(
            "parts",
            lambda child: F.when(
                child.patient != F.col("top.patient"), child.at_risk
            ).otherwise(child.others_at_risk),
        )
        parent_block = F.struct(
            "age",
            "number",
            F.array_min("parts.first_time").alias("first_time"),
            F.array_max("parts.last_time").alias("last_time"),
            F.array_min("parts.low_id").alias("low_id"),
            F.array_max("parts.high_id").alias("high_id"),
            "top.at_risk",
            "top.patient",
            F.array_max(at_risk_excluding_top).alias("others_at_risk"),
        )
        path = f"{work_dir}/{len(levels) + 1}"
        (
            blocks.groupBy(
                "stratum",
                "block.age",
                F.shiftright("block.number", shift).alias("number"),
            )
            .agg(
                F.collect_list("block").alias("parts"),
                F.max(F.struct("block.at_risk", "block.patient")).alias("top"),
            )
            .select("stratum", "age", "number", "parts", parent_block.alias("block"))
            .write.parquet(path)
        )
        blocks = spark.read.parquet(path)
        levels.append(blocks.drop("block"))

    case, block = F.col("case"), F.col("block")
    age_gap = F.abs(block.age - case.age).alias("age_gap")
    min_time_gap = F.greatest(
        case.icu_intime - block.last_time,
        block.first_time - case.icu_intime,
        F.lit(timedelta(0)),
    )
    max_time_gap = F.greatest(
        case.icu_intime - block.first_time, block.last_time - case.icu_intime
    )
    lower_bound = F.struct(
        age_gap, min_time_gap.alias("time_gap"), block.low_id.alias("stay_id")
    )
    upper_bound = F.struct(
        age_gap, max_time_gap.alias("time_gap"), block.high_id.alias("stay_id")
    )
    control_at_risk = F.when(block.patient != case.subject_id, block.at_risk).otherwise(
        block.others_at_risk
    )
    rank_window = Window.partitionBy("case").orderBy("worst")
    cutoff = F.nth_value("worst", controls).over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def prune_blocks(df: DataFrame) -> DataFrame:
        ranked = (
            df.filter(control_at_risk >= case.elapsed)
            .withColumn("worst", upper_bound)
            .withColumn("bound", cutoff)
        )
        return ranked.filter(F.col("bound").isNull() | (lower_bound <= F.col("bound")))

    frontier = cases.select(
        "stratum",
        F.struct("stay_id", "subject_id", "age", "icu_intime", "elapsed").alias("case"),
    )
    frontier = prune_blocks(frontier.join(blocks.select("stratum", "block"), "stratum"))
    for level in reversed(levels):
        block_keys = frontier.select("stratum", "case", "block.age", "block.number")
        expanded = block_keys.join(level, ["stratum", "age", "number"])
        frontier = prune_blocks(
            expanded.select("stratum", "case", F.explode("parts").alias("block"))
        )
    return frontier.select(
        case.stay_id.alias("case_stay_id"),
        block.low_id.alias("control_stay_id"),
        F.row_number().over(rank_window).alias("match_rank"),
        age_gap,
        (case.icu_intime + case.elapsed).alias("sepsis_time"),
        (block.first_time + case.elapsed).alias("index_time"),
    )


def label_horizon_sweep(
    spark: SparkSession,
    folder: Location,
    leads: Sequence[int] = (0, 3, 6, 12, 24),
    warmups: Sequence[int] = (0, 4, 8),
) -> DataFrame:
    """Count the onsets and positive labels for every combination of lead time and warm-up, in one pass."""
    cohort = icu_cohort(spark, folder)
    dataset = sepsis_dataset(
        spark, folder, cohort=cohort, features=(), with_antibiotics=False
    )
    onsets = accept_onsets(
        read_source(spark, folder, "sepsis3"),
        cohort,
        Settings(warmup_hours=min(warmups)),
    )

    param_grid = {
        f"labels_{lead}_{warmup}": (lead, warmup)
        for lead, warmup in product(leads, warmups)
    }
    has_onset = {
        warmup: F.col("sepsis_time") >= F.col("icu_intime") + timedelta(hours=warmup)
        for warmup in warmups
    }
    per_stay = (
        cohort.join(onsets, "stay_id", "left")
        .join(dataset.select(STAY_HOUR), "stay_id", "left")
        .groupBy("stay_id", "icu_intime", "sepsis_time")
        .agg(
            F.count("hour").alias("hours"),
            *(
                F.count_if(has_onset[warmup] & is_positive_hour(lead, warmup)).alias(
                    count_col
                )
                for count_col, (lead, warmup) in param_grid.items()
            ),
        )
    )
    outcomes = [
        F.struct(
            F.lit(lead).alias("lead_hours"),
            F.lit(warmup).alias("warmup_hours"),
            F.count_if(has_onset[warmup]).alias("onset_stays"),
            F.coalesce(F.sum(count_col), F.lit(0)).alias("positive_labels"),
            F.count_if(F.col(count_col) > 0).alias("sepsis_stays"),
            F.try_divide(F.sum(count_col), F.sum("hours")).alias("positive_share"),
        )
        for count_col, (lead, warmup) in param_grid.items()
    ]
    return per_stay.agg(F.array(outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )
