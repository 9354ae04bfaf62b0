"""Rule-based screening on the hourly dataset, used as a baseline for sepsis prediction models."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardclock.functions import hours_between
from wardclock.operators.distributions import STAY_HOUR
from wardclock.operators.joins import merge_intervals
from wardclock.plans.extraction import accept_onsets, icu_cohort, sepsis_dataset
from wardclock.sources.tables import Location, read_source

# Forward-fill limit, in hours, for each feature of the systemic inflammatory response (SIRS) screen.
SIRS_MAX_AGE_HOURS = {"temp": 4, "hr": 4, "resp": 4, "paco2": 24, "wbc": 24}
# Systolic pressure, in mmHg, below which a patient is hypotensive.
LOW_SBP = 90


def sirs_screening(spark: SparkSession, folder: Location) -> DataFrame:
    """Score every hour of the dataset against the four SIRS criteria."""
    return compute_sirs_scores(
        sepsis_dataset(
            spark, folder, features=SIRS_MAX_AGE_HOURS, with_antibiotics=False
        )
    )


def compute_sirs_scores(dataset: DataFrame) -> DataFrame:
    """Compute the four 0/1 SIRS flags and their sum from forward-filled features, without lookahead."""
    criteria = {
        "temp_sign": ~F.round("temp", 2).between(36, 38),
        "hr_sign": F.col("hr") > 90,
        "resp_sign": (F.col("resp") > 20) | (F.col("paco2") < 32),
        "wbc_sign": ~F.col("wbc").between(4, 12),
    }
    return (
        forward_fill(dataset, SIRS_MAX_AGE_HOURS)
        .withColumns(
            {
                name: F.when(condition, 1).otherwise(0)
                for name, condition in criteria.items()
            }
        )
        .select(
            *STAY_HOUR,
            *criteria,
            sum(map(F.col, criteria)).alias("sirs_score"),
            "sepsislabel",
        )
    )


def forward_fill(df: DataFrame, max_age_hours: Mapping[str, float]) -> DataFrame:
    """Forward-fill each column in ``max_age_hours`` within a stay, up to that column's maximum age."""
    running_window = (
        Window.partitionBy("stay_id")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    hour = F.col("hour")

    def fill_column(name: str) -> Column:
        measured_at = F.max(F.when(F.col(name).isNotNull(), hour)).over(running_window)
        value = F.last(name, ignorenulls=True).over(running_window)
        return F.when(hour - measured_at <= timedelta(hours=max_age_hours[name]), value)

    return df.withColumns({name: fill_column(name) for name in max_age_hours})


def screening_evaluation(
    spark: SparkSession,
    folder: Location,
    thresholds: Sequence[int] = (1, 2, 3, 4),
    catch_hours: float = 12,
) -> DataFrame:
    """Evaluate SIRS alarm thresholds by hourly classification performance and lead time to onset.

    For each threshold, reports the confusion matrix against ``sepsislabel``, the number of onsets with an alarm in
    the preceding ``catch_hours``, and the mean lead time of the first such alarm.
    """
    cohort = icu_cohort(spark, folder)
    onsets = accept_onsets(read_source(spark, folder, "sepsis3"), cohort)
    dataset = sepsis_dataset(
        spark,
        folder,
        cohort=cohort,
        features=SIRS_MAX_AGE_HOURS,
        with_antibiotics=False,
    )

    alarm = F.col("sirs_score") >= F.col("threshold")
    positive = F.col("sepsislabel") == 1
    lead = F.col("lead_hours")
    confusion_conditions = {
        "true_positives": alarm & positive,
        "false_positives": alarm & ~positive,
        "false_negatives": ~alarm & positive,
        "true_negatives": ~alarm & ~positive,
    }
    threshold_col = F.explode(F.lit(list(thresholds))).alias("threshold")
    per_stay = (
        compute_sirs_scores(dataset)
        .join(onsets.select("stay_id", "sepsis_time"), "stay_id", "left")
        .select(
            "*", hours_between("hour", "sepsis_time").alias("lead_hours"), threshold_col
        )
        .groupBy("stay_id", "threshold")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in confusion_conditions.items()
            ),
            F.max(F.when(alarm & lead.between(0, catch_hours), lead)).alias(
                "lead_hours"
            ),
        )
    )
    tp, fp, fn, tn = (F.sum(name) for name in confusion_conditions)
    return (
        per_stay.unionByName(
            spark.range(1).select(threshold_col), allowMissingColumns=True
        )
        .groupBy("threshold")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in confusion_conditions
            ),
            F.try_divide(tp, tp + fn).alias("sensitivity"),
            F.try_divide(tn, tn + fp).alias("specificity"),
            F.count(lead).alias("caught_onsets"),
            F.avg(lead).alias("mean_lead_hours"),
        )
    )


def hypotension_episodes(
    spark: SparkSession, folder: Location, min_hours: int = 2
) -> DataFrame:
    """Group consecutive hypotensive hours into episodes and summarise their lactate, treatment and labels."""
    hypotensive_hours = sepsis_dataset(
        spark, folder, features=["sbp", "lactate"]
    ).filter(F.col("sbp") < LOW_SBP)
    episodes = merge_intervals(
        hypotensive_hours.withColumns(
            {"first_hour": F.col("hour"), "last_hour": F.col("hour")}
        ),
        ["stay_id"],
        "first_hour",
        "last_hour",
        F.count("*").alias("episode_hours"),
        F.min("sbp").alias("lowest_sbp"),
        F.max("lactate").alias("highest_lactate"),
        F.sum("antibiotic_flag").alias("treated_hours"),
        F.sum("sepsislabel").alias("positive_hours"),
        max_gap_hours=1,
    )
    return episodes.filter(F.col("episode_hours") >= min_hours)
