"""Five data quality checks and three summary reports on the labelled hourly dataset. Checks report and never raise.

Each job builds only the dataset columns it needs, so none computes a median. The functions below the jobs accept any
DataFrame with the dataset's schema, such as a published table. Those that count stays pre-aggregate by stay, which
gives all distinct counts in one pass and avoids Spark expanding the input once per distinct count.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardclock.functions import percent
from wardclock.plans.extraction import (
    STAY_BOUNDS,
    icu_cohort,
    is_within_stay,
    sepsis_dataset,
)
from wardclock.settings import DEFAULT_SETTINGS, Settings
from wardclock.sources.tables import Location
from wardclock.storage.workspace import new_folder


def check_label_times(spark: SparkSession, folder: Location) -> DataFrame:
    """Check how many hours and stays are labelled septic, and when."""
    return label_times(
        sepsis_dataset(spark, folder, features=(), with_antibiotics=False)
    )


def check_early_labels(spark: SparkSession, folder: Location) -> DataFrame:
    """Check that no hour in a stay's warm-up period is labelled septic."""
    cohort = icu_cohort(spark, folder)
    return early_labels(
        sepsis_dataset(
            spark, folder, cohort=cohort, features=(), with_antibiotics=False
        ),
        cohort,
    )


def check_antibiotics(spark: SparkSession, folder: Location) -> DataFrame:
    """Check the overall antibiotic exposure."""
    return antibiotic_use(sepsis_dataset(spark, folder, features=()))


def check_antibiotics_by_label(spark: SparkSession, folder: Location) -> DataFrame:
    """Compare antibiotic exposure between septic and non-septic hours."""
    return antibiotic_use_by_label(sepsis_dataset(spark, folder, features=()))


def check_time_window(spark: SparkSession, folder: Location) -> DataFrame:
    """Check that every hour in the dataset falls within its ICU stay."""
    cohort = icu_cohort(spark, folder)
    return hours_in_stay(
        sepsis_dataset(
            spark, folder, cohort=cohort, features=(), with_antibiotics=False
        ),
        cohort,
    )


def report_summary(spark: SparkSession, folder: Location) -> DataFrame:
    """Report the dataset's size, label rate and antibiotic rate."""
    return summary(sepsis_dataset(spark, folder, features=()))


def report_antibiotic_counts(spark: SparkSession, folder: Location) -> DataFrame:
    """Report the distribution of the number of concurrent antibiotics per hour."""
    return antibiotic_counts(sepsis_dataset(spark, folder, features=()))


def report_top_combinations(spark: SparkSession, folder: Location) -> DataFrame:
    """Report the ten most frequent hourly combinations of antibiotics."""
    return top_combinations(sepsis_dataset(spark, folder, features=()))


def label_times(dataset: DataFrame) -> DataFrame:
    """Return the number of hours and stays labelled septic, and the time range of those labels."""
    return dataset.filter(F.col("sepsislabel") == 1).agg(
        F.lit("Sepsis Label Time Logic Validation").alias("check_type"),
        F.count("*").alias("total_sepsis_hours"),
        F.count_distinct("stay_id").alias("sepsis_stays"),
        F.min("hour").alias("earliest_positive_label"),
        F.max("hour").alias("latest_positive_label"),
    )


def early_labels(
    dataset: DataFrame, cohort: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count positive labels within a stay's warm-up period. A valid dataset has none."""
    in_warmup = F.col("hour") < F.col("icu_intime") + timedelta(
        hours=settings.warmup_hours
    )
    return dataset.join(cohort.select(STAY_BOUNDS), "stay_id").agg(
        F.lit("Early Label Validation (Should be 0)").alias("check_type"),
        F.count_if((F.col("sepsislabel") == 1) & in_warmup).alias(
            "invalid_early_labels"
        ),
    )


def antibiotic_use(dataset: DataFrame) -> DataFrame:
    """Count the hours and stays with antibiotic exposure, and report the maximum number of antibiotics in one hour."""
    per_stay = dataset.groupBy("stay_id").agg(
        F.count("*").alias("hours"),
        F.sum("antibiotic_flag").alias("treated"),
        F.max("antibiotic_count").alias("drugs"),
    )
    return per_stay.agg(
        F.lit("Antibiotic Data Validation").alias("check_type"),
        F.coalesce(F.sum("hours"), F.lit(0)).alias("total_records"),
        F.sum("treated").alias("records_with_antibiotics"),
        F.count_if(F.col("treated") > 0).alias("stays_with_antibiotics"),
        percent(F.sum("treated"), F.sum("hours")).alias(
            "antibiotic_usage_rate_percent"
        ),
        F.max("drugs").alias("max_concurrent_antibiotics"),
    )


def antibiotic_use_by_label(dataset: DataFrame) -> DataFrame:
    """Aggregate antibiotic exposure by sepsis label."""
    per_label = dataset.groupBy("sepsislabel").agg(
        F.count("*").alias("total_records"),
        F.sum("antibiotic_flag").alias("records_with_antibiotics"),
        percent(F.sum("antibiotic_flag"), F.count("*")).alias(
            "antibiotic_rate_percent"
        ),
    )
    return per_label.orderBy("sepsislabel").select(
        F.lit("Antibiotic-Sepsis Relationship").alias("check_type"), "*"
    )


def hours_in_stay(dataset: DataFrame, cohort: DataFrame) -> DataFrame:
    """Compute the percentage of hours that fall within their ICU stay. It is 100 for a valid dataset."""
    valid_count = F.count_if(is_within_stay())
    return dataset.join(cohort.select(STAY_BOUNDS), "stay_id").agg(
        F.lit("Time Window Consistency").alias("check_type"),
        F.count("*").alias("total_records"),
        valid_count.alias("valid_time_records"),
        percent(valid_count, F.count("*")).alias("time_consistency_percentage"),
    )


def summary(dataset: DataFrame) -> DataFrame:
    """Return the dataset's size, label rate and antibiotic rate."""
    per_stay = dataset.groupBy("stay_id").agg(
        F.count("*").alias("hours"),
        F.sum("sepsislabel").alias("positive"),
        F.sum("antibiotic_flag").alias("treated"),
    )
    return per_stay.agg(
        F.lit("Final Data Summary").alias("report_type"),
        F.count("*").alias("total_stays"),
        F.coalesce(F.sum("hours"), F.lit(0)).alias("total_records"),
        F.sum("positive").alias("positive_labels"),
        F.count_if(F.col("positive") > 0).alias("sepsis_stays"),
        percent(F.sum("positive"), F.sum("hours")).alias("positive_rate_percent"),
        F.sum("treated").alias("antibiotic_records"),
        F.count_if(F.col("treated") > 0).alias("antibiotic_stays"),
        percent(F.sum("treated"), F.sum("hours")).alias("antibiotic_rate_percent"),
    )


def antibiotic_counts(dataset: DataFrame) -> DataFrame:
    """Return the distribution of antibiotic counts over treated hours. A count of 0 means only unnamed orders."""
    counts = (
        dataset.filter(F.col("antibiotic_flag") == 1)
        .groupBy("antibiotic_count")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("stay_id").alias("stay_count"),
        )
    )
    # An unpartitioned window is safe here: its input has only one row per antibiotic count.
    treated_hours = F.sum("record_count").over(Window.partitionBy())
    return counts.select(
        F.lit("Antibiotic Usage Details").alias("report_type"),
        "*",
        percent(F.col("record_count"), treated_hours).alias("percentage"),
    ).orderBy("antibiotic_count")


def top_combinations(dataset: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent hourly antibiotic combinations and their share of all hours with a drug list.

    Ties are broken by drug list in ascending order. Combinations can have high cardinality, so the total is computed
    in a scalar subquery to avoid moving them all to a single task.
    """
    spark = dataset.sparkSession
    path = new_folder(spark, "drug-lists")
    (
        dataset.filter(F.col("antibiotics_used").isNotNull())
        .groupBy("antibiotics_used")
        .agg(
            F.count("*").alias("usage_count"),
            F.count_distinct("stay_id").alias("unique_stays"),
        )
        .write.parquet(path)
    )
    combination_counts = spark.read.parquet(path)
    return (
        combination_counts.withColumn(
            "listed_hours", combination_counts.agg(F.sum("usage_count")).scalar()
        )
        .orderBy(F.desc("usage_count"), "antibiotics_used")
        .limit(k)
        .select(
            F.lit("Top Antibiotic Combinations").alias("report_type"),
            *combination_counts.columns,
            percent(F.col("usage_count"), F.col("listed_hours")).alias("percentage"),
        )
    )
