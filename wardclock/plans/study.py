"""Publishes the two tables that every study joins, bucketed so that the join needs no shuffle.

``sepsis_hours`` is the hourly dataset, and ``sepsis_stays`` is the cohort with each stay's onset and outcome. Both are
catalog tables bucketed by ``stay_id``, with the same bucket count and one sorted file per bucket. Spark can then join
and aggregate them bucket by bucket at any size. A stay has at most one row per hour, so even a high-frequency device
feed does not skew the buckets.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardclock.catalogue import FeatureCatalogue
from wardclock.plans.extraction import accept_onsets, icu_cohort, sepsis_dataset
from wardclock.session import run_concurrently
from wardclock.settings import DEFAULT_SETTINGS, Settings
from wardclock.sources.tables import Location, read_source, register_sources
from wardclock.storage.catalog import replacing_tables, create_scratch_database
from wardclock.storage.workspace import work_folder

HOURS_TABLE = "sepsis_hours"
STAYS_TABLE = "sepsis_stays"


class StudyTables(NamedTuple):
    """The published tables, read from the catalog."""

    hours: DataFrame
    stays: DataFrame


def publish_study_tables(
    spark: SparkSession, folder: Location, database: str | None = None
) -> DataFrame:
    """Publish the hourly and stay tables from registered sources, then join them to summarize each stay."""
    database = database or create_scratch_database(spark, "study")
    sources = (
        register_sources(spark, folder, database) if isinstance(folder, str) else folder
    )
    return summarize_stays(publish_by_stay(spark, sources, database))


def publish_by_stay(
    spark: SparkSession,
    sources: Location,
    database: str,
    settings: Settings = DEFAULT_SETTINGS,
    catalogue: FeatureCatalogue | None = None,
    buckets: int | None = None,
) -> StudyTables:
    """Replace both tables in ``database`` once both are written. Raise ``SourceError`` if a source is invalid.

    Downstream joins run one task per bucket. ``buckets`` defaults to the session's number of shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    admissions = read_source(spark, sources, "admissions", "hospital_expire_flag")
    database_uri = spark.catalog.getDatabase(database).locationUri
    table_names = [f"{database}.{HOURS_TABLE}", f"{database}.{STAYS_TABLE}"]

    def write(df: DataFrame, table_name: str, *sort_columns: str) -> None:
        # One bucket per task yields one file per bucket. With an explicit path, renaming the table moves no files.
        writer = (
            df.repartition(buckets, "stay_id")
            .write.bucketBy(buckets, "stay_id")
            .sortBy("stay_id", *sort_columns)
        )
        writer.saveAsTable(
            table_name, "parquet", path=f"{database_uri}/{table_name.rsplit('.', 1)[1]}"
        )

    with work_folder(spark), replacing_tables(spark, table_names) as (
        hours_staging,
        stays_staging,
    ):
        cohort = icu_cohort(spark, sources, settings)
        hours = sepsis_dataset(spark, sources, settings, catalogue, cohort=cohort)
        onsets = accept_onsets(read_source(spark, sources, "sepsis3"), cohort, settings)
        stays = (
            cohort.join(onsets.select("stay_id", "sepsis_time"), "stay_id", "left")
            .join(
                admissions.select("hadm_id", "hospital_expire_flag"), "hadm_id", "left"
            )
            .select(*cohort.columns, "sepsis_time", "hospital_expire_flag")
        )
        run_concurrently(
            spark,
            [
                partial(write, hours, hours_staging, "hour"),
                partial(write, stays, stays_staging),
            ],
        )
    return StudyTables(*map(spark.table, table_names))


def summarize_stays(tables: StudyTables) -> DataFrame:
    """Summarize each stay's outcome, labelled hours, and post-onset treatment and peak lactate.

    Stays without hourly rows are included.
    """
    after_onset = F.col("hour") >= F.col("sepsis_time")
    return (
        tables.stays.select(
            "stay_id", "subject_id", "sepsis_time", "hospital_expire_flag"
        )
        .join(tables.hours.drop("subject_id").hint("merge"), "stay_id", "left")
        .groupBy("stay_id", "subject_id", "sepsis_time", "hospital_expire_flag")
        .agg(
            F.count("hour").alias("hour_count"),
            F.count_if(F.col("sepsislabel") == 1).alias("positive_hours"),
            F.count_if(after_onset & (F.col("antibiotic_flag") == 1)).alias(
                "treated_hours_after_onset"
            ),
            F.max(F.when(after_onset, F.col("lactate"))).alias(
                "peak_lactate_after_onset"
            ),
        )
    )
