"""Coverage, distribution and correlation of the hourly features."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardclock.catalogue import FEATURES
from wardclock.functions import TOLERANCE
from wardclock.operators.distributions import STAY_HOUR, describe
from wardclock.plans.extraction import icu_cohort, sepsis_dataset
from wardclock.sources.tables import Location
from wardclock.storage.workspace import new_folder


def feature_profile(
    spark: SparkSession, folder: Location, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Profile the coverage and distribution of each feature by sepsis label.

    Returns one row per feature and label, with exact quartiles. Features that are never measured are included.
    """
    path = new_folder(spark, "dataset")
    sepsis_dataset(
        spark, folder, features=features, with_antibiotics=False
    ).write.parquet(path)
    dataset = spark.read.parquet(path)

    group_keys = ["feature", "sepsislabel"]
    coverage = (
        dataset.groupBy("sepsislabel", "stay_id")
        .agg(
            F.count("*").alias("hours"),
            *(F.count(name).alias(name) for name in features)
        )
        .unpivot(["sepsislabel", "hours"], list(features), "feature", "measured_hours")
        .groupBy(group_keys)
        .agg(
            F.sum("hours").alias("row_count"),
            F.sum("measured_hours").alias("value_count"),
            F.count_if(F.col("measured_hours") > 0).alias("stay_count"),
            (1 - F.sum("measured_hours") / F.sum("hours")).alias("missing_share"),
        )
    )
    values = dataset.unpivot("sepsislabel", list(features), "feature", "value")
    distributions = describe(values, group_keys, p25=0.25, p50=0.5, p75=0.75).select(
        *group_keys,
        "mean_value",
        "sd_value",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value"
    )
    return coverage.join(distributions, group_keys, "left")


def feature_correlations(
    spark: SparkSession, folder: Location, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over the hours in which both were measured.

    No imputation or self-join is used. Each row updates the running moments of its non-null column pairs, and only
    those partial aggregates are shuffled. The correlation is null for fewer than three rows or a constant column.
    """
    names = sorted(features)
    dataset = sepsis_dataset(spark, folder, features=names, with_antibiotics=False)

    indexed_values = F.transform(
        F.array(names),
        lambda value, index: F.struct(index.alias("column"), value.alias("value")),
    )
    is_nonconstant = [
        F.max(column) - F.min(column) > TOLERANCE for column in ("a.value", "b.value")
    ]
    coefficient = F.try_divide(
        F.covar_pop("a.value", "b.value"),
        F.stddev_pop("a.value") * F.stddev_pop("b.value"),
    )
    correlations = (
        dataset.select(
            F.filter(indexed_values, lambda entry: entry["value"].isNotNull()).alias(
                "filled"
            )
        )
        .select("filled", F.posexplode("filled").alias("position", "b"))
        .select(F.explode(F.slice("filled", 1, F.col("position"))).alias("a"), "b")
        .groupBy(
            F.col("a.column").alias("column_a"), F.col("b.column").alias("column_b")
        )
        .agg(
            F.count("*").alias("pair_count"),
            F.when(
                (F.count("*") >= 3) & is_nonconstant[0] & is_nonconstant[1], coefficient
            ).alias("correlation"),
        )
    )
    pairs = [
        {"column_a": a, "feature_a": names[a], "column_b": b, "feature_b": names[b]}
        for a, b in combinations(range(len(names)), 2)
    ]
    return (
        spark.createDataFrame(pa.Table.from_pylist(pairs))
        .join(correlations, ["column_a", "column_b"], "left")
        .fillna(0, ["pair_count"])
        .select("feature_a", "feature_b", "pair_count", "correlation")
    )


def first_day_summary(
    spark: SparkSession, folder: Location, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Summarise each feature over a stay's first 24 hours, the standard window for condition on admission.

    Returns one row per stay and feature that has a value in an hour starting within a day of ICU admission.
    """
    cohort = icu_cohort(spark, folder)
    peak_value = F.max("value").over(Window.partitionBy("stay_id", "feature"))
    return (
        sepsis_dataset(
            spark, folder, cohort=cohort, features=features, with_antibiotics=False
        )
        .join(cohort.select("stay_id", "icu_intime"), "stay_id")
        .filter(F.col("hour") < F.col("icu_intime") + timedelta(hours=24))
        .unpivot(STAY_HOUR, list(features), "feature", "value")
        .filter(F.col("value").isNotNull())
        .withColumn("at_peak", peak_value - F.col("value") <= TOLERANCE)
        .groupBy("stay_id", "feature")
        .agg(
            F.count("*").alias("value_count"),
            F.min_by("value", "hour").alias("first_reading"),
            F.max_by("value", "hour").alias("last_reading"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.min(F.when(F.col("at_peak"), F.col("hour"))).alias("peak_hour"),
        )
    )
