"""Clusters stays into clinical phenotypes using their first 24 hours of measurements."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardclock.models.logistic import compute_scales
from wardclock.plans.extraction import icu_cohort, sepsis_dataset
from wardclock.session import run_concurrently
from wardclock.sources.tables import Location
from wardclock.storage.workspace import new_folder

# Markers of circulation, respiration, temperature, renal function, coagulation and immune response.
PHENOTYPE_FEATURES = (
    "hr",
    "o2sat",
    "temp",
    "sbp",
    "resp",
    "creatinine",
    "platelets",
    "wbc",
)


def stay_phenotypes(spark: SparkSession, folder: Location, types: int = 4) -> DataFrame:
    """Cluster stays by their first-day means, and return each stay's phenotype and distance to its centroid."""
    cohort_df = icu_cohort(spark, folder)
    path = new_folder(spark, "first-day-means")
    is_first_day = F.col("hour") < F.col("icu_intime") + timedelta(hours=24)
    (
        sepsis_dataset(
            spark,
            folder,
            cohort=cohort_df,
            features=PHENOTYPE_FEATURES,
            with_antibiotics=False,
        )
        .join(cohort_df.select("stay_id", "icu_intime"), "stay_id")
        .groupBy("stay_id")
        .agg(
            *(
                F.avg(F.when(is_first_day, F.col(name))).alias(name)
                for name in PHENOTYPE_FEATURES
            )
        )
        .write.parquet(path)
    )
    return cluster_stays(spark.read.parquet(path), PHENOTYPE_FEATURES, types)


def cluster_stays(
    stays_df: DataFrame, features: Sequence[str], types: int, num_runs: int = 3
) -> DataFrame:
    """Cluster stays by k-means on standardised, mean-imputed features, keeping the run with the lowest training cost.

    ``stays_df`` is scanned several times, so pass a materialised table.
    """
    if stays_df.isEmpty():
        return stays_df.select(
            "stay_id", F.lit(0).alias("phenotype"), F.lit(0.0).alias("distance")
        )
    feature_array = F.array(
        [scale.standardised() for scale in compute_scales(stays_df, features)]
    )
    features_df = stays_df.select("stay_id", feature_array.alias("point")).withColumn(
        "features", array_to_vector("point")
    )
    estimators = [
        KMeans(k=types, seed=seed, predictionCol="phenotype", maxIter=100, tol=0.005)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        stays_df.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    clustered_df = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )

    dims = range(len(features))
    centroid = F.array(*(F.avg(F.col("point")[dim]) for dim in dims))
    # One row per cluster, so it is safe to broadcast.
    centroids_df = clustered_df.groupBy("phenotype").agg(centroid.alias("centre"))
    squared_distance = sum(
        (F.col("point")[dim] - F.col("centre")[dim]) ** 2 for dim in dims
    )
    return clustered_df.join(F.broadcast(centroids_df), "phenotype").select(
        "stay_id", "phenotype", F.sqrt(squared_distance).alias("distance")
    )
