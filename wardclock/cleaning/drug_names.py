"""Entity resolution for drug names, whose spelling variants the extraction counts as separate antibiotics.

Orders are first aggregated to distinct names. Names that match after lowercasing and trimming, or are transitively
linked by a small edit distance, form one cluster whose most frequent spelling is the canonical name. Different drugs
can have similar names, so the links are persisted for a pharmacist to review.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardclock.functions import to_hour_index
from wardclock.operators.joins import join_lookup
from wardclock.operators.similarity import connected_components, find_similar_pairs
from wardclock.plans.extraction import (
    hourly_exposure,
    icu_cohort,
    select_valid_orders,
    regimen_periods,
)
from wardclock.sources.tables import Location, read_source
from wardclock.storage import files
from wardclock.storage.workspace import new_folder, stored

CHARACTERS_PER_EDIT = 5


def resolve_antibiotic_names(
    spark: SparkSession, folder: Location, output: str | None = None
) -> DataFrame:
    """Return each raw drug name with its resolved name and the exposure hours per spelling and per resolved drug.

    Overwrites two tables in ``output``: the ``links`` between names, and ``antibiotic_hours`` using resolved names.
    """
    orders = read_source(spark, folder, "antibiotic")
    cohort = icu_cohort(spark, folder)
    output = output or new_folder(spark, "drugs")
    name_counts = stored(count_orders_by_drug_name(orders), "names")

    links = find_similar_pairs(
        name_counts.select(F.col("normal_name").alias("text")), CHARACTERS_PER_EDIT
    )
    with files.replacing(spark, f"{output}/links") as staging_dir:
        links.toDF("normal_name", "linked_name", "distance").write.parquet(staging_dir)
    name_mapping = stored(
        resolve_names(name_counts, spark.read.parquet(f"{output}/links")), "drugs"
    )

    resolved_orders = with_resolved_names(orders, name_mapping)
    with files.replacing(spark, f"{output}/antibiotic_hours") as staging_dir:
        hourly_exposure(resolved_orders, cohort).write.parquet(staging_dir)

    name_hours = _sum_hours_by_name(orders, cohort).toDF("antibiotic", "name_hours")
    drug_hours = stored(
        _sum_hours_by_name(resolved_orders, cohort).toDF("resolved_name", "drug_hours"),
        "drug-hours",
    )
    return (
        join_lookup(
            name_mapping.join(name_hours, "antibiotic", "left"),
            drug_hours,
            ["resolved_name"],
            "antibiotic",
            "left",
        )
        .fillna(0, ["name_hours", "drug_hours"])
        .select(*name_mapping.columns, "name_hours", "drug_hours")
    )


def count_orders_by_drug_name(orders: DataFrame) -> DataFrame:
    """Return each non-null ``antibiotic`` with its ``order_count`` and its lowercased, trimmed ``normal_name``."""
    counts = (
        orders.dropna(subset="antibiotic")
        .groupBy("antibiotic")
        .agg(F.count("*").alias("order_count"))
    )
    return counts.withColumn("normal_name", F.lower(F.trim("antibiotic")))


def resolve_names(name_counts: DataFrame, links: DataFrame) -> DataFrame:
    """Cluster the output of ``count_orders_by_drug_name`` by ``links``, adding ``resolved_name`` and ``link_count``.

    ``links`` holds pairs of ``normal_name`` and ``linked_name``, either as generated or after review. Each cluster
    resolves to its most frequent spelling, with ties going to the first in code point order.
    """
    endpoints = links.select(
        F.explode(F.array("normal_name", "linked_name")).alias("normal_name")
    )
    link_counts = endpoints.groupBy("normal_name").agg(F.count("*").alias("link_count"))
    components = connected_components(links.select("normal_name", "linked_name")).toDF(
        "normal_name", "drug"
    )
    clustered = (
        name_counts.join(link_counts, "normal_name", "left")
        .join(components, "normal_name", "left")
        .withColumns(
            {
                "drug": F.coalesce("drug", "normal_name"),
                "link_count": F.coalesce("link_count", F.lit(0)),
            }
        )
    )
    most_frequent_name = F.min_by(
        "antibiotic", F.struct(-F.col("order_count"), "antibiotic")
    ).alias("resolved_name")
    canonical_names = stored(
        clustered.groupBy("drug").agg(most_frequent_name), "spellings"
    )
    return join_lookup(clustered, canonical_names, ["drug"], "antibiotic").select(
        "antibiotic", "normal_name", "resolved_name", "order_count", "link_count"
    )


def with_resolved_names(orders: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Replace ``antibiotic`` with its ``resolved_name`` from ``name_mapping``, leaving unmatched names unchanged."""
    joined = join_lookup(
        orders,
        name_mapping.select("antibiotic", "resolved_name"),
        ["antibiotic"],
        "starttime",
        "left",
    )
    return joined.withColumn(
        "antibiotic", F.coalesce("resolved_name", "antibiotic")
    ).select(orders.columns)


def _sum_hours_by_name(orders: DataFrame, cohort: DataFrame) -> DataFrame:
    duration_hours = to_hour_index("last_hour") - to_hour_index("hour") + 1
    periods = regimen_periods(select_valid_orders(orders, cohort)).withColumn(
        "name", F.explode("regimen")
    )
    return periods.groupBy("name").agg(F.sum(duration_hours))
