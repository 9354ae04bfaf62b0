"""Enrich lab results with the latest vital signs at draw time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardclock.catalogue import CHART, LAB, load_catalogue
from wardclock.operators.asof import join_as_of
from wardclock.operators.distributions import STAY_HOUR, hourly_medians
from wardclock.operators.joins import range_join
from wardclock.plans.extraction import (
    ADMISSION_KEYS,
    STAY_BOUNDS,
    chart_readings,
    icu_cohort,
)
from wardclock.sources.tables import Location, read_source
from wardclock.storage.workspace import stored


def vitals_at_lab_draws(spark: SparkSession, folder: Location) -> DataFrame:
    """As-of join each lab result in a cohort stay to the latest valid value and timestamp of each vital sign.

    The lookback is unbounded. Readings of a vital sign with the same timestamp are aggregated to their median.
    A result that falls within two stays is joined to the vitals of each.
    """
    cohort = icu_cohort(spark, folder)
    catalogue = load_catalogue(spark, folder)
    readings = chart_readings(
        read_source(spark, folder, CHART), cohort, catalogue
    ).filter(F.col("value").isNotNull())
    vitals = (
        hourly_medians(readings, "charttime")
        .groupBy(*STAY_HOUR, "charttime")
        .pivot("feature", list(catalogue.features(CHART)))
        .max("median_value")
        .drop("hour")
    )
    labevents = read_source(spark, folder, LAB, "labevent_id")
    cohort_labs = range_join(
        labevents, cohort.select(*STAY_BOUNDS, *ADMISSION_KEYS), ADMISSION_KEYS
    )
    lab_draws = cohort_labs.select(
        "labevent_id", "stay_id", "itemid", "charttime", "valuenum"
    )
    return join_as_of(lab_draws, stored(vitals, "vitals"), ["stay_id"])
