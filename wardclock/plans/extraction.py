"""Extracts one labelled row per stay and clock hour from seven tables of intensive-care records.

Jobs are defined first. Each takes a session and the location of the source tables, and reads and validates its inputs.
Their transformations follow in pipeline order: cohort selection, drug exposure, readings, onsets and assembly.
These take and return DataFrames, so incremental updates and streaming jobs can reuse them.
"""

import math
from collections.abc import Collection, Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wardclock.catalogue import CHART, FEATURES, LAB, FeatureCatalogue, load_catalogue
from wardclock.functions import floor_hour, hours_between, join_sorted_names
from wardclock.operators.distributions import (
    CELL_KEYS,
    STAY_HOUR,
    hourly_medians,
    hourly_panel,
)
from wardclock.operators.joins import range_join
from wardclock.operators.partitions import spread, estimate_num_partitions
from wardclock.session import run_concurrently
from wardclock.settings import BROAD_STUDY, DEFAULT_SETTINGS, Settings
from wardclock.sources.tables import Location, read_source
from wardclock.storage.workspace import stored

ADMISSION_KEYS = ["subject_id", "hadm_id"]
STAY_BOUNDS = ["stay_id", "icu_intime", "icu_outtime"]

# Maps the raw start and end columns of a stay to their names in the cohort.
COHORT_COLUMN_RENAMES = {"intime": "icu_intime", "outtime": "icu_outtime"}

# The dataset schema, in order: static stay attributes, hour, features, antibiotic exposure and label.
STAY_COLUMNS = {
    "subject_id": "bigint",
    "hadm_id": "bigint",
    "stay_id": "bigint",
    "gender": "string",
    "age": "int",
    "unit1": "int",
    "unit2": "int",
    "hospadmtime": "double",
    "iculos": "double",
}
EXPOSURE_COLUMNS = {
    "antibiotic_flag": "int",
    "antibiotic_count": "bigint",
    "antibiotics_used": "string",
}


def dataset_schema(features: Sequence[str] = FEATURES) -> str:
    """Return the DDL schema string for a dataset with the given features."""
    hourly_columns = {"hour": "timestamp_ntz", **dict.fromkeys(features, "double")}
    columns = {
        **STAY_COLUMNS,
        **hourly_columns,
        **EXPOSURE_COLUMNS,
        "sepsislabel": "int",
    }
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def sepsis_dataset(
    spark: SparkSession,
    folder: Location,
    settings: Settings = DEFAULT_SETTINGS,
    catalogue: FeatureCatalogue | None = None,
    *,
    cohort: DataFrame | None = None,
    features: Collection[str] | None = None,
    with_antibiotics: bool = True,
) -> DataFrame:
    """Build the 48-column dataset: one labelled row per stay and hour, with vitals, labs and antibiotics.

    Pass a precomputed ``cohort``, or a subset of one, to restrict the output to those stays. Selecting ``features`` or
    disabling ``with_antibiotics`` prunes the other columns and skips computing them; the rows and all remaining
    values are unchanged.
    """
    # Opening tables and counting stays mostly block the driver, so run the independent steps concurrently.
    cohort, catalogue, orders, chartevents, labevents, sepsis3 = run_concurrently(
        spark,
        [
            lambda: icu_cohort(spark, folder, settings) if cohort is None else cohort,
            lambda: catalogue or load_catalogue(spark, folder),
            lambda: (
                read_source(spark, folder, "antibiotic") if with_antibiotics else None
            ),
            *(
                partial(read_source, spark, folder, table)
                for table in (CHART, LAB, "sepsis3")
            ),
        ],
    )
    available = {*catalogue.features(CHART), *catalogue.features(LAB)}
    requested = available if features is None else set(features)
    if unknown := requested - available:
        raise ValueError(f"unknown features: {sorted(unknown)}")
    required = requested | {"sbp", "dbp"} if "map" in requested else requested

    def build_panel(events: DataFrame, table: str, join_keys: list[str]) -> DataFrame:
        rules = catalogue.for_table(table)
        names = [name for name in catalogue.features(table) if name in required]
        # With no features selected, only the hours are needed, so skip value cleaning.
        readings = (
            clean_measurements(events, rules)
            if names
            else events.filter(is_numeric_measurement(rules))
        )
        extra_keys = [key for key in join_keys if key != "stay_id"]
        return hourly_panel(
            range_join(readings, cohort.select(*STAY_BOUNDS, *extra_keys), join_keys),
            names,
            extra_keys,
        )

    inputs = run_concurrently(
        spark,
        [
            lambda: build_panel(chartevents, CHART, ["stay_id"]),
            lambda: build_panel(labevents, LAB, ADMISSION_KEYS),
            lambda: (
                exposure_periods(orders, cohort, settings) if with_antibiotics else None
            ),
            lambda: accept_onsets(sepsis3, cohort, settings),
        ],
    )
    return assemble_dataset(cohort, *inputs, settings).drop(*(required - requested))


def sepsis_dataset_custom(
    spark: SparkSession, folder: Location, settings: Settings = BROAD_STUDY
) -> DataFrame:
    """Build the dataset with custom thresholds, swapping mean and diastolic pressure into their correct columns."""
    return sepsis_dataset(
        spark, folder, settings, load_catalogue(spark, folder).exchanging("map", "dbp")
    )


def sepsis_dataset_point_in_time(spark: SparkSession, folder: Location) -> DataFrame:
    """Build the 48-column dataset with point-in-time correct features, to train bedside models without leakage.

    The standard dataset assigns a value to the hour in which it was measured, even if it was reported days later.
    Here a vital sign, which is stale by the next hour, is included only if it was stored before its own hour ended. A
    laboratory result is assigned to the stay in which it was drawn and the hour in which it was reported. Events
    with a null ``storetime`` are dropped.

    Every hour with a vital sign or a result has a row, regardless of later data, and ``iculos`` is the elapsed time
    in the ICU. Only cohort selection and the label still depend on future information.
    """
    cohort = icu_cohort(spark, folder)
    catalogue = load_catalogue(spark, folder)
    chartevents = read_source(spark, folder, "chartevents")
    labevents = read_source(spark, folder, "labevents")
    exposure = exposure_periods(read_source(spark, folder, "antibiotic"), cohort)
    onsets = accept_onsets(read_source(spark, folder, "sepsis3"), cohort)

    readings = chart_readings(
        chartevents.filter(floor_hour("storetime") <= F.col("charttime")),
        cohort,
        catalogue,
    )
    results = lab_readings(
        labevents.filter(F.col("storetime").isNotNull()), cohort, catalogue
    )
    reported = results.withColumn("hour", F.greatest("hour", floor_hour("storetime")))
    vitals = hourly_panel(readings, catalogue.features(CHART))
    labs = hourly_panel(reported, catalogue.features(LAB))

    is_measured = is_within_stay() & (F.col("has_vitals") | F.col("has_labs"))
    dataset = assemble_dataset(
        cohort, vitals, labs, exposure, onsets, chosen=is_measured
    )
    return (
        dataset.join(cohort.select("stay_id", "icu_intime"), "stay_id")
        .withColumn("iculos", hours_between("icu_intime", "hour"))
        .select(dataset.columns)
    )


def icu_cohort(
    spark: SparkSession, folder: Location, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Select adult ICU stays of at least eight hours, with their static features.

    Every other table joins to the cohort, so it is materialized to avoid recomputation and give Spark size statistics.
    """
    readers = [
        partial(read_source, spark, folder, table)
        for table in ("icustays", "patients", "admissions")
    ]
    return stored(select_cohort(*run_concurrently(spark, readers), settings), "cohort")


def antibiotic_hours(spark: SparkSession, folder: Location) -> DataFrame:
    """Compute the cohort's hourly antibiotic exposure from drug orders."""
    return hourly_exposure(
        read_source(spark, folder, "antibiotic"), icu_cohort(spark, folder)
    )


def sepsis_onsets(spark: SparkSession, folder: Location) -> DataFrame:
    """Find the accepted sepsis onset of each cohort stay."""
    return accept_onsets(
        read_source(spark, folder, "sepsis3"), icu_cohort(spark, folder)
    )


def vitals_hourly(
    spark: SparkSession, folder: Location, panel: str | None = None
) -> DataFrame:
    """Compute the cohort's hourly medians of all nine vital signs, or of one ``panel``, in a single scan."""
    catalogue = load_catalogue(spark, folder)
    features = catalogue.panel_features(panel) if panel else catalogue.features(CHART)
    rules = catalogue.for_panel(panel) if panel else catalogue
    chartevents = read_source(spark, folder, "chartevents")
    return hourly_panel(
        chart_readings(chartevents, icu_cohort(spark, folder), rules), features
    )


def vitals_basic(spark: SparkSession, folder: Location) -> DataFrame:
    """Return hourly heart rate, oxygen saturation and temperature in Celsius."""
    return vitals_hourly(spark, folder, "basic")


def vitals_pressure(spark: SparkSession, folder: Location) -> DataFrame:
    """Return hourly blood pressures, pooling invasive and non-invasive readings."""
    return vitals_hourly(spark, folder, "pressure")


def vitals_respiratory(spark: SparkSession, folder: Location) -> DataFrame:
    """Return hourly respiratory rate, end-tidal carbon dioxide and inspired oxygen."""
    return vitals_hourly(spark, folder, "respiratory")


def labs_hourly(
    spark: SparkSession, folder: Location, panel: str | None = None
) -> DataFrame:
    """Compute hourly medians of all 25 lab features, or of one ``panel``, including stays outside the cohort."""
    catalogue = load_catalogue(spark, folder)
    features = catalogue.panel_features(panel) if panel else catalogue.features(LAB)
    rules = catalogue.for_panel(panel) if panel else catalogue
    labevents = read_source(spark, folder, "labevents")
    stays = read_source(spark, folder, "icustays").withColumnsRenamed(
        COHORT_COLUMN_RENAMES
    )
    return hourly_panel(
        lab_readings(labevents, stays, rules), features, joined_on=ADMISSION_KEYS
    )


def labs_blood_gas(spark: SparkSession, folder: Location) -> DataFrame:
    """Return hourly blood gas results for every ICU stay."""
    return labs_hourly(spark, folder, "blood_gas")


def labs_liver_kidney(spark: SparkSession, folder: Location) -> DataFrame:
    """Return hourly liver and kidney results for every ICU stay."""
    return labs_hourly(spark, folder, "liver_kidney")


def labs_metabolic(spark: SparkSession, folder: Location) -> DataFrame:
    """Return hourly metabolic results for every ICU stay."""
    return labs_hourly(spark, folder, "metabolic")


def labs_electrolyte_cardiac(spark: SparkSession, folder: Location) -> DataFrame:
    """Return hourly electrolytes and cardiac markers for every ICU stay."""
    return labs_hourly(spark, folder, "electrolyte_cardiac")


def labs_hematology(spark: SparkSession, folder: Location) -> DataFrame:
    """Return hourly blood counts and coagulation results for every ICU stay."""
    return labs_hourly(spark, folder, "hematology")


def clean_chart_measurements(spark: SparkSession, folder: Location) -> DataFrame:
    """Return the cohort's chart readings at their original timestamps, with raw and cleaned values."""
    chartevents = read_source(spark, folder, "chartevents")
    return chart_readings(
        chartevents, icu_cohort(spark, folder), load_catalogue(spark, folder)
    ).select(
        "stay_id",
        "charttime",
        "hour",
        "itemid",
        "feature",
        "valuenum",
        F.col("value").alias("clean_value"),
    )


def assign_labs_to_stays(spark: SparkSession, folder: Location) -> DataFrame:
    """Join every laboratory result, regardless of item, to each ICU stay during which it was drawn."""
    labevents = read_source(spark, folder, "labevents")
    stays = read_source(spark, folder, "icustays").withColumnsRenamed(
        COHORT_COLUMN_RENAMES
    )
    return range_join(
        labevents, stays.select(*STAY_BOUNDS, *ADMISSION_KEYS), ADMISSION_KEYS
    ).select(
        "labevent_id",
        "stay_id",
        "itemid",
        "charttime",
        "valuenum",
        hours_between("icu_intime", "charttime").alias("hours_since_intime"),
        F.count("*").over(Window.partitionBy("labevent_id")).alias("stay_matches"),
    )


def hourly_medians_long(spark: SparkSession, folder: Location) -> DataFrame:
    """Return hourly medians in long format, with the count and range of the underlying readings."""
    cohort = icu_cohort(spark, folder)
    catalogue = load_catalogue(spark, folder)
    stays = read_source(spark, folder, "icustays").withColumnsRenamed(
        COHORT_COLUMN_RENAMES
    )
    readings = chart_readings(
        read_source(spark, folder, "chartevents"), cohort, catalogue
    )
    results = lab_readings(read_source(spark, folder, "labevents"), stays, catalogue)
    return hourly_medians(readings).union(hourly_medians(results))


def approx_hourly_medians(
    spark: SparkSession, folder: Location, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the hourly vital medians in bounded memory, regardless of a device feed's sampling rate.

    Intended for high-cardinality feeds: each task partially aggregates an hour into a small mergeable sketch. The
    estimate is an observed value within ``rank_error`` of the median rank.
    """
    chartevents = read_source(spark, folder, "chartevents")
    estimate = F.percentile_approx("value", 0.5, math.ceil(1 / rank_error))
    return (
        chart_readings(
            chartevents, icu_cohort(spark, folder), load_catalogue(spark, folder)
        )
        .filter(F.col("value").isNotNull())
        .groupBy(CELL_KEYS)
        .agg(F.count("*").alias("value_count"), estimate.alias("median_estimate"))
    )


def align_panels(spark: SparkSession, folder: Location) -> DataFrame:
    """Align vitals, labs and antibiotics by stay and hour, including hours that the dataset excludes."""
    cohort = icu_cohort(spark, folder)
    catalogue = load_catalogue(spark, folder)
    readings = chart_readings(
        read_source(spark, folder, "chartevents"), cohort, catalogue
    )
    exposure = hourly_exposure(read_source(spark, folder, "antibiotic"), cohort)
    aligned = align_hours(
        vitals=hourly_panel(readings, catalogue.features(CHART)),
        labs=labs_hourly(spark, folder),
        antibiotics=exposure.drop("antibiotic_flag"),
    )
    return aligned.select("*", "vitals.*", "labs.*", "antibiotics.*").drop(
        "vitals", "labs", "antibiotics"
    )


def select_cohort(
    icustays: DataFrame,
    patients: DataFrame,
    admissions: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each stay whose length and age are non-null and meet ``settings``, with its bounds and static features.

    ``unit1`` and ``unit2`` flag medical and surgical units. ``iculos`` is the total length of stay, so using it as a
    model feature leaks future information.
    """
    return (
        icustays.select(
            "stay_id", *ADMISSION_KEYS, "first_careunit", "intime", "outtime"
        )
        .join(
            patients.select("subject_id", "gender", "anchor_age", "anchor_year"),
            "subject_id",
        )
        .join(admissions.select("hadm_id", "admittime"), "hadm_id")
        .select(
            "stay_id",
            *ADMISSION_KEYS,
            F.col("intime").alias("icu_intime"),
            F.col("outtime").alias("icu_outtime"),
            F.when(F.col("first_careunit").contains("MICU"), 1)
            .otherwise(0)
            .alias("unit1"),
            F.when(F.col("first_careunit").contains("SICU"), 1)
            .otherwise(0)
            .alias("unit2"),
            hours_between("intime", "outtime").alias("iculos"),
            "gender",
            age_at_admission().alias("age"),
            hours_between("admittime", "intime").alias("hospadmtime"),
        )
        .filter(
            (F.col("iculos") >= settings.min_stay_hours)
            & F.col("age").between(settings.min_age, settings.max_age)
        )
    )


def age_at_admission() -> Column:
    """Return the patient's anchor age, adjusted to the year of hospital admission."""
    return (
        F.col("anchor_age").cast("bigint") + F.year("admittime") - F.col("anchor_year")
    ).try_cast("int")


def clip_orders(
    orders: DataFrame, cohort: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Clip each order to its stay and set ``outcome`` to 'kept' or the first matching exclusion reason.

    Open orders end at ICU discharge. The clipped interval is given as exact timestamps, ``clipped_start`` to
    ``clipped_stop``, and as clock hours, ``first_hour`` to ``last_hour``. Its start may be later than its end.
    """
    start = F.col("starttime")
    stop = F.coalesce("stoptime", "icu_outtime")
    intime = F.col("icu_intime")
    outcome = (
        F.when(intime.isNull(), "no_cohort_stay")
        .when(start.isNull(), "no_start")
        .when((start >= F.col("icu_outtime")) | (stop <= intime), "no_overlap")
        .when(
            start < intime - timedelta(hours=settings.order_lookback_hours),
            "started_too_early",
        )
        .otherwise("kept")
    )
    clipped_bounds = {
        "clipped_start": F.greatest(start, intime),
        "clipped_stop": F.least(stop, "icu_outtime"),
    }
    return (
        orders.select("stay_id", "antibiotic", "starttime", "stoptime")
        .join(cohort.select(STAY_BOUNDS), "stay_id", "left")
        .withColumns({"outcome": outcome, **clipped_bounds})
        .withColumns(
            {
                "first_hour": floor_hour("clipped_start"),
                "last_hour": floor_hour("clipped_stop"),
            }
        )
    )


def select_valid_orders(
    orders: DataFrame, cohort: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the orders kept by ``clip_orders``. Ward orders are dropped first, as their null key would cause skew."""
    icu_orders = orders.filter(F.col("stay_id").isNotNull())
    return clip_orders(icu_orders, cohort, settings).filter(F.col("outcome") == "kept")


def hourly_regimens(orders: DataFrame) -> DataFrame:
    """Expand valid orders to one row per stay and hour, ``first_hour`` to ``last_hour``, with drugs in ``regimen``.

    An order with a null drug name covers its hours but adds no name. Orders are shuffled once, as daily segments, and
    only then exploded to hours. Segments are deduplicated, so a day has few per drug however many orders the stay has.
    """
    midnight = F.col("day").cast("timestamp_ntz")
    start = F.greatest("first_hour", midnight)
    end = F.least("last_hour", midnight + timedelta(hours=23))
    daily_segments = (
        orders.filter(F.col("first_hour") <= F.col("last_hour"))
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    F.col("first_hour").cast("date"), F.col("last_hour").cast("date")
                )
            ),
        )
        .groupBy("stay_id", "day")
        .agg(
            F.collect_set(
                F.struct("antibiotic", start.alias("since"), end.alias("until"))
            ).alias("pieces"),
            F.min(start).alias("since"),
            F.max(end).alias("until"),
        )
    )
    active_segments = F.filter(
        "pieces",
        lambda segment: F.col("hour").between(segment["since"], segment["until"]),
    )
    return (
        daily_segments.withColumn(
            "hour", F.explode(F.sequence("since", "until", F.lit(timedelta(hours=1))))
        )
        .select(*STAY_HOUR, active_segments["antibiotic"].alias("names"))
        .filter(F.size("names") > 0)
        .select(*STAY_HOUR, F.array_distinct(F.array_compact("names")).alias("regimen"))
    )


def regimen_periods(orders: DataFrame) -> DataFrame:
    """Return ``hourly_regimens`` as periods from ``hour`` to ``last_hour`` within which no order starts or stops.

    Cost scales with the number of orders, not their duration. Start and stop deltas are summed per drug and hour before
    each stay is sorted in a single task. Each drug is then exploded across the periods in which it is active.
    """
    one_hour = timedelta(hours=1)
    index = F.col("turn")
    is_running = F.col("is_running")
    deltas = F.create_map(
        "first_hour", F.lit(1), F.col("last_hour") + one_hour, F.lit(-1)
    )
    stay_window = Window.partitionBy("stay_id")
    drug_window = Window.partitionBy("stay_id", "antibiotic").orderBy("turn")
    return (
        orders.filter(F.col("first_hour") <= F.col("last_hour"))
        .select("stay_id", "antibiotic", F.explode(deltas).alias("hour", "step"))
        .groupBy(*STAY_HOUR, "antibiotic")
        .agg(F.sum("step").alias("step"))
        .repartition("stay_id")
        .withColumn("turn", F.dense_rank().over(stay_window.orderBy("hour")))
        .withColumns(
            {
                "is_running": F.sum("step").over(drug_window) > 0,
                "next_turn": F.lead(index).over(drug_window),
            }
        )
        .withColumn(
            "turn",
            F.explode(
                F.sequence(
                    index, F.when(is_running, F.col("next_turn") - 1).otherwise(index)
                )
            ),
        )
        .groupBy("stay_id", "turn")
        .agg(
            F.max("hour").alias("hour"),
            F.bool_or(is_running).alias("is_running"),
            F.collect_list(F.when(is_running, F.col("antibiotic"))).alias("regimen"),
        )
        .withColumn(
            "last_hour", F.lead("hour").over(stay_window.orderBy("turn")) - one_hour
        )
        .filter(is_running)
        .select(*STAY_HOUR, "last_hour", "regimen")
    )


def hourly_exposure(
    orders: DataFrame, cohort: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the drug count and sorted drug names for each cohort stay and hour with an active order."""
    return _as_exposure(hourly_regimens(select_valid_orders(orders, cohort, settings)))


def exposure_periods(
    orders: DataFrame, cohort: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``hourly_exposure`` as periods from ``hour`` to ``last_hour``.

    The dataset needs exposure only for measured hours. With periods, an open order in a stay with a sentinel end
    date produces one row instead of millions.
    """
    return _as_exposure(regimen_periods(select_valid_orders(orders, cohort, settings)))


def _as_exposure(regimens: DataFrame) -> DataFrame:
    return regimens.select(
        *regimens.drop("regimen").columns,
        F.size("regimen").cast("bigint").alias("antibiotic_count"),
        join_sorted_names("regimen").alias("antibiotics_used"),
        F.lit(1).alias("antibiotic_flag"),
    )


def is_numeric_measurement(catalogue: FeatureCatalogue) -> Column:
    """Match catalogued items with a non-null value. Unlike a join to the rules, this is pushed down to the scan."""
    return F.col("itemid").isin(catalogue.itemids) & F.col("valuenum").isNotNull()


def clean_measurements(events: DataFrame, catalogue: FeatureCatalogue) -> DataFrame:
    """Return numeric events that match a rule, with their ``feature`` and their ``value`` in the feature's unit.

    Out-of-range and NaN readings get a null ``value``. Their rows are retained because the hour was still charted.
    """
    rules = catalogue.to_frame(events.sparkSession).drop("linksto", "panel")
    raw_value = F.col("valuenum")
    converted = F.when(F.col("fahrenheit"), (raw_value - 32) * 5 / 9).otherwise(
        raw_value
    )
    return (
        events.filter(is_numeric_measurement(catalogue))
        .join(F.broadcast(rules), "itemid")
        .withColumn(
            "value",
            F.when(
                raw_value.between(F.col("valid_low"), F.col("valid_high")), converted
            ),
        )
        .drop("valid_low", "valid_high", "fahrenheit")
    )


def chart_readings(
    chartevents: DataFrame, stays: DataFrame, catalogue: FeatureCatalogue
) -> DataFrame:
    """Return the cleaned chart events that fall within the stay they reference, with their ``hour``."""
    cleaned = clean_measurements(chartevents, catalogue.for_table(CHART))
    return range_join(cleaned, stays.select(STAY_BOUNDS), ["stay_id"])


def lab_readings(
    labevents: DataFrame, stays: DataFrame, catalogue: FeatureCatalogue
) -> DataFrame:
    """Range-join cleaned laboratory results to stays by patient, admission and time, with one row per match."""
    cleaned = clean_measurements(labevents, catalogue.for_table(LAB))
    return range_join(
        cleaned, stays.select(*STAY_BOUNDS, *ADMISSION_KEYS), ADMISSION_KEYS
    )


def onset_times(sepsis3: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Derive ``sepsis_time`` as the earlier of suspected infection and organ failure, and validate their time gap."""
    diff_hours = hours_between("suspected_infection_time", "sofa_time")
    is_within_window = diff_hours.between(
        -settings.sofa_before_hours, settings.sofa_after_hours
    )
    return sepsis3.select(
        "stay_id",
        F.least("suspected_infection_time", "sofa_time").alias("sepsis_time"),
        "sepsis3",
        F.col("suspected_infection_time").alias("suspicion_time"),
        "sofa_time",
        F.coalesce(is_within_window, F.lit(False)).alias("time_window_valid"),
        diff_hours.alias("time_diff_hours"),
    )


def accept_onsets(
    sepsis3: DataFrame, cohort: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cohort's confirmed onsets within the window and after the warm-up, including any after discharge.

    A stay whose onset is rejected is treated as non-septic.
    """
    return (
        onset_times(sepsis3, settings)
        .filter(F.col("sepsis3") & F.col("time_window_valid"))
        .join(cohort.select("stay_id", "icu_intime"), "stay_id")
        .filter(
            F.col("sepsis_time")
            >= F.col("icu_intime") + timedelta(hours=settings.warmup_hours)
        )
        .drop("icu_intime")
    )


def assemble_dataset(
    cohort: DataFrame,
    vitals: DataFrame,
    labs: DataFrame,
    exposure: DataFrame | None,
    onsets: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    chosen: Column | None = None,
) -> DataFrame:
    """Assemble the labelled hourly table from the features present in the two panels.

    ``chosen`` is the row filter and defaults to ``is_eligible_hour``. ``exposure`` may hold hours or periods;
    if it is None, its columns are omitted. A stay has at most one row per hour here, regardless of its raw event
    volume, so it is safe to partition by stay.
    """
    feature_names = [
        name for name in (*vitals.columns, *labs.columns) if name not in STAY_HOUR
    ]
    columns = {
        name: F.col("vitals" if name in vitals.columns else "labs")[name]
        for name in (*FEATURES, *feature_names)
        if name in feature_names
    }
    if {"sbp", "dbp", "map"}.issubset(columns):
        # Impute missing mean pressure with the standard formula: diastole lasts about twice as long as systole.
        columns["map"] = F.coalesce(
            columns["map"], (columns["sbp"] + 2 * columns["dbp"]) / 3
        )

    panels = {"labs": labs, "vitals": vitals}
    stay_exprs = {"chosen": is_eligible_hour() if chosen is None else chosen}
    if exposure is not None:
        panels["exposure"] = exposure
        if "last_hour" in exposure.columns:
            latest_period = F.last("exposure", ignorenulls=True).over(
                _stay_window(until=Window.currentRow)
            )
            stay_exprs["exposure"] = F.when(
                F.col("hour") <= latest_period["last_hour"], latest_period
            )
        columns["antibiotic_flag"] = F.coalesce("exposure.antibiotic_flag", F.lit(0))
        columns["antibiotic_count"] = F.coalesce("exposure.antibiotic_count", F.lit(0))
        columns["antibiotics_used"] = F.col("exposure.antibiotics_used")
    columns["sepsislabel"] = F.when(
        is_positive_hour(settings.lead_hours, settings.warmup_hours), 1
    ).otherwise(0)

    stays = cohort.join(onsets.select("stay_id", "sepsis_time"), "stay_id", "left")
    aligned = align_hours(**panels)
    if num_partitions := estimate_num_partitions(aligned):
        # Co-partition the stays, or Spark may reshuffle the hourly rows into fewer, larger partitions to match them.
        stays = stays.repartition(num_partitions, "stay_id")
    return (
        aligned.join(stays, "stay_id")
        .withColumns(stay_exprs)
        .filter(F.col("chosen"))
        .select(
            *STAY_COLUMNS,
            "hour",
            *(column.alias(name) for name, column in columns.items()),
        )
    )


def filter_to_measured_days(hours: DataFrame, *panels: DataFrame) -> DataFrame:
    """Filter ``hours`` to the days on which any panel has a row for the same stay.

    Joining on both stay and day avoids skew: the millions of hours up to a sentinel date are spread across tasks.
    """
    day = F.col("hour").cast("date").alias("day")
    measured_days = reduce(
        DataFrame.union, (panel.select("stay_id", day) for panel in panels)
    ).distinct()
    return (
        hours.select("*", day)
        .join(measured_days, ["stay_id", "day"], "left_semi")
        .select(hours.columns)
    )


def align_hours(**panels: DataFrame) -> DataFrame:
    """Combine panels into one row for every stay and hour present in any of them.

    Each panel becomes a struct column of the same name. ``has_<name>`` flags whether it has the row, even if all
    its values are null. This takes a single shuffle, whereas full outer joins take one per panel,
    and the result is partitioned by stay and sorted by hour for downstream steps.
    """
    struct_panels = [
        panel.select(
            *STAY_HOUR,
            F.struct(
                [column for column in panel.columns if column not in STAY_HOUR]
            ).alias(name),
        )
        for name, panel in panels.items()
    ]
    return (
        spread(
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), struct_panels
            ),
            "stay_id",
        )
        .groupBy(STAY_HOUR)
        .agg(
            *((F.count(name) > 0).alias(f"has_{name}") for name in panels),
            *(F.first(name, ignorenulls=True).alias(name) for name in panels),
        )
    )


def is_within_stay() -> Column:
    """Check whether ``hour`` starts during the stay. This excludes a partial first hour but not a partial last hour."""
    return F.col("hour").between(F.col("icu_intime"), F.col("icu_outtime"))


def is_eligible_hour() -> Column:
    """Check whether an aligned hour belongs in the dataset.

    An hour is eligible if it is within the stay and has vitals. Only a stay with no such hours falls back to its
    in-stay hours with laboratory results. Drug exposure alone never makes an hour eligible.
    """
    within_stay = is_within_stay()
    has_vitals = F.col("has_vitals")
    stay_has_vitals = F.bool_or(within_stay & has_vitals).over(
        _stay_window(until=Window.unboundedFollowing)
    )
    return within_stay & F.when(stay_has_vitals, has_vitals).otherwise(
        F.col("has_labs")
    )


def _stay_window(until: int) -> WindowSpec:
    """Return a per-stay window that reuses the sort order of aligned hours. Windows sharing it run in one pass."""
    return (
        Window.partitionBy("stay_id")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, until)
    )


def is_positive_hour(lead_hours: float, warmup_hours: float) -> Column:
    """Check whether ``hour`` starts after the warm-up and no earlier than ``lead_hours`` before the onset.

    Once true, the condition holds until discharge.
    """
    is_past_lead_start = F.col("hour") >= F.col("sepsis_time") - timedelta(
        hours=lead_hours
    )
    return is_past_lead_start & (
        F.col("hour") >= F.col("icu_intime") + timedelta(hours=warmup_hours)
    )
