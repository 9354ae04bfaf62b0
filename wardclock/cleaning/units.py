"""Converts measurements from their recorded units before validating them against their plausible ranges.

The extraction ignores units, so it masks a glucose recorded in g/L and accepts a pressure recorded in kPa. Here each
unit is an affine map to its family's standard unit, and a conversion composes one map with the inverse of another.
The only join is against the broadcast rules, so the events are scanned once and never shuffled.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardclock.catalogue import CHART, LAB, FeatureCatalogue, load_catalogue
from wardclock.functions import TOLERANCE
from wardclock.plans.extraction import is_numeric_measurement, sepsis_dataset
from wardclock.sources.tables import IngestResult, Location, open_sources, read_source
from wardclock.storage.workspace import new_folder


class Unit(NamedTuple):
    """A unit of measure. Values convert to its family's ``standard`` unit as ``(value - zero) * scale``."""

    standard: str
    scale: float
    zero: float = 0.0


CELSIUS = Unit("°C", 1.0)
FAHRENHEIT = Unit("°C", 5 / 9, 32.0)

# Base-10 exponents of mass units relative to grams and of volume units relative to litres.
_MASS_EXPONENTS = {"g": 0, "mg": -3, "ug": -6, "ng": -9}
_VOLUME_EXPONENTS = {"l": 0, "dl": -1, "ml": -3}

# Convertible units, keyed by lowercase name.
UNITS = {
    "°c": CELSIUS,
    "°f": FAHRENHEIT,
    "kpa": Unit("kPa", 1.0),
    "mmhg": Unit("kPa", 1 / 7.50062),
    **{
        f"{m}/{v}": Unit("g/L", 10.0 ** (_MASS_EXPONENTS[m] - _VOLUME_EXPONENTS[v]))
        for m in _MASS_EXPONENTS
        for v in _VOLUME_EXPONENTS
    },
}

USABLE_OUTCOMES = ("valid", "rescaled")


def harmonize_measurement_units(
    spark: SparkSession, folder: Location, output: str | None = None
) -> DataFrame:
    """Return each chart and lab measurement in a standard unit, or with the reason it is unusable."""
    return reduce(
        DataFrame.union,
        write_harmonized_events(spark, folder, output or new_folder(spark, "units")),
    )


def sepsis_dataset_harmonized(spark: SparkSession, folder: Location) -> DataFrame:
    """Build the 48-column dataset, converting units and correcting scale errors before masking.

    The result has the same rows as the standard dataset. Values without a unit are used as is, and values with an
    inconvertible unit are masked.
    """
    catalogue = load_catalogue(spark, folder)
    item_dictionary = read_source(spark, folder, "item_dictionary", "unitname")
    value = F.when(F.col("outcome") == "no_unit", F.col("valuenum")).otherwise(
        F.col("expected_value")
    )
    converted_tables = {}
    for table in (CHART, LAB):
        harmonized = harmonize(
            read_source(spark, folder, table, "valueuom"),
            catalogue.for_table(table),
            item_dictionary,
        )
        # NaN is non-null but fails every range check, so the value is masked while its hour still counts as charted.
        converted_tables[table] = harmonized.withColumn(
            "valuenum", F.coalesce(value, F.lit(float("nan")))
        )
    return sepsis_dataset(
        spark, open_sources(spark, folder) | converted_tables, catalogue=catalogue
    )


def write_harmonized_events(
    spark: SparkSession, folder: Location, output: str
) -> IngestResult:
    """Write usable chart and lab events to a table and quarantine the rest. ``output`` must not already exist."""
    catalogue = load_catalogue(spark, folder)
    item_dictionary = read_source(spark, folder, "item_dictionary", "unitname")
    columns = ["subject_id", "charttime", "itemid", "valuenum", "valueuom"]
    harmonized_tables = [
        harmonize(
            read_source(spark, folder, table, *columns),
            catalogue.for_table(table),
            item_dictionary,
        ).select(
            F.lit(table).alias("table_name"),
            *columns,
            "outcome",
            "standard_value",
            "standard_unit",
        )
        for table in (CHART, LAB)
    ]
    # Write usable and quarantined rows as partitions of one output, so they are computed once and committed atomically.
    destination = F.when(F.col("outcome").isin(*USABLE_OUTCOMES), "table").otherwise(
        "quarantine"
    )
    routed = reduce(DataFrame.union, harmonized_tables).withColumn(
        "destination", destination
    )
    routed.write.partitionBy("destination").parquet(output)
    written = spark.read.schema(routed.schema).parquet(output)
    return IngestResult(
        *(
            written.filter(F.col("destination") == partition).drop("destination")
            for partition in IngestResult._fields
        )
    )


def harmonize(
    events: DataFrame, catalogue: FeatureCatalogue, item_dictionary: DataFrame
) -> DataFrame:
    """Convert numeric events that have a rule, and label each with the first ``outcome`` that applies:

    * 'no_unit': ``valueuom`` or the item dictionary's ``unitname`` (the unit of the rule's bounds) is null or blank.
    * 'inconvertible': the two units differ after lowercasing and trimming, and are not in the same family.
    * 'valid': the converted value is within the bounds, allowing for floating-point tolerance.
    * 'rescaled': the value is within the bounds after swapping Celsius and Fahrenheit, or treating FiO2 as a fraction.
    * 'out_of_range'.

    A valid or rescaled value is returned as ``expected_value`` in the dictionary's unit, and as ``standard_value`` in
    its family's ``standard_unit``. For a unit without a family, ``standard_unit`` falls back to the dictionary's unit.
    """
    source_name = _normalize_unit_name("valueuom")
    expected_name = _normalize_unit_name("unitname")
    unit_names = (
        item_dictionary.filter(F.col("itemid").isin(catalogue.itemids))
        .groupBy("itemid")
        .agg(F.min("unitname"))
    )
    rules = (
        catalogue.to_frame(events.sparkSession)
        .join(unit_names.toDF("itemid", "unitname"), "itemid", "left")
        .withColumn("expected", _parse_unit(expected_name))
    )
    source_unit = F.col("stated")
    expected_unit = F.col("expected")
    raw_value = F.col("valuenum")
    is_same_unit = source_name == expected_name

    def to_expected_unit(value: Column, unit: Column) -> Column:
        return (value - unit["zero"]) * unit["scale"] / expected_unit[
            "scale"
        ] + expected_unit["zero"]

    def convert_from_source_unit(value: Column) -> Column:
        return F.when(is_same_unit, value).otherwise(
            to_expected_unit(value, source_unit)
        )

    def is_plausible(value_col: str) -> Column:
        return F.col(value_col).between(
            F.col("valid_low") - TOLERANCE, F.col("valid_high") + TOLERANCE
        )

    swapped_temp_unit = F.when(source_name == "°c", _unit_to_struct(FAHRENHEIT)).when(
        source_name == "°f", _unit_to_struct(CELSIUS)
    )
    corrections = {
        "temp": to_expected_unit(raw_value, swapped_temp_unit),
        "fio2": convert_from_source_unit(raw_value * 100),
    }
    rescaled_value = F.coalesce(
        *(
            F.when(F.col("feature") == feature, value)
            for feature, value in corrections.items()
        )
    )
    outcome = (
        F.when(source_name.isNull() | expected_name.isNull(), "no_unit")
        .when(
            ~is_same_unit
            & ~(source_unit["standard"] == expected_unit["standard"]).eqNullSafe(True),
            "inconvertible",
        )
        .when(is_plausible("valid"), "valid")
        .when(is_plausible("rescaled"), "rescaled")
        .otherwise("out_of_range")
    )
    value = F.coalesce(
        *(F.when(F.col("outcome") == name, F.col(name)) for name in USABLE_OUTCOMES)
    )
    return (
        events.filter(is_numeric_measurement(catalogue))
        .join(F.broadcast(rules), "itemid")
        .withColumn("stated", _parse_unit(source_name))
        .withColumns(
            {"valid": convert_from_source_unit(raw_value), "rescaled": rescaled_value}
        )
        .withColumn("outcome", outcome)
        .select(
            *events.columns,
            "outcome",
            F.when(
                value.isNotNull(), F.least(F.greatest(value, "valid_low"), "valid_high")
            ).alias("expected_value"),
            F.coalesce(
                (value - expected_unit["zero"]) * expected_unit["scale"], value
            ).alias("standard_value"),
            F.when(
                value.isNotNull(), F.coalesce(expected_unit["standard"], "unitname")
            ).alias("standard_unit"),
        )
    )


def _normalize_unit_name(unit: str) -> Column:
    return F.nullif(F.lower(F.trim(unit)), F.lit(""))


def _parse_unit(normalized_name: Column) -> Column:
    """Look up a ``Unit`` by normalized name and return it as a struct, or null if it is not in ``UNITS``."""
    return F.try_element_at(
        F.map_from_arrays(
            F.lit(list(UNITS)), F.array(*map(_unit_to_struct, UNITS.values()))
        ),
        normalized_name,
    )


def _unit_to_struct(unit: Unit) -> Column:
    return F.struct(
        *(F.lit(value).alias(name) for name, value in unit._asdict().items())
    )
