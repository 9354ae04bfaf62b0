"""Feature catalogue: maps source items to features and defines their plausible value ranges."""

from __future__ import annotations

import re
from dataclasses import asdict, dataclass, fields, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardclock.sources.tables import Location, has_source, read_source

CHART = "chartevents"
LAB = "labevents"

# The catalogue is configuration that is held in memory and broadcast, so its size is capped.
MAX_RULES = 10_000

_COLUMN_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_RULE_SCHEMA = pa.schema(
    {
        "itemid": pa.int64(),
        "linksto": pa.string(),
        "panel": pa.string(),
        "feature": pa.string(),
        "valid_low": pa.float64(),
        "valid_high": pa.float64(),
        "fahrenheit": pa.bool_(),
    }
)


@dataclass(frozen=True, order=True)
class FeatureRule:
    """Maps one item of the table ``linksto`` to a feature. The inclusive bounds apply to the raw value."""

    itemid: int
    linksto: str
    panel: str
    feature: str
    valid_low: float
    valid_high: float
    fahrenheit: bool = False


# Item ids and plausible ranges of the 34 standard features, grouped by panel.
# The established dataset reads `map` from the diastolic items and `dbp` from the mean-pressure items.
# The swap is preserved so that results stay comparable; `FeatureCatalogue.exchanging("map", "dbp")` corrects it.
STANDARD_RULES = (
    FeatureRule(220045, CHART, "basic", "hr", 20, 300),
    FeatureRule(220227, CHART, "basic", "o2sat", 0, 100),
    FeatureRule(220277, CHART, "basic", "o2sat", 0, 100),
    FeatureRule(223761, CHART, "basic", "temp", 86, 113, fahrenheit=True),
    FeatureRule(223762, CHART, "basic", "temp", 30, 45),
    FeatureRule(220050, CHART, "pressure", "sbp", 40, 300),
    FeatureRule(220179, CHART, "pressure", "sbp", 40, 300),
    FeatureRule(220051, CHART, "pressure", "map", 20, 200),
    FeatureRule(220180, CHART, "pressure", "map", 20, 200),
    FeatureRule(220052, CHART, "pressure", "dbp", 20, 200),
    FeatureRule(220181, CHART, "pressure", "dbp", 20, 200),
    FeatureRule(220210, CHART, "respiratory", "resp", 0, 70),
    FeatureRule(224690, CHART, "respiratory", "resp", 0, 70),
    FeatureRule(228640, CHART, "respiratory", "etco2", 0, 100),
    FeatureRule(223835, CHART, "respiratory", "fio2", 21, 100),
    FeatureRule(50802, LAB, "blood_gas", "baseexcess", -30, 30),
    FeatureRule(50803, LAB, "blood_gas", "hco3", 5, 50),
    FeatureRule(50882, LAB, "blood_gas", "hco3", 5, 50),
    FeatureRule(50820, LAB, "blood_gas", "ph", 6.8, 8.0),
    FeatureRule(50818, LAB, "blood_gas", "paco2", 10, 120),
    FeatureRule(50817, LAB, "liver_kidney", "sao2", 0, 100),
    FeatureRule(50878, LAB, "liver_kidney", "ast", 0, 10000),
    FeatureRule(51006, LAB, "liver_kidney", "bun", 0, 300),
    FeatureRule(50863, LAB, "liver_kidney", "alkalinephos", 0, 2000),
    FeatureRule(50893, LAB, "liver_kidney", "calcium", 4, 20),
    FeatureRule(50902, LAB, "metabolic", "chloride", 70, 150),
    FeatureRule(50912, LAB, "metabolic", "creatinine", 0.1, 25),
    FeatureRule(50883, LAB, "metabolic", "bilirubin_direct", 0, 50),
    FeatureRule(50931, LAB, "metabolic", "glucose", 10, 1000),
    FeatureRule(50813, LAB, "metabolic", "lactate", 0, 30),
    FeatureRule(50960, LAB, "electrolyte_cardiac", "magnesium", 0.5, 5),
    FeatureRule(50970, LAB, "electrolyte_cardiac", "phosphate", 0.5, 15),
    FeatureRule(50971, LAB, "electrolyte_cardiac", "potassium", 2, 10),
    FeatureRule(50885, LAB, "electrolyte_cardiac", "bilirubin_total", 0, 50),
    FeatureRule(51002, LAB, "electrolyte_cardiac", "troponini", 0, 100),
    FeatureRule(52642, LAB, "electrolyte_cardiac", "troponini", 0, 100),
    FeatureRule(51221, LAB, "hematology", "hct", 15, 60),
    FeatureRule(50811, LAB, "hematology", "hgb", 5, 20),
    FeatureRule(51222, LAB, "hematology", "hgb", 5, 20),
    FeatureRule(51275, LAB, "hematology", "ptt", 20, 150),
    FeatureRule(51301, LAB, "hematology", "wbc", 0.1, 100),
    FeatureRule(51279, LAB, "hematology", "fibrinogen", 50, 1000),
    FeatureRule(51265, LAB, "hematology", "platelets", 10, 1500),
)

# Column order of the vitals panel, the lab panel and the dataset's features.
VITALS = ("hr", "o2sat", "temp", "sbp", "dbp", "map", "resp", "etco2", "fio2")
LABS = tuple(
    dict.fromkeys(rule.feature for rule in STANDARD_RULES if rule.linksto == LAB)
)
FEATURES = ("hr", "o2sat", "temp", "sbp", "dbp", "resp", "etco2", "map", "fio2", *LABS)


@dataclass(frozen=True)
class FeatureCatalogue:
    """A validated set of rules. Rules for custom features add columns after the standard ones."""

    rules: tuple[FeatureRule, ...]

    def __post_init__(self) -> None:
        if len(self.rules) > MAX_RULES:
            raise ValueError(f"a catalogue holds at most {MAX_RULES} rules")
        if len(set(self.itemids)) < len(self.rules):
            raise ValueError("an item may have only one rule")
        table_by_feature = {rule.feature: rule.linksto for rule in STANDARD_RULES}
        for rule in self.rules:
            if rule.linksto not in (CHART, LAB):
                raise ValueError(
                    f"item {rule.itemid} links to the unknown table {rule.linksto!r}"
                )
            if not _COLUMN_NAME.fullmatch(rule.feature):
                raise ValueError(f"feature {rule.feature!r} is not a plain column name")
            if table_by_feature.setdefault(rule.feature, rule.linksto) != rule.linksto:
                raise ValueError(
                    f"feature {rule.feature!r} already comes from {table_by_feature[rule.feature]}"
                )

    @classmethod
    def from_frame(cls, table: DataFrame) -> FeatureCatalogue:
        """Build a catalogue from a rules table. Raises rather than truncating if it exceeds ``MAX_RULES`` rows."""
        rows = table.select(*(field.name for field in fields(FeatureRule))).take(
            MAX_RULES + 1
        )
        return cls(tuple(sorted(FeatureRule(*row) for row in rows)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the rules as a DataFrame of at most ``MAX_RULES`` rows, which is safe to broadcast."""
        rows = [asdict(rule) for rule in self.rules]
        return spark.createDataFrame(pa.Table.from_pylist(rows, _RULE_SCHEMA))

    @property
    def itemids(self) -> list[int]:
        """The ids of the items that have a rule."""
        return [rule.itemid for rule in self.rules]

    def features(self, table: str) -> tuple[str, ...]:
        """Return the columns of a table's hourly panel. Standard features without a rule remain as all-null columns."""
        standard_features = VITALS if table == CHART else LABS
        return tuple(
            dict.fromkeys(
                [
                    *standard_features,
                    *(rule.feature for rule in self.for_table(table).rules),
                ]
            )
        )

    def panel_features(self, panel: str) -> tuple[str, ...]:
        """Return the feature columns of one sub-panel, such as 'blood_gas'."""
        features = tuple(
            dict.fromkeys(
                rule.feature
                for rule in (*STANDARD_RULES, *self.rules)
                if rule.panel == panel
            )
        )
        if not features:
            raise ValueError(f"unknown panel: {panel}")
        return features

    def plausible_ranges(self) -> dict[str, tuple[float, float]]:
        """Return each feature's minimum and maximum possible value after masking and unit conversion."""
        bounds: dict[str, list[float]] = {}
        for rule in self.rules:
            for bound in (rule.valid_low, rule.valid_high):
                bounds.setdefault(rule.feature, []).append(
                    (bound - 32) * 5 / 9 if rule.fahrenheit else bound
                )
        return {
            feature: (min(values), max(values)) for feature, values in bounds.items()
        }

    def for_table(self, table: str) -> FeatureCatalogue:
        """Return a catalogue filtered to one event table."""
        return FeatureCatalogue(
            tuple(rule for rule in self.rules if rule.linksto == table)
        )

    def for_panel(self, panel: str) -> FeatureCatalogue:
        """Return a catalogue filtered to one panel."""
        return FeatureCatalogue(
            tuple(rule for rule in self.rules if rule.panel == panel)
        )

    def for_features(self, *features: str) -> FeatureCatalogue:
        """Return a catalogue filtered to the given features."""
        return FeatureCatalogue(
            tuple(rule for rule in self.rules if rule.feature in features)
        )

    def exchanging(self, first: str, second: str) -> FeatureCatalogue:
        """Return a copy with the item mappings of two features swapped."""
        swaps = {first: second, second: first}
        return FeatureCatalogue(
            tuple(
                replace(rule, feature=swaps.get(rule.feature, rule.feature))
                for rule in self.rules
            )
        )


STANDARD_CATALOGUE = FeatureCatalogue(STANDARD_RULES)


def load_catalogue(spark: SparkSession, folder: Location) -> FeatureCatalogue:
    """Load and validate the ``feature_rules`` source table, falling back to the standard catalogue if it is absent."""
    if not has_source(spark, folder, "feature_rules"):
        return STANDARD_CATALOGUE
    return FeatureCatalogue.from_frame(
        read_source(spark, folder, "feature_rules", *_RULE_SCHEMA.names)
    )
