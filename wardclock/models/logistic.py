"""Ridge logistic regression on standardised predictors, fitted with MLlib and scored with native column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardclock.functions import TOLERANCE

INTERCEPT = "intercept"

_TERM_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "centre": pa.float64(),
        "spread": pa.float64(),
        "coefficient": pa.float64(),
    }
)


@dataclass(frozen=True)
class Scale:
    """Mean and population standard deviation of a column's non-null values; both are None if it has none."""

    column: str
    centre: float | None = None
    spread: float | None = None

    def standardised(self) -> Column:
        """Return the column's z-score. Null values and constant columns map to 0."""
        if self.spread is None or self.spread < TOLERANCE:
            return F.lit(0.0)
        return F.coalesce((F.col(self.column) - self.centre) / self.spread, F.lit(0.0))


def compute_scales(df: DataFrame, columns: Sequence[str]) -> list[Scale]:
    """Compute the ``Scale`` of each column in a single pass over ``df``."""
    unpivoted_df = df.unpivot([], list(columns), "feature", "value").filter(
        F.col("value").isNotNull()
    )
    stats_df = unpivoted_df.groupBy("feature").agg(
        F.avg("value"), F.stddev_pop("value")
    )
    scales = {row.feature: Scale(*row) for row in stats_df.collect()}
    return [scales.get(name, Scale(name)) for name in columns]


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with an intercept and one coefficient per standardised predictor."""

    intercept: float
    coefficients: dict[Scale, float]

    @classmethod
    def fit(
        cls, df: DataFrame, predictors: Sequence[str], label: str, penalty: float
    ) -> LogisticModel:
        """Minimise the mean log loss plus ``penalty`` times the squared coefficients, excluding the intercept.

        ``df`` is scanned several times, so pass a materialised table. If either class is absent, the result is an
        intercept-only model that predicts the smoothed positive rate.
        """
        count, positives = df.agg(F.count("*"), F.count_if(F.col(label) == 1)).first()
        if positives in (0, count):
            return cls(math.log((positives + 1) / (count - positives + 1)), {})
        scales = compute_scales(df, predictors)
        vector = array_to_vector(F.array([scale.standardised() for scale in scales]))
        # Double the penalty because MLlib's objective halves the squared norm.
        lr = LogisticRegression(
            labelCol=label,
            regParam=2 * penalty,
            standardization=False,
            tol=1e-7,
            maxIter=300,
        )
        lr_model = lr.fit(df.select(vector.alias("features"), label))
        return cls(
            lr_model.intercept,
            dict(zip(scales, lr_model.coefficients.toArray().tolist(), strict=True)),
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> LogisticModel:
        """Load a model from a DataFrame produced by ``to_frame``, which has one row per term."""
        terms = {row.term: row for row in df.collect()}
        intercept = terms.pop(INTERCEPT).coefficient
        coefficients = {
            Scale(name, row.centre, row.spread): row.coefficient
            for name, row in sorted(terms.items())
        }
        return cls(intercept, coefficients)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a single-partition DataFrame with the ``centre``, ``spread`` and ``coefficient`` of each ``term``."""
        predictor_terms = [
            {
                "term": scale.column,
                "centre": scale.centre,
                "spread": scale.spread,
                "coefficient": value,
            }
            for scale, value in self.coefficients.items()
        ]
        terms = [{"term": INTERCEPT, "coefficient": self.intercept}, *predictor_terms]
        return spark.createDataFrame(
            pa.Table.from_pylist(terms, _TERM_SCHEMA)
        ).coalesce(1)

    def contributions(self) -> dict[str, Column]:
        """Return each predictor's contribution to the log odds, relative to an average row."""
        return {
            scale.column: value * scale.standardised()
            for scale, value in self.coefficients.items()
        }

    def risk(self) -> Column:
        """Return the predicted probability of label 1, which is never null."""
        log_odds = sum(self.contributions().values(), F.lit(self.intercept))
        return 1 / (1 + F.exp(-log_odds))
