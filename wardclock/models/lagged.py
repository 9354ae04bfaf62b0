"""Learns how the features and antibiotic exposure predict each feature one hour later.

Each feature gets its own elastic-net regression, fitted on the hours in which it was observed. A single pass over the
data computes all the Gram matrices, and the resulting small problems are solved on the driver.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardclock.catalogue import FEATURES
from wardclock.functions import to_hour_index
from wardclock.models.logistic import compute_scales
from wardclock.models.moments import compute_gram_matrix, sum_over_rows
from wardclock.operators.distributions import STAY_HOUR
from wardclock.plans.extraction import sepsis_dataset
from wardclock.sources.tables import Location
from wardclock.storage.workspace import stored

SOURCES = (*FEATURES, "antibiotic_flag")

# Coordinate descent stops when no coefficient changes by more than this in a full iteration.
_CONVERGENCE_TOLERANCE = 1e-8

_EDGE_SCHEMA = pa.schema(
    {
        "source_name": pa.string(),
        "target_name": pa.string(),
        "pair_count": pa.int64(),
        "coefficient": pa.float64(),
    }
)


def lagged_feature_graph(spark: SparkSession, folder: Location) -> DataFrame:
    """Return the coefficients of all features and antibiotic exposure for predicting each feature one hour later."""
    return learn_lagged_graph(
        stored(sepsis_dataset(spark, folder).select(*STAY_HOUR, *SOURCES), "dataset")
    )


def learn_lagged_graph(
    hourly_df: DataFrame,
    sources: Sequence[str] = SOURCES,
    targets: Sequence[str] = FEATURES,
    absolute_penalty: float = 0.02,
    squared_penalty: float = 0.005,
) -> DataFrame:
    """Return one row per source and target with the edge's ``coefficient``, which is 0 if there is no edge.

    A pair is two rows of a stay exactly one hour apart, and ``pair_count`` counts those whose later row has a non-null
    target. Targets with no pairs are omitted. Columns are standardised over all of ``hourly_df``, and missing sources
    are mean-imputed. Each model minimises half the mean squared error plus the L1 and L2 penalties.

    ``hourly_df`` is scanned twice, so pass a materialised table.
    """
    scales = {
        scale.column: scale
        for scale in compute_scales(
            hourly_df, list(dict.fromkeys([*sources, *targets]))
        )
    }
    stay_window = Window.partitionBy("stay_id").orderBy("hour")
    hour_index = to_hour_index("hour")
    pairs_df = hourly_df.select(
        F.lag(F.array([scales[name].standardised() for name in sources]))
        .over(stay_window)
        .alias("earlier"),
        F.array(
            [
                F.when(F.col(name).isNotNull(), scales[name].standardised())
                for name in targets
            ]
        ).alias("later"),
        (hour_index - F.lag(hour_index).over(stay_window)).alias("gap"),
    )

    def compute_target_grams(lagged: np.ndarray, current: np.ndarray) -> np.ndarray:
        return np.array(
            [
                compute_gram_matrix(
                    lagged[~np.isnan(values)], values[~np.isnan(values)]
                )
                for values in current.T
            ]
        )

    shape = (len(targets), len(sources) + 2, len(sources) + 2)
    gram_matrices = sum_over_rows(
        pairs_df.filter(F.col("gap") == 1).drop("gap"), compute_target_grams, shape
    )
    edges = [
        dict(
            zip(
                _EDGE_SCHEMA.names,
                (source, target, round(gram[0, 0]), coefficient),
                strict=True,
            )
        )
        for target, gram in zip(targets, gram_matrices, strict=True)
        if gram[0, 0]
        for source, coefficient in zip(
            sources,
            fit_elastic_net(gram, absolute_penalty, squared_penalty),
            strict=True,
        )
    ]
    return hourly_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(edges, _EDGE_SCHEMA)
    )


def fit_elastic_net(
    gram: np.ndarray, absolute_penalty: float, squared_penalty: float
) -> np.ndarray:
    """Fit coefficients from the output of ``compute_gram_matrix`` by coordinate descent (Friedman et al., 2010).

    The intercept is unpenalised, so only covariances matter. A positive ``squared_penalty`` makes the optimum unique.
    """
    if squared_penalty <= 0:
        raise ValueError("squared_penalty must be positive")
    means = gram[0, 1:] / gram[0, 0]
    covariances = gram[1:, 1:] / gram[0, 0] - np.outer(means, means)
    coefficients = np.zeros(len(means) - 1)
    max_change = np.inf
    while max_change > _CONVERGENCE_TOLERANCE:
        max_change = 0
        for index, row in enumerate(covariances[:-1]):
            rho = row[-1] - row[:-1] @ coefficients + row[index] * coefficients[index]
            updated = (rho - np.clip(rho, -absolute_penalty, absolute_penalty)) / (
                row[index] + 2 * squared_penalty
            )
            max_change, coefficients[index] = (
                max(max_change, abs(updated - coefficients[index])),
                updated,
            )
    return coefficients
