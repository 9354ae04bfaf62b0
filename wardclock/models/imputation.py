"""Imputes missing hourly features by modelling their temporal and cross-feature correlations.

Each estimate has two components. Neither uses future values, so the imputed table can train a real-time model:

* The forecast is a ridge regression on the stay's prior hours: the running mean of every feature, and the target
  feature's last and recent values.
* Forecast residuals within an hour are jointly normal, so the residuals of observed features predict those of missing
  ones. Their covariance is fitted by expectation-maximisation (Dempster et al., 1977), which uses every row, however
  incomplete, and inverts one matrix per missingness pattern.

History statistics are computed in one shuffle by stay. After that, each pass sends only moments to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardclock.catalogue import FEATURES
from wardclock.functions import HOURS_BEFORE_1970, TOLERANCE, to_hour_index
from wardclock.models.moments import (
    BLOCK_ROWS,
    as_bytes,
    as_matrix,
    compute_gram_matrix,
    sum_over_rows,
)
from wardclock.operators import partitions
from wardclock.operators.distributions import STAY_HOUR
from wardclock.plans.extraction import sepsis_dataset
from wardclock.sources.tables import Location
from wardclock.storage import files
from wardclock.storage.workspace import new_folder, stored, work_folder

# The columns added by ``with_history``, in the order the model expects.
HISTORY_COLUMNS = ("values", "earlier")

# The statistics packed into the ``earlier`` column, each with one double per feature.
HISTORY_STATS = ("counts", "means", "recent_means", "lasts", "ages")

_RECENT_HOURS = 8
_NUM_AUTOREGRESSIVE_TERMS = 5
_HISTORY_BATCH_ROWS = 512

# Ridge penalties, expressed as pseudo-counts of rows. Cross-feature terms need far more evidence than autoregressive
# ones, and two features must be observed together often enough before their residuals are treated as correlated.
_AUTOREGRESSIVE_PENALTY = 3.0
_CROSS_FEATURE_PENALTY = 300.0
_COVARIANCE_PENALTY = 50.0

# Eigenvalue floor for the residual covariance, which keeps it invertible when features are collinear.
_MIN_VARIANCE = 0.01

# Computed values rarely repeat, so Parquet would build a dictionary for each file only to fall back to plain encoding.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}


def impute_hourly_features(
    spark: SparkSession, folder: Location, output: str | None = None
) -> DataFrame:
    """Return the hourly dataset with missing values imputed, plus an estimate of one masked cell per row to evaluate.

    The masked feature rotates each hour, and its value is held out from training and from all estimates. Overwrites
    three tables in ``output``: the imputed ``hours``, the ``model``, and the ``errors`` of the model and forward fill.
    """
    output = output or new_folder(spark, "imputed")
    mask_index = F.pmod(
        to_hour_index("hour") - HOURS_BEFORE_1970, F.lit(len(FEATURES))
    ).cast("int")
    with work_folder(spark):
        masked_df = sepsis_dataset(spark, folder, with_antibiotics=False).select(
            *STAY_HOUR,
            mask_index.alias("turn"),
            F.array(*FEATURES)[mask_index].alias("hidden"),
            *(
                F.when(mask_index != i, F.col(name)).alias(name)
                for i, name in enumerate(FEATURES)
            ),
        )
        history_df = stored(
            with_history(masked_df, FEATURES), "history", _NO_DICTIONARY_ENCODING
        )
        model = ImputationModel.fit(history_df, FEATURES)
        is_masked, mask_index = F.col("hidden").isNotNull(), F.col("turn")
        estimates_df = history_df.select(
            *STAY_HOUR, "turn", "hidden", "values", model.estimates()
        )
        # Recomputing estimates for rows with a masked cell is cheaper than writing all estimates twice.
        holdout_df = history_df.where(is_masked).select(
            "turn", "hidden", _last_value(mask_index).alias("last"), model.estimates()
        )

        imputed_cols = [
            F.coalesce(
                F.col("values")[i],
                F.when(mask_index == i, F.col("hidden")),
                F.col("estimates")[i],
            )
            for i in range(len(FEATURES))
        ]
        imputed_df = estimates_df.select(
            *STAY_HOUR,
            *(
                column.alias(name)
                for column, name in zip(imputed_cols, FEATURES, strict=True)
            ),
            (
                len(FEATURES)
                - F.size(F.array_compact("values"))
                - is_masked.cast("int")
            ).alias("missing_count"),
            F.when(is_masked, F.lit(list(FEATURES))[mask_index]).alias(
                "hidden_feature"
            ),
            F.when(is_masked, F.col("estimates")[mask_index]).alias("hidden_estimate"),
        )
        results = {
            "hours": imputed_df,
            "model": model.to_frame(spark),
            "errors": _evaluate_masked_cells(holdout_df, model),
        }
        for name, df in results.items():
            with files.replacing(spark, f"{output}/{name}") as staging_path:
                df.write.options(**_NO_DICTIONARY_ENCODING).parquet(staging_path)
    return spark.read.parquet(f"{output}/hours")


def with_history(hours: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the ``features`` columns with a ``values`` array, and add prior hours' ``HISTORY_STATS`` as ``earlier``.

    The statistics are each feature's running count and mean within the stay, its mean over the last few hours, its last
    value and that value's age in hours. They are packed into a binary column to avoid per-element serialisation. A stay
    has at most one row per hour, so it fits in a single task's memory.
    """
    values = F.array(*features).cast("array<double>").alias("values")
    values_df = hours.select(*hours.drop(*features).columns, values)

    def append_history_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_stay(batches):
            history_stats = _compute_history_stats(batch)
            for start in range(0, len(batch), BLOCK_ROWS):
                packed = as_bytes(history_stats[start : start + BLOCK_ROWS])
                yield batch.slice(start, BLOCK_ROWS).append_column("earlier", packed)

    sorted_df = partitions.spread(values_df, "stay_id").sortWithinPartitions(STAY_HOUR)
    return sorted_df.mapInArrow(
        append_history_stats,
        StructType(list(values_df.schema)).add("earlier", "binary"),
    )


def _rebatch_by_stay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Re-split sorted batches at stay boundaries, into batches small enough for the CPU cache."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), _HISTORY_BATCH_ROWS):
            block = batch.slice(start, _HISTORY_BATCH_ROWS)
            last_start = _stay_offsets(block)[-2]
            if last_start or (
                pending and pending[-1]["stay_id"][-1] != block["stay_id"][0]
            ):
                yield from pa.Table.from_batches(
                    [*pending, block.slice(0, last_start)]
                ).combine_chunks().to_batches()
                pending = []
            pending.append(block.slice(last_start))
    if pending:
        yield from pa.Table.from_batches(pending).combine_chunks().to_batches()


def _stay_offsets(rows: pa.RecordBatch) -> list[int]:
    return [0, *pc.run_end_encode(rows["stay_id"]).run_ends.to_pylist()]


def _compute_history_stats(batch: pa.RecordBatch) -> np.ndarray:
    """Return the concatenated ``HISTORY_STATS`` for each row of a sorted batch of complete stays; NaN means missing."""
    values = as_matrix(batch["values"])
    offsets = _stay_offsets(batch)
    hours = batch["hour"].to_numpy().astype("datetime64[h]").astype(np.int64)
    observed = ~np.isnan(values)
    increments = np.hstack([observed, np.where(observed, values, 0)])
    prefix_sums = np.zeros_like(increments)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        increments[start : end - 1].cumsum(axis=0, out=prefix_sums[start + 1 : end])

    # Offset each stay's hours so the key is sorted and the lookback window never reaches into the previous stay.
    time_key = hours + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) * (
        np.ptp(hours) + _RECENT_HOURS + 1
    )
    recent = (
        prefix_sums[time_key.searchsorted(time_key)]
        - prefix_sums[time_key.searchsorted(time_key - _RECENT_HOURS)]
    )
    (counts, sums), (recent_counts, recent_sums) = np.hsplit(prefix_sums, 2), np.hsplit(
        recent, 2
    )
    last_rows = np.roll(
        np.maximum.accumulate(observed * np.arange(len(observed))[:, None]), 1, axis=0
    )
    latest = np.where(
        counts > 0,
        [np.take_along_axis(values, last_rows, 0), hours[:, None] - hours[last_rows]],
        np.nan,
    )
    with np.errstate(invalid="ignore"):
        return np.hstack([counts, sums / counts, recent_sums / recent_counts, *latest])


def _last_value(number: Column) -> Column:
    """Return the stay's last prior value of the feature at index ``number``. Requires the ``with_history`` columns."""

    @F.arrow_udf("double")
    def unpack_double(packed: pa.Array) -> pa.Array:
        return pa.array(as_matrix(packed).ravel(), from_pandas=True)

    item_size = np.dtype(float).itemsize
    flat_index = HISTORY_STATS.index("lasts") * F.size("values") + number
    return unpack_double(F.substring("earlier", flat_index * item_size + 1, item_size))


@dataclass(frozen=True)
class ImputationModel:
    """Per-feature mean, standard deviation, range, forecast ``weights`` and residual ``covariance``.

    The last two are in standardised units. A feature that was never observed has a NaN mean and no estimates.
    """

    features: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    weights: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(
        cls, history_df: DataFrame, features: Sequence[str], rounds: int = 5
    ) -> ImputationModel:
        """Fit the model on the output of ``with_history``. It is scanned three times, so pass a materialised table."""
        size = len(features)
        num_terms = 1 + len(features) + _NUM_AUTOREGRESSIVE_TERMS
        exploded_df = history_df.select(
            F.posexplode("values").alias("number", "value")
        ).dropna()
        scales = np.full((4, size), np.nan)
        agg_exprs = [
            agg_func("value") for agg_func in (F.avg, F.stddev_pop, F.min, F.max)
        ]
        for index, *stats in exploded_df.groupBy("number").agg(*agg_exprs).collect():
            scales[:, index] = stats
        model = cls(
            np.array(features), *scales, np.zeros((size, num_terms)), np.eye(size)
        )

        gram = sum_over_rows(
            history_df.select(*HISTORY_COLUMNS),
            model._forecast_products,
            (size, num_terms + 1, num_terms + 1),
        )
        penalties = np.diag(
            [
                _AUTOREGRESSIVE_PENALTY,
                *[_CROSS_FEATURE_PENALTY] * size,
                *[_AUTOREGRESSIVE_PENALTY] * _NUM_AUTOREGRESSIVE_TERMS,
            ]
        )
        model = replace(
            model,
            weights=np.linalg.solve(gram[:, :-1, :-1] + penalties, gram[:, :-1, -1:])[
                ..., 0
            ],
        )
        with work_folder(history_df.sparkSession):
            residuals_df = stored(
                history_df.select(
                    _apply_history_udf(model._forecast_errors).alias("errors")
                ),
                "errors",
                _NO_DICTIONARY_ENCODING,
            )
            return replace(model, covariance=fit_covariance(residuals_df, size, rounds))

    @classmethod
    def from_frame(cls, table: DataFrame) -> ImputationModel:
        """Load a model from a DataFrame produced by ``to_frame``."""
        columns = table.toArrow().sort_by("number").drop_columns("number").to_pydict()
        return cls(**{name: np.array(values) for name, values in columns.items()})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-partition DataFrame with one row per feature, indexed by ``number``."""
        columns = {name: values.tolist() for name, values in vars(self).items()}
        return spark.createDataFrame(
            pa.table({"number": range(len(self.features)), **columns})
        ).coalesce(1)

    def estimates(self) -> Column:
        """Return an array of expected feature values for ``with_history`` rows, clipped to the observed ranges."""
        return _apply_history_udf(self._estimates).alias("estimates")

    def _standardised(self, values: np.ndarray) -> np.ndarray:
        return (values - self.centre) / np.where(
            self.spread >= TOLERANCE, self.spread, np.inf
        )

    def _own_terms(self, history_stats: np.ndarray) -> np.ndarray:
        """Return the autoregressive terms of the forecast, with shape (terms, rows, features).

        The first term is the level: the running mean, shrunk less as its count grows. It also predicts other features.
        """
        counts, *value_stats, ages = np.hsplit(history_stats, len(HISTORY_STATS))
        means, recent_means, last_values = map(self._standardised, value_stats)
        levels = means * counts / (counts + 1)
        deltas = last_values - means
        ar_terms = np.array(
            [
                levels,
                means - levels,
                recent_means - means,
                deltas,
                deltas / (1 + ages / _RECENT_HOURS),
            ]
        )
        ar_terms[np.isnan(ar_terms)] = 0
        return ar_terms

    def _forecast_products(
        self, values: np.ndarray, history_stats: np.ndarray
    ) -> np.ndarray:
        ar_terms = self._own_terms(history_stats)
        targets = self._standardised(values)
        observed_rows = enumerate(map(np.flatnonzero, ~np.isnan(values).T))
        return np.array(
            [
                compute_gram_matrix(
                    np.hstack([ar_terms[0, rows], ar_terms[:, rows, i].T]),
                    targets[rows, i],
                )
                for i, rows in observed_rows
            ]
        )

    def _forecasts(self, history_stats: np.ndarray) -> np.ndarray:
        ar_terms, (intercepts, level_weights, ar_weights) = self._own_terms(
            history_stats
        ), np.split(self.weights.T, [1, -_NUM_AUTOREGRESSIVE_TERMS])
        return (
            intercepts
            + ar_terms[0] @ level_weights
            + np.einsum("trf,tf->rf", ar_terms, ar_weights)
        )

    def _forecast_errors(
        self, values: np.ndarray, history_stats: np.ndarray
    ) -> np.ndarray:
        return self._standardised(values) - self._forecasts(history_stats)

    def _estimates(self, values: np.ndarray, history_stats: np.ndarray) -> np.ndarray:
        forecasts = self._forecasts(history_stats)
        weighted, _ = _weigh_by_precision(
            self._standardised(values) - forecasts, self.covariance
        )
        return np.clip(
            self.centre + self.spread * (forecasts + weighted @ self.covariance),
            self.lowest,
            self.highest,
        )


def fit_covariance(errors: DataFrame, size: int, rounds: int) -> np.ndarray:
    """Estimate the covariance of a column of zero-mean arrays of length ``size``, whose elements may be null.

    Expectation-maximisation converges slowly when most values are missing, so it is initialised from pairwise-complete
    observations. Each of the ``rounds`` is one pass that replaces every row's missing products with their expectation.
    """

    def compute_pairwise_stats(values: np.ndarray) -> np.ndarray:
        observed = (~np.isnan(values)).astype(float)
        filled = np.nan_to_num(values)
        return np.array(
            [
                observed.T @ observed,
                filled.T @ filled,
                np.full((size, size), len(values)),
            ]
        )

    def compute_gradient(values: np.ndarray) -> np.ndarray:
        weighted, precision = _weigh_by_precision(values, covariance)
        return weighted.T @ weighted - precision

    pair_counts, sums, row_counts = sum_over_rows(
        errors, compute_pairwise_stats, (3, size, size)
    )
    covariance = _clip_eigenvalues(
        (sums + np.eye(size))
        / (pair_counts + np.where(np.eye(size), 1, _COVARIANCE_PENALTY))
    )
    for _ in range(rounds if row_counts.any() else 0):
        step = (
            covariance
            @ (sum_over_rows(errors, compute_gradient, (size, size)) / row_counts)
            @ covariance
        )
        covariance = _clip_eigenvalues(covariance + step)
    return covariance


def _weigh_by_precision(
    values: np.ndarray, covariance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row multiplied by the precision matrix of its observed values, and the sum of those matrices.

    Rows with the same number of observed values are solved in one batch, using submatrices of that size.
    """
    observed = ~np.isnan(values)
    weighted = np.zeros(values.shape)
    precision_sum = np.zeros(covariance.size)
    sizes = observed.sum(axis=1)
    bitmasks = np.ascontiguousarray(np.packbits(observed, axis=1))
    patterns = bitmasks.view(f"S{bitmasks.shape[1]}").ravel()
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        columns = np.nonzero(observed[rows])[1].reshape(-1, size)
        _, first, pattern_ids, counts = np.unique(
            patterns[rows], return_index=True, return_inverse=True, return_counts=True
        )
        flat_indices = (
            columns[first, :, None] * len(covariance) + columns[first, None, :]
        )
        precisions = np.linalg.inv(covariance.take(flat_indices))
        weighted[rows[:, None], columns] = np.einsum(
            "rij,rj->ri", precisions[pattern_ids], values[rows[:, None], columns]
        )
        precision_sum += np.bincount(
            flat_indices.ravel(),
            (counts[:, None, None] * precisions).ravel(),
            covariance.size,
        )
    return weighted, precision_sum.reshape(covariance.shape)


def _clip_eigenvalues(covariance: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return eigenvectors * np.maximum(eigenvalues, _MIN_VARIANCE) @ eigenvectors.T


def _apply_history_udf(func: Callable[..., np.ndarray]) -> Column:
    """Apply ``func`` to the ``HISTORY_COLUMNS`` as matrices and return an array column, with NaN converted to null."""

    @F.arrow_udf("array<double>")
    def apply_in_blocks(history: pa.Array) -> pa.Array:
        blocks = (
            history.slice(start, BLOCK_ROWS).flatten()
            for start in range(0, len(history), BLOCK_ROWS)
        )
        matrix = np.vstack([func(*map(as_matrix, block)) for block in blocks])
        offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.array(matrix.ravel(), from_pandas=True)
        )

    return apply_in_blocks(F.struct(*HISTORY_COLUMNS))


def _evaluate_masked_cells(holdout_df: DataFrame, model: ImputationModel) -> DataFrame:
    """Return the standardised mean absolute error on masked cells, per ``feature`` and overall (null ``feature``).

    The forward-fill baseline uses the stay's last prior value, falling back to the feature's mean.
    """
    mask_index = F.col("turn")
    feature, mean, stddev = (
        F.lit(values.tolist())[mask_index]
        for values in (model.features, model.centre, model.spread)
    )
    estimates = {
        "model_error": F.col("estimates")[mask_index],
        "carried_forward_error": F.coalesce("last", mean),
    }
    return (
        holdout_df.where(~F.isnan(stddev) & (stddev >= TOLERANCE))
        .withColumn("feature", feature)
        .withColumns(
            {
                name: F.abs(estimate - F.col("hidden")) / stddev
                for name, estimate in estimates.items()
            }
        )
        .rollup("feature")
        .agg(
            F.count("*").alias("hidden_cells"),
            *(F.avg(name).alias(name) for name in estimates),
        )
    )
