"""Test imputation errors on masked values and the optimality conditions of the lagged feature graph."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import run_reference_sql
from tests.hospitals import (
    BASE_DATE,
    HEART_RATE,
    LACTATE,
    HospitalBuilder,
    frame,
    collect_sorted_rows,
)
from wardclock.catalogue import FEATURES
from wardclock.functions import to_hour_index
from wardclock.models import imputation
from wardclock.models.imputation import (
    ImputationModel,
    fit_covariance,
    impute_hourly_features,
    with_history,
)
from wardclock.models.lagged import SOURCES, lagged_feature_graph, learn_lagged_graph
from wardclock.models.moments import as_bytes, as_matrix

FEATURE_NAMES = list(FEATURES)
HOURLY_SCHEMA = "stay_id bigint, hour timestamp_ntz, a double, b double, c double"


def test_imputation_fills_sample_and_beats_forward_fill_on_masked_values(
    spark, sample_tables, tmp_path
):
    dataset = run_reference_sql("sepsis_dataset", sample_tables).sort_values(
        ["stay_id", "hour"], ignore_index=True
    )
    imputed = (
        impute_hourly_features(spark, sample_tables, str(tmp_path))
        .orderBy("stay_id", "hour")
        .toPandas()
    )
    observed = dataset[FEATURE_NAMES]
    assert np.isfinite(imputed[FEATURE_NAMES]).all(axis=None)
    pd.testing.assert_frame_equal(
        imputed[FEATURE_NAMES].where(observed.notna()), observed
    )
    assert list(imputed.missing_count) == list(observed.isna().sum(axis=1))

    mask_idx = (
        (dataset.hour - pd.Timestamp("1970"))
        // pd.Timedelta(hours=1)
        % len(FEATURE_NAMES)
    ).to_numpy()
    is_masked = (mask_idx[:, None] == np.arange(len(FEATURE_NAMES))) & observed.notna()
    assert list(imputed.hidden_feature.fillna("")) == list(
        is_masked.idxmax(axis=1).where(is_masked.any(axis=1), "")
    )
    unmasked = observed.mask(is_masked)
    held_out = observed.where(is_masked)
    forward_filled = unmasked.groupby(dataset.stay_id).ffill().fillna(unmasked.mean())
    residuals = held_out.sub(imputed.hidden_estimate, axis=0), held_out - forward_filled
    model_error, ffill_error = (
        np.nanmean(residual.abs() / unmasked.std(ddof=0)) for residual in residuals
    )
    assert is_masked.to_numpy().sum() > 1000 and model_error < 0.95 * ffill_error
    overall_metrics = (
        spark.read.parquet(f"{tmp_path}/errors").where("feature IS NULL").first()
    )
    assert tuple(overall_metrics)[1:] == pytest.approx(
        (is_masked.to_numpy().sum(), model_error, ffill_error)
    )


def test_saved_model_uses_only_current_and_past_hours(spark, tmp_path):
    rng = np.random.default_rng(0)
    latent = rng.normal(size=(60, 30))
    baseline = rng.normal(size=(60, 1))
    truth = np.stack(
        [latent, 5 * latent + 100, baseline + 0 * latent], axis=2
    ) + rng.normal(0, 0.1, (60, 30, 3))
    observed = np.where(rng.random(truth.shape) < 0.6, truth, None)
    hourly_df = frame(
        spark,
        HOURLY_SCHEMA,
        [
            (s, BASE_DATE + timedelta(hours=h), *observed[s, h])
            for s, h in np.ndindex(60, 30)
        ],
    )
    ImputationModel.fit(with_history(hourly_df, "abc"), list("abc")).to_frame(
        spark
    ).write.parquet(f"{tmp_path}/model")
    model = ImputationModel.from_frame(spark.read.parquet(f"{tmp_path}/model"))

    def predict(df):
        rows = collect_sorted_rows(
            with_history(df, "abc").select("stay_id", "hour", model.estimates())
        )
        return np.array([values for *_, values in rows]).reshape(60, -1, 3)

    estimates = predict(hourly_df)
    is_observed = observed.astype(float) == truth
    assert (
        np.abs(estimates - truth)[~is_observed[..., 0] & is_observed[..., 1], 0].mean()
        < 0.15
    )
    assert np.abs(estimates - truth)[:, 10:, 2][~is_observed[:, 10:, 2]].mean() < 0.15
    np.testing.assert_allclose(
        predict(hourly_df.where(F.col("hour").cast("date") == BASE_DATE.date())),
        estimates[:, :24],
    )


def test_packed_history_matches_window_functions_across_batch_boundaries(spark):
    session = spark.newSession()
    rng = np.random.default_rng(2)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    records = [
        (
            stay_id,
            BASE_DATE + timedelta(hours=int(hour)),
            *np.where(rng.random(3) < [0.9, 0.2, 0], rng.random(3), None),
        )
        for stay_id, length in enumerate([1, 30, 7, 2, 14])
        for hour in rng.choice(60, length, replace=False)
    ]
    hourly_df = frame(session, HOURLY_SCHEMA, records + records[5:9])
    hour_index = to_hour_index("hour")
    stay_window = Window.partitionBy("stay_id").orderBy(hour_index)
    past_window = stay_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = stay_window.rangeBetween(-8, -1)
    aggregates = [
        *(F.count(name).over(past_window) for name in "abc"),
        *(
            F.avg(name).over(window)
            for window in (past_window, recent_window)
            for name in "abc"
        ),
        *(F.last(name, ignorenulls=True).over(past_window) for name in "abc"),
        *(
            hour_index
            - F.max(F.when(F.col(name).isNotNull(), hour_index)).over(past_window)
            for name in "abc"
        ),
    ]
    expected = [
        row[2]
        for row in sorted(
            hourly_df.select("stay_id", "hour", F.array(aggregates)).collect(),
            key=by_hour,
        )
    ]
    actual = [
        np.frombuffer(row.earlier)
        for row in sorted(with_history(hourly_df, "abc").collect(), key=by_hour)
    ]
    np.testing.assert_allclose(actual, np.array(expected, float))


def by_hour(row):
    return row.stay_id, row.hour


def test_inverts_covariance_of_observed_features_only(monkeypatch):
    rng = np.random.default_rng(3)
    original_inv = np.linalg.inv
    inverted_sizes = set()
    covariance = np.cov(rng.normal(size=(12, 50)))
    values = np.where(rng.random((200, 12)) < 0.15, rng.normal(size=(200, 12)), np.nan)
    precisions = np.zeros((200, 12, 12))
    for precision, is_observed in zip(precisions, ~np.isnan(values), strict=True):
        precision[np.ix_(is_observed, is_observed)] = original_inv(
            covariance[np.ix_(is_observed, is_observed)]
        )

    monkeypatch.setattr(
        np.linalg,
        "inv",
        lambda matrices: inverted_sizes.add(matrices.shape[-1])
        or original_inv(matrices),
    )
    weighted, precision_sum = imputation._weigh_by_precision(values, covariance)
    assert inverted_sizes == set(np.isfinite(values).sum(axis=1)) - {0}
    np.testing.assert_allclose(
        weighted, np.einsum("rij,rj->ri", precisions, np.nan_to_num(values))
    )
    np.testing.assert_allclose(precision_sum, precisions.sum(axis=0))


def test_expectation_maximisation_corrects_selection_bias(spark):
    values = np.random.default_rng(1).multivariate_normal(
        [0, 0], [[1, 0.8], [0.8, 1]], 20_000
    )
    # The second value is observed only when the first is far from its mean.
    partially_observed = [
        [first, second if abs(first) > 0.7 else None] for first, second in values
    ]
    errors_df = spark.createDataFrame(pa.table({"errors": partially_observed}))
    assert fit_covariance(errors_df, 2, rounds=0)[1, 1] > 1.4
    np.testing.assert_allclose(
        fit_covariance(errors_df, 2, rounds=12), [[1, 0.8], [0.8, 1]], atol=0.04
    )


def test_constant_feature_stays_constant_and_unobserved_feature_stays_null(
    spark, tmp_path
):
    hospital = HospitalBuilder()
    hospital.admit(1, "08:00", "20:00")
    for time in ("09:00", "10:00", "11:00"):
        hospital.chart(1, time, HEART_RATE, 70)
    for time in ("10:00", "11:00"):
        hospital.lab(1, time, LACTATE, 2)
    imputed_df = impute_hourly_features(spark, hospital.write(tmp_path))
    assert collect_sorted_rows(
        imputed_df.select("hr", "lactate", "wbc", "missing_count")
    ) == [(70, 2, None, n) for n in (32, 32, 33)]


def test_lagged_graph_models_satisfy_optimality_conditions_on_sample(
    spark, sample_tables
):
    dataset = (
        run_reference_sql("sepsis_dataset", sample_tables)
        .set_index(["stay_id", "hour"])[list(SOURCES)]
        .astype(float)
    )
    standardised = (dataset - dataset.mean()) / dataset.std(ddof=0)
    lagged = standardised.fillna(0).rename(
        lambda hour: hour + pd.Timedelta(hours=1), level="hour"
    )
    graph = lagged_feature_graph(spark, sample_tables).toPandas()
    assert len(graph) == 35 * 34 and 0 < (graph.coefficient == 0).mean() < 1
    for target, edges in graph.groupby("target_name"):
        predictors, target_values = lagged.align(
            standardised[target].dropna(), "inner", axis=0
        )
        assert set(edges.pair_count) == {len(target_values)}
        weights = edges.set_index("source_name").coefficient[list(SOURCES)]
        residuals = predictors @ weights - target_values
        gradient = (
            predictors.T @ (residuals - residuals.mean()) / len(target_values)
            + 0.01 * weights
        )
        assert (
            np.abs(gradient + 0.02 * np.sign(weights)) <= 0.02 * (weights == 0) + 1e-6
        ).all()


def test_lagged_graph_recovers_only_true_edge_and_pairs_only_adjacent_hours(spark):
    signal = np.random.default_rng(2).normal(size=3001).tolist()
    hours = [hour for hour in range(3000) if hour % 100 != 50]
    records = [
        (
            hour // 100,
            BASE_DATE + timedelta(hours=hour),
            signal[hour + 1],
            -signal[hour],
            None,
        )
        for hour in hours
    ]
    graph_df = learn_lagged_graph(
        frame(spark, HOURLY_SCHEMA, records), "abc", "abc", absolute_penalty=0.1
    )
    assert graph_df.count() == 6
    assert collect_sorted_rows(graph_df.where("coefficient != 0")) == [
        ("a", "b", 30 * 97, pytest.approx(-0.9 / 1.01, abs=0.01))
    ]


def test_imputation_does_not_materialise_intermediate_estimates(
    spark, tmp_path, monkeypatch
):
    hospital = HospitalBuilder()
    stored_names = []
    original_stored = imputation.stored
    hospital.admit(1, "08:00", "20:00")
    hospital.chart(1, "09:00", HEART_RATE, 70)

    def stored_spy(df, name, *args):
        stored_names.append(name)
        return original_stored(df, name, *args)

    monkeypatch.setattr(imputation, "stored", stored_spy)
    assert collect_sorted_rows(
        impute_hourly_features(spark, hospital.write(tmp_path)).select("hr")
    ) == [(70,)]
    assert stored_names == ["history", "errors"]


def test_reading_packed_rows_is_zero_copy():
    matrix = np.arange(12.0).reshape(4, 3)
    for packed in (as_bytes(matrix), as_bytes(matrix).cast(pa.large_binary())):
        sliced = as_matrix(packed.slice(1, 2))
        assert sliced.tolist() == matrix[1:3].tolist() and np.shares_memory(
            sliced, matrix
        )
