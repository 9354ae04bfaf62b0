"""Test models against exact optima, held-out data and simulated ground truth."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_reference_sql
from tests.hospitals import (
    HEART_RATE,
    HospitalBuilder,
    timestamp_at,
    frame,
    collect_sorted_rows,
)
from wardclock.models import risk
from wardclock.models.logistic import LogisticModel
from wardclock.models.outcomes import (
    HAZARD_TERMS,
    antibiotic_effect_estimate,
    estimate_effect,
    sepsis_mortality_hazard,
    trial_participants,
)
from wardclock.models.phenotypes import (
    PHENOTYPE_FEATURES,
    cluster_stays,
    stay_phenotypes,
)
from wardclock.models.risk import (
    challenge_transfer_model,
    evaluate_scores,
    history_features,
    sepsis_risk_model,
)
from wardclock.plans.extraction import icu_cohort, sepsis_dataset

KEYS = ["stay_id", "hour"]


@pytest.fixture(scope="module")
def dataset(sample_tables):
    return run_reference_sql("sepsis_dataset", sample_tables)


def standardised(df: pd.DataFrame) -> np.ndarray:
    return ((df - df.mean()) / df.std(ddof=0)).fillna(0).to_numpy()


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def reference_auroc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def fit_newton(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise the baseline objective with Newton's method. The first column of ``design`` is the intercept."""
    penalties = np.array([0, *[0.005] * (design.shape[1] - 1)])
    weights = np.zeros(design.shape[1])
    for _ in range(12):
        probs = sigmoid(design @ weights)
        hessian = (design.T * probs * (1 - probs)) @ design / len(labels) + np.diag(
            2 * penalties
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) / len(labels) + 2 * penalties * weights
        )
    return weights


def test_evaluate_scores_gives_ties_half_credit(spark):
    scores_df = frame(
        spark, "risk double, sepsislabel int", [(0.0, 0), (0.5, 0), (0.5, 1), (0.9, 1)]
    )
    assert tuple(evaluate_scores(scores_df).first()) == pytest.approx(
        (4, 2, 0.475, 0.1275, 0.875, (1 + 2 / 3) / 2)
    )
    assert evaluate_scores(scores_df.where("sepsislabel = 1")).first()[-2:] == (
        None,
        None,
    )


def test_baseline_converges_to_newton_optimum(spark, sample_tables, dataset):
    terms = risk.sepsis_risk_logistic(spark, sample_tables).toPandas().set_index("term")
    predictors = dataset[list(risk.PREDICTORS)]
    labels = dataset.sepsislabel.to_numpy()
    design = np.column_stack([np.ones(len(dataset)), standardised(predictors)])

    def objective(weights):
        return np.mean(
            np.logaddexp(0, design @ weights) - labels * (design @ weights)
        ) + 0.005 * sum(weights[1:] ** 2)

    fitted_weights = terms.coefficient[["intercept", *predictors]].to_numpy()
    assert len(terms) == 36
    assert objective(fitted_weights) - objective(fit_newton(design, labels)) < 1e-7
    np.testing.assert_allclose(
        terms.loc[predictors.columns, "spread"], predictors.std(ddof=0)
    )


def test_cross_validation_matches_exact_out_of_fold_metrics(
    spark, sample_tables, dataset
):
    predictors = dataset[list(risk.PREDICTORS)]
    scores = pd.Series(0.0, dataset.index)
    for fold in range(5):
        is_test = (dataset.subject_id % 5 == fold).to_numpy()
        scaled = (
            (predictors - predictors[~is_test].mean())
            / predictors[~is_test].std(ddof=0)
        ).fillna(0)
        design = np.column_stack([np.ones(len(dataset)), scaled])
        scores[is_test] = sigmoid(
            design[is_test]
            @ fit_newton(design[~is_test], dataset.sepsislabel[~is_test].to_numpy())
        )

    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(risk.risk_cross_validation(spark, sample_tables))
    }
    for dimension in ("all", "unit_group", "gender_group", "age_band"):
        assert sum(row[0] for key, row in actual.items() if key[0] == dimension) == len(
            dataset
        )
    for key, group_mask in {
        ("all", "all"): dataset.age > 0,
        ("gender_group", "F"): dataset.gender == "F",
    }.items():
        probs, labels = scores[group_mask], dataset.sepsislabel[group_mask]
        avg_precision = np.mean(
            [labels[probs >= threshold].mean() for threshold in probs[labels == 1]]
        )
        calibration = (
            len(labels),
            labels.sum(),
            probs.mean(),
            ((probs - labels) ** 2).mean(),
        )
        assert actual[key] == pytest.approx(
            (*calibration, reference_auroc(probs, labels), avg_precision), abs=1e-3
        )


def test_single_class_data_yields_intercept_only_model(spark):
    train_df = frame(spark, "x double, y int", [(1.0, 0), (None, 0)])
    model = LogisticModel.fit(train_df, ["x"], "y", penalty=0.005)
    assert model.coefficients == {}
    assert (
        collect_sorted_rows(train_df.select(model.risk()))
        == [(pytest.approx(0.25),)] * 2
    )


def test_model_ignores_constant_and_null_predictors_and_round_trips(spark, tmp_path):
    rows = [(-x, 0.1, None, int(x > 4)) for x in range(9)]
    train_df = frame(spark, "x double, same double, absent double, y int", rows)
    model = LogisticModel.fit(train_df, ["x", "same", "absent"], "y", penalty=0.005)
    assert [np.sign(value) for value in model.coefficients.values()] == [-1, 0, 0]
    model.to_frame(spark).write.parquet(f"{tmp_path}/model")
    assert LogisticModel.from_frame(spark.read.parquet(f"{tmp_path}/model")) == model


def test_contributions_reconstruct_risk_and_are_ranked_by_magnitude(
    spark, sample_tables, dataset
):
    attributions = risk.risk_feature_attribution(spark, sample_tables).toPandas()
    grouped = (
        attributions.assign(size=attributions.contribution.abs())
        .sort_values("contribution_rank")
        .groupby(KEYS)
    )
    assert len(attributions) == dataset[list(risk.PREDICTORS)].count().sum()
    np.testing.assert_allclose(
        sigmoid(grouped.base_log_odds.first() + grouped.contribution.sum()),
        grouped.risk.first(),
    )
    assert grouped["size"].diff().max() <= 0


def test_risk_model_beats_heart_rate_baseline_on_held_out_patients(
    spark, sample_tables, dataset, tmp_path
):
    scores = sepsis_risk_model(spark, sample_tables, str(tmp_path)).toPandas()
    scored = dataset.merge(scores, on=[*KEYS, "sepsislabel"], validate="1:1")
    assert len(scored) == len(dataset) == len(scores)
    assert scored.risk.between(0, 1).all()
    assert scored.held_out.equals(scored.subject_id % 5 == 0)
    held_out = scored[scored.held_out]
    auroc = reference_auroc(held_out.risk, held_out.sepsislabel)
    assert auroc > reference_auroc(
        held_out.hr.fillna(held_out.hr.mean()), held_out.sepsislabel
    )
    assert spark.read.parquet(
        f"{tmp_path}/evaluation"
    ).first().roc_area == pytest.approx(auroc)


def test_history_features_do_not_leak_future_hours_or_outcomes(
    spark, disorderly_tables
):
    admissions_df = icu_cohort(spark, disorderly_tables).select("stay_id", "icu_intime")
    hourly_df = (
        sepsis_dataset(spark, disorderly_tables)
        .join(admissions_df, "stay_id")
        .checkpoint()
    )
    early_df = hourly_df.where("hour < icu_intime + INTERVAL 9 HOURS")
    masked_df = early_df.drop(
        "iculos", "antibiotic_flag", "antibiotic_count", "antibiotics_used"
    )
    past_features_df = history_features(
        masked_df.withColumn("sepsislabel", F.lit(0)), warmup_hours=4
    )
    full_features_df = (
        history_features(hourly_df, warmup_hours=4)
        .join(early_df, KEYS, "semi")
        .select(past_features_df.columns)
    )
    assert_same_rows(
        past_features_df.drop("sepsislabel").toArrow(),
        full_features_df.drop("sepsislabel").toArrow(),
    )


def test_challenge_model_transfers_to_sepsis_dataset(
    spark, sample_tables, dataset, tmp_path
):
    scores = challenge_transfer_model(spark, sample_tables, str(tmp_path)).toPandas()
    scored = dataset.merge(scores, on=[*KEYS, "sepsislabel"], validate="1:1")
    assert len(scored) == len(dataset) == len(scores)
    auroc = reference_auroc(scored.risk, scored.sepsislabel)
    assert auroc > reference_auroc(
        scored.hr.fillna(scored.hr.mean()), scored.sepsislabel
    )
    assert spark.read.parquet(
        f"{tmp_path}/evaluation"
    ).first().roc_area == pytest.approx(auroc)


def test_phenotype_clusters_are_compact_and_assign_stays_to_nearest_centroid(
    spark, sample_tables, dataset
):
    assignments = stay_phenotypes(spark, sample_tables).toPandas().set_index("stay_id")
    assert sorted(assignments.index) == sorted(dataset.stay_id.unique())
    means = run_reference_sql("first_day_summary", sample_tables).pivot(
        index="stay_id", columns="feature", values="mean_value"
    )
    points = standardised(means.reindex(assignments.index)[list(PHENOTYPE_FEATURES)])
    centroids = np.array(
        [
            points[assignments.phenotype == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        assignments.distance, distances[np.arange(len(points)), assignments.phenotype]
    )
    assert (distances.argmin(axis=1) == assignments.phenotype).mean() >= 0.98
    assert (assignments.distance**2).sum() <= 0.85 * (points**2).sum()


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    stays_df = frame(
        spark, "stay_id bigint, hr double", [(1, 60.0), (2, 60.0), (3, 120.0)]
    )
    first, second, third = collect_sorted_rows(cluster_stays(stays_df, ["hr"], types=4))
    assert first[1] == second[1] != third[1]
    assert first[2] == second[2] == third[2] == 0


def test_adjustment_recovers_effect_reversed_by_confounding(spark):
    # Simulate confounding: severity makes both early treatment and death more likely, but treatment lowers mortality.
    rng, num_stays = np.random.default_rng(5), 20_000
    severity = rng.normal(size=num_stays)
    treated = rng.random(num_stays) < sigmoid(severity)
    treated_risk = sigmoid(1.2 * severity - 1.5)
    control_risk = sigmoid(1.2 * severity - 1)
    died = rng.random(num_stays) < np.where(treated, treated_risk, control_risk)
    true_effect = np.mean(treated_risk - control_risk)
    sampling_error = np.average(
        died - treated_risk, weights=treated / sigmoid(severity)
    )
    sampling_error -= np.average(
        died - control_risk, weights=~treated / sigmoid(-severity)
    )
    stays = pd.DataFrame(
        {"severity": severity, "treated_early": treated * 1, "died": died * 1}
    )
    stays["subject_id"] = stays.index
    estimates = {
        row.estimator: row
        for row in estimate_effect(spark.createDataFrame(stays), ["severity"]).collect()
    }

    unadjusted = estimates["unadjusted"]
    assert unadjusted.risk_difference == pytest.approx(
        died[treated].mean() - died[~treated].mean()
    )
    arm_standard_errors = [
        died[arm].std() / np.sqrt(arm.sum()) for arm in (treated, ~treated)
    ]
    assert unadjusted.standard_error == pytest.approx(np.hypot(*arm_standard_errors))
    assert unadjusted.difference_low > 0 > true_effect
    adjusted = estimates["doubly_robust"]
    assert adjusted.risk_difference == pytest.approx(
        true_effect + sampling_error, abs=adjusted.standard_error / 2
    )
    assert adjusted.difference_high < 0
    assert estimates["propensity_weighted"].risk_difference == pytest.approx(
        true_effect, abs=0.025
    )


def test_emulated_trial_assigns_arms_by_exact_timestamps(spark, tmp_path):
    hospital = HospitalBuilder()
    orders = {
        1: ("14:10", None),
        2: ("17:00", None),
        3: ("09:00", "13:29"),
        4: ("09:00", "13:30"),
        5: ("14:40", None),
        6: ("14:30", None),
        7: ("17:30", None),
        8: (timestamp_at("17:30") + timedelta(microseconds=1), None),
    }
    for stay_id, (start, stop) in orders.items():
        hospital.admit(stay_id, "08:00", "17:29" if stay_id == 5 else "23:00")
        hospital.suspect(stay_id, "14:30", "14:30")
        hospital.order(stay_id, "Alfa", start, stop)
        hospital.chart(stay_id, "12:00", HEART_RATE, 90)
        hospital.chart(stay_id, "13:00", HEART_RATE, 999)
        hospital.chart(stay_id, "14:20", HEART_RATE, 70)
    hospital.tables["admissions"][-1]["hospital_expire_flag"] = 1
    source_dir = hospital.write(tmp_path)
    participants_df = trial_participants(spark, source_dir, grace_hours=3).select(
        "stay_id", "treated_early", "hr"
    )
    assert collect_sorted_rows(participants_df) == [
        (2, 1, 90),
        (3, 0, 90),
        (6, 1, 90),
        (7, 1, 90),
        (8, 0, 90),
    ]
    unadjusted = (
        antibiotic_effect_estimate(spark, source_dir)
        .where("estimator = 'unadjusted'")
        .first()
    )
    assert unadjusted[1:6] == (3, 2, 0, 0.5, -0.5)


@pytest.mark.parametrize("tables", ["sample_tables", "disorderly_tables"])
def test_hazard_model_is_optimal_over_brute_force_risk_sets(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    orders = run_reference_sql("clip_antibiotic_orders", source_dir).query(
        "outcome == 'kept'"
    )
    stays = (
        run_reference_sql("icu_cohort", source_dir)
        .sort_values(["icu_intime", "stay_id"])
        .drop_duplicates("hadm_id")
        .merge(pd.read_parquet(f"{source_dir}/admissions.parquet"), on="hadm_id")
        .query("hospital_expire_flag.notna() and dischtime > icu_intime")
        .merge(run_reference_sql("sepsis_onsets", source_dir), "left", "stay_id")
        .merge(
            orders.groupby("stay_id", as_index=False).starttime.min(), "left", "stay_id"
        )
    )
    follow_up = stays.dischtime - stays.icu_intime
    died = stays.hospital_expire_flag == 1
    fitted = (
        sepsis_mortality_hazard(spark, source_dir)
        .toPandas()
        .set_index("term")
        .loc[list(HAZARD_TERMS)]
    )

    coefficients = fitted.coefficient.to_numpy()
    gradient, information = -coefficients, np.eye(5)
    for event_idx, time_to_event in follow_up[died].items():
        cutoff = stays.icu_intime + time_to_event
        terms = [
            stays.age / 10,
            stays.gender == "M",
            stays.unit1,
            stays.sepsis_time < cutoff,
            stays.starttime < cutoff,
        ]
        covariates = np.column_stack(terms).astype(float)
        at_risk = covariates[follow_up >= time_to_event]
        weights = np.exp(at_risk @ coefficients)
        gradient += covariates[event_idx] - np.average(at_risk, axis=0, weights=weights)
        information += np.cov(at_risk.T, aweights=weights, ddof=0)
    assert died.sum() > 2
    assert set(zip(fitted.stay_count, fitted.death_count, strict=True)) == {
        (len(stays), died.sum())
    }
    assert np.abs(np.linalg.solve(information, gradient)).max() < 1e-5
    np.testing.assert_allclose(
        fitted.standard_error, np.sqrt(np.diag(np.linalg.inv(information))), rtol=2e-3
    )


def test_hazard_model_returns_prior_without_deaths(spark, empty_tables):
    prior = [(term, 0, 0, 0, 1, 1) for term in sorted(HAZARD_TERMS)]
    assert collect_sorted_rows(sepsis_mortality_hazard(spark, empty_tables)) == prior
