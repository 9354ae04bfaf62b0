"""Estimates the effects of sepsis and antibiotic initiation on in-hospital mortality.

Both studies are observational. They adjust only for measured covariates, so unmeasured confounders of treatment and
mortality can still bias the results.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardclock.functions import floor_hour, hours_between
from wardclock.models.logistic import LogisticModel
from wardclock.operators.distributions import with_running_totals
from wardclock.plans.extraction import (
    accept_onsets,
    icu_cohort,
    select_valid_orders,
    sepsis_dataset,
)
from wardclock.session import run_concurrently
from wardclock.sources.tables import Location, read_source
from wardclock.storage.workspace import new_folder, work_folder

HAZARD_TERMS = ("age", "male", "unit1", "septic", "treated")

# Markers of illness severity, which drives both earlier treatment and higher mortality.
SEVERITY = (
    "hr",
    "o2sat",
    "temp",
    "sbp",
    "resp",
    "lactate",
    "creatinine",
    "bilirubin_total",
    "platelets",
    "wbc",
)
CONFOUNDERS = ("age", "is_male", "unit1", "unit2", "log_hours_to_onset", *SEVERITY)

# Newton's method converges quadratically, so after a step this small the remaining error is much smaller.
_CONVERGENCE_TOLERANCE = 1e-3
_MAX_ITERATIONS = 50

# How long before the onset a participant must have been off antibiotics.
_WASHOUT = timedelta(hours=1)
# Variance of the normal prior on each coefficient. Unlike a fixed penalty, its effect vanishes as the sample grows, so
# shrinkage leaves no residual confounding.
_PRIOR_VARIANCE = 1.0
# Propensity scores are clipped this far from 0 and 1, so that no single stay dominates its arm.
_MIN_PROPENSITY = 0.02
_Z_95 = 1.959964
_ARMS = ("early", "later")


def sepsis_mortality_hazard(spark: SparkSession, folder: Location) -> DataFrame:
    """Estimate how the in-hospital mortality hazard changes after sepsis onset and after antibiotic initiation.

    Each admission is followed from the start of its first cohort stay until a known discharge. ``septic`` and
    ``treated`` are time-varying covariates that become 1 just after the onset and the first order, which avoids
    immortal time bias. The other covariates are age in decades, male gender and a medical unit indicator.
    """
    cohort_df = icu_cohort(spark, folder)
    admissions_df = read_source(spark, folder, "admissions")
    onsets_df = accept_onsets(read_source(spark, folder, "sepsis3"), cohort_df)
    orders_df = select_valid_orders(read_source(spark, folder, "antibiotic"), cohort_df)

    follow_up_df = (
        cohort_df.groupBy("hadm_id")
        .agg(
            F.min(F.struct("icu_intime", "stay_id", "age", "gender", "unit1")).alias(
                "first"
            )
        )
        .join(
            admissions_df.select("hadm_id", "dischtime", "hospital_expire_flag"),
            "hadm_id",
        )
        .select("first.*", "dischtime", "hospital_expire_flag")
        .filter(
            F.col("hospital_expire_flag").isNotNull()
            & (F.col("dischtime") > F.col("icu_intime"))
        )
        .join(
            onsets_df.groupBy("stay_id").agg(F.min("sepsis_time").alias("septic_from")),
            "stay_id",
            "left",
        )
        .join(
            orders_df.groupBy("stay_id").agg(F.min("starttime").alias("treated_from")),
            "stay_id",
            "left",
        )
    )

    # Split the follow-up into (since, until] episodes wherever a time-varying covariate changes.
    change_times = F.array("icu_intime", "septic_from", "treated_from")
    split_times = F.filter(
        change_times,
        lambda time: (time >= F.col("icu_intime")) & (time < F.col("dischtime")),
    )
    episodes_df = (
        follow_up_df.withColumn("cuts", F.sort_array(F.array_distinct(split_times)))
        .select("*", F.posexplode("cuts").alias("position", "since"))
        .withColumn(
            "until", F.coalesce(F.get("cuts", F.col("position") + 1), "dischtime")
        )
        .select(
            hours_between("icu_intime", "since").alias("start"),
            hours_between("icu_intime", "until").alias("stop"),
            (
                (F.col("hospital_expire_flag") == 1)
                & (F.col("until") == F.col("dischtime"))
            )
            .cast("int")
            .alias("died"),
            (F.col("age") / 10).alias("age"),
            F.when(F.col("gender") == "M", 1).otherwise(0).alias("male"),
            "unit1",
            F.when(F.col("septic_from") <= F.col("since"), 1)
            .otherwise(0)
            .alias("septic"),
            F.when(F.col("treated_from") <= F.col("since"), 1)
            .otherwise(0)
            .alias("treated"),
        )
    )
    with work_folder(spark) as work_dir:
        episodes_df.write.parquet(f"{work_dir}/episodes")
        episodes_df = spark.read.parquet(f"{work_dir}/episodes")
        stay_count, death_count = episodes_df.agg(
            F.count_if(F.col("start") == 0), F.count_if(F.col("died") == 1)
        ).first()
        coefficients, std_errors = fit_proportional_hazards(episodes_df, HAZARD_TERMS)

    terms_df = spark.createDataFrame(
        pa.table(
            {"term": HAZARD_TERMS, "coefficient": coefficients, "error": std_errors}
        )
    )
    return terms_df.select(
        "term",
        F.lit(stay_count).cast("bigint").alias("stay_count"),
        F.lit(death_count).cast("bigint").alias("death_count"),
        "coefficient",
        F.exp("coefficient").alias("hazard_ratio"),
        F.col("error").alias("standard_error"),
    )


def fit_proportional_hazards(
    episodes_df: DataFrame, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a Cox model with Breslow ties and standard normal priors, and return its coefficients and standard errors.

    An episode is at risk over (``start``, ``stop``], and ``died`` flags an event at ``stop``. Risk sets are never
    materialised: in reverse time order an episode enters at its stop and exits at its start, so risk-set sums are
    running totals. Each Newton iteration is one such pass and collects a single row to the driver.
    """
    spark, size = episodes_df.sparkSession, len(terms)
    entry_event = F.struct(
        (-F.col("stop")).alias("value"), F.lit(1).alias("sign"), "died"
    )
    exit_event = F.struct(
        (-F.col("start")).alias("value"),
        F.lit(-1).alias("sign"),
        F.lit(0).alias("died"),
    )
    events_df = episodes_df.select(
        *terms, F.inline(F.array(entry_event, exit_event))
    ).filter(F.col("value") < 0)
    death_term_sums = (
        episodes_df.agg(*(F.sum(F.col("died") * F.col(term)) for term in terms))
        .fillna(0)
        .first()
    )

    # With a constant 1 prepended, the pairwise products give the total weight and the first and second moments.
    factors = [F.lit(1), *map(F.col, terms)]
    products = {
        f"moment_{i}_{j}": (i, j)
        for i, j in combinations_with_replacement(range(size + 1), 2)
    }
    deaths = F.col("deaths")
    risk_set_weight = F.col("moment_0_0_through")
    mean = {
        pair: F.col(f"{name}_through") / risk_set_weight
        for name, pair in products.items()
    }
    covariances = [mean[i, j] - mean[0, i] * mean[0, j] for i, j in mean if i > 0]

    def evaluate_likelihood(
        coefficients: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the penalised log partial likelihood, its gradient and the information matrix."""
        log_hazard = sum(
            value * F.col(term)
            for term, value in zip(terms, coefficients.tolist(), strict=True)
        )
        moments_df = (
            events_df.withColumn("weight", F.col("sign") * F.exp(log_hazard))
            .groupBy("value")
            .agg(
                F.sum("died").alias("deaths"),
                *(
                    F.sum(F.col("weight") * factors[i] * factors[j]).alias(name)
                    for name, (i, j) in products.items()
                ),
            )
        )
        with work_folder(spark):
            risk_sets_df = with_running_totals(moments_df, [], list(products)).filter(
                deaths > 0
            )
            summands = [
                F.log(risk_set_weight),
                *(mean[0, j] for j in range(1, size + 1)),
                *covariances,
            ]
            sums = np.array(
                [
                    value or 0.0
                    for value in risk_sets_df.agg(
                        *(F.sum(deaths * x) for x in summands)
                    ).first()
                ]
            )
        upper = np.zeros((size, size))
        upper[np.triu_indices(size)] = sums[size + 1 :]
        likelihood = (
            coefficients @ death_term_sums - sums[0] - coefficients @ coefficients / 2
        )
        gradient = np.array(death_term_sums) - sums[1 : size + 1] - coefficients
        return likelihood, gradient, upper + np.triu(upper, 1).T + np.eye(size)

    coefficients, step, best_likelihood = np.zeros(size), np.zeros(size), -np.inf
    for _ in range(_MAX_ITERATIONS):
        likelihood, gradient, information = evaluate_likelihood(coefficients + step)
        if likelihood < best_likelihood:
            step /= 2
            continue
        coefficients, step, best_likelihood = (
            coefficients + step,
            np.linalg.solve(information, gradient),
            likelihood,
        )
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return coefficients + step, np.sqrt(np.diag(np.linalg.inv(information)))
    raise RuntimeError(
        f"the hazard model has not converged after {_MAX_ITERATIONS} steps"
    )


def antibiotic_effect_estimate(
    spark: SparkSession, folder: Location, grace_hours: int = 3
) -> DataFrame:
    """Compare hospital mortality under antibiotics within ``grace_hours`` of onset with later or no treatment."""
    path = new_folder(spark, "participants")
    trial_participants(spark, folder, grace_hours).write.parquet(path)
    return estimate_effect(spark.read.parquet(path), CONFOUNDERS)


def trial_participants(
    spark: SparkSession, folder: Location, grace_hours: int
) -> DataFrame:
    """Return one row per stay eligible for the emulated trial, with ``treated_early``, ``died`` and the confounders.

    An eligible stay has an onset, a known outcome and no active antibiotic in the hour before the onset. The patient
    must still be in the ICU when the grace period ends; otherwise those who died before they could be treated would all
    count against later treatment. These criteria use exact timestamps. Severity markers take their last value before
    the clock hour of the onset, so treatment cannot affect them.
    """
    cohort_df = icu_cohort(spark, folder)
    path = new_folder(spark, "septic-stays")
    admissions_df = read_source(spark, folder, "admissions")
    onsets_df = accept_onsets(read_source(spark, folder, "sepsis3"), cohort_df)
    onset = F.col("sepsis_time")
    grace_end = F.col("sepsis_time") + timedelta(hours=grace_hours)
    (
        cohort_df.join(onsets_df.select("stay_id", "sepsis_time"), "stay_id")
        .join(
            admissions_df.select(
                "hadm_id", F.col("hospital_expire_flag").alias("died")
            ),
            "hadm_id",
        )
        .filter(F.col("died").isin(0, 1) & (F.col("icu_outtime") >= grace_end))
        .write.parquet(path)
    )
    septic_df = spark.read.parquet(path)
    onset_times_df = septic_df.select("stay_id", "sepsis_time")

    treatment_df = (
        select_valid_orders(read_source(spark, folder, "antibiotic"), septic_df)
        .join(onset_times_df, "stay_id")
        .filter(F.greatest("clipped_start", "clipped_stop") >= onset - _WASHOUT)
        .groupBy("stay_id")
        .agg(F.min("starttime").alias("treated_from"))
    )
    severity_df = (
        sepsis_dataset(
            spark,
            folder,
            cohort=septic_df.select(cohort_df.columns),
            features=SEVERITY,
            with_antibiotics=False,
        )
        .join(onset_times_df, "stay_id")
        .filter(F.col("hour") < floor_hour("sepsis_time"))
        .groupBy("stay_id")
        .agg(
            *(
                F.max_by(name, F.when(F.col(name).isNotNull(), F.col("hour"))).alias(
                    name
                )
                for name in SEVERITY
            )
        )
    )
    return (
        septic_df.join(treatment_df, "stay_id", "left")
        .filter(F.col("treated_from").isNull() | (F.col("treated_from") >= onset))
        .join(severity_df, "stay_id", "left")
        .withColumns(
            {
                "treated_early": F.when(
                    F.col("treated_from") <= grace_end, 1
                ).otherwise(0),
                "is_male": (F.col("gender") == "M").cast("int"),
                "log_hours_to_onset": F.log1p(
                    hours_between("icu_intime", "sepsis_time")
                ),
            }
        )
        .select("subject_id", "stay_id", "treated_early", "died", *CONFOUNDERS)
    )


def estimate_effect(
    participants_df: DataFrame, confounders: Sequence[str]
) -> DataFrame:
    """Estimate the risk of ``died`` with and without ``treated_early``, and the difference, using three estimators.

    'unadjusted' compares the arms directly. 'propensity_weighted' balances confounders by inverse propensity weighting.
    'doubly_robust' corrects an outcome model by its weighted residuals, and is consistent if either model is correct.
    Standard errors come from the influence function, clustered by patient, treating the fitted models as fixed.
    ``participants_df`` is scanned several times, so pass a materialised table.
    """

    def aggregate_arm(arm: str) -> Column:
        weight = F.col(f"{arm}.weight")
        expected = F.col(f"{arm}.expected")
        return F.struct(
            F.count("*").alias("stays"),
            F.sum(weight).alias("weight"),
            F.avg(expected).alias("expected"),
            F.try_divide(
                F.sum(weight * (F.col("died") - expected)), F.sum(weight)
            ).alias("correction"),
        )

    def compute_influence(arm: str) -> Column:
        arm_terms = F.col(arm)
        totals = F.col(f"{arm}_totals")
        residual = F.col("died") - arm_terms["expected"] - totals["correction"]
        model_term = (arm_terms["expected"] - totals["expected"]) / totals["stays"]
        return model_term + F.try_divide(
            arm_terms["weight"] * residual, totals["weight"]
        )

    terms_df = _estimator_terms(participants_df, confounders)
    # One row per estimator, so it is safe to broadcast.
    totals_df = terms_df.groupBy("estimator").agg(
        *(
            F.count_if(F.col(f"{arm}.weight") > 0).alias(f"{arm}_stays")
            for arm in _ARMS
        ),
        *(aggregate_arm(arm).alias(f"{arm}_totals") for arm in _ARMS),
    )
    std_errors_df = (
        terms_df.join(F.broadcast(totals_df), "estimator")
        .groupBy("estimator", "subject_id")
        .agg(
            F.sum(compute_influence("early") - compute_influence("later")).alias(
                "influence"
            )
        )
        .groupBy("estimator")
        .agg(F.sqrt(F.sum(F.col("influence") ** 2)).alias("standard_error"))
    )
    risk_early, risk_later = (
        F.col(f"{arm}_totals.expected") + F.col(f"{arm}_totals.correction")
        for arm in _ARMS
    )
    difference = risk_early - risk_later
    margin = _Z_95 * F.col("standard_error")
    return totals_df.join(std_errors_df, "estimator").select(
        "estimator",
        "early_stays",
        "later_stays",
        risk_early.alias("risk_early"),
        risk_later.alias("risk_later"),
        difference.alias("risk_difference"),
        "standard_error",
        (difference - margin).alias("difference_low"),
        (difference + margin).alias("difference_high"),
    )


def _estimator_terms(
    participants_df: DataFrame, confounders: Sequence[str]
) -> DataFrame:
    """Return one row per stay and estimator, with the stay's ``weight`` and ``expected`` outcome in each arm."""
    penalty = 1 / (2 * _PRIOR_VARIANCE * max(participants_df.count(), 1))
    fit = partial(LogisticModel.fit, participants_df, penalty=penalty)
    treatment_model, outcome_model = run_concurrently(
        participants_df.sparkSession,
        [
            partial(fit, confounders, "treated_early"),
            partial(fit, ["treated_early", *confounders], "died"),
        ],
    )
    propensity = F.least(
        F.greatest(treatment_model.risk(), F.lit(_MIN_PROPENSITY)),
        F.lit(1 - _MIN_PROPENSITY),
    )
    scored_df = participants_df.withColumns(
        {"actual": F.col("treated_early").cast("double"), "propensity": propensity}
    )
    for arm, treated in (("early", 1), ("later", 0)):
        scored_df = scored_df.withColumn("treated_early", F.lit(treated)).withColumn(
            f"if_{arm}", outcome_model.risk()
        )

    def build_estimator(
        name: str, use_propensity: bool, use_outcome_model: bool
    ) -> Column:
        probability = F.col("propensity") if use_propensity else F.lit(0.5)
        treatment = F.col("actual")
        weights = {
            "early": treatment / probability,
            "later": (1 - treatment) / (1 - probability),
        }
        expected = {
            arm: F.col(f"if_{arm}") if use_outcome_model else F.lit(0.0)
            for arm in _ARMS
        }
        arms = (
            F.struct(
                weights[arm].alias("weight"), expected[arm].alias("expected")
            ).alias(arm)
            for arm in _ARMS
        )
        return F.struct(F.lit(name).alias("estimator"), *arms)

    estimators = F.array(
        build_estimator("unadjusted", use_propensity=False, use_outcome_model=False),
        build_estimator(
            "propensity_weighted", use_propensity=True, use_outcome_model=False
        ),
        build_estimator("doubly_robust", use_propensity=True, use_outcome_model=True),
    )
    return scored_df.select("subject_id", "died", F.inline(estimators))
