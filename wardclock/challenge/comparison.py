"""Compares the dataset with the challenge by feature distribution, case mix and the challenge's utility score."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardclock.analysis.screening import SIRS_MAX_AGE_HOURS, compute_sirs_scores
from wardclock.catalogue import FEATURES
from wardclock.challenge.files import parse_challenge_hours
from wardclock.functions import hours_between
from wardclock.operators.distributions import with_running_totals
from wardclock.plans.extraction import accept_onsets, icu_cohort, sepsis_dataset
from wardclock.sources.tables import Location, read_source

# (is_male, age_band)
Stratum = tuple[bool, int]

# Parameters of the published utility function (Reyna et al., Critical Care Medicine, 2020): the start, peak and end
# of the reward window in hours from onset, then the false positive penalty and the maximum false negative penalty.
EARLIEST, BEST, LATEST = -12, -6, 3
FALSE_ALARM_COST, MISS_COST = 0.05, 2.0

_SIDES = ("own", "challenge")


def compare_with_challenge(spark: SparkSession, folder: Location) -> DataFrame:
    """Compare each feature's distribution with the challenge data to check that both use the same scale."""
    challenge_df = parse_challenge_hours(read_source(spark, folder, "challenge_files"))
    return compare_distributions(
        sepsis_dataset(spark, folder, with_antibiotics=False), challenge_df, FEATURES
    )


def compare_distributions(
    own_df: DataFrame, challenge_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute counts, means, standardised difference and exact Kolmogorov-Smirnov distance for each feature.

    Values are rounded to six decimals, so that floating-point error from unit conversions does not split equal values.
    """

    def mean(side: str) -> Column:
        return F.try_divide(F.sum(f"{side}_mass"), F.sum(side))

    def variance(side: str) -> Column:
        deviation = F.col("value") - F.try_divide(f"{side}_mass_total", f"{side}_total")
        mean_square = F.try_divide(
            F.sum(F.col(side) * deviation * deviation), F.sum(side)
        )
        return F.when(F.count_if(F.col(side) > 0) == 1, 0.0).otherwise(mean_square)

    combined = own_df.select(F.lit("own").alias("side"), *features).union(
        challenge_df.select(F.lit("challenge"), *features)
    )
    value_counts = (
        combined.unpivot("side", list(features), "feature", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in _SIDES))
        .groupBy("feature", F.round("value", 6).alias("value"))
        .agg(*(F.sum(side).alias(side) for side in _SIDES))
        .withColumns({f"{side}_mass": F.col(side) * F.col("value") for side in _SIDES})
    )
    own_cdf, challenge_cdf = (
        F.try_divide(f"{side}_through", f"{side}_total") for side in _SIDES
    )
    pooled_sd = F.sqrt((variance("own") + variance("challenge")) / 2)
    feature_stats = (
        with_running_totals(
            value_counts, ["feature"], [*_SIDES, *(f"{side}_mass" for side in _SIDES)]
        )
        .groupBy("feature")
        .agg(
            *(F.sum(side).alias(f"{side}_count") for side in _SIDES),
            *(mean(side).alias(f"{side}_mean") for side in _SIDES),
            F.try_divide(mean("own") - mean("challenge"), pooled_sd).alias(
                "standardized_difference"
            ),
            F.max(F.abs(own_cdf - challenge_cdf)).alias("ks_distance"),
        )
    )
    all_features = own_df.sparkSession.range(1).select(
        F.explode(F.lit(list(features))).alias("feature")
    )
    return all_features.join(feature_stats, "feature", "left").fillna(
        0, ["own_count", "challenge_count"]
    )


def cohort_raking_weights(spark: SparkSession, folder: Location) -> DataFrame:
    """Weight the cohort's stays so that their gender and age marginals match those of the challenge's patients."""
    age, gender = F.col("age"), F.col("gender")
    age_band = (
        F.when(age < 45, 1)
        .when(age < 65, 2)
        .when(age < 80, 3)
        .otherwise(4)
        .alias("age_band")
    )
    stays = icu_cohort(spark, folder).select(
        "stay_id", gender.eqNullSafe("M").alias("is_male"), age_band
    )
    challenge_patients = (
        parse_challenge_hours(read_source(spark, folder, "challenge_files"))
        .groupBy("file_name")
        .agg(
            F.min_by(gender, "line_no").alias("gender"),
            F.min_by(age, "line_no").alias("age"),
        )
        .filter(age.isNotNull())
        .select(gender.eqNullSafe(1).alias("is_male"), age_band)
    )
    sizes, target_sizes = (
        {
            (is_male, band): count
            for is_male, band, count in sorted(
                df.groupBy("is_male", "age_band").count().collect()
            )
        }
        for df in (stays, challenge_patients)
    )
    weight = F.lit(None).cast("double")
    for (is_male, band), value in compute_raking_weights(sizes, target_sizes).items():
        weight = F.when(
            (F.col("is_male") == is_male) & (F.col("age_band") == band), value
        ).otherwise(weight)
    return stays.withColumn("stay_weight", weight)


def compute_raking_weights(
    sizes: Mapping[Stratum, int],
    target_sizes: Mapping[Stratum, int],
    iterations: int = 20,
) -> dict[Stratum, float]:
    """Compute per-stratum weights that match both target marginals, using iterative proportional fitting.

    Stays in a stratum have the same weight, so eight counts summarise a cohort of any size. Categories missing
    from the target are not adjusted.
    """

    def marginal_totals(counts: Mapping[Stratum, float], axis: int) -> Counter:
        totals: Counter = Counter()
        for stratum, count in counts.items():
            totals[stratum[axis]] += count
        return totals

    weights = dict.fromkeys(sizes, 1.0)
    population = sum(sizes.values())
    target_population = sum(target_sizes.values())
    for axis in (0, 1) * iterations:
        target_totals = marginal_totals(target_sizes, axis)
        weighted_totals = marginal_totals(
            {stratum: size * weights[stratum] for stratum, size in sizes.items()}, axis
        )
        for stratum in weights:
            if target_totals[stratum[axis]]:
                weights[stratum] *= (
                    target_totals[stratum[axis]]
                    / target_population
                    * population
                    / weighted_totals[stratum[axis]]
                )
    return weights


def screening_utility(spark: SparkSession, folder: Location) -> DataFrame:
    """Compute the challenge's utility score for SIRS thresholds 1 to 4, for comparison with published models."""
    cohort = icu_cohort(spark, folder)
    onsets = accept_onsets(read_source(spark, folder, "sepsis3"), cohort)
    dataset = sepsis_dataset(
        spark,
        folder,
        cohort=cohort,
        features=SIRS_MAX_AGE_HOURS,
        with_antibiotics=False,
    )
    return compute_alarm_utility(
        compute_sirs_scores(dataset), onsets, "sirs_score", thresholds=[1, 2, 3, 4]
    )


def compute_alarm_utility(
    scores: DataFrame, onsets: DataFrame, score_col: str, thresholds: Sequence[float]
) -> DataFrame:
    """Return one row of utility metrics per threshold, with an alarm in each hour where ``score_col`` >= threshold.

    ``utility_gain`` is relative to a no-alarm baseline. ``normalised_utility`` is 0 for that baseline, 1 for alarms
    in exactly the hours with positive gain, and negative if the alarms score worse than the baseline.
    """
    hours_from_onset = F.col("from_onset")
    gain = F.col("gain")
    early_ramp = (hours_from_onset - EARLIEST) / (BEST - EARLIEST)
    late_ramp = (hours_from_onset - BEST) / (LATEST - BEST)
    alarm_gain = (
        F.when(hours_from_onset.isNull(), -FALSE_ALARM_COST)
        .when(
            hours_from_onset <= BEST, F.greatest(early_ramp, F.lit(-FALSE_ALARM_COST))
        )
        .when(hours_from_onset <= LATEST, 1 - late_ramp + MISS_COST * late_ramp)
        .otherwise(0.0)
    )

    def compute_metrics(threshold: float) -> Column:
        is_alarm = F.col(score_col) >= threshold
        total_gain = F.coalesce(F.sum(F.when(is_alarm, gain)), F.lit(0.0))
        return F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(is_alarm).alias("alarm_hours"),
            F.count_if(is_alarm & (gain > 0)).alias("helpful_hours"),
            total_gain.alias("utility_gain"),
            F.try_divide(total_gain, F.sum(F.when(gain > 0, gain))).alias(
                "normalised_utility"
            ),
        )

    return (
        scores.join(onsets.select("stay_id", "sepsis_time"), "stay_id", "left")
        .withColumn("from_onset", hours_between("sepsis_time", "hour"))
        .withColumn("gain", alarm_gain)
        .agg(F.array(*map(compute_metrics, thresholds)).alias("outcomes"))
        .select(F.inline("outcomes"))
    )
