"""Hourly sepsis risk models: an interpretable baseline with feature attribution and validation, plus two other models.

Models are always evaluated on held-out patients. Hours and stays from the same patient are highly correlated, so
splitting them between the training and test sets would leak information.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardclock.analysis.incidence import get_stay_grouping_columns
from wardclock.catalogue import FEATURES, load_catalogue
from wardclock.challenge.files import parse_challenge_hours
from wardclock.functions import to_hour_index, hours_between
from wardclock.models.logistic import LogisticModel
from wardclock.operators.distributions import STAY_HOUR, with_running_totals
from wardclock.plans.extraction import icu_cohort, sepsis_dataset
from wardclock.session import run_concurrently
from wardclock.settings import DEFAULT_SETTINGS
from wardclock.sources.tables import Location, read_source
from wardclock.storage.workspace import new_folder

# The baseline is a logistic regression on age and a single hour's features, with all hours weighted equally.
PREDICTORS = ("age", *FEATURES)
PENALTY = 0.005

# Vital signs charted often enough to compute a trend, and the length of the rolling window in hours.
TREND_FEATURES = ("hr", "o2sat", "temp", "sbp", "resp")
TREND_HOURS = 6

# Predictors with the same meaning in the challenge data and the dataset. `map` and `dbp` may be swapped.
TRANSFERABLE_PREDICTORS = (
    "age",
    *(name for name in FEATURES if name not in ("map", "dbp")),
)

_ROW_ID = ("subject_id", *STAY_HOUR, "sepsislabel")
_PLAUSIBLE_AGE = (0, 120)
_CONTRIBUTION = (
    "struct<size: double, feature: string, value: double, contribution: double>"
)


def sepsis_risk_logistic(
    spark: SparkSession, folder: Location, output: str | None = None
) -> DataFrame:
    """Fit and save the baseline model and return its terms. The result is empty unless both classes are present."""
    output = output or new_folder(spark, "baseline-model")
    dataset_path = new_folder(spark, "dataset")
    sepsis_dataset(spark, folder, with_antibiotics=False).write.parquet(dataset_path)
    model = LogisticModel.fit(
        spark.read.parquet(dataset_path), PREDICTORS, "sepsislabel", PENALTY
    )
    model.to_frame(spark).write.parquet(output)
    return spark.read.parquet(output).filter(F.lit(bool(model.coefficients)))


def risk_feature_attribution(spark: SparkSession, folder: Location) -> DataFrame:
    """Break down each hour's baseline risk into per-feature contributions so that alarms can be reviewed.

    Returns one row per hour and non-null predictor, ranked within the hour by absolute ``contribution``. A contribution
    is the change in log odds relative to the predictor's mean, which for a linear model is its Shapley value. An hour's
    contributions and ``base_log_odds`` sum exactly to the log odds of its ``risk``.
    """
    path = new_folder(spark, "dataset")
    sepsis_dataset(spark, folder, with_antibiotics=False).write.parquet(path)
    dataset = spark.read.parquet(path)
    model = LogisticModel.fit(dataset, PREDICTORS, "sepsislabel", PENALTY)

    def build_entry(name: str, contribution: Column) -> Column:
        fields = F.struct(
            F.abs(contribution), F.lit(name), F.col(name).cast("double"), contribution
        )
        return F.when(F.col(name).isNotNull(), fields.cast(_CONTRIBUTION))

    all_entries = F.array(*starmap(build_entry, model.contributions().items())).cast(
        f"array<{_CONTRIBUTION}>"
    )
    return (
        dataset.select(
            *STAY_HOUR,
            model.risk().alias("risk"),
            F.sort_array(all_entries, asc=False).alias("entries"),
        )
        .select(
            *STAY_HOUR, "risk", F.posexplode_outer("entries").alias("position", "entry")
        )
        .filter(F.col("entry").isNotNull())
        .select(
            *STAY_HOUR,
            "risk",
            F.lit(model.intercept).alias("base_log_odds"),
            "entry.feature",
            "entry.value",
            "entry.contribution",
            F.exp("entry.contribution").alias("odds_ratio"),
            (F.col("position") + 1).alias("contribution_rank"),
        )
    )


def risk_cross_validation(
    spark: SparkSession, folder: Location, folds: int = 5
) -> DataFrame:
    """Cross-validate the baseline on held-out patients, overall and by care unit, gender and age.

    Patients are assigned to folds by ID. Each fold is scored by a model standardised and fitted on the other folds, or
    with 0.5 if those do not contain both classes. The ``evaluate_scores`` metrics are computed over the pooled folds.
    """
    work_dir = new_folder(spark, "cross-validation")
    dataset = sepsis_dataset(spark, folder, with_antibiotics=False)
    group_cols = get_stay_grouping_columns()
    dataset.withColumns(
        {"fold": F.pmod("subject_id", folds), **group_cols}
    ).write.parquet(f"{work_dir}/dataset")
    dataset = spark.read.parquet(f"{work_dir}/dataset")

    def score_fold(fold: int) -> DataFrame:
        model = LogisticModel.fit(
            dataset.filter(F.col("fold") != fold), PREDICTORS, "sepsislabel", PENALTY
        )
        risk = model.risk() if model.coefficients else F.lit(0.5)
        return dataset.filter(F.col("fold") == fold).select(
            *group_cols, "sepsislabel", risk.alias("risk")
        )

    scores = reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(score_fold, fold) for fold in range(folds)]),
    )
    scores_by_group = scores.withColumn("all", F.lit("all")).unpivot(
        ["sepsislabel", "risk"], [*group_cols, "all"], "dimension", "group_name"
    )
    return evaluate_scores(scores_by_group, by=["dimension", "group_name"])


def evaluate_scores(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute calibration and discrimination metrics for ``risk`` against ``sepsislabel``, overall or per ``by`` group.

    ``roc_area`` (ROC AUC) is the fraction of positive-negative pairs ranked correctly, with ties counted as half.
    ``average_precision`` is the mean precision obtained by using each positive row's risk as the threshold. Both are
    exact and computed from ranks, without materialising pairs. They are null unless both classes are present.
    """
    risk = F.col("value")
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts = scores.groupBy(*by, F.col("risk").alias("value")).agg(
        F.count_if(F.col("sepsislabel") == 1).alias("positives"),
        F.count_if(F.col("sepsislabel") == 0).alias("negatives"),
    )
    concordance = F.try_divide(
        F.col("negatives_through") - negatives / 2, "negatives_total"
    )
    true_positives = F.col("positives_total") - F.col("positives_through") + positives
    false_positives = F.col("negatives_total") - F.col("negatives_through") + negatives
    precision = F.when(
        F.col("negatives_total") > 0,
        true_positives / (true_positives + false_positives),
    )
    row_count = F.sum(positives + negatives)
    return (
        with_running_totals(counts, by, ["positives", "negatives"])
        .groupBy(*by)
        .agg(
            row_count.alias("row_count"),
            F.sum(positives).alias("positive_count"),
            (F.sum((positives + negatives) * risk) / row_count).alias("mean_risk"),
            (
                F.sum(positives * (1 - risk) ** 2 + negatives * risk**2) / row_count
            ).alias("brier_score"),
            F.try_divide(F.sum(positives * concordance), F.sum(positives)).alias(
                "roc_area"
            ),
            F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
                "average_precision"
            ),
        )
    )


def sepsis_risk_model(
    spark: SparkSession, folder: Location, output: str | None = None
) -> DataFrame:
    """Train on an 80/20 patient split and score every hour. Save the model and its holdout evaluation."""
    output = output or new_folder(spark, "risk-model")
    examples_path = new_folder(spark, "examples")
    cohort = icu_cohort(spark, folder)
    dataset = sepsis_dataset(
        spark, folder, cohort=cohort, features=FEATURES, with_antibiotics=False
    )
    history = history_features(
        dataset.join(cohort.select("stay_id", "icu_intime"), "stay_id")
    )
    history.withColumn("held_out", F.col("subject_id") % 5 == 0).write.parquet(
        examples_path
    )
    examples = spark.read.parquet(examples_path)

    predictors = [name for name in history.columns if name not in _ROW_ID]
    model = LogisticModel.fit(
        examples.filter(~F.col("held_out")), predictors, "sepsislabel", penalty=0.025
    )
    model.to_frame(spark).write.parquet(f"{output}/model")

    risk = LogisticModel.from_frame(spark.read.parquet(f"{output}/model")).risk()
    examples.select(
        *STAY_HOUR, "held_out", "sepsislabel", risk.alias("risk")
    ).write.parquet(f"{output}/scores")
    scores = spark.read.parquet(f"{output}/scores")
    evaluate_scores(scores.filter(F.col("held_out"))).write.parquet(
        f"{output}/evaluation"
    )
    return scores


def history_features(
    hourly_df: DataFrame, warmup_hours: float = DEFAULT_SETTINGS.warmup_hours
) -> DataFrame:
    """Build point-in-time features for each dataset hour. Requires an ``icu_intime`` column.

    Includes every feature forward-filled, rolling means of the main vitals and their drift from the stay's running
    mean, and static attributes. Future hours, length of stay, antibiotics and onsets are not used.
    """
    stay_window = Window.partitionBy("stay_id").orderBy("hour_number")
    running_window = stay_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rolling_means = {
        name: F.avg(name).over(stay_window.rangeBetween(1 - TREND_HOURS, 0))
        for name in TREND_FEATURES
    }
    return hourly_df.withColumn("hour_number", to_hour_index("hour")).select(
        *_ROW_ID,
        "age",
        "unit1",
        "unit2",
        (F.col("gender") == "M").cast("int").alias("is_male"),
        (F.col("hour") >= F.col("icu_intime") + timedelta(hours=warmup_hours))
        .cast("int")
        .alias("after_warmup"),
        F.log1p(F.least(hours_between("icu_intime", "hour"), F.lit(24.0))).alias(
            "first_day_progress"
        ),
        *(
            F.last(name, ignorenulls=True).over(running_window).alias(f"{name}_latest")
            for name in FEATURES
        ),
        *(mean.alias(f"{name}_recent") for name, mean in rolling_means.items()),
        *(
            (mean - F.avg(name).over(running_window)).alias(f"{name}_drift")
            for name, mean in rolling_means.items()
        ),
    )


def challenge_transfer_model(
    spark: SparkSession, folder: Location, output: str | None = None
) -> DataFrame:
    """Train only on the challenge data and score the dataset. Save the model and its evaluation.

    The challenge data is masked with the same plausible ranges that the extraction uses.
    """
    output = output or new_folder(spark, "transfer-model")
    examples_path = new_folder(spark, "examples")
    challenge = parse_challenge_hours(read_source(spark, folder, "challenge_files"))
    ranges = {"age": _PLAUSIBLE_AGE, **load_catalogue(spark, folder).plausible_ranges()}
    predictor_cols = (
        (
            F.when(F.col(name).between(*ranges[name]), F.col(name)).alias(name)
            if name in ranges
            else name
        )
        for name in TRANSFERABLE_PREDICTORS
    )
    challenge.select("sepsislabel", *predictor_cols).write.parquet(examples_path)
    model = LogisticModel.fit(
        spark.read.parquet(examples_path),
        TRANSFERABLE_PREDICTORS,
        "sepsislabel",
        PENALTY,
    )
    model.to_frame(spark).write.parquet(f"{output}/model")

    dataset = sepsis_dataset(
        spark, folder, features=TRANSFERABLE_PREDICTORS[1:], with_antibiotics=False
    )
    dataset.select(*STAY_HOUR, "sepsislabel", model.risk().alias("risk")).write.parquet(
        f"{output}/scores"
    )
    scores = spark.read.parquet(f"{output}/scores")
    evaluate_scores(scores).write.parquet(f"{output}/evaluation")
    return scores
