"""Score toxicity with gradient-boosted trees over dense features and isotonic calibration.

1. Draw a bounded sample of the labelled documents as training examples and split it into five folds.
2. Learn a lexicon from the examples to supplement the English seed lexicons. A lexicon overfits its training
   examples, so each example's features are computed with the out-of-fold lexicon.
3. Train MLlib gradient-boosted trees on three folds and calibrate their margin on the other two.
4. Score every document in the JVM using column expressions, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardclock.llm.labels import is_held_out, sample_labelled_examples
from wardclock.operators.joins import join_lookup
from wardclock.storage.workspace import stored, work_folder

THRESHOLD = 0.7

# English seed lexicons, and second-person words in English, German, French and Spanish.
LEXICONS = {
    "insult": """
        idiot idiots idiotic stupid dumb moron morons imbecile cretin fool fools loser losers pathetic worthless
        useless disgusting ugly scum trash garbage filth vermin clown jerk creep freak liar coward
    """.split(),
    "profanity": "fuck fucking fucker shit bullshit crap damn ass asshole bastard bitch dick prick piss".split(),
    "threat": "kill murder stab shoot strangle punch hurt destroy hate slaughter lynch".split(),
}
SECOND_PERSON = "you your yours yourself you're u ur du dich dir dein deine tu toi vous tú usted eres".split()

FEATURES = (
    *(f"{name}_density" for name in (*LEXICONS, "learned", "second_person")),
    "abuse_density",
    "directed_abuse_density",
    "capital_word_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "abuse_count",
    "second_person_proximity",
)

# Patterns for a word without surrounding punctuation and for obfuscation (symbols replacing or separating letters),
# followed by the symbol-to-letter translation table. The last three symbols have no mapping and are removed.
_WORD = r"[\p{L}\p{N}](?:\S*[\p{L}\p{M}\p{N}])?"
_OBFUSCATION = (
    r"[0-9@$!*#](?<=\p{L}.)[0-9@$!*#]*+\p{L}\S*+|[._-](?<=\p{L}.)\p{L}[._-]\p{L}\S*+"
)
_SIGNS, _LETTERS = "013457@$!._-", "oieastasi"
_STEM_LENGTHS = range(3, 10)
_PROXIMITY_WINDOW_WORDS = 5

_FOLDS = 5
_CALIBRATION_FOLDS = (0, 1)

# A text's lexicon score saturates at one hit plus one more per _WORDS_PER_HIT words. A new entry must reduce the
# squared error of these scores by at least _MIN_GAIN, equivalent to correcting two misclassified texts.
_WORDS_PER_HIT = 100
_MIN_GAIN = 2.0

# Minimum ratio of an entry's density in toxic texts to its density in non-toxic texts.
_MIN_LIFT = 5

# The sample is bounded, so a few tasks are enough to evaluate all its terms.
_SEARCH_TASKS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and a calibrated classifier. If ``classifier`` is None, every text scores ``base_rate``."""

    lexicon: tuple[str, ...]
    classifier: PipelineModel | None
    base_rate: float


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it is in the one-third holdout set."""
    documents = spark.read.parquet(f"{input_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    model = fit_toxicity_model(documents, labels.where(~is_held_out()))
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the text as a whole is toxic. The score depends only on the text.

    Null text is treated as empty. Rows are scored independently, so null ids, duplicates and empty inputs need no
    special handling. An existing ``toxicity`` column is overwritten; all other columns are preserved.
    """
    scored_row = F.col("row").withField("toxicity", F.col("toxicity"))
    return _score_rows(documents, model).select(scored_row.alias("row")).select("row.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, preserving all input columns."""
    return (
        _score_rows(documents, model)
        .where(F.col("toxicity") < threshold)
        .select("row.*")
    )


def _score_rows(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute ``toxicity``, nesting the input columns in a ``row`` struct to avoid column name collisions."""
    nested_df = documents.select(
        F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text")
    )
    if model.classifier is None:
        return nested_df.withColumn("toxicity", F.lit(model.base_rate))
    return model.classifier.transform(with_features(nested_df, model.lexicon))


def with_features(df: DataFrame, lexicon: Sequence[str]) -> DataFrame:
    """Add ``FEATURES`` columns for non-null ``text``. Densities and rates are per word; empty text gives all zeros."""
    seed_lexicons = {**LEXICONS, "second_person": SECOND_PERSON}
    seed_words = [entry for entries in seed_lexicons.values() for entry in entries]
    prefix_len = _STEM_LENGTHS[0]

    def match_word(word: Column, position: Column) -> Column:
        # A prefix check rules out nearly every word with a single lookup.
        is_candidate = word.substr(1, prefix_len).isin(
            [entry[:prefix_len] for entry in (*seed_words, *lexicon)]
        )
        is_hit = reduce(
            or_,
            (term.isin(list(lexicon)) for term in _candidate_terms(word)),
            word.isin(seed_words),
        )
        kind = F.coalesce(
            *(F.when(word.isin(terms), name) for name, terms in seed_lexicons.items()),
            F.lit("learned"),
        )
        return F.when(
            is_candidate & is_hit, F.struct(kind.alias("kind"), position.alias("place"))
        )

    def get_directed_distance(hit: Column, next_hit: Column) -> Column:
        is_directed = (hit["kind"] == "second_person") != (
            next_hit["kind"] == "second_person"
        )
        return F.when(is_directed, next_hit["place"] - hit["place"])

    def count_hits(kind: str) -> Column:
        return F.size(F.filter("hits", lambda hit: hit["kind"] == kind))

    hits_df = (
        _with_words(df)
        .withColumn("hits", F.array_compact(F.transform("words", match_word)))
        .withColumn(
            "distances",
            F.array_compact(
                F.zip_with(
                    "hits", F.slice("hits", 2, F.size("hits")), get_directed_distance
                )
            ),
        )
    )
    abuse_count = F.size("hits") - count_hits("second_person")
    counts = {
        **{
            f"{kind}_density": count_hits(kind)
            for kind in (*LEXICONS, "learned", "second_person")
        },
        "abuse_density": abuse_count,
        "directed_abuse_density": F.size(
            F.filter("distances", lambda distance: distance <= _PROXIMITY_WINDOW_WORDS)
        ),
        "capital_word_rate": F.regexp_count("text", F.lit(r"\p{Lu}\p{Lu}\S*+")),
        "exclamation_rate": F.octet_length("text")
        - F.octet_length(F.replace("text", F.lit("!"))),
        "punctuation_rate": F.regexp_count("text", F.lit(r"\p{Punct}")),
        "obfuscation_rate": F.col("obfuscated_words"),
    }
    features = F.struct(
        *(
            (count / F.greatest(F.size("words"), F.lit(1))).alias(name)
            for name, count in counts.items()
        ),
        abuse_count.cast("double").alias("abuse_count"),
        F.coalesce(1 / F.array_min("distances"), F.lit(0.0)).alias(
            "second_person_proximity"
        ),
    )
    # Emit the features from a generator so they are computed once. A downstream filter would otherwise recompute them.
    return hits_df.select(*df.columns, F.inline(F.array(features)))


def _with_words(df: DataFrame) -> DataFrame:
    """Tokenize ``text`` into lowercase ``words``, normalizing obfuscations like "1d10t" or "i.d.i.o.t" to "idiot"."""

    def deobfuscate(word: Column) -> Column:
        return F.when(
            word.rlike(_OBFUSCATION), F.translate(word, _SIGNS, _LETTERS)
        ).otherwise(word)

    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    return df.withColumn(
        "obfuscated_words", F.regexp_count("text", F.lit(_OBFUSCATION))
    ).withColumn(
        "words",
        F.when(
            F.col("obfuscated_words") > 0, F.transform(words, deobfuscate)
        ).otherwise(words),
    )


def _candidate_terms(word: Column) -> list[Column]:
    """Return the terms that can match a word in a learned lexicon: its stems (prefixes) and the whole word."""
    return [*(word.substr(1, length) for length in _STEM_LENGTHS), word]


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000, trees: int = 15
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents, using ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Sampling uses a hash of the id, so it does not depend on row order. Texts are never collected to the driver.

    Labels with nulls or no matching document are ignored. Rows with the same text or id are deduplicated into one
    example, which is toxic if any of its labels is. All scores are 0 if no example is toxic, and 1 if all are.
    If either class is too small to split, the trees are fitted and calibrated on the same examples.
    """
    spark = documents.sparkSession
    examples = sample_labelled_examples(documents, labels, "toxic", max_examples)
    examples = examples.withColumn("fold", F.pmod("example", F.lit(_FOLDS)).cast("int"))
    with work_folder(spark) as work_dir:
        examples.write.parquet(f"{work_dir}/examples")
        examples = spark.read.parquet(f"{work_dir}/examples")
        class_counts = examples.groupBy("fold", "toxic").count().toPandas()
        base_rate = float(
            class_counts["count"][class_counts.toxic == 1].sum()
            / max(class_counts["count"].sum(), 1)
        )
        if base_rate in (0, 1):
            return ToxicityModel((), None, base_rate)

        *oof_lexicons, lexicon = learn_lexicons(examples, base_rate)
        fold_dfs = [
            with_features(examples.where(F.col("fold") == i), terms)
            for i, terms in enumerate(oof_lexicons)
        ]
        reduce(DataFrame.union, fold_dfs).drop("text").write.parquet(
            f"{work_dir}/features"
        )

        # The sample is bounded and its rows are narrow, so run the many small boosting jobs on one sorted partition.
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        sample = assembler.transform(
            spark.read.parquet(f"{work_dir}/features")
            .orderBy("example")
            .limit(max_examples)
        )
        train_df = calibration_df = sample.cache()
        if (
            class_counts.groupby(
                [class_counts.fold.isin(_CALIBRATION_FOLDS), "toxic"]
            ).ngroups
            == 4
        ):
            is_calibration_fold = F.col("fold").isin(*_CALIBRATION_FOLDS)
            train_df, calibration_df = sample.where(~is_calibration_fold), sample.where(
                is_calibration_fold
            )
        gbt = GBTClassifier(
            labelCol="toxic",
            maxIter=trees,
            maxDepth=3,
            stepSize=0.2,
            maxBins=512,
            minInstancesPerNode=3,
            seed=0,
        )
        gbt_model = gbt.fit(train_df)
        isotonic = IsotonicRegression(
            featuresCol="rawPrediction", featureIndex=1, labelCol="toxic"
        )
        calibrator = isotonic.setPredictionCol("toxicity").fit(
            gbt_model.transform(calibration_df)
        )
        sample.unpersist()
    return ToxicityModel(
        lexicon, PipelineModel([assembler, gbt_model, calibrator]), base_rate
    )


def learn_lexicons(examples: DataFrame, base_rate: float) -> list[tuple[str, ...]]:
    """Return one out-of-fold lexicon per ``fold``, followed by the lexicon learned from all examples.

    Each lexicon greedily adds the term that most reduces the squared error between the labels and the texts' summed
    hit weights, capped at 1. An occasional ambiguous word in a non-toxic text costs little, so such words are learned
    too. Neutral words in a heavily duplicated toxic text also look predictive, but have no gain once its actual
    insults are selected.

    Each iteration evaluates all terms for all lexicons on the executors. The driver holds only per-example totals.
    """
    sorted_examples = (
        examples.select("example", "fold", "toxic").toArrow().sort_by("example")
    )
    example_ids, folds, labels = (
        column.to_numpy() for column in sorted_examples.columns
    )
    search = _LexiconSearch(
        example_ids, labels, folds != np.arange(_FOLDS + 1)[:, None]
    )
    term_index = stored(
        _build_term_index(examples, base_rate).repartition(_SEARCH_TASKS), "terms"
    )
    schema = "lexicon long, rank double, term string, examples array<long>, marks array<double>"
    while candidates := term_index.mapInArrow(search.best_terms, schema).collect():
        search.accept(candidates)
    return [tuple(entries) for entries in search.lexicons]


def _build_term_index(examples: DataFrame, base_rate: float) -> DataFrame:
    """Build an inverted index from each candidate ``term`` to its ``examples`` and their hit weights (``marks``)."""
    weight = F.col("mark")
    is_toxic = F.col("toxic") == 1
    term = F.explode(F.array_distinct(F.array(*_candidate_terms(F.col("word")))))
    words_df = (
        _with_words(examples)
        .withColumn("mark", 1 / (1 + F.size("words") / _WORDS_PER_HIT))
        .select(
            "example",
            "toxic",
            weight.cast("decimal(8, 7)"),
            F.explode_outer("words").alias("word"),
        )
    )
    # Decimal sums do not depend on row order. A hit reduces the squared error by at most twice its weight.
    candidates_df = (
        words_df.groupBy("word")
        .agg(
            F.sum(F.when(is_toxic, weight)).alias("in_toxic"),
            F.sum(F.when(~is_toxic, weight)).alias("in_harmless"),
        )
        .withColumn("term", term)
        .groupBy("term")
        .agg(
            F.sum("in_toxic").alias("in_toxic"),
            F.coalesce(F.sum("in_harmless"), F.lit(0)).alias("in_harmless"),
        )
        .where(
            F.col("in_toxic") / base_rate
            >= _MIN_LIFT * F.col("in_harmless") / (1 - base_rate)
        )
        .where(2 * F.col("in_toxic") >= _MIN_GAIN)
        .select("term")
    )
    return (
        join_lookup(
            words_df.withColumn("term", term),
            stored(candidates_df, "candidates"),
            ["term"],
            "example",
        )
        .groupBy("term", "example")
        .agg(F.sum(weight).cast("double").alias("mark"))
        .groupBy("term")
        .agg(F.sort_array(F.collect_list(F.struct("example", "mark"))).alias("uses"))
        .select(
            "term",
            F.col("uses.example").alias("examples"),
            F.col("uses.mark").alias("marks"),
        )
    )


class _LexiconSearch:
    """Greedy term selection over sorted ``example_ids``, learning one lexicon per row of ``train_masks``."""

    def __init__(
        self, example_ids: np.ndarray, labels: np.ndarray, train_masks: np.ndarray
    ) -> None:
        self.keys = example_ids
        self.labels = labels
        self.counts = train_masks
        self.totals = np.zeros(train_masks.shape)
        self.lexicons: list[list[str]] = [[] for _ in train_masks]

    def best_terms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the best ``_build_term_index`` row per batch and lexicon, if its gain is at least ``_MIN_GAIN``."""
        for batch in batches:
            term_indices, terms = (
                batch["examples"].value_parent_indices().to_numpy(),
                batch["term"].to_pylist(),
            )
            example_indices = np.searchsorted(self.keys, batch["examples"].flatten())
            labels = self.labels[example_indices]
            weights = batch["marks"].flatten().to_numpy()
            # Among stems with similar gain, prefer the longest because it matches the fewest unseen words.
            length_bonus = (
                1 + np.minimum(pc.utf8_length(batch["term"]), _STEM_LENGTHS[-1]) / 100
            )
            for lexicon_id, entries in enumerate(map(tuple, self.lexicons)):
                totals = self.totals[lexicon_id, example_indices]
                error_reductions = (labels - totals) ** 2 - (
                    labels - np.minimum(totals + weights, 1)
                ) ** 2
                gains = np.bincount(
                    term_indices,
                    error_reductions * self.counts[lexicon_id, example_indices],
                )
                # Skip prefixes and extensions of existing entries, which would double-count the same words.
                prefixes = {
                    entry[:length] for entry in entries for length in range(len(entry))
                }
                eligible_indices = np.flatnonzero(gains >= _MIN_GAIN)
                for rank, term, i in sorted(
                    (-gains[i] * length_bonus[i], terms[i], i) for i in eligible_indices
                ):
                    if term not in prefixes and not term.startswith(entries):
                        yield pa.record_batch(
                            {
                                "lexicon": [lexicon_id],
                                "rank": [rank],
                                **batch[i : i + 1].to_pydict(),
                            }
                        )
                        break

    def accept(self, candidates: list[Row]) -> None:
        """Add the top-ranked candidate from ``best_terms`` to each lexicon, breaking ties lexicographically."""
        for lexicon_id, group in groupby(
            sorted(candidates), lambda candidate: candidate.lexicon
        ):
            best = next(group)
            indices = np.searchsorted(self.keys, best.examples)
            self.totals[lexicon_id, indices] = np.minimum(
                self.totals[lexicon_id, indices] + best.marks, 1
            )
            self.lexicons[lexicon_id].append(best.term)
