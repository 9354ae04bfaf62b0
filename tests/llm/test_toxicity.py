"""Test toxicity features, calibration and held-out accuracy. The insults are synthetic test data."""

import random
import re
import string
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.hospitals import frame, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
    corpus,
    sort_rows,
    get_executed_plan,
    generate_text,
)
from wardclock.llm.labels import is_held_out, sample_labelled_examples
from wardclock.llm.toxicity import (
    FEATURES,
    LEXICONS,
    SECOND_PERSON,
    drop_toxic,
    fit_toxicity_model,
    learn_lexicons,
    score_toxicity,
    toxicity_scores,
    with_features,
)


def labels(spark, rows):
    return frame(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def sample_scores(spark, sample_tables):
    return toxicity_scores(spark, sample_tables)


def test_features_match_hand_computed_values(spark):
    texts = [
        "You are an ID10T!! Truly.",
        "idiot",
        "you",
        "",
        "grobnak grobnit s.t.u.p.i.d grob",
    ]
    features_df = (
        with_features(corpus(spark, list(enumerate(texts))), ["grobn"])
        .orderBy("doc_id")
        .select(*FEATURES)
    )
    directed_insult, insult_only, _, empty, learned = features_df.toPandas().iloc
    assert dict(directed_insult[directed_insult > 0]) == pytest.approx(
        {
            "insult_density": 0.2,
            "abuse_density": 0.2,
            "second_person_density": 0.2,
            "directed_abuse_density": 0.2,
            "capital_word_rate": 0.2,
            "exclamation_rate": 0.4,
            "punctuation_rate": 0.6,
            "obfuscation_rate": 0.2,
            "abuse_count": 1,
            "second_person_proximity": 1 / 3,
        }
    )
    assert (insult_only.abuse_density, insult_only.second_person_proximity) == (1, 0)
    assert not empty.any()
    assert (learned.learned_density, learned.insult_density, learned.abuse_count) == (
        0.5,
        0.25,
        3,
    )


def test_features_match_reference(spark):
    rng = random.Random(1)
    lexicons = {**LEXICONS, "second_person": SECOND_PERSON, "learned": ["grobnak"]}
    vocabulary = [
        "you",
        "Your",
        "IDIOT",
        "damn!",
        "(kill)",
        "grobnak,",
        "st0pid",
        "1d10t",
        *["so", "be", "it."] * 4,
    ]
    word_lists = [rng.choices(vocabulary, k=size) for size in range(1, 80)]

    def reference_features(raw_words):
        words = [
            word.strip(string.punctuation).lower().replace("1", "i").replace("0", "o")
            for word in raw_words
        ]
        matches = [
            (pos, category)
            for pos, word in enumerate(words)
            for category in lexicons
            if word in lexicons[category]
        ]
        counts = Counter(category for _, category in matches)
        gaps = [
            b - a
            for (a, category_a), (b, category_b) in pairwise(matches)
            if (category_a, category_b).count("second_person") == 1
        ]
        abuse_count = len(matches) - counts["second_person"]
        feature_counts = [
            *(counts[category] for category in (*LEXICONS, "learned", "second_person")),
            abuse_count,
            sum(gap <= 5 for gap in gaps),
            raw_words.count("IDIOT"),
            raw_words.count("damn!"),
            sum(char in string.punctuation for char in "".join(raw_words)),
            raw_words.count("st0pid") + raw_words.count("1d10t"),
        ]
        return [
            *(count / len(words) for count in feature_counts),
            abuse_count,
            1 / min(gaps) if gaps else 0,
        ]

    features_df = with_features(
        corpus(spark, list(enumerate(map(" ".join, word_lists)))), ["grobn"]
    ).select("doc_id", *FEATURES)
    assert [list(row[1:]) for row in collect_sorted_rows(features_df)] == [
        pytest.approx(reference_features(words)) for words in word_lists
    ]


def reference_lexicon(examples, held_out_fold):
    term_weights = defaultdict(Counter)
    label_by_id = {example_id: toxic for example_id, _, toxic, _ in examples}
    for example_id, _, _, text in examples:
        words = text.split()
        for word, count in Counter(words).items():
            for term in {word, *(word[:length] for length in range(3, 10))}:
                term_weights[term][example_id] += count / (1 + len(words) / 100)

    def compute_density(term, toxic):
        return (
            sum(
                weight
                for example_id, weight in term_weights[term].items()
                if label_by_id[example_id] == toxic
            )
            / class_counts[toxic]
        )

    def compute_gain(term):
        new_scores = {
            example_id: min(scores[example_id] + weight, 1)
            for example_id, weight in term_weights[term].items()
            if example_id % 5 != held_out_fold
        }
        return sum(
            (label_by_id[example_id] - scores[example_id]) ** 2
            - (label_by_id[example_id] - score) ** 2
            for example_id, score in new_scores.items()
        )

    class_counts, scores, lexicon = Counter(label_by_id.values()), Counter(), []
    terms = sorted(
        term
        for term in term_weights
        if compute_density(term, 1) >= 5 * compute_density(term, 0)
    )
    assert len(terms) > 10_000
    while candidates := [term for term in terms if compute_gain(term) >= 2]:
        lexicon.append(
            best_term := max(
                candidates,
                key=lambda term: compute_gain(term) * (1 + min(len(term), 9) / 100),
            )
        )
        scores = Counter(
            {
                example_id: min(score, 1)
                for example_id, score in (scores + term_weights[best_term]).items()
            }
        )
        terms = [
            term
            for term in terms
            if not term.startswith(best_term) and not best_term.startswith(term)
        ]
    return tuple(lexicon)


def test_learned_lexicons_match_greedy_search_over_all_terms(spark):
    rng = random.Random(2)

    def generate_words(count):
        return [
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 12)))
            for _ in range(count)
        ]

    # A heavily duplicated toxic text makes thousands of words look predictive, while the last insult is rare.
    common_words = generate_words(300)
    duplicated_words = generate_words(2500)
    insults = generate_words(8)
    samples = [
        (0, rng.choices(common_words + insults[:1], k=rng.randint(5, 150)))
        for _ in range(150)
    ]
    samples += [
        (1, rng.choices(common_words + insults[1:7] * 3, k=rng.randint(30, 150)))
        for _ in range(60)
    ]
    samples += [
        (1, duplicated_words * 5 + generate_words(count)) for count in range(30)
    ]
    samples += [(1, [insults[7], *generate_words(count)]) for count in range(3)]
    examples = [
        (example_id, example_id % 5, toxic, " ".join(words))
        for example_id, (toxic, words) in enumerate(samples)
    ]
    lexicons = learn_lexicons(
        frame(spark, "example bigint, fold int, toxic int, text string", examples),
        93 / 243,
    )
    assert (lexicons[0], lexicons[-1]) == (
        reference_lexicon(examples, 0),
        reference_lexicon(examples, None),
    )
    assert any(insults[7].startswith(term) for term in lexicons[-1])


def test_learns_stem_that_occasionally_appears_in_non_toxic_texts(spark):
    # "Grobnak" is a made-up insult. It takes many suffixes and appears once in one in ten non-toxic texts.
    def make_text(n):
        n_insults = 4 if n % 4 == 0 else n % 10 == 1
        return generate_text(n, 120) + "".join(
            f" grobnak{chr(97 + (n + i) % 26)}" for i in range(n_insults)
        )

    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(300)])
    documents_df = corpus(spark, [(n, make_text(n)) for n in range(400)])
    model = fit_toxicity_model(documents_df, labels_df)
    assert model.lexicon == ("grobnak",)
    assert collect_sorted_rows(drop_toxic(documents_df, model).select("doc_id")) == [
        (n,) for n in range(400) if n % 4
    ]


def test_sample_corpus_held_out_recall_and_false_positive_rate(
    sample_scores, sample_tables
):
    assert not re.search("Python|Exchange", get_executed_plan(sample_scores))
    scores_pdf = sample_scores.toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{sample_tables}/labels.parquet")
    )
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() >= 0.7
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() <= 0.01


def test_scores_are_independent_of_held_out_labels_row_order_and_extra_columns(
    spark, sample_tables, sample_scores, tmp_path
):
    documents_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    documents_df.select("doc_id", "text").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    corrupted_labels_df = spark.read.parquet(
        f"{sample_tables}/labels.parquet"
    ).withColumn("toxic", flipped_label)
    corrupted_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_rows(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(sample_scores)


def test_scores_are_calibrated_with_feature_interactions(spark):
    toxicity_rates = {
        "so be it": 0.05,
        "so, stupid": 0.3,
        "so be you": 0.05,
        "you, stupid": 0.9,
    }
    rng = random.Random(0)
    examples = [(n, f"{rng.choice(list(toxicity_rates))} {n}") for n in range(6000)]
    label_rows = [
        (n, int(rng.random() < toxicity_rates[text.rpartition(" ")[0]]))
        for n, text in examples
    ]
    model = fit_toxicity_model(corpus(spark, examples), labels(spark, label_rows))
    test_df = corpus(spark, [(n, f"{text} 0") for n, text in enumerate(toxicity_rates)])
    scores = [
        score
        for _, score in collect_sorted_rows(score_toxicity(test_df, model).drop("text"))
    ]
    assert scores == pytest.approx(list(toxicity_rates.values()), abs=0.05)


def reference_isotonic_regression(examples):
    """Return the fitted toxicity rate for each margin using the pool adjacent violators algorithm."""
    pools = []
    for margin in sorted({margin for margin, _ in examples}):
        pools.append(
            (
                [margin],
                [
                    toxic
                    for example_margin, toxic in examples
                    if example_margin == margin
                ],
            )
        )
        while len(pools) > 1 and np.mean(pools[-2][1]) > np.mean(pools[-1][1]):
            margins, outcomes = pools.pop()
            pools[-1] = (pools[-1][0] + margins, pools[-1][1] + outcomes)
    return {
        margin: np.mean(outcomes) for margins, outcomes in pools for margin in margins
    }


def test_calibration_matches_reference_isotonic_regression_on_held_out_folds(spark):
    rng = random.Random(3)
    insult_counts = [rng.randrange(5) for _ in range(600)]
    # No term qualifies for the learned lexicon, so every fold has the same features as the final model.
    texts = [
        str(n) + " so" * rng.randint(10, 40) + " idiot" * count
        for n, count in enumerate(insult_counts)
    ]
    documents_df = corpus(spark, list(enumerate(texts)))
    labels_df = labels(
        spark,
        [
            (n, int(rng.random() < 0.1 + count / 5))
            for n, count in enumerate(insult_counts)
        ],
    )
    model = fit_toxicity_model(documents_df, labels_df)
    assert model.lexicon == ()

    examples_df = with_features(
        sample_labelled_examples(documents_df, labels_df, "toxic", len(texts)),
        model.lexicon,
    )
    scored_rows = model.classifier.transform(examples_df).collect()
    rates = reference_isotonic_regression(
        [
            (row.rawPrediction[1], row.toxic)
            for row in scored_rows
            if row.example % 5 < 2
        ]
    )
    assert 3 < len(set(rates.values())) < len(rates)
    expected = np.interp(
        [row.rawPrediction[1] for row in scored_rows], list(rates), list(rates.values())
    )
    assert [row.toxicity for row in scored_rows] == pytest.approx(expected)


def test_learns_unknown_insults_from_bounded_sample_with_edge_cases(spark):
    def make_toxic_text(seed):
        return f"{generate_text(seed, 40)} grobn{generate_text(seed, 1)} {generate_text(-seed, 20)} Grobn{generate_text(-seed, 1)}"

    examples = [
        (n, make_toxic_text(n) if n % 4 == 0 else generate_text(n, 62))
        for n in range(100, 400)
    ]
    label_rows = [
        *((n, int(n % 4 == 0)) for n, _ in examples),
        (None, 1),
        (1, 0),
        (2, None),
        (5, 0),
        (5, 0),
        (999, 1),
    ]
    model = fit_toxicity_model(
        with_conflicting_columns(corpus(spark, [*examples, *EDGE_CASE_DOCUMENTS])),
        labels(spark, label_rows),
        200,
    )
    test_df = with_conflicting_columns(
        corpus(
            spark,
            [*EDGE_CASE_DOCUMENTS, (None, make_toxic_text(7)), (5, make_toxic_text(8))],
        )
    )
    filtered_df = drop_toxic(test_df, model)
    assert (
        filtered_df.columns == score_toxicity(test_df, model).columns == test_df.columns
    )
    assert collect_sorted_rows(filtered_df.select("doc_id", "text")) == sort_rows(
        EDGE_CASE_DOCUMENTS
    )


@pytest.mark.parametrize(
    ("known", "score"),
    [([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(4, 1)], 1.0), ([(1, 0), (4, 1)], 0.5)],
)
def test_scores_equal_base_rate_without_training_signal(spark, known, score):
    model = fit_toxicity_model(
        corpus(spark, EDGE_CASE_DOCUMENTS[:5]), labels(spark, known), trees=2
    )
    assert collect_sorted_rows(
        score_toxicity(corpus(spark, EDGE_CASE_DOCUMENTS[:5]), model)
        .select("toxicity")
        .distinct()
    ) == [(score,)]
    assert score_toxicity(corpus(spark, []), model).collect() == []
