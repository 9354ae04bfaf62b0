"""Numerical and held-out accuracy tests for the quality classifier. Texts and labels are synthetic test data."""

import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.hospitals import frame, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
    corpus,
    get_executed_plan,
    generate_text,
)
from wardclock.llm.classifier import (
    CHAR_NGRAM_SIZES,
    WORD_NGRAM_SIZES,
    QualityModel,
    TrainingConfig,
    iter_ngram_bags,
    fit_quality_model,
    compute_ngram_buckets,
    piecewise_bag,
    score_corpus_quality,
    score_quality,
)
from wardclock.llm.labels import is_held_out

FAST_TRAINING_CONFIG = TrainingConfig(
    max_examples=150, shards=2, rounds=2, min_updates=200
)


def labels(spark, pairs):
    return frame(spark, "doc_id bigint, quality int", pairs)


def random_model():
    return QualityModel(
        np.random.default_rng(1).normal(size=QualityModel.untrained().parameters.shape)
    )


def predict_probabilities(model, buckets, weights):
    exp_logits = np.exp(
        model.output @ (weights @ model.embeddings[buckets]) + model.bias
    )
    return exp_logits / exp_logits.sum()


@pytest.fixture(scope="module")
def sample_scores(spark, sample_tables):
    return score_corpus_quality(spark, sample_tables)


def test_equal_ngrams_share_bucket_and_repeated_word_ngrams_use_reserved_bucket():
    texts = ["é😀 ab é😀 ab é😀", "ab\né😀", ""]
    ngram_specs = [(size, list, "\0" * 4) for size in CHAR_NGRAM_SIZES] + [
        (size, str.split, "\0") for size in WORD_NGRAM_SIZES
    ]
    for (size, tokenize, padding), (buckets, offsets) in zip(
        ngram_specs, compute_ngram_buckets(texts), strict=True
    ):
        expected = []
        for index, text in enumerate(texts):
            tokens = tokenize(f" {text} {padding}")
            ngrams = [
                tuple(tokens[start : start + size]) for start in range(len(tokens))
            ]
            expected += [
                size if tokenize is str.split and ngram in ngrams[:n] else ngram
                for n, ngram in enumerate(ngrams)
            ]
            assert offsets[index + 1] == len(expected)
        assert (
            len(set(zip(expected, buckets, strict=True)))
            == len(set(expected))
            == len(set(buckets))
        )
        assert [ngram == size for ngram in expected] == list(buckets == size)


def test_score_is_softmax_of_mean_embedding_regardless_of_other_rows_and_columns(spark):
    model = random_model()
    documents = with_conflicting_columns(corpus(spark, EDGE_CASE_DOCUMENTS).coalesce(1))
    scored = score_quality(documents, model)
    assert scored.columns == documents.columns
    expected = [
        predict_probabilities(model, *next(iter_ngram_bags([text or ""])))[1]
        for _, text in EDGE_CASE_DOCUMENTS
    ]
    assert [row.quality for row in scored.collect()] == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize("piece", [1, 2, 3, 5, 16, 1000])
@pytest.mark.parametrize(
    "text", ["", " \n", "a", "é😀 ab\té😀  ab é😀\n", "x" * 40 + " y " + "x" * 40]
)
def test_ngram_bag_is_independent_of_chunk_size(text, piece):
    (buckets, weights), (expected_buckets, expected_weights) = piecewise_bag(
        text, piece
    ), next(iter_ngram_bags([text]))
    np.testing.assert_array_equal(buckets, expected_buckets)
    np.testing.assert_allclose(weights, expected_weights, rtol=1e-6)


def test_long_document_matches_unchunked_score_with_bounded_memory(spark):
    model = random_model()
    long_text = generate_text(1, 400_000)
    mean_embedding = np.mean(
        [
            model.embeddings[buckets].mean(axis=0)
            for buckets, _ in compute_ngram_buckets([long_text])
        ],
        axis=0,
    )
    exp_logits = np.exp(model.output @ mean_embedding + model.bias)
    assert score_quality(
        corpus(spark, [(1, long_text)]), model
    ).first().quality == pytest.approx(exp_logits[1] / exp_logits.sum(), 1e-5)

    tracemalloc.start()
    next(iter_ngram_bags([long_text]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 30 * len(long_text)


def test_gradients_match_finite_differences():
    model, ((buckets, weights),) = random_model(), iter_ngram_bags(["a short text"])
    grad_mean, grad_output, grad_bias = model.gradients(
        weights @ model.embeddings[buckets], label=1
    )
    param_indices = [("embeddings", (buckets[2], 3)), ("output", (0, 5)), ("bias", 1)]
    for (param_name, index), grad in zip(
        param_indices,
        [weights[2] * grad_mean[3], grad_output[0, 5], grad_bias[1]],
        strict=True,
    ):
        perturbed = QualityModel(model.parameters.copy())
        getattr(perturbed, param_name)[index] += 1e-6
        loss_delta = np.log(
            predict_probabilities(model, buckets, weights)[1]
            / predict_probabilities(perturbed, buckets, weights)[1]
        )
        assert loss_delta / 1e-6 == pytest.approx(grad, rel=1e-4)


def test_held_out_accuracy_on_sample_corpus(sample_scores, sample_tables):
    assert "Exchange" not in get_executed_plan(sample_scores)
    scores = sample_scores.toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{sample_tables}/labels.parquet")
    )
    assert held_out[held_out.quality == 1].predicted.mean() >= 0.95
    assert held_out[held_out.quality == 0].predicted.mean() <= 0.1


def test_model_is_independent_of_held_out_labels_row_order_and_extra_columns(
    spark, sample_tables, sample_scores, tmp_path
):
    documents = spark.read.parquet(f"{sample_tables}/documents.parquet")
    documents.select("doc_id", "text").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    corrupted_labels = spark.read.parquet(f"{sample_tables}/labels.parquet").withColumn(
        "quality", flipped
    )
    corrupted_labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_rows(
        score_corpus_quality(spark, str(tmp_path))
    ) == collect_sorted_rows(sample_scores)


def test_subwords_generalise_to_unseen_words_from_bounded_sample_with_edge_cases(spark):
    def make_text(n):
        return generate_text(n, 30) + "".join(
            f" w{n}x{i}{'zork' if n % 3 == 0 else 'ling'}" for i in range(6)
        )

    train_labels = [
        *((n, int(n % 3 > 0)) for n in range(100, 400)),
        (None, 1),
        (1, 0),
        (2, None),
        (5, 1),
        (5, 1),
        (999, 0),
    ]
    documents = with_conflicting_columns(
        corpus(
            spark, [*((n, make_text(n)) for n in range(100, 400)), *EDGE_CASE_DOCUMENTS]
        )
    )
    model = fit_quality_model(
        documents, labels(spark, train_labels), FAST_TRAINING_CONFIG
    )
    unseen = score_quality(
        corpus(spark, [(n, make_text(n)) for n in range(500, 560)]), model
    )
    assert collect_sorted_rows(
        unseen.where(unseen.quality >= 0.5).select("doc_id")
    ) == [(n,) for n in range(500, 560) if n % 3]


@pytest.mark.parametrize(
    ("known", "low", "high"),
    [([], 0.5, 0.5), ([(1, 0), (4, 0)], 0, 0.49), ([(4, 1)], 0.51, 1)],
)
def test_training_with_single_class_or_no_labels(spark, known, low, high):
    documents = corpus(spark, EDGE_CASE_DOCUMENTS[:5])
    model = fit_quality_model(documents, labels(spark, known), FAST_TRAINING_CONFIG)
    assert all(
        low <= row.quality <= high for row in score_quality(documents, model).collect()
    )
    assert score_quality(corpus(spark, []), model).collect() == []
