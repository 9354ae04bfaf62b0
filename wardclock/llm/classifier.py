"""Quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Words, word n-grams and character n-grams are hashed to the buckets of an embedding table. A text is represented by its
mean embedding, which a softmax layer classifies. Both layers are trained with stochastic gradient descent:

1. A bounded sample of the labelled texts is partitioned into shards, which stay on the cluster.
2. In each round, every shard trains from the current model and the parameters are averaged (McDonald et al., 2010).
   The driver collects only fixed-size models.
3. Every document is scored with the broadcast model, without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardclock.llm.arrays import (
    to_binary_array,
    hash64,
    sizes_to_offsets,
    slice_texts_by_bytes,
)
from wardclock.llm.labels import is_held_out, sample_labelled_examples
from wardclock.storage.workspace import work_folder

THRESHOLD = 0.5

BUCKETS = 1 << 17
DIMENSIONS = 8
WORD_NGRAM_SIZES = (1, 2, 3)
CHAR_NGRAM_SIZES = (1, 2, 3, 4)

# Mean pooling cannot distinguish a text from ten copies of it. To capture repetition, only the first occurrence of a
# word n-gram in a text uses its hash bucket, and repeats use row n. No hash maps to these reserved rows.
_RESERVED_ROWS = max(WORD_NGRAM_SIZES) + 1

# End-of-text token: a code point outside Unicode, so no text can contain it, repeated to the maximum n-gram length.
_END_SENTINEL = 0x110000
_END_PADDING_LENGTH = max(CHAR_NGRAM_SIZES)

# AdaGrad accumulators start above zero so that a rare n-gram cannot simply memorise the text that contains it.
_INITIAL_ACCUMULATOR = 1e-5

_NUM_CLASSES = 2
_BATCH_BYTES = 64 << 10

# N-gram extraction needs on the order of a hundred bytes per character, so longer texts are processed in chunks.
_CHUNK_CHARS = 64 << 10

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on at most ``max_examples`` labelled documents in ``shards`` parallel tasks.

    In each of the ``rounds``, a shard runs enough epochs to reach ``min_updates``, and always at least one.
    The learning rates of the embeddings and the softmax layer decay linearly across rounds.
    """

    max_examples: int = 20_000
    shards: int = 4
    rounds: int = 4
    min_updates: int = 500
    vector_rate: float = 8.0
    output_rate: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Model ``parameters`` stored in one flat array, with views of the embeddings, output weights and bias."""

    parameters: np.ndarray

    @classmethod
    def untrained(cls) -> "QualityModel":
        """Return a model that scores every text 0.5. Embeddings start at zero, so unseen n-grams carry no signal."""
        model = cls(
            np.zeros((BUCKETS + _NUM_CLASSES) * DIMENSIONS + _NUM_CLASSES, np.float32)
        )
        model.output[:] = np.random.default_rng(0).normal(
            0, DIMENSIONS**-0.5, model.output.shape
        )
        return model

    @property
    def embeddings(self) -> np.ndarray:
        return self.parameters[: BUCKETS * DIMENSIONS].reshape(BUCKETS, DIMENSIONS)

    @property
    def output(self) -> np.ndarray:
        return self.parameters[BUCKETS * DIMENSIONS : -_NUM_CLASSES].reshape(
            _NUM_CLASSES, DIMENSIONS
        )

    @property
    def bias(self) -> np.ndarray:
        return self.parameters[-_NUM_CLASSES:]

    def gradients(
        self, mean_embedding: np.ndarray, label: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one example's log loss gradients with respect to ``mean_embedding``, output weights and bias."""
        error = _softmax(self.output @ mean_embedding + self.bias)
        error[label] -= 1
        return error @ self.output, np.outer(error, mean_embedding), error


def score_corpus_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it is in the held-out third."""
    documents = spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    model = fit_quality_model(documents, labels.filter(~is_held_out()))
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality``, the probability that the full text is high quality. The score depends only on the text.

    Null text is treated as empty. Long texts are processed in chunks, which does not affect the score. Rows are scored
    independently, so null ids, duplicates and empty inputs need no special handling. An existing ``quality`` column is
    replaced; other columns are preserved.
    """
    # The output layer is linear, so precompute the logits once per bucket instead of applying it to every text.
    bucket_logits = documents.sparkSession.sparkContext.broadcast(
        model.output @ model.embeddings.T + model.bias[:, None]
    )

    def average_logits(buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(
            bucket_logits.value.take(buckets, axis=1), offsets[:-1], axis=1, dtype=float
        )
        return (sums / np.diff(offsets)).T

    def compute_logits(texts: list[str]) -> np.ndarray:
        if max(map(len, texts)) > _CHUNK_CHARS:
            return np.array(
                [
                    (bucket_logits.value[:, buckets] * weights).sum(axis=1)
                    for buckets, weights in iter_ngram_bags(texts)
                ]
            )
        return np.mean(
            [average_logits(*group) for group in compute_ngram_buckets(texts)], axis=0
        )

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        texts, logits = texts.fill_null(""), np.zeros((len(texts), _NUM_CLASSES))
        for batch_slice in slice_texts_by_bytes(texts, _BATCH_BYTES):
            logits[batch_slice] = compute_logits(texts[batch_slice].to_pylist())
        return pa.array(_softmax(logits)[:, 1])

    return documents.withColumn("quality", predict_probability("text"))


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, and ``quality`` as 0 or 1). The result is independent of row order.

    Examples are not truncated. Labels with a null field or no matching document are ignored. Rows with the same text
    or id are merged into one example, which is positive if any of its labels is. With no examples, the model scores
    every text 0.5.
    """
    spark = documents.sparkSession
    model = QualityModel.untrained()
    with work_folder(spark) as work_dir:
        sample_labelled_examples(
            documents, labels, "quality", training.max_examples
        ).write.parquet(f"{work_dir}/examples")
        examples = spark.read.parquet(f"{work_dir}/examples")
        if not (num_examples := examples.count()):
            return model
        num_epochs = math.ceil(training.min_updates * training.shards / num_examples)
        repeated_examples = examples.withColumn(
            "visit", F.explode(F.sequence(F.lit(1), F.lit(num_epochs)))
        )

        for round_index in range(training.rounds):
            broadcast_model = spark.sparkContext.broadcast(model)
            train_fn = partial(
                _train_shard,
                start=broadcast_model,
                training=training,
                pace=1 - round_index / training.rounds,
            )
            results = (
                repeated_examples.withColumn(
                    "place", F.xxhash64("example", "visit", F.lit(round_index))
                )
                .withColumn(
                    "shard", F.pmod("place", F.lit(training.shards)).cast("int")
                )
                .repartitionById(training.shards, "shard")
                .sortWithinPartitions("place")
                .mapInArrow(train_fn, "shard int, parameters binary")
                .toArrow()
                .sort_by("shard")
            )
            broadcast_model.destroy()
            shard_parameters = [
                np.frombuffer(result.as_buffer(), np.float32)
                for result in results["parameters"]
            ]
            model = QualityModel(np.mean(shard_parameters, axis=0))
    return model


def _train_shard(
    batches: Batches, start: Broadcast, training: TrainingConfig, pace: float
) -> Batches:
    """Stream a shard's examples, run one SGD step on each and yield the parameters. An empty shard yields nothing.

    ``start`` is the broadcast initial model, and ``pace`` scales the learning rates. N-gram weights differ by orders
    of magnitude, so each embedding has its own AdaGrad step size (Duchi et al., 2011).
    """
    model = QualityModel(start.value.parameters.copy())
    shard = None
    squared_grad_sums = np.full(BUCKETS, _INITIAL_ACCUMULATOR, np.float32)
    for examples in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in slice_texts_by_bytes(batch["text"], _BATCH_BYTES)
    ):
        shard = examples["shard"][:1]
        labels = examples["quality"].to_pylist()
        for (buckets, weights), label in zip(
            iter_ngram_bags(examples["text"].to_pylist()), labels, strict=True
        ):
            embeddings = model.embeddings.take(buckets, axis=0)
            embedding_grad, output_grad, bias_grad = model.gradients(
                weights @ embeddings, label
            )
            squared_grad_sums[buckets] += weights**2 * (embedding_grad @ embedding_grad)
            step_sizes = (
                pace
                * training.vector_rate
                * weights
                / np.sqrt(squared_grad_sums[buckets])
            )
            model.embeddings[buckets] = embeddings - np.outer(
                step_sizes, embedding_grad
            )
            model.output[:] -= pace * training.output_rate * output_grad
            model.bias[:] -= pace * training.output_rate * bias_grad
    if shard is not None:
        offsets = np.array([0, len(model.parameters)])
        yield pa.record_batch(
            {"shard": shard, "parameters": to_binary_array(model.parameters, offsets)}
        )


def iter_ngram_bags(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and their pooling weights. Every n-gram type and size has equal weight."""
    if max(map(len, texts)) > _CHUNK_CHARS:
        yield from map(piecewise_bag, texts)
        return
    ngram_groups = compute_ngram_buckets(texts)
    for i in range(len(texts)):
        text_buckets = [
            buckets[offsets[i] : offsets[i + 1]] for buckets, offsets in ngram_groups
        ]
        sizes = np.array([len(buckets) for buckets in text_buckets])
        unique_buckets, inverse = np.unique(
            np.concatenate(text_buckets), return_inverse=True
        )
        yield unique_buckets, np.bincount(
            inverse, np.repeat(1 / sizes / len(ngram_groups), sizes)
        ).astype(np.float32)


def piecewise_bag(
    text: str, piece: int = _CHUNK_CHARS
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a text's bag of n-grams in chunks of ``piece`` characters, retaining only one hash per word.

    A word's hash is a sum over its characters, so it is the difference of two prefix sums even if it spans chunks.
    """
    padded_text = f" {text} "
    bucket_counts = np.zeros(BUCKETS)
    word_end_sums = []
    num_chars = len(padded_text) + _END_PADDING_LENGTH
    last_separator = 0
    running_sum = np.uint64(0)
    for start in range(0, num_chars, piece):
        # Look ahead far enough to complete the chunk's n-grams and detect whether its last word continues.
        chunk_size = min(piece, num_chars - start)
        code_points = np.full(
            min(piece + _END_PADDING_LENGTH, num_chars - start),
            _END_SENTINEL,
            np.uint64,
        )
        chars = np.frombuffer(
            padded_text[start : start + len(code_points)].encode("utf-32-le"), np.uint32
        )
        code_points[: len(chars)] = chars
        for _, hashes in _iter_ngram_hashes(
            hash64(code_points), np.array([0, len(code_points)]), CHAR_NGRAM_SIZES
        ):
            bucket_counts += np.bincount(
                _hashes_to_buckets(hashes[:chunk_size]), minlength=BUCKETS
            )

        in_word = np.append(code_points > ord(" "), False)[: chunk_size + 1]
        positions = np.arange(start, start + chunk_size)
        prev_separators = np.maximum.accumulate(
            np.where(in_word[:-1], last_separator, positions)
        )
        prefix_sums = running_sum + np.cumsum(
            hash64(
                hash64(code_points[:chunk_size]),
                (positions - prev_separators - 1).view(np.uint64),
            )
            * in_word[:-1]
        )
        word_end_sums.append(prefix_sums[in_word[:-1] & ~in_word[1:]])
        last_separator = prev_separators[-1]
        running_sum = prefix_sums[-1]

    word_hashes = np.diff(np.concatenate(word_end_sums), prepend=np.uint64(0))
    weights = bucket_counts / num_chars
    for buckets in _iter_word_ngram_buckets(
        word_hashes, np.array([0, len(word_hashes)])
    ):
        weights += np.bincount(buckets, minlength=BUCKETS) / len(word_hashes)
    unique_buckets = np.flatnonzero(weights)
    return unique_buckets, (
        weights[unique_buckets] / len(CHAR_NGRAM_SIZES + WORD_NGRAM_SIZES)
    ).astype(np.float32)


def compute_ngram_buckets(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the concatenated bucket indices and per-text offsets for each n-gram type and size.

    An n-gram starts at every character and word, including the end-of-text token, so every text has at least one.
    Spaces and control characters delimit words and appear unchanged in character n-grams.
    """
    padded_texts = [f" {text} {'.' * _END_PADDING_LENGTH}" for text in texts]
    offsets = sizes_to_offsets(
        np.fromiter(map(len, padded_texts), np.int64, len(padded_texts))
    )
    code_points = np.frombuffer(
        "".join(padded_texts).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    code_points[(offsets[1:, None] - np.arange(1, _END_PADDING_LENGTH + 1)).ravel()] = (
        _END_SENTINEL
    )

    in_word = code_points > ord(" ")
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    char_offsets = sizes_to_offsets(ends - starts)
    positions_in_word = np.arange(char_offsets[-1]) - np.repeat(
        char_offsets[:-1], ends - starts
    )
    word_hashes = np.add.reduceat(
        hash64(hash64(code_points[in_word]), positions_in_word.view(np.uint64)),
        char_offsets[:-1],
    )
    word_offsets = np.searchsorted(starts, offsets)

    char_groups = [
        (_hashes_to_buckets(hashes), offsets)
        for _, hashes in _iter_ngram_hashes(
            hash64(code_points), offsets, CHAR_NGRAM_SIZES
        )
    ]
    return char_groups + [
        (buckets, word_offsets)
        for buckets in _iter_word_ngram_buckets(word_hashes, word_offsets)
    ]


def _iter_word_ngram_buckets(
    word_hashes: np.ndarray, word_offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """For each word n-gram size, yield the buckets of the n-grams starting at every word."""
    text_indices = np.repeat(
        np.arange(len(word_offsets) - 1, dtype=np.uint64), np.diff(word_offsets)
    )
    for size, hashes in _iter_ngram_hashes(word_hashes, word_offsets, WORD_NGRAM_SIZES):
        _, first_occurrences = np.unique(
            hash64(hashes, text_indices), return_index=True
        )
        buckets = np.full(len(hashes), size)
        buckets[first_occurrences] = _hashes_to_buckets(hashes[first_occurrences])
        yield buckets


def _iter_ngram_hashes(
    token_hashes: np.ndarray, offsets: np.ndarray, sizes: tuple[int, ...]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of ``sizes`` with the n-gram hash at every position, truncating n-grams at text boundaries."""
    hashes = np.zeros_like(token_hashes)
    for size in range(1, max(sizes) + 1):
        suffix_hashes = np.roll(hashes, -1)
        suffix_hashes[offsets[1:] - 1] = 0
        hashes = hash64(suffix_hashes, token_hashes)
        if size in sizes:
            yield size, hashes


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (
        (hashes >> np.uint64(32)).view(np.int64) * (BUCKETS - _RESERVED_ROWS) >> 32
    ) + _RESERVED_ROWS


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
