"""Detect periodic runs, which are common in generated and scraped text, and collapse each to a single period.

A run is a span of words that repeats with some period and cannot be extended in either direction. Trying every period
is quadratic in the text length, so only short periods are scanned directly. Longer periods are handled one scale at a
time, doubling the scale at each step:

1. Hash every word n-gram as long as the scale's longest period, and keep each window's smallest hash (its minimizer).
2. Within a run, each window and its minimizer recur one period later. Two consecutive equal minimizers form a seed.
3. Extend each seed in both directions by comparing the actual words, so hash collisions cannot produce false runs.

Each text is processed in full within a single task, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardclock.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    hash64,
    sizes_to_offsets,
    concat_ranges,
    slice_texts_by_bytes,
)

# Periods below this are scanned directly, since a window of a few words would make nearly every position a minimizer.
_FIRST_SCALE = 16

_BATCH_BYTES = 1 << 20
_LOW_32_MASK = np.uint64((1 << 32) - 1)
_RESULT_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


@dataclass(frozen=True)
class RunRules:
    """Thresholds for a run: at least ``min_words`` words and ``min_turns`` repetitions of its smallest period."""

    min_words: int = 6
    min_turns: int = 4

    def __post_init__(self) -> None:
        if self.min_turns < 3:
            raise ValueError("min_turns must be at least 3")


def find_corpus_periodic_runs(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the runs and the collapsed text of every document in ``corpus_dir``."""
    documents = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    return find_periodic_runs(documents).select("doc_id", "runs", "collapsed")


def find_periodic_runs(documents: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Add the ``runs`` of each ``text``, and a ``collapsed`` text that keeps only the first period of each run.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Each run has a ``start``, a ``length`` and
    its smallest ``period``, in words. Runs may overlap or nest, and are sorted by start, then period. A word and its
    preceding whitespace are removed if any run contains it after the first period; everything else is unchanged.

    Null text is treated as empty, and long text is searched in full for periods of any length. Rows are processed
    independently, so null ids, duplicates and empty input need no special handling. Existing ``runs`` and ``collapsed``
    columns are overwritten.
    """

    @F.arrow_udf(_RESULT_TYPE)
    def find_runs(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [
                _search_texts(texts[rows], rules)
                for rows in slice_texts_by_bytes(texts, _BATCH_BYTES)
            ]
        )

    results = documents.select(
        F.struct("*").alias("row"), find_runs("text").alias("found")
    )
    row = (
        F.col("row")
        .withField("runs", F.col("found.runs"))
        .withField("collapsed", F.col("found.collapsed"))
    )
    return results.select(row.alias("row")).select("row.*")


def compute_run_digests(documents_with_runs: DataFrame) -> DataFrame:
    """Summarize each ``find_periodic_runs`` row with its most-repeated run and SHA-256 digests of both result columns.

    Ties are broken by taking the first run. ``exponent_milli`` is that run's repetition count in thousandths.
    """
    most_repeated_run = F.aggregate(
        "runs",
        F.get("runs", 0),
        lambda best, run: F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best),
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    normalized_text = F.trim(F.regexp_replace("collapsed", r"\s{2,}|[\t-\r]", " "))
    return documents_with_runs.withColumn("best", most_repeated_run).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.call_function("div", 1000 * F.col("best.length"), F.col("best.period")).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def _search_texts(texts: pa.Array, rules: RunRules) -> pa.Array:
    """Return the runs and collapsed form of non-null ``texts``, which are searched as one concatenated sequence."""
    data, offsets = to_flat_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    in_word = (data != 32) & ((data < 9) | (data > 13))
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    )
    word_ids = (
        to_binary_array(data[in_word], sizes_to_offsets(word_ends - word_starts))
        .dictionary_encode()
        .indices.to_numpy()
    )
    word_offsets = np.searchsorted(word_starts, offsets)

    # Terminate each text with a unique sentinel so that no run crosses into the next text.
    symbols = np.insert(word_ids, word_offsets[1:], -1 - np.arange(len(texts)))
    symbol_offsets = word_offsets + np.arange(len(word_offsets))
    starts, ends, periods = find_maximal_runs(symbols, np.diff(symbol_offsets), rules)
    text_indices = np.searchsorted(symbol_offsets, starts, "right") - 1
    runs = pa.StructArray.from_arrays(
        [starts - symbol_offsets[text_indices], ends - starts, periods],
        ["start", "length", "period"],
    )

    coverage_deltas = np.zeros(len(data), np.int32)
    np.add.at(coverage_deltas, word_ends[starts - text_indices + periods - 1], 1)
    np.add.at(coverage_deltas, word_ends[ends - text_indices - 1], -1)
    keep_mask = np.cumsum(coverage_deltas, dtype=np.int32) == 0
    keep_mask[offsets[1:] - 1] = False
    collapsed = to_binary_array(
        data[keep_mask], offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    )
    runs_by_text = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts, symbol_offsets), pa.int32()), runs
    )
    return pa.StructArray.from_arrays(
        [runs_by_text, collapsed.view(pa.string())], ["runs", "collapsed"]
    )


def find_maximal_runs(
    symbols: np.ndarray, sizes: np.ndarray, rules: RunRules
) -> np.ndarray:
    """Return all run starts, ends and periods in sequences of ``sizes`` symbols, each ending in a unique sentinel."""
    candidates = [_scan_lag(symbols, lag) for lag in range(1, _FIRST_SCALE)]
    for positions, lags in iter_minimizer_seeds(symbols, sizes, rules.min_turns):
        backward = _compute_match_lengths(symbols, positions - 1, lags, -1)
        forward = _compute_match_lengths(symbols, positions, lags, 1)
        candidates.append(
            np.array([positions - backward, positions + forward + lags, lags])
        )
    runs = np.concatenate(candidates, axis=1)
    runs = runs[
        :, runs[1] - runs[0] >= np.maximum(rules.min_words, rules.min_turns * runs[2])
    ]

    # Deduplicate: multiples of the smallest period produce the same span (Fine and Wilf, 1965).
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _scan_lag(symbols: np.ndarray, lag: int) -> np.ndarray:
    """Return the start, end and lag of every maximal span in which symbols ``lag`` apart are equal."""
    matches = symbols[:-lag] == symbols[lag:]
    starts, ends = (
        np.flatnonzero(np.diff(matches, prepend=False, append=False)).reshape(-1, 2).T
    )
    return np.array([starts, ends + lag, np.full(len(starts), lag)])


def iter_minimizer_seeds(
    symbols: np.ndarray, sizes: np.ndarray, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield seed positions and lags per scale, such that every long-period run has a seed whose lag is its period.

    Each scale covers periods up to twice its value and hashes n-grams of that length. These n-grams are all distinct
    within one period of a run, so the next minimizer with the same hash is exactly one period later.
    """
    hashes = hash64(symbols.astype(np.uint64))
    positions = np.arange(len(symbols))
    text_lengths = np.repeat(sizes - 1, sizes)
    ngram_size, scale = 1, _FIRST_SCALE
    while (is_long_enough := text_lengths >= min_repeats * scale).any():
        hashes = hashes[is_long_enough]
        positions = positions[is_long_enough]
        text_lengths = text_lengths[is_long_enough]
        while ngram_size < 2 * scale:
            hashes = hash64(hashes, np.roll(hashes, -ngram_size))
            ngram_size = 2 * ngram_size

        # Use the widest window that fits twice, one period apart, in even the shortest run.
        minimizers = _window_minima(hashes, min((min_repeats - 3) * scale + 1, scale))
        minimizers = minimizers[np.argsort(hashes[minimizers], kind="stable")]
        lags = np.diff(positions[minimizers])
        is_seed = (
            (hashes[minimizers[1:]] == hashes[minimizers[:-1]])
            & (lags >= scale)
            & (lags < 2 * scale)
        )
        seeds = positions[minimizers[:-1]][is_seed]
        lags = lags[is_seed]

        # Seeds with equal lag and adjacent or overlapping n-grams belong to the same run, so extend only the first.
        order = np.lexsort((seeds, lags))
        seeds, lags = seeds[order], lags[order]
        is_first = (np.diff(lags, prepend=0) != 0) | (
            np.diff(seeds, prepend=0) > ngram_size
        )
        yield seeds[is_first], lags[is_first]
        scale *= 2


def _window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted, distinct indices of each sliding window's leftmost minimum, in time independent of ``width``.

    With the input split into blocks of ``width``, a window is a block suffix plus the next prefix (van Herk, 1992).
    """
    keys = hashes & ~_LOW_32_MASK | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.pad(keys, (0, -len(keys) % width), "edge").reshape(-1, width)
    prefix_minima = np.minimum.accumulate(blocks, axis=1).ravel()
    suffix_minima = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    minima = np.minimum(
        suffix_minima[: len(keys) - width + 1], prefix_minima[width - 1 : len(keys)]
    )
    return (minima[np.append(True, minima[1:] != minima[:-1])] & _LOW_32_MASK).astype(
        np.int64
    )


def _compute_match_lengths(
    symbols: np.ndarray, positions: np.ndarray, lags: np.ndarray, direction: int
) -> np.ndarray:
    """Count the consecutive symbols from each position, moving in ``direction``, that equal the symbol one lag later.

    All positions advance together with a doubling stride. The trailing sentinel stops the scan in both directions.
    """
    match_lengths = np.zeros(len(positions), np.int64)
    active = np.arange(len(positions))
    stride = _FIRST_SCALE
    while len(active):
        offsets = concat_ranges(
            match_lengths[active], np.full(len(active), stride)
        ).reshape(-1, stride)
        probes = positions[active, None] + direction * offsets
        mismatches = symbols.take(probes, mode="wrap") != symbols.take(
            probes + lags[active, None], mode="wrap"
        )
        has_mismatch = mismatches.any(axis=1)
        match_lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), stride
        )
        active, stride = active[~has_mismatch], 2 * stride
    return match_lengths
