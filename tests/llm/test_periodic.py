"""Compare periodic run detection with a brute-force search over all periods. All texts are synthetic."""

import random
import re
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pytest

from tests.hospitals import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
    corpus,
    sort_rows,
    get_executed_plan,
    generate_text,
    read_stored_documents,
)
from wardclock.llm.periodic import (
    RunRules,
    find_periodic_runs,
    iter_minimizer_seeds,
    find_corpus_periodic_runs,
    compute_run_digests,
)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_runs(words, rules=RunRules()):
    word_ids = {}
    symbols = np.array(
        [word_ids.setdefault(word, len(word_ids)) for word in words], np.int32
    )
    period_by_span = {}
    for period in range(1, len(words) // rules.min_turns + 1):
        match_mask = (symbols[:-period] == symbols[period:]).tobytes()
        min_matches = max(rules.min_words, rules.min_turns * period) - period
        for match in (
            re.finditer(b"\1{%d,}" % min_matches, match_mask)
            if match_mask.count(1) >= min_matches
            else ()
        ):
            period_by_span.setdefault(
                (match.start(), match.end() + period - match.start()), period
            )
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_digests(doc_id, words):
    runs = reference_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    collapsed_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    summary = (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    return (
        doc_id,
        len(runs),
        *summary,
        sha256(serialized_runs.encode()).hexdigest(),
        sha256(collapsed_text.encode()).hexdigest(),
    )


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.choice([1, 2, 3, 7, 15, 16, 17, 31, 32, 33]))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    length = rng.choice([1, 3, 4, 4, 5]) * len(unit) + rng.choice([-1, 0, 0, 1, 5])
    return [*(unit * 11)[:length], *rng.choices("abc", k=rng.randrange(1, 3))]


def test_collapsing_runs_preserves_remaining_whitespace(spark):
    text = "Well,\n no no\tno no no no  then\na b a b a b a b a\n\nend é é é é é"
    (row,) = find_periodic_runs(corpus(spark, [(1, text)])).collect()
    assert row.runs == [(1, 6, 1), (8, 9, 2)]
    assert row.collapsed == "Well,\n no  then\na b\n\nend é é é é é"


@pytest.mark.parametrize(
    "rules",
    [
        RunRules(),
        RunRules(min_words=3, min_turns=3),
        RunRules(min_words=90, min_turns=5),
    ],
)
def test_nested_and_overlapping_runs_match_brute_force(spark, rules):
    rng = random.Random(rules.min_turns)
    word_lists = [generate_nested_repeats(rng, rng.randint(1, 3)) for _ in range(400)]
    runs_df = find_periodic_runs(
        corpus(spark, list(enumerate(map(" ".join, word_lists)))), rules
    )
    expected = [
        (doc_id, reference_runs(words, rules))
        for doc_id, words in enumerate(word_lists)
    ]
    assert sum(period >= 64 for _, runs in expected for *_, period in runs) > 20
    assert collect_sorted_rows(runs_df.select("doc_id", "runs")) == expected


def test_detects_runs_at_minimum_length_but_not_one_word_shorter(spark):
    def make_periodic_text(period, n_missing):
        return " ".join(
            ["lead"] * (period % 2)
            + [f"w{pos % period}" for pos in range(4 * period - n_missing)]
        )

    periods = [*range(2, 140), 255, 256, 257, 1023, 1024, 20_000]
    documents = [
        (2 * period + n_missing, make_periodic_text(period, n_missing))
        for period in periods
        for n_missing in (0, 1)
    ]
    actual = collect_sorted_rows(
        find_periodic_runs(corpus(spark, documents)).select("doc_id", "runs")
    )
    assert [row for row in actual if row[1]] == [
        (2 * p, [(p % 2, 4 * p, p)]) for p in periods
    ]


def test_long_run_yields_single_seed():
    symbols = np.append(np.arange(500_000) % 37, -1)
    assert [
        lag
        for _, lags in iter_minimizer_seeds(symbols, np.array([len(symbols)]), 4)
        for lag in lags
    ] == [37]


def test_runs_do_not_span_adjacent_duplicate_documents(spark):
    duplicates_df = corpus(
        spark,
        [(n, text) for text in ("a", "a b c", generate_text(1, 20)) for n in range(50)],
    ).coalesce(1)
    assert collect_sorted_rows(
        find_periodic_runs(duplicates_df).select("runs").distinct()
    ) == [([],)]


def test_sample_corpus_matches_reference_without_shuffle(spark, sample_tables):
    digests_df = compute_run_digests(find_corpus_periodic_runs(spark, sample_tables))
    assert (
        "Exchange" not in get_executed_plan(digests_df)
        and get_executed_plan(digests_df).count("search(") == 1
    )
    assert collect_sorted_rows(digests_df) == sorted(
        reference_digests(doc_id, split_words(text))
        for doc_id, text in read_stored_documents(sample_tables)
    )


def test_handles_edge_cases_and_empty_corpus(spark):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (None, "x " * 3000),
        (9, "a a a a a a b b b b b b"),
        (10, "x\xa0y\x1cz " * 6),
    ]
    runs_df = find_periodic_runs(
        find_periodic_runs(with_conflicting_columns(corpus(spark, documents)))
    )
    assert runs_df.columns == [
        *with_conflicting_columns(corpus(spark, [])).columns,
        "runs",
        "collapsed",
    ]
    assert collect_sorted_rows(compute_run_digests(runs_df)) == sort_rows(
        [reference_digests(doc_id, split_words(text)) for doc_id, text in documents]
    )
    assert collect_sorted_rows(find_periodic_runs(corpus(spark, [(1, None)]))) == [
        (1, None, [], "")
    ]
    assert compute_run_digests(find_periodic_runs(corpus(spark, []))).collect() == []
