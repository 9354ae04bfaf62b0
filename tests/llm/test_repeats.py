"""Compare substring deduplication with a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import defaultdict
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.hospitals import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
    corpus,
    sort_rows,
    generate_text,
    read_stored_documents,
)
from wardclock.llm.interval_tree import DIVERSE, find_left_diverse_intervals
from wardclock.llm.repeats import (
    remove_duplicate_substrings,
    find_duplicate_substrings,
    count_corpus_repeated_bytes,
    find_corpus_repeated_passages,
)


def reference_remove_repeats(documents, window):
    seen_windows, results = set(), []
    for doc_id, text in sorted(
        documents, key=lambda document: (document[0] is None, document[0])
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen_windows:
                duplicate_mask[start : start + window] = b"x" * window
            seen_windows.add(data[start : start + window])
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return sort_rows(results)


def generate_overlapping_documents(seed, window):
    """Generate documents by joining random slices of a few strings, including periodic runs and null bytes."""
    rng = random.Random(seed)
    sources = ["".join(rng.choices("ab\0é", k=4 * window)) for _ in range(4)]
    sources += ["ab" * 2 * window, "\0" * 4 * window]

    def sample_substring():
        start = rng.randrange(2 * window)
        return rng.choice(sources)[
            start : start + rng.choice([1, window // 2, window - 1, window, 2 * window])
        ]

    return [
        (doc_id, "".join(sample_substring() for _ in range(rng.randrange(7))))
        for doc_id in rng.sample(range(999), 120)
    ]


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=1, max_size=25))
def test_left_diverse_intervals_match_maximal_repeats_and_their_occurrences(text):
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp_array = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:], strict=False)
    ]
    preceding_symbols = [
        ord(text[start - 1]) if start else DIVERSE for start in suffix_array
    ]
    actual = [
        (length, sorted(suffix_array[first:stop]))
        for length, first, stop in find_left_diverse_intervals(
            lcp_array, preceding_symbols
        )
    ]

    starts_by_substring = defaultdict(list)
    padded_text = f"^{text}$"
    for start in range(len(text)):
        for end in range(start + 1, len(text) + 1):
            starts_by_substring[text[start:end]].append(start)
    assert sorted(actual) == sorted(
        (len(repeat), starts)
        for repeat, starts in starts_by_substring.items()
        if len({padded_text[start] for start in starts}) > 1
        and len({padded_text[s + len(repeat) + 1] for s in starts}) > 1
    )


def test_sample_corpus_repeated_bytes_match_reference(spark, sample_tables):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in reference_remove_repeats(
            read_stored_documents(sample_tables), 100
        )
    ]
    assert 100 < sum(row[2] > 0 for row in expected) < 900
    assert (
        collect_sorted_rows(count_corpus_repeated_bytes(spark, sample_tables))
        == expected
    )


@pytest.mark.parametrize(
    ("window", "crowd_size"), [(8, 10**6), (13, 40), (30, 1), (100, 10**6), (100, 25)]
)
def test_deduplicates_overlapping_texts_in_small_batches_with_and_without_anchor_skew(
    spark, window, crowd_size
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    documents = generate_overlapping_documents(window + crowd_size, window)
    deduplicated_df = remove_duplicate_substrings(
        corpus(session, documents).repartition(3), window, crowd_size
    )
    assert collect_sorted_rows(deduplicated_df) == reference_remove_repeats(
        documents, window
    )


def test_handles_edge_cases_and_empty_corpus(spark):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (None, generate_text(2, 80)),
        (0, generate_text(4, 60_000)[5000:9000]),
    ]
    assert collect_sorted_rows(
        remove_duplicate_substrings(with_conflicting_columns(corpus(spark, documents)))
    ) == reference_remove_repeats(documents, 100)
    assert remove_duplicate_substrings(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("crowd_size", [2, 1000])
def test_groups_are_maximal_and_list_every_occurrence(spark, crowd_size):
    shared_text = generate_text(1, 150).encode("ascii", "ignore").decode()
    suffix = " and a tail that only two of them have"
    documents = [
        (3, f"x{shared_text}{suffix}1"),
        (1, f"yy{shared_text}{suffix}2"),
        (2, f"{shared_text}3"),
        (4, generate_text(2, 100)),
    ]
    groups = defaultdict(list)
    for row in (
        find_duplicate_substrings(corpus(spark, documents), crowd_size=crowd_size)
        .orderBy("doc_id")
        .collect()
    ):
        groups[row.n_occurrences, row.group_id].append(
            (row.doc_id, row.start, row.start + row.length, row.is_first)
        )
    (group_of_two, group_of_three), length = (
        groups[key] for key in sorted(groups)
    ), len(shared_text)
    assert group_of_three == [
        (1, 2, length + 2, True),
        (2, 0, length, False),
        (3, 1, length + 1, False),
    ]
    assert group_of_two == [
        (1, 2, length + len(suffix) + 2, True),
        (3, 1, length + len(suffix) + 1, False),
    ]


def reference_repeat_groups(documents, window):
    """Find maximal repeats by extending repeated windows bytewise, emitting those whose contexts differ on both sides."""
    texts = {doc_id: (text or "").encode() for doc_id, text in documents}
    occurrences_by_window = defaultdict(list)
    results = []
    for doc_id, data in texts.items():
        for start in range(len(data) - window + 1):
            occurrences_by_window[data[start : start + window]].append((doc_id, start))
    stack = [(window, occurrences) for occurrences in occurrences_by_window.values()]
    while stack:
        length, occurrences = stack.pop()
        if (
            len(
                {
                    texts[doc_id][start - 1] if start else (doc_id,)
                    for doc_id, start in occurrences
                }
            )
            < 2
        ):
            continue
        occurrences_by_next_byte = defaultdict(list)
        for doc_id, start in occurrences:
            occurrences_by_next_byte[
                texts[doc_id][start + length : start + length + 1] or doc_id
            ].append((doc_id, start))
        if len(occurrences_by_next_byte) > 1:
            doc_id, start = first = min(
                occurrences, key=lambda occurrence: (occurrence[0] is None, occurrence)
            )
            group_id = hashlib.sha1(texts[doc_id][start : start + length]).hexdigest()
            results += [
                (group_id, length, len(occurrences), *occurrence, occurrence == first)
                for occurrence in occurrences
            ]
        stack += [
            (length + 1, subgroup) for subgroup in occurrences_by_next_byte.values()
        ]
    return sort_rows(results)


@pytest.mark.parametrize(("window", "crowd_size"), [(13, 10**6), (13, 40), (30, 1)])
def test_nested_periodic_and_skewed_groups_match_reference_in_small_batches(
    spark, window, crowd_size
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    documents = generate_overlapping_documents(window, window)
    documents += [(None, documents[0][1] + documents[1][1]), (-1, None)]
    groups_df = find_duplicate_substrings(
        with_conflicting_columns(corpus(session, documents)).repartition(3),
        window,
        crowd_size,
    )
    assert collect_sorted_rows(groups_df) == reference_repeat_groups(documents, window)


def test_repeat_groups_for_short_sample_documents_and_empty_corpus(
    spark, sample_tables, tmp_path
):
    # Skip long documents: those that repeat one line have millions of nested occurrences, too many for the reference.
    documents = [
        (doc_id, text)
        for doc_id, text in read_stored_documents(sample_tables)
        if len(text) < 2500
    ]
    corpus(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        collect_sorted_rows(find_corpus_repeated_passages(spark, str(tmp_path)))
        == reference_repeat_groups(documents, 100)
        != []
    )
    assert find_duplicate_substrings(corpus(spark, [])).collect() == []


def test_intermediate_tables_do_not_materialize_nested_repeat_occurrences(
    spark, monkeypatch
):
    written_dfs = []
    original_write = type(spark.range(0)).write
    monkeypatch.setattr(
        type(spark.range(0)),
        "write",
        property(lambda df: written_dfs.append(df) or original_write.fget(df)),
    )
    documents = [(1, "one line " * 600)]
    groups_df = find_duplicate_substrings(corpus(spark, documents), 20)
    row_counts = [df.count() for df in written_dfs if "group_id" in df.columns]
    actual = collect_sorted_rows(groups_df.select("length", "start"))
    assert actual == [
        (9 * n_lines, 9 * start)
        for n_lines in range(3, 600)
        for start in range(601 - n_lines)
    ]
    assert 0 < max(row_counts) < len(actual) / 50
