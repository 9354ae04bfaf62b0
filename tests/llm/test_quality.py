"""Compare quality statistics with a pure-Python reference and test line-level rules on known examples."""

import random
import re
import textwrap
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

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
from wardclock.llm.quality import (
    assess_quality,
    first_failed_rule,
    filter_by_quality,
    assess_corpus_quality,
)

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(doc_id, text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_sample_corpus_statistics_match_reference_and_filtering_agrees_with_labels(
    spark, sample_tables
):
    quality_df = assess_corpus_quality(spark, sample_tables)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(quality_df))
    expected = [
        reference_statistics(*document)
        for document in read_stored_documents(sample_tables)
    ]
    assert collect_sorted_rows(quality_df.select("doc_id", *STATISTICS)) == sorted(
        expected
    )
    labelled_pdf = quality_df.toPandas().merge(
        pd.read_parquet(f"{sample_tables}/labels.parquet")
    )
    assert not labelled_pdf[labelled_pdf.base_failed].kept.any()
    assert (
        labelled_pdf[
            (labelled_pdf.quality == 1) & ~labelled_pdf.base_failed
        ].kept.mean()
        > 0.99
    )
    assert labelled_pdf[labelled_pdf.quality == 0].kept.mean() < 0.1


def test_handles_edge_cases_threshold_boundaries_and_empty_corpus(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "ab", "c", " ", " ", " ", "\n", "\r\n", " ", "😀", "|"]
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(10, 300)),
    ]
    documents += [
        (size, " ".join(["x"] * size + [f"w{n}" for n in range(25)]))
        for size in (24, 25, 26)
    ]
    quality_df = assess_quality(with_conflicting_columns(corpus(spark, documents)))
    statistics_df = quality_df.select(
        "doc_id", *(f"quality.{name}" for name in STATISTICS)
    )
    assert collect_sorted_rows(statistics_df) == sort_rows(
        [reference_statistics(*document) for document in documents]
    )
    assert assess_quality(corpus(spark, [])).collect() == []


def test_reports_first_failed_rule_for_each_line(spark):
    # Synthetic web page lines.
    expected_rule_by_line = {
        "The patient slept well.": None,
        "“Is that all?” she asked": None,
        "As follows:": None,
        "Wait... what?!": None,
        "病人睡得很好。": None,
        " \r": None,
        "Home | News | Contact us": "navigation",
        "Shop > Garden > Tools.": "navigation",
        "« Back to top": "navigation",
        "© Example Ltd. All rights reserved.": "boilerplate",
        "Please enable JavaScript.": "boilerplate",
        "© Beispiel GmbH. Alle Rechte vorbehalten.": "boilerplate",
        "Leer más…": "navigation",
        "cheap tickets best price": "punctuation",
        "BUY!! THIS!! RIGHT!! NOW!!": "punctuation",
    }
    result_df = corpus(spark, [(0, line) for line in expected_rule_by_line]).select(
        "text", first_failed_rule(F.col("text"))
    )
    assert dict(result_df.collect()) == expected_rule_by_line


def test_removes_failing_lines_and_drops_document_only_if_too_much_is_removed(spark):
    body = f"{generate_text(1, 40)}\n\n{generate_text(2, 40)}"
    menu = " | ".join(generate_text(3, 40).split())
    documents_df = with_conflicting_columns(
        corpus(
            spark,
            [
                (1, f"Home | News | Sport\n{body}\nPrivacy policy"),
                (2, f"{body}\n{menu}"),
            ],
        )
    )
    filtered_df = filter_by_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert collect_sorted_rows(filtered_df.select("doc_id", "text", "quality")) == [
        (1, body, "mine")
    ]


def test_preserves_wrapped_prose_and_drops_text_without_terminal_punctuation(spark):
    paragraph = " ".join(
        generate_text(seed, 30).replace(".", "") + "." for seed in range(5)
    )
    wrapped_documents = [
        (width, textwrap.fill(paragraph, width)) for width in (50, 72, 120)
    ]
    unpunctuated_document = (0, textwrap.fill(paragraph.replace(".", ""), 72))
    assert (
        collect_sorted_rows(
            filter_by_quality(
                corpus(spark, [*wrapped_documents, unpunctuated_document])
            )
        )
        == wrapped_documents
    )
