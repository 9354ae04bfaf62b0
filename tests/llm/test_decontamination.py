"""Tests for detecting verbatim and re-parameterised benchmark contamination. The questions are synthetic test data."""

import random
import re
from collections import defaultdict
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from tests.hospitals import frame, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
    corpus,
    sort_rows,
    get_executed_plan,
    generate_text,
    read_stored_documents,
)
from wardclock.llm.decontamination import (
    FUNCTION_WORDS,
    NUMBER_WORDS,
    UNITS,
    explode_window_hashes,
    find_corpus_contamination,
    drop_contaminated,
    find_contamination,
    prefilter_windows,
    find_candidate_texts,
    explode_text_windows,
    with_templates,
)
from wardclock.storage.workspace import work_folder

QUESTION_TEMPLATE = (
    "{0} walks {2} {3} to school with {1}. On the way home {4} walks the same road but {5} takes the bus."
    " How many more {3} does {6} walk than {7}?"
)
ITEM = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "3", "miles", "Alice", "Bob", "Alice", "Bob"
)
SHORT_ITEM = "which river runs through the old town of Prague?"
ITEMS = [
    (7, ITEM),
    (9, ITEM),
    (8, SHORT_ITEM),
    (1, None),
    (2, ""),
    (3, "too short"),
    (4, "1 2 3 4 5 6 7 8 9 " * 3),
]


def make_benchmark_df(spark, items=ITEMS):
    return frame(spark, "item_id bigint, text string", items)


def test_template_has_typed_placeholders_and_one_hash_per_window(spark):
    texts = corpus(
        spark,
        [
            (1, "The boy Omar pays $3.50 for two kg."),
            (2, "the BOY Li pays € 4 for 9 lbs"),
            (3, "Hi"),
        ],
    )
    first_row = with_templates(texts).orderBy("doc_id").first()
    assert (
        " ".join(first_row.template)
        == "the boy <name> pays <unit> <number> for <number> <unit>"
    )
    windows = explode_text_windows(texts, window=5)
    windows_by_hash = windows.groupBy("hash").agg(
        F.collect_set("start"), F.sort_array(F.collect_list("doc_id"))
    )
    assert collect_sorted_rows(windows_by_hash.drop("hash")) == [
        ([start], [1, 2]) for start in range(5)
    ]
    assert collect_sorted_rows(windows.where("start = 0").select("slots")) == [
        (["li", "€"],),
        (["omar", "$"],),
    ]


def test_detects_copies_with_consistent_slot_values(either_session):
    texts = {
        "verbatim": ITEM,
        "other values": QUESTION_TEMPLATE.format(
            "Omar", "Zoë", "12.5", "km", "Omar", "Zoë", "Omar", "Zoë"
        ),
        "spelled number": ITEM.replace("3", "twelve"),
        "capitals": ITEM.upper(),
        "lower case, other marks": ITEM.lower().replace(".", " ;\n"),
        "a word inserted": ITEM.replace("same road", "same long road"),
        "short item": SHORT_ITEM,
        "both items": f"{SHORT_ITEM} {ITEM}",
        "a new name in every slot": QUESTION_TEMPLATE.format(
            "Omar", "Zoë", "3", "miles", "Ian", "Uma", "Lev", "Ada"
        ),
        "one name in every slot": QUESTION_TEMPLATE.format(
            "Omar", "Omar", "3", "miles", "Omar", "Omar", "Omar", "Omar"
        ),
        "a shared phrase": "On the way home Ian walks the same road",
        "figures": "9 8 7 6 5 4 3 2 1 " * 3 + "too, too",
        "tiny item": "far TOO short",
    }
    documents = [
        (n, f"{generate_text(n, 30)} {text} {generate_text(-n, 30)}")
        for n, text in enumerate(texts.values())
    ]
    result = collect_sorted_rows(
        find_contamination(
            corpus(either_session, documents), make_benchmark_df(either_session)
        )
    )
    clean = (False, 0, None, None, None)
    assert dict(zip(texts, (row[1:] for row in result), strict=True)) == {
        "verbatim": (True, 1, 7, 1.0, 0),
        "other values": (True, 1, 7, 1.0, 4),
        "spelled number": (True, 1, 7, 1.0, 1),
        "capitals": (True, 1, 7, 1.0, 0),
        "lower case, other marks": (True, 1, 7, 1.0, 0),
        "a word inserted": (True, 1, 7, 1.0, 0),
        "short item": (True, 1, 8, 1.0, 0),
        "both items": (True, 2, 7, 1.0, 0),
        "a new name in every slot": clean,
        "one name in every slot": clean,
        "a shared phrase": clean,
        "figures": clean,
        "tiny item": (True, 1, 3, 1.0, 0),
    }


def test_detects_verbatim_items_of_any_length_script_or_case_but_not_near_misses(spark):
    chinese_item = (
        "小明有十二个苹果，他给了小红五个，又买了八个，请问小明现在一共有多少个苹果？"
    )
    cases = [
        (
            "Who wrote the novel Moby Dick?",
            "who wrote the novel moby dick",
            "Who wrote the novel Jane Eyre?",
        ),
        (
            "3 + 4 * 12 - 7 / 2 + 19 * 5 - 8 + 1 - 6 + 2 * 9 = 157",
            "3+4*12-7/2+19*5-8+1-6+2*9=157",
            "3 + 4 * 12 = 51",
        ),
        (
            chinese_item,
            f"练习{chinese_item}答案",
            "小明有很多朋友，他们一共有三个足球。",
        ),
        (ITEM, ITEM.title(), "Takes The Bus"),
        ("Straßenbahnhaltestelle", "STRASSENBAHNHALTESTELLE", "Straßenbahn"),
        ("la " * 40, "la " * 20_000, "la " * 7),
    ]
    items = make_benchmark_df(
        spark, [(item_id, item) for item_id, (item, _, _) in enumerate(cases)]
    )
    texts = [text for _, *copy_and_near_miss in cases for text in copy_and_near_miss]
    documents = corpus(
        spark,
        [
            (n, f"{generate_text(n, 30)} {text} {generate_text(-n, 30)}")
            for n, text in enumerate(texts)
        ],
    )
    contaminated = (
        find_contamination(documents, items)
        .where("contaminated")
        .select("doc_id", "item_id", "coverage")
    )
    assert collect_sorted_rows(contaminated) == [
        (2 * item_id, item_id, 1.0) for item_id in range(len(cases))
    ]


def plain_template(text):
    def normalise_token(token):
        if token.isdigit() or token.lower() in NUMBER_WORDS:
            return "<number>"
        if token.lower() in UNITS:
            return "<unit>"
        return (
            "<name>"
            if token.istitle() and token.lower() not in FUNCTION_WORDS
            else token.lower()
        )

    return [normalise_token(token) for token in text.split()]


def reference_contains_item(text, item):
    template = plain_template(text)
    doc_tokens = text.lower().split()
    item_tokens = item.lower().split()
    size = min(len(item_tokens), 13)
    if any(
        f" {' '.join(item_tokens[n : n + size])} " in f" {text.lower()} "
        for n in range(len(item_tokens) - size + 1)
    ):
        return True
    starts_by_window = defaultdict(list)
    alignments = defaultdict(set)
    covered = set()
    for doc_start in range(len(doc_tokens) - 7):
        starts_by_window[tuple(template[doc_start : doc_start + 8])].append(doc_start)
    for item_template in map(plain_template, (item, item.lower())):
        for item_start in range(len(item_tokens) - 7):
            if (
                sum(
                    token[0] != "<"
                    for token in item_template[item_start : item_start + 8]
                )
                >= 3
            ):
                for doc_start in starts_by_window[
                    tuple(item_template[item_start : item_start + 8])
                ]:
                    alignments[doc_start - item_start].update(
                        range(item_start, item_start + 8)
                    )
    for offset, positions in alignments.items():
        slot_pairs = {
            (item_tokens[pos], doc_tokens[pos + offset])
            for pos in positions
            if template[pos + offset][0] == "<"
        }
        if all(
            len(set(values)) >= 0.8 * len(slot_pairs)
            for values in zip(*slot_pairs, strict=True)
        ):
            covered |= positions
    return len(covered) >= min(13, 0.8 * len(item_tokens))


def test_matches_brute_force_search_for_items_built_from_shared_phrases(either_session):
    rng = random.Random(4)
    slot_values = {
        "N": ["Ann", "Bob", "Eve", "Tom"],
        "#": ["2", "7", "twelve"],
        "U": ["kg", "miles"],
    }
    vocabulary = [
        *"NNN##U",
        *(word.strip(".") for word in generate_text(1, 12).split()),
    ]
    phrases = [
        rng.choices(vocabulary, k=size) for size in (3, 5, 8, 8, 9, 9, 10, 11, 12, 16)
    ]

    def make_text(separator):
        pattern = [
            token
            for phrase in rng.choices(phrases, k=rng.randint(1, 3))
            for token in [*phrase, *separator]
        ]
        return " ".join(
            rng.choice(slot_values.get(token, [token])) for token in pattern
        )

    items = [
        item for item in (make_text([]) for _ in range(50)) if item.count(" ") > 14
    ]
    texts = [
        make_text(rng.choice([[], ["meanwhile"], ["meanwhile"]])) for _ in range(300)
    ]
    expected = [
        (doc_id, any(reference_contains_item(text, item) for item in items))
        for doc_id, text in enumerate(texts)
    ]
    documents = corpus(either_session, list(enumerate(texts)))
    result = find_contamination(
        documents, make_benchmark_df(either_session, list(enumerate(items)))
    )
    assert 60 < sum(is_contaminated for _, is_contaminated in expected) < 240
    assert collect_sorted_rows(result.select("doc_id", "contaminated")) == expected


def test_intermediate_rows_scale_linearly_when_items_and_documents_share_prefix(spark):
    prefix = "read the question below with care and then choose the best of the given answers to it".split()
    items = make_benchmark_df(
        spark, [(n, " ".join([*prefix, generate_text(n, 12)])) for n in range(5000)]
    )
    texts = [
        " ".join(
            [*prefix[: (8, 11, 12, 17)[n % 4]], "xyz", generate_text(n + 5000, 12)]
        )
        for n in range(5000)
    ]
    with work_folder(spark) as work_dir:
        contaminated = find_contamination(
            corpus(spark, list(enumerate(texts))), items
        ).where("contaminated")
        assert collect_sorted_rows(
            contaminated.select("doc_id", "n_items", "item_id")
        ) == [(n, 1, 0) for n in range(3, 5000, 4)]
        (pairs_path,), (hits_path,) = Path(work_dir).glob("pairs-*"), Path(
            work_dir
        ).glob("hits-*")
        assert spark.read.parquet(str(pairs_path)).count() == 3 * 5000
        assert spark.read.parquet(str(hits_path)).count() < 7 * 5000


def test_detects_sample_items_with_all_names_and_numbers_replaced(spark, sample_tables):
    def replace_slot_value(match):
        return {"<name>": f"{match[0]}ova", "<number>": "41"}.get(
            plain_template(match[0])[0], match[0]
        )

    items = spark.read.parquet(f"{sample_tables}/benchmark.parquet")
    copies = [
        (n, generate_text(n, 20) + " " + re.sub(r"\w{2,}", replace_slot_value, text))
        for n, text in items.collect()
    ]
    result = find_contamination(corpus(spark, copies), items).toPandas()
    assert (result.item_id == result.doc_id).all() and (
        result.changed_slots > 0
    ).mean() > 0.9


def test_matches_13_gram_overlap_search_on_sample_corpus(spark, sample_tables):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *map(extract_ngrams, pd.read_parquet(f"{sample_tables}/benchmark.parquet").text)
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in read_stored_documents(sample_tables)
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 5
    assert collect_sorted_rows(
        find_corpus_contamination(spark, sample_tables).select("doc_id", "contaminated")
    ) == sorted(expected)


def test_edge_case_rows_are_filtered_by_text_not_id(spark):
    contaminated = [
        (None, ITEM),
        (5, ITEM),
        (5, ITEM),
        (6, f"{generate_text(5, 60_000)} {ITEM}"),
    ]
    documents = with_conflicting_columns(
        corpus(spark, [*EDGE_CASE_DOCUMENTS, (0, "1," * 50_000), *contaminated])
    )
    decontaminated = drop_contaminated(
        documents, make_benchmark_df(spark, [(None, ITEM)])
    )
    assert decontaminated.columns == documents.columns
    assert collect_sorted_rows(decontaminated.select("doc_id", "text")) == sort_rows(
        [*EDGE_CASE_DOCUMENTS, (0, "1," * 50_000)]
    )


def test_large_benchmark_prefilter_has_no_false_negatives_and_few_false_positives(
    without_broadcast,
):
    windows = without_broadcast.range(12_000_000).withColumn("hash", F.xxhash64("id"))
    in_benchmark = F.col("id") < 10_000_000
    candidates = prefilter_windows(windows, windows.where(in_benchmark).select("hash"))
    true_positives, false_positives = candidates.agg(
        F.count_if(in_benchmark), F.count_if(~in_benchmark)
    ).first()
    assert true_positives == 10_000_000
    assert false_positives < 0.06 * 2_000_000


def test_texts_are_deduplicated_before_shuffle(without_broadcast):
    documents = corpus(
        without_broadcast,
        [*((n, ITEM) for n in range(500)), (500, generate_text(1, 50)), (501, None)],
    )
    benchmark_hashes = explode_window_hashes(
        make_benchmark_df(without_broadcast), 8
    ).select("hash")
    candidates = find_candidate_texts(documents, benchmark_hashes, 8)
    plan = get_executed_plan(candidates)
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange")
        < plan.index("partial_first(text")
    )
    assert collect_sorted_rows(candidates.select("text")) == [(ITEM,)]


def test_empty_tables(spark):
    assert find_contamination(corpus(spark, []), make_benchmark_df(spark)).isEmpty()
    assert collect_sorted_rows(
        find_contamination(corpus(spark, [(1, ITEM)]), make_benchmark_df(spark, []))
    ) == [(1, False, 0, *[None] * 3)]
