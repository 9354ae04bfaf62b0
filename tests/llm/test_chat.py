"""Example-based and round-trip tests for chat formatting. All conversations are synthetic test data."""

import random
import re
from hashlib import sha256

import pandas as pd
from pyspark.sql import functions as F

from tests.hospitals import frame, collect_sorted_rows
from tests.llm.corpora import (
    with_conflicting_columns,
    sort_rows,
    get_executed_plan,
    generate_text,
)
from wardclock.llm.chat import (
    CONTROL_STRINGS,
    ESCAPE,
    PART_TYPE,
    PartVisitor,
    compute_conversation_digests,
    escape,
    format_conversations,
    format_corpus_conversations,
    text_parts,
    unescape,
)

INJECTION_STRINGS = [
    *CONTROL_STRINGS,
    "<|end|>",
    "<|turn|>",
    "<|body|>",
    "<|image|>",
    ESCAPE,
    *"<|>s\n\\$😀\ufeff",
]


def digest(text):
    return sha256(text.encode()).hexdigest()


def make_part(
    part_type, text=None, uri=None, width=None, height=None, seconds=None, pages=None
):
    return part_type, text, uri, width, height, seconds, pages


def make_messages_df(spark, *turns):
    rows = [(1, turn, role, parts) for turn, (role, parts) in enumerate(turns)]
    return spark.createDataFrame(
        rows[::-1], f"conv_id long, turn int, role string, parts array<{PART_TYPE}>"
    )


def make_text_messages_df(spark, turns):
    turns_df = frame(
        spark, "conv_id bigint, turn bigint, role string, text string", turns
    )
    return turns_df.withColumn("parts", text_parts(F.col("text")))


def test_typed_parts_become_ordered_placeholders_with_references_and_token_counts(
    spark,
):
    question = [
        make_part("text", "What is <|image|>?"),
        make_part("image", uri="a.png", width=56, height=57),
        None,
    ]
    question += [
        make_part("audio", uri="b.wav", seconds=1.5),
        make_part("document", uri="c.pdf", pages=2),
    ]
    answer = [
        make_part("text", "A 😀."),
        make_part("image", uri="d.png"),
        make_part(None, "Like so."),
    ]
    formatted = format_conversations(
        make_messages_df(
            spark, ("user", question), ("assistant", answer), ("tool", None)
        )
    )
    assert not re.search("Python|Arrow", get_executed_plan(formatted))
    (row,) = formatted.collect()
    assert row.formatted == (
        "<|turn|>user<|body|>What is <␛|image|>?\n<|image|>\n<|audio|>\n<|document|><|end|>"
        "<|turn|>assistant<|body|>A 😀.\n<|image|>\nLike so.<|end|><|turn|>tool<|body|><|end|>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "A 😀.",
        "Like so.",
    ]
    assert [attachment[1:] for attachment in row.attachments] == [
        ("image", "a.png", 6),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 1024),
        ("image", "d.png", 256),
    ]
    assert all(
        row.formatted.startswith(f"<|{part_type}|>", start)
        for start, part_type, _, _ in row.attachments
    )
    assert row.attachment_tokens == 1324


def test_custom_visitor_handles_invalid_sizes_and_unknown_types(spark):
    class FixedImageTokensVisitor(PartVisitor):
        def visit_image(self, image):
            return self.placeholder("image", image, F.lit(576))

    parts = [
        make_part("image", width=1, height=1),
        make_part("audio", seconds=float("nan")),
        make_part("video", pages=-1),
    ]
    (row,) = format_conversations(
        make_messages_df(spark, ("user", parts)),
        FixedImageTokensVisitor(default_tokens=9),
    ).collect()
    assert [(a.type, a.tokens) for a in row.attachments] == [
        ("image", 576),
        ("audio", 9),
        ("document", 9),
    ]


def test_escaping_leaves_no_control_string_and_is_reversible(spark):
    rng = random.Random(0)
    texts = frame(
        spark,
        "text string",
        [("".join(rng.choices(INJECTION_STRINGS, k=n % 9)),) for n in range(3000)],
    )
    for text, escaped, restored in texts.select(
        "text", escape(texts.text), unescape(escape(texts.text))
    ).collect():
        assert restored == text
        assert not any(control in escaped for control in CONTROL_STRINGS)


def test_edge_case_conversations_round_trip_across_chunks(spark):
    rng = random.Random(1)
    turns = [
        (
            rng.choice([None, 1, 1, 1, *range(30)]),
            rng.choice([None, -5, *range(12)]),
            rng.choice([None, "user", "assistant", "assistant", "<|end|>\n"]),
            rng.choice([None, "", *["".join(rng.choices(INJECTION_STRINGS, k=5))] * 4]),
        )
        for _ in range(400)
    ]
    turns += [*turns[:20], (99, 0, "assistant", generate_text(1, 60_000))]
    expected = []
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = sorted(
            (turn is None, turn, role or "", text or "")
            for key, turn, role, text in turns
            if key == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                digest(transcript),
                len(loss_text),
                digest(loss_text),
            )
        )
    chunks = format_conversations(
        with_conflicting_columns(make_text_messages_df(spark, turns)), chunk_chars=400
    )
    assert chunks.where(F.col("conv_id") == 1).count() >= 5
    assert [
        row[:5] for row in collect_sorted_rows(compute_conversation_digests(chunks))
    ] == sort_rows(expected)


def test_one_row_per_conversation_regardless_of_turn_numbering(spark):
    turn_numbers = {1: (255, 256), 2: (1000, 2000), 3: (-1, None)}
    turns = [
        (key, turn, role, "x")
        for key in turn_numbers
        for turn, role in zip(turn_numbers[key], ["q", "a"], strict=True)
    ]
    formatted = format_conversations(make_text_messages_df(spark, turns))
    expected_text = "<|turn|>q<|body|>x<|end|><|turn|>a<|body|>x<|end|>"
    assert collect_sorted_rows(formatted.select("conv_id", "formatted")) == [
        (key, expected_text) for key in turn_numbers
    ]
    assert get_executed_plan(formatted).count("Exchange hashpartitioning") == 1


def test_chunking_is_bounded_and_lossless_with_null_and_duplicate_turns(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns = [
        (1, turn, "assistant", f"é {n % 700}")
        for n in range(1000)
        for turn in (None, 7)
    ]
    messages = make_text_messages_df(
        session, turns + [(1, 7, "assistant", "again")] * 2500
    )
    (unchunked,) = format_conversations(messages).collect()
    chunks = (
        format_conversations(messages, chunk_chars=5000).orderBy("offset").collect()
    )
    assert max(len(chunk.formatted) for chunk in chunks) < 5050
    assert "".join(chunk.formatted for chunk in chunks) == unchunked.formatted
    assert all(
        unchunked.formatted.startswith(chunk.formatted, chunk.offset)
        for chunk in chunks
    )
    assert [
        span for chunk in chunks for span in chunk.loss_spans
    ] == unchunked.loss_spans


def test_loss_mask_covers_assistant_text_in_sample_conversations(spark, sample_tables):
    turns = pd.read_parquet(f"{sample_tables}/conversations.parquet").sort_values(
        "turn"
    )
    assistant_text = (
        turns.text.where(turns.role == "assistant")
        .fillna("")
        .groupby(turns.conv_id)
        .agg("".join)
    )
    digests = compute_conversation_digests(
        format_corpus_conversations(spark, sample_tables)
    )
    assert (
        dict(digests.select("conv_id", "loss_sha256").collect())
        == assistant_text.map(digest).to_dict()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(
            format_conversations(make_text_messages_df(spark, []))
        ).collect()
        == []
    )
