"""Compare trie-based token counts with exhaustive segmentation and an independent unigram tokenizer."""

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.hospitals import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
    corpus,
    sort_rows,
    get_executed_plan,
    read_stored_documents,
    get_tokenizer_path,
)
from wardclock.llm.token_counts import (
    WORD_START,
    ForwardTrie,
    count_tokens,
    load_sentencepiece_scores,
    unigram_token_counts,
)

MODEL = "piece_bpe_32k.model"


def enumerate_segmentations(word, piece_scores):
    """Yield (score, token count) for every segmentation of ``word``."""
    if not word:
        yield 0, 0
    for length in range(1, len(word) + 1):
        prefix = word[:length]
        if prefix in piece_scores or length == 1:
            prefix_stats = (
                (piece_scores[prefix], 1)
                if prefix in piece_scores
                else (min(piece_scores.values()) - 10, len(prefix.encode()))
            )
            yield from (
                (prefix_stats[0] + score, prefix_stats[1] + count)
                for score, count in enumerate_segmentations(word[length:], piece_scores)
            )


def reference_token_counts(documents, piece_scores):
    byte_pieces = [
        (f"<0x{byte:02X}>", min(piece_scores.values())) for byte in range(256)
    ]
    model = Unigram(
        [("<unk>", min(piece_scores.values())), *byte_pieces, *piece_scores.items()],
        0,
        True,
    )
    return [
        (
            doc_id,
            (
                sum(len(model.tokenize(WORD_START + word)) for word in text.split(" "))
                if text
                else 0
            ),
        )
        for doc_id, text in documents
    ]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-6, -1),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.text("abé", max_size=9), max_size=15),
)
def test_counts_match_best_segmentation_with_ties_broken_by_fewest_tokens(
    piece_scores, words
):
    node_limited_trie = ForwardTrie(piece_scores, max_nodes=25)
    depth_limited_trie = ForwardTrie(piece_scores, max_depth=3)
    for word in words:
        expected = min(
            (-score, count)
            for score, count in enumerate_segmentations(word, piece_scores)
        )[1]
        assert (
            node_limited_trie.insert(word)
            == depth_limited_trie.insert(word)
            == expected
        )


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie({"a": -1.0, "b": -1.0, "ab": -1.5})
    assert [trie.insert(word) for word in ("abab", "aba", "ababb", "abab")] == [
        2,
        2,
        3,
        2,
    ]
    assert len(trie) == len("ababb")


def test_counts_long_text_without_spaces_with_bounded_trie_size():
    trie = ForwardTrie({"a": -1.0, "b": -1.0, "c": -1.0, "abc": -1.5})
    assert trie.insert("abc" * 50_000 + "é") == 50_002
    assert len(trie) < 1000


def test_sample_corpus_counts_match_unigram_tokenizer_and_approximate_bpe(
    spark, sample_tables
):
    documents = read_stored_documents(sample_tables)
    counts = collect_sorted_rows(
        unigram_token_counts(spark, sample_tables).drop("n_bytes")
    )
    assert counts == sorted(
        reference_token_counts(
            documents, load_sentencepiece_scores(get_tokenizer_path(MODEL))
        )
    )
    bpe_token_ids = SentencePieceProcessor(model_file=get_tokenizer_path(MODEL)).encode(
        [text for _, text in documents]
    )
    assert (
        0.95 < sum(count for _, count in counts) / sum(map(len, bpe_token_ids)) < 1.05
    )


def test_handles_edge_cases_and_empty_corpus(spark):
    piece_scores = {WORD_START: -2.5, "a": -3.25, "aa": -4.0, "ba": -1.5}
    documents_df = with_conflicting_columns(corpus(spark, EDGE_CASE_DOCUMENTS))
    counts_df = count_tokens(documents_df, piece_scores)
    assert counts_df.columns == documents_df.columns
    assert "Exchange" not in get_executed_plan(counts_df)
    assert collect_sorted_rows(counts_df.select("doc_id", "n_tokens")) == sort_rows(
        reference_token_counts(EDGE_CASE_DOCUMENTS, piece_scores)
    )
    assert count_tokens(corpus(spark, []), piece_scores).collect() == []
