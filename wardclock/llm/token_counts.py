"""Count tokens with a unigram language model (Kudo, 2018), without materializing tokens or shuffling.

The best segmentation of a word's prefix does not depend on what follows it, so distinct pre-tokens are inserted into a
trie whose nodes store the Viterbi forward score and token count of their prefix. Shared prefixes are scored once, and
a pre-token's count is read from its terminal node. Each worker caches these counts and reuses them for pre-tokens it
has already seen.
"""

import math
import os
from collections import deque
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardclock.llm.arrays import WordCache, sizes_to_offsets, slice_texts_by_bytes

MODEL_FILE = "piece_bpe_32k.model"
WORD_START = "▁"

# Out-of-vocabulary characters use byte fallback and score this much below the least likely piece.
_FALLBACK_PENALTY = 10.0
_MAX_NODES = 200_000
_MAX_DEPTH = 256

# (node id, forward score of the prefix, token count of the prefix)
Node = tuple[int, float, int]


def unigram_token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token and byte counts, using a unigram model over the SentencePiece vocabulary."""
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    piece_scores = load_sentencepiece_scores(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return count_tokens(documents, piece_scores).select("doc_id", "n_tokens", n_bytes)


def count_tokens(documents: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Add ``n_tokens``, the length of the most likely segmentation of ``text`` given log-scale ``piece_scores``.

    As in SentencePiece, the start of the text and each space begin a pre-token prefixed with ``WORD_START``, and
    out-of-vocabulary characters fall back to one token per UTF-8 byte. Ties go to the shortest segmentation.

    Null or empty texts have zero tokens, and long texts are not truncated. Rows are processed independently, so null
    ids, duplicates and empty inputs need no special handling. An existing ``n_tokens`` column is overwritten; all
    other columns are preserved.
    """
    trie = ForwardTrie(piece_scores)
    broadcast_cache = documents.sparkSession.sparkContext.broadcast(
        WordCache(trie.insert_words, pa.int32())
    )

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        totals = np.zeros(len(texts), np.int64)
        for rows in slice_texts_by_bytes(texts):
            words = pc.split_pattern(texts[rows], " ")
            counts = broadcast_cache.value.look_up(words.values).to_numpy()
            totals[rows] = np.diff(sizes_to_offsets(counts)[words.offsets.to_numpy()])
        return pa.array(np.where(pc.binary_length(texts).to_numpy() > 0, totals, 0))

    return documents.withColumn(
        "n_tokens", count_tokens_udf(F.coalesce("text", F.lit("")))
    )


def load_sentencepiece_scores(model_path: str | Path) -> dict[str, float]:
    """Load the log probability of each non-special piece in a SentencePiece model.

    BPE models store integer merge ranks instead of probabilities. These are converted with Zipf's law, so the token
    counts come from a unigram model over the same vocabulary and only approximate the BPE counts.
    """
    model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


class ForwardTrie:
    """A trie of pre-tokens that caches the score and token count of each prefix's best segmentation.

    The trie is cleared once it exceeds ``max_nodes``. Text without spaces produces arbitrarily long pre-tokens, so
    nodes deeper than ``max_depth`` are scored but not stored. Both limits bound memory without affecting the counts.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        max_nodes: int = _MAX_NODES,
        max_depth: int = _MAX_DEPTH,
    ) -> None:
        # Index every piece suffix so the backward search from a node can stop as soon as no piece can match.
        self._endings = {
            piece[i:]: -math.inf for piece in scores for i in range(1, len(piece))
        } | dict(scores)
        self._fallback = min(scores.values(), default=0.0) - _FALLBACK_PENALTY
        self._longest_piece = max([1, *map(len, scores)])
        self._max_nodes = max_nodes
        self._max_depth = max_depth
        # Maps (parent id, character), packed into one integer, to the child node.
        self._nodes: dict[int, Node] = {}

    def __len__(self) -> int:
        return len(self._nodes)

    def insert_words(self, words: list[str]) -> pa.Array:
        """Return each word's token count, inserting in sorted order so a trie reset loses few shared prefixes."""
        counts = {word: self.insert(WORD_START + word) for word in sorted(words)}
        return pa.array([counts[word] for word in words], pa.int32())

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token, scoring only new nodes, and return its token count."""
        nodes = self._nodes
        if len(nodes) > self._max_nodes:
            nodes.clear()
        node = (0, 0.0, 0)
        # The longest piece bounds how many ancestors the backward search needs.
        path = deque([node], self._longest_piece)
        for end, char in enumerate(pre_token[: self._max_depth], 1):
            edge_key = node[0] << 21 | ord(char)
            node = nodes.get(edge_key)
            if node is None:
                node = nodes[edge_key] = self._next_node(pre_token, end, path)
            path.append(node)
        for end in range(self._max_depth + 1, len(pre_token) + 1):
            path.append(self._next_node(pre_token, end, path))
        return path[-1][2]

    def _next_node(self, pre_token: str, end: int, path: deque[Node]) -> Node:
        """Compute the node that follows ``path`` with one Viterbi step over the pieces ending at ``end``."""
        get_score = self._endings.get
        _, score, count = path[-1]
        last_char = pre_token[end - 1]
        piece_score = get_score(last_char, -math.inf)
        if piece_score > -math.inf:
            score, count = score + piece_score, count + 1
        else:
            score = score + self._fallback
            count = count + len(last_char.encode())
        for length in range(2, len(path) + 1):
            piece_score = get_score(pre_token[end - length : end])
            if piece_score is None:
                break
            _, candidate_score, prefix_count = path[-length]
            candidate_score += piece_score
            if candidate_score > score or (
                candidate_score == score and prefix_count < count - 1
            ):
                score, count = candidate_score, prefix_count + 1
        return len(self._nodes) + 1, score, count
