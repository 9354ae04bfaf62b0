"""Encode text to token ids with the ``tokenizers`` library, encoding each distinct word only once per worker.

Typical BPE tokenizers pre-tokenize with a regex and never merge across its boundaries. A text can therefore be split at
any guaranteed boundary and each word's ids looked up in a cache. Other tokenizers fall back to encoding full texts.
"""

import json
import os
import re
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wardclock.llm.arrays import (
    WordCache,
    to_binary_array,
    slice_by_size,
    to_flat_bytes,
)

# Pre-tokenizer pattern for word-level BPE vocabularies: contractions, letters, single digits and other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Tokenizer pipeline steps that process the two sides of a word boundary independently.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_MAPPING_STEPS = ({"type": "ByteLevel", "add_prefix_space": False},)
_NORMALISING_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Per-byte flags: the low two bits hold the byte's class, and the next two mark the classes that start a word after it.
_SPACE, _MARK = 1, 2
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[0x21:] = _SPACE << 2
_BYTE_KINDS[list(string.ascii_letters.encode())] |= _MARK << 2
_BYTE_KINDS[list(string.whitespace.encode())] |= _SPACE
_BYTE_KINDS[list(b'!"#$%&()*+,-./:;=?@')] |= _MARK

_ID_LISTS = pa.list_(pa.uint32())

# Limit batch size because the library needs on the order of a hundred bytes of memory per input character.
_MAX_BATCH_TEXTS = 250
_MAX_BATCH_CHARS = 64_000


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self.by_word = _is_word_local(json.loads(definition))
        self._memo = WordCache(partial(_encode_words, self._tokenizer), _ID_LISTS)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts``, with ``eos_id`` after each text, and the per-text offsets."""
        if self.by_word:
            words, word_offsets = split_into_words(texts)
            id_lists = self._memo.look_up(words)
        else:
            id_lists = _encode_each(self._tokenizer, texts.to_pylist())
            word_offsets = np.arange(len(texts) + 1)
        offsets = id_lists.offsets.to_numpy()[word_offsets]
        return np.insert(
            id_lists.values.to_numpy(), offsets[1:], eos_id
        ), offsets + np.arange(len(offsets))


def _batch_texts(texts: list[str]) -> Iterator[list[str]]:
    """Batch consecutive ``texts`` within the count and character limits. An oversized text gets its own batch."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)).clip(
        min=_MAX_BATCH_CHARS // _MAX_BATCH_TEXTS
    )
    return (
        texts[batch_slice] for batch_slice in slice_by_size(sizes, _MAX_BATCH_CHARS)
    )


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    # Disable tokenizer parallelism by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode_batch = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return pa.array(
        [
            encoding.ids
            for batch in _batch_texts(texts)
            for encoding in encode_batch(batch)
        ],
        _ID_LISTS,
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    """Encode like ``_encode_each``, but reduce per-word overhead by joining words with a special token as separator.

    Tokenizers split on special tokens before any other step, and tokens enclosed in angle brackets cannot overlap.
    """
    special_tokens = {
        token.content: token_id
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    if special_tokens and all(
        re.fullmatch(r"<[^<>]+>", content) for content in special_tokens
    ):
        separator = min(special_tokens)
        texts = (separator.join(batch) + separator for batch in _batch_texts(words))
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.concatenate(
            [np.array(encoding.ids, np.uint32) for encoding in encodings]
        )
        separator_positions = np.flatnonzero(ids == special_tokens[separator])
        # The counts differ if a word itself contains the separator.
        if len(separator_positions) == len(words):
            offsets = np.append(
                0, separator_positions - np.arange(len(separator_positions))
            )
            return pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), np.delete(ids, separator_positions)
            )
    return _encode_each(tokenizer, words)


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace begins or punctuation follows a letter; return the words and per-text offsets."""
    data, offsets = to_flat_bytes(texts)
    byte_flags = _BYTE_KINDS.take(data)
    is_boundary = np.zeros(len(data) + 3, bool)
    is_boundary[1 : len(data)] = byte_flags[1:] & (byte_flags[:-1] >> 2)
    # Characters with these UTF-8 lead bytes may be Unicode whitespace, and a whitespace run must not be split.
    is_boundary[np.flatnonzero(data == 0xC2) + 2] = False
    is_boundary[np.flatnonzero((data >= 0xE1) & (data <= 0xE3)) + 3] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _is_word_local(definition: dict) -> bool:
    """Return whether encoding each word from ``split_into_words`` separately is known to match full-text encoding."""

    def get_steps(stage: dict | None, sequence_key: str) -> list[dict]:
        return stage.get(sequence_key, [stage]) if stage else []

    def all_supported(steps: list[dict], supported_steps: tuple[dict, ...]) -> bool:
        return all(
            any(step | spec == step for spec in supported_steps) for step in steps
        )

    pre_tokenizers = get_steps(definition["pre_tokenizer"], "pretokenizers")
    added_tokens = definition["added_tokens"]
    added_words, _ = split_into_words(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        bool(pre_tokenizers)
        and all_supported(pre_tokenizers[:1], _SPLITTING_STEPS)
        and all_supported(pre_tokenizers[1:], _BYTE_MAPPING_STEPS)
        and all_supported(
            get_steps(definition["normalizer"], "normalizers"), _NORMALISING_STEPS
        )
        and not definition["model"].get("dropout")
        and len(added_words) == len(added_tokens)
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
    )
