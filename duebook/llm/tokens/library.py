"""Batch encoding of text columns with any tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import lru_cache, partial

import numpy as np
from tokenizers import Tokenizer

from duebook.llm.arrays import build_binary_array
from duebook.llm.tokens.chunks import (
    ASCII_LETTERS,
    ASCII_PUNCTUATION,
    TOKEN_ID_DTYPE,
    ChunkedEncoder,
)

# Pre-tokenizer for BPE with end-of-word suffixes: contractions, letter runs, single digits and symbol runs.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers that never combine characters across whitespace or ASCII punctuation.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_SEPARATOR = "0"
_WORDS_PER_CALL = 256


@lru_cache(maxsize=1)
def library_encoder(description: str) -> ChunkedEncoder:
    """Build an encoder from tokenizer JSON. It does not add special tokens, truncate or pad.

    If the tokenizer is known to split on whitespace, words are cached so each is encoded only once per worker.
    Otherwise, texts are passed to the tokenizer whole.
    """
    tokenizer = Tokenizer.from_str(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    can_split = np.zeros((256, 256), bool)
    if not _has_word_pre_tokenizer(json.loads(description)) or any(
        t.normalized or t.single_word for t in added_tokens
    ):
        return ChunkedEncoder(
            lambda texts: [_encode(tokenizer, text).tobytes() for text in texts],
            can_split,
            (),
        )
    can_split[:, list(b" \n")] = True
    can_split[np.ix_(ASCII_LETTERS, ASCII_PUNCTUATION)] = True
    return ChunkedEncoder(
        partial(_encode_words, tokenizer),
        can_split,
        [token.content for token in added_tokens],
    )


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_ID_DTYPE,
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Return the packed ids of each word. Words are batched with a digit separator to amortize per-call overhead."""
    separator_ids = _encode(tokenizer, _SEPARATOR)
    encoded = []
    batchable_words = (
        [word for word in words if _SEPARATOR not in word]
        if len(separator_ids) == 1
        else []
    )
    for start in range(0, len(batchable_words), _WORDS_PER_CALL):
        ids = _encode(
            tokenizer,
            _SEPARATOR.join([*batchable_words[start : start + _WORDS_PER_CALL], ""]),
        )
        word_ends = np.flatnonzero(ids == separator_ids)
        word_ids = build_binary_array(
            ids[ids != separator_ids],
            np.append(0, word_ends - np.arange(len(word_ends))),
        )
        encoded += word_ids.to_numpy(zero_copy_only=False).tolist()
    ids_by_word = dict(zip(batchable_words, encoded, strict=True))
    return [
        ids_by_word[word] if word in ids_by_word else _encode(tokenizer, word).tobytes()
        for word in words
    ]


def _has_word_pre_tokenizer(description: dict) -> bool:
    def get_steps(stage: dict | None, sequence_key: str) -> list[dict]:
        return stage.get(sequence_key, [stage]) if stage else []

    is_local = all(
        step in _LOCAL_NORMALIZERS
        for step in get_steps(description["normalizer"], "normalizers")
    )
    return is_local and get_steps(description["pre_tokenizer"], "pretokenizers")[
        :1
    ] == [_WORD_SPLIT]
