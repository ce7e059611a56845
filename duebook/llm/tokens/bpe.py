"""Backtracking byte-level BPE (van Antwerpen and Neubeck, 2024), which avoids replaying the merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: encoding
the pair on its own gives the same two tokens. At each position, the encoder takes the longest Aho-Corasick
match, falls back to shorter tokens if it is incompatible with the previous token, and backtracks if none is
compatible. Failed positions are never revisited, so encoding runs in linear time.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from duebook.llm.arrays import build_binary_array, to_byte_buffer, lengths_to_offsets
from duebook.llm.tokens.chunks import ASCII_LETTERS, ASCII_PUNCTUATION, ChunkedEncoder

# Byte-level pre-tokenization regex, with placeholders for the letter, number and whitespace classes.
_PRE_TOKEN_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Final bytes of UTF-8 encoded whitespace characters.
_WHITESPACE_END_BYTES = [
    *range(0x09, 0x0E),
    0x20,
    *range(0x80, 0x8B),
    0x9F,
    0xA0,
    0xA8,
    0xA9,
    0xAF,
]

_NO_MERGE = sys.maxsize
_MAX_CACHED_PAIRS = 500_000


class BytePairCodec:
    """Byte-level BPE encoder and decoder, built from the contents of a ``tokenizers`` JSON file.

    Internally, tokens are identified by rank: 0 to 255 for single bytes, then one rank per merge, in merge order.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _require_byte_level(config)
        vocabulary = config["model"]["vocab"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        remapped_codes = iter(range(0x100, 0x200))
        tokens = [
            chr(code if code in _PRINTABLE_BYTES else next(remapped_codes))
            for code in range(256)
        ]
        byte_decoder = {ord(token): code for code, token in enumerate(tokens)}
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._parts = [(rank, rank) for rank in range(256)]
        self._merged: dict[tuple[int, int], int] = {}
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            # Skip unreachable merges, whose parts can never be adjacent.
            if (
                left in ranks
                and right in ranks
                and self._stay_apart(ranks[left], ranks[right])
            ):
                self._merged[ranks[left], ranks[right]] = ranks[left + right] = len(
                    tokens
                )
                self._parts.append((ranks[left], ranks[right]))
                tokens.append(left + right)

        self._ids = [vocabulary[token] for token in tokens]
        self._lengths = [len(token) for token in tokens]
        self._shorter = [
            next(
                (
                    ranks[token[:size]]
                    for size in range(len(token) - 1, 0, -1)
                    if token[:size] in ranks
                ),
                _NO_MERGE,
            )
            for token in tokens
        ]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in ranks.items():
            self._automaton.add_word(token.translate(byte_decoder), rank)
        self._automaton.make_automaton()
        self._compatible: dict[int, bool] = {}

        bytes_by_id = {
            token_id: token.translate(byte_decoder).encode("latin-1", "replace")
            for token, token_id in vocabulary.items()
        }
        bytes_by_id |= {
            token_id: text.encode() for text, token_id in self._special.items()
        }
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
        ]
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._offsets = lengths_to_offsets(
            np.array([len(value) for value in token_bytes])
        )

        self._pre_token = re.compile(
            _PRE_TOKEN_PATTERN.format(
                L=_members(r"\p{L}"), N=_members(r"\p{N}"), S=_members(r"\s")
            )
        )
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_token = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids. Special tokens in the text map to their ids, but none are added."""
        ids = []
        for i, part in enumerate(self._special_token.split(text)):
            if i % 2:
                ids.append(self._special[part])
            else:
                for pre_token in self._pre_token.findall(part):
                    ids += map(
                        self._ids.__getitem__,
                        self._backtrack(pre_token.encode().decode("latin-1")),
                    )
        return ids

    def batch_encoder(self) -> ChunkedEncoder:
        """Return an encoder that applies :meth:`encode` to whole columns and caches the ids of each word."""
        can_split = np.zeros((256, 256), bool)
        # Tokenization of a whitespace run depends on what follows it, so only split before the run.
        can_split[:, list(b" \n")] = True
        can_split[_WHITESPACE_END_BYTES] = False
        can_split[np.ix_(ASCII_LETTERS, ASCII_PUNCTUATION)] = True
        return ChunkedEncoder(self._encode_packed, can_split, self._special)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each ``ids[offsets[i]:offsets[i + 1]]``. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        empty_token_id = len(self._offsets) - 2
        ids = np.where((ids >= 0) & (ids < empty_token_id), ids, empty_token_id)
        data, byte_offsets = to_byte_buffer(
            build_binary_array(self._bytes, self._offsets).take(ids)
        )
        texts = build_binary_array(data, byte_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _encode_packed(self, texts: list[str]) -> list[bytes]:
        return [array("I", self.encode(text)).tobytes() for text in texts]

    def _backtrack(self, pre_token: str) -> list[int]:
        """Return the token ranks for a pre-token, given as a string with one character per byte."""
        lengths = self._lengths
        longest_prefix = self._shorter
        pair_cache = self._compatible
        longest_match = [_NO_MERGE] * (len(pre_token) + 1)
        for last_index, token in self._automaton.iter(pre_token):
            longest_match[last_index + 1 - lengths[token]] = token

        tokens = []
        failed_positions = set()
        position = 0
        token = longest_match[0]
        while token != _NO_MERGE:
            end = position + lengths[token]
            is_valid = end not in failed_positions
            if (
                is_valid
                and tokens
                and (is_valid := pair_cache.get(tokens[-1] << 32 | token)) is None
            ):
                is_valid = self._learn_pair(tokens[-1], token)
            if is_valid:
                tokens.append(token)
                position, token = end, longest_match[end]
            elif longest_prefix[token] != _NO_MERGE:
                token = longest_prefix[token]
            else:
                failed_positions.add(position)
                token = tokens.pop()
                position -= lengths[token]
        return tokens

    def _learn_pair(self, left: int, right: int) -> bool:
        """Compute and cache the compatibility of a pair. A precomputed table would have billions of entries."""
        if len(self._compatible) >= _MAX_CACHED_PAIRS:
            self._compatible.clear()
        is_compatible = self._compatible[left << 32 | right] = self._stay_apart(
            left, right
        )
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges at a token boundary, latest first, and check that no earlier merge would cross it."""
        rank_limit = _NO_MERGE
        while self._merged.get((left, right), _NO_MERGE) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Ties go to the leftmost merge, so an equal-rank merge across the boundary would take priority.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(model.get(name) for name in unsupported_options)
        or any(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only plain byte-level BPE, without a normalizer or a prefix space, is supported"
        )


@cache
def _members(character_class: str) -> str:
    """Expand a Unicode class into ranges using ``tokenizers``, as other regex engines use other Unicode versions."""
    code_points = np.concatenate(
        [np.arange(0xD800), np.arange(0xE000, sys.maxunicode + 1)]
    )
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    matched_chars = normalizers.Replace(
        Regex(f"[^{character_class}]+"), ""
    ).normalize_str(all_chars)
    matched_codes = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
    runs = np.split(matched_codes, np.flatnonzero(np.diff(matched_codes) != 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
