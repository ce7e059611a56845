"""Vectorized word splitting and hashing for batches of texts, without allocating a string per word."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from duebook.llm.arrays import (
    sliding_uint64_view,
    mask_low_bytes,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_SPACE = ord(" ")


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases A-Z and maps separators to spaces."""
    separator_codes = set(separators)
    return bytes(
        _SPACE if code in separator_codes else code for code in range(256)
    ).lower()


WHITESPACE_WORD_TABLE = _build_translation_table(b" \t\n\v\f\r")
"""Words are delimited by ASCII whitespace."""

ALPHANUMERIC_WORD_TABLE = _build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)
"""Words are runs of ASCII letters, digits and non-ASCII characters."""


class HashedWords(NamedTuple):
    """64-bit word hashes for a batch of texts. The hashes of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def hash_words(texts: pa.Array, translation_table: bytes) -> HashedWords:
    """Split non-null texts into words using one of the translation tables above, and hash each word."""
    data, offsets = to_byte_buffer(texts)
    normalized = data.tobytes().translate(translation_table)
    in_word = np.zeros(len(normalized) + 2, bool)
    np.not_equal(np.frombuffer(normalized, np.uint8), _SPACE, out=in_word[1:-1])
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] ^ continues_word)
    lengths = np.flatnonzero(in_word[:-1] ^ continues_word) - starts
    return HashedWords(
        hash_spans(sliding_uint64_view(normalized), starts, lengths),
        np.searchsorted(starts, offsets),
    )


def hash_spans(
    uint64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute 64-bit hashes of non-empty byte spans, given a :func:`sliding_uint64_view` of the buffer."""
    hashes = splitmix64(
        mask_low_bytes(uint64_view[starts], lengths)
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_block_counts = (lengths[long_spans] - 1) // 8
        block_offsets = 8 * concat_ranges(1, tail_block_counts)
        span_indices = np.repeat(long_spans, tail_block_counts)
        tail_blocks = mask_low_bytes(
            uint64_view[starts[span_indices] + block_offsets],
            lengths[span_indices] - block_offsets,
        )
        hashes[long_spans] += np.add.reduceat(
            splitmix64(tail_blocks - block_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(tail_block_counts)[:-1],
        )
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of ``ngram_size`` consecutive words, including windows that cross text boundaries."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[offset : offset + count]
    return splitmix64(ngram_hashes)
