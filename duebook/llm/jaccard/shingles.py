"""Shingle sets and the global token orderings used for prefix filtering."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from duebook.llm.arrays import (
    build_binary_array,
    to_byte_buffer,
    iter_slices,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from duebook.llm.frames import add_package_to_worker_path, text_or_empty
from duebook.llm.words import WHITESPACE_WORD_TABLE, hash_ngrams, hash_words

_NUM_COUNTERS = 1 << 20
_NUM_COUNTER_SLICES = 128
_MERGE_FAN_IN = 512

# Rank bit layout, from high to low: 5 bits of shingle frequency, 7 of word frequency and 51 of the shingle hash.
_FREQUENCY_SHIFT = np.uint64(58)
_WORDS_SHIFT = np.uint64(51)
MIN_FREQUENT_RANK = 1 << int(_FREQUENCY_SHIFT)


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their sets of ``words``-word shingles have a Jaccard index of at least ``threshold``.

    ``orders`` is the number of prefix filters a pair must pass. It affects performance only, not results.
    """

    words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self) -> None:
        if self.words < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words and orders must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix lengths that guarantee similar sets share a prefix token under any global ordering."""
        numerator, denominator = self.ratio
        return sizes * (denominator - numerator) // denominator + 1


class TokenSets(NamedTuple):
    """A batch of token sets, where set ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``, sorted ascending."""

    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, offsets: np.ndarray) -> TokenSets:
        """Build sets by sorting and deduplicating the tokens within each offset range."""
        tokens = tokens.copy()
        for start, stop in pairwise(offsets.tolist()):
            tokens[start:stop].sort()
        is_first = np.ones(len(tokens) + 1, bool)
        np.not_equal(tokens[1:], tokens[:-1], out=is_first[1 : len(tokens)])
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return cls(tokens[unique_indices], np.searchsorted(unique_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each set."""
        return np.diff(self.offsets)

    def prefixes(self, lengths: np.ndarray) -> TokenSets:
        """Return up to ``lengths[i]`` of the smallest tokens of each set ``i``."""
        lengths = np.minimum(lengths, self.sizes)
        return TokenSets(
            self.tokens[concat_ranges(self.offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
        )

    def reordered(self, seed: int) -> TokenSets:
        """Rehash the sets into the pseudo-random global ordering determined by ``seed``."""
        return TokenSets.of(splitmix64(self.tokens + np.uint64(seed)), self.offsets)


class Shingles:
    """The 64-bit shingle hashes of a batch of texts. A non-blank text under ``width`` words yields one shingle."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = hash_words(texts, WHITESPACE_WORD_TABLE)
        padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        padded_counts = words.counts + padding
        shingle_counts = np.maximum(padded_counts - width + 1, 0)
        self.width = width
        self.words = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
        self.starts = concat_ranges(
            lengths_to_offsets(padded_counts)[:-1], shingle_counts
        )
        self.hashes = hash_ngrams(self.words, width)[self.starts]
        self.offsets = lengths_to_offsets(shingle_counts)

    def sets(self) -> TokenSets:
        """Return the distinct shingles of each text."""
        return TokenSets.of(self.hashes, self.offsets)


@dataclass(frozen=True)
class RarityOrder:
    """A global ordering that puts rare shingles first, which keeps boilerplate out of the prefixes.

    It is backed by two hashed frequency tables over the whole corpus, 2 MB in total. The shingle table only
    resolves counts above its collision noise; other shingles are ranked by the rarity of their words. A poor
    estimate slows the join but never loses a pair, because prefix filtering is correct under any ordering.
    """

    shingle_levels: np.ndarray
    word_levels: np.ndarray

    @classmethod
    def measure(cls, docs: DataFrame, width: int) -> RarityOrder:
        """Build the ordering from the shingle and word frequencies of the ``text`` column."""
        shingle_counts, word_counts = _count_shingles(docs, width)
        median, p84 = np.quantile(shingle_counts, [0.5, 0.84])
        excess = np.where(
            shingle_counts > median + 4 * (p84 - median) + 16,
            shingle_counts - median,
            1,
        )
        levels = np.log2(excess).clip(max=31), (3 * np.log2(word_counts + 1)).clip(
            max=127
        )
        return cls(*np.array(levels, np.uint8))

    def ranks(self, shingles: Shingles) -> TokenSets:
        """Map each text's shingles to their ranks in this ordering."""
        word_levels = self.word_levels[_counter_indices(shingles.words)]
        cumulative_levels = lengths_to_offsets(word_levels)
        mean_word_levels = (
            cumulative_levels[shingles.starts + shingles.width]
            - cumulative_levels[shingles.starts]
        ) // shingles.width
        shingle_levels = self.shingle_levels[_counter_indices(shingles.hashes)].astype(
            np.uint64
        )
        hash_bits = shingles.hashes >> (np.uint64(64) - _WORDS_SHIFT)
        return TokenSets.of(
            shingle_levels << _FREQUENCY_SHIFT
            | mean_word_levels.view(np.uint64) << _WORDS_SHIFT
            | hash_bits,
            shingles.offsets,
        )


def _count_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Return the hashed shingle and word count tables, counted per partition and tree-aggregated by slice."""
    schema = "slice long, branch long, counts binary"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _NUM_COUNTERS), np.int64)
        for texts in iter_slices(batch[0] for batch in batches):
            shingles = Shingles(texts, width)
            np.add.at(counts[0], _counter_indices(shingles.hashes), 1)
            np.add.at(counts[1], _counter_indices(shingles.words), 1)
        if counts.any():
            slices = build_binary_array(
                counts.ravel(), np.linspace(0, counts.size, _NUM_COUNTER_SLICES + 1)
            )
            branch = np.full(
                len(slices), TaskContext.get().partitionId() // _MERGE_FAN_IN
            )
            yield pa.record_batch(
                {"slice": np.arange(len(slices)), "branch": branch, "counts": slices}
            )

    def merge_counts(partials: pa.Table) -> pa.Table:
        return partials.slice(0, 1).set_column(
            2, "counts", pa.array([_counts_to_matrix(partials).sum(axis=0).tobytes()])
        )

    add_package_to_worker_path(docs.sparkSession)
    partial_counts = docs.select(text_or_empty()).mapInArrow(count_partition, schema)
    totals = (
        partial_counts.groupBy("slice", "branch")
        .applyInArrow(merge_counts, schema)
        .groupBy("slice")
        .applyInArrow(merge_counts, schema)
    )
    table = totals.toArrow().sort_by("slice")
    return (
        _counts_to_matrix(table).reshape(2, _NUM_COUNTERS)
        if len(table)
        else np.zeros((2, _NUM_COUNTERS), np.int64)
    )


def _counts_to_matrix(table: pa.Table) -> np.ndarray:
    return (
        to_byte_buffer(table["counts"].combine_chunks())[0]
        .view(np.int64)
        .reshape(len(table), -1)
    )


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_NUM_COUNTERS - 1)).view(np.int64)
