"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The corpus and the benchmark are both fingerprinted with the minimum k-gram hash of each sliding window of
words. Identical windows select the same k-gram, so joining on fingerprints finds every shared span at least
one window long. Each seed match is then extended word by word in both directions and kept if it covers a
full window.

The corpus is scanned once and its text is never shuffled. A size-bounded bitmap of benchmark fingerprints
filters out nearly all non-matching fingerprints before the join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    zip_with,
)

from duebook.llm.arrays import build_list_array, lengths_to_offsets, concat_ranges
from duebook.llm.frames import (
    with_arrow_text_columns,
    temp_column_name,
    row_key,
    staged,
)
from duebook.llm.spans import assign_run_ids
from duebook.llm.words import (
    ALPHANUMERIC_WORD_TABLE,
    HashedWords,
    hash_ngrams,
    hash_words,
)
from duebook.operators.joins import broadcast_if_small, lookup

# A seed is a fingerprint with its window length and the hashes of the surrounding words, nearest first.
_SEED_SCHEMA = "length: int, fingerprint: long, place: int, gram: int, before: array<long>, after: array<long>"
_SEEDED_TEXT_SCHEMA = f"n_words long, seeds array<struct<{_SEED_SCHEMA}>>"

_POSITION_BITS = np.uint64(16)
_BITS_PER_FINGERPRINT = 1024
_MAX_BITMAP_BITS = 1 << 28


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    gram: int = 7,
    percent: int = 5,
) -> DataFrame:
    """Measure how much of each document's ``text`` overlaps with the ``benchmark`` items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are compared by
    64-bit hash. A window is ``window`` consecutive words of an item, or the whole item if it is shorter.
    ``gram``, the k-gram size, only affects performance. The output columns are:

    - ``doc_id`` and ``n_words``;
    - ``n_hit``: the number of words covered by any matching window;
    - ``spans``: the contiguous runs of matched words, as word offsets;
    - ``item_ids``: the sorted distinct ids of the matching benchmark items;
    - ``contaminated``: true if at least one word, and at least ``percent`` percent of all words, matched.

    Null and empty texts have no words, in both inputs. Rows with null or duplicate ids are each evaluated on
    their own text. An item with a null id still produces matches but is omitted from ``item_ids``.
    """
    return _measure_contamination(docs, benchmark, window, gram, percent).drop("key")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    gram: int = 7,
    percent: int = 5,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated. Other rows are unchanged."""
    key_col = temp_column_name()
    contaminated_df = (
        _measure_contamination(docs, benchmark, window, gram, percent)
        .filter("contaminated")
        .select(col("key").alias(key_col))
    )
    return docs.join(
        broadcast_if_small(staged(contaminated_df.distinct())),
        row_key() == col(key_col),
        "left_anti",
    )


def _measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int, percent: int
) -> DataFrame:
    if not 1 <= gram <= window < 1 << int(_POSITION_BITS):
        raise ValueError(
            "the window must be at least as long as the k-grams, and shorter than 65,536 words"
        )
    benchmark_seeds_df = staged(_extract_benchmark_seeds(benchmark, window, gram))
    corpus_df = staged(_extract_document_seeds(docs, benchmark_seeds_df, gram))

    doc_seeds_df = corpus_df.select("key", inline("seeds")).distinct()
    matches_df = lookup(
        doc_seeds_df, benchmark_seeds_df, ["length", "fingerprint"], "inner"
    ).select(
        "key",
        "item_id",
        "length",
        (col("place") - _common_prefix_length("before", "item_before")).alias("start"),
        (
            col("place") + col("gram") + _common_prefix_length("after", "item_after")
        ).alias("end"),
    )
    matches_by_run = assign_run_ids(matches_df.filter("end - start >= length")).groupBy(
        "key", "run"
    )
    span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    spans_by_doc = matches_by_run.agg(
        span.alias("span"), collect_set("item_id").alias("item_ids")
    ).groupBy("key")
    overlap_df = spans_by_doc.agg(
        F.sum(col("span.end") - col("span.start")).alias("n_hit"),
        sort_array(collect_list("span")).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )
    n_hit = coalesce("n_hit", lit(0))
    return lookup(corpus_df.drop("seeds"), overlap_df, "key").select(
        "key",
        "key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
        ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias("contaminated"),
    )


def _extract_benchmark_seeds(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    def winnow_batches(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        for texts in batches:
            words = hash_words(texts, ALPHANUMERIC_WORD_TABLE)
            window_lengths = np.minimum(words.counts, window)
            seed_chunks = []
            for length in {window, *window_lengths.tolist()} - {0}:
                positions, fingerprints = _winnow(words, length, gram)
                mask = window_lengths[_find_text_indices(words, positions)] == length
                seed_chunks.append(
                    _build_seeds(
                        words, length, gram, positions[mask], fingerprints[mask]
                    )
                )
            yield words.counts, _group_seeds_by_text(words, seed_chunks)

    seeds_df = with_arrow_text_columns(
        benchmark.select("item_id", "text"), winnow_batches, _SEEDED_TEXT_SCHEMA
    ).select("item_id", inline("seeds"))
    return seeds_df.selectExpr(
        "item_id",
        "length",
        "fingerprint",
        "before AS item_before",
        "after AS item_after",
    ).distinct()


def _extract_document_seeds(
    docs: DataFrame, benchmark_seeds_df: DataFrame, gram: int
) -> DataFrame:
    """Extract each document's seeds that pass the bitmap filter, for every window length in the benchmark."""
    counts_by_length = dict(benchmark_seeds_df.groupBy("length").count().collect())
    bitmap_broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_fingerprint_bitmap(benchmark_seeds_df, sum(counts_by_length.values()))
    )
    window_lengths = sorted(counts_by_length) or [gram]

    def winnow_batches(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        bitmap = bitmap_broadcast.value
        for texts in batches:
            words = hash_words(texts, ALPHANUMERIC_WORD_TABLE)
            seed_chunks = []
            for length in window_lengths:
                positions, fingerprints = _winnow(words, length, gram)
                bit_indices = fingerprints % (64 * len(bitmap))
                mask = (bitmap[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
                seed_chunks.append(
                    _build_seeds(
                        words, length, gram, positions[mask], fingerprints[mask]
                    )
                )
            yield words.counts, _group_seeds_by_text(words, seed_chunks)

    return with_arrow_text_columns(
        docs.select(row_key().alias("key"), "text"), winnow_batches, _SEEDED_TEXT_SCHEMA
    ).drop("text")


def _build_fingerprint_bitmap(seeds_df: DataFrame, num_fingerprints: int) -> np.ndarray:
    """Build a bitmap filter over the fingerprints, capped at 32 MB. False positives only add rows to the join."""
    bitmap = np.zeros(
        min(max(num_fingerprints, 1) * _BITS_PER_FINGERPRINT, _MAX_BITMAP_BITS) // 64,
        np.int64,
    )
    bits_df = seeds_df.select(pmod("fingerprint", lit(64 * len(bitmap))).alias("bit"))
    nonzero_blocks = (
        bits_df.groupBy(expr("bit div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitmap[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return bitmap


def _winnow(
    words: HashedWords, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the minimum k-gram in each ``length``-word window, taking the leftmost on ties."""
    gram_hashes = hash_ngrams(words.hashes, min(gram, length))
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - length + 1, 0)
    )
    num_windows = max(len(words.hashes) - length + 1, 0)
    # Pack the offset within the window into the low bits, so the minimum also gives the argmin.
    sort_keys = gram_hashes >> _POSITION_BITS << _POSITION_BITS
    min_keys = sort_keys[:num_windows].copy()
    for offset in range(1, length - gram + 1):
        np.minimum(
            min_keys,
            sort_keys[offset : offset + num_windows] | np.uint64(offset),
            out=min_keys,
        )
    positions = window_starts + min_keys[window_starts].astype(np.uint16)
    positions = positions[np.diff(positions, prepend=-1) != 0]
    return positions, gram_hashes[positions].view(np.int64)


def _build_seeds(
    words: HashedWords,
    length: int,
    gram: int,
    positions: np.ndarray,
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, pa.Array]:
    """Return each fingerprint's text index and seed struct, with all context words an enclosing window can cover."""
    gram = min(gram, length)
    text_indices = _find_text_indices(words, positions)
    hashes = words.hashes.view(np.int64)
    local_positions = positions - words.offsets[text_indices]
    num_before = np.minimum(local_positions, length - gram)
    num_after = np.minimum(
        words.offsets[text_indices + 1] - positions - gram, length - gram
    )
    fields = {
        "length": np.full(len(positions), length, np.int32),
        "fingerprint": fingerprints,
        "place": local_positions.astype(np.int32),
        "gram": np.full(len(positions), gram, np.int32),
        "before": build_list_array(
            hashes[-concat_ranges(1 - positions, num_before)],
            lengths_to_offsets(num_before),
        ),
        "after": build_list_array(
            hashes[concat_ranges(positions + gram, num_after)],
            lengths_to_offsets(num_after),
        ),
    }
    return text_indices, pa.record_batch(fields).to_struct_array()


def _group_seeds_by_text(
    words: HashedWords, seed_chunks: Sequence[tuple[np.ndarray, pa.Array]]
) -> pa.Array:
    text_indices = np.concatenate([indices for indices, _ in seed_chunks])
    seeds = pa.concat_arrays([seeds for _, seeds in seed_chunks]).take(
        np.argsort(text_indices, kind="stable")
    )
    return build_list_array(
        seeds,
        lengths_to_offsets(np.bincount(text_indices, minlength=len(words.counts))),
    )


def _find_text_indices(words: HashedWords, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.offsets, positions, "right") - 1


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = zip_with(left_col, right_col, lambda x, y: coalesce(x == y, lit(False)))
    return array_position(array_append(is_equal, False), False) - 1
