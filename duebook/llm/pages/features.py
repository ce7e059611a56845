"""Per-block feature vectors for the labeller: tag path, hashed word and page layout features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from duebook.llm.arrays import lengths_to_offsets
from duebook.llm.pages.blocks import FEATURE_BITS, Block
from duebook.llm.words import ALPHANUMERIC_WORD_TABLE, hash_words

_WORD_BUCKETS = 64
_SENTENCE_ENDS = ".!?…。"
_BLOCKS_PER_SLICE = 4096


def build_block_features(pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
    """Return a feature matrix for each page, with one row per block."""
    return np.split(
        np.concatenate(list(iter_feature_batches(pages))), _page_offsets(pages)[1:-1]
    )


def iter_feature_batches(pages: Sequence[Sequence[Block]]) -> Iterator[np.ndarray]:
    """Yield the feature rows of all pages in order, in batches, since a row takes far more memory than a short block."""
    blocks = [block for page in pages for block in page]
    layout = _layout(blocks, _page_offsets(pages))
    for start in range(0, max(len(blocks), 1), _BLOCKS_PER_SLICE):
        batch = slice(start, start + _BLOCKS_PER_SLICE)
        yield np.hstack(
            [
                _tag_path_features(blocks[batch]),
                _hashed_word_features(blocks[batch]),
                layout[batch],
            ],
            dtype=np.float32,
        )


def _page_offsets(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    return lengths_to_offsets(np.array([len(page) for page in pages]))


def _tag_path_features(blocks: Sequence[Block]) -> np.ndarray:
    """Multi-hot encode the tags and hints of each block's full path, own element and parent element."""
    bitmasks = np.array(
        [(b.path, b.element.marks, b.element.parent.marks) for b in blocks], "<u8"
    ).reshape(-1, 3, 1)
    bits = np.unpackbits(
        bitmasks.view(np.uint8), axis=2, count=len(FEATURE_BITS), bitorder="little"
    )
    return bits.reshape(len(blocks), 3 * len(FEATURE_BITS))


def _hashed_word_features(blocks: Sequence[Block]) -> np.ndarray:
    """Return the fraction of each block's words that falls in each hash bucket."""
    words = hash_words(
        pa.array([block.text for block in blocks], pa.large_string()),
        ALPHANUMERIC_WORD_TABLE,
    )
    flat_indices = np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, words.counts) + (
        words.hashes % _WORD_BUCKETS
    ).astype(int)
    counts = np.bincount(flat_indices, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    return counts.astype(np.float32) / (words.counts[:, None] + 1).astype(np.float32)


def _layout(blocks: Sequence[Block], offsets: np.ndarray) -> np.ndarray:
    """Compute length, link density, fractions of page text around and before each block, and DOM depth changes."""
    block_stats = (
        (
            len(block.text),
            block.linked,
            block.text[-1] in _SENTENCE_ENDS,
            block.element.depth,
            block.shared_depth,
            block.element.parent.chars,
            block.element.parent.parent.chars,
        )
        for block in blocks
    )
    (
        chars,
        link_density,
        is_sentence,
        depth,
        shared_depth,
        parent_chars,
        grandparent_chars,
    ) = np.fromiter(block_stats, (float, 7)).T
    # The first block of a page has a shared depth of 0, so features do not leak across page boundaries.
    prev_depth = np.append(0, depth)
    prev_depth[offsets] = 0
    depth_deltas = (
        prev_depth[:-1] - shared_depth,
        depth - shared_depth,
        depth - np.roll(shared_depth, -1),
    )

    non_link_chars = np.round(chars * (1 - link_density))
    cumulative_chars = lengths_to_offsets(non_link_chars)
    block_counts = np.diff(offsets)
    page_chars = np.repeat(np.diff(cumulative_chars[offsets]), block_counts) + 1
    preceding_chars = cumulative_chars[:-1] - np.repeat(
        cumulative_chars[offsets[:-1]], block_counts
    )
    fractions = (
        count / page_chars
        for count in (non_link_chars, parent_chars, grandparent_chars, preceding_chars)
    )
    depth_flags = (
        delta >= threshold for delta in depth_deltas for threshold in (1, 2, 3)
    )
    return np.column_stack(
        [
            np.log(chars).clip(max=7) / 3 - 1,
            link_density,
            is_sentence,
            *fractions,
            *depth_flags,
        ]
    )
