"""Prefix filtering and Jaccard verification within a tile, a bounded group of candidate texts."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa

from duebook.llm.arrays import lengths_to_offsets, concat_ranges
from duebook.llm.jaccard.shingles import RarityOrder, TokenSets, Shingles, Similarity

LINK_SCHEMA = "hub long, a long, b long, jaccard double, reaches_hub boolean"


class _OverlapCounter:
    """Computes intersection sizes between a probe set and candidate sets. All sets must be non-empty."""

    def __init__(self, sets: TokenSets) -> None:
        unique_tokens, self._tokens = np.unique(sets.tokens, return_inverse=True)
        self._offsets = sets.offsets
        self._sizes = sets.sizes
        self._marked = np.zeros(len(unique_tokens), bool)

    def count(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_tokens = self._tokens[self._offsets[probe] : self._offsets[probe + 1]]
        sizes = self._sizes[candidates]
        self._marked[probe_tokens] = True
        is_shared = self._marked[
            self._tokens[concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._marked[probe_tokens] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )


class _SimilarityMatcher:
    """Finds the texts in a batch that are similar to a probe text from the same batch."""

    def __init__(
        self, texts: pa.Array, similarity: Similarity, order: RarityOrder
    ) -> None:
        shingles = Shingles(texts, similarity.words)
        sets = shingles.sets()
        lengths = similarity.prefix_lengths(sets.sizes)
        sets_per_ordering = chain(
            [order.ranks(shingles)], map(sets.reordered, range(1, similarity.orders))
        )
        self._filters = [
            _OverlapCounter(ordered_sets.prefixes(lengths))
            for ordered_sets in sets_per_ordering
        ]
        self._whole = _OverlapCounter(sets)
        self._sizes = sets.sizes
        self._above, self._below = similarity.ratio

    def similar(
        self, probe: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidates`` that meet the threshold, and their Jaccard similarity to ``probe``."""
        probe_size = self._sizes[probe]
        candidate_sizes = self._sizes[candidates]
        candidates = candidates[
            np.minimum(probe_size, candidate_sizes) * self._below
            >= np.maximum(probe_size, candidate_sizes) * self._above
        ]
        for prefix_filter in self._filters:
            if len(candidates):
                candidates = candidates[prefix_filter.count(probe, candidates) > 0]
        if not len(candidates):
            return candidates, np.empty(0)
        intersection = self._whole.count(probe, candidates)
        union = probe_size + self._sizes[candidates] - intersection
        is_match = intersection * self._below >= union * self._above
        return candidates[is_match], (intersection / union)[is_match]


def find_tile_links(
    tile: pa.Table, similarity: Similarity, order: RarityOrder, every_link: bool
) -> pa.Table:
    """Return the similarity edges between a tile's two blocks, or within its only block.

    Unless ``every_link`` is set, texts that are already connected are not compared, so the result is a spanning
    forest and a near-duplicate cluster takes linear time. Texts flagged ``at_hub`` start in the same component.
    """
    tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
    ids, blocks, at_hub = (
        tile[name].to_numpy() for name in ("doc_id", "block", "at_hub")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    matcher = _SimilarityMatcher(tile["text"].combine_chunks(), similarity, order)
    components = np.where(at_hub, -1, np.arange(len(ids)))
    high_block_rows = np.flatnonzero(blocks == high)

    left_rows, right_rows, scores = [], [], []
    for probe in np.flatnonzero(blocks == low).tolist():
        candidates = high_block_rows[
            (high_block_rows > probe)
            & (components[high_block_rows] != components[probe])
        ]
        matches, jaccard = matcher.similar(probe, candidates)
        if len(matches) and not every_link:
            components_to_merge, first_indices = np.unique(
                components[matches], return_index=True
            )
            matches = matches[first_indices]
            jaccard = jaccard[first_indices]
            components_to_merge = np.append(components_to_merge, components[probe])
            components[np.isin(components, components_to_merge)] = (
                components_to_merge.min()
            )
        left_rows += [probe] * len(matches)
        right_rows += matches.tolist()
        scores += jaccard.tolist()
    return pa.table(
        {
            "hub": np.full(len(left_rows), tile["hub"][0].as_py()),
            "a": np.minimum(ids[left_rows], ids[right_rows]),
            "b": np.maximum(ids[left_rows], ids[right_rows]),
            "jaccard": np.array(scores, float),
            "reaches_hub": components[left_rows] < 0,
        }
    )
