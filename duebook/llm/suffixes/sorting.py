"""Sort the suffixes of one bucket and use their order to find duplicate windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from duebook.llm.arrays import to_byte_buffer, lengths_to_offsets, concat_ranges


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically (Bentley and Sedgewick, 1997).

    Each partition is split three ways on one column, and only the rows equal to the pivot advance to the next
    column, so a long common prefix is read once. All partitions at the same recursion depth are split together.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    starts = np.array([0])
    sizes = np.array([len(keys)])
    columns = np.array([0])
    while (unsorted := (sizes > 1) & (columns < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        columns = columns[unsorted]
        positions = concat_ranges(starts, sizes)
        rows = order[positions]
        values = keys[rows, np.repeat(columns, sizes)]
        pivots = np.repeat(keys[order[starts + rng.integers(sizes)], columns], sizes)
        partition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (values >= pivots)
            + (values > pivots)
        )
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        columns = (columns[:, None] + [0, 1, 0]).ravel()
    return order


class _SortedStrings:
    """Sort ranks and longest common prefix (LCP) array for the ``width``-byte strings at ``starts``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, width: int) -> None:
        width = max(8, -(-width // 8) * 8)
        strings = sliding_window_view(
            np.append(data, np.zeros(width, np.uint8)), width
        )[starts]
        order = multikey_quicksort(strings.view(">u8").astype(np.uint64))
        mismatches = np.diff(strings[order], axis=0) != 0
        self._common = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), width
        )
        self._ranks = np.argsort(order)

    def classes(self, indices: np.ndarray, length: int) -> np.ndarray:
        """Return a class id for each string in ``indices``, shared by strings with the same ``length``-byte prefix."""
        return lengths_to_offsets(self._common < length)[self._ranks[indices]]


def classify_windows(
    segments: pa.Array, anchors: np.ndarray, window_counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two segment-by-window masks: duplicates within the bucket, and one representative per distinct window.

    Two windows are equal if they have the same anchor offset, their suffixes match up to the window's end,
    and the bytes before their anchors, read backwards, match up to its start. Bytes outside a segment affect
    the sort order, but are never part of a queried prefix.
    """
    data, offsets = to_byte_buffer(segments)
    anchor_positions = offsets[:-1] + anchors
    max_anchor_offset = int(anchors.max())
    forward = _SortedStrings(data, anchor_positions, length)
    backward = _SortedStrings(
        data[::-1], len(data) - anchor_positions, max_anchor_offset
    )

    is_duplicate, is_representative = np.zeros(
        (2, len(anchors), window_counts.max()), bool
    )
    for anchor_offset in range(max_anchor_offset + 1):
        rows = np.flatnonzero(
            (anchor_offset <= anchors) & (anchor_offset > anchors - window_counts)
        )
        class_ids = forward.classes(rows, length - anchor_offset) * len(
            anchors
        ) + backward.classes(rows, anchor_offset)
        order = np.argsort(class_ids)
        rows = rows[order]
        is_boundary = np.diff(class_ids[order], prepend=-1, append=-1) != 0
        is_duplicate[rows, anchors[rows] - anchor_offset] = ~(
            is_boundary[:-1] & is_boundary[1:]
        )
        is_representative[rows, anchors[rows] - anchor_offset] = is_boundary[:-1]
    return is_duplicate, is_representative


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start column and length of each run of true values in the rows of a boolean matrix."""
    rows, boundaries = np.nonzero(np.diff(mask, axis=1, prepend=False, append=False))
    return rows[::2], boundaries[::2], boundaries[1::2] - boundaries[::2]
