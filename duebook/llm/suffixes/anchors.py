"""Select the sparse set of suffixes to sort, using minimizers.

Each window (a substring of the match length) has an *anchor*: the position with the minimum hash among those
where a full *lead* (a fixed-length suffix prefix) fits inside the window. The anchor depends only on the
window's bytes, so equal windows have the same anchor offset and their anchor suffixes have the same lead.
Consecutive windows usually share an anchor and form one *segment*.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from duebook.llm.arrays import (
    sliding_uint64_view,
    mask_low_bytes,
    to_byte_buffer,
    build_list_array,
)
from duebook.llm.words import GOLDEN_RATIO_64, hash_spans

SEGMENT_SCHEMA = "lead_hash: long, start: int, windows: int, anchor: int, copies: int"
"""A run of ``windows`` windows beginning at byte ``start``, with their anchor at ``start + anchor``.

Periodic text produces consecutive identical segments. Only the first is emitted, with the count in ``copies``.
"""

_CHUNK_SIZE = 1 << 15


def find_segments(texts: pa.Array, length: int, lead_bytes: int) -> pa.Array:
    """Split each text into segments that cover each of its ``length``-byte windows exactly once."""
    data, offsets = to_byte_buffer(texts)
    uint64_view = sliding_uint64_view(data)
    anchors = _anchor_offsets(
        uint64_view,
        max(len(data) - length + 1, 0),
        length - lead_bytes + 1,
        min(lead_bytes, 8),
    )
    stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])

    is_boundary = np.zeros(len(data) + 1, bool)
    np.not_equal(anchors[1:] + 1, anchors[:-1], out=is_boundary[1 : len(anchors)])
    is_boundary[offsets] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    text_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    within_text = boundaries[:-1] < stops[text_ids]
    starts = boundaries[:-1][within_text]
    window_counts = np.diff(boundaries)[within_text]
    text_ids = text_ids[within_text]

    first_indices = np.flatnonzero(
        ~_equals_previous_segment(uint64_view, starts, window_counts, text_ids, length)
    )
    copies = np.diff(first_indices, append=len(starts))
    starts = starts[first_indices]
    window_counts = window_counts[first_indices]
    text_ids = text_ids[first_indices]
    int_fields = {
        "start": starts - offsets[text_ids],
        "windows": window_counts,
        "anchor": anchors[starts],
        "copies": copies,
    }
    lead_hashes = hash_spans(
        uint64_view, starts + anchors[starts], np.full(len(starts), lead_bytes)
    ).view(np.int64)
    fields = {"lead_hash": lead_hashes} | {
        name: values.astype(np.int32) for name, values in int_fields.items()
    }
    return build_list_array(
        pa.record_batch(fields).to_struct_array(), np.searchsorted(starts, offsets)
    )


def _anchor_offsets(
    uint64_view: np.ndarray, n_windows: int, n_candidates: int, hashed_bytes: int
) -> np.ndarray:
    """Return each window's offset to the minimum hash among its first ``n_candidates`` positions, leftmost on ties."""
    offsets = np.empty(n_windows, np.uint16)
    positions = np.arange(_CHUNK_SIZE + n_candidates, dtype=np.uint32)
    multiplier = GOLDEN_RATIO_64 << np.uint64(64 - 8 * hashed_bytes)
    for start in range(0, n_windows, _CHUNK_SIZE):
        size = min(_CHUNK_SIZE, n_windows - start)
        hashes = (
            uint64_view[start : start + size + n_candidates - 1] * multiplier
        ).view("<u4")[1::2]
        # Pack the position into the low bits so that the minimum also gives the argmin.
        minima = hashes & np.uint32(0xFFFF0000) | positions[: len(hashes)]
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        offsets[start : start + size] = minima - positions[:size]
    return offsets


def _equals_previous_segment(
    uint64_view: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    text_ids: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return whether each segment is byte-identical to the previous segment of the same text."""
    is_duplicate = np.zeros(len(starts), bool)
    candidates = 1 + np.flatnonzero(
        (window_counts[1:] == window_counts[:-1]) & (text_ids[1:] == text_ids[:-1])
    )
    offset = 0
    while len(candidates):
        remaining = window_counts[candidates] + length - 1 - offset
        equal = (
            mask_low_bytes(
                uint64_view[starts[candidates] + offset]
                ^ uint64_view[starts[candidates - 1] + offset],
                remaining,
            )
            == 0
        )
        is_duplicate[candidates[equal & (remaining <= 8)]] = True
        candidates = candidates[equal & (remaining > 8)]
        offset = offset + 8
    return is_duplicate
