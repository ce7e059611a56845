"""Batch encoding that tokenizes each distinct word only once.

A tokenizer encodes each pre-token independently, so texts can be split into chunks at guaranteed pre-token
boundaries, and the token ids of each chunk can be cached.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from duebook.llm.arrays import build_binary_array, to_byte_buffer

TOKEN_ID_DTYPE = np.dtype("<u4")

ASCII_LETTERS = list(string.ascii_letters.encode())
# Exclude the apostrophe: it can start a contraction such as 's, so it is not always a safe split point.
ASCII_PUNCTUATION = list(string.punctuation.replace("'", "").encode())

_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_BYTES = 40


class ChunkedEncoder:
    """Caching text encoder around ``encode_fn``, which returns the packed token ids of each chunk in a list.

    ``can_split[a, b]`` is true if a text may be split between bytes ``a`` and ``b``. Texts are never split
    inside any of the ``special_tokens``.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], list[bytes]],
        can_split: np.ndarray,
        special_tokens: Iterable[str],
    ) -> None:
        can_split = can_split.copy()
        for token in special_tokens:
            for pair in pairwise(token.encode()):
                can_split[pair] = False
        self._cuts = can_split.T.ravel()
        self._encode = encode_fn
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(data)] = self._cuts[
            np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))
        ]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = build_binary_array(data, chunk_offsets).dictionary_encode()
        encoded = pa.array(
            self._ids_of(chunks.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        ids, id_offsets = to_byte_buffer(encoded.take(chunks.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(chunk_offsets, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, chunks: list[bytes]) -> list[bytes]:
        cache = self._known
        # Evict the newest entries first, since frequent words tend to be cached early.
        while len(cache) > _MAX_CACHED_CHUNKS:
            cache.popitem()
        chunk_ids = list(map(cache.get, chunks))
        cache_misses = [i for i, ids in enumerate(chunk_ids) if ids is None]
        encoded = self._encode(
            [chunks[i].decode(errors="replace") for i in cache_misses]
        )
        for i, ids in zip(cache_misses, encoded, strict=True):
            chunk_ids[i] = ids
            if len(chunks[i]) <= _MAX_CACHED_CHUNK_BYTES:
                cache[chunks[i]] = ids
        return chunk_ids
