"""Elias-Fano encoding: stores n sorted integers below u in about 2 + log2(u / n) bits each, with random access."""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<QQQ")
_ONES_PER_SAMPLE = 64

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_POPCOUNT = _BYTE_TO_BITS.sum(axis=1).astype(np.int64)
_SELECT_IN_BYTE = np.argsort(1 - _BYTE_TO_BITS, axis=1, kind="stable")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of fewer than 2^30 unsigned 64-bit integers.

    The layout is a header, the select samples, the packed low bits of all values, and a bit vector with bit
    ``high + i`` set for the high part of value ``i``. The samples store the position of every 64th set bit.
    """
    values = np.asarray(values, np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("Elias-Fano coding needs ascending values")
    count = len(values)
    low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    low = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
    )[:, :low_width]
    set_positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
    high = np.zeros(set_positions[-1] + 1 if count else 0, bool)
    high[set_positions] = True
    low, high = (np.packbits(bits, bitorder="little") for bits in (low, high))
    return b"".join(
        (
            _HEADER.pack(count, low_width, len(high)),
            set_positions[::_ONES_PER_SAMPLE].astype("<u4"),
            low,
            high,
        )
    )


class EliasFano:
    """Zero-copy reader for an encoded sequence at the start of a buffer, such as a memory map."""

    def __init__(self, buffer: bytes | np.ndarray) -> None:
        self._count, self._width, high_bytes = _HEADER.unpack_from(buffer)
        sizes = [
            4 * -(-self._count // _ONES_PER_SAMPLE),
            -(-self._count * self._width // 8),
            high_bytes,
        ]
        self.nbytes = _HEADER.size + sum(sizes)
        body = np.frombuffer(buffer, np.uint8)[_HEADER.size : self.nbytes]
        samples, self._low, self._high = np.split(body, np.cumsum(sizes[:-1]))
        self._samples = samples.view("<u4")

    def __len__(self) -> int:
        return self._count

    def take(self, indices: np.ndarray | list[int]) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self._count)).any():
            raise IndexError(f"the sequence has {self._count} values")
        bit_offsets = indices[:, None] * self._width + np.arange(self._width)
        low = _BYTE_TO_BITS[self._low[bit_offsets >> 3], bit_offsets & 7] << np.arange(
            self._width, dtype=np.uint64
        )
        return (self._select(indices) - indices).astype(np.uint64) << np.uint64(
            self._width
        ) | low.sum(axis=1)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each rank, scanning byte by byte from the preceding sample."""
        sample_positions = self._samples[ranks // _ONES_PER_SAMPLE].astype(np.int64)
        byte_index = sample_positions >> 3
        to_skip = (
            ranks % _ONES_PER_SAMPLE
            + _BYTE_POPCOUNT[
                self._high[byte_index] & ((1 << (sample_positions & 7)) - 1)
            ]
        )
        active = np.arange(len(ranks))
        while len(
            active := active[
                to_skip[active] >= _BYTE_POPCOUNT[self._high[byte_index[active]]]
            ]
        ):
            to_skip[active] -= _BYTE_POPCOUNT[self._high[byte_index[active]]]
            byte_index[active] += 1
        return 8 * byte_index + _SELECT_IN_BYTE[self._high[byte_index], to_skip]
