"""Elias-Fano encoding of sorted integers (Elias, 1974; Fano, 1971).

Uses about 2 + log2(universe / size) bits per value. The low bits are bit-packed. The high bits are
unary-coded: the value at index i sets bit `high + i`, so each zero terminates a bucket of values
with the same high bits.
"""

from functools import cached_property

import numpy as np

_HEADER_BYTES = 16


def encode(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty, non-decreasing sequence of non-negative integers as bytes."""
    size, max_value = len(values), int(values[-1])
    low_bits = max((max_value // size).bit_length() - 1, 0)
    value_bytes = (
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : low_bits // 8 + 1]
    )
    low = np.unpackbits(value_bytes.ravel(), bitorder="little").reshape(size, -1)[
        :, :low_bits
    ]
    high = np.zeros(size + (max_value >> low_bits) + 2, bool)
    high[(values >> low_bits) + np.arange(size)] = True
    return np.concatenate(
        [
            np.array([size, low_bits], "<i8").view(np.uint8),
            np.packbits(low.ravel(), bitorder="little"),
            np.zeros(8, np.uint8),
            np.packbits(high, bitorder="little"),
        ]
    )


class EliasFano:
    """Zero-copy reader for an encoded sequence. Only the high-bits index is built in memory."""

    def __init__(self, encoded: np.ndarray):
        self.size, self._low_bits = np.frombuffer(encoded, "<i8", 2).tolist()
        low_bytes = -(-self.size * self._low_bits // 8)
        self._low = np.ndarray(
            low_bytes + 1, "<i8", encoded, _HEADER_BYTES, strides=(1,)
        )
        self._high = encoded[_HEADER_BYTES + low_bytes + 8 :]

    def _others_before_each(self, bit: int) -> np.ndarray:
        positions = np.flatnonzero(np.unpackbits(self._high, bitorder="little") == bit)
        return (positions - np.arange(len(positions))).astype(np.uint32)

    @cached_property
    def _high_parts(self) -> np.ndarray:
        return self._others_before_each(1)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        return np.insert(self._others_before_each(0), 0, 0)

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._low_bits
        return (self._low[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self._low_bits) - 1
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high = self._high_parts[indices].astype(np.int64)
        return (high << self._low_bits) | self._low_parts(indices)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or `size` if there is none."""
        buckets = np.minimum(targets >> self._low_bits, len(self._bucket_starts) - 2)
        indices = self._bucket_starts[buckets].astype(np.int64)
        count = self._bucket_starts[buckets + 1] - indices
        # Binary search each bucket's low bits. Sort longest first so active searches form a prefix.
        steps = np.frexp(count)[1].astype(np.int8)
        order = np.argsort(-steps, kind="stable")
        first = indices[order]
        count = count[order]
        low = targets[order] & ((1 << self._low_bits) - 1)
        for num_active in np.cumsum(np.bincount(steps)[:0:-1])[::-1]:
            count, low = count[:num_active], low[:num_active]
            half = count >> 1
            middle = np.minimum(first[:num_active] + half, self.size - 1)
            is_below_target = (self._low_parts(middle) < low) & (count > 0)
            first[:num_active] += is_below_target * (half + 1)
            count = (count - is_below_target) >> 1
        indices[order] = first
        return indices
