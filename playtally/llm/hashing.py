"""Vectorised 64-bit hash functions that are deterministic across machines and runs."""

import numpy as np
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Longer spans are rare, and cheaper to hash individually than in vectorised 8-byte chunks.
_MAX_VECTORISED_SPAN_BYTES = 512


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return mix64(first * _ODD_MULTIPLIER + second)


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Generate `count` reproducible pseudorandom 64-bit values from `seed`."""
    return combine(
        np.arange(1, count + 1, dtype=np.uint64), mix64(np.array([seed], np.uint64))
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash `data[start:start + size]` for each span."""
    words = sliding_uint64_view(data)
    hashes = combine(
        sizes.astype(np.uint64), words[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    )
    pending = np.flatnonzero((sizes > 8) & (sizes <= _MAX_VECTORISED_SPAN_BYTES))
    offset = 8
    while len(pending):
        remaining_bytes = sizes[pending] - offset
        chunk = (
            words[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = combine(hashes[pending], chunk)
        pending = pending[remaining_bytes > 8]
        offset = offset + 8
    for span in np.flatnonzero(sizes > _MAX_VECTORISED_SPAN_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + sizes[span]]
        )
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of `n` consecutive hashes."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, n):
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes += hashes[offset : offset + count]
    return mix64(ngram_hashes)
