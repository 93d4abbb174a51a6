"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on it.

A rolling hash selects trigger strings, and each trigger ends a phrase. A corpus suffix is a phrase
suffix followed by a parse suffix, so its position in the suffix array can be derived from the
suffix arrays of the dictionary and the parse.

Suffixes are compared only up to the minimum duplicate length; such a truncated suffix is called a
window. Equal windows have the same first trigger, so the suffix array can be partitioned by
trigger and each partition built independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from playtally.llm.arrays import run_start_mask
from playtally.llm.hashing import sliding_uint64_view, hash_spans
from playtally.llm.text import SLICE_BYTES, Texts

_ROLLING_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Phrases:
    """Phrases of a batch of texts. Each one's windows start at bytes `first` through `last`."""

    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray
    trigger: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Phrases":
        return Phrases(*(column[index] for column in vars(self).values()))


@dataclass(frozen=True)
class Parser:
    """Splits texts into phrases so that every window of `window` bytes contains a full trigger.

    A string is a trigger if its minimum rolling hash is at either end (a closed syncmer;
    Edgar, 2021). Unlike testing for a hash of 0 modulo p, this bounds phrase length for any input.
    """

    window: int

    @property
    def _hashed_bytes(self) -> int:
        return min(8, max(self.window // 3, 1))

    @property
    def gap(self) -> int:
        """The maximum distance between consecutive triggers."""
        return (self.window - self._hashed_bytes + 1) // 2

    @property
    def core(self) -> int:
        """The number of bytes, starting at a trigger, shared by all windows of its phrase."""
        return self.window - self.gap + 1

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        ngrams = sliding_uint64_view(data)[: len(data) - self._hashed_bytes + 1]
        multiplier = _ROLLING_MULTIPLIER << np.uint64(64 - 8 * self._hashed_bytes)
        minima = hashes = ((ngrams * multiplier) >> 32).astype(np.uint32)
        width = 1
        while width <= self.gap:
            step = min(width, self.gap + 1 - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return np.flatnonzero(
            (minima == hashes[: len(minima)]) | (minima == hashes[self.gap :])
        )

    def phrases(self, texts: Texts) -> Iterator[Phrases]:
        """Yield the phrases that contain a window start. Very long texts span several chunks."""
        for start in range(0, len(texts.data) - self.window + 1, SLICE_BYTES):
            end = start + SLICE_BYTES
            trigger = start + self._triggers(texts.data[start : end + self.window - 1])
            text_idx = texts.text_at(trigger)
            first = np.maximum(
                np.append(start, trigger[:-1] + 1), texts.offsets[text_idx]
            )
            last = np.minimum(
                np.minimum(trigger, end - 1), texts.offsets[text_idx + 1] - self.window
            )
            yield Phrases(text_idx, first, last, trigger)[first <= last]

    def trigger_digests(self, texts: Texts, phrases: Phrases) -> np.ndarray:
        """Hash the `core` bytes starting at each phrase's trigger."""
        return hash_spans(
            texts.data, phrases.trigger, np.full(len(phrases.trigger), self.core)
        )


def _as_matrix(strings: Texts, width: int, right_aligned: bool = False) -> np.ndarray:
    matrix = np.zeros((len(strings), width), np.uint8)
    columns = np.arange(width)[:: -1 if right_aligned else 1]
    matrix[columns < strings.sizes[:, None]] = strings.data
    return matrix


def _parse_suffix_array(
    group_ids: np.ndarray, tails: Texts, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parse suffix order and the longest common prefix (LCP) array of the tails.

    No phrase is a prefix of another, so byte order matches rank order. The LCP is -1 where a
    suffix starts with a different trigger than its predecessor.
    """
    rows, sizes = _as_matrix(tails, gap), tails.sizes
    order = np.lexsort([sizes, rows.view(f"S{gap}").ravel(), group_ids])
    rows, sizes = rows[order], sizes[order]
    mismatches = rows != np.roll(rows, 1, axis=0)
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(sizes, np.roll(sizes, 1)))
    return order, np.where(run_start_mask(group_ids[order]), -1, lcp)


def _dictionary_suffix_array(
    group_ids: np.ndarray, heads: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the order and ranks of the phrase suffixes starting 0, 1, ... bytes before the trigger.

    Each pass stably sorts the previous order by one more byte (LSD radix sort), so equal suffixes
    keep their input order.
    """
    order = np.arange(len(group_ids))
    ranks = group_ids
    yield order, ranks
    for length, byte_column in enumerate(np.ascontiguousarray(heads.T[::-1]), start=1):
        eligible = np.flatnonzero(sizes[order] >= length)
        sort_idx = eligible[np.argsort(byte_column[order[eligible]], kind="stable")]
        order = order[sort_idx]
        ranks = np.cumsum(run_start_mask(byte_column[order], ranks[sort_idx]))
        yield order, ranks


def unique_window_mask(
    group_ids: np.ndarray, heads: Texts, tails: Texts, gap: int
) -> np.ndarray:
    """Return a mask of unique windows, indexed by phrase and by byte offset before its trigger.

    For each phrase, `group_ids` identifies its trigger, `heads` holds its bytes before the
    trigger, and `tails` holds the bytes of the parse after the trigger's core.
    """
    parse_order, lcp = _parse_suffix_array(group_ids, tails, gap)
    tail_sizes = tails.sizes[parse_order]
    head_bytes = _as_matrix(heads, gap - 1, right_aligned=True)[parse_order]
    suffixes = _dictionary_suffix_array(
        group_ids[parse_order], head_bytes, heads.sizes[parse_order]
    )

    mask = np.zeros((gap, len(group_ids)), bool)
    for offset, (order, ranks) in enumerate(suffixes):
        # Sorting by (phrase suffix, parse suffix) sorts corpus suffixes: duplicates are adjacent.
        min_tail_size = gap - 1 - offset
        is_run_start = run_start_mask(ranks, np.cumsum(lcp < min_tail_size)[order])
        is_unique = (
            is_run_start
            & np.roll(is_run_start, -1)
            & (tail_sizes[order] >= min_tail_size)
        )
        mask[offset, parse_order[order]] = is_unique
    return mask.T
