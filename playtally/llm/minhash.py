"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit for each MinHash sample. Samples shared by two sets cancel in the XOR
of their sketches, so its population count measures only their difference. At high similarities, a
64-byte sketch is therefore about as precise as the full MinHash signature.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from playtally.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    element_row_indices,
    run_start_mask,
)
from playtally.llm.hashing import combine, hash_ngrams, mix64, random_uint64
from playtally.llm.text import tokenize_whitespace

SKETCH_BITS = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and false negative rate for near-duplicate detection.

    A pair exactly at `threshold` shares no band with probability below `miss_chance`, and is about
    as unlikely to be rejected by the sketch filter. More similar pairs are missed far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self):
        if not 0.5 <= self.threshold < 1:
            raise ValueError("The threshold must be at least 0.5 and below 1.")

    @property
    def bands(self) -> int:
        """The minimum number of bands that keeps the false negative rate within `miss_chance`."""
        return math.ceil(math.log(self.miss_chance, 1 - self.threshold**self.band_rows))

    @property
    def samples(self) -> int:
        """The number of MinHash samples."""
        return self.bands * self.band_rows

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator, for exact comparisons."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for an exact comparison."""
        odd_fraction = (
            1 - math.exp(-4 * self.samples * (1 - self.threshold) / SKETCH_BITS)
        ) / 2
        sketch_variance = (
            SKETCH_BITS
            * odd_fraction
            * (1 - odd_fraction)
            / (2 - 4 * odd_fraction) ** 2
        )
        sampling_variance = self.samples * self.threshold * (1 - self.threshold)
        z_score = math.sqrt(-2 * math.log(self.miss_chance))
        return (
            self.threshold
            - z_score * math.sqrt(sampling_variance + sketch_variance) / self.samples
        )

    def estimate(self, sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Estimate a set's Jaccard similarity to other sets from sketches packed as 64-bit words."""
        odd_fraction = (
            np.bitwise_count(other_sketches ^ sketch).sum(axis=1) / SKETCH_BITS
        )
        return 1 + SKETCH_BITS / (4 * self.samples) * np.log(
            np.maximum(1 - 2 * odd_fraction, 1e-9)
        )


def shingle_sets(column: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, plus per-text offsets.

    A non-blank text with fewer than `shingle_words` words produces one shingle of all its words.
    """
    words = tokenize_whitespace(column)
    padded_offsets = sizes_to_offsets(words.counts + shingle_words - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = hash_ngrams(padded, shingle_words)[
        concat_ranges(padded_offsets[:-1], counts)
    ]
    for start, end in pairwise(sizes_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    distinct_indices = np.flatnonzero(
        run_start_mask(shingles, element_row_indices(counts))
    )
    return shingles[distinct_indices], np.searchsorted(
        distinct_indices, sizes_to_offsets(counts)
    )


def minhash_samples(
    shingles: np.ndarray, starts: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute each set's signature by hashing its minimum per permutation. Sets must be non-empty."""
    members = (shingles >> 32).astype(np.uint32)
    min_hashes = np.zeros((n_samples, len(starts)), np.uint64)
    for sample, multiplier in enumerate(
        random_uint64(n_samples, seed=0).astype(np.uint32) | 1
    ):
        min_hashes[sample] = np.minimum.reduceat(members * multiplier, starts)
    return mix64(min_hashes.T + (np.arange(n_samples, dtype=np.uint64) << 32))


def band_keys(samples: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each band of `band_rows` samples into an LSH bucket key."""
    keys = samples[:, ::band_rows]
    for row in range(1, band_rows):
        keys = combine(keys, samples[:, row::band_rows])
    return keys


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Build each set's odd sketch: the parity of the sample count per bit, as 64-bit words."""
    bit_indices = (samples % SKETCH_BITS).view(np.int64) + SKETCH_BITS * np.arange(
        len(samples)
    )[:, None]
    parity = np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(samples)) % 2
    return (
        np.packbits(parity.astype(bool)).view(np.uint64).reshape(-1, SKETCH_BITS // 64)
    )


def merge_similar(
    config: SimilarityConfig,
    labels: np.ndarray,
    sizes: np.ndarray,
    sketches: np.ndarray,
    differences: list[np.ndarray],
    probes: int,
) -> np.ndarray:
    """Merge clusters of similar sets, assigning each merged cluster its minimum label.

    Each of the first `probes` sets is compared with all later ones. Sets are encoded as symmetric
    differences from a common reference set, which is compact for near-duplicates and preserves
    pairwise differences. Pairs that already share a label are skipped, and exact Jaccard similarity
    is checked only for candidates that pass the sketch filter.
    """
    labels = labels.copy()
    min_estimate = config.least_estimate
    numerator, denominator = config.ratio
    lengths = np.array([len(diff) for diff in differences])
    offsets = sizes_to_offsets(lengths)
    shingles, shingle_ids = np.unique(np.concatenate(differences), return_inverse=True)
    for probe in range(probes):
        candidates = probe + np.flatnonzero(labels[probe:] != labels[probe])
        candidates = candidates[
            config.estimate(sketches[probe], sketches[candidates]) >= min_estimate
        ]
        if not len(candidates):
            continue
        in_probe = np.zeros(len(shingles), bool)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = True
        overlap_cumsum = sizes_to_offsets(
            in_probe[
                shingle_ids[concat_ranges(offsets[candidates], lengths[candidates])]
            ]
        )
        diff_sizes = (
            lengths[probe]
            + lengths[candidates]
            - 2 * np.diff(overlap_cumsum[sizes_to_offsets(lengths[candidates])])
        )
        size_sums = sizes[probe] + sizes[candidates]
        matches = candidates[
            denominator * (size_sums - diff_sizes)
            >= numerator * (size_sums + diff_sizes)
        ]
        if len(matches):
            labels_to_merge = labels[np.append(matches, probe)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
