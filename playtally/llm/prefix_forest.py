"""An LSH forest (Bawa et al., "LSH Forest", 2005) over one shard of vectors.

Each tree is a sorted array of hash strings, so strings with a common prefix form a contiguous
range. Each bit of a hash string records which side of a random hyperplane the vector lies on.
"""

import numpy as np

from playtally.llm.arrays import concat_ranges
from playtally.llm.hashing import random_uint64

HASH_STRING_BITS = 48
_VECTOR_BATCH_SIZE = 1024


def _random_hyperplanes(dimensions: int, count: int, seed: int) -> np.ndarray:
    """Derive Gaussian normals from hashes, so saved indexes don't depend on NumPy's RNG."""
    uniform = (random_uint64(2 * dimensions * count, seed) >> 11).reshape(
        2, dimensions, -1
    ) / 2**53
    return np.float32(
        np.sqrt(-2 * np.log1p(-uniform[0])) * np.cos(2 * np.pi * uniform[1])
    )


def hash_strings(
    vectors: np.ndarray, scale: np.ndarray | float, trees: int, seed: int
) -> np.ndarray:
    """Compute one hash string per vector and tree, with the tree index in the high bits.

    Vectors are divided by `scale`, which must be at least their norm, and mapped onto the unit
    sphere with an extra coordinate (Neyshabur and Srebro, 2015). For a query scaled by its own
    norm, this reduces maximum inner product search to finding the smallest angle.
    """
    scaled = np.nan_to_num(vectors / scale)
    extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
    augmented = np.hstack([scaled, extra_coord]).astype(np.float32)
    planes = _random_hyperplanes(augmented.shape[1], trees * HASH_STRING_BITS, seed)
    hashes = np.zeros((len(vectors), trees, 8), np.uint8)
    for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
        rows = slice(start, start + _VECTOR_BATCH_SIZE)
        signs = np.packbits(augmented[rows] @ planes > 0)
        hashes[rows, :, : HASH_STRING_BITS // 8] = signs.reshape(
            -1, trees, HASH_STRING_BITS // 8
        )
    return hashes.view("<i8")[:, :, 0] | (np.arange(trees) << HASH_STRING_BITS)


def common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of hashes; negative if their trees differ."""
    return HASH_STRING_BITS - np.frexp(left ^ right)[1]


class PrefixForest:
    """All trees concatenated: sorted hashes in `strings` and their vector indices in `rows`."""

    def __init__(self, hashes: np.ndarray):
        self.size, self.trees = hashes.shape
        order = np.argsort(hashes.T, axis=1)
        self.strings = np.take_along_axis(hashes.T, order, axis=1).ravel()
        self.rows = order.ravel()

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefix match for each query and tree."""
        position, _ = self.prefix_ranges(queries, HASH_STRING_BITS)
        before, after = (
            self.strings.take(idx, mode="clip") for idx in (position - 1, position)
        )
        return np.maximum(
            common_prefix_length(queries, before), common_prefix_length(queries, after)
        )

    def prefix_ranges(
        self, queries: np.ndarray, bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the range of hashes matching each query's first `bits`."""
        suffix_mask = (1 << HASH_STRING_BITS - bits) - 1
        # Deduplicate and sort: queries share short prefixes, and sorted lookups are cache-friendly.
        prefixes, inverse = np.unique(queries & ~suffix_mask, return_inverse=True)
        low = np.searchsorted(self.strings, prefixes)
        return (
            low[inverse],
            np.searchsorted(self.strings, prefixes | suffix_mask, "right")[inverse],
        )

    def ascend(self, queries: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a range (start, size) per query and tree, widened to reach `wanted` total entries.

        Prefixes are shortened synchronously across trees, each starting from its longest match.
        """
        match_lengths = self._descend(queries)
        starts = np.zeros_like(queries)
        sizes = np.zeros_like(queries)
        for depth in range(match_lengths.max(initial=0), -1, -1):
            remaining = wanted - sizes.sum(axis=1, keepdims=True)
            active = (match_lengths >= depth) & (remaining > 0)
            low, high = self.prefix_ranges(queries[active], depth)
            increments = np.zeros_like(sizes)
            increments[active] = high - low - sizes[active]
            selected = active & (increments.cumsum(axis=1) - increments < remaining)
            starts[selected] = low[selected[active]]
            sizes[selected] += increments[selected]
        return starts, sizes

    def members(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the vectors in any of a single query's ranges."""
        mask = np.zeros(self.size, bool)
        mask[self.rows[concat_ranges(starts, sizes)]] = True
        return mask

    def places(self) -> np.ndarray:
        """Return the position in `strings` for each vector and tree."""
        positions = np.zeros((self.size, self.trees), np.int64)
        positions[self.rows, self.strings >> HASH_STRING_BITS] = np.arange(
            len(self.rows)
        )
        return positions
