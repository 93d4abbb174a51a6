"""Query routing based on the top levels of an LSH forest.

Vectors that share a prefix in one tree form a cell, and a query probes only the cells matching its
own prefixes. Longer prefixes give smaller cells, and more trees compensate for the lost recall.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, shiftright, size

from playtally.llm.prefix_forest import (
    HASH_STRING_BITS,
    PrefixForest,
    common_prefix_length,
)

CELL_COLUMNS = ["size", "prefix"]
# Shuffling and sorting this many vectors costs about as much as probing one shard for one query.
_VECTORS_PER_PROBE = 32


@dataclass(frozen=True)
class Route:
    """Routes a query to vectors sharing its `bits`-bit prefix in any of the first `trees` trees."""

    trees: int
    bits: int

    def cells(self, df: DataFrame) -> DataFrame:
        """Explode rows by tree and add the cell key. Different dimensions never share a cell."""
        hash_string = explode(F.slice("strings", 1, self.trees))
        return df.withColumn("prefix", hash_string).withColumns(
            {
                "size": size("vector"),
                "prefix": shiftright("prefix", HASH_STRING_BITS - self.bits),
            }
        )

    def wider(self) -> "Route":
        """Return a route with half the prefix length, or the exhaustive route if no bits remain."""
        return Route(self.trees, self.bits // 2) if self.bits > 1 else EXHAUSTIVE_ROUTE


EXHAUSTIVE_ROUTE = Route(trees=1, bits=0)


def route_recalls(queries: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """Compute each route's recall on query-neighbour hash pairs, indexed by [trees - 1, bits]."""
    max_prefix = np.maximum.accumulate(
        common_prefix_length(queries, neighbours), axis=1
    )
    return np.stack(
        [(max_prefix >= bits).mean(axis=0) for bits in range(HASH_STRING_BITS + 1)],
        axis=1,
    )


def route_costs(
    queries: np.ndarray, sample: PrefixForest, n_shards: int, vectors_per_query: float
) -> np.ndarray:
    """Estimate query cost in probes from a `sample` of all shards, indexed by [trees - 1, bits]."""
    costs = []
    for bits in range(HASH_STRING_BITS + 1):
        low, high = sample.prefix_ranges(queries, bits)
        probes = np.maximum(n_shards * (high - low).mean(axis=0) / sample.size, 1)
        costs.append(np.cumsum(probes + vectors_per_query / _VECTORS_PER_PROBE))
    return np.stack(costs, axis=1)


def cheapest_route(costs: np.ndarray, allowed: np.ndarray) -> Route:
    """Return the lowest-cost allowed route, breaking ties by fewer trees, then larger cells."""
    tree_idx, bits = np.unravel_index(
        np.where(allowed, costs, np.inf).argmin(), costs.shape
    )
    return Route(int(tree_idx) + 1, int(bits))
