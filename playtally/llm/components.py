"""Connected components over edges between integer nodes, for graphs of dense clusters."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from playtally.llm.arrays import rebatch_by_key
from playtally.llm.tables import join_per_key, materialize

_EDGE_BATCH_SIZE = 500_000


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded batch of edges into a star forest with the same connectivity."""
    for edges in rebatch_by_key(batches, "node", _EDGE_BATCH_SIZE):
        nodes, endpoints = np.unique(
            [edges["node"], edges["parent"]], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        has_parent = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots][has_parent]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    roots = edges.select(col("parent").alias("node"), "parent")
    has_multiple_parents = (F.min("parent") != F.max("parent")).alias("torn")
    return (
        not edges.union(roots)
        .groupBy("node")
        .agg(has_multiple_parents)
        .filter("torn")
        .count()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per non-root node, mapping it to the smallest node in its component.

    Each input edge must point from a `node` to a smaller `parent`. Each iteration halves path
    lengths by pointer jumping, then merges the parents of each node. Edges are partitioned only by
    their larger endpoint, which avoids concentrating a hub's edges in one task.
    """
    while not _is_star_forest(edges):
        grandparents = edges.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("above")
        )
        edges = materialize(
            join_per_key(edges, grandparents, ["parent"], "left")
            .select("node", coalesce("above", "parent").alias("parent"))
            .repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, "node bigint, parent bigint"),
            "links",
        )
    return edges.distinct()
