"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge list
never grows, and a chain of n nodes converges in about log2(n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, when, xxhash64

from playtally.operators.ordered import OrderedGroups, group_aggregate
from playtally.runtime import snapshot


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_edge_sort_key(edges: DataFrame) -> DataFrame:
    """Add a hash-based sort key for splitting a high-degree node's edges into even slices."""
    return edges.withColumn("scatter", xxhash64("neighbour"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            ((count("*") > 1) & bool_or(col("neighbour") < col("node"))).alias("inner")
        )
        .filter("inner")
        .isEmpty()
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Run one large-star/small-star iteration on edges directed from larger to smaller nodes."""
    node = col("node")
    neighbour = col("neighbour")
    min_neighbour = col("least")
    symmetric_edges = _with_edge_sort_key(_symmetrize_edges(edges))
    groups = OrderedGroups(symmetric_edges, ["node"], ["scatter"])

    # Large star: connect each node's larger neighbours to the minimum of itself and its neighbours.
    large_star_edges = (
        groups.calculate(symmetric_edges, least=group_aggregate(F.min, neighbour))
        .filter(neighbour > node)
        .select(neighbour.alias("node"), least(min_neighbour, node).alias("neighbour"))
        .distinct()
    )
    # Small star: connect each node and its smaller neighbours to the smallest of them.
    return (
        groups.calculate(
            _with_edge_sort_key(large_star_edges),
            least=group_aggregate(F.min, neighbour),
        )
        .select(
            when(neighbour == min_neighbour, node).otherwise(neighbour).alias("node"),
            min_neighbour.alias("neighbour"),
        )
        .distinct()
    )


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` in an edge list to its `component`, identified by its minimum node.

    The minimum node itself is omitted from the result, as are nodes that only have self-loops.
    """
    edges = df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("neighbour"),
    )
    edges = snapshot(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = snapshot(_compress_paths(edges), "edges")
    return edges.withColumnRenamed("neighbour", "component")
