"""Approximate nearest neighbour search by inner product, using a hash-prefix forest.

The leading bits of the hash strings route each query to a few cells of vectors (see `routes`). To
handle skew, each cell's vectors are hash-partitioned by id into shards of bounded size, and its
queries into blocks in the same way. Each block probes each shard's forest, scores the candidates
using the original vectors, and emits only the top k. The number of cells and candidates required
depends on the data, so `calibrate` measures it against a brute-force search.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    min_by,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from playtally.llm.arrays import flatten_list_array, list_array
from playtally.llm.prefix_forest import PrefixForest, hash_strings
from playtally.llm.routes import (
    CELL_COLUMNS,
    EXHAUSTIVE_ROUTE,
    Route,
    cheapest_route,
    route_costs,
    route_recalls,
)
from playtally.llm.tables import materialize
from playtally.operators.frames import union_all
from playtally.operators.joins import lookup_join
from playtally.operators.ordered import with_window_columns, row_number

# Number of indexed vectors sampled to estimate cell sizes.
CELL_SAMPLE_ROWS = 4096
_QUERY_BATCH_SIZE = 1024
_SEARCH_RESULT_SCHEMA = (
    "query_id bigint, vec_id bigint, score double, candidates bigint"
)


@dataclass(frozen=True)
class Calibration:
    """A route and per-shard candidate count, with their measured recall on the sampled queries."""

    route: Route
    candidates: int
    recall: float


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate to one `vector` per `vec_id`."""
    vector = col("vector")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    typed_df = vectors.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    valid_df = typed_df.filter(
        isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    )
    if typed_df.agg(count("vec_id") == count_distinct("vec_id")).first()[0]:
        return valid_df
    return valid_df.groupBy("vec_id").agg(
        min_by(vector, xxhash64(vector)).alias("vector")
    )


def _with_hash_strings(
    df: DataFrame, trees: int, seed: int, scale: float | None = None
) -> DataFrame:
    """Add each vector's hash `strings`, scaling by its own norm unless `scale` is given."""

    @arrow_udf("array<bigint>")
    def compute_hash_strings(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        strings = np.zeros((len(vectors), trees), np.int64)
        for dim in np.unique(dims):
            matrix = flatten_list_array(vectors.filter(dims == dim)).reshape(-1, dim)
            norms = scale or np.linalg.norm(matrix, axis=1, keepdims=True)
            strings[dims == dim] = hash_strings(matrix, norms, trees, seed)
        return list_array(np.arange(len(vectors) + 1) * trees, strings.ravel())

    return df.withColumn("strings", compute_hash_strings("vector"))


def _sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by id hash, pre-filtering to reduce the input to the sort."""
    sample_hash = xxhash64("vec_id", lit("sample"))
    modulus = df.count() // (2 * max_rows) or 1
    return df.filter(sample_hash % modulus == 0).orderBy(sample_hash).limit(max_rows)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return flatten_list_array(lists).reshape(len(lists), -1)


class _Tile:
    """One index shard, sorted by id, paired with one block of queries."""

    def __init__(self, shard: pa.Table, block: pa.Table):
        shard = shard.sort_by("vec_id")
        self.ids = shard["vec_id"].to_numpy()
        self.query_ids = block["vec_id"].to_numpy()
        self.vectors = _to_matrix(shard["vector"])
        self.queries = _to_matrix(block["vector"])
        self.forest = PrefixForest(_to_matrix(shard["strings"]))
        self.query_strings = _to_matrix(block["strings"])
        max_norm = np.linalg.norm(self.vectors, axis=1).max()
        self._rounding = 1e-12 * np.linalg.norm(self.queries, axis=1) * max_norm

    def best(
        self, query_index: int, candidate_mask: np.ndarray | bool, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, row index and score for each of the top `k` candidates."""
        vector = self.queries[query_index]
        rows = np.flatnonzero(
            candidate_mask & (self.ids != self.query_ids[query_index])
        )
        if len(rows) > k:
            approx_scores = self.vectors[rows] @ vector
            rows = rows[
                ~(
                    approx_scores
                    < np.partition(approx_scores, -k)[-k] - self._rounding[query_index]
                )
            ]
        # Sum left to right so that identical vectors get identical scores regardless of position.
        scores = np.cumsum(self.vectors[rows] * vector, axis=1)[:, -1]
        order = np.argsort(-scores, kind="stable")[:k]
        return np.full(len(order), query_index), rows[order], scores[order]


def _search(k: int, candidates: int, tile: _Tile) -> tuple[np.ndarray, ...]:
    results = []
    for batch_start in range(0, len(tile.queries), _QUERY_BATCH_SIZE):
        strings = tile.query_strings[batch_start : batch_start + _QUERY_BATCH_SIZE]
        for query_index, ranges in enumerate(
            zip(*tile.forest.ascend(strings, candidates)), start=batch_start
        ):
            results.append(tile.best(query_index, tile.forest.members(*ranges), k))
    query_indices, rows, scores = map(np.concatenate, zip(*results))
    return query_indices, rows, scores, np.full(len(rows), candidates)


def _brute_force(k: int, tile: _Tile) -> tuple[np.ndarray, ...]:
    """Return the shard's exact top `k`, each with a candidate count at which the forest finds it."""
    results = [
        tile.best(query_index, True, k) for query_index in range(len(tile.queries))
    ]
    query_indices, rows, scores = map(np.concatenate, zip(*results))
    positions = tile.forest.places()[rows]
    required_candidates = np.zeros(len(rows), np.int64)
    candidates = _min_candidates(k, tile.forest.trees)
    while not required_candidates.all():
        missed = np.flatnonzero(required_candidates == 0)
        pending_queries, inverse = np.unique(query_indices[missed], return_inverse=True)
        starts, sizes = tile.forest.ascend(
            tile.query_strings[pending_queries], candidates
        )
        offsets = positions[missed] - starts[inverse]
        required_candidates[
            missed[((offsets >= 0) & (offsets < sizes[inverse])).any(axis=1)]
        ] = candidates
        candidates += candidates // 4 + 1
    return query_indices, rows, scores, required_candidates


def _min_candidates(k: int, trees: int) -> int:
    """Return the candidate count needed for `k` neighbours, even if all trees return the same ones."""
    return (k + 1) * trees


def _parts_per_cell(df: DataFrame, rows_per_part: int, output_col: str) -> DataFrame:
    return df.groupBy(*CELL_COLUMNS).agg(
        ceil(count("*") / rows_per_part).alias(output_col)
    )


def _group_into_tiles(
    df: DataFrame, cells: DataFrame, partition_col: str, replica_col: str
) -> GroupedData:
    """Hash-partition each cell's rows into `partition_col` and replicate them across `replica_col`."""
    return (
        lookup_join(df, cells, CELL_COLUMNS, spread_by="vec_id", how="inner")
        .withColumn(partition_col, pmod(xxhash64("vec_id"), col(f"{partition_col}s")))
        .withColumn(replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1)))
        .select(*CELL_COLUMNS, "shard", "block", "vec_id", "vector", "strings")
        .groupBy(*CELL_COLUMNS, "shard", "block")
    )


@dataclass(frozen=True)
class ForestIndex:
    """A materialized index of valid vectors, with their hash strings and rank among duplicates."""

    entries: DataFrame
    shard_rows: int
    trees: int
    seed: int

    def _contenders(self, k: int) -> DataFrame:
        """Keep the first `k + 1` copies of each vector.

        Ties are broken by the smaller id, so later copies can never appear in a result.
        """
        return self.entries.filter(col("copy") <= k + 1)

    def _hashed(self, queries: DataFrame) -> DataFrame:
        return materialize(
            _with_hash_strings(queries, self.trees, self.seed), "queries"
        )

    def _top(
        self,
        queries: DataFrame,
        k: int,
        route: Route,
        block_rows: int,
        search_fn: Callable,
    ) -> DataFrame:
        entries = route.cells(self._contenders(k))
        queries = route.cells(queries)
        shard_counts = _parts_per_cell(entries, self.shard_rows, "shards")
        cells = materialize(
            shard_counts.join(
                _parts_per_cell(queries, block_rows, "blocks"), CELL_COLUMNS
            ),
            "cells",
        )

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            columns = [
                np.zeros(0, dtype) for dtype in (np.int64, np.int64, float, np.int64)
            ]
            if len(shard) and len(block):
                tile = _Tile(shard, block)
                query_indices, rows, *other_columns = search_fn(tile)
                columns = [
                    tile.query_ids[query_indices],
                    tile.ids[rows],
                    *other_columns,
                ]
            return pa.table(columns, ["query_id", "vec_id", "score", "candidates"])

        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            _group_into_tiles(entries, cells, "shard", "block")
            .cogroup(_group_into_tiles(queries, cells, "block", "shard"))
            .applyInArrow(search_tile, _SEARCH_RESULT_SCHEMA)
            .withColumn("rank", dense_rank().over(rank_window))
            .filter(col("rank") <= k)
            .groupBy("query_id", "rank", "vec_id", "score")
            .agg(F.min("candidates").alias("candidates"))
        )

    def _route(
        self,
        sample: DataFrame,
        ground_truth: DataFrame,
        k: int,
        num_queries: int,
        recall: float,
    ) -> Route:
        """Return the cheapest route that reaches `recall` against the sample's `ground_truth`."""
        entries = self._contenders(k)
        query_hashes = sample.select(
            col("vec_id").alias("query_id"), col("strings").alias("asked")
        )
        pairs = entries.join(
            broadcast(ground_truth.join(query_hashes, "query_id")), "vec_id"
        )
        recalls = route_recalls(
            *map(_to_matrix, pairs.select("asked", "strings").toArrow().columns)
        )
        query_strings, vector_strings = (
            _to_matrix(df.select("strings").toArrow()["strings"])
            for df in (sample, _sample(entries, CELL_SAMPLE_ROWS))
        )
        num_entries = entries.count()
        num_shards = math.ceil(num_entries / self.shard_rows)
        costs = route_costs(
            query_strings,
            PrefixForest(vector_strings),
            num_shards,
            num_entries / num_queries,
        )
        return cheapest_route(costs, recalls >= recall)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.96, sample_rows: int = 200
    ) -> Calibration:
        """Find a route and candidate count that reach `recall` against a brute-force search.

        Recall is measured on at most `sample_rows` queries, against all vectors. Routing may
        account for up to half of the allowed misses.
        """
        queries = _filter_valid_vectors(queries)
        recall = min(recall, 1.0)
        search_fn = partial(_brute_force, k)
        sample = self._hashed(_sample(queries, sample_rows))
        hits = ground_truth = materialize(
            self._top(sample, k, EXHAUSTIVE_ROUTE, sample_rows, search_fn), "exact"
        )
        if not (num_expected := ground_truth.count()):
            return Calibration(EXHAUSTIVE_ROUTE, _min_candidates(k, self.trees), 1.0)
        route = self._route(sample, ground_truth, k, queries.count(), (1 + recall) / 2)
        if route != EXHAUSTIVE_ROUTE:
            routed_results = self._top(sample, k, route, sample_rows, search_fn)
            hits = routed_results.join(
                ground_truth, ["query_id", "vec_id"], "left_semi"
            )
        candidates, hit_counts = np.array(
            sorted(hits.groupBy("candidates").count().collect())
        ).T
        cumulative_recall = hit_counts.cumsum() / num_expected
        cutoff_index = np.searchsorted(cumulative_recall, recall)
        return Calibration(
            route, int(candidates[cutoff_index]), float(cumulative_recall[cutoff_index])
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        candidates: int,
        route: Route = EXHAUSTIVE_ROUTE,
        block_rows: int = 32_768,
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, `rank`, `vec_id` and exact `score`.

        Queries have the same columns and validation rules as indexed vectors. A query never matches
        its own id or a vector of a different dimension. Ties are broken by the smaller id. Queries
        with fewer than `k` results on their `route` are retried with shorter prefixes, so they
        return fewer only if no more eligible vectors exist.
        """
        search_fn = partial(_search, k, max(candidates, _min_candidates(k, self.trees)))
        pending = self._hashed(_filter_valid_vectors(queries))
        results = []
        while route != EXHAUSTIVE_ROUTE and not pending.isEmpty():
            neighbours = materialize(
                self._top(pending, k, route, block_rows, search_fn), "neighbours"
            )
            completed = neighbours.filter(col("rank") == k).select(
                col("query_id").alias("served")
            )
            results.append(
                neighbours.join(
                    completed, col("query_id") == col("served"), "left_semi"
                )
            )
            pending = pending.join(
                completed, col("vec_id") == col("served"), "left_anti"
            )
            pending = materialize(pending, "queries")
            route = route.wider()
        results.append(self._top(pending, k, EXHAUSTIVE_ROUTE, block_rows, search_fn))
        return union_all(results).drop("candidates")


def build_forest_index(
    vectors: DataFrame, trees: int = 64, shard_rows: int = 16_384, seed: int = 0
) -> ForestIndex:
    """Index each row's `embedding` by its integer `vec_id`; other columns are ignored.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or contains a null
    or non-finite component. Rows with the same id are deduplicated to one, chosen by a hash of the
    vector. Searching an empty index returns no results.
    """
    valid_df = _filter_valid_vectors(vectors).withColumn("digest", xxhash64("vector"))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, value: acc + value * value)
    max_norm = valid_df.agg(sqrt(F.max(squared_norm))).first()[0] or 1.0
    ranked = with_window_columns(valid_df, ["digest"], ["vec_id"], copy=row_number())
    entries = _with_hash_strings(
        ranked.select("vec_id", "vector", "copy"), trees, seed, max_norm
    )
    return ForestIndex(materialize(entries, "forest"), shard_rows, trees, seed)
