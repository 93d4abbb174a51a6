"""Tests for LSH forest search against brute force: recall, exact scores, ties and invalid vectors."""

import math

import numpy as np
import pyarrow as pa
import pytest

from playtally.llm.neighbours import build_forest_index
from playtally.llm.prefix_forest import HASH_STRING_BITS, PrefixForest, hash_strings
from playtally.llm.routes import EXHAUSTIVE_ROUTE, Route
from tests.helpers import collect_tuples
from tests.llm.corpus import with_clashing_columns


def make_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def test_ascend_selects_longest_prefixes_first():
    vectors = np.random.default_rng(0).normal(size=(500, 8))
    hashes = hash_strings(
        vectors, np.linalg.norm(vectors, axis=1, keepdims=True), trees=4, seed=0
    )
    forest = PrefixForest(hashes[20:])
    queries = hashes[:20]
    for query, starts, sizes in zip(queries, *forest.ascend(queries, wanted=30)):
        prefix_lengths = HASH_STRING_BITS - np.frexp(hashes[20:] ^ query)[1]
        selected = (forest.places() >= starts) & (forest.places() < starts + sizes)
        assert (
            30 <= selected.sum() < 100
            and prefix_lengths[selected].min() >= prefix_lengths[~selected].max()
        )
        assert (forest.members(starts, sizes) == selected.any(axis=1)).all()


@pytest.mark.parametrize("shape", ["unit", "uneven norms", "clusters"])
def test_recall_target_holds_beyond_calibration_sample(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 24))
    if shape == "clusters":
        vectors = 0.2 * vectors + rng.normal(size=(60, 24))[rng.integers(0, 60, 6000)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven norms":
        vectors *= rng.lognormal(size=(6000, 1))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    index = build_forest_index(embeddings_df, trees=16, shard_rows=3000)
    calibration = index.calibrate(queries_df, k=10, sample_rows=50)
    result_pdf = index.search(
        queries_df, 10, calibration.candidates, calibration.route, 200
    ).toPandas()

    scores = vectors[::20] @ vectors.T
    exact_scores = scores[result_pdf.query_id // 20, result_pdf.vec_id]
    assert result_pdf.score.to_numpy() == pytest.approx(exact_scores, 1e-12)
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    tenth_best = np.sort(scores, axis=1)[:, -10]
    assert len(result_pdf) == 3000 and calibration.recall >= 0.96
    assert (
        result_pdf.score >= tenth_best[result_pdf.query_id // 20] - 1e-9
    ).mean() >= 0.9
    assert shape != "clusters" or calibration.candidates < 600


def test_search_scans_small_fraction_of_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 32))[rng.integers(0, 200, 8000)]
    vectors += 0.1 * rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    index = build_forest_index(embeddings_df, trees=16, shard_rows=100)
    calibration = index.calibrate(queries_df, k=10, sample_rows=100)
    result_pdf = index.search(
        queries_df, 10, calibration.candidates, calibration.route
    ).toPandas()

    cell_sizes = (
        calibration.route.cells(index.entries)
        .groupBy("prefix")
        .count()
        .toPandas()["count"]
    )
    assert (cell_sizes**2).sum() / 8000**2 < 0.15
    scores = vectors[::20] @ vectors.T
    scores[np.arange(400), np.arange(0, 8000, 20)] = -np.inf
    tenth_best = np.sort(scores, axis=1)[:, -10]
    assert (
        len(result_pdf)
        == len(result_pdf.drop_duplicates(["query_id", "vec_id"]))
        == 4000
    )
    assert (
        result_pdf.score >= tenth_best[result_pdf.query_id // 20] - 1e-9
    ).mean() >= 0.9


def test_search_widens_when_cells_have_too_few_candidates(spark):
    embeddings_df = make_embeddings_df(
        spark, enumerate(np.random.default_rng(3).normal(size=(12, 6)))
    )
    index = build_forest_index(embeddings_df, trees=4)
    routed_df, exhaustive_df = (
        index.search(embeddings_df, 11, 1, route)
        for route in (Route(2, 6), EXHAUSTIVE_ROUTE)
    )
    assert routed_df.count() == 12 * 11
    assert collect_tuples(routed_df, *routed_df.columns) == collect_tuples(
        exhaustive_df, *exhaustive_df.columns
    )


def test_heavily_duplicated_vector_returns_lowest_id_duplicates_excluding_self(
    spark, split_small_groups
):
    embeddings_df = make_embeddings_df(
        spark, ((n, [3.0, 4.0] if n % 3 else [0.0, n / 100]) for n in range(1, 90))
    )
    index = build_forest_index(embeddings_df, trees=4, shard_rows=10)
    result_df = index.search(embeddings_df, k=3, candidates=1000)
    assert index.entries.count() == 89
    assert collect_tuples(result_df, "query_id", "rank", "vec_id") == [
        (query_id, rank, vec_id)
        for query_id in range(1, 90)
        for rank, vec_id in enumerate(
            [n for n in (1, 2, 4, 5) if n != query_id][:3], start=1
        )
    ]


def test_uses_one_vector_per_duplicate_id(spark):
    embeddings_df = make_embeddings_df(
        spark, [(1, [1.0, 0.0]), (2, [2.0, 1.0]), (2, [-3.0, 1.0])]
    )
    result_df = build_forest_index(embeddings_df, trees=4).search(
        embeddings_df, 5, 1, Route(4, 1)
    )
    assert collect_tuples(result_df, "query_id", "vec_id") == [(1, 2), (2, 1)]
    assert set(collect_tuples(result_df, "score")) in ({(2.0,)}, {(-3.0,)})


def test_breaks_ties_by_id_across_shards(spark):
    embeddings_df = make_embeddings_df(
        spark, ((n, [0.1, 0.7, 0.3]) for n in range(300))
    )
    result_df = build_forest_index(embeddings_df, shard_rows=2).search(
        embeddings_df.where("vec_id = 2"), 4, 1
    )
    assert collect_tuples(result_df, "rank", "vec_id") == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [-2.0, 5.0]),
        (11, [-2.0, 5.0]),
        (12, [1.0] * 5000),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])]
    )
    embeddings_df = with_clashing_columns(embeddings_df)
    result_df = build_forest_index(embeddings_df, trees=4).search(
        embeddings_df, k=20, candidates=1
    )
    assert collect_tuples(result_df, *result_df.columns) == [
        (10, 1, 11, -2.0),
        (11, 1, 10, -2.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    index = build_forest_index(make_embeddings_df(spark, []))
    queries_df = make_embeddings_df(spark, [(0, [1.0])])
    assert (
        index.search(queries_df, 5, index.calibrate(queries_df, 5).candidates).collect()
        == []
    )
