"""Tests that near-duplicate detection matches an all-pairs comparison at any block size."""

import random

import numpy as np
import pyarrow as pa
import pytest

from playtally.llm import near_dedup
from playtally.llm.components import connected_components
from playtally.llm.hashing import random_uint64
from playtally.llm.minhash import (
    SimilarityConfig,
    band_keys,
    minhash_samples,
    odd_sketches,
)
from playtally.llm.near_dedup import (
    BLOCK_WEIGHT,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    apply_random_edits,
    make_edge_case_documents_df,
    prose,
    words,
)


def test_sketch_estimates_are_accurate_with_no_false_negatives_at_threshold():
    similarity = SimilarityConfig(0.85)
    num_pairs = 2000
    shingle_hashes = random_uint64(num_pairs * 200, seed=1).reshape(num_pairs, 200)
    left, right = (
        minhash_samples(hashes.ravel(), np.arange(num_pairs) * 185, similarity.samples)
        for hashes in (shingle_hashes[:, :185], shingle_hashes[:, 15:])
    )
    estimates = similarity.estimate(odd_sketches(left), odd_sketches(right))
    assert estimates.mean() == pytest.approx(0.85, abs=0.003) and estimates.std() < 0.03
    assert estimates.min() > similarity.least_estimate > 0.65
    shared_bands = (band_keys(left, 6) == band_keys(right, 6)).sum(axis=1)
    collision_prob = 0.85**6
    num_bands = similarity.bands
    assert shared_bands.mean() == pytest.approx(num_bands * collision_prob, rel=0.03)
    assert shared_bands.var() == pytest.approx(
        num_bands * collision_prob * (1 - collision_prob), rel=0.15
    )


@pytest.fixture(scope="module")
def tangled_texts():
    """Return variants above and below the threshold, a long edit chain, and pages sharing only a template."""
    chain = [words("chain", 100)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 1))
    tokens = [
        *(apply_random_edits(words("hub", 120), n, n % 6) for n in range(150)),
        *(
            apply_random_edits(
                apply_random_edits(words("hub", 120), "far", 4), n, n % 2
            )
            for n in range(20)
        ),
        *(words("template", 100) + words(n, 8 + n % 12) for n in range(40)),
        *chain,
        *(words(n, n % 7) for n in range(14)),
    ]
    texts = [*map(" ".join, tokens), "Ab  C", "aB\tc\n", "É", "é"]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "block_weight"),
    [(0.85, 10**9), (0.85, BLOCK_WEIGHT), (0.85, 8000), (0.8, 30_000)],
)
def test_classes_match_brute_force(spark, tangled_texts, threshold, block_weight):
    docs_df = documents(spark, tangled_texts)
    result_df = near_duplicate_classes(
        docs_df, SimilarityConfig(threshold), block_weight
    )
    expected = brute_force.near_duplicate_classes(
        dict(enumerate(tangled_texts)), threshold
    )
    assert collect_tuples(result_df, *result_df.columns) == [
        (doc_id, size, min_doc_id, doc_id == min_doc_id)
        for doc_id, (size, min_doc_id) in expected.items()
    ]


def test_pages_sharing_only_a_template_are_not_compared_across_blocks(
    spark, monkeypatch
):
    texts = [" ".join(words("template", 100) + words(n, 15)) for n in [*range(300), 7]]
    texts[-1] += " twin"
    compared_nodes = set()
    original_tile_members = near_dedup._tile_members

    def spy_tile_members(members_df, block_weight):
        compared_nodes.update(node for (node,) in collect_tuples(members_df, "node"))
        return original_tile_members(members_df, block_weight)

    monkeypatch.setattr(near_dedup, "_tile_members", spy_tile_members)
    result_df = near_duplicate_classes(
        documents(spark, texts), SimilarityConfig(0.85), block_weight=8000
    )
    assert collect_tuples(result_df.filter("NOT kept"), "doc_id", "component_id") == [
        (300, 7)
    ]
    assert compared_nodes <= {7, 300}


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(words(n // 2, count)) for n, count in enumerate([104, 89, 104, 88])
    ]
    result_df = near_duplicate_classes(documents(spark, texts), SimilarityConfig(0.85))
    assert collect_tuples(result_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_keeps_one_document_per_class_for_edge_case_rows(spark):
    extra_rows = [
        {"doc_id": 9, "text": f"New {LONG_TEXT}"},
        {"doc_id": None, "text": prose("twice")},
    ]
    docs_df = make_edge_case_documents_df(spark).unionByName(
        documents(spark, extra_rows), allowMissingColumns=True
    )
    assert collect_tuples(
        near_duplicate_classes(docs_df), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        (None, 7, False),
        *((doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 5, 6, 7, 7, 8, 8)),
        (9, 5, False),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_tuples(deduplicated_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
    ]


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_connected_components_labels_shuffled_chain_and_hub_with_min_node(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chain = random.Random(0).sample(range(-50, 150), 200)
    edges = [sorted(pair) for pair in zip(chain, chain[1:])] + [
        (n, 999) for n in range(500, 600)
    ]
    edges = spark.createDataFrame(pa.table(list(zip(*edges)), ["parent", "node"]))
    assert collect_tuples(connected_components(edges), "node", "parent") == [
        *((node, -50) for node in range(-49, 150)),
        *((node, 500) for node in [*range(501, 600), 999]),
    ]
