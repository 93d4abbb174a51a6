"""Near-duplicate detection using MinHash LSH, odd sketches and exact shingle set verification.

Candidate pairs are never materialized as rows. Identical shingle sets are first deduplicated into
one node. LSH buckets with the same minimum node (the pivot) then form a neighbourhood, in which a
single task verifies the candidates and emits only the edges needed to connect them.

A neighbourhood too large for one task is hash-partitioned into blocks, with the pivot replicated to
each. This connects any number of true near-duplicates in linear time. Members left outside the
largest component are then compared across blocks, in tiles of bounded size, so no edge is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from playtally.llm.arrays import (
    flatten_list_array,
    list_array,
    sizes_to_offsets,
    element_row_indices,
    run_start_mask,
    rebatch_by_key,
)
from playtally.llm.components import connected_components
from playtally.llm.hashing import mix64
from playtally.llm.minhash import (
    SimilarityConfig,
    band_keys,
    merge_similar,
    minhash_samples,
    odd_sketches,
    shingle_sets,
)
from playtally.llm.tables import DocumentKeys, join_per_key, materialize
from playtally.llm.text import text_batches

# Weight budget per block. A member's weight is its shingle count plus a fixed overhead. The overhead
# is higher for full texts, where a block takes members from the buckets of all bands, and lower for
# differences from the pivot.
BLOCK_WEIGHT = 400_000
TEXT_WEIGHT = 6000
DIFFERENCE_WEIGHT = 600

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SIGNATURE_SCHEMA = (
    "key bigint, n_shingles bigint, digest_high bigint, digest_low bigint, "
    "bands array<bigint>, sketch array<bigint>"
)
_EDGE_SCHEMA = "node bigint, parent bigint"
_MEMBER_COLUMNS = ["hood", "n_shingles", "smallest", "sketch"]
_COMPARISON_SCHEMA = (
    f"{_EDGE_SCHEMA}, hood bigint, n_shingles bigint, smallest bigint, sketch array<bigint>, "
    "added array<bigint>, missing array<bigint>, parts bigint"
)


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for batch in text_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.diff(offsets)
        starts, signature_offsets = offsets[:-1][sizes > 0], sizes_to_offsets(sizes > 0)
        samples = minhash_samples(shingles, starts, similarity.samples)
        digests = np.zeros((2, len(batch)), np.uint64)
        digests[:, sizes > 0] = np.add.reduceat(
            [shingles, mix64(shingles)], starts, axis=1
        )
        signature_arrays = [
            list_array(
                signature_offsets * matrix.shape[1], matrix.ravel().view(np.int64)
            )
            for matrix in (
                band_keys(samples, similarity.band_rows),
                odd_sketches(samples),
            )
        ]
        yield pa.record_batch(
            [
                batch["doc_id"],
                batch["key"],
                sizes,
                *digests.view(np.int64),
                *signature_arrays,
            ],
            ["doc_id", "key", "n_shingles", *_DIGEST_COLUMNS, "bands", "sketch"],
        )


def _iter_tile_slices(members: pa.Table) -> Iterator[slice]:
    tile_starts = np.flatnonzero(run_start_mask(members["tile"].to_numpy()))
    return (slice(*bounds) for bounds in pairwise([*tile_starts, len(members)]))


def _sizes_and_sketches(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sketches = (
        flatten_list_array(members["sketch"]).view(np.uint64).reshape(len(members), -1)
    )
    return members["n_shingles"].to_numpy(), sketches


def _compare_in_blocks(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Emit edges within each block, plus differences from the pivot for split neighbourhoods."""
    for members in rebatch_by_key(text_batches(batches), "tile"):
        member_shingles = []
        for batch in text_batches(members.to_batches()):
            shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
            member_shingles += np.split(shingles.view(np.int64), offsets[1:-1])
        sizes, sketches = _sizes_and_sketches(members)
        nodes = members["node"].to_numpy()
        is_split = members["blocks"].to_numpy() > 1
        parents, added, missing = nodes.copy(), [None] * len(nodes), [None] * len(nodes)
        partition_counts = members["blocks"].to_numpy().copy()
        for tile in _iter_tile_slices(members):
            pivot = member_shingles[tile.start]
            differences = [
                np.setxor1d(shingle_set, pivot, assume_unique=True)
                for shingle_set in member_shingles[tile]
            ]
            block = nodes[tile], sizes[tile], sketches[tile], differences
            parents[tile] = merge_similar(
                similarity, *block, probes=len(differences) - 1
            )
            if is_split[tile.start]:
                # Blocks needed for the neighbourhood's shingles, excluding per-member overhead.
                partition_counts[tile] = 1 + partition_counts[tile] * len(pivot) // (
                    len(pivot) + TEXT_WEIGHT
                )
                for row, difference in enumerate(differences[1:], start=tile.start + 1):
                    in_pivot = np.isin(difference, pivot, assume_unique=True)
                    added[row], missing[row] = (
                        difference[~in_pivot],
                        difference[in_pivot],
                    )
        difference_arrays = [
            pa.array(values, pa.list_(pa.int64())) for values in (added, missing)
        ]
        comparisons = pa.table(
            [
                nodes,
                parents,
                *members.select(_MEMBER_COLUMNS).columns,
                *difference_arrays,
                partition_counts,
            ],
            ["node", "parent", *_MEMBER_COLUMNS, "added", "missing", "parts"],
        )
        yield from comparisons.filter(is_split | (parents != nodes)).to_batches()


def _compare_across_blocks(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for members in rebatch_by_key(batches, "tile"):
        sizes, sketches = _sizes_and_sketches(members)
        lengths = members["difference"].combine_chunks().value_lengths().to_numpy()
        differences = np.split(
            flatten_list_array(members["difference"]), lengths.cumsum()[:-1]
        )
        nodes = members["component"].to_numpy()
        blocks = members["block"].to_numpy()
        parents = nodes.copy()
        for tile in _iter_tile_slices(members):
            num_probes = np.count_nonzero(blocks[tile] == blocks[tile.start])
            parents[tile] = merge_similar(
                similarity,
                nodes[tile],
                sizes[tile],
                sketches[tile],
                differences[tile],
                num_probes,
            )
        edges = np.unique(np.stack([nodes, parents])[:, parents != nodes], axis=1)
        yield pa.record_batch(list(np.ascontiguousarray(edges)), ["node", "parent"])


def _assign_blocks(nodes: DataFrame, block_weight: int) -> DataFrame:
    """Return one row per node and assigned block."""
    band_entries = nodes.select("node", "n_shingles", explode("bands").alias("band"))
    required_blocks = F.sum(col("n_shingles") + TEXT_WEIGHT) / block_weight
    # Round up to a power of two so that similarly sized buckets share their blocks.
    num_blocks = F.pow(2, greatest(ceil(log2(required_blocks)), lit(0))).cast("bigint")
    buckets = (
        band_entries.groupBy("band")
        .agg(
            F.min("node").alias("pivot"),
            F.min("n_shingles").alias("smallest"),
            num_blocks.alias("blocks"),
            count("*").alias("members"),
        )
        .filter("members > 1")
    )
    pivot_blocks = when(
        col("node") == col("pivot"), sequence(lit(0), col("blocks") - 1)
    )
    # Salt the hash by neighbourhood so blocks still connect when a pivot is not a near-duplicate.
    hashed_block = pmod(xxhash64("hood", "node"), col("blocks"))
    return (
        join_per_key(band_entries.drop("n_shingles"), buckets, ["band"])
        .groupBy("node", "pivot", "blocks")
        .agg(F.min("smallest").alias("smallest"))
        .withColumn("hood", xxhash64("pivot", "blocks"))
        .withColumn("block", explode(pivot_blocks.otherwise(array(hashed_block))))
        .withColumn("tile", xxhash64("hood", "block"))
    )


def _partition_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash-partition each neighbourhood's added shingles, emitting one row per batch and partition.

    Each shingle is paired with the only member that contains it, or 0 if it is shared.
    """
    for batch in batches:
        neighbourhoods, partition_counts, members = (
            batch[name].to_numpy() for name in ("hood", "parts", "member")
        )
        row_indices = element_row_indices(batch["added"].value_lengths().to_numpy())
        shingles = neighbourhoods[row_indices] ^ flatten_list_array(batch["added"])
        shingles, first_indices, occurrences = np.unique(
            shingles, return_index=True, return_counts=True
        )
        row_indices = row_indices[first_indices]
        part = neighbourhoods[row_indices] + shingles % partition_counts[row_indices]
        order = np.argsort(part)
        partition_starts = np.flatnonzero(run_start_mask(part[order]))
        list_columns = [
            list_array(np.append(partition_starts, len(order)), values[order])
            for values in (shingles, members[row_indices] * (occurrences == 1))
        ]
        yield pa.record_batch(
            [part[order[partition_starts]], *list_columns],
            ["part", "shingles", "holders"],
        )


def _count_unshared_shingles(part: pa.Table) -> pa.Table:
    _, first_indices, occurrences = np.unique(
        flatten_list_array(part["shingles"]), return_index=True, return_counts=True
    )
    owner_ids = flatten_list_array(part["holders"])[first_indices[occurrences == 1]]
    members, counts = np.unique(owner_ids[owner_ids != 0], return_counts=True)
    return pa.table({"member": members, "private": counts})


def _filter_linkable_members(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with their neighbourhood to reach the threshold.

    This avoids comparing pages that have little in common beyond a template.
    """
    members = members.withColumn("member", xxhash64("hood", "node"))
    unshared_counts = (
        members.select("hood", "parts", "member", "added")
        .mapInArrow(
            _partition_shingles,
            "part bigint, shingles array<bigint>, holders array<bigint>",
        )
        .groupBy("part")
        .applyInArrow(_count_unshared_shingles, "member bigint, private bigint")
        .groupBy("member")
        .agg(F.sum("private").alias("private"))
    )
    numerator, denominator = similarity.ratio
    max_intersection = col("n_shingles") - coalesce("private", lit(0))
    min_union = (
        col("n_shingles") + greatest("smallest", max_intersection) - max_intersection
    )
    return members.join(unshared_counts, "member", "left").filter(
        denominator * max_intersection >= numerator * min_union
    )


def _tile_members(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign members to a tile per block pair, skipping pairs within the largest component."""
    weight = F.sum(size("difference") + DIFFERENCE_WEIGHT)
    neighbourhoods = (
        members.groupBy("hood", "component")
        .agg(weight.alias("weight"))
        .groupBy("hood")
        .agg(
            max_by("component", struct("weight", "component")).alias("core"),
            ceil(F.max("weight") / block_weight).alias("inner"),
            ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outer"),
        )
        .filter("outer > 0")
    )
    inner_blocks = col("inner")
    outer_blocks = col("outer")
    in_core = col("component") == col("core")
    node_hash = xxhash64("node")
    block = when(in_core, outer_blocks + pmod(node_hash, inner_blocks)).otherwise(
        pmod(node_hash, outer_blocks)
    )
    partner_blocks = sequence(
        lit(0), when(in_core, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1
    )
    tile = xxhash64("hood", least("block", "partner"), greatest("block", "partner"))
    return (
        join_per_key(members, neighbourhoods, ["hood"])
        .withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
        .select(
            tile.alias("tile"),
            "block",
            "component",
            "n_shingles",
            "sketch",
            "difference",
        )
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Return each linked `node` with the minimum node of its connected component as `parent`."""
    comparisons = materialize(
        _assign_blocks(nodes, block_weight)
        .join(nodes.select("node", "n_shingles", "sketch"), "node")
        .join(texts, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(partial(_compare_in_blocks, similarity), _COMPARISON_SCHEMA),
        "compared",
    )
    components = connected_components(
        comparisons.select("node", "parent").filter("node != parent")
    )
    split_members = comparisons.filter(isnotnull("added")).drop("parent")
    if not split_members.count():
        return components

    candidates = materialize(
        _filter_linkable_members(split_members, similarity)
        .join(components, "node", "left")
        .select(
            "node",
            *_MEMBER_COLUMNS,
            coalesce("parent", "node").alias("component"),
            concat("added", "missing").alias("difference"),
        ),
        "undecided",
    )
    cross_block_edges = materialize(
        _tile_members(candidates, block_weight)
        .repartition("tile")
        .sortWithinPartitions("tile", "block")
        .mapInArrow(partial(_compare_across_blocks, similarity), _EDGE_SCHEMA),
        "links",
    )
    return (
        connected_components(components.union(cross_block_edges))
        if cross_block_edges.count()
        else components
    )


def _assign_duplicate_classes(
    docs: DataFrame, keys: DocumentKeys, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    keyed_docs = docs.select("doc_id", keys.key.alias("key"), "text")
    signature_schema = StructType(
        [keyed_docs.schema["doc_id"], *StructType.fromDDL(_SIGNATURE_SCHEMA)]
    )
    signatures = materialize(
        keyed_docs.mapInArrow(
            partial(_compute_signatures, similarity), signature_schema
        ),
        "signatures",
    )
    signature_aggs = [
        first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    ]
    nodes = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("key").alias("node"), *signature_aggs),
        "sets",
    )
    texts = keyed_docs.select(col("key").alias("node"), "text")
    texts = texts if keys.are_ids else texts.distinct()
    components = _find_components(nodes, texts, similarity, block_weight)

    roots = nodes.join(components, "node", "left").select(
        *_DIGEST_COLUMNS, "node", "parent"
    )
    docs_with_roots = signatures.join(roots, _DIGEST_COLUMNS, "left").select(
        "doc_id", "key", "n_shingles", coalesce("parent", "node", "key").alias("root")
    )
    if keys.are_ids:
        labelled_docs = docs_with_roots.withColumns(
            {"component_id": col("root"), "keeper": col("root")}
        )
    else:
        canonical_key = min_by("key", struct(isnull("doc_id"), "doc_id", "key")).alias(
            "keeper"
        )
        component_labels = docs_with_roots.groupBy("root").agg(
            F.min("doc_id").alias("component_id"), canonical_key
        )
        labelled_docs = join_per_key(docs_with_roots, component_labels, ["root"])
    return labelled_docs.withColumn("kept", col("key") == col("keeper"))


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Texts are linked if the Jaccard similarity of their full shingle sets is at least the threshold.
    Text is tokenized on ASCII whitespace, with A-Z lowercased. Null or blank texts have no shingles
    and are never linked.

    `component_id` is the minimum id in the connected component. One document is kept per component:
    the one with the minimum id, with null ids last and ties broken by a hash of the text. Rows with
    the same id and text count as one document.

    Other columns are ignored, and empty input produces empty output. `block_weight` only affects
    how the work is partitioned.
    """
    classes = _assign_duplicate_classes(
        docs, DocumentKeys.of(docs), similarity, block_weight
    )
    return classes.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document kept by `near_duplicate_classes`, preserving all columns."""
    keys = DocumentKeys.of(docs)
    duplicate_keys = (
        _assign_duplicate_classes(docs, keys, similarity, BLOCK_WEIGHT)
        .filter("NOT kept")
        .select("key")
    )
    keyed_docs = docs.select(keys.key.alias("key"), struct("*").alias("row"))
    retained_docs = keyed_docs.join(duplicate_keys, "key", "left_anti")
    return (
        retained_docs if keys.are_ids else retained_docs.dropDuplicates(["key"])
    ).select("row.*")
