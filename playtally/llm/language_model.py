"""Text scoring with an n-gram language model stored as a sharded Elias-Fano trie.

The model keeps every training n-gram and is smoothed with interpolated absolute discounting
(Ney et al., 1994), backing off to add-one unigrams:

    P(word | context) = (count - discount) / context count + backoff * P(word | shorter context)

Each trie node stores the quantised first term for its n-gram and its backoff weight as a context.
The trie is range-partitioned into shards with roughly equal n-gram occurrence counts, so a frequent
word or bigram can span multiple shards. It is never broadcast: each block of texts shuffles its
distinct n-grams to their shards and computes probabilities from the returned codes.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from playtally.llm.arrays import (
    bounded_slices,
    flatten_list_array,
    concat_ranges,
    run_start_mask,
    iter_single_row_batches,
)
from playtally.llm.ngram_trie import (
    CountedLevel,
    Quantiser,
    Trie,
    build_counted_levels,
    write_trie,
)
from playtally.llm.packets import pack_binary_rows, non_empty_runs, pack, unpack
from playtally.llm.tables import materialize, stored_briefly
from playtally.llm.text import Texts
from playtally.llm.vocabulary import BEYOND_END, START, Vocabulary, build_token_blocks
from playtally.operators.frames import union_all
from playtally.operators.joins import fits_broadcast
from playtally.runtime import new_work_path
from playtally.sources.filesystem import FileSystem

# Cap the shard boundaries sent to tasks and the sample used to pick them. Past the cap, shards grow.
MAX_SHARDS, MAX_SAMPLES = 2**20, 2**22
_SAMPLES_PER_SHARD = 128
_NGRAM_BATCH_SIZE = 2**18
_COUNT_BYTES = 6
_PER_TEXT_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")
_BOUNDARY_NODE_TYPE = pa.struct(
    {"prefix": pa.list_(pa.int64()), "count": pa.int64(), "followers": pa.int64()}
)
_SUMMARY_SCHEMA = (
    "rare array<bigint>, "
    "edges array<struct<prefix: array<bigint>, count: bigint, followers: bigint>>"
)


def _sort_keys(ngrams: np.ndarray) -> np.ndarray:
    """Encode each n-gram (column) as an integer key that preserves lexicographic order."""
    keys = pd.factorize(ngrams[0], sort=True)[0]
    for word_ids in ngrams[1:]:
        radix = int(word_ids.max()) + 1
        if (int(keys.max()) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + word_ids
    return keys


@dataclass(frozen=True)
class _RoutedNgrams:
    """N-gram sort order, the first sorted index of each distinct n-gram, and shard assignments."""

    order: np.ndarray
    firsts: np.ndarray
    shards: np.ndarray
    offsets: np.ndarray

    @property
    def copies(self) -> np.ndarray:
        return np.diff(self.firsts, append=len(self.order))


@dataclass(frozen=True)
class ShardLayout:
    """The binary n-gram format and the lower bound of each shard after the first."""

    id_width: int
    bounds: np.ndarray
    folder: str

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.bounds)

    @property
    def columns(self) -> str:
        """The DDL schema of the packed n-gram columns."""
        return ", ".join(f"word_{i} binary" for i in range(self.order))

    def file(self, shard: int) -> str:
        """Return the path of a shard's trie file."""
        return f"{self.folder}/shard-{shard:07d}.arrow"

    def ngrams_of(self, block: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return the n-gram starting at each token as a column, never crossing text boundaries."""
        rows = [unpack(block["ids"], self.id_width)]
        past_end = np.zeros(len(rows[0]), bool)
        for offset in range(1, self.order):
            ids = np.roll(rows[0], -offset)
            past_end |= ids == START
            ids[past_end] = BEYOND_END
            rows.append(ids)
        return np.stack(rows)

    def route(self, ngrams: np.ndarray) -> _RoutedNgrams:
        """Sort and deduplicate n-grams, then range-partition them by shard."""
        keys, bounds = np.split(
            _sort_keys(np.hstack([ngrams, self.bounds])), [ngrams.shape[1]]
        )
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        run_starts = np.flatnonzero(run_start_mask(keys))
        split_points = np.searchsorted(keys[run_starts], bounds)
        return _RoutedNgrams(
            sort_order, run_starts, *non_empty_runs(split_points, len(run_starts))
        )

    def pack(
        self, ngrams: np.ndarray, offsets: np.ndarray | None = None
    ) -> dict[str, pa.Array]:
        """Serialise n-grams into binary columns."""
        return {
            f"word_{i}": pack(ids, self.id_width, offsets)
            for i, ids in enumerate(ngrams)
        }

    def unpack(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Deserialise the n-grams from all rows into one array."""
        return np.stack(
            [unpack(rows[f"word_{i}"], self.id_width) for i in range(self.order)]
        )


def _to_shards(blocks: DataFrame, layout: ShardLayout, counted: bool) -> DataFrame:
    """Return one row per (block, shard) with the block's distinct n-grams for that shard."""

    def route_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_single_row_batches(batches):
            ngrams = layout.ngrams_of(block)
            routed = layout.route(ngrams)
            columns = layout.pack(
                ngrams.take(routed.order[routed.firsts], axis=1), routed.offsets
            )
            if counted:
                columns["counts"] = pack(routed.copies, _COUNT_BYTES, routed.offsets)
            block_ids = np.repeat(block["block"].to_numpy(), len(routed.shards))
            yield pa.record_batch(
                {"block": block_ids, "shard": routed.shards, **columns}
            )

    schema = (
        f"block bigint, shard bigint, {layout.columns}" + ", counts binary" * counted
    )
    return blocks.select("block", "ids").mapInArrow(route_blocks, schema)


def _plan_layout(
    blocks: DataFrame, vocabulary: Vocabulary, order: int, shard_tokens: int
) -> ShardLayout:
    """Choose shard boundaries from a sample of n-grams. The boundaries do not affect scores."""
    spark = blocks.sparkSession
    folder = new_work_path(spark, "trie")
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    unsharded = ShardLayout(
        vocabulary.id_width, np.zeros((order, 0), np.int64), fs.qualify(folder)
    )
    n_shards = min(math.ceil(vocabulary.n_tokens / shard_tokens), MAX_SHARDS)
    if n_shards < 2:
        return unsharded
    sample_rate = min(
        min(n_shards * _SAMPLES_PER_SHARD, MAX_SAMPLES) / vocabulary.n_tokens, 1
    )

    def sample_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_single_row_batches(batches):
            ngrams = unsharded.ngrams_of(block)
            rng = np.random.default_rng(block["block"][0].as_py())
            if count := rng.binomial(ngrams.shape[1], sample_rate):
                yield pa.record_batch(unsharded.pack(rng.choice(ngrams, count, axis=1)))

    sample = unsharded.unpack(
        blocks.select("block", "ids")
        .mapInArrow(sample_ngrams, unsharded.columns)
        .toArrow()
    )
    split_points = np.argsort(_sort_keys(sample))[
        np.arange(1, n_shards) * sample.shape[1] // n_shards
    ]
    return ShardLayout(
        unsharded.id_width, np.unique(sample[:, split_points], axis=1), unsharded.folder
    )


def _get_boundary_nodes(
    ngrams: np.ndarray, level: CountedLevel, length: int
) -> dict[int, tuple]:
    """Map a level's first and last nodes to their prefixes. Only these nodes can span shards."""
    nodes = {0, len(level.rows) - 1}
    return {node: tuple(ngrams[:length, level.rows[node]].tolist()) for node in nodes}


def _merge_shard_counts(layout: ShardLayout, partial_counts: pa.Table) -> pa.Table:
    """Merge a shard's partial counts and add the statistics needed for cross-shard aggregation."""
    shard, ngrams = partial_counts["shard"][0].as_py(), layout.unpack(partial_counts)
    routed = layout.route(ngrams)
    counts = np.add.reduceat(
        unpack(partial_counts["counts"], _COUNT_BYTES)[routed.order], routed.firsts
    )
    # Append the next shard's first n-gram as a sentinel with count 0, so that lookups of n-grams
    # sorting just before it can find its prefixes in this shard too.
    sentinel = layout.bounds[:, shard : shard + 1]
    ngrams = np.hstack([ngrams.take(routed.order[routed.firsts], axis=1), sentinel])
    counts = np.append(counts, np.zeros(sentinel.shape[1], np.int64))

    levels = build_counted_levels(ngrams, counts)
    boundary_nodes = []
    counts_of_counts = []
    for length, level in enumerate(levels, start=1):
        counts_of_counts += [
            np.count_nonzero(level.counts[1:-1] == count) for count in (1, 2)
        ]
        child_parents = levels[length].parents if length < layout.order else np.zeros(1)
        local_child_parents = child_parents[: len(child_parents) - sentinel.shape[1]]
        boundary_nodes += [
            (prefix, level.counts[node], np.count_nonzero(local_child_parents == node))
            for node, prefix in _get_boundary_nodes(ngrams, level, length).items()
        ]
    packed = {**layout.pack(ngrams), "counts": pack(counts, _COUNT_BYTES)}
    summary = {
        "rare": [counts_of_counts],
        "edges": pa.array([boundary_nodes], pa.list_(_BOUNDARY_NODE_TYPE)),
    }
    return pa.table({"shard": [shard], **packed, **summary})


def _aggregate_boundary_nodes(counts: DataFrame) -> DataFrame:
    """Sum each boundary node's `count` and `followers` across all shards."""
    totals = [F.sum(name).alias(name) for name in ("count", "followers")]
    return counts.select(inline("edges")).groupBy("prefix").agg(*totals)


def _estimate_discounts(
    counts: DataFrame, boundary_totals: DataFrame, order: int
) -> np.ndarray:
    """Estimate each level's discount from the number of n-grams that occur once and twice."""
    interior_totals = counts.agg(
        *(F.sum(col("rare")[i]) for i in range(2 * order))
    ).first()
    counts_of_counts = np.array([total or 0 for total in interior_totals]).reshape(
        order, 2
    )
    boundary_histogram = (
        boundary_totals.where("count IN (1, 2)")
        .groupBy(size("prefix"), "count")
        .agg(F.count("*"))
    )
    for length, count, n_nodes in boundary_histogram.collect():
        counts_of_counts[length - 1, count - 1] += n_nodes
    n_once, n_twice = counts_of_counts.T + 1
    return n_once / (n_once + 2 * n_twice)


def _with_boundary_totals(counts: DataFrame, boundary_totals: DataFrame) -> DataFrame:
    shard_totals = materialize(
        counts.select("shard", explode("edges.prefix").alias("prefix"))
        .join(boundary_totals, "prefix")
        .groupBy("shard")
        .agg(collect_list(struct(*boundary_totals.columns)).alias("edges")),
        "shard-edges",
    )
    shard_totals = (
        broadcast(shard_totals) if fits_broadcast(shard_totals) else shard_totals
    )
    return counts.drop("rare", "edges").join(shard_totals, "shard")


def _write_shards(
    layout: ShardLayout,
    quantiser: Quantiser,
    outcomes: int,
    discounts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in iter_single_row_batches(batches):
        ngrams = layout.unpack(shard)
        boundary_totals = {
            tuple(entry.pop("prefix")): entry.values()
            for entry in shard["edges"][0].as_py()
        }
        levels, codes = (
            build_counted_levels(ngrams, unpack(shard["counts"], _COUNT_BYTES)),
            [],
        )
        for depth, level in enumerate(levels):
            child_parents = [
                child_level.parents for child_level in levels[depth + 1 : depth + 2]
            ]
            follower_counts = (
                np.bincount(*child_parents)
                if child_parents
                else np.zeros_like(level.counts)
            )
            for node, prefix in _get_boundary_nodes(ngrams, level, depth + 1).items():
                level.counts[node], follower_counts[node] = boundary_totals[prefix]
            if depth:
                context_counts = levels[depth - 1].counts[level.parents]
                terms = [(level.counts - discounts[depth]) / context_counts]
            else:
                terms = [(level.counts + 1) / outcomes]
            if child_parents:
                terms.append(discounts[depth + 1] * follower_counts / level.counts)
            codes.append(np.stack([quantiser.codes(term) for term in terms], axis=1))
        write_trie(layout.file(shard["shard"][0].as_py()), ngrams, levels, codes)
        yield shard.select(["shard"])


def _look_up_ngrams(
    layout: ShardLayout,
    quantiser: Quantiser,
    first_shard: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    open_trie = lru_cache(1)(lambda shard: Trie(layout.file(shard), quantiser.dtype))
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(shards)), len(batch)]
        ):
            sizes = Texts.of(batch["word_0"][start:end]).sizes // layout.id_width
            for rows in bounded_slices(sizes, _NGRAM_BATCH_SIZE):
                requests = batch[start:end][rows]
                codes = open_trie(max(shards[start], first_shard)).lookup(
                    layout.unpack(requests)
                )
                packed_codes = pack_binary_rows(
                    codes, np.append(0, sizes[rows].cumsum())
                )
                yield requests.select(["block", "shard"]).append_column(
                    "codes", packed_codes
                )


def _score_block(
    layout: ShardLayout,
    quantiser: Quantiser,
    outcomes: int,
    block: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    """Score each text in a block from the codes on the trie path of each token's n-gram."""
    routed = layout.route(layout.ngrams_of(block))
    inverse_indices = np.empty_like(routed.order)
    inverse_indices[routed.order] = np.repeat(
        np.arange(len(routed.firsts)), routed.copies
    )
    codes = Texts.of(answers.sort_by("shard")["codes"]).data.view(quantiser.dtype)
    codes = codes.reshape(len(routed.firsts), -1).take(inverse_indices, axis=0).T

    sizes = flatten_list_array(block["n_tokens"]) + 1
    positions = concat_ranges(0, sizes)
    probs = quantiser.values(if_absent=1 / outcomes)[codes[0]]
    for depth in range(1, layout.order):
        backoff = quantiser.values(if_absent=1)[np.roll(codes[2 * depth - 1], depth)]
        discounted = quantiser.values(if_absent=0)[np.roll(codes[2 * depth], depth)]
        probs = np.where(positions >= depth, discounted + backoff * probs, probs)
    starts = np.flatnonzero(positions == 0)
    probs[starts] = 1
    per_text = {
        name: block[name].combine_chunks().flatten() for name in _PER_TEXT_COLUMNS
    }
    return pa.table({**per_text, "score": np.add.reduceat(np.log10(probs), starts)})


@dataclass(frozen=True)
class NgramModel:
    """A vocabulary and a sharded trie in shared storage. Shard files start at `first_shard`."""

    vocabulary: Vocabulary
    layout: ShardLayout
    quantiser: Quantiser
    first_shard: int

    def _score_blocks(self, blocks: DataFrame) -> DataFrame:
        zero_scores = blocks.select(inline(arrays_zip(*_PER_TEXT_COLUMNS))).withColumn(
            "score", lit(0.0)
        )
        if not self.vocabulary.n_tokens:
            return zero_scores
        # Any task can open any shard, so Spark can split the skewed partition of a hot shard.
        lookup_results = (
            _to_shards(blocks, self.layout, counted=False)
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                partial(_look_up_ngrams, self.layout, self.quantiser, self.first_shard),
                "block bigint, shard bigint, codes binary",
            )
        )
        score_block = partial(
            _score_block, self.layout, self.quantiser, self.vocabulary.outcomes
        )
        cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
        return cogrouped.applyInArrow(score_block, zero_scores.schema.toNullable())

    def _score_part(self, docs: DataFrame) -> DataFrame:
        with ExitStack() as stack:
            with stored_briefly(build_token_blocks(docs), "tokens") as tokens:
                blocks = stack.enter_context(
                    stored_briefly(self.vocabulary.encode(tokens), "ids")
                )
            return materialize(self._score_blocks(blocks), "scores")

    def score(self, docs: DataFrame, passes: int = 2) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

        `score` is the model's log10 probability of the full text including its end token, and
        `base_score` is the same under add-one unigrams. Null text is treated as empty and has only
        the end token. Rows are scored independently regardless of id, and other columns are
        ignored. A model trained on no texts scores 0.

        Rows are hash-partitioned into `passes` sequential passes to reduce peak disk usage.
        """
        bucket = pmod(xxhash64("doc_id"), passes)
        return union_all(
            self._score_part(docs.where(bucket == i)) for i in range(passes)
        )


def fit_ngram_model(
    docs: DataFrame, order: int = 3, code_bits: int = 8, shard_tokens: int = 2**20
) -> NgramModel:
    """Count every n-gram in the full texts and store probabilities quantised to `code_bits` bits.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased. Null text is treated as empty, and
    rows are not deduplicated. `shard_tokens` only affects partitioning.
    """
    if order < 1 or code_bits not in (8, 16):
        raise ValueError("The order must be at least 1, and codes have 8 or 16 bits.")
    with ExitStack() as stack:
        with stored_briefly(build_token_blocks(docs), "tokens") as tokens:
            vocabulary = Vocabulary.count(tokens, shard_tokens)
            blocks = stack.enter_context(
                stored_briefly(vocabulary.encode(tokens), "ids")
            )
        layout = _plan_layout(blocks, vocabulary, order, shard_tokens)
        partial_counts = _to_shards(blocks, layout, counted=True).groupBy("shard")
        schema = f"shard bigint, {layout.columns}, counts binary, {_SUMMARY_SCHEMA}"

        def merge_counts(shard: pa.Table) -> pa.Table:
            return _merge_shard_counts(layout, shard)

        merged_counts = partial_counts.applyInArrow(merge_counts, schema)
        counts = stack.enter_context(stored_briefly(merged_counts, "counts"))
        boundary_totals = materialize(_aggregate_boundary_nodes(counts), "edges")
        quantiser = Quantiser(code_bits, math.log10(vocabulary.outcomes) + 2)
        discounts = _estimate_discounts(counts, boundary_totals, order)
        write = partial(
            _write_shards, layout, quantiser, vocabulary.outcomes, discounts
        )
        shards = _with_boundary_totals(counts, boundary_totals)
        written_shards = materialize(shards.mapInArrow(write, "shard bigint"), "shards")
        first_shard = written_shards.agg(F.min("shard")).first()[0] or 0
    return NgramModel(vocabulary, layout, quantiser, first_shard)
