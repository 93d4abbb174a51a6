"""Benchmark contamination detection using rare n-gram seeds and Smith-Waterman alignment.

Training texts are only scanned. A bounded-size filter selects passages around candidate seeds,
passages are joined to benchmark items on those seeds, and each pair is aligned at word level. Case
and punctuation are ignored; substitutions, insertions and deletions only lower the score.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_min,
    array_union,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log10,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from playtally.llm.arrays import (
    bounded_slices,
    flatten_list_array,
    list_array,
    merge_intervals,
    sizes_to_offsets,
    concat_ranges,
)
from playtally.llm.hashing import hash_ngrams
from playtally.llm.key_filter import KeyFilter
from playtally.llm.tables import DocumentKeys, join_per_key, materialize
from playtally.llm.text import (
    apply_to_texts,
    tokenize_alphanumeric,
    text_batches,
    text_slices,
    sanitize_utf8,
)
from playtally.operators.joins import fits_broadcast, lookup_join

MATCH, MISMATCH, GAP = 2, -1, -1
# An n-gram is rare at or below this unigram-model probability, however many items contain it.
RARE_NGRAM_PROBABILITY = 1e-8
# Always keep this many of each item's rarest n-grams as seeds, even if they are common.
MIN_SEEDS = 4
# Also keep the rarest n-gram in each sliding window of this many words, to detect partial copies.
SEED_WINDOW_WORDS = 10
# Salt each seed's items into chunks of about this size to spread the join across tasks.
ITEMS_PER_CHUNK = 16
# Split longer items into overlapping parts to bound the size of each alignment.
PART_WORDS, PART_OVERLAP = 512, 128

_ALIGNMENT_BATCH_WORDS = 2**16
_ITEM_SCHEMA = "struct<item_words: array<bigint>, ngrams: array<bigint>>"
_PASSAGE_SCHEMA = "key bigint, origin bigint, words array<bigint>, hits array<struct<ngram: bigint, at: bigint>>"
_ALIGNMENT_SCHEMA = "struct<score: bigint, start: bigint, end: bigint>"


def smith_waterman(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return the score and passage start and end of the best local alignment for each row pair."""
    columns = np.arange(passages.shape[1] + 1)
    # Each cell is encoded as `score * scale + start`, where `start` is the alignment's first column.
    scale = len(columns)
    gap_penalties = GAP * scale * columns
    best = row = np.tile(columns, (len(items), 1))
    for words in items.T:
        diagonal = row[:, :-1] + scale * np.where(
            passages == words[:, None], MATCH, MISMATCH
        )
        row = np.maximum(row + GAP * scale, columns)
        row[:, 1:] = np.maximum(row[:, 1:], diagonal)
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        best = np.maximum(best, row)
    ends = (best // scale).argmax(axis=1)
    return np.stack([*np.divmod(best[np.arange(len(items)), ends], scale), ends])


def _pad_sequences(sequences: pa.Array, pad_value: int) -> np.ndarray:
    sizes = sequences.value_lengths().to_numpy()
    matrix = np.full((len(sequences), sizes.max()), pad_value)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = flatten_list_array(sequences)
    return matrix


def _align(items: pa.Array, passages: pa.Array) -> pa.Array:
    sizes = np.maximum(items.value_lengths(), passages.value_lengths())
    size_buckets = np.ceil(np.log2(sizes))
    alignments = np.zeros((3, len(items)), np.int64)
    for bucket in np.unique(size_buckets):
        bucket_rows = np.flatnonzero(size_buckets == bucket)
        for batch_slice in bounded_slices(sizes[bucket_rows], _ALIGNMENT_BATCH_WORDS):
            rows = bucket_rows[batch_slice]
            pairs = _pad_sequences(items.take(rows), 0), _pad_sequences(
                passages.take(rows), 1
            )
            alignments[:, rows] = smith_waterman(*pairs)
    return pa.StructArray.from_arrays(alignments, ["score", "start", "end"])


def _tokenise_items(n: int, column: pa.Array) -> pa.Array:
    words = tokenize_alphanumeric(column)
    ngrams = hash_ngrams(words.hashes, n)[words.ngram_starts(n)]
    fields = [
        list_array(words.offsets, words.hashes.view(np.int64)),
        list_array(
            sizes_to_offsets(np.maximum(words.counts - n + 1, 0)), ngrams.view(np.int64)
        ),
    ]
    return pa.StructArray.from_arrays(fields, ["item_words", "ngrams"])


def _split_benchmark_items(benchmark: DataFrame, n: int) -> DataFrame:
    """Deduplicate benchmark items and split them into overlapping parts with words and n-grams.

    `whole` identifies the original item and `item` identifies the part.
    """
    tokenised = apply_to_texts(partial(_tokenise_items, n), _ITEM_SCHEMA, "text").alias(
        "described"
    )
    last_start = greatest(size("described.item_words") - PART_WORDS, lit(0)) + 1
    part_starts = sequence(lit(1), last_start, lit(PART_WORDS - PART_OVERLAP))
    part_start = col("first")
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .select(xxhash64("item_id", "text").alias("whole"), "item_id", tokenised)
        .withColumn("first", explode(array_union(part_starts, array(last_start))))
        .select(
            "whole",
            "item_id",
            xxhash64("whole", part_start).alias("item"),
            F.slice("described.item_words", part_start, PART_WORDS).alias("item_words"),
            F.slice("described.ngrams", part_start, PART_WORDS - n + 1).alias("ngrams"),
        )
    )


def _count_words(
    item_words: KeyFilter,
    item_ngrams: KeyFilter,
    n: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count benchmark words occurring outside benchmark n-grams; count all others as word 0.

    Without this exclusion, a widely leaked item would make its own seeds look common.
    """
    for batch in filter(len, batches):
        partial_counts = []
        for rows in text_slices(batch["text"]):
            hashes = tokenize_alphanumeric(batch["text"][rows]).hashes
            count_mask = item_words.passes(hashes)
            hits = np.flatnonzero(item_ngrams.passes(hash_ngrams(hashes, n)))
            count_mask[hits[:, None] + np.arange(n)] = False
            partial_counts.append(np.unique(hashes * count_mask, return_counts=True))
        words, counts = map(np.concatenate, zip(*partial_counts))
        words, inverse = np.unique(words, return_inverse=True)
        yield pa.record_batch(
            {"word": words.view(np.int64), "uses": np.bincount(inverse, counts)}
        )


def _select_seeds(
    scored_ngrams: DataFrame, n: int, min_match_words: Column
) -> DataFrame:
    """Select n-grams that are rare, or the rarest in their item or in any sliding window over it.

    Windows span at most `min_match_words` words, so every qualifying exact match contains a seed.
    """
    sorted_ngrams = sort_array(collect_list(struct("place", "ngram", "rarity")))
    ranks = transform(
        "rated", lambda ngram: struct(-ngram.rarity, ngram.place.alias("place"))
    )
    window_size = greatest(
        least(min_match_words, lit(SEED_WINDOW_WORDS)) - n + 1, lit(1)
    ).cast("int")
    starts = sequence(lit(1), greatest(size("ranks") - window_size + 1, lit(1)))
    window_seeds = transform(
        starts, lambda start: array_min(F.slice("ranks", start, window_size))
    )
    item_seeds = F.slice(sort_array("ranks"), 1, MIN_SEEDS)
    is_rare = col("rarity") >= -1000 * np.log10(RARE_NGRAM_PROBABILITY)
    return (
        scored_ngrams.groupBy("item", "item_size")
        .agg(sorted_ngrams.alias("rated"))
        .withColumn("ranks", ranks)
        .withColumn("rarest", array_union(item_seeds["place"], window_seeds["place"]))
        .select("item", "item_size", "rarest", inline("rated"))
        .filter(is_rare | array_contains("rarest", col("place")))
        .select("ngram", "item", "item_size", "place")
    )


def _find_rare_seeds(
    texts: DataFrame, items: DataFrame, n: int, min_match_words: Column
) -> DataFrame:
    """Select each item's seed n-grams based on corpus-wide word frequencies."""
    ngrams = items.select(
        "item", "item_words", posexplode("ngrams").alias("place", "ngram")
    )
    words = ngrams.select(
        "item",
        "place",
        "ngram",
        size("item_words").alias("item_size"),
        explode(F.slice("item_words", col("place") + 1, n)).alias("word"),
    )
    count_words = partial(
        _count_words, KeyFilter.of(words, "word"), KeyFilter.of(ngrams, "ngram"), n
    )
    word_counts = materialize(
        texts.select("text")
        .mapInArrow(count_words, "word bigint, uses double")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses")),
        "word-counts",
    )
    total_words = word_counts.agg(F.sum("uses")).first()[0] or 0
    # Round -log10(probability) to integer thousandths so that sums are order-independent.
    rarity = F.round(-1000 * log10((coalesce("uses", lit(0)) + 1) / (total_words + 1)))
    scored_ngrams = (
        words.join(word_counts, "word", "left")
        .groupBy("item", "item_size", "place", "ngram")
        .agg(F.sum(rarity).alias("rarity"))
    )
    items_by_ngram = items.select(
        explode(array_distinct("ngrams")).alias("ngram")
    ).groupBy("ngram")
    return (
        join_per_key(
            _select_seeds(scored_ngrams, n, min_match_words),
            items_by_ngram.count(),
            ["ngram"],
        )
        .withColumn("share", pmod("item", ceil(col("count") / ITEMS_PER_CHUNK)))
        .drop("count")
    )


def _extract_passages(
    seeds: KeyFilter, n: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract passages within `reach` words of a candidate seed, with relative seed positions."""
    for batch in text_batches(batches):
        words = tokenize_alphanumeric(batch["text"])
        ngrams = hash_ngrams(words.hashes, n)
        hits = np.flatnonzero(seeds.passes(ngrams))
        doc_indices = np.searchsorted(words.offsets, hits, "right") - 1
        in_bounds = hits + n <= words.offsets[doc_indices + 1]
        hits = hits[in_bounds]
        doc_indices = doc_indices[in_bounds]
        # Offset positions by document index so passages from different documents never merge.
        starts, ends = merge_intervals(
            np.maximum(hits - reach, words.offsets[doc_indices]) + doc_indices,
            np.minimum(hits + reach, words.offsets[doc_indices + 1]) + doc_indices,
        )
        first_hit = np.searchsorted(hits + doc_indices, starts)
        sizes = ends - starts
        doc_indices = doc_indices[first_hit]
        hit_offsets = np.append(first_hit, len(hits))
        starts -= doc_indices
        positions = hits - np.repeat(starts, np.diff(hit_offsets))
        seed_hits = pa.StructArray.from_arrays(
            [ngrams[hits].view(np.int64), positions], ["ngram", "at"]
        )
        passage_words = words.hashes[concat_ranges(starts, sizes)].view(np.int64)
        yield pa.record_batch(
            {
                "key": batch["key"].take(doc_indices),
                "origin": starts - words.offsets[doc_indices],
                "words": list_array(sizes_to_offsets(sizes), passage_words),
                "hits": list_array(hit_offsets, seed_hits),
            }
        )


def _build_candidate_regions(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Build the regions to align with each item, grouping seeds that imply a similar item start."""
    hits = passages.select("key", "origin", inline("hits"))
    salted_keys = seeds.select("ngram", "share").distinct()
    hits = lookup_join(hits, salted_keys, ["ngram"], spread_by="key", how="inner")
    item_size = col("item_size")
    item_start = col("at") - col("place")
    margin = floor(item_size / 2)
    return (
        lookup_join(hits, seeds, ["ngram", "share"], spread_by="key", how="inner")
        .groupBy("key", "origin", "item", "item_size", floor(item_start / item_size))
        .agg(
            greatest(F.min(item_start) - margin, lit(0)).cast("int").alias("first"),
            (F.max(item_start) + item_size + margin).cast("int").alias("beyond"),
        )
        .join(
            passages.drop("hits").dropDuplicates(["key", "origin"]), ["key", "origin"]
        )
        .select(
            "key",
            "item",
            (col("origin") + col("first")).alias("origin"),
            F.slice("words", col("first") + 1, col("beyond") - col("first")).alias(
                "words"
            ),
        )
    )


def _find_matches(
    docs: DataFrame,
    key: Column,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    seed_words: int = 3,
    enough_words: int = 50,
) -> DataFrame:
    items = materialize(_split_benchmark_items(benchmark, seed_words), "items")
    texts = docs.select(key.alias("key"), sanitize_utf8())
    item_size = size("item_words")
    min_match_words = least(floor(col("item_size") * min_similarity), lit(enough_words))
    seeds = materialize(
        _find_rare_seeds(texts, items, seed_words, min_match_words), "seeds"
    )
    max_size = items.agg(F.max(item_size)).first()[0] or 0
    extract = partial(
        _extract_passages,
        KeyFilter.of(seeds, "ngram"),
        seed_words,
        max_size + max_size // 2,
    )
    regions = _build_candidate_regions(
        materialize(texts.mapInArrow(extract, _PASSAGE_SCHEMA), "passages"), seeds
    )

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it in the filter below.
    aligned = lookup_join(
        regions, items.drop("ngrams"), ["item"], "key", "inner"
    ).withColumn(
        "best",
        arrow_udf(_align, _ALIGNMENT_SCHEMA).asNondeterministic()(
            "item_words", "words"
        ),
    )
    similarity = col("best.score") / (MATCH * item_size)
    match = struct(
        similarity.alias("similarity"),
        "item_id",
        (col("origin") + col("best.start")).alias("start"),
        (col("origin") + col("best.end")).alias("end"),
    )
    is_match = (similarity >= min_similarity) | (
        col("best.score") >= MATCH * enough_words
    )
    return (
        aligned.filter(is_match)
        .groupBy("key", "whole")
        .agg(F.max(match).alias("match"))
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, `contaminated` and `matches` (best first) for each row of `docs`.

    `benchmark` must have `item_id` and `text` columns. Each match contains the `item_id`, the
    document word range [`start`, `end`), and `similarity`: the alignment score divided by the score
    of an exact copy. A match must reach `min_similarity` (default 0.5, equivalent to replacing a
    third of the words) or the score of `enough_words` (default 50) consecutive matching words.
    Seeds are `seed_words` (default 3) words long; shorter or null items never match. Items longer
    than 512 words use the similarity of their best-matching part.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Texts are searched
    in full, IDs may be null or duplicated, items are deduplicated, and other columns are ignored.
    """
    key = DocumentKeys.of(docs).key
    matches_by_doc = (
        _find_matches(docs, key, benchmark, **options)
        .groupBy("key")
        .agg(sort_array(collect_list("match"), asc=False).alias("matches"))
    )
    return (
        docs.select(key.alias("key"), "doc_id")
        .join(matches_by_doc, "key", "left")
        .select(
            "doc_id",
            isnotnull("matches").alias("contaminated"),
            coalesce("matches", array()).alias("matches"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    key = DocumentKeys.of(docs).key
    matched_keys = materialize(
        _find_matches(docs, key, benchmark, **options).select("key"), "contaminated"
    )
    return (
        docs.select(key.alias("key"), struct("*").alias("row"))
        .join(
            broadcast(matched_keys) if fits_broadcast(matched_keys) else matched_keys,
            "key",
            "left_anti",
        )
        .select("row.*")
    )
