"""Exact substring deduplication by suffix sorting over a prefix-free parse.

1. Parse all texts and count their triggers. A trigger that occurs once is alone in its suffix
   array partition, so its windows are resolved as unique without shuffling any text.
2. Aggregate the remaining phrases, each with the part of the parse its windows cover, into a
   dictionary with counts. The more repetitive the corpus, the more this reduces the data.
3. Sort each trigger's suffixes (see `prefix_free`) and compare adjacent ones.
4. Join the unique windows back to their documents and remove the bytes covered by all others.

Only unique windows are emitted, each for a single document, so frequent passages can't skew a join.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import StructType

from playtally.llm.arrays import (
    flatten_list_array,
    list_array,
    merge_intervals,
    sizes_to_offsets,
    concat_ranges,
    element_row_indices,
    run_start_mask,
    rebatch_by_key,
)
from playtally.llm.hashing import hash_spans
from playtally.llm.key_filter import KeyFilter
from playtally.llm.prefix_free import Parser, Phrases, unique_window_mask
from playtally.llm.tables import DocumentKeys, materialize
from playtally.llm.text import Texts, text_batches

# The hot-trigger threshold is a quarter of the phrases per task, clamped to these bounds.
LEAST_HOT_PHRASES = 1000
MOST_PHRASES_OF_A_TRIGGER = 100_000
_PHRASE_BATCH_SIZE = 30_000

# A `run` of consecutive windows is packed into one integer: start_byte * parser.gap + length - 1.
_COUNTS_SCHEMA = "trigger bigint, copies bigint, key bigint, run bigint"
_ENTRY_SCHEMA = f"{_COUNTS_SCHEMA}, head binary, tail binary"
_ADDED_COLUMNS_SCHEMA = "text string, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def _build_trigger_count_columns(
    parser: Parser,
    batch: pa.RecordBatch,
    texts: Texts,
    phrases: Phrases,
    digests: np.ndarray,
    counts: np.ndarray,
) -> dict:
    starts = phrases.first - texts.offsets[phrases.owner]
    return {
        "trigger": digests.view(np.int64),
        "copies": counts,
        "key": batch["key"].take(phrases.owner),
        "run": starts * parser.gap + phrases.last - phrases.first,
    }


def _count_triggers(
    parser: Parser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        texts = Texts.of(batch["text"])
        for phrases in parser.phrases(texts):
            digests = parser.trigger_digests(texts, phrases)
            digests, first_idx, counts = np.unique(
                digests, return_index=True, return_counts=True
            )
            yield pa.record_batch(
                _build_trigger_count_columns(
                    parser, batch, texts, phrases[first_idx], digests, counts
                )
            )


def _run_bounds(
    parser: Parser, runs: pa.Array, texts: Texts
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a list column of runs into sorted intervals of window starts in the text buffer."""
    text_offsets = np.repeat(texts.offsets[:-1], runs.value_lengths().to_numpy())
    starts, deltas = np.divmod(
        np.sort(flatten_list_array(runs) + text_offsets * parser.gap), parser.gap
    )
    return starts, starts + deltas + 1


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    buffers = [
        sizes_to_offsets(sizes).astype(np.int32),
        data[concat_ranges(starts, sizes)],
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
    )


def _deduplicate_phrases(
    parser: Parser, texts: Texts, phrases: Phrases, counts: np.ndarray | None = None
) -> tuple[Phrases, np.ndarray, np.ndarray]:
    """Deduplicate phrases by window content; return the distinct phrases, digests and counts."""
    digests = hash_spans(
        texts.data, phrases.first, phrases.last - phrases.first + parser.window
    )
    digests, first_idx, inverse = np.unique(
        digests, return_index=True, return_inverse=True
    )
    return phrases[first_idx], digests, np.bincount(inverse, counts).astype(np.int64)


def _build_dictionary_entries(
    parser: Parser, hot: KeyFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        texts = Texts.of(batch["text"])
        resolved_starts, _ = _run_bounds(parser, batch["settled"], texts)
        for phrases in parser.phrases(texts):
            phrases, _, counts = _deduplicate_phrases(
                parser, texts, phrases[~np.isin(phrases.first, resolved_starts)]
            )
            digests = parser.trigger_digests(texts, phrases)
            is_hot = hot.passes(digests)
            non_hot = phrases[~is_hot]
            tail_starts = non_hot.trigger + parser.core
            yield pa.record_batch(
                {
                    **_build_trigger_count_columns(
                        parser, batch, texts, non_hot, digests[~is_hot], counts[~is_hot]
                    ),
                    "head": _extract_byte_ranges(
                        texts.data, non_hot.first, non_hot.trigger - non_hot.first
                    ),
                    "tail": _extract_byte_ranges(
                        texts.data,
                        tail_starts,
                        non_hot.last + parser.window - tail_starts,
                    ),
                }
            )

            # To avoid skew, partition hot triggers at the finest granularity: by window.
            sizes = np.where(is_hot, phrases.last - phrases.first + 1, 0)
            phrase_idx = element_row_indices(sizes)
            starts = concat_ranges(phrases.first, sizes)
            windows = Phrases(phrases.owner[phrase_idx], starts, starts, starts)
            distinct_windows = _deduplicate_phrases(
                parser, texts, windows, counts[phrase_idx]
            )
            columns = _build_trigger_count_columns(
                parser, batch, texts, *distinct_windows
            )
            empty_bytes = pa.repeat(b"", len(columns["run"]))
            yield pa.record_batch({**columns, "head": empty_bytes, "tail": empty_bytes})


def _find_unique_runs(
    parser: Parser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entries in rebatch_by_key(batches, "trigger", _PHRASE_BATCH_SIZE):
        heads = Texts.of(entries["head"])
        tails = Texts.of(entries["tail"])
        group_ids = np.cumsum(run_start_mask(entries["trigger"].to_numpy()))
        is_unique = unique_window_mask(group_ids, heads, tails, parser.gap)
        # A window split off from a hot trigger is the only entry in its group.
        is_unique[heads.sizes + tails.sizes == 0, 0] = True
        is_unique[entries["copies"].to_numpy() > 1] = False
        entry_idx, offsets = np.nonzero(
            np.diff(is_unique, axis=1, prepend=False, append=False)
        )
        entry_idx = entry_idx[::2]
        min_offset = offsets[::2]
        max_offset = offsets[1::2] - 1
        trigger_pos = (entries["run"].to_numpy() // parser.gap + heads.sizes)[entry_idx]
        runs = (trigger_pos - max_offset) * parser.gap + max_offset - min_offset
        yield pa.record_batch(
            {"key": entries["key"].to_numpy()[entry_idx], "run": runs}
        )


def _remove_duplicate_spans(
    parser: Parser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        texts = Texts.of(batch["text"])
        # Duplicate windows fill the gaps between unique runs, but none start in a text's last bytes.
        unique_starts, unique_ends = _run_bounds(parser, batch["lone"], texts)
        start_limits = np.maximum(
            texts.offsets[1:] - parser.window + 1, texts.offsets[:-1]
        )
        starts = np.sort(np.append(unique_ends, texts.offsets))[:-1]
        ends = np.sort(np.append(unique_starts, start_limits))
        starts, ends = starts[starts < ends], ends[starts < ends] + parser.window - 1
        # Shift each text by its index so that spans from different texts are never merged.
        text_idx = texts.text_at(starts)
        shifted_offsets = texts.offsets + np.arange(len(texts) + 1)
        starts, ends = merge_intervals(starts + text_idx, ends + text_idx)
        span_offsets = np.searchsorted(starts, shifted_offsets)
        spans = np.stack([starts, ends]) - np.repeat(
            shifted_offsets[:-1], np.diff(span_offsets)
        )

        deduped_bytes = batch["text"].cast(pa.binary()).to_pylist()
        valid_utf8 = list(deduped_bytes)
        for row in np.flatnonzero(np.diff(span_offsets)):
            bounds = [
                0,
                *spans[:, span_offsets[row] : span_offsets[row + 1]].T.ravel(),
                None,
            ]
            chunks = [
                deduped_bytes[row][start:end]
                for start, end in zip(bounds[::2], bounds[1::2])
            ]
            deduped_bytes[row] = b"".join(chunks)
            valid_utf8[row] = "".join(
                chunk.decode(errors="ignore") for chunk in chunks
            ).encode()
        removed_spans = pa.StructArray.from_arrays(spans, ["start", "end"])
        yield pa.record_batch(
            {
                "others": batch["others"],
                "text": pa.array(valid_utf8, pa.binary()).view(pa.string()),
                "n_bytes": texts.sizes,
                "removed": list_array(span_offsets, removed_spans),
                "kept": pa.array(deduped_bytes, pa.binary()).fill_null(b""),
            }
        )


def _with_runs(docs: DataFrame, runs: DataFrame, col_name: str) -> DataFrame:
    # Repartition first: a document's runs are rarely co-located, so map-side aggregation won't help.
    doc_runs = (
        runs.repartition("key").groupBy("key").agg(collect_list("run").alias(col_name))
    )
    return docs.join(doc_runs, "key", "left").withColumn(
        col_name, coalesce(col_name, array())
    )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, hot_phrases: int | None = None
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once.

    All occurrences are removed, even if they overlap or are in the same text. Matches never span
    texts, and no rows are dropped. Adds or replaces `n_bytes`, `removed` (maximal removed byte
    spans, [`start`, `end`)) and `kept` (the remaining bytes); other columns pass through. `text`
    becomes the remaining bytes, without any partial characters left at span boundaries.

    Null text is treated as empty and stays null. Ids may be null or duplicated, and duplicate rows
    count as duplicate text. Texts are never truncated, and empty input gives empty output. Triggers
    with more than `hot_phrases` occurrences are spread across all tasks; results are unaffected.
    """
    if min_bytes < 2:
        raise ValueError("A repeat must be at least two bytes long.")
    parser = Parser(min_bytes)
    keyed_docs = DocumentKeys.of(docs).wrap(docs.drop("n_bytes", "removed", "kept"))
    aggs = [
        F.sum("copies").alias("copies"),
        F.min("key").alias("key"),
        F.min("run").alias("run"),
    ]
    count_col = col("copies")
    is_unique = col("copies") == 1

    triggers = materialize(
        keyed_docs.select("key", "text")
        .mapInArrow(partial(_count_triggers, parser), _COUNTS_SCHEMA)
        .groupBy("trigger")
        .agg(*aggs)
        .filter(is_unique | (count_col > (hot_phrases or LEAST_HOT_PHRASES)))
        .withColumn("trigger", when(~is_unique, col("trigger"))),
        "triggers",
    )
    if hot_phrases is None:
        rows_per_task = triggers.count() // int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        hot_phrases = min(
            max(rows_per_task // 4, LEAST_HOT_PHRASES), MOST_PHRASES_OF_A_TRIGGER
        )
    hot = KeyFilter.of(triggers.filter(count_col > hot_phrases), "trigger")

    # Both consumers below read all of its columns, so the texts are shuffled only once.
    docs_with_runs = _with_runs(
        keyed_docs, triggers.filter(is_unique).select("key", "run"), "settled"
    )
    zero = lit(0).cast("bigint")
    n_resolved = aggregate("settled", zero, lambda acc, run: acc + run % parser.gap + 1)
    unique_runs = (
        docs_with_runs.filter(
            n_resolved <= coalesce(octet_length("text"), lit(0)) - min_bytes
        )
        .mapInArrow(partial(_build_dictionary_entries, parser, hot), _ENTRY_SCHEMA)
        .groupBy("trigger", "head", "tail")
        .agg(*aggs)
        .repartition("trigger")
        .sortWithinPartitions("trigger")
        .mapInArrow(partial(_find_unique_runs, parser), "key bigint, run bigint")
    )
    output_schema = StructType(
        [keyed_docs.schema["others"], *StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)]
    )
    return (
        _with_runs(docs_with_runs, unique_runs, "lone")
        .select("others", "text", concat("settled", "lone").alias("lone"))
        .mapInArrow(partial(_remove_duplicate_spans, parser), output_schema)
        .select("others.*", "text", "n_bytes", "removed", "kept")
    )
