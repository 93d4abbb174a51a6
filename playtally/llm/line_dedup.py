"""Hash-based deduplication of lines, sentences or paragraphs, keeping the first occurrence.

Units are normalised, hashed and grouped by digest across the corpus. Map-side aggregation reduces
each group to its first occurrence before the shuffle, and only that occurrence is joined back to
its document. A line that appears in every document therefore causes no skew.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    collect_list,
    inline,
    lit,
    min_by,
    struct,
)

from playtally.llm.arrays import list_array, sizes_to_offsets
from playtally.llm.tables import DocumentKeys
from playtally.llm.text import apply_to_texts, text_slices, sanitize_utf8

# The delimiter that ends each unit. Prose is often stored with one paragraph per line, so
# "sentence" splits at sentence endings as well as line breaks.
UNIT_DELIMITERS = {
    "paragraph": re.compile(r"\n\s*\n"),
    "line": re.compile(r"\n(?:\s*\n)?"),
    "sentence": re.compile(r"[.!?\n](?:(?<=\n)|\s)\s*"),
}
_UNITS_SCHEMA = "array<struct<high: bigint, low: bigint, number: int>>"
_DEDUP_RESULT_SCHEMA = (
    "struct<text: string, n_units: int, removed: array<struct<start: int, end: int>>>"
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_DEDUP_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "n_units": pa.int32(), "removed": pa.list_(_SPAN_TYPE)}
)


def unit_spans(text: str, unit: str) -> list[tuple[int, int]]:
    """Return the character spans of non-blank units, including their trailing delimiters."""
    bounds = [
        0,
        *(match.end() for match in UNIT_DELIMITERS[unit].finditer(text)),
        len(text),
    ]
    return [(start, end) for start, end in pairwise(bounds) if text[start:end].strip()]


def normalise(unit_text: str) -> str:
    """Normalise a unit for comparison: apply NFKC, case-fold and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", unit_text).casefold().split())


def _iter_line_spans(text: str, unit: str) -> Iterator[tuple[int, tuple[int, int]]]:
    """Iterate over the line spans also compared in sentence mode, indexed downwards from -1."""
    return zip(count(-1, -1), unit_spans(text, "line") if unit == "sentence" else ())


def _hash_distinct_units(column: pa.Array, unit: str) -> pa.Array:
    """Return the 128-bit digest and first-occurrence index of each distinct unit in each text."""
    digests, indices, counts = [], [], []
    for text in column.fill_null("").to_pylist():
        first_index_by_digest = {}
        indexed_spans = chain(
            enumerate(unit_spans(text, unit)), _iter_line_spans(text, unit)
        )
        for index, (start, end) in indexed_spans:
            # Lines use a separate seed, so they are never treated as duplicates of sentences.
            normalised = normalise(text[start:end]).encode()
            first_index_by_digest.setdefault(
                xxhash.xxh3_128_digest(normalised, int(index < 0)), index
            )
        digests += first_index_by_digest.keys()
        indices += first_index_by_digest.values()
        counts.append(len(first_index_by_digest))
    digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    units = pa.StructArray.from_arrays(
        [digest_halves[:, 0], digest_halves[:, 1], np.array(indices, np.int32)],
        ["high", "low", "number"],
    )
    return list_array(sizes_to_offsets(counts), units)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort spans and merge those that are adjacent or overlapping."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_duplicate_units(
    text: str | None, first_indices: list[int] | None, unit: str, min_chars: int
) -> tuple:
    if text is None:
        return None, 0, []
    units, first_indices = unit_spans(text, unit), set(first_indices or ())
    duplicate_runs = _merge_spans(
        span for index, span in enumerate(units) if index not in first_indices
    )
    duplicate_lines = [
        span
        for index, span in _iter_line_spans(text, unit)
        if index not in first_indices
    ]
    removed = _merge_spans(
        duplicate_lines
        + [(start, end) for start, end in duplicate_runs if end - start >= min_chars]
    )
    bounds = [0, *(bound for span in removed for bound in span), len(text)]
    deduplicated_text = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return deduplicated_text, len(units), removed


def remove_repeated_units(
    docs: DataFrame, unit: str = "line", min_chars: int = 0, rank: Column | None = None
) -> DataFrame:
    """Return all rows with duplicate lines, sentences or paragraphs removed from `text`.

    The first occurrence is kept, ordering by `rank` if given, then `doc_id` (both ascending, nulls
    last), then text hash, then position. A run of duplicate units is removed only if it has at least
    `min_chars` characters, which preserves short phrases that match by chance. In sentence mode,
    duplicates of whole lines are also removed, regardless of length.

    Adds or overwrites `n_units`, `removed` (half-open [`start`, `end`) character spans in the
    original text) and `n_removed` (the number of characters removed); other columns pass through.
    Null and blank texts are unchanged, and long texts are not truncated. Rows with the same id and
    text count as one document and get the same result. Empty input produces empty output.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"The unit must be one of {', '.join(UNIT_DELIMITERS)}.")
    keys = DocumentKeys.of(docs)
    sort_key = keys.key
    if rank is not None or not keys.are_ids:
        rank_cols = [F.col("doc_id")] if rank is None else [rank, F.col("doc_id")]
        sort_fields = [
            *(field for col in rank_cols for field in (col.isNull(), col)),
            keys.key,
        ]
        sort_key = struct(
            *(field.alias(f"part_{i}") for i, field in enumerate(sort_fields))
        )

    units = apply_to_texts(
        lambda column: _hash_distinct_units(column, unit), _UNITS_SCHEMA, "text"
    )
    first_occurrences = (
        docs.select(keys.key.alias("key"), sort_key.alias("order"), inline(units))
        .groupBy("high", "low")
        .agg(
            min_by("key", "order").alias("key"),
            min_by("number", "order").alias("number"),
        )
        .select("key", "number")
        .repartition("key")
        .groupBy("key")
        .agg(collect_list("number").alias("earliest"))
    )

    @arrow_udf(_DEDUP_RESULT_SCHEMA)
    def deduplicate(texts: pa.Array, first_indices: pa.Array) -> pa.Array:
        def iter_chunks() -> Iterator[pa.Array]:
            for rows in text_slices(texts):
                pairs = zip(texts[rows].to_pylist(), first_indices[rows].to_pylist())
                yield pa.array(
                    [_remove_duplicate_units(*pair, unit, min_chars) for pair in pairs],
                    _DEDUP_RESULT_TYPE,
                )

        return pa.concat_arrays([pa.array([], _DEDUP_RESULT_TYPE), *iter_chunks()])

    removed_chars = aggregate(
        "cut.removed", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return (
        keys.wrap(docs.drop("n_units", "removed", "n_removed"))
        .join(first_occurrences, "key", "left")
        .select("others", deduplicate(sanitize_utf8(), "earliest").alias("cut"))
        .select("others.*", "cut.*", removed_chars.alias("n_removed"))
    )
