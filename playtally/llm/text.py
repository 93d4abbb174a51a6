"""Flat byte views of Arrow string columns, and tokenizers that produce word hashes."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from playtally.llm.arrays import bounded_slices, concat_ranges, to_contiguous_array
from playtally.llm.hashing import hash_spans

# Maximum bytes of text a task processes at once, unless a single text is larger.
SLICE_BYTES = 2**20
# Per-row overhead, so that slices of empty texts are also bounded.
_ROW_BYTES = 16


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes with per-text offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = to_contiguous_array(column).cast(pa.large_binary()).fill_null(b"")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of True runs in `mask`, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )


@dataclass(frozen=True)
class Words:
    """A tokenized batch: word hashes, byte spans, and the index of each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, word_mask: np.ndarray) -> "Words":
        """Extract one word for each run of bytes selected by `word_mask`."""
        starts, ends = texts.runs(word_mask)
        hashes = hash_spans(texts.data, starts, ends - starts)
        return cls(hashes, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def ngram_starts(self, n: int) -> np.ndarray:
        """Return the starting word index of every n-gram that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - n + 1, 0))


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive character range."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def tokenize_whitespace(column: pa.Array | pa.ChunkedArray) -> Words:
    """Lowercase A-Z and split on ASCII whitespace."""
    texts = Texts.of(column)
    lowercased = texts.data + between(texts.data, "A", "Z") * np.uint8(32)
    return Words.of(Texts(lowercased, texts.offsets), ~is_whitespace(lowercased))


def tokenize_alphanumeric(column: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts into lowercase alphanumeric tokens.

    Non-ASCII characters count as letters, except Latin-1 symbols (U+0080 to U+00BF) and
    general punctuation (U+2000 to U+203F). Scripts without spaces must be segmented beforehand.
    """
    texts = Texts.of(pc.utf8_lower(column))
    data = texts.data
    word_mask = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    symbol_idx = np.flatnonzero(data[:-1] == 0xC2)
    punct_idx = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    word_mask[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return Words.of(texts, word_mask)


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 byte sequences with U+FFFD."""
    return make_valid_utf8(text).alias("text")


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_bytes`; a larger text gets its own slice."""
    return bounded_slices(
        pc.binary_length(column).fill_null(0).to_numpy() + _ROW_BYTES, max_bytes
    )


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `text`, or one oversized row."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def apply_to_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to bounded slices of a text column as an Arrow UDF, with one result per row."""

    def apply_in_slices(column: pa.Array) -> pa.Array:
        chunks = [func(column[row_slice]) for row_slice in text_slices(column)]
        return pa.concat_arrays(chunks or [func(column)])

    return arrow_udf(apply_in_slices, return_type)(sanitize_utf8(text))
