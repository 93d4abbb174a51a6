"""One shard of an Elias-Fano n-gram trie (Pibiri and Venturini, 2017), as a memory-mapped file.

Level k stores the k-grams in sorted order. Its monotonic pointers give each context's range of
children. Word ids are ascending within a range, and each range is offset by the last value of the
previous one, so the whole level forms a single ascending sequence. A word is looked up by a
successor search for its id, relative to the start of its context's range.
"""

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs

from playtally.llm.arrays import run_start_mask
from playtally.llm.elias_fano import EliasFano, encode

_LEVEL_FIELDS = ("pointers", "words", "codes")


@dataclass(frozen=True)
class CountedLevel:
    """One trie level: each k-gram's first row in the sorted n-grams, count and parent index."""

    rows: np.ndarray
    counts: np.ndarray
    parents: np.ndarray


def build_counted_levels(ngrams: np.ndarray, counts: np.ndarray) -> list[CountedLevel]:
    """Build the trie levels from a matrix with one distinct n-gram per column, in sorted order."""
    levels = []
    is_node_start = np.zeros(len(counts), bool)
    row_to_node = np.zeros(len(counts), np.int64)
    for words in ngrams:
        is_node_start |= run_start_mask(words)
        start_rows = np.flatnonzero(is_node_start)
        levels.append(
            CountedLevel(
                start_rows, np.add.reduceat(counts, start_rows), row_to_node[start_rows]
            )
        )
        row_to_node = np.cumsum(is_node_start) - 1
    return levels


@dataclass(frozen=True)
class Quantiser:
    """Quantises probabilities from 1 down to `10 ** -decades`, with the finest steps near 1.

    Code 0 is reserved for n-grams that are not in the trie.
    """

    bits: int
    decades: float

    @property
    def dtype(self) -> np.dtype:
        """The unsigned integer dtype used to store codes."""
        return np.dtype(f"<u{self.bits // 8}")

    def codes(self, probabilities: np.ndarray) -> np.ndarray:
        """Quantise each probability to its nearest code."""
        scaled_neg_logs = (
            -np.log10(np.clip(probabilities, 10**-self.decades, 1)) / self.decades
        )
        return (1.5 + np.sqrt(scaled_neg_logs) * (2**self.bits - 2)).astype(self.dtype)

    def values(self, if_absent: float) -> np.ndarray:
        """Return a lookup table from code to probability, with `if_absent` for code 0."""
        scaled_neg_logs = np.linspace(0, 1, 2**self.bits - 1) ** 2
        return np.append(if_absent, 10 ** (-self.decades * scaled_neg_logs))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_trie(
    uri: str, ngrams: np.ndarray, levels: list[CountedLevel], codes: list[np.ndarray]
) -> None:
    """Write the levels to an Arrow file, with one row of `codes` per node.

    The write is atomic and idempotent: a retried task produces the same bytes.
    """
    records = []
    for words, level, level_codes in zip(ngrams, levels, codes):
        word_ids = words[level.rows]
        is_first_child = run_start_mask(level.parents)
        deltas = np.where(is_first_child, word_ids + 1, np.diff(word_ids, prepend=0))
        pointers = np.append(np.flatnonzero(is_first_child), len(word_ids))
        fields = encode(pointers), encode(np.append(0, np.cumsum(deltas))), level_codes
        records.append(
            {name: field.tobytes() for name, field in zip(_LEVEL_FIELDS, fields)}
        )
    table = pa.Table.from_pylist(
        records, pa.schema([(name, pa.large_binary()) for name in _LEVEL_FIELDS])
    )

    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)
    filesystem.move(temp_path, path)


class Trie:
    """A stored trie shard, memory-mapped on a mounted file system and otherwise read in full."""

    def __init__(self, uri: str, code_dtype: np.dtype):
        filesystem, path = _resolve_filesystem(uri)
        table = pa.ipc.open_file(filesystem.open_input_file(path)).read_all()
        self._levels = []
        for fields in zip(*table.columns):
            pointers, words, codes = (
                np.frombuffer(field.as_buffer(), np.uint8) for field in fields
            )
            words = EliasFano(words)
            codes = codes.view(code_dtype).reshape(words.size - 1, -1)
            self._levels.append((EliasFano(pointers), words, codes))

    def lookup(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the codes of all nodes on each n-gram's path, zero-padded after the last match."""
        rows = np.arange(ngrams.shape[1])
        nodes = np.zeros(ngrams.shape[1], np.int64)
        result_columns = []
        for word_ids, (pointers, words, codes) in zip(ngrams, self._levels):
            radix = word_ids.max(initial=0) + 1
            row_to_key, unique_keys = pd.factorize(nodes * radix + word_ids[rows])
            contexts, lookup_ids = np.divmod(unique_keys, radix)
            targets = words[pointers[contexts]] + lookup_ids + 1
            positions = np.minimum(words.successor(targets), pointers[contexts + 1])
            nodes = np.where(words[positions] == targets, positions - 1, -1)[row_to_key]
            matched = np.flatnonzero(nodes >= 0)
            rows, nodes = rows[matched], nodes[matched]
            for column in codes.T:
                result_columns.append(np.zeros(len(word_ids), codes.dtype))
                result_columns[-1][rows] = column[nodes]
        return np.stack(result_columns, axis=1)
