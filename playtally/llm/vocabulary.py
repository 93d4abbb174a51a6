"""Distributed word counting and id assignment for vocabularies too large for one machine.

Texts are tokenized into blocks of a few megabytes. Each block's distinct words are then sharded
by hash, so even a frequent word shuffles only one entry per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from playtally.llm.arrays import (
    find_sorted,
    flatten_list_array,
    list_array,
    sizes_to_offsets,
    iter_single_row_batches,
)
from playtally.llm.packets import non_empty_runs, pack, unpack, min_byte_width
from playtally.llm.tables import materialize
from playtally.llm.text import Texts, tokenize_whitespace, text_batches, text_slices

# Reserved ids: padding after the end of a text, start of text, and out-of-vocabulary words.
BEYOND_END, START, UNKNOWN, FIRST_WORD = range(4)
BLOCK_BYTES = 6 * 2**20

_END_HASH = np.uint64(0)
_HASH_BYTES = 8
_BLOCK_COUNT_BYTES = 4
_COUNT_BYTES = 6
_SHARD_SCHEMA = (
    "shard bigint, n_words bigint, n_tokens bigint, words binary, counts binary"
)


def _single_row_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return list_array([0, len(values)], values)


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_batches(batches, BLOCK_BYTES):
        hashes, lengths = [], []
        for row_slice in text_slices(block["text"]):
            words = tokenize_whitespace(block["text"][row_slice])
            hashes.append(
                np.insert(words.hashes, words.offsets[1:], _END_HASH).view(np.int64)
            )
            lengths.append(words.counts + 1)
        tokens, words = pd.factorize(np.concatenate(hashes), sort=True)
        yield pa.record_batch(
            {
                "doc_id": _single_row_list_array(block["doc_id"]),
                "n_tokens": _single_row_list_array(np.concatenate(lengths)),
                "n_words": [len(words)],
                "words": pack(words, _HASH_BYTES),
                "counts": pack(np.bincount(tokens), _BLOCK_COUNT_BYTES),
                "tokens": pack(tokens, min_byte_width(len(words))),
            }
        )


def build_token_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize whole texts into dictionary-encoded blocks, where `tokens` index into `words`.

    Each text is followed by an end token. Block ids are nondeterministic, so materialize the
    result.
    """
    texts = docs.select("doc_id", "text")
    schema = (
        f"doc_id array<{texts.schema[0].dataType.simpleString()}>, n_tokens array<bigint>, "
        "n_words bigint, words binary, counts binary, tokens binary"
    )
    return texts.mapInArrow(_tokenize_batches, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def _split_by_shard(
    blocks: DataFrame, shards: int, byte_widths: dict[str, int]
) -> DataFrame:
    """Split each block's packed columns, listed in `byte_widths`, into shards by hash range."""

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_bounds = (np.arange(1, shards) * 2**32 // shards - 2**31) << 32
        for block in iter_single_row_batches(batches):
            values = {
                name: unpack(block[name], width) for name, width in byte_widths.items()
            }
            words = values["words"]
            shard_ids, offsets = non_empty_runs(
                np.searchsorted(words, hash_bounds), len(words)
            )
            packed = {
                name: pack(values[name], width, offsets)
                for name, width in byte_widths.items()
            }
            block_ids = np.repeat(block["block"].to_numpy(), len(shard_ids))
            yield pa.record_batch({"block": block_ids, "shard": shard_ids, **packed})

    fields_ddl = ", ".join(f"{name} binary" for name in byte_widths)
    return blocks.select("block", *byte_widths).mapInArrow(
        split_blocks, f"block bigint, shard bigint, {fields_ddl}"
    )


def _merge_word_counts(pieces: pa.Table) -> pa.Table:
    word_idx, words = pd.factorize(unpack(pieces["words"], _HASH_BYTES), sort=True)
    counts = np.bincount(word_idx, unpack(pieces["counts"], _BLOCK_COUNT_BYTES))
    return pa.table(
        {
            "shard": pieces["shard"][:1],
            "n_words": [len(words)],
            "n_tokens": [int(counts.sum())],
            "words": pack(words, _HASH_BYTES),
            "counts": pack(counts, _COUNT_BYTES),
        }
    )


def _lookup_word_ids(
    shards: int, id_width: int, asked: pa.Table, own: pa.Table
) -> pa.Table:
    counts = unpack(own["counts"], _COUNT_BYTES)
    # Interleave ids across shards in descending frequency order, so frequent words get small ids.
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    ids = FIRST_WORD + ranks * shards + own["shard"].to_numpy()
    word_idx = find_sorted(
        unpack(own["words"], _HASH_BYTES), unpack(asked["words"], _HASH_BYTES)
    )
    offsets = Texts.of(asked["words"]).offsets // _HASH_BYTES
    return pa.table(
        {
            "block": asked["block"],
            "shard": asked["shard"],
            "ids": pack(np.append(ids, UNKNOWN)[word_idx], id_width, offsets),
            "counts": pack(np.append(counts, 0)[word_idx], _COUNT_BYTES, offsets),
        }
    )


def _remap_token_ids(
    id_width: int, outcomes: int, block: pa.Table, answers: pa.Table
) -> pa.Table:
    answers = answers.sort_by("shard")
    ids = unpack(answers["ids"], id_width)
    counts = unpack(answers["counts"], _COUNT_BYTES)
    tokens = unpack(block["tokens"], min_byte_width(len(ids)))
    starts = sizes_to_offsets(flatten_list_array(block["n_tokens"]))[:-1]
    base_scores = np.add.reduceat(np.log10((counts + 1) / outcomes)[tokens], starts)
    return (
        block.select(["block", "doc_id", "n_tokens"])
        .append_column(
            "n_known",
            _single_row_list_array(np.add.reduceat(np.sign(counts)[tokens], starts)),
        )
        .append_column("base_score", _single_row_list_array(base_scores))
        .append_column("ids", pack(np.insert(ids[tokens], starts, START), id_width))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A materialized table of sorted word hashes and their counts, with one row per shard."""

    table: DataFrame
    shards: int
    n_words: int
    n_tokens: int
    id_width: int

    @classmethod
    def count(cls, blocks: DataFrame, entries_per_shard: int) -> "Vocabulary":
        """Count all tokens in `blocks`, sending about `entries_per_shard` entries to each shard."""
        total_entries = blocks.agg(F.sum("n_words")).first()[0] or 1
        shards = math.ceil(total_entries / entries_per_shard)
        table = materialize(
            _split_by_shard(
                blocks, shards, {"words": _HASH_BYTES, "counts": _BLOCK_COUNT_BYTES}
            )
            .groupBy("shard")
            .applyInArrow(_merge_word_counts, _SHARD_SCHEMA),
            "vocabulary",
        )
        totals = table.agg(
            F.sum("n_words"), F.sum("n_tokens"), F.max("n_words")
        ).first()
        n_words, n_tokens, max_shard_words = (total or 0 for total in totals)
        return cls(
            table,
            shards,
            n_words,
            n_tokens,
            min_byte_width(FIRST_WORD + max_shard_words * shards),
        )

    @property
    def outcomes(self) -> int:
        """The add-one smoothing denominator: tokens + vocabulary size + 1 for unknown words."""
        return self.n_tokens + self.n_words + 1

    def encode(self, blocks: DataFrame) -> DataFrame:
        """Encode the blocks as word `ids`, prepending `START` to each text.

        Also adds each text's in-vocabulary token count (`n_known`) and add-one smoothed unigram
        log10 probability (`base_score`).
        """
        word_ids = (
            _split_by_shard(blocks, self.shards, {"words": _HASH_BYTES})
            .groupBy("shard")
            .cogroup(self.table.groupBy("shard"))
            .applyInArrow(
                partial(_lookup_word_ids, self.shards, self.id_width),
                "block bigint, shard bigint, ids binary, counts binary",
            )
        )
        schema = (
            f"block bigint, doc_id {blocks.schema['doc_id'].dataType.simpleString()}, "
            "n_tokens array<bigint>, n_known array<bigint>, base_score array<double>, ids binary"
        )
        return (
            blocks.select("block", "doc_id", "n_tokens", "tokens")
            .groupBy("block")
            .cogroup(word_ids.groupBy("block"))
            .applyInArrow(
                partial(_remap_token_ids, self.id_width, self.outcomes), schema
            )
        )
