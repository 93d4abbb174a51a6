"""Compressed columnar serialization to reduce the shuffle size of wide rows.

Spark's row format reserves a slot for every column, even when null, so a shuffled row is over three
times its stored size. Rows with the same shuffle key can instead be sent as one Parquet packet.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Approximate number of bytes each task buffers in memory before packing.
BUFFER_BYTES = 32 * 2**20
# Below this column count, the savings do not justify the packing overhead.
WIDE_COLUMNS = 50
# With any lower limit, Spark sums the sizes of all columns after writing each row to Arrow, which
# accounts for a third of the runtime. The limit on records per batch still applies.
PACKING_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
_PLAIN_TYPES = {"string", "boolean", "int", "bigint", "double", "date", "timestamp"}
_PACKED_TYPES = _PLAIN_TYPES | {f"array<{name}>" for name in _PLAIN_TYPES}

Batches = Iterator[pa.RecordBatch]


def should_pack(rows: DataFrame) -> bool:
    """Return whether the schema is wide enough to pack and all its types round-trip unchanged."""
    types = [dtype for _, dtype in rows.dtypes]
    return len(types) >= WIDE_COLUMNS and set(types) <= _PACKED_TYPES


def pack(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Serialize rows by key without a shuffle, returning `keys` and a binary `packet` column."""
    keys, max_buffer_bytes = list(keys), BUFFER_BYTES

    # Nested functions are serialized with the task, so executors do not need this package.
    def serialize_batches(buffered_batches: list[pa.RecordBatch]) -> Batches:
        table = pa.Table.from_batches(buffered_batches).combine_chunks()
        indexed_keys = table.select(keys).append_column(
            "_place", pa.array(np.arange(len(table)))
        )
        groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_place", "list")]
        )
        options = {
            "compression": "zstd",
            "write_statistics": False,
            "store_schema": False,
        }
        packets = []
        for row_indices in groups["_place_list"]:
            sink = pa.BufferOutputStream()
            pq.write_table(table.take(row_indices.values), sink, **options)
            packets.append(sink.getvalue().to_pybytes())
        packed = groups.select(keys).append_column(
            "packet", pa.array(packets, pa.binary())
        )
        yield from packed.to_batches()

    def pack_partition(batches: Batches) -> Batches:
        buffered_batches, buffered_bytes = [], 0
        for batch in batches:
            buffered_batches.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= max_buffer_bytes:
                yield from serialize_batches(buffered_batches)
                buffered_batches, buffered_bytes = [], 0
        if buffered_batches:
            yield from serialize_batches(buffered_batches)

    schema = StructType([rows.schema[name] for name in keys]).add("packet", "binary")
    return rows.mapInArrow(pack_partition, schema)


def unpack(packets: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize packets into rows with the given schema, without a shuffle."""

    def unpack_partition(batches: Batches) -> Batches:
        for batch in batches:
            for packet in batch["packet"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(packet.as_buffer()))
                yield from parquet_file.iter_batches(batch_size=8192, use_threads=False)

    return packets.select("packet").mapInArrow(unpack_partition, schema)
