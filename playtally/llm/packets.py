"""Pack small integers into binary values so that Spark shuffles one row per run, not per token."""

import numpy as np
import pyarrow as pa

from playtally.llm.hashing import sliding_uint64_view
from playtally.llm.text import Texts


def min_byte_width(max_value: int) -> int:
    """Return the number of bytes needed to store any integer from 0 to `max_value`."""
    return max(-(-int(max_value).bit_length() // 8), 1)


def pack_binary_rows(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the matrix rows between each pair of consecutive offsets into one binary value."""
    records = np.ascontiguousarray(records)
    byte_offsets = (np.asarray(offsets) * records.shape[1] * records.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(records.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def pack(values: np.ndarray, width: int, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack integers into a binary column using `width` bytes per value.

    Values are split into rows at `offsets`, or packed into a single row if it is omitted.
    """
    records = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return pack_binary_rows(records, [0, len(values)] if offsets is None else offsets)


def unpack(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Unpack all rows into a flat int64 array. Eight-byte values may be returned as negative."""
    values = sliding_uint64_view(Texts.of(column).data)[:-1:width] & np.uint64(
        2 ** (8 * width) - 1
    )
    return values.view(np.int64)


def non_empty_runs(
    split_points: np.ndarray, total: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split `total` values at `split_points` and return the non-empty runs' indices and offsets."""
    offsets = np.concatenate([[0], split_points, [total]])
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    return non_empty_indices, np.append(offsets[non_empty_indices], total)
