"""Z-order sort keys for clustering rows by multiple columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    from_json,
    get,
    lit,
    shiftleft,
    size,
    sort_array,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType

from playtally.functions.arrays import array_literal, count_at_most

BUCKET_BITS = 8
# At this sample size, a boundary's rank error exceeds 1% with probability below 1 in 100,000.
SAMPLE_ROWS = 65_536


def quantile_boundaries(
    df: DataFrame,
    columns: Mapping[str, Column],
    ranges: int,
    row_count: int | None = None,
) -> dict[str, Column]:
    """Return a constant boundary array per column, splitting it into `ranges` similar-size buckets.

    Spark's quantile sketches only support numeric types, so a fixed-size sample is used instead.
    """
    row_count = df.count() if row_count is None else row_count
    projected_df = df.select(*(column.alias(name) for name, column in columns.items()))
    sample_df = projected_df.sample(SAMPLE_ROWS / max(row_count, SAMPLE_ROWS), seed=0)

    def build_boundaries_json(sorted_col: str) -> Column:
        def get_boundary(index: Column) -> Column:
            return get(sorted_col, (index / ranges * size(sorted_col)).cast("int"))

        return to_json(
            array_compact(
                transform(array_literal(range(1, ranges), "int"), get_boundary)
            )
        )

    boundaries_row = (
        sample_df.agg(*(sort_array(collect_list(name)).alias(name) for name in columns))
        .select(*(build_boundaries_json(name).alias(name) for name in columns))
        .first()
    )
    return {
        field.name: from_json(
            lit(boundaries_row[field.name]), ArrayType(field.dataType)
        )
        for field in projected_df.schema
    }


def interleave_bits(buckets: Sequence[Column], bits: int = BUCKET_BITS) -> Column:
    """Return the Morton code of the bucket IDs; the first is most significant at each bit level."""
    num_columns = len(buckets)
    if num_columns * bits > 31:
        raise ValueError(f"{num_columns} columns of {bits} bits do not fit an int")
    morton_lookup = array_literal(
        [
            sum((bucket_id >> bit & 1) << (bit * num_columns) for bit in range(bits))
            for bucket_id in range(2**bits)
        ],
        "int",
    )
    shifted = [
        shiftleft(get(morton_lookup, bucket), offset)
        for offset, bucket in enumerate(reversed(buckets))
    ]
    return reduce(lambda key, part: key.bitwiseOR(part), shifted)


def with_zorder_key(
    df: DataFrame,
    columns: Mapping[str, Column],
    bits: int = BUCKET_BITS,
    row_count: int | None = None,
) -> DataFrame:
    """Add a quantile bucket column for each name in `columns`, and their interleaved `z_key`."""
    boundaries = quantile_boundaries(df, columns, 2**bits, row_count)
    buckets = {
        name: count_at_most(boundaries[name], 2**bits - 1, columns[name])
        for name in columns
    }
    z_key = interleave_bits([col(name) for name in columns], bits)
    return df.withColumns(buckets).withColumn("z_key", z_key)
