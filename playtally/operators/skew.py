"""Skew detection that finds groups too large for one task and computes their slice boundaries.

As in Spark's range partitioning, sampling only determines how work is split. Every row is still
processed, and results do not depend on the sample.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    from_json,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from playtally.functions.arrays import count_at_most

# Session config: groups at or below this row count are not worth splitting.
HOT_GROUP_ROWS_SETTING = "spark.playtally.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 200_000
# A group just above that threshold is split into at most this many slices.
MIN_SLICES_PER_HOT_GROUP = 8
SLICES_PER_PARTITION = 4
# Caps the number of boundaries embedded in a query plan and of slice summaries to broadcast.
MAX_TOTAL_SLICES = 65_536
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SkewedGroups:
    """`contains` flags rows in skewed groups; `slice_number` follows each group's sort order."""

    contains: Column
    slice_number: Column


def max_slices(spark: SparkSession) -> int:
    """Return the maximum number of slices for a single operation."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(SLICES_PER_PARTITION * num_partitions, MAX_TOTAL_SLICES)


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> SkewedGroups | None:
    """Return the groups that are too large for a single task, or None if there are none.

    Only slice boundaries and skewed group hashes are collected to the driver. Their number, like
    the sample size, is bounded by `max_slices` rather than by the data volume.
    """
    spark = df.sparkSession
    row_count = df.count()
    skew_threshold = int(
        spark.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
    )
    if row_count <= skew_threshold:
        return None

    rows_per_slice = math.ceil(
        max(skew_threshold / MIN_SLICES_PER_HOT_GROUP, row_count / max_slices(spark))
    )
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    fraction = samples_per_slice / rows_per_slice
    sort_key = struct(*keys, *order_by)
    group_window = Window.partitionBy(*keys)
    group_hash = xxhash64(lit(0), *keys)
    skew_stats = (
        df.select(*keys, *order_by)
        .sample(fraction, seed=0)
        .withColumn("_rank", row_number().over(group_window.orderBy(sort_key)))
        .withColumn("_group_rows", count("*").over(group_window) / fraction)
        .filter(
            (col("_group_rows") > skew_threshold)
            & (col("_rank") % samples_per_slice == 0)
        )
        .agg(
            count("*").alias("cut_count"),
            to_json(collect_list(sort_key)).alias("cuts"),
            collect_set(group_hash).alias("hashes"),
        )
        .first()
    )
    if not skew_stats.cut_count:
        return None

    boundaries_type = df.select(array(sort_key)).schema[0].dataType
    boundaries = sort_array(from_json(lit(skew_stats.cuts), boundaries_type))
    is_skewed = group_hash.isin(skew_stats.hashes)
    slice_number = when(
        is_skewed, count_at_most(boundaries, skew_stats.cut_count, sort_key)
    ).otherwise(0)
    return SkewedGroups(is_skewed, slice_number)
