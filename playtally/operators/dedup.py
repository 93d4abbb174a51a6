"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, first, min_by, row_number, struct


def dedup_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to `order_by` (ascending sorts nulls first).

    Spark applies the window group limit both before and after the shuffle, so a heavily
    duplicated key shuffles only one row per map task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def dedup_any(
    df: DataFrame, keys: Sequence[str], stable: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key, chosen arbitrarily among those with the lowest `stable` values.

    Include any downstream shuffle keys in `stable`. Otherwise a task retried after executor loss
    could pick a different duplicate and send it to a different partition.

    Each row is aggregated as a single struct. `dropDuplicates` uses one aggregate per column
    instead, which takes twice as long on wide rows.
    """
    row_struct = struct(*df.columns)
    selected_row = min_by(row_struct, struct(*stable)) if stable else first(row_struct)
    return df.groupBy(*keys).agg(selected_row.alias("_row")).select("_row.*")
