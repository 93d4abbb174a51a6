"""Insert-only merges and upserts for partitioned tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playtally.operators.joins import join_null_safe, filter_by_keys
from playtally.runtime import persisted
from playtally.sources.table import Partition, Table


def find_rows_to_insert(
    source_df: DataFrame,
    target_df: DataFrame,
    key: str,
    offered_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the source rows whose non-null key is not in the target, for an insert-only merge.

    A shuffle hash join builds on the source keys, so the target keys are never sorted, nor
    shuffled if they are bucketed. `offered_keys` can be any DataFrame that contains the keys of
    `source_df` and is cheaper to compute.
    """
    offered_keys = (source_df if offered_keys is None else offered_keys).select(key)
    existing_keys = target_df.select(key).join(
        offered_keys.hint("shuffle_hash"), key, "left_semi"
    )
    return source_df.join(existing_keys, key, "left_anti")


def _find_affected_partitions(
    table: Table, changes: DataFrame, keys: Sequence[str]
) -> list[Partition]:
    """Return the partitions that will receive changed rows or currently contain their keys."""
    partitions_df = changes.select(*table.partition_by)
    if not set(table.partition_by) <= set(keys):
        matched_df = filter_by_keys(table.read(), changes, keys)
        partitions_df = partitions_df.union(matched_df.select(*table.partition_by))
    string_columns = [col(name).cast("string") for name in table.partition_by]
    return [
        tuple(row) for row in partitions_df.distinct().select(*string_columns).collect()
    ]


def upsert(table: Table, changes: DataFrame, keys: Sequence[str]) -> None:
    """Idempotently upsert `changes`, replacing existing rows that have the same key.

    `changes` must have one row per key. Every affected partition is rewritten, so this is best
    suited to small tables. For large ones, see `AggregateTable`.
    """
    table.recover()
    with persisted(changes):
        partitions = _find_affected_partitions(table, changes, keys)
        existing_df = table.read_partitions(partitions)
        unchanged_df = join_null_safe(
            existing_df, changes.select(*keys), keys, "left_anti"
        )
        table.stage(unchanged_df.unionByName(changes)).replace_partitions(
            also=partitions
        )
