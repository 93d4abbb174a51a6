"""A bucketed index of a table's keys that a batch can join without shuffling the index."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.frames import empty_frame
from playtally.runtime import with_settings
from playtally.schema import to_ddl
from playtally.sources.feed import read_new_rows
from playtally.sources.table import Change, Table
from playtally.sources.totals import batch_name, last_batch
from playtally.sources.warehouse import sql_string_literal

# The bucket count doubles as the table grows. Stored keys are shuffled only when rebucketing.
KEYS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 4
MAX_BUCKETS = 2**14
# Each update adds one file per bucket. Buckets are compacted after this many updates.
UPDATES_PER_MERGE = 32


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary catalog name, which bucketing requires. Dropping it deletes no files."""
    name = f"playtally_index_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def _open_bucketed_index(index: Table, buckets: int) -> Iterator[DataFrame]:
    (key,) = index.columns
    with _temporary_table_name(index.spark) as name:
        index.spark.sql(
            f"CREATE TABLE {name} ({to_ddl(index.columns)}) USING parquet"
            f" CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION {sql_string_literal(index.path)}"
        )
        yield index.spark.table(name)


def _stage_keys(index: Table, keys: DataFrame, buckets: int) -> Change:
    change = Change(index, "keys")
    writer = keys.write.bucketBy(buckets, *index.columns)
    writer = writer.option("mapreduce.output.basename", change.file_prefix)
    with _temporary_table_name(keys.sparkSession) as name:
        writer.saveAsTable(name, "parquet", path=change.new_path, compression="zstd")
    return change


def _list_index_files(index: Table) -> list[str]:
    return [f"{index.path}/{name}" for name in index.fs.glob(index.path, "keys-*")]


def _compact_index(index: Table, buckets: int) -> None:
    one_task_per_bucket = {
        "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
    }
    with _open_bucketed_index(index, buckets) as index_df, with_settings(
        index_df, one_task_per_bucket
    ) as keys:
        _stage_keys(index, keys, buckets).append(in_place_of=_list_index_files(index))


def _update_index(index: Table, table: Table, offered: int) -> tuple[int, int]:
    """Index the keys in the table's new files and return the total row and bucket counts."""
    batch = read_new_rows(table, index)
    last_batch_id = last_batch(index)
    row_count, old_buckets = (
        index.log_entry(batch_name(last_batch_id))[0].values()
        if last_batch_id
        else (0, 0)
    )
    keys = batch.rows if batch else empty_frame(index.spark, index.columns)
    keys, row_count = keys.select(*index.columns), row_count + keys.count()
    required_buckets = 2 ** ((row_count + offered) // KEYS_PER_BUCKET).bit_length()
    buckets = max(min(required_buckets, MAX_BUCKETS), MIN_BUCKETS, old_buckets)
    if batch or (row_count and buckets > old_buckets):
        files_to_rebucket = _list_index_files(index) if buckets > old_buckets else []
        keys = keys.union(index.read_paths(files_to_rebucket)).repartition(
            buckets, *index.columns
        )
        change = _stage_keys(index, keys, buckets).receipts(batch and batch.receipts)
        change.log(
            batch_name(last_batch_id + 1), [{"rows": row_count, "buckets": buckets}]
        ).append(files_to_rebucket)
        if (last_batch_id + 1) % UPDATES_PER_MERGE == 0:
            _compact_index(index, buckets)
    return row_count, buckets


@contextmanager
def stored_keys(
    table: Table, key: str, offered: int = 0
) -> Iterator[tuple[DataFrame, int]]:
    """Yield a bucketed DataFrame with the key of every table row, and the row count.

    The index is an incremental consumer of the table, so it also covers other writers' files.
    The bucket count is sized for a join with `offered` additional keys.
    """
    path = f"{table.index_path}/{key}{table.generation()}"
    index = Table(table.spark, path, {key: table.columns[key]})
    row_count, buckets = _update_index(index, table, offered)
    with (
        _open_bucketed_index(index, buckets) if row_count else nullcontext(index.read())
    ) as keys:
        yield keys, row_count
