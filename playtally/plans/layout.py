"""Optimize table file layout through compaction, Z-ordering and clustering."""

import logging
import math
from collections.abc import Callable, Collection, Iterator, Sequence
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, get, lit, unix_seconds

from playtally.functions.arrays import array_literal
from playtally.functions.dates import utc_midnight
from playtally.functions.numbers import coalesce_zero
from playtally.operators.frames import literal_frame, union_all
from playtally.operators.packing import pack, should_pack, unpack
from playtally.operators.zorder import with_zorder_key
from playtally.runtime import run_concurrently
from playtally.sources import landing
from playtally.sources.table import COMPACTED, ZORDERED, Partition, Table, is_bulk

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20
# Factors by which a partition may exceed its ideal file count and the target file size.
FILE_COUNT_TOLERANCE = 1.25
FILE_SIZE_TOLERANCE = 2
# Partitions are rewritten and published in batches of about this many files. This bounds each
# shuffle and its range-partitioning sample, and an interruption loses only the current batch.
FILES_PER_WAVE = 4096
# Events expand to about 15x their on-disk size during a sort, so limit each task to about this much.
SORTED_BYTES_PER_TASK = 16 * 2**20
# Approximate number of events in a file of the target size.
ROWS_PER_FILE = 1_500_000
MIN_CLUSTERED_FILES = 8
USER_ORDER = ("user_id", "event_timestamp", "event_id")


class PartitionStats(NamedTuple):
    """A partition's file count, total bytes, and whether all its files are Z-ordered."""

    files: int = 0
    bytes: int = 0
    ordered: bool = False

    def is_scattered(self, target_bytes: int) -> bool:
        """Check for too many files. A large partition's last range may overflow into one extra."""
        ideal_files = math.ceil(self.bytes / target_bytes)
        return self.files > (
            FILE_COUNT_TOLERANCE * ideal_files + 1 if ideal_files > 1 else 1
        )

    def misses(self, target_bytes: int) -> bool:
        """Check whether the partition has too many files or oversized files for the target size."""
        too_large = self.bytes > FILE_SIZE_TOLERANCE * target_bytes * self.files
        return too_large or self.is_scattered(target_bytes)


StatsByPartition = dict[Partition, PartitionStats]
# Takes a DataFrame and its row count; returns it with any helper columns, plus the sort columns.
Ordering = Callable[[DataFrame, int], tuple[DataFrame, Sequence[str]]]


class ConcurrentModificationError(RuntimeError):
    """A partition's files changed during a rewrite, so the partition was not replaced."""


def _collect_partition_stats(table: Table, files: DataFrame) -> StatsByPartition:
    keys = [col(name).cast("string") for name in table.partition_by]
    is_zordered = every(col("file_name").startswith(f"{ZORDERED}-"))
    stats = files.groupBy(*keys).agg(count("*"), F.sum("size_bytes"), is_zordered)
    return {
        row[: len(keys)]: PartitionStats(*row[len(keys) :]) for row in stats.collect()
    }


def _batch_partitions(
    partition_stats: StatsByPartition, batch_bytes: int
) -> Iterator[StatsByPartition]:
    """Yield sorted partitions in batches, closing each batch once it reaches `batch_bytes`."""
    batch, total_bytes = {}, 0
    for partition in sorted(partition_stats, key=str):
        batch[partition] = partition_stats[partition]
        total_bytes += partition_stats[partition].bytes
        if total_bytes >= batch_bytes:
            yield batch
            batch, total_bytes = {}, 0
    if batch:
        yield batch


def _repartition_packed(
    table: Table, rows: DataFrame, sizes: dict[Partition, int]
) -> DataFrame:
    """Shuffle packed rows so each table partition is in one task; smaller ones share a task."""
    parallelism = table.spark.sparkContext.defaultParallelism
    task_bytes = min(SORTED_BYTES_PER_TASK, sum(sizes.values()) // parallelism + 1)
    largest_first = sorted(sizes, key=sizes.get, reverse=True)
    offsets = accumulate(map(sizes.get, largest_first[:-1]), initial=0)
    task_ids = [offset // task_bytes for offset in offsets]
    task_id = get(array_literal(task_ids, "int"), table.place_among(largest_first))
    return unpack(
        pack(rows, table.partition_by).repartitionById(task_ids[-1] + 1, task_id),
        rows.schema,
    )


def _repartition_for_write(
    table: Table,
    rows: DataFrame,
    order: Sequence[str],
    partition_stats: StatsByPartition,
    target_bytes: int,
) -> DataFrame:
    """Send each small partition to one task, range-partition large ones, and sort within tasks."""
    small = {
        partition: stats.bytes
        for partition, stats in partition_stats.items()
        if stats.bytes <= target_bytes
    }
    large = {
        partition: stats.bytes
        for partition, stats in partition_stats.items()
        if stats.bytes > target_bytes
    }
    dfs = []
    if small and should_pack(rows) and is_bulk(rows):
        dfs.append(
            _repartition_packed(table, rows.filter(table.in_partitions(small)), small)
        )
    elif small:
        parallelism = table.spark.sparkContext.defaultParallelism
        min_tasks = min(
            len(small), max(parallelism, math.ceil(sum(small.values()) / target_bytes))
        )
        # Table partitions are hashed to tasks, so extra tasks reduce skew from hash collisions.
        num_tasks = 3 * min_tasks
        dfs.append(
            rows.filter(table.in_partitions(small)).repartition(
                num_tasks, *table.partition_by
            )
        )
    if large:
        num_tasks = math.ceil(sum(large.values()) / target_bytes)
        range_cols = [*table.partition_by, *order]
        dfs.append(
            rows.filter(table.in_partitions(large)).repartitionByRange(
                num_tasks, *range_cols
            )
        )
    return union_all(dfs).sortWithinPartitions(*table.partition_by, *order)


def _rewrite_batch(
    table: Table,
    batch: StatsByPartition,
    label: str,
    ordering: Ordering,
    target_bytes: int,
) -> StatsByPartition:
    """Rewrite a batch of partitions, validating the row count before replacing their files."""
    stored = table.read_partitions(batch, origins=table.keeps_origins)
    row_count = stored.count()
    rows, order = ordering(stored, row_count)
    repartitioned = _repartition_for_write(
        table, rows, order, batch, target_bytes
    ).select(*stored.columns)
    change = table.stage(repartitioned, label, arranged=True)
    _, staged_stats = run_concurrently(
        table.spark,
        lambda: change.expect_rows(row_count),
        lambda: _collect_partition_stats(table, change.files()),
    )
    current_stats = _collect_partition_stats(table, table.files(list(batch)))
    if modified := [
        partition
        for partition in batch
        if current_stats.get(partition) != batch[partition]
    ]:
        raise ConcurrentModificationError(
            f"{modified} of {table.path} changed meanwhile. Run the job again."
        )
    change.replace_partitions(also=batch)
    return {
        partition: staged_stats.get(partition, PartitionStats()) for partition in batch
    }


def _rewrite_partitions(
    table: Table,
    pending: StatsByPartition,
    label: str,
    ordering: Ordering,
    target_bytes: int,
) -> StatsByPartition:
    """Rewrite the partitions and return their updated stats.

    Compacted data takes less space than it did in small files. A partition that still has too many
    files as a result is compacted again, so that the next run is a no-op.
    """
    after = {}
    while pending:
        for batch in _batch_partitions(pending, FILES_PER_WAVE * target_bytes):
            after |= _rewrite_batch(table, batch, label, ordering, target_bytes)
        pending = {
            partition: after[partition]
            for partition, stats in pending.items()
            if after[partition].is_scattered(target_bytes)
            and after[partition].files < stats.files
        }
    return after


def _build_rewrite_report(
    table: Table, before: StatsByPartition, rewritten: StatsByPartition
) -> DataFrame:
    """Return each partition's file count and size before and after the rewrite."""
    report = [
        {
            **dict(zip(table.partition_by, partition)),
            "files_before": stats.files,
            "files_after": rewritten.get(partition, stats).files,
            "bytes_before": stats.bytes,
            "bytes_after": rewritten.get(partition, stats).bytes,
            "rewritten": partition in rewritten,
        }
        for partition, stats in before.items()
    ]
    metrics = ("files_before", "files_after", "bytes_before", "bytes_after")
    log.info(
        "%s: %s",
        table.path,
        {name: sum(row[name] for row in report) for name in metrics},
    )
    columns = dict.fromkeys(table.partition_by, "string") | dict.fromkeys(
        metrics, "bigint"
    )
    return literal_frame(
        table.spark, report, columns | {"rewritten": "boolean"}
    ).withColumns(
        {name: col(name).cast(table.columns[name]) for name in table.partition_by}
    )


def _order_as_stored(
    rows: DataFrame, row_count: int
) -> tuple[DataFrame, Sequence[str]]:
    position_cols = {
        "_file": col("_metadata.file_name"),
        "_row": col("_metadata.row_index"),
    }
    return rows.withColumns(position_cols), list(position_cols)


def _zorder_by_user_and_time(
    rows: DataFrame, row_count: int
) -> tuple[DataFrame, Sequence[str]]:
    # Each partition covers one day, so bucket by time of day to use the full bucket range.
    midnight = coalesce_zero(unix_seconds(utc_midnight("event_date")))
    zorder_cols = {
        "_user": col("user_id"),
        "_time": unix_seconds("event_timestamp") - midnight,
    }
    return with_zorder_key(rows, zorder_cols, row_count=row_count), [
        "z_key",
        *USER_ORDER,
    ]


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    only: Collection[Partition] | None = None,
) -> DataFrame:
    """Compact small files in place, preserving row order and skipping already compact partitions.

    Returns file counts and sizes before and after, for all partitions or for those in `only`.
    """
    table.recover()
    before = _collect_partition_stats(
        table, table.files(None if only is None else list(only))
    )
    pending = {
        partition: stats
        for partition, stats in before.items()
        if stats.misses(target_bytes)
    }
    return _build_rewrite_report(
        table,
        before,
        _rewrite_partitions(table, pending, COMPACTED, _order_as_stored, target_bytes),
    )


def _compact_mixed_schema_folder(
    landing_table: Table, day: date, target_bytes: int
) -> DataFrame:
    """Compact one landing folder, grouping its files by stored schema."""
    spark = landing_table.spark
    partition = (str(day),)

    def get_file_sizes() -> dict[str, int]:
        files = landing.landed_files(spark, landing_table.path, [day])
        return dict(files.select("path", "length").collect())

    before, rewritten = get_file_sizes(), {}
    for columns, files in landing.group_files_by_schema(spark, sorted(before)).items():
        stats = PartitionStats(len(files), sum(before[file] for file in files))
        if stats.is_scattered(target_bytes):
            group_table = Table(
                spark, landing_table.path, dict(columns) | {"date": "date"}, ["date"]
            )
            stored = landing.read_as_stored(spark, columns, files).withColumn(
                "date", lit(day)
            )
            row_count = stored.count()
            rows, order = _order_as_stored(stored, row_count)
            repartitioned = _repartition_for_write(
                group_table, rows, order, {partition: stats}, target_bytes
            )
            change = group_table.stage(
                repartitioned.select(*stored.columns), COMPACTED, arranged=True
            )
            change.expect_rows(row_count).append(in_place_of=files)
            after = get_file_sizes()
            rewritten = {partition: PartitionStats(len(after), sum(after.values()))}
    return _build_rewrite_report(
        landing_table,
        {partition: PartitionStats(len(before), sum(before.values()))},
        rewritten,
    )


def compact_landing(
    spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Run `compact` on each landing folder using its own schema, preserving all types and columns.

    If files in a folder have conflicting types, each schema group is compacted separately. Files in
    subfolders are compacted into the top-level folder for their date.
    """
    landing_table = landing.landing_area(spark, root)
    landing_table.recover()
    nested_files = landing.landed_files(spark, root).filter(col("file").like("%/%/%"))
    irregular_dates = {
        day for (day,) in nested_files.select("landing_date").distinct().collect()
    }
    dates_by_schema = landing.group_dates_by_schema(spark, root)
    irregular_dates.update(dates_by_schema.pop(None, []))
    reports = [
        _compact_mixed_schema_folder(landing_table, day, target_bytes)
        for day in sorted(irregular_dates)
    ]
    for columns, dates in dates_by_schema.items():
        group_table = Table(spark, root, dict(columns) | {"date": "date"}, ["date"])
        partitions = {(str(day),) for day in dates if day not in irregular_dates}
        reports.append(compact(group_table, target_bytes, only=partitions))
    return (
        union_all(reports) if reports else _build_rewrite_report(landing_table, {}, {})
    )


def optimize_events(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the event table and Z-order each partition by user and time.

    Skips partitions that are already Z-ordered and within the file count and size tolerances.
    Returns the same report as `compact`.
    """
    table.recover()
    before = _collect_partition_stats(table, table.files())
    pending = {
        partition: stats
        for partition, stats in before.items()
        if not stats.ordered or stats.misses(target_bytes)
    }
    return _build_rewrite_report(
        table,
        before,
        _rewrite_partitions(
            table, pending, ZORDERED, _zorder_by_user_and_time, target_bytes
        ),
    )


def cluster_by(
    rows: DataFrame,
    path: str,
    order: Sequence[str] = USER_ORDER,
    rows_per_file: int = ROWS_PER_FILE,
) -> Table:
    """Overwrite the table at `path` with `rows`, sorted across files of similar size.

    End `order` with a unique column so that a skewed leading key can span multiple files.
    """
    row_count = rows.count()
    num_files = max(MIN_CLUSTERED_FILES, math.ceil(row_count / rows_per_file))
    table = Table(rows.sparkSession, path, dict(rows.dtypes))
    sorted_rows = rows.repartitionByRange(num_files, *order).sortWithinPartitions(
        *order
    )
    table.stage(sorted_rows, arranged=True).expect_rows(row_count).replace_table()
    return table
