"""Incremental aggregates per key, with a per-batch cost independent of table size.

Each batch appends partial aggregates, which are merged on read. Smaller writes are periodically
compacted into one, so a row is rewritten only a few times over the table's lifetime.
"""

from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from playtally.sources.table import Change, Table

BATCHES_PER_FOLD = 16


def batch_name(number: int) -> str:
    """Return the log entry name for a batch number."""
    return f"{number:010d}"


def last_batch(table: Table) -> int:
    """Return the table's latest committed batch number (starting at 1), or 0 if there is none."""
    table.recover()
    if not table.exists():
        return 0

    def is_missing(number: int) -> bool:
        return not table.fs.exists(f"{table.log_path}/{batch_name(number)}.json")

    upper_bound = next(filter(is_missing, (2**power for power in count())))
    return bisect_left(range(1, upper_bound), True, key=is_missing)


def mark_caught_up(change: Change, source: Table) -> Change:
    """Attach log entries to the change that mark every batch of `source` as processed."""
    for number in range(last_batch(change.table) + 1, last_batch(source) + 1):
        change.log(batch_name(number), [])
    return change


class AggregateTable(Table):
    """A table where `merges` maps columns to aggregate functions; the rest are grouping keys.

    `read` returns one row per key, while `read_partitions` returns the stored partial aggregates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        merges: Mapping[str, Callable[[str], Column]],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, columns, partition_by)
        self.merges = merges
        self.keys = [name for name in columns if name not in merges]

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(col(name).cast(dtype) for name, dtype in self.columns.items())
        )

    def merge(self, parts: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.merges.items()
        ]
        return self._typed(parts.groupBy(*self.keys).agg(*agg_exprs))

    def read(self) -> DataFrame:
        """Return one row per key, aggregated across all batches."""
        return self.merge(super().read())

    def add(self, parts: DataFrame, receipts: DataFrame | None = None) -> None:
        """Commit a batch's partial aggregates together with the receipts for its source files."""
        number = last_batch(self) + 1
        parts = self._typed(parts)
        change = self.stage(parts if self.partition_by else parts.hint("rebalance"))
        affected_partitions = change.partitions() if self.partition_by else []
        change.log(
            batch_name(number),
            [{"partition": values} for values in affected_partitions],
        )
        change.receipts(receipts).append()
        if number % BATCHES_PER_FOLD == 0:
            self.fold()

    def fold(self) -> None:
        """Compact past writes, skipping the largest while it exceeds all smaller ones combined."""
        files = self.files().withColumn("write", substring_index("file_name", "-", 3))
        sizes = dict(files.groupBy("write").sum("size_bytes").collect())
        writes = sorted(sizes, key=sizes.get)
        while writes and sizes[writes[-1]] > sum(sizes[write] for write in writes[:-1]):
            writes.pop()
        if writes:
            paths = [
                file.path for file in files.filter(col("write").isin(writes)).collect()
            ]
            self.stage(self.merge(self.read_paths(paths)), "fold").append(
                in_place_of=paths
            )

    def restate(
        self, summary: Table, summarise: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Recompute the partitions of `summary` affected by batches since its last update.

        Both tables must be partitioned by the same keys.
        """
        pending_batches = range(last_batch(summary) + 1, last_batch(self) + 1)
        if pending_batches:
            entries = (self.log_entry(batch_name(number)) for number in pending_batches)
            partitions = {
                tuple(record["partition"]) for entry in entries for record in entry
            }
            summary_df = summarise(self.merge(self.read_partitions(partitions)))
            mark_caught_up(summary.stage(summary_df), self).replace_partitions()
