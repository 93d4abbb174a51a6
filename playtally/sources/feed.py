"""Incremental reads of a table's unprocessed rows, regardless of their timestamps.

A consumer is also a table. Each of its commits includes receipts for the source files processed,
which guarantees exactly-once processing wherever a job is interrupted. Rewritten rows record
their origin file and count as processed if that file has a receipt.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from playtally.operators.frames import empty_frame
from playtally.sources.filesystem import without_wildcards
from playtally.sources.table import ORIGIN_COLUMN, REWRITE_LABELS, Table


class RebuildRequiredError(RuntimeError):
    """The source was fully overwritten, so new rows cannot be distinguished from processed ones."""


@dataclass(frozen=True)
class IncrementalBatch:
    """New source rows and the receipts to commit with the output derived from them."""

    rows: DataFrame
    receipts: DataFrame


def list_files(table: Table, directories: Sequence[str]) -> DataFrame:
    """Recursively list the directories' current data files. `file` is relative to the table."""
    if not directories:
        columns = {
            "path": "string",
            "file": "string",
            "length": "bigint",
            "modified": "timestamp",
        }
        return empty_frame(table.spark, columns)
    reader = table.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(list(map(without_wildcards, directories))).select(
        "path",
        table.own_file().alias("file"),
        col("_metadata.file_size").alias("length"),
        col("_metadata.file_modification_time").alias("modified"),
    )


def read_new_rows(
    source: Table, consumer: Table, among: DataFrame | None = None
) -> IncrementalBatch | None:
    """Return the source rows the consumer has not processed, or None if there are no new files.

    Only new files are read. If `among` is given, appended files not in its `path` are deferred.
    """
    consumer.recover()
    source.require_settled()
    version = source.generation()
    receipts = consumer.read_receipts()
    if not receipts.filter(col("version") != version).isEmpty():
        raise RebuildRequiredError(
            f"{source.path} has been replaced. Start {consumer.path} afresh."
        )

    files = (
        list_files(source, [source.path] if source.exists() else [])
        .join(receipts, "file", "left_anti")
        .withColumn(
            "rewritten", col("path").rlike(rf"/({'|'.join(REWRITE_LABELS)})-[^/]*\z")
        )
    )
    # A commit that started during the listing may have hidden some of a partition's files.
    source.require_settled()
    if among is not None:
        # Always include all rewritten files, since one origin file's rows may span several.
        allowed_paths = among.select("path", lit(True).alias("announced")).distinct()
        files = files.join(allowed_paths, "path", "left").filter(
            "announced OR rewritten"
        )
    if not (new_files := files.select("path", "rewritten").collect()):
        return None

    rows = source.read_paths([file.path for file in new_files if not file.rewritten])
    files = files.select("file")
    if rewritten_paths := [file.path for file in new_files if file.rewritten]:
        rewritten_rows = source.read_paths(
            rewritten_paths, origins=True
        ).withColumnRenamed(ORIGIN_COLUMN, "file")
        unprocessed_files = (
            rewritten_rows.select("file").distinct().join(receipts, "file", "left_anti")
        )
        if unprocessed_files.count():
            # Receipts are unbounded, so broadcast only the files added since the last call.
            unprocessed_rows = rewritten_rows.join(
                broadcast(unprocessed_files), "file", "left_semi"
            )
            rows = rows.unionByName(unprocessed_rows.drop("file"))
            files = files.union(unprocessed_files)
    return IncrementalBatch(rows, files.withColumn("version", lit(version)))
