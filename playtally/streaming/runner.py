"""Structured Streaming helpers for reading file sources and writing micro-batches to tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playtally.schema import to_ddl
from playtally.sources.filesystem import FileSystem
from playtally.sources.table import BINARY_FILE_COLUMNS, Table

# Caps the micro-batch size, regardless of the backlog built up while the stream was stopped.
FILES_PER_BATCH = 10_000


def read_file_stream(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    files_per_batch: int | None = FILES_PER_BATCH,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Read existing and new files at `path` as a stream with the declared schema."""
    reader = spark.readStream.schema(to_ddl(columns))
    # By default Spark skips files that are a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so convert a single file path to a glob.
        directory, separator, filename = path.rpartition("/")
        path = f"{directory}{separator}{{{filename}}}"
    return reader.load(path, file_format, **options)


def stream_file_paths(
    table: Table, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Stream the `path` of each file in a table as it arrives.

    The files are then opened by batch readers, which, unlike a row-level stream, handle schema
    drift in column types and can distinguish new rows from rewritten ones.
    """
    source_args = (
        table.spark,
        table.path,
        BINARY_FILE_COLUMNS,
        files_per_batch,
        "binaryFile",
    )
    return read_file_stream(*source_args, recursiveFileLookup=True).select("path")


def start_stream(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    The query stops after processing the files available at startup, unless a trigger `interval`
    such as "5 minutes" is given. The checkpoint is stored alongside the table, so a restart resumes
    the query. An interrupted batch is replayed on restart, so `process_batch` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.changes_path}/stream")
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, batch_id: process_batch(batch_df))
        .start()
    )
