"""Helpers for document join keys, materializing intermediate tables, and skewed joins."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from playtally.runtime import session_settings, new_work_path

STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM and its Python worker hold several off-heap copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "5m",
}
# Rows can be several megabytes, so the writer must check buffer sizes starting at the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class DocumentKeys:
    """A 64-bit `key` for joining intermediate results back to their documents.

    Unique integer ids are used directly. If ids are null, duplicated or not integers, the key is
    a hash of id and text, so rows with the same id and text share a key.
    """

    key: Column
    are_ids: bool

    @classmethod
    def of(cls, docs: DataFrame) -> "DocumentKeys":
        """Choose the join key by inspecting only the `doc_id` column."""
        if isinstance(docs.select("doc_id").schema[0].dataType, IntegralType):
            if docs.agg(count("*") == count_distinct("doc_id")).first()[0]:
                return cls(col("doc_id").cast("bigint"), True)
        return cls(xxhash64("doc_id", "text"), False)

    def wrap(self, docs: DataFrame) -> DataFrame:
        """Select `key` and `text`, nesting the rest in the `others` struct to avoid collisions."""
        other_columns = struct("*").dropFields("text")
        return docs.select(self.key.alias("key"), "text", other_columns.alias("others"))


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    with session_settings(rows.sparkSession, STEP_SETTINGS):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to shared storage and read them back, so the result survives executor loss."""
    return _write_and_read_back(rows, new_work_path(rows.sparkSession, purpose))


@contextmanager
def stored_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table's directory on exit. Intended for large tables."""
    spark = rows.sparkSession
    temp_dir = new_work_path(spark, purpose)
    table = _write_and_read_back(rows, temp_dir)
    try:
        yield table
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def join_per_key(
    rows: DataFrame, aggregates: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to an aggregate with one row per integer key, allowing for skewed keys.

    Spark splits a skewed join only if both sides come directly from a shuffle. Joining on the
    bitwise complement of the keys forces a separate shuffle after the aggregation.
    """
    aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        bitwise_not(key) == bitwise_not(alias) for key, alias in aliases.items()
    ]
    return rows.join(aggregates.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
