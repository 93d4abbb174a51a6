"""The landing area: raw events partitioned by arrival date into `date=YYYY-MM-DD` directories."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from contextlib import suppress
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    split_part,
    substring_index,
    unix_millis,
)

from playtally.operators.conform import conform_to_schema
from playtally.operators.frames import empty_frame, literal_frame, union_all
from playtally.runtime import map_concurrently
from playtally.schema import RAW_COLUMNS, to_ddl
from playtally.sources.feed import list_files
from playtally.sources.filesystem import without_wildcards
from playtally.sources.inputs import INPUT_COLUMNS
from playtally.sources.table import Table

FOLDER_COLUMNS = {**RAW_COLUMNS, "date": "date"}
_READ_ERRORS = (Py4JJavaError, PySparkException)

# (column name, Spark SQL type) pairs.
StoredColumns = tuple[tuple[str, str], ...]


def landing_area(spark: SparkSession, root: str, file_format: str = "parquet") -> Table:
    """Return the date partitions under `root` as a table with the declared raw schema."""
    return Table(spark, root, FOLDER_COLUMNS, ["date"], file_format)


def publish_dates(
    raw_events: DataFrame, root: str, start: date | None = None, end: date | None = None
) -> None:
    """Write raw events as Snappy Parquet, overwriting only their `landing_date` partitions.

    Pass `start` for one date, `start` and `end` for an inclusive range, or neither for all dates.
    """
    if start or end:
        raw_events = raw_events.filter(
            col("landing_date").between(start or end, end or start)
        )
    table = landing_area(raw_events.sparkSession, root)
    table.stage(
        raw_events.withColumnRenamed("landing_date", "date")
    ).replace_partitions()


def export_json(raw_events: DataFrame, root: str) -> DataFrame:
    """Overwrite the export under `root` with date-partitioned UTF-8 JSON Lines and read it back."""
    table = landing_area(raw_events.sparkSession, root, "json")
    table.stage(raw_events.withColumnRenamed("landing_date", "date")).replace_table()
    return table.read().withColumnRenamed("date", "landing_date")


def landed_dates(spark: SparkSession, root: str) -> list[date]:
    """List partition dates in ascending order, ignoring directories with invalid dates."""
    table = landing_area(spark, root)
    table.require_settled()
    dates = []
    for partition_dir in table.fs.glob(table.path, "date=????-??-??"):
        with suppress(ValueError):
            dates.append(date.fromisoformat(partition_dir.removeprefix("date=")))
    return dates


def folder_sizes(spark: SparkSession, root: str, dates: Sequence[date]) -> DataFrame:
    """Return `file_count` and `total_bytes` for each given date with a file, even an empty one."""
    table = landing_area(spark, root)
    columns = {"landing_date": "date", "file_count": "bigint", "total_bytes": "bigint"}
    sizes = [
        (day, *table.fs.files_and_bytes(f"{table.path}/date={day}")) for day in dates
    ]
    return literal_frame(
        spark, [dict(zip(columns, size)) for size in sizes if size[1]], columns
    )


def landing_date_of(path: Column | str, root: str) -> Column:
    """Extract the date of the partition directly under `root` from a path at any depth."""
    suffix = split_part(path, lit("/date="), lit(root.count("/date=") + 2))
    return substring_index(suffix, "/", 1).try_cast("date").alias("landing_date")


def landed_files(
    spark: SparkSession, root: str, dates: Collection[date] | None = None
) -> DataFrame:
    """List data files with their `landing_date`, `path`, `file`, `version` and `length`.

    `dates` defaults to all dates. A file overwritten under the same name gets a new version.
    """
    table = landing_area(spark, root)
    selected_dates = [
        day for day in landed_dates(spark, root) if dates is None or day in dates
    ]
    version = concat_ws(" ", "length", unix_millis("modified")).alias("version")
    files = list_files(table, [f"{table.path}/date={day}" for day in selected_dates])
    return files.select(
        landing_date_of("path", table.path), "path", "file", version, "length"
    )


def _infer_stored_columns(spark: SparkSession, paths: Sequence[str]) -> StoredColumns:
    """Infer the files' merged schema, raising if there are no files or their types conflict."""
    paths = map(without_wildcards, paths)
    return tuple(
        spark.read.parquet(*paths, mergeSchema=True, recursiveFileLookup=True).dtypes
    )


def group_files_by_schema(
    spark: SparkSession, files: Sequence[str]
) -> dict[StoredColumns, list[str]]:
    """Group files by read schema, bisecting the list until each part's schemas can be merged."""
    try:
        return {_infer_stored_columns(spark, files): list(files)} if files else {}
    except _READ_ERRORS:
        if len(files) == 1:
            raise
    groups = group_files_by_schema(spark, files[: len(files) // 2])
    for schema, group_files in group_files_by_schema(
        spark, files[len(files) // 2 :]
    ).items():
        groups.setdefault(schema, []).extend(group_files)
    return groups


def read_as_stored(
    spark: SparkSession, schema: StoredColumns, paths: Sequence[str]
) -> DataFrame:
    """Read the paths recursively with the given schema, without partition discovery."""
    reader = spark.read.schema(to_ddl(dict(schema))).option("recursiveFileLookup", True)
    return reader.parquet(*map(without_wildcards, paths))


def group_dates_by_schema(
    spark: SparkSession, root: str, dates: Sequence[date] | None = None
) -> dict[StoredColumns | None, list[date]]:
    """Group the given landing dates (all by default) by the schema in their Parquet footers.

    Partitions with no data or with conflicting column types are grouped under None.
    """

    def infer_schema(day: date) -> StoredColumns | None:
        with suppress(*_READ_ERRORS):
            return _infer_stored_columns(spark, [f"{root}/date={day}"])

    selected_dates = [
        day for day in landed_dates(spark, root) if dates is None or day in dates
    ]
    groups = defaultdict(list)
    for day, schema in zip(
        selected_dates, map_concurrently(spark, infer_schema, selected_dates)
    ):
        groups[schema].append(day)
    return dict(groups)


def _read_schema_groups(
    table: Table, paths: dict[StoredColumns, list[str]]
) -> DataFrame:
    target_schema = INPUT_COLUMNS["landing_events"]
    landing_date = landing_date_of("_metadata.file_path", table.path)

    def read_group(schema: StoredColumns) -> DataFrame:
        rows = read_as_stored(table.spark, schema, paths[schema])
        return conform_to_schema(
            rows.withColumn("landing_date", landing_date), target_schema
        )

    return (
        union_all(map(read_group, paths))
        if paths
        else empty_frame(table.spark, target_schema)
    )


def read_landing(
    spark: SparkSession, root: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Read events for the given dates (all by default) in the raw schema, plus `landing_date`.

    Producers infer types daily, so a column may be stored as double, bigint or all nulls, or be
    missing. Spark can neither merge these schemas nor read the files with a single one, so paths
    are grouped by stored schema and each group is scanned and cast separately.
    """
    table = landing_area(spark, root)
    groups = group_dates_by_schema(spark, root, dates)
    mixed_schema_dates = groups.pop(None, None)
    paths = {
        schema: [f"{table.path}/date={day}" for day in groups[schema]]
        for schema in groups
    }
    if mixed_schema_dates:
        files = sorted(
            file.path
            for file in landed_files(spark, root, mixed_schema_dates).collect()
        )
        for schema, group_files in group_files_by_schema(spark, files).items():
            paths.setdefault(schema, []).extend(group_files)
    return _read_schema_groups(table, paths)


def read_landed_files(
    spark: SparkSession, root: str, files: Sequence[str]
) -> DataFrame:
    """Read only the given files, handling schema drift as `read_landing` does."""
    return _read_schema_groups(
        landing_area(spark, root), group_files_by_schema(spark, sorted(files))
    )
