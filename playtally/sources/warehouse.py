"""Catalog tables for SQL queries and dashboards that stay readable during updates."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from playtally.runtime import WRITE_SETTINGS, with_settings
from playtally.schema import EVENT_COLUMNS, EVENT_PARTITIONS, to_ddl
from playtally.sources.filesystem import FileSystem
from playtally.sources.table import (
    EVENT_STORAGE,
    Move,
    Table,
    new_sortable_id,
    partition_of,
)


def sql_string_literal(text: str | None) -> str:
    """Escape and quote text as a SQL string literal; None becomes NULL."""
    return "NULL" if text is None else "'" + re.sub(r"[\\']", r"\\\g<0>", text) + "'"


def _validate_identifier(name: str, parts: int) -> str:
    if not re.fullmatch(r"\.".join([r"[A-Za-z_][A-Za-z0-9_]*"] * parts), name):
        raise ValueError(f"Not a plain SQL name: {name!r}")
    return name


def _get_catalog_location(spark: SparkSession, name: str) -> str | None:
    """Return the table's catalog location, or None if unregistered. Raise if it is not external."""
    if not spark.catalog.tableExists(name):
        return None
    details = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    if details.get("Type") != "EXTERNAL":
        raise ValueError(f"{name} is not an external table, so it was not made here.")
    return unquote(details["Location"])


def _register_table(
    name: str, table: Table, added_paths: Sequence[str] | None = None
) -> None:
    """Create or update the catalog entry to match the table's current files.

    For append-only changes, pass `added_paths` to avoid listing the whole table. The entry is
    dropped and recreated, and so briefly unavailable, only if a column is removed or changes type,
    or if a partitioned table changes location. New columns are added at the end.
    """
    spark, keys = table.spark, table.partition_by
    catalog_location = _get_catalog_location(spark, name)
    has_moved = (
        catalog_location is None or table.fs.qualify(catalog_location) != table.path
    )
    catalog_cols = dict(spark.table(name).dtypes) if catalog_location else {}
    if catalog_location and (
        (has_moved and keys) or catalog_cols.items() - table.columns.items()
    ):
        # The table is external, so dropping it does not delete any files.
        spark.sql(f"DROP TABLE {name}")
        catalog_location = None
    if catalog_location is None:
        partitioning = f"PARTITIONED BY ({', '.join(keys)})" if keys else ""
        spark.sql(
            f"CREATE TABLE {name} ({to_ddl(table.columns)}) USING {table.file_format} {partitioning}"
            f" LOCATION {sql_string_literal(table.path)}"
        )
    elif has_moved:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string_literal(table.path)}")
    new_cols = {
        col: dtype for col, dtype in table.columns.items() if col not in catalog_cols
    }
    if catalog_location and new_cols:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({to_ddl(new_cols)})")

    if keys and (catalog_location is None or added_paths is None):
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    elif keys and added_paths:
        clauses = [
            ", ".join(
                f"{key} = {sql_string_literal(value)}"
                for key, value in zip(keys, values)
            )
            for values in set(map(partition_of, added_paths))
        ]
        partitions = " ".join(f"PARTITION ({clause})" for clause in clauses)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
    if catalog_location:
        spark.catalog.refreshTable(name)


class NamedEventTable(Table):
    """An event table that syncs its catalog entry before each commit is marked complete."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        super().__init__(spark, path, EVENT_COLUMNS, EVENT_PARTITIONS, **EVENT_STORAGE)
        self.name = name

    def recover(self) -> None:
        """Complete any pending commit and register the table if it is missing from the catalog."""
        super().recover()
        if not self.spark.catalog.tableExists(self.name) and self.generation():
            self.announce([])

    def announce(self, moves: Sequence[Move]) -> None:
        """Register the partitions that received files, or sync all if any files were removed."""
        warehouse_path = f"{self.path.rpartition('/')[0]}/warehouse"
        Warehouse(self.spark, self.name.partition(".")[0], warehouse_path).create()
        prefix = f"{self.path}/"
        added_paths = [
            dst.removeprefix(prefix) for _, dst in moves if dst.startswith(prefix)
        ]
        full_sync = any(
            f"{src}/".startswith(prefix) or dst == self.path for src, dst in moves
        )
        _register_table(self.name, self, None if full_sync else added_paths)


def named_event_table(spark: SparkSession, name: str, path: str | None = None) -> Table:
    """Return the event table `namespace.name`; the first load creates both if they are missing.

    The location is `path` if given, then the catalog location, then under the namespace directory.
    """
    namespace, table_name = _validate_identifier(name, parts=2).split(".")
    path = path or _get_catalog_location(spark, name)
    if path is None:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        path = f"{spark.catalog.getDatabase(namespace).locationUri}/{table_name}"
    return NamedEventTable(spark, name, path)


@dataclass(frozen=True)
class TableDraft:
    """A fully written table version that is not yet visible to readers."""

    name: str
    files: Table

    def read(self) -> DataFrame:
        """Read the draft's rows."""
        return self.files.read()


class Warehouse:
    """Publishes results so that SQL and dashboards can read them as `namespace.name`.

    Each table version has its own directory, `<name>/<version>`, and a single catalog update
    switches readers to it. No files are moved, so in-flight reads can still complete.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        self.spark = spark
        self.namespace = _validate_identifier(namespace, parts=1)
        self.fs = FileSystem(spark, location)
        self.location = self.fs.qualify(location)

    def create(self) -> "Warehouse":
        """Create the namespace if it does not exist."""
        location = sql_string_literal(self.location)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {location}"
        )
        return self

    def read(self, name: str) -> DataFrame:
        """Read a published table or view by name."""
        return self.spark.table(f"{self.namespace}.{name}")

    def table(self, name: str) -> Table:
        """Return the latest published version, readable from any session without a catalog."""
        versions = self.fs.glob(f"{self.location}/{name}", "*/_published")
        if not versions:
            raise FileNotFoundError(
                f"{name} has not been published in {self.location}."
            )
        return Table(
            self.spark, f"{self.location}/{name}/{versions[-1].partition('/')[0]}"
        )

    def register(self, name: str, table: Table) -> str:
        """Register a table with its current schema and partitions; return its qualified name."""
        table.require_settled()
        _register_table(f"{self.namespace}.{name}", table)
        return f"{self.namespace}.{name}"

    def publish_view(self, name: str, query: str) -> None:
        """Create a view, or update it atomically."""
        name = f"{self.namespace}.{name}"
        command = "ALTER" if self.spark.catalog.tableExists(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {name} AS {query}")

    def draft(self, name: str, df: DataFrame) -> TableDraft:
        """Write a new table version without publishing it."""
        table = Table(
            self.spark, f"{self.location}/{name}/{new_sortable_id()}", dict(df.dtypes)
        )
        with with_settings(df, WRITE_SETTINGS) as output_df:
            output_df.write.parquet(table.path)
        return TableDraft(name, table)

    def publish(self, draft: TableDraft) -> None:
        """Point the catalog entry at the draft and mark it as published."""
        _register_table(f"{self.namespace}.{draft.name}", draft.files)
        self.fs.write_text(f"{draft.files.path}/_published", "")

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Publish `df` as the table's new version and read it back."""
        self.publish(self.draft(name, df))
        return self.read(name)
