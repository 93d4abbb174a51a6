"""A Parquet table updated by staging writes and committing them with renames.

Plain Parquet has no transactions: Spark's overwrite deletes the old files before the new ones are
committed, and an append picks up partial output from a killed job. Every write therefore goes to
its own staging directory, `_changes/<table>/<change id>/new`, next to the table. Once the write is
complete, the renames that commit it are recorded in `pending.json` and applied; after a crash,
`recover` completes them. Replaced files are archived under `<change id>/old` and never deleted.

The changes directory also holds the table's `log`, its `receipts` (see `feed`) and its `index` (see
`key_index`). Concurrent writers are not supported.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    concat_ws,
    lit,
    substring_index,
)

from playtally.functions.arrays import array_literal
from playtally.operators.frames import empty_frame
from playtally.operators.packing import PACKING_SETTINGS, pack, should_pack, unpack
from playtally.runtime import (
    WRITE_SETTINGS,
    estimated_bytes,
    map_concurrently,
    setting_in_bytes,
    with_settings,
    new_work_path,
)
from playtally.schema import EVENT_COLUMNS, EVENT_PARTITIONS, to_ddl
from playtally.sources.filesystem import FileSystem, without_wildcards

# Lineage column added to rewritten files: the file in which each row first entered the table.
ORIGIN_COLUMN = "_origin"
# File name prefixes for rewritten files.
COMPACTED, ZORDERED, ERASED = REWRITE_LABELS = ("compact", "zorder", "erase")
# Event data is mostly random hex IDs, which Snappy cannot compress.
EVENT_COMPRESSION = "zstd"
EVENT_STORAGE = {"keeps_origins": True, "bulk_compression": EVENT_COMPRESSION}
BINARY_FILE_COLUMNS = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}

# Spark's encoding of partition values in directory names.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

# Late events spread a small amount of data over many partitions. Per-file overhead then dominates,
# so avoid coalescing the whole write into a single task.
_PARTITIONED_WRITE_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
# Minimum write size for packing rows before the shuffle and using stronger compression. Below it,
# the fixed overhead per packet and file outweighs the bytes saved.
BULK_BYTES = 16 * 2**20
# Divide the target task size by this factor for packed data, so a task sorts no more rows than
# it would without packing.
_PACKING_GAIN = 4
_TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MOVES_PER_THREAD = 32
_RECEIPT_COLUMNS = {"file": "string", "version": "string"}
# Compact the small receipt files once there are this many, to keep reads fast.
RECEIPTS_PER_MERGE = 256

Move = tuple[str, str]
Partition = tuple[str | None, ...]


def new_sortable_id() -> str:
    """Generate a unique ID that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def partition_of(relative_path: str) -> Partition:
    """Parse the partition values, as strings, from a table-relative path."""
    encoded = re.findall("=([^/]*)", relative_path)
    return tuple(
        None if value == _NULL_PARTITION_VALUE else unquote(value) for value in encoded
    )


def is_bulk(rows: DataFrame) -> bool:
    """Return whether the estimated data size is large enough to dominate the write cost."""
    return estimated_bytes(rows) >= BULK_BYTES


def _chunk_moves(moves: Sequence[Move]) -> list[Sequence[Move]]:
    return [
        moves[i : i + _MOVES_PER_THREAD]
        for i in range(0, len(moves), _MOVES_PER_THREAD)
    ]


class IncompleteCommitError(RuntimeError):
    """A commit is only partially applied, so reading the table would miss rows."""


class RowCountMismatchError(RuntimeError):
    """The staged files have an unexpected row count; the table was left unchanged."""


class Table:
    """Parquet files under `path`, partitioned by the `partition_by` columns.

    If `columns` is set, a missing or empty table reads as an empty DataFrame. If `keeps_origins` is
    set, rewrite jobs store each row's `ORIGIN_COLUMN` so that consumers can keep reading
    incrementally. Large writes use `bulk_compression`; small writes use Snappy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        keeps_origins: bool = False,
        bulk_compression: str = "snappy",
    ):
        self.spark = spark
        self.fs = FileSystem(spark, path)
        self.path = self.fs.qualify(path)
        self.columns = columns
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self.keeps_origins = keeps_origins
        self.bulk_compression = bulk_compression
        parent, _, name = self.path.rpartition("/")
        self.changes_path = f"{parent}/_changes/{name}"
        self.log_path = f"{self.changes_path}/log"
        self.receipts_path = f"{self.changes_path}/receipts"
        self.index_path = f"{self.changes_path}/index"
        self.pending_path = f"{self.changes_path}/pending.json"

    def exists(self) -> bool:
        """Return whether anything has been committed yet."""
        return self.fs.exists(self.path)

    def generation(self) -> str:
        """Return an identifier that changes whenever the whole table is replaced."""
        return "".join(self.fs.glob(self.path, "_generation-*"))

    def read(self) -> DataFrame:
        """Read the table's current files, with columns in declared order."""
        return self.read_paths(self._folders(None))

    def read_partitions(
        self, partitions: Iterable[Sequence] | None, origins: bool = False
    ) -> DataFrame:
        """Read the given partitions (all if None) without opening files in any others."""
        partitions = None if partitions is None else list(partitions)
        df = self.read_paths(self._folders(partitions), origins=origins)
        return df if partitions is None else df.filter(self.in_partitions(partitions))

    def read_paths(
        self, paths: Sequence[str], root: str | None = None, origins: bool = False
    ) -> DataFrame:
        """Read files or directories from this table, or from a `root` with the same layout."""
        if not self.columns:
            return self._load(
                self.spark.read.format(self.file_format), paths or [self.path], root
            )
        schema = {**self.columns, ORIGIN_COLUMN: "string"} if origins else self.columns
        if not paths:
            return empty_frame(self.spark, schema)
        df = self._load(
            self.spark.read.format(self.file_format).schema(to_ddl(schema)), paths, root
        )
        df = df.selectExpr(*(f"`{name}`" for name in schema))
        return (
            df.withColumn(ORIGIN_COLUMN, coalesce(ORIGIN_COLUMN, self.own_file()))
            if origins
            else df
        )

    def own_file(self) -> Column:
        """Return the table-relative path of the file each row is read from."""
        return substring_index(
            "_metadata.file_path", f"/{self.path.rpartition('/')[2]}/", -1
        )

    def files(self, partitions: Sequence[Sequence] | None = None) -> DataFrame:
        """List the data files in the given partitions (all if None) without opening them.

        Each row has the file's partition values, `path`, `file_name` and `size_bytes`.
        """
        files = self.list_paths(self._folders(partitions))
        return (
            files
            if partitions is None
            else files.filter(self.in_partitions(partitions))
        )

    def list_paths(self, paths: Sequence[str], root: str | None = None) -> DataFrame:
        """List data files like `files`, taking `paths` and `root` as in `read_paths`."""
        schema = {
            name: self.columns[name] for name in self.partition_by
        } | BINARY_FILE_COLUMNS
        reader = self.spark.read.format("binaryFile").schema(to_ddl(schema))
        listing = self._load(reader, paths, root) if paths else None
        # Spark moves partition columns to the end, unless it finds no files to infer them from.
        if listing is None or listing.columns[0] in self.partition_by:
            listing = empty_frame(self.spark, schema)
        return listing.select(
            *self.partition_by,
            "path",
            substring_index("path", "/", -1).alias("file_name"),
            col("length").alias("size_bytes"),
        )

    def _load(
        self, reader: DataFrameReader, paths: Sequence[str], root: str | None
    ) -> DataFrame:
        root = root or self.path
        if list(paths) != [root]:
            reader = reader.option("basePath", root)
        return reader.load(list(map(without_wildcards, paths)))

    def _folders(self, partitions: Sequence[Sequence] | None) -> list[str]:
        """Return the existing top-level directories to scan for the given partitions."""
        self.require_settled()
        if partitions is None:
            return [self.path] if self.exists() else []
        top_dirs = {
            self.partition_folder(values).partition("/")[0] for values in partitions
        }
        return [
            f"{self.path}/{name}"
            for name in self.fs.glob(self.path, "*=*")
            if name in top_dirs
        ]

    def partition_folder(self, values: Sequence) -> str:
        """Return the table-relative directory for the given partition values."""

        def encode_value(value: object) -> str:
            if value is None or value == "":
                return _NULL_PARTITION_VALUE
            return _PARTITION_ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", str(value)
            )

        pairs = zip(self.partition_by, values, strict=True)
        return "/".join(f"{name}={encode_value(value)}" for name, value in pairs)

    def in_partitions(self, partitions: Iterable[Sequence]) -> Column:
        """Build a filter on the given partitions that Spark can use for partition pruning."""
        return array_contains(*self._listed_and_own(partitions))

    def place_among(self, partitions: Iterable[Sequence]) -> Column:
        """Return the zero-based index of each row's partition in `partitions`, or -1 if absent."""
        return array_position(*self._listed_and_own(partitions)).cast("int") - 1

    def _listed_and_own(self, partitions: Iterable[Sequence]) -> tuple[Column, Column]:
        key_cols = [
            coalesce(col(name).cast("string"), lit("")) for name in self.partition_by
        ]
        partition_keys = [
            "\x00".join("" if value is None else str(value) for value in values)
            for values in partitions
        ]
        return array_literal(partition_keys, "string"), concat_ws("\x00", *key_cols)

    def read_log(self, columns: Mapping[str, str]) -> DataFrame:
        """Read the records of all committed log entries."""
        return self._read_records(self.log_path, columns)

    def read_receipts(self) -> DataFrame:
        """Read the `file` and `version` of every source file ingested into this table."""
        return self._read_records(self.receipts_path, _RECEIPT_COLUMNS)

    def _read_records(self, directory: str, columns: Mapping[str, str]) -> DataFrame:
        if not (self.exists() and self.fs.exists(directory)):
            return empty_frame(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).json(directory)

    def log_names(self) -> list[str]:
        """Return the log entry names in sorted order."""
        return [
            name.removesuffix(".json") for name in self.fs.glob(self.log_path, "*.json")
        ]

    def log_entry(self, name: str) -> list[dict] | None:
        """Return the records of a log entry, or None if it has not been committed."""
        path = f"{self.log_path}/{name}.json"
        return json.loads(self.fs.read_text(path)) if self.fs.exists(path) else None

    def stage(
        self, rows: DataFrame, label: str = "part", arranged: bool = False
    ) -> "Change":
        """Write rows to a staging directory, prefixing file names with `label`.

        Unless the caller has already repartitioned them (`arranged`), rows are rebalanced by
        partition: a small partition becomes one file, and a large one is split across many tasks.
        """
        self.recover()
        change = Change(self, label)
        is_bulk_write = is_bulk(rows)
        settings = _PARTITIONED_WRITE_SETTINGS if self.partition_by else WRITE_SETTINGS
        if use_packing := self.partition_by and is_bulk_write and should_pack(rows):
            settings = settings | PACKING_SETTINGS
        if self.partition_by and not arranged:
            if use_packing:
                packed_df = pack(rows, self.partition_by).hint(
                    "rebalance", *self.partition_by
                )
                rows = unpack(packed_df, rows.schema)
                task_bytes = setting_in_bytes(rows.sparkSession, _TASK_BYTES_SETTING)
                settings = settings | {
                    _TASK_BYTES_SETTING: str(task_bytes // _PACKING_GAIN or 1)
                }
            else:
                rows = rows.hint("rebalance", *self.partition_by)
        options = {"mapreduce.output.basename": change.file_prefix}
        if self.file_format == "parquet":
            options["compression"] = (
                self.bulk_compression if is_bulk_write else "snappy"
            )
        with with_settings(rows, settings) as output_df:
            writer = output_df.write.format(self.file_format).partitionBy(
                *self.partition_by
            )
            writer.save(change.new_path, **options)
        return change

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table with `rows` and read it back."""
        self.columns = dict(rows.dtypes)
        self.stage(rows).replace_table()
        return self.read()

    def require_settled(self) -> None:
        """Raise `IncompleteCommitError` if a commit is pending."""
        if self.fs.exists(self.pending_path):
            raise IncompleteCommitError(
                f"{self.path} is being changed. If its writer has stopped, run that job again."
            )

    def recover(self) -> None:
        """Complete any pending commit left by an interrupted writer."""
        if self.fs.exists(self.pending_path):
            pending = json.loads(self.fs.read_text(self.pending_path))
            self.finish(
                pending["change"],
                pending["moves"],
                needed=lambda source, target: self.fs.exists(source)
                and not self.fs.exists(target),
            )

    def finish(
        self,
        change_path: str,
        steps: Sequence[Sequence[Move]],
        needed: Callable[[str, str], bool],
    ) -> None:
        """Apply the pending moves that satisfy `needed`, then mark the commit as complete.

        Steps run sequentially; the moves within a step run concurrently.
        """

        def apply_moves(moves: Sequence[Move]) -> None:
            for parent in {target.rpartition("/")[0] for _, target in moves}:
                self.fs.make_folder(parent)
            for source, target in moves:
                if needed(source, target):
                    self.fs.move(source, target)

        for moves in steps:
            map_concurrently(self.spark, apply_moves, _chunk_moves(moves))
        self.announce([move for moves in steps for move in moves])
        self.fs.move(self.pending_path, f"{change_path}/done.json")

    def announce(self, moves: Sequence[Move]) -> None:
        """Hook called once a commit's files are in place; may be called again during recovery."""


class Change:
    """A staged write, invisible to the table's readers until it is committed."""

    def __init__(self, table: Table, label: str):
        self.id = new_sortable_id()
        self.table = table
        self.label = label
        self.file_prefix = f"{label}-{self.id}"
        self.path = f"{table.changes_path}/{self.id}"
        self.new_path = f"{self.path}/new"
        self._retired: list[Move] = []
        self._records: list[Move] = []
        self._receipts: DataFrame | None = None

    def read(self) -> DataFrame:
        """Read the staged rows. Only valid until the change is committed."""
        return self.table.read_paths([self.new_path], self.new_path)

    def files(self) -> DataFrame:
        """List the staged files, with the same columns as `Table.files`."""
        return self.table.list_paths([self.new_path], self.new_path)

    def expect_rows(self, expected: int) -> "Change":
        """Raise `RowCountMismatchError` unless the staged row count equals `expected`."""
        actual = self.read().count()
        if actual != expected:
            raise RowCountMismatchError(
                f"{self.new_path} holds {actual} rows, not {expected}."
            )
        return self

    def partitions(self) -> list[Partition]:
        """Return the staged partitions, with their values as strings."""
        return list(map(partition_of, self._written_folders()))

    def log(self, name: str, records: Sequence[Mapping]) -> "Change":
        """Attach a log entry that is committed if and only if the change is. `name` must be new."""
        staged_path = f"{self.path}/log-{name}.json"
        self.table.fs.write_text(staged_path, json.dumps(records, default=str))
        self._records.append((staged_path, f"{self.table.log_path}/{name}.json"))
        return self

    def receipts(self, files: DataFrame | None) -> "Change":
        """Attach each ingested source `file` and its `version`, to be committed with the change."""
        self._receipts = files
        return self

    def replace_table(self) -> None:
        """Replace the whole table with the staged files, resetting its log and receipts."""
        table = self.table
        table.fs.write_text(f"{self.new_path}/_generation-{self.id}", "")
        self._retire(table.path, "old")._retire(table.log_path, "old-log")
        self._retire(table.receipts_path, "old-receipts")
        self._publish([(self.new_path, table.path)])

    def replace_partitions(self, also: Iterable[Sequence] = ()) -> None:
        """Commit the staged partitions, overwriting the matching existing ones.

        Partitions listed in `also` are removed from the table even if no rows were staged for them.
        """
        table = self.table
        if not table.partition_by:
            raise ValueError(f"{table.path} has no partitions to replace.")
        if not table.exists():
            return self.replace_table()
        staged_dirs = self._written_folders()
        for directory in sorted({*staged_dirs, *map(table.partition_folder, also)}):
            self._retire(f"{table.path}/{directory}", f"old/{directory}")
        self._publish(self._incoming(staged_dirs))

    def append(self, in_place_of: Iterable[str] = ()) -> None:
        """Append the staged files to the table, archiving any paths listed in `in_place_of`."""
        table = self.table
        if not table.exists():
            return self.replace_table()
        for path in in_place_of:
            self._retire(path, "old" + path.removeprefix(table.path))
        pattern = "*/" * len(table.partition_by) + f"{self.file_prefix}*"
        self._publish(self._incoming(table.fs.glob(self.new_path, pattern)))

    def _write_receipts(self) -> None:
        table = self.table
        staged_path = f"{self.path}/receipts"
        files = self._receipts.select(*_RECEIPT_COLUMNS)
        should_compact = (
            len(table.fs.glob(table.receipts_path, "part-*")) >= RECEIPTS_PER_MERGE
        )
        if should_compact and table.receipts_path not in dict(self._retired):
            files = files.union(table.read_receipts())
            self._retire(table.receipts_path, "old-receipts")
        with with_settings(files, WRITE_SETTINGS) as output_df:
            output_df.hint("rebalance").write.json(staged_path)
        for name in table.fs.glob(staged_path, "part-*"):
            self._records.append(
                (f"{staged_path}/{name}", f"{table.receipts_path}/{name}")
            )

    def _retire(self, path: str, name: str) -> "Change":
        self._retired.append((path, f"{self.path}/{name}"))
        return self

    def _incoming(self, paths: Iterable[str]) -> list[Move]:
        table = self.table
        if table.partition_by and table.fs.holds_flat_files(
            table.path, table.file_format
        ):
            raise ValueError(
                f"{table.path} is not in folders by {table.partition_by} yet."
            )
        return [(f"{self.new_path}/{path}", f"{table.path}/{path}") for path in paths]

    def _written_folders(self) -> list[str]:
        pattern = "/".join(f"{name}=*" for name in self.table.partition_by)
        return self.table.fs.glob(self.new_path, pattern)

    def _publish(self, incoming: list[Move]) -> None:
        table = self.table

        def filter_existing(moves: Sequence[Move]) -> list[Move]:
            return [move for move in moves if table.fs.exists(move[0])]

        if self._receipts is not None:
            self._write_receipts()
        removes_files = any(
            f"{path}/".startswith(f"{table.path}/") for path, _ in self._retired
        )
        if removes_files and self.label not in (COMPACTED, ZORDERED):
            # Rows may have been deleted, so the key index must be rebuilt.
            self._retire(table.index_path, "old-index")
        outgoing = map_concurrently(
            table.spark, filter_existing, _chunk_moves(self._retired)
        )
        steps = [list(chain(*outgoing)), incoming, self._records]
        manifest_path = f"{self.path}/moves.json"
        table.fs.write_text(
            manifest_path, json.dumps({"change": self.path, "moves": steps})
        )
        table.require_settled()
        table.fs.move(manifest_path, table.pending_path)
        table.finish(self.path, steps, needed=lambda source, target: True)


def event_table(spark: SparkSession, path: str) -> Table:
    """Return the typed event table, partitioned by event date and type."""
    return Table(spark, path, EVENT_COLUMNS, EVENT_PARTITIONS, **EVENT_STORAGE)


def write_table(rows: DataFrame, name: str, directory: str | None = None) -> DataFrame:
    """Overwrite table `name` in `directory` (default: a new work directory) and read it back."""
    spark = rows.sparkSession
    return Table(spark, f"{directory or new_work_path(spark, name)}/{name}").overwrite(
        rows
    )
