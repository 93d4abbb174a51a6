"""Load landing folders into the event table, deduplicating by event ID."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from playtally.operators.dedup import dedup_any
from playtally.operators.frames import report_columns
from playtally.operators.merge import find_rows_to_insert
from playtally.plans import validation
from playtally.runtime import persisted, run_concurrently
from playtally.schema import EVENT_PARTITIONS
from playtally.sources.key_index import stored_keys
from playtally.sources.landing import landed_files, read_landed_files, read_landing
from playtally.sources.table import ORIGIN_COLUMN, Change, Table, event_table
from playtally.sources.warehouse import named_event_table

log = logging.getLogger(__name__)

DAILY, BACKFILL, CATCH_UP = MODES = ("daily", "backfill", "catch-up")
DATES_PER_LOAD = 7


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one landing folder in one load. Output file names start with `load_id`."""

    landing_date: date
    rows_read: int
    rows_valid: int
    rows_dropped: int
    duplicates_removed: int
    rows_added: int
    rows_before: int
    rows_after: int
    created_table: bool
    load_id: str


def _stage_load_reports(
    change: Change, counts: DataFrame, rows_before: int
) -> list[LoadReport]:
    """Build a report from each date's counts and stage it to be published with the change."""
    reports = []
    is_new_table = not change.table.exists()
    for row in sorted(counts.collect()):
        report = LoadReport(
            **row.asDict(),
            rows_before=rows_before,
            rows_after=rows_before + row.rows_added,
            created_table=is_new_table and not reports,
            load_id=change.file_prefix,
        )
        log.info("%s", report)
        reports.append(report)
        rows_before = report.rows_after
    change.log(change.file_prefix, [asdict(report) for report in reports])
    return reports


def merge_events(
    table: Table,
    landing: DataFrame,
    tie_break: Sequence[str] = (),
    receipts: DataFrame | None = None,
) -> list[LoadReport]:
    """Insert the first valid record for each new event ID; existing rows are never updated.

    Creates the table if it does not exist. IDs are checked across all dates, since a duplicate may
    have a different timestamp. Existing IDs come from the key index, so only the batch is shuffled.
    `receipts` lists the source landing files to mark as loaded.
    """
    table.recover()
    typed = validation.cast_to_event_schema(landing)
    deduped = validation.deduplicate_events(
        typed.filter(validation.is_valid()), tie_break
    )
    with (
        persisted(validation.count_deliveries(typed)) as deliveries,
        stored_keys(table, "event_id", deliveries.count()) as (
            existing_ids,
            rows_before,
        ),
    ):
        new_events = find_rows_to_insert(
            deduped, existing_ids, "event_id", offered_keys=deliveries
        )
        change = table.stage(new_events.drop("landing_date"), "load")
        counts = validation.compute_load_counts(deliveries, change.read())
        reports = _stage_load_reports(change, counts, rows_before)
    change.receipts(receipts).append()
    return reports


def backfill(
    table: Table, landing: DataFrame, receipts: DataFrame | None = None
) -> list[LoadReport]:
    """Overwrite the table with the landing events, giving the same result as daily loads."""
    typed = validation.cast_to_event_schema(landing)
    events = validation.deduplicate_events(typed.filter(validation.is_valid()))
    change = table.stage(events.drop("landing_date"), "load").receipts(receipts)
    counts = validation.compute_load_counts(validation.count_deliveries(typed))
    reports = _stage_load_reports(change, counts, rows_before=0)
    if not reports and table.exists():
        raise ValueError(f"Nothing has landed, so {table.path} is not replaced.")
    change.expect_rows(sum(report.rows_added for report in reports)).replace_table()
    return reports


def import_existing_events(table: Table, events: DataFrame) -> list[LoadReport]:
    """Overwrite the table with externally written events, which may be stored at the same path.

    Rows are cast, validated and counted like landing rows, but no landing date is marked as loaded.
    """
    return backfill(table, events.withColumn("landing_date", lit(None).cast("date")))


def load_pending_files(
    table: Table,
    landing_root: str,
    dates_per_load: int = DATES_PER_LOAD,
    dates: Collection[date] | None = None,
    tie_break: Sequence[str] = (),
) -> list[LoadReport]:
    """Load all unprocessed landing files, oldest date first.

    A late-arriving file produces an additional report for its date. So does a compacted folder,
    which is reprocessed without inserting duplicates. Batching dates gives the same table and
    reports as loading them individually, but scans existing IDs once per batch. An interruption
    loses at most one batch of work. Pass `dates` if only those dates can have new files.
    """
    table.recover()
    spark, day = table.spark, col("landing_date")
    landing_files = landed_files(spark, landing_root, dates)

    def find_pending_files() -> DataFrame:
        return landing_files.join(
            table.read_receipts(), ["file", "version"], "left_anti"
        )

    pending_counts, total_counts = (
        dict(files.groupBy(day).count().collect())
        for files in (find_pending_files(), landing_files)
    )
    reports = []
    for start in range(0, len(pending_counts), dates_per_load):
        batch_dates = sorted(pending_counts)[start : start + dates_per_load]
        full_load_dates = [
            dt for dt in batch_dates if pending_counts[dt] == total_counts[dt]
        ]
        files = find_pending_files().filter(day.isin(batch_dates))
        late_paths = [
            file.path for file in files.filter(~day.isin(full_load_dates)).collect()
        ]
        landing = read_landing(spark, landing_root, full_load_dates)
        landing = landing.union(read_landed_files(spark, landing_root, late_paths))
        reports += merge_events(table, landing, tie_break, files)
    return reports


def load(
    table: Table, landing_root: str, mode: str = DAILY, run_date: date | None = None
) -> list[LoadReport]:
    """Run a daily load for `run_date`, a catch-up of pending files, or a full-refresh backfill."""
    if mode not in MODES:
        raise ValueError(f"The mode must be one of {MODES}, not {mode!r}.")
    if mode == CATCH_UP:
        return load_pending_files(table, landing_root)
    if mode == DAILY and run_date is None:
        raise ValueError("A daily load needs a run date.")
    load_fn, dates = (merge_events, [run_date]) if mode == DAILY else (backfill, None)
    # List files before reading them, so a file that arrives in between is at worst reprocessed.
    files = landed_files(table.spark, landing_root, dates)
    return load_fn(
        table, read_landing(table.spark, landing_root, dates), receipts=files
    )


def ingest(
    spark: SparkSession,
    landing_root: str,
    table_path: str,
    mode: str = DAILY,
    run_date: date | None = None,
) -> list[LoadReport]:
    """Run `load` on the event table at `table_path`."""
    return load(event_table(spark, table_path), landing_root, mode, run_date)


def _is_added_by_loads(
    reports: Sequence[LoadReport | Row], file_path: Column
) -> Column:
    load_id = substring_index(substring_index(file_path, "/", -1), "-", 3)
    return load_id.isin({report.load_id for report in reports})


def ingest_named(
    spark: SparkSession,
    landing_root: str,
    table_name: str,
    mode: str = DAILY,
    run_date: date | None = None,
    table_path: str | None = None,
) -> list[LoadReport]:
    """Run `load` on the table `namespace.name` and verify new rows are visible via the catalog."""
    reports = load(
        named_event_table(spark, table_name, table_path), landing_root, mode, run_date
    )
    is_new = _is_added_by_loads(reports, col("_metadata.file_name"))
    rows_added = sum(report.rows_added for report in reports)
    if (
        rows_added
        and (rows_visible := spark.table(table_name).filter(is_new).count())
        != rows_added
    ):
        raise RuntimeError(
            f"{table_name} shows {rows_visible} of the {rows_added} rows just loaded."
        )
    return reports


def load_history(table: Table) -> DataFrame:
    """Return all stored load reports for the table."""
    return table.read_log(report_columns(LoadReport))


def loaded_dates(table: Table) -> set[date]:
    """Return the landing dates that have a load report."""
    dates = load_history(table).select("landing_date").dropna().distinct()
    return {day for (day,) in dates.collect()}


def mark_inserted(table: Table, reports: Sequence[LoadReport | Row]) -> DataFrame:
    """Return the table with an `inserted` flag for rows added by the loads in `reports`."""
    stored = table.read_partitions(None, origins=True)
    return stored.withColumn(
        "inserted", _is_added_by_loads(reports, col(ORIGIN_COLUMN))
    ).drop(ORIGIN_COLUMN)


def rewrite_without_duplicates(landing: DataFrame, path: str) -> DataFrame:
    """Write one arbitrary valid record per event in the event table's layout and read it back.

    Unlike a regular load, this does not rank duplicates, so use it only when they are identical.
    """
    valid_events = validation.valid_events(landing)
    table = Table(
        landing.sparkSession, path, validation.LANDED_COLUMNS, EVENT_PARTITIONS
    )
    change, distinct_id_count = run_concurrently(
        table.spark,
        lambda: table.stage(
            dedup_any(valid_events, ["event_id"], stable=EVENT_PARTITIONS)
        ),
        valid_events.select("event_id").distinct().count,
    )
    change.expect_rows(distinct_id_count).replace_table()
    return table.read()
