"""Quarantine rows that fail validation and replay those that can be repaired."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lower, trim, when

from playtally.functions.dates import format_utc_timestamp
from playtally.plans.ingest import LoadReport, loaded_dates, merge_events
from playtally.plans.validation import rejected_rows
from playtally.schema import RAW_COLUMNS
from playtally.sources.table import Table

QUARANTINE_COLUMNS = {**RAW_COLUMNS, "reasons": "string", "landing_date": "date"}
_TIME_WITH_OFFSET = r"\A[1-9]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d\z"


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected raw rows and rejection reasons, partitioned by landing date."""
    return Table(spark, path, QUARANTINE_COLUMNS, ["landing_date"])


def quarantine_rejects(landing: DataFrame, quarantine: Table) -> DataFrame:
    """Write the rejected rows from complete landing folders and return the quarantine table.

    Each date in `landing` overwrites its partition, so reruns are idempotent and redelivering a
    folder with no invalid rows clears its earlier rejects.
    """
    landing_dates = landing.select("landing_date").distinct().collect()
    quarantine.stage(rejected_rows(landing)).replace_partitions(also=landing_dates)
    return quarantine.read()


def repair_rejected_rows(rejected: DataFrame) -> DataFrame:
    """Fix unambiguous errors: trim and lowercase event types and convert offset timestamps to UTC.

    Timestamps without a time zone are ambiguous, so they are left unchanged.
    """
    raw_timestamp = col("event_timestamp")
    parsed_timestamp = when(
        raw_timestamp.rlike(_TIME_WITH_OFFSET), raw_timestamp.try_cast("timestamp")
    )
    return rejected.withColumns(
        {
            "event_type": lower(trim("event_type")),
            "event_timestamp": coalesce(
                format_utc_timestamp(parsed_timestamp), raw_timestamp
            ),
        }
    )


def replay(quarantine: Table, events: Table) -> list[LoadReport]:
    """Load quarantined rows that pass validation after repair; reruns insert no duplicates.

    Only previously loaded dates are replayed, so a repaired row never takes precedence over a valid
    duplicate from the same landing folder.
    """
    events.recover()
    rejected = quarantine.read_partitions((day,) for day in loaded_dates(events))
    return merge_events(events, repair_rejected_rows(rejected))
