"""Streaming ingestion and health monitoring for the landing area."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.numbers import ratio
from playtally.operators.merge import upsert
from playtally.plans.ingest import load_pending_files
from playtally.plans.validation import is_valid, cast_to_event_schema
from playtally.sources.landing import landing_area, landing_date_of, read_landing
from playtally.sources.table import Table
from playtally.streaming.runner import stream_file_paths, start_stream

# These columns take priority when breaking ties between duplicates that arrive together.
TIE_BREAK_COLUMNS = (
    "event_type",
    "event_timestamp",
    "session_id",
    "user_id",
    "country_code",
    "app_version",
)
HEALTH_KEYS = ("landing_date", "app_version")
HEALTH_COLUMNS = {
    "landing_date": "date",
    "app_version": "string",
    "rows_read": "bigint",
    "rows_invalid": "bigint",
    "rows_late": "bigint",
    "invalid_share": "double",
}


def _collect_landing_dates(files: DataFrame, root: str) -> list[date]:
    dates_df = files.select(landing_date_of("path", root)).dropna().distinct()
    return [landing_date for (landing_date,) in dates_df.collect()]


def stream_ingest(
    landing_root: str, events: Table, interval: str | None = None
) -> StreamingQuery:
    """Ingest each valid event into the event table exactly once, however late it arrives.

    Files may use any schema supported by batch ingestion. A backlog is loaded a few dates at a
    time, oldest first, and `load_history` reports what each load read and dropped.
    """

    def load_batch(files: DataFrame) -> None:
        load_pending_files(
            events,
            landing_root,
            dates=_collect_landing_dates(files, landing_root),
            tie_break=TIE_BREAK_COLUMNS,
        )

    # Put all pending files in one batch, since Spark orders them by file age, not landing date.
    files = stream_file_paths(
        landing_area(events.spark, landing_root), files_per_batch=None
    )
    return start_stream(files, events, load_batch, interval)


def landing_health_table(spark: SparkSession, path: str) -> Table:
    """Return the table of total, invalid and late row counts per landing date and app version."""
    return Table(spark, path, HEALTH_COLUMNS, ["landing_date"])


def compute_landing_health(landing: DataFrame) -> DataFrame:
    """Compute health metrics from a batch or streaming DataFrame of raw events."""
    is_late = col("valid") & (col("event_date") < col("landing_date"))
    return (
        cast_to_event_schema(landing)
        .withColumn("valid", is_valid())
        .groupBy(*HEALTH_KEYS)
        .agg(
            count("*").alias("rows_read"),
            count_if(~col("valid")).alias("rows_invalid"),
            count_if(is_late).alias("rows_late"),
        )
        .withColumn("invalid_share", ratio("rows_invalid", "rows_read"))
    )


def stream_landing_health(
    landing: DataFrame, health: Table, interval: str | None = None
) -> StreamingQuery:
    """Upsert health metrics so that a broken release is visible as soon as it sends events."""
    counts = compute_landing_health(landing)
    return start_stream(
        counts, health, lambda df: upsert(health, df, HEALTH_KEYS), interval
    )


def stream_landing_folder_health(
    root: str, health: Table, interval: str | None = None
) -> StreamingQuery:
    """Like `stream_landing_health`, for date directories subject to schema drift or compaction.

    A date's metrics are recomputed whenever a new file arrives in its directory.
    """

    def recompute_health(files: DataFrame) -> None:
        counts = compute_landing_health(
            read_landing(health.spark, root, _collect_landing_dates(files, root))
        )
        health.stage(counts).replace_partitions()

    return start_stream(
        stream_file_paths(landing_area(health.spark, root)),
        health,
        recompute_health,
        interval,
    )
