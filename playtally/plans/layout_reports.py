"""Report on a table's file layout and the effectiveness of data skipping."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    unix_seconds,
    when,
)

from playtally.functions.dates import SECONDS_PER_HOUR, format_utc_timestamp, utc_hour
from playtally.functions.numbers import coalesce_zero, ratio
from playtally.operators.calendar import full_series_window
from playtally.operators.joins import join_null_safe
from playtally.operators.zorder import quantile_boundaries
from playtally.plans.layout import TARGET_FILE_BYTES, optimize_events
from playtally.runtime import snapshot
from playtally.schema import EVENT_TYPES
from playtally.sources.table import Table

SMALL_FILE_BYTES = 32 * 2**20


@dataclass(frozen=True)
class FilterProbe:
    """A sample filter. `may_match` uses a file's min/max stats to decide if it must be scanned."""

    kind: str
    value: str
    may_match: Column


def table_layout(table: Table, small_file_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Return row counts, file counts and sizes per partition to identify compaction candidates."""
    keys = table.partition_by
    file_stats = (
        table.files()
        .groupBy(*keys)
        .agg(
            count("*").alias("file_count"),
            count_if(col("size_bytes") < small_file_bytes).alias("small_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("size_bytes").alias("smallest_file_bytes"),
            F.max("size_bytes").alias("largest_file_bytes"),
        )
    )
    partition_counts = table.read().groupBy(*keys).agg(count("*").alias("row_count"))
    row_count = coalesce_zero("row_count")
    return join_null_safe(file_stats, partition_counts, keys, "left").select(
        *keys,
        row_count.alias("row_count"),
        ratio(row_count, F.sum("row_count").over(full_series_window())).alias(
            "row_share"
        ),
        *file_stats.columns[len(keys) :],
    )


def summarize_partitions(events: Table) -> DataFrame:
    """Return the row count, distinct user count and event time range for each partition."""
    return (
        events.read()
        .groupBy(*events.partition_by)
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("users"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )
    )


def distinct_row_counts(table: Table) -> DataFrame:
    """Return total and distinct row counts per partition. A rewrite must preserve both."""
    return (
        table.read()
        .groupBy(*table.partition_by, struct(*table.columns))
        .agg(count("*").alias("copies"))
        .groupBy(*table.partition_by)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("distinct_rows"))
    )


def files_per_user(events: Table) -> DataFrame:
    """Return each user's row count, event time range and number of files containing their rows."""
    return (
        events.read()
        .groupBy("user_id")
        .agg(
            count("*").alias("row_count"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
            count_distinct("_metadata.file_path").alias("file_count"),
        )
    )


def build_filter_probes(
    events: DataFrame, probes_per_kind: int = 9
) -> list[FilterProbe]:
    """Build filters for users and hours at evenly spaced quantiles, and for each event type."""
    probe_cols = {
        "user": col("user_id"),
        "hour": format_utc_timestamp(utc_hour("event_timestamp")),
    }
    boundaries = quantile_boundaries(
        events, probe_cols, ranges=probes_per_kind + 1
    ).values()
    users, hours = (
        events.sparkSession.range(1).select(*map(array_distinct, boundaries)).first()
    )

    def overlaps_hour(hour: str) -> Column:
        start = unix_seconds(lit(hour).cast("timestamp"))
        return (col("max_second") >= start) & (
            col("min_second") < start + SECONDS_PER_HOUR
        )

    user_bounds = col("min_user"), col("max_user")
    return [
        *(FilterProbe("user", user, lit(user).between(*user_bounds)) for user in users),
        *(FilterProbe("hour", hour, overlaps_hour(hour)) for hour in hours),
        *(
            FilterProbe("event_type", event_type, col("event_type") == event_type)
            for event_type in EVENT_TYPES
        ),
    ]


def estimate_files_scanned(events: Table, probes: Sequence[FilterProbe]) -> DataFrame:
    """Estimate files and bytes scanned per probe after partition pruning and min/max skipping."""
    file_stats = (
        events.read()
        .groupBy(
            "_metadata.file_path",
            col("_metadata.file_size").alias("size"),
            "event_type",
        )
        .agg(
            F.min("user_id").alias("min_user"),
            F.max("user_id").alias("max_user"),
            unix_seconds(F.min("event_timestamp")).alias("min_second"),
            unix_seconds(F.max("event_timestamp")).alias("max_second"),
        )
    )
    probe_results = [
        struct(
            lit(probe.kind).alias("filter_kind"),
            lit(probe.value).alias("filter_value"),
            probe.may_match.alias("read"),
        )
        for probe in probes
    ]
    bytes_read = coalesce_zero(F.sum(when(col("read"), col("size"))))
    return (
        file_stats.select("size", inline(array(*probe_results)))
        .groupBy("filter_kind", "filter_value")
        .agg(
            count_if("read").alias("files"),
            bytes_read.alias("bytes"),
            ratio(bytes_read, F.sum("size")).alias("byte_share"),
        )
    )


def optimize_and_measure(
    events: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Optimize the event table and compare scan estimates for sample filters before and after."""
    events.recover()
    probes = build_filter_probes(events.read())

    def estimate_scans(suffix: str) -> DataFrame:
        renames = {
            name: f"{name}_{suffix}" for name in ("files", "bytes", "byte_share")
        }
        return estimate_files_scanned(events, probes).withColumnsRenamed(renames)

    before = snapshot(estimate_scans("before"), "skipping")
    optimize_events(events, target_bytes)
    return before.join(estimate_scans("after"), ["filter_kind", "filter_value"])
