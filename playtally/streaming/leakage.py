"""Alerts for users exposed to more than one experiment variant."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, pmod, row_number, trunc, when
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.dates import utc_date
from playtally.models.staging import stage_loaded_events
from playtally.operators.joins import filter_by_keys
from playtally.operators.merge import upsert
from playtally.runtime import persisted
from playtally.sources.feed import IncrementalBatch, read_new_rows
from playtally.sources.table import Table
from playtally.sources.totals import AggregateTable
from playtally.streaming.runner import FILES_PER_BATCH, stream_file_paths, start_stream

USER_BUCKETS = 32
EXPOSURE_COLUMNS = {
    "user_id": "string",
    "ab_test_group": "string",
    "first_seen": "timestamp",
    "bucket": "int",
}
ALERT_COLUMNS = {
    "user_id": "string",
    "variant_count": "bigint",
    "first_variant": "string",
    "second_variant": "string",
    "leaked_at": "timestamp",
    "month": "date",
}


def alert_table(spark: SparkSession, path: str) -> Table:
    """Return the alert table: one row per leaked user, partitioned by the month of the leak."""
    return Table(spark, path, ALERT_COLUMNS, ["month"])


def build_leakage_alerts(exposures: DataFrame) -> DataFrame:
    """Return each leaked user's first two variants, given one row per user and variant."""
    rank = row_number().over(
        Window.partitionBy("user_id").orderBy("first_seen", "ab_test_group")
    )
    is_first = col("rank") == 1
    is_second = col("rank") == 2
    return (
        exposures.withColumn("rank", rank)
        .groupBy("user_id")
        .agg(
            count("*").alias("variant_count"),
            F.max(when(is_first, col("ab_test_group"))).alias("first_variant"),
            F.max(when(is_second, col("ab_test_group"))).alias("second_variant"),
            F.max(when(is_second, col("first_seen"))).alias("leaked_at"),
        )
        .filter(col("variant_count") > 1)
    )


def _get_changed_user_exposures(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return all exposures for users with a new or earlier exposure, flagged by `is_news`."""
    return (
        filter_by_keys(existing_df, incoming_df, ["user_id"])
        .withColumn("known_since", col("first_seen"))
        .unionByName(incoming_df, allowMissingColumns=True)
        .groupBy("user_id", "ab_test_group", "bucket")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.min("known_since").alias("known_since"),
        )
        .withColumn("is_news", ~col("first_seen").eqNullSafe(col("known_since")))
        .withColumn(
            "user_has_news", bool_or("is_news").over(Window.partitionBy("user_id"))
        )
        .filter("user_has_news")
    )


def _update_alerts(
    alerts: Table, exposures: AggregateTable, batch: IncrementalBatch
) -> None:
    incoming_df = (
        stage_loaded_events(batch.rows)
        .dropna(subset=["user_id", "ab_test_group"])
        .groupBy("user_id", "ab_test_group")
        .agg(F.min("event_timestamp").alias("first_seen"))
        .withColumn("bucket", pmod(F.hash("user_id"), USER_BUCKETS))
    )
    with persisted(incoming_df):
        existing_df = exposures.read_partitions(
            incoming_df.select("bucket").distinct().collect()
        )
        with persisted(
            _get_changed_user_exposures(existing_df, incoming_df)
        ) as changed_df:
            # Write alerts first: until exposures are committed, a retry detects the same changes.
            month = trunc(utc_date("leaked_at"), "month")
            upsert(
                alerts,
                build_leakage_alerts(changed_df).withColumn("month", month),
                ["user_id"],
            )
            exposures.add(changed_df.filter("is_news"), batch.receipts)


def stream_leakage_alerts(
    events: Table,
    alerts: Table,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Maintain one alert per leaked user; late events update it without creating duplicates.

    The exposure table, `<alerts>_sightings`, gets a new row only when a user is seen in a variant
    for the first time or with an earlier timestamp. Each batch reads only its own users' buckets.
    """
    path = f"{alerts.path}_sightings"
    merges = {"first_seen": F.min}
    exposures = AggregateTable(alerts.spark, path, EXPOSURE_COLUMNS, merges, ["bucket"])

    def apply_batch(files: DataFrame) -> None:
        if batch := read_new_rows(events, exposures, among=files):
            _update_alerts(alerts, exposures, batch)

    return start_stream(
        stream_file_paths(events, files_per_batch), alerts, apply_batch, interval
    )
