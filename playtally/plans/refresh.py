"""Incremental refresh of sessions and the daily active users mart.

Session totals are mergeable, so late-arriving events never require reaggregating old ones. New
events are detected from the event table's files, never from event timestamps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from playtally.models.activity import daily_active_users
from playtally.models.sessions import (
    SESSION_KEYS,
    SESSION_TOTAL_AGGREGATES,
    derive_session_metrics,
    session_total_columns,
    session_totals,
)
from playtally.models.staging import stage_loaded_events
from playtally.operators.joins import filter_by_keys
from playtally.sources.feed import read_new_rows
from playtally.sources.table import Table
from playtally.sources.totals import AggregateTable, mark_caught_up, last_batch

DAILY_ACTIVE_USER_COLUMNS = {
    "date": "date",
    "country_code": "string",
    "dau": "bigint",
    "total_sessions": "bigint",
    "paid_users": "bigint",
    "avg_session_duration_seconds": "double",
    "total_revenue_usd": "double",
    "total_ad_revenue_usd": "double",
}
_BATCH_AGGREGATES = {"first_batch": F.min, "last_batch": F.max}


def session_totals_table(
    spark: SparkSession, path: str, keys: Sequence[str] = SESSION_KEYS
) -> AggregateTable:
    """Return the session totals table, which tracks the first and last batch of each session."""
    schema = session_total_columns(keys) | dict.fromkeys(_BATCH_AGGREGATES, "int")
    return AggregateTable(
        spark,
        path,
        schema,
        SESSION_TOTAL_AGGREGATES | _BATCH_AGGREGATES,
        ["event_date"],
    )


def refresh_from_loads(event_table: Table, session_table: AggregateTable) -> None:
    """Add totals for events loaded since the last refresh, without reading existing sessions."""
    if increment := read_new_rows(event_table, session_table):
        batch_id = lit(last_batch(session_table) + 1)
        totals_df = session_totals(
            stage_loaded_events(increment.rows), session_table.keys
        )
        session_table.add(
            totals_df.withColumns(dict.fromkeys(_BATCH_AGGREGATES, batch_id)),
            increment.receipts,
        )


def session_changes(
    session_table: AggregateTable, since: int | None = None
) -> DataFrame:
    """Label each session as inserted, updated or unchanged by the batches after `since`.

    By default, only the latest batch is considered.
    """
    since = last_batch(session_table) - 1 if since is None else since
    change_kind = (
        when(col("first_batch") > since, "inserted")
        .when(col("last_batch") > since, "updated")
        .otherwise("unchanged")
    )
    return derive_session_metrics(session_table.read()).withColumn(
        "change_kind", change_kind
    )


def restate_daily_active_users(
    session_table: AggregateTable, mart_path: str
) -> DataFrame:
    """Recompute partitions whose sessions changed since the last write, and return the mart.

    The mart records its last processed batch. If a run stops between the session refresh and this
    step, any later run recomputes the stale partitions.
    """
    mart = Table(session_table.spark, mart_path, DAILY_ACTIVE_USER_COLUMNS, ["date"])
    if (processed_batch_id := last_batch(mart)) < last_batch(session_table):
        partials_df = session_table.read_partitions(None)
        affected_dates = []
        if processed_batch_id:
            # A late event can move a session out of a date partition that has no events in the batch.
            affected_df = filter_by_keys(
                partials_df,
                partials_df.filter(col("last_batch") > processed_batch_id),
                session_table.keys,
            )
            affected_dates = affected_df.select("event_date").distinct().collect()
            partials_df = filter_by_keys(
                partials_df,
                session_table.read_partitions(affected_dates),
                session_table.keys,
            )
        merged_df = session_table.merge(partials_df).filter(
            session_table.in_partitions(affected_dates)
            if processed_batch_id
            else lit(True)
        )
        restated_df = daily_active_users(derive_session_metrics(merged_df))
        mark_caught_up(mart.stage(restated_df), session_table).replace_partitions(
            also=affected_dates
        )
    return mart.read()
