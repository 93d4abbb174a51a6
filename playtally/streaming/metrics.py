"""Streaming session, active user and revenue metrics computed from the event table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, trunc
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.dates import utc_date, utc_hour
from playtally.functions.events import ad_amount, is_type, purchase_amount
from playtally.functions.numbers import MONEY_SUM_TYPE, coalesce_zero
from playtally.models.sessions import (
    PLAYER_SESSION_KEYS,
    SESSION_TOTAL_AGGREGATES,
    session_total_columns,
    session_totals,
)
from playtally.models.staging import stage_loaded_events
from playtally.schema import AD, PURCHASE
from playtally.sources.feed import read_new_rows
from playtally.sources.table import Table
from playtally.sources.totals import AggregateTable
from playtally.streaming.runner import FILES_PER_BATCH, stream_file_paths, start_stream

DAY_KEYS = ("date", "country_code")
USER_DAY_COLUMNS = {
    "date": "date",
    "country_code": "string",
    "user_id": "string",
    "event_count": "bigint",
    "paid": "boolean",
}
DAILY_USER_COLUMNS = {
    "date": "date",
    "country_code": "string",
    "active_users": "bigint",
    "paying_users": "bigint",
    "event_count": "bigint",
}
# Partitioned by month because there are only a few rows per day.
HOURLY_REVENUE_COLUMNS = {
    "hour_start": "timestamp",
    "purchases": "bigint",
    "impressions": "bigint",
    "purchase_revenue_usd": "double",
    "ad_revenue_usd": "double",
    "month": "date",
}
_REVENUE_COLUMNS = ("purchase_revenue_usd", "ad_revenue_usd")

Transform = Callable[[DataFrame], DataFrame]


def _start_incremental_aggregation(
    events: Table,
    aggregate_table: AggregateTable,
    aggregate_fn: Transform,
    summary: tuple[Table, Transform] | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start a stream that aggregates new events and merges the results into `aggregate_table`.

    If `summary` is given, recompute the summary table wherever the aggregates changed.
    """

    def process_batch(files_df: DataFrame) -> None:
        if increment := read_new_rows(events, aggregate_table, among=files_df):
            aggregate_table.add(
                aggregate_fn(stage_loaded_events(increment.rows)), increment.receipts
            )
        if summary:
            aggregate_table.restate(*summary)

    return start_stream(
        stream_file_paths(events, files_per_batch),
        aggregate_table,
        process_batch,
        interval,
    )


def session_table(spark: SparkSession, path: str) -> AggregateTable:
    """Return the table of session aggregates. Apply `derive_session_metrics` when reading it."""
    return AggregateTable(
        spark,
        path,
        session_total_columns(PLAYER_SESSION_KEYS),
        SESSION_TOTAL_AGGREGATES,
    )


def stream_session_facts(
    events: Table, sessions: AggregateTable, **pace
) -> StreamingQuery:
    """Incrementally update the session table.

    A late event updates its existing session and can change the session date.

    For all streams in this module, `pace` accepts `interval` (to keep the stream running) and
    `files_per_batch`.
    """
    return _start_incremental_aggregation(
        events, sessions, lambda df: session_totals(df, sessions.keys), **pace
    )


def daily_user_table(spark: SparkSession, path: str) -> Table:
    """Return the table of exact active and paying user counts per event date and country."""
    return Table(spark, path, DAILY_USER_COLUMNS, ["date"])


def _aggregate_user_days(events: DataFrame) -> DataFrame:
    return events.groupBy(
        col("event_date").alias("date"), "country_code", "user_id"
    ).agg(count("*").alias("event_count"), bool_or(is_type(PURCHASE)).alias("paid"))


def _aggregate_daily_users(user_days: DataFrame) -> DataFrame:
    return user_days.groupBy(*DAY_KEYS).agg(
        count("*").alias("active_users"),
        count_if("paid").alias("paying_users"),
        F.sum("event_count").alias("event_count"),
    )


def stream_daily_active_users(events: Table, counts: Table, **pace) -> StreamingQuery:
    """Incrementally update daily user counts, storing per-user state in `<counts>_by_user`."""
    merge_fns = {"event_count": F.sum, "paid": bool_or}
    user_day_table = AggregateTable(
        counts.spark, f"{counts.path}_by_user", USER_DAY_COLUMNS, merge_fns, ["date"]
    )
    return _start_incremental_aggregation(
        events,
        user_day_table,
        _aggregate_user_days,
        (counts, _aggregate_daily_users),
        **pace,
    )


def hourly_revenue_table(spark: SparkSession, path: str) -> Table:
    """Return the table of purchases, ad impressions and their revenue per UTC hour."""
    return Table(spark, path, HOURLY_REVENUE_COLUMNS, ["month"])


def _aggregate_hourly_revenue(events: DataFrame) -> DataFrame:
    return (
        events.filter(is_type(PURCHASE, AD))
        .groupBy(utc_hour("event_timestamp").alias("hour_start"))
        .agg(
            count_if(is_type(PURCHASE)).alias("purchases"),
            count_if(is_type(AD)).alias("impressions"),
            F.sum(purchase_amount()).alias("purchase_revenue_usd"),
            F.sum(ad_amount()).alias("ad_revenue_usd"),
        )
        .withColumn("month", trunc(utc_date("hour_start"), "month"))
    )


def _cast_revenue_to_double(hours: DataFrame) -> DataFrame:
    return hours.withColumns(
        {name: coalesce_zero(name).cast("double") for name in _REVENUE_COLUMNS}
    )


def stream_hourly_revenue(events: Table, revenue: Table, **pace) -> StreamingQuery:
    """Incrementally update hourly revenue, correcting past hours when late events arrive.

    Exact decimal sums are stored in `<revenue>_exact`.
    """
    columns = HOURLY_REVENUE_COLUMNS | dict.fromkeys(_REVENUE_COLUMNS, MONEY_SUM_TYPE)
    merge_fns = dict.fromkeys(("purchases", "impressions", *_REVENUE_COLUMNS), F.sum)
    exact_table = AggregateTable(
        revenue.spark, f"{revenue.path}_exact", columns, merge_fns, ["month"]
    )
    return _start_incremental_aggregation(
        events,
        exact_table,
        _aggregate_hourly_revenue,
        (revenue, _cast_revenue_to_double),
        **pace,
    )
