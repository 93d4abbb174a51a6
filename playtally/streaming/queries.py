"""Queries that run a stream to completion over a data directory and return its output table.

Tables and checkpoints are written to `out_dir`, which defaults to a new work directory. A later
call with the same `out_dir` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from playtally.models.sessions import PLAYER_SESSION_KEYS, derive_session_metrics
from playtally.plans.ingest import load_history, mark_inserted
from playtally.plans.sandbox import EVENT_SUMMARY, Sandbox
from playtally.runtime import run_concurrently, new_work_path
from playtally.sources.inputs import INPUT_COLUMNS, input_path
from playtally.sources.table import Table, event_table
from playtally.streaming import landing, leakage, metrics
from playtally.streaming.runner import read_file_stream


def _table_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir or new_work_path(spark, 'stream')}/{name}"


def _get_event_table(spark: SparkSession, data_dir: str) -> Table:
    return event_table(spark, input_path(data_dir, "game_events"))


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landing data into a copy of the event table and return the inserted events."""
    sandbox = Sandbox(spark, data_dir)
    run_concurrently(spark, sandbox.copy_event_table, sandbox.land)
    landing.stream_ingest(sandbox.landing_root, sandbox.table).awaitTermination()
    loads = load_history(sandbox.table).select("load_id").distinct().collect()
    return mark_inserted(sandbox.table, loads).filter("inserted").select(*EVENT_SUMMARY)


def stream_landing_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return total, invalid and late row counts per landing date and app version."""
    name = "landing_events"
    stream_df = read_file_stream(spark, input_path(data_dir, name), INPUT_COLUMNS[name])
    table = landing.landing_health_table(
        spark, _table_path(spark, out_dir, "landing_health")
    )
    landing.stream_landing_health(stream_df, table).awaitTermination()
    return table.read()


def stream_session_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return aggregate metrics for each player session."""
    table = metrics.session_table(spark, _table_path(spark, out_dir, "live_sessions"))
    metrics.stream_session_facts(
        _get_event_table(spark, data_dir), table
    ).awaitTermination()
    return derive_session_metrics(table.read()).select(
        *PLAYER_SESSION_KEYS,
        "session_start_time",
        "session_end_time",
        "session_duration_seconds",
        "total_events",
        "levels_completed",
        "session_revenue_usd",
        "had_purchase",
    )


def stream_daily_active_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return exact active and paying user counts per day and country."""
    table = metrics.daily_user_table(
        spark, _table_path(spark, out_dir, "live_daily_users")
    )
    metrics.stream_daily_active_users(
        _get_event_table(spark, data_dir), table
    ).awaitTermination()
    return table.read()


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return purchase and ad revenue per hour."""
    table = metrics.hourly_revenue_table(
        spark, _table_path(spark, out_dir, "hourly_revenue")
    )
    metrics.stream_hourly_revenue(
        _get_event_table(spark, data_dir), table
    ).awaitTermination()
    return table.read().drop("month")


def stream_leakage_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one alert per user seen in multiple experiment variants."""
    table = leakage.alert_table(spark, _table_path(spark, out_dir, "leakage_alerts"))
    leakage.stream_leakage_alerts(
        _get_event_table(spark, data_dir), table
    ).awaitTermination()
    return table.read().drop("month")
