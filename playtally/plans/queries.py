"""Run the jobs in a sandbox against the tables in a data directory.

Each run copies the data it needs into a new working directory, so the inputs are never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
)

from playtally.functions.numbers import coalesce_zero
from playtally.models.sessions import PLAYER_SESSION_KEYS
from playtally.models.staging import read_staged
from playtally.operators import dedup
from playtally.operators.frames import literal_frame, report_frame, union_all
from playtally.operators.joins import join_null_safe
from playtally.operators.zorder import with_zorder_key
from playtally.plans import (
    daily,
    deliveries,
    erasure,
    ingest,
    layout,
    layout_reports,
    marts,
    quarantine,
    refresh,
    validation,
)
from playtally.plans.sandbox import EVENT_SUMMARY, Sandbox
from playtally.quality.delivery import verify_event_table
from playtally.runtime import run_concurrently, snapshot
from playtally.schema import EVENT_COLUMNS
from playtally.sources.inputs import input_path, read_input
from playtally.sources.landing import export_json, landed_dates, landing_area
from playtally.sources.table import Table
from playtally.sources.totals import last_batch


def typed_landing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all landing rows to the event schema and add an `is_valid` flag."""
    typed_df = validation.cast_to_event_schema(
        read_input(spark, data_dir, "landing_events")
    )
    return typed_df.withColumn("is_valid", validation.is_valid())


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landing events, keeping the earliest valid record for each."""
    valid_df = validation.valid_events(read_input(spark, data_dir, "landing_events"))
    return validation.deduplicate_events(valid_df)


def dedup_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and valid landing events and count the rows each deduplication method keeps."""
    valid_df = validation.valid_events(read_input(spark, data_dir, "landing_events"))
    combined_df = read_input(spark, data_dir, "game_events").unionByName(
        valid_df.drop("landing_date")
    )
    results_by_method = {
        "none": combined_df,
        "first_copy": dedup.dedup_first(
            combined_df, ["event_id"], ["ingestion_timestamp"]
        ),
        "any_copy": dedup.dedup_any(combined_df, ["event_id"]),
    }
    return union_all(
        result_df.select(lit(method).alias("method"), count("*").alias("row_count"))
        for method, result_df in results_by_method.items()
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load into an empty table and return the counts for each landing partition."""
    typed_df = validation.cast_to_event_schema(
        read_input(spark, data_dir, "landing_events")
    )
    return validation.compute_load_counts(validation.count_deliveries(typed_df))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landing rows and return them with their rejection reasons."""
    sandbox = Sandbox(spark, data_dir)
    rejected_df = quarantine.quarantine_rejects(
        sandbox.input("landing_events"), sandbox.quarantine
    )
    identity_columns = (
        "event_id",
        "user_id",
        "session_id",
        "event_type",
        "event_timestamp",
    )
    return rejected_df.select("landing_date", *identity_columns, "reasons")


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid landing rows, replay the quarantined rows, and return the recovered events."""
    sandbox = Sandbox(spark, data_dir)
    landing_df = sandbox.input("landing_events")
    run_concurrently(
        spark,
        lambda: ingest.backfill(sandbox.table, landing_df),
        lambda: quarantine.quarantine_rejects(landing_df, sandbox.quarantine),
    )
    reports = quarantine.replay(sandbox.quarantine, sandbox.table)
    recovered_df = ingest.mark_inserted(sandbox.table, reports).filter("inserted")
    return recovered_df.select(
        "event_id", "event_type", "event_timestamp", "session_id", "user_id"
    )


def ingest_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest landing partition into a copy of the event table and flag inserted rows."""
    sandbox = Sandbox(spark, data_dir)
    run_date = sandbox.prepare_last_day()
    reports = ingest.ingest(
        spark, sandbox.landing_root, sandbox.table.path, ingest.DAILY, run_date
    )
    return ingest.mark_inserted(sandbox.table, reports).select(
        *EVENT_SUMMARY, "time_to_complete_seconds", "score", "price_usd", "inserted"
    )


def ingest_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing partitions in order into a new table and return the load history."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.land()
    ingest.ingest(spark, sandbox.landing_root, sandbox.table.path, ingest.CATCH_UP)
    return ingest.load_history(sandbox.table).drop("load_id")


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the event table from all landing partitions at once and return its events."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.land()
    ingest.ingest(spark, sandbox.landing_root, sandbox.table.path, ingest.BACKFILL)
    return sandbox.table.read().select(*EVENT_SUMMARY)


def ingest_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each date into a new catalog table, querying it by name for stats after each load."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.land()
    table_name = f"{sandbox.namespace}.game_events"
    stats_rows = []
    for landing_date in landed_dates(spark, sandbox.landing_root):
        ingest.ingest_named(
            spark,
            sandbox.landing_root,
            table_name,
            ingest.DAILY,
            landing_date,
            sandbox.table.path,
        )
        stats_df = verify_event_table(spark.sql(f"SELECT * FROM {table_name}")).filter(
            "NOT is_total"
        )
        stats_rows += [
            row.asDict() | {"landing_date": landing_date} for row in stats_df.collect()
        ]
    schema = {
        "landing_date": "date",
        "event_type": "string",
        "row_count": "bigint",
        "earliest_date": "date",
        "latest_date": "date",
        "total_days": "bigint",
    }
    return literal_frame(spark, stats_rows, schema)


def deliver_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the event table three times across loads and a rewrite, and return the delivered rows."""
    sandbox = Sandbox(spark, data_dir)
    run_concurrently(spark, sandbox.copy_event_table, sandbox.land)
    consumer = deliveries.consumer_table(spark, f"{sandbox.folder}/deliveries")
    deliveries.deliver(sandbox.table, consumer)
    ingest.load_pending_files(
        sandbox.table,
        sandbox.landing_root,
        dates=landed_dates(spark, sandbox.landing_root)[:-1],
    )
    deliveries.deliver(sandbox.table, consumer)
    ingest.load_pending_files(sandbox.table, sandbox.landing_root)
    layout.optimize_events(sandbox.table)
    deliveries.deliver(sandbox.table, consumer)
    timestamp_columns = ("event_timestamp", "ingestion_timestamp")
    output_columns = (
        "event_type",
        *timestamp_columns,
        "session_id",
        "user_id",
        "app_version",
        "price_usd",
    )
    return consumer.read().select("event_id", "poll", *output_columns)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users inactive for more than 30 days from a copy of the event table."""
    table = Sandbox(spark, data_dir).copy_event_table()
    return erasure.erase_users(
        table, erasure.find_inactive_users(table.read(), idle_days=30)
    )


def dedup_any_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one arbitrary valid record per landing event and return the written rows."""
    sandbox = Sandbox(spark, data_dir)
    deduplicated_df = ingest.rewrite_without_duplicates(
        sandbox.input("landing_events"), sandbox.table.path
    )
    output_columns = (
        "event_id",
        "event_type",
        "event_timestamp",
        "event_date",
        "session_id",
        "user_id",
    )
    return deduplicated_df.select(*output_columns, "app_version", "landing_date")


def publish_date_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all raw events, republish the latest date, and summarize each partition."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.land()
    sandbox.land(sandbox.last_landing_date())
    partition_path = concat(lit("events/date="), col("date").cast("string"), lit("/"))
    return (
        landing_area(spark, sandbox.landing_root)
        .read()
        .groupBy("date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("event_ids"),
            count_if(col("event_id").isNull()).alias("rows_without_id"),
            coalesce_zero(F.sum(array_size("boosters_used"))).alias("booster_entries"),
        )
        .withColumn("date", partition_path)
        .withColumnRenamed("date", "folder")
    )


def export_json_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw events as JSON and read back a set of columns covering every data type."""
    sandbox = Sandbox(spark, data_dir)
    return export_json(
        sandbox.input("landing_events"), f"{sandbox.folder}/export"
    ).select(
        "landing_date",
        "event_id",
        "event_type",
        "event_timestamp",
        "session_id",
        "acquisition_campaign_id",
        "boosters_used",
        "score",
        "product_name",
        "price_usd",
        "completed",
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all models to a new namespace and return their row counts."""
    event_table = Table(spark, input_path(data_dir, "game_events"), EVENT_COLUMNS)
    return marts.model_row_counts(
        marts.build_marts(event_table, Sandbox(spark, data_dir).warehouse())
    )


def republish_marts_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mart's control totals as seen by readers before, during and after a rebuild."""
    sandbox = Sandbox(spark, data_dir)
    (event_table, latest_batch_df), warehouse = (
        sandbox.before_last_arrivals(),
        sandbox.warehouse(),
    )

    def snapshot_control_totals(phase: str) -> DataFrame:
        return snapshot(marts.control_totals(warehouse), phase).withColumn(
            "phase", lit(phase)
        )

    marts.build_marts(event_table, warehouse)
    before_df = snapshot_control_totals("before")
    event_table.stage(latest_batch_df).append()
    marts.write_model_drafts(warehouse.register("game_events", event_table), warehouse)
    interrupted_df = snapshot_control_totals("stopped")
    marts.build_marts(event_table, warehouse)
    totals_df = union_all([before_df, interrupted_df, snapshot_control_totals("after")])
    return totals_df.select("model", "phase", "row_count", "control_total")


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline for the latest landing date and return its report.

    The result is empty if that date is missing from the object listing.
    """
    sandbox = Sandbox(spark, data_dir)
    report = daily.run_daily_pipeline(
        sandbox.prepare_last_day(),
        sandbox.landing_root,
        sandbox.table,
        sandbox.warehouse(),
        sandbox.input("country_currencies"),
        sandbox.input("landing_objects"),
    )
    return report_frame(spark, daily.DailyReport, [report] if report else [])


def refresh_sessions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions without the latest ingestion date, upsert that batch, and return them all."""
    sandbox = Sandbox(spark, data_dir)
    event_table, latest_batch_df = sandbox.before_last_arrivals()
    session_table = refresh.session_totals_table(
        spark, f"{sandbox.folder}/sessions", PLAYER_SESSION_KEYS
    )
    refresh.refresh_from_loads(event_table, session_table)
    previous_batch_id = last_batch(session_table)
    event_table.stage(latest_batch_df).append()
    refresh.refresh_from_loads(event_table, session_table)
    return refresh.session_changes(session_table, since=previous_batch_id).select(
        *PLAYER_SESSION_KEYS,
        "event_date",
        "session_start_time",
        "session_end_time",
        "total_events",
        "session_revenue_usd",
        "change_kind",
    )


def refresh_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart without the latest ingestion date, apply that batch, and compare DAU."""
    sandbox = Sandbox(spark, data_dir)
    event_table, latest_batch_df = sandbox.before_last_arrivals()
    session_table = refresh.session_totals_table(spark, f"{sandbox.folder}/sessions")

    def refresh_mart() -> DataFrame:
        refresh.refresh_from_loads(event_table, session_table)
        return refresh.restate_daily_active_users(
            session_table, f"{sandbox.folder}/daily_active_users"
        )

    join_keys = ["date", "country_code"]
    before_df = refresh_mart().select(*join_keys, col("dau").alias("dau_before"))
    before_df = snapshot(before_df, "dau-before")
    event_table.stage(latest_batch_df).append()
    return join_null_safe(refresh_mart(), before_df, join_keys, "left").select(
        *join_keys, "dau", "total_sessions", "paid_users", "dau_before"
    )


def table_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events partitioned by date and type, and return file statistics per partition."""
    return layout_reports.table_layout(Sandbox(spark, data_dir).copy_event_table())


def cluster_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events clustered by user and time, and count the files containing each user."""
    sandbox = Sandbox(spark, data_dir)
    clustered_events = layout.cluster_by(
        sandbox.input("game_events"), f"{sandbox.folder}/events_by_user"
    )
    return layout_reports.files_per_user(clustered_events)


def zorder_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's user and time buckets and the Z-order key that interleaves them."""
    events = read_staged(spark, data_dir).select(
        "event_id", "user_id", "event_timestamp"
    )
    dimensions = {"user_bucket": col("user_id"), "time_bucket": col("event_timestamp")}
    return with_zorder_key(events, dimensions)
