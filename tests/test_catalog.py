"""Tests that reads by catalog table name see every load and never a partially built mart."""

import uuid

import pytest

from playtally.catalog import QUERIES
from playtally.plans import erasure, ingest, layout, marts
from playtally.schema import EVENT_COLUMNS
from playtally.sources.landing import publish_dates
from playtally.sources.table import event_table
from playtally.sources.warehouse import Warehouse, named_event_table
from playtally.streaming.landing import stream_ingest
from tests.helpers import (
    day,
    make_event,
    make_df,
    make_landing_df,
    raw_event,
    run_spec,
    collect_tuples,
    write_data_dir,
)
from tests.odd_data import generate_edge_case_tables


@pytest.fixture
def namespace():
    return f"test_{uuid.uuid4().hex}"


def test_committed_changes_are_immediately_visible_by_table_name(
    spark, namespace, tmp_path, stopping
):
    table_name = f"{namespace}.events"
    landing_root = f"{tmp_path}/events"

    def write_landing_events(landing_day, *extra_rows):
        publish_dates(
            make_landing_df(
                spark, [raw_event(f"e{landing_day}", landing_day), *extra_rows]
            ),
            landing_root,
        )

    def read_event_ids():
        return " ".join(
            event_id
            for (event_id,) in collect_tuples(
                spark.sql(f"SELECT * FROM {table_name}"), "event_id"
            )
        )

    write_landing_events(0)
    ingest.ingest_named(spark, landing_root, table_name, ingest.DAILY, day(0))
    assert (
        read_event_ids() == "e0"
        and dict(spark.table(table_name).dtypes) == EVENT_COLUMNS
    )

    write_landing_events(
        1, raw_event("late", 1, event_timestamp=f"{day(0)}T09:00:00Z", user_id="gone")
    )
    with stopping(2, into="event_type="):
        ingest.ingest_named(spark, landing_root, table_name, ingest.DAILY, day(1))
    assert ingest.ingest_named(spark, landing_root, table_name, ingest.CATCH_UP) == []
    assert read_event_ids() == "e0 e1 late"

    table = named_event_table(spark, table_name)
    write_landing_events(2)
    stream_ingest(landing_root, table).awaitTermination()
    assert read_event_ids() == "e0 e1 e2 late"
    layout.optimize_events(table)
    erasure.erase_users(table, spark.sql("SELECT 'gone' AS user_id"))
    assert read_event_ids() == "e0 e1 e2"
    write_landing_events(3)
    ingest.ingest_named(spark, landing_root, table_name, ingest.BACKFILL)
    assert read_event_ids() == "e0 e1 e2 e3 late"


def test_mart_rebuild_is_atomic_for_readers(spark, namespace, tmp_path, monkeypatch):
    events = event_table(spark, f"{tmp_path}/game events")
    warehouse = Warehouse(spark, namespace, f"{tmp_path}/the warehouse")
    events.stage(make_df(spark, [make_event(user="a")], EVENT_COLUMNS)).append()
    old_snapshot_df = marts.build_marts(events, warehouse)["user_dimension"]
    events.stage(
        make_df(spark, [make_event(user="b"), make_event(user="c")], EVENT_COLUMNS)
    ).append()

    observed_counts, original_sql = [], spark.sql

    def spy_sql(statement):
        result_df = original_sql(statement)
        observed_counts.append(warehouse.read("user_dimension").count())
        return result_df

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", spy_sql)
        marts.build_marts(events, warehouse)
    assert set(observed_counts) == {1, 3}
    assert (
        old_snapshot_df.count(),
        warehouse.table("user_dimension").read().count(),
    ) == (1, 3)


def test_mart_stays_readable_during_schema_evolution(
    spark, namespace, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, namespace, str(tmp_path)).create()
    warehouse.publish_table("mart", spark.range(1))
    observed_rows, original_sql = [], spark.sql

    def spy_sql(statement):
        result_df = original_sql(statement)
        observed_rows.append(tuple(warehouse.read("mart").first()))
        return result_df

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", spy_sql)
        warehouse.publish_table(
            "mart", spark.range(5, 6).selectExpr("id", "'new' AS note")
        )
    assert observed_rows == [(0,), (5,), (5, "new")]
    narrowed_df = warehouse.publish_table("mart", spark.sql("SELECT 7 AS note"))
    assert narrowed_df.dtypes == [("note", "int")] and collect_tuples(
        narrowed_df, "note"
    ) == [(7,)]


def test_rebuild_interrupted_between_marts_completes_on_retry(
    spark, namespace, tmp_path, monkeypatch
):
    events = event_table(spark, f"{tmp_path}/game_events")
    warehouse = Warehouse(spark, namespace, f"{tmp_path}/warehouse")
    events.stage(make_df(spark, [make_event("level_complete")], EVENT_COLUMNS)).append()
    original_publish = warehouse.publish

    def publish_or_raise(draft):
        if draft.name == "level_funnel":
            raise InterruptedError
        original_publish(draft)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "publish", publish_or_raise)
        marts.build_marts(events, warehouse)
    assert marts.build_marts(events, warehouse)["level_funnel"].count() == 1


def test_readers_see_old_marts_until_rebuild_completes(spark, odd_dir, tmp_path):
    timestamped_rows = [
        row
        for row in generate_edge_case_tables()["game_events"]
        if row["event_timestamp"]
    ]
    ingestion_dates = [
        row["ingestion_timestamp"] and row["ingestion_timestamp"].date()
        for row in timestamped_rows
    ]
    latest_date = max(filter(None, ingestion_dates))
    old_rows = [
        row
        for row, ingestion_date in zip(timestamped_rows, ingestion_dates)
        if ingestion_date != latest_date
    ]
    old_dir = write_data_dir(tmp_path, game_events=old_rows)

    expected = []
    for model, column in marts.CONTROL_COLUMNS.items():
        for phase, data_dir in {
            "before": old_dir,
            "stopped": old_dir,
            "after": odd_dir,
        }.items():
            rows = run_spec(model, data_dir)
            expected.append((model, phase, len(rows), sum(row[column] for row in rows)))
    control_totals_df = QUERIES["republish_marts_live"](spark, odd_dir)
    assert collect_tuples(control_totals_df, *control_totals_df.columns) == sorted(
        expected
    )
