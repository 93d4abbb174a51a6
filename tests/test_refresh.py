"""Tests that an incremental refresh matches a full rebuild without rewriting unaffected data."""

import pytest

from playtally.models.activity import daily_active_users
from playtally.models.sessions import session_facts
from playtally.models.staging import stage_loaded_events
from playtally.plans import ingest, layout, refresh
from playtally.schema import EVENT_COLUMNS
from playtally.sources.feed import RebuildRequiredError
from playtally.sources.table import event_table
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    list_data_files,
    day,
    make_event,
    make_df,
    make_landing_df,
    make_purchase,
    raw_event,
    collect_tuples,
)

# The second load moves a session from day 2 to day 1, and leaves day 2 empty.
LOADS = [
    [
        make_event(time=timestamp_at(0), session="settled", ingestion_timestamp=None),
        make_purchase(1.0, timestamp_at(2), session="moves"),
    ],
    [
        make_purchase(
            2.0, timestamp_at(1), session="moves", ingestion_timestamp=timestamp_at(-9)
        ),
        make_event(time=timestamp_at(4), session="new", ingestion_timestamp=None),
    ],
    [
        make_event(time=timestamp_at(6), session="tomorrow"),
        make_event(time=timestamp_at(6), session="new"),
    ],
]


@pytest.fixture
def events(spark, tmp_path):
    return event_table(spark, f"{tmp_path}/game_events")


@pytest.fixture
def sessions(spark, tmp_path):
    return refresh.session_totals_table(spark, f"{tmp_path}/sessions")


def load(events, number):
    events.stage(make_df(events.spark, LOADS[number], EVENT_COLUMNS)).append()


def test_refresh_counts_late_rows_and_rows_without_ingestion_timestamp_once(
    events, sessions, stopping
):
    load(events, 0)
    refresh.refresh_from_loads(events, sessions)
    initial_files = list_data_files(sessions.path)
    load(events, 1)
    with stopping(3):
        refresh.refresh_from_loads(events, sessions)
    for _ in range(2):
        refresh.refresh_from_loads(events, sessions)
    changes_df = refresh.session_changes(sessions)
    assert collect_tuples(
        changes_df, "event_date", "session_id", "session_revenue_usd", "change_kind"
    ) == [
        (day(0), "settled", 0.0, "unchanged"),
        (day(1), "moves", 3.0, "updated"),
        (day(4), "new", 0.0, "inserted"),
    ]
    assert set(list_data_files(sessions.path)) > set(initial_files)


def test_refresh_restates_stale_partitions_after_interrupted_run(
    events, sessions, stopping, tmp_path
):
    mart_path = f"{tmp_path}/mart"

    def refresh_mart():
        refresh.refresh_from_loads(events, sessions)
        return refresh.restate_daily_active_users(sessions, mart_path)

    load(events, 0)
    refresh_mart()
    unaffected_files = list_data_files(f"{mart_path}/date={day(0)}")
    load(events, 1)
    with stopping(1, into="_changes/mart/"):
        refresh_mart()
    load(events, 2)
    layout.optimize_events(events)
    rebuilt_df = daily_active_users(session_facts(stage_loaded_events(events.read())))
    for _ in range(2):
        assert_same_rows(refresh_mart(), rebuilt_df)
    assert list_data_files(f"{mart_path}/date={day(0)}") == unaffected_files


@pytest.fixture
def loaded_twice(spark, sessions, tmp_path):
    """Return an event table whose second load contains late-arriving rows awaiting a refresh."""
    table = event_table(spark, f"{tmp_path}/game_events")
    ingest.merge_events(table, make_landing_df(spark, [raw_event("a", 2)]))
    refresh.refresh_from_loads(table, sessions)
    late_events = [
        raw_event("a", 0),
        raw_event("b", 0),
        raw_event("c", 2, ingestion_timestamp=None),
    ]
    ingest.merge_events(table, make_landing_df(spark, late_events))
    return table


def test_refresh_finds_new_events_regardless_of_ingestion_timestamp(
    loaded_twice, sessions
):
    for _ in range(2):
        refresh.refresh_from_loads(loaded_twice, sessions)
        assert collect_tuples(sessions.read(), "event_date", "total_events") == [
            (day(0), 3)
        ]


def test_refresh_after_optimize_counts_each_event_exactly_once(loaded_twice, sessions):
    layout.optimize_events(loaded_twice)
    refresh.refresh_from_loads(loaded_twice, sessions)
    assert collect_tuples(sessions.read(), "event_date", "total_events") == [
        (day(0), 3)
    ]


def test_refresh_after_backfill_raises_rebuild_required(spark, loaded_twice, sessions):
    ingest.backfill(loaded_twice, make_landing_df(spark, [raw_event("a", 2)]))
    with pytest.raises(RebuildRequiredError, match="replaced"):
        refresh.refresh_from_loads(loaded_twice, sessions)
