"""Tests for consumer delivery and user erasure across table rewrites and interruptions."""

import pyarrow.parquet as pq
import pytest

from playtally.plans import deliveries, erasure, ingest, layout
from playtally.schema import EVENT_COLUMNS
from playtally.sources.table import event_table
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    list_data_files,
    day,
    make_event,
    make_df,
    make_landing_df,
    raw_event,
    collect_tuples,
)


@pytest.fixture
def events(spark, tmp_path):
    return event_table(spark, f"{tmp_path}/game_events")


def add(events, *rows):
    events.stage(make_df(events.spark, rows, EVENT_COLUMNS)).append()


def test_delivers_events_exactly_once_to_independent_consumers(
    spark, events, tmp_path, stopping
):
    fast, slow = (
        deliveries.consumer_table(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    add(events, make_event(event_id="a"), make_event(event_id="untimed", time=None))
    deliveries.deliver(events, fast)
    deliveries.deliver(events, slow)
    add(events, make_event(event_id="b", ingestion_timestamp=timestamp_at(-50)))
    layout.optimize_events(events)
    with stopping(3):
        deliveries.deliver(events, fast)
    add(events, make_event(event_id="c"))
    layout.compact(events)
    assert [
        deliveries.deliver(events, consumer) for consumer in (fast, fast, slow)
    ] == [3, 4, 2]

    polls = collect_tuples(fast.read(), "event_id", "poll")
    assert polls == [("a", 1), ("b", 2), ("c", 3), ("untimed", 1)]
    assert_same_rows(slow.read().drop("poll"), events.read())


def test_merged_receipts_still_cover_every_file(
    spark, events, tmp_path, monkeypatch, stopping
):
    monkeypatch.setattr("playtally.sources.table.RECEIPTS_PER_MERGE", 2)
    consumer = deliveries.consumer_table(spark, f"{tmp_path}/consumer")
    for _ in range(2):
        add(events, make_event())
        deliveries.deliver(events, consumer)
    add(events, make_event())
    with stopping(1, into="consumer/receipts"):
        deliveries.deliver(events, consumer)
    add(events, make_event())
    deliveries.deliver(events, consumer)
    assert collect_tuples(consumer.read(), "poll") == [(1,), (2,), (3,), (4,)]
    assert len(consumer.fs.glob(consumer.receipts_path, "*")) == 2


def test_interrupted_erasure_resumes_and_rewrites_only_affected_partitions(
    spark, events, tmp_path, stopping
):
    retained_rows = [
        make_event(user="stays"),
        make_event(user="Gone", time=timestamp_at(1)),
    ]
    add(
        events,
        *retained_rows,
        make_event(user="gone"),
        make_event(user="gone", time=None),
    )
    consumer = deliveries.consumer_table(spark, f"{tmp_path}/consumer")
    deliveries.deliver(events, consumer)
    ingest.merge_events(events, make_landing_df(spark, []))
    unaffected_files = list_data_files(f"{events.path}/event_date={day(1)}")

    users_df = make_df(
        spark, [make_event(user=name) for name in ("gone", "gone", None)], EVENT_COLUMNS
    )
    with stopping(3):
        erasure.erase_users(events, users_df)
    assert erasure.erase_users(events, users_df).filter("rewritten").isEmpty()
    assert_same_rows(events.read(), make_df(spark, retained_rows, EVENT_COLUMNS))
    assert list_data_files(f"{events.path}/event_date={day(1)}") == unaffected_files

    def find_files_with_erased_rows(*folders):
        files = (file for folder in folders for file in list_data_files(folder))
        return {
            file
            for file in files
            if "gone" in str(pq.ParquetFile(file).read().to_pylist())
        }

    orphaned_files = find_files_with_erased_rows(*erasure.find_orphaned_folders(events))
    assert len(orphaned_files) == 2
    assert orphaned_files == find_files_with_erased_rows(
        events.path, events.changes_path
    )
    deliveries.deliver(events, consumer)
    assert consumer.read().count() == 4
    assert (
        ingest.merge_events(events, make_landing_df(spark, [raw_event("new")]))[
            0
        ].rows_before
        == 2
    )


def test_users_are_inactive_only_after_full_idle_period(spark):
    last_seen = {
        "active": timestamp_at(31),
        "on the edge": timestamp_at(1),
        "lapsed": timestamp_at(0, 86399),
        "untimed": None,
    }
    rows = [make_event(user=user, time=time) for user, time in last_seen.items()]
    inactive_df = erasure.find_inactive_users(
        make_df(spark, rows, EVENT_COLUMNS), idle_days=30
    )
    assert collect_tuples(inactive_df, "user_id") == [("lapsed",)]
