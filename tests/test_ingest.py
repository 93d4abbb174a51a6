"""Tests for ingestion: deduplication, idempotency and row count reconciliation."""

import shutil

import pyarrow.parquet as pq
import pytest

from playtally.plans import ingest, layout, quarantine, validation
from playtally.schema import EVENT_COLUMNS, RAW_COLUMNS
from playtally.sources import key_index
from playtally.sources.inputs import read_input
from playtally.sources.landing import publish_dates
from playtally.sources.table import event_table
from playtally.specs import spec_sql
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    list_data_files,
    day,
    make_event,
    make_df,
    make_landing_df,
    raw_event,
    collect_dicts,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def table(spark, tmp_path):
    return event_table(spark, f"{tmp_path}/game_events")


@pytest.fixture(scope="module")
def odd_landing(spark, odd_dir, tmp_path_factory):
    root = f"{tmp_path_factory.mktemp('landing')}/events"
    publish_dates(read_input(spark, odd_dir, "landing_events"), root)
    return root


def get_expected_deduplicated_events(data_dir):
    return run_sql(spec_sql("dedup_first"), data_dir).drop_columns("landing_date")


def test_merge_keeps_first_valid_record_and_never_updates_existing_rows(spark, table):
    first_day_rows = [
        raw_event("a", app_version="later", ingestion_timestamp=f"{day(0)}T11:00:00Z"),
        raw_event("a", app_version="first"),
        raw_event("a", app_version="invalid", ingestion_timestamp=None, user_id=None),
        raw_event("b", app_version="stamped"),
        raw_event("b", app_version="unstamped", ingestion_timestamp="unreadable"),
        raw_event("c", app_version="tie 2"),
        raw_event("c", app_version="tie 1"),
    ]
    (first_load,) = ingest.merge_events(table, make_landing_df(spark, first_day_rows))
    assert (
        first_load.rows_read,
        first_load.rows_dropped,
        first_load.duplicates_removed,
    ) == (7, 1, 3)
    assert (
        first_load.rows_before,
        first_load.rows_added,
        first_load.created_table,
    ) == (0, 3, True)

    next_day_df = make_landing_df(
        spark, [raw_event("a", 1), raw_event("d", 1, session_id="")]
    )
    (second_load,) = ingest.merge_events(table, next_day_df)
    (repeated_load,) = ingest.merge_events(table, next_day_df)
    assert (
        second_load.rows_before,
        second_load.rows_after,
        second_load.created_table,
    ) == (3, 4, False)
    assert repeated_load.rows_added == 0
    assert collect_tuples(
        ingest.mark_inserted(table, [second_load]),
        "event_id",
        "app_version",
        "inserted",
    ) == [
        ("a", "first", False),
        ("b", "unstamped", False),
        ("c", "tie 1", False),
        ("d", None, True),
    ]
    assert table.read().dtypes == list(EVENT_COLUMNS.items())
    assert (
        len(
            list_data_files(
                f"{table.path}/event_date={day(1)}/event_type=session_start"
            )
        )
        == 1
    )


def test_merge_deduplicates_across_partitions_and_writers(spark, table):
    ingest.merge_events(
        table, make_landing_df(spark, [raw_event("old", 0), raw_event("recent", 5)])
    )
    layout.optimize_events(table)
    table.stage(
        make_df(spark, [make_event(event_id="copied in")], EVENT_COLUMNS)
    ).append()
    incoming_rows = [
        raw_event(event_id, 6) for event_id in ("old", "recent", "copied in", "new")
    ]
    (report,) = ingest.merge_events(table, make_landing_df(spark, incoming_rows))
    assert (report.rows_before, report.rows_added) == (3, 1)
    assert collect_tuples(table.read(), "event_id") == [
        ("copied in",),
        ("new",),
        ("old",),
        ("recent",),
    ]


@pytest.mark.parametrize(("keys_per_bucket", "files"), [(1000, 4), (20, 8)])
def test_key_index_retains_all_ids_after_compaction_or_rebucketing(
    spark, table, settings, monkeypatch, keys_per_bucket, files
):
    monkeypatch.setattr(key_index, "UPDATES_PER_MERGE", 2)
    monkeypatch.setattr(key_index, "KEYS_PER_BUCKET", keys_per_bucket)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for count in (20, 40, 60):
        landing_df = make_landing_df(spark, [raw_event(str(i)) for i in range(count)])
        assert (
            ingest.merge_events(table, landing_df)[0].rows_after
            == table.read().count()
            == count
        )
    assert len(table.fs.glob(table.index_path, "event_id*/*.parquet")) == files


def test_late_arriving_file_is_loaded_once(spark, table, tmp_path):
    def write_landing_file(name, *event_ids):
        path = tmp_path / f"events/date={day(0)}/{name}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(map(raw_event, event_ids), RAW_COLUMNS), path)

    def load_pending():
        reports = ingest.load_pending_files(table, f"{tmp_path}/events")
        return [(report.rows_read, report.rows_added) for report in reports]

    write_landing_file("first", "a")
    ingest.load(table, f"{tmp_path}/events", ingest.DAILY, day(0))
    assert load_pending() == []
    write_landing_file("hour=05/late [1]", "a", "b")
    assert (load_pending(), load_pending()) == ([(2, 1)], [])
    write_landing_file("first", "a", "c", "d")
    assert (load_pending(), load_pending()) == ([(3, 2)], [])
    assert collect_tuples(table.read(), "event_id") == [("a",), ("b",), ("c",), ("d",)]


def test_load_pending_files_recovers_from_repeated_interruptions(
    table, odd_dir, odd_landing, stopping
):
    with stopping(2, into="pending.json"):
        ingest.load_pending_files(table, odd_landing, dates_per_load=1)
    with stopping(3, into="event_type="):
        ingest.load_pending_files(table, odd_landing, dates_per_load=1)
    assert [
        report.landing_date for report in ingest.load_pending_files(table, odd_landing)
    ] == [day(30)]
    assert ingest.load_pending_files(table, odd_landing) == []

    history_df = ingest.load_history(table).drop("load_id")
    assert_same_rows(history_df, run_sql(spec_sql("ingest_catch_up"), odd_dir))
    assert_same_rows(table.read(), get_expected_deduplicated_events(odd_dir))


def test_backfill_overwrites_table_and_load_history(spark, table, odd_dir, odd_landing):
    ingest.merge_events(table, make_landing_df(spark, [raw_event("stale")]))
    reports = ingest.ingest(spark, odd_landing, table.path, ingest.BACKFILL)
    assert_same_rows(table.read(), get_expected_deduplicated_events(odd_dir))
    assert ingest.load_history(table).count() == len(reports) == 3

    with pytest.raises(ValueError, match="Nothing has landed"):
        ingest.ingest(spark, f"{odd_landing}-misspelt", table.path, ingest.BACKFILL)
    assert table.read().count() == reports[-1].rows_after


def test_unpartitioned_event_file_must_be_imported_before_merge(
    spark, table, odd_dir, tmp_path
):
    shutil.copy(f"{odd_dir}/game_events.parquet", tmp_path / "game_events")
    landing_df = make_landing_df(spark, [raw_event("new")])
    with pytest.raises(ValueError, match="not in folders"):
        ingest.merge_events(table, landing_df)

    (import_report,) = ingest.import_existing_events(table, table.read())
    expected_df = read_input(spark, odd_dir, "game_events").dropna(
        subset="event_timestamp"
    )
    assert_same_rows(table.read(), expected_df)
    assert ingest.loaded_dates(table) == set()
    assert (
        ingest.merge_events(table, landing_df)[0].rows_after
        == import_report.rows_after + 1
    )


@pytest.mark.parametrize(
    ("mode", "complaint"), [("daily", "run date"), ("weekly", "mode")]
)
def test_ingest_rejects_missing_run_date_or_unknown_mode(
    spark, table, odd_landing, mode, complaint
):
    with pytest.raises(ValueError, match=complaint):
        ingest.ingest(spark, odd_landing, table.path, mode)


def test_deduplication_keeps_one_intact_valid_row_per_event_id(spark, odd_dir, table):
    raw_df = read_input(spark, odd_dir, "landing_events")
    deduplicated_rows = collect_dicts(
        ingest.rewrite_without_duplicates(raw_df, table.path)
    )
    valid_rows = collect_dicts(validation.valid_events(raw_df))
    assert sorted(row["event_id"] for row in deduplicated_rows) == sorted(
        {row["event_id"] for row in valid_rows}
    )
    assert all(row in valid_rows for row in deduplicated_rows)
    partitions = {(row["event_date"], row["event_type"]) for row in deduplicated_rows}
    assert len(list_data_files(table.path)) == len(partitions)


def test_valid_and_rejected_counts_sum_to_input_count(spark, odd_dir):
    raw_df = read_input(spark, odd_dir, "landing_events")
    rejected_df = validation.rejected_rows(raw_df)
    assert (
        validation.valid_events(raw_df).count() + rejected_df.count() == raw_df.count()
    )
    assert validation.valid_events(rejected_df).isEmpty()


@pytest.fixture
def rejects(spark, tmp_path):
    return quarantine.quarantine_table(spark, f"{tmp_path}/quarantine")


def test_quarantine_reflects_latest_batch_for_each_landing_date(spark, rejects):
    def quarantine_batch(*rows):
        quarantined_df = quarantine.quarantine_rejects(
            make_landing_df(spark, rows), rejects
        )
        return collect_tuples(quarantined_df, "landing_date", "reasons")

    invalid_rows = raw_event(None, 0, event_type="Ad_Watched"), raw_event(
        "b", 1, event_timestamp=""
    )
    expected = [
        (day(0), "missing_event_id,bad_event_type"),
        (day(1), "bad_event_timestamp"),
    ]
    assert (
        quarantine_batch(*invalid_rows) == quarantine_batch(*invalid_rows) == expected
    )
    assert quarantine_batch(raw_event("b", 1)) == expected[:1]


def test_replay_loads_only_repairable_rows_for_loaded_dates(spark, table, rejects):
    # Intentionally malformed.
    rows = [
        raw_event("misspelt", event_type="Ad_Watched "),
        raw_event("offset", event_timestamp=f"{day(0)}T01:00:00+02:00"),
        raw_event("no zone", event_timestamp=f"{day(0)} 01:00:00"),
        raw_event("waiting", 1, event_type="Ad_Watched"),
    ]
    ingest.merge_events(table, make_landing_df(spark, rows[:3]))
    quarantine.quarantine_rejects(make_landing_df(spark, rows), rejects)
    assert [report.rows_added for report in quarantine.replay(rejects, table)] == [2]
    assert collect_tuples(
        table.read(), "event_id", "event_type", "event_timestamp"
    ) == [
        ("misspelt", "ad_watched", timestamp_at(0, 36000)),
        ("offset", "session_start", timestamp_at(0, -3600)),
    ]
