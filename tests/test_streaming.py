"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playtally.catalog import QUERIES
from playtally.plans import ingest, layout
from playtally.plans.sandbox import EVENT_SUMMARY, Sandbox
from playtally.schema import EVENT_COLUMNS, RAW_COLUMNS
from playtally.sources.inputs import INPUT_COLUMNS
from playtally.sources.table import event_table
from playtally.specs import spec_sql
from playtally.streaming import metrics
from playtally.streaming.landing import (
    landing_health_table,
    stream_ingest,
    stream_landing_folder_health,
)
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    list_data_files,
    day,
    make_event,
    make_df,
    make_purchase,
    raw_event,
    run_sql,
    collect_tuples,
    write_data_dir,
)
from tests.odd_data import LANDING_DAYS, generate_edge_case_tables


@pytest.mark.parametrize(
    ("name", "source", "stop_at"),
    [
        ("stream_landing_health", "landing_events", "landing_health/landing_date="),
        ("stream_hourly_revenue", "game_events", "done.json"),
        ("stream_session_facts", "game_events", "live_sessions/part-"),
        ("stream_daily_active_users", "game_events", "live_daily_users/pending.json"),
        ("stream_leakage_alerts", "game_events", "_sightings/pending.json"),
    ],
)
def test_out_of_order_stream_matches_batch_result_after_restart(
    spark, odd_dir, tmp_path, stopping, name, source, stop_at
):
    rows = generate_edge_case_tables()[source]
    source_dir = tmp_path / f"{source}.parquet"
    source_dir.mkdir()

    def write_batch_and_run(batch_index):
        batch = make_arrow_table(rows[batch_index::3], INPUT_COLUMNS[source])
        pq.write_table(batch, source_dir / f"{batch_index}.parquet")
        return QUERIES[name](spark, str(tmp_path), f"{tmp_path}/out")

    write_batch_and_run(0)
    with stopping(1, into=stop_at):
        write_batch_and_run(1)
    assert_same_rows(write_batch_and_run(2), run_sql(spec_sql(name), odd_dir))


def test_stream_ingest_loads_each_landing_partition_exactly_once(
    spark, odd_dir, stopping
):
    sandbox = Sandbox(spark, odd_dir)
    sandbox.copy_event_table()

    def land_and_run(day_number):
        sandbox.land(day(day_number))
        stream_ingest(sandbox.landing_root, sandbox.table).awaitTermination()

    first_day, second_day, third_day = LANDING_DAYS
    land_and_run(first_day)
    with stopping(2, into="event_type="):
        land_and_run(second_day)
    land_and_run(third_day)

    inserted_df = (
        sandbox.table.read()
        .exceptAll(sandbox.input("game_events"))
        .select(*EVENT_SUMMARY)
    )
    assert_same_rows(inserted_df, run_sql(spec_sql("stream_ingest"), odd_dir))
    history_df = ingest.load_history(sandbox.table)
    assert collect_tuples(history_df, "landing_date") == [
        (day(n),) for n in LANDING_DAYS
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_hourly_revenue",
        "stream_session_facts",
        "stream_daily_active_users",
        "stream_leakage_alerts",
    ],
)
def test_optimize_between_runs_does_not_change_results(spark, tmp_path, stopping, name):
    table = event_table(spark, f"{tmp_path}/game_events.parquet")
    rows = [
        make_purchase(5.0, timestamp_at(0), ab_test_group="control"),
        make_purchase(7.0, timestamp_at(0, 60), ab_test_group="treatment"),
        make_purchase(9.0, timestamp_at(0, 30), user="other"),
    ]

    def load_and_run(row, optimize=False):
        table.stage(make_df(spark, [row], EVENT_COLUMNS)).append()
        if optimize:
            layout.optimize_events(table)
        return QUERIES[name](spark, str(tmp_path), f"{tmp_path}/out")

    load_and_run(rows[0])
    with stopping(1, into="/out/"):
        load_and_run(rows[1])
    expected = run_sql(
        spec_sql(name), write_data_dir(tmp_path / "all", game_events=rows)
    )
    assert_same_rows(load_and_run(rows[2], optimize=True), expected)


def test_micro_batch_io_is_independent_of_stored_session_count(spark, tmp_path):
    batch_df = make_df(
        spark, [make_event(session=f"s{n}") for n in range(20)], EVENT_COLUMNS
    )

    def measure_bytes_written(session_count):
        base_dir = tmp_path / str(session_count)
        events = event_table(spark, f"{base_dir}/game_events")
        sessions = metrics.session_table(spark, f"{base_dir}/live/sessions")
        initial_events = [make_event(session=f"s{n}") for n in range(session_count)]
        events.stage(make_df(spark, initial_events, EVENT_COLUMNS)).append()
        metrics.stream_session_facts(events, sessions).awaitTermination()

        # Deliberately corrupt the existing data files so the micro-batch fails if it reads any.
        original_contents = {
            file: file.read_bytes() for file in list_data_files(base_dir)
        }
        for file, content in original_contents.items():
            file.write_bytes(bytes(len(content)))
        events.stage(batch_df).append()
        metrics.stream_session_facts(events, sessions).awaitTermination()
        for file, content in original_contents.items():
            file.write_bytes(content)
        assert sessions.read().filter("total_events = 2").count() == 20
        return sum(
            file.stat().st_size
            for file in set(list_data_files(base_dir / "live")) - set(original_contents)
        )

    assert measure_bytes_written(2000) == pytest.approx(
        measure_bytes_written(200), rel=0.1
    )


def test_stream_ingest_matches_batch_load_under_schema_drift(spark, tmp_path):
    landing_root = tmp_path / "events"
    for day_number in range(3):
        arrow_table = make_arrow_table(
            [raw_event(f"e{day_number}", day_number, score=7.0)], RAW_COLUMNS
        )
        schema_variants = [
            arrow_table,
            arrow_table.drop_columns("score")
            .append_column("score", [[7]])
            .append_column("note", [["x"]]),
            arrow_table.drop_columns(["connection_type", "promo_id"]).append_column(
                "promo_id", pa.nulls(1, pa.int32())
            ),
        ]
        (landing_root / f"date={day(day_number)}").mkdir(parents=True)
        for file_index in range(2):
            pq.write_table(
                schema_variants[day_number],
                landing_root / f"date={day(day_number)}/{file_index}.parquet",
            )

    stream_table, batch_table = (
        event_table(spark, f"{tmp_path}/{name}") for name in ("streamed", "loaded")
    )
    health_table = landing_health_table(spark, f"{tmp_path}/health")
    for _ in range(2):
        stream_ingest(str(landing_root), stream_table).awaitTermination()
        stream_landing_folder_health(str(landing_root), health_table).awaitTermination()
        layout.compact_landing(spark, str(landing_root))
    ingest.load(batch_table, str(landing_root), ingest.BACKFILL)
    assert_same_rows(stream_table.read(), batch_table.read())
    assert collect_tuples(stream_table.read(), "score") == [(7,)] * 3
    assert collect_tuples(health_table.read(), "rows_read") == [(2,)] * 3
