"""Tests that bulk writes limit shuffle and storage size and produce the same rows and files as small writes."""

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, timestamp_add, unix_seconds, when

from playtally.operators import packing
from playtally.operators.conform import conform_to_schema
from playtally.operators.zorder import with_zorder_key
from playtally.plans import deliveries, layout
from playtally.schema import EVENT_COLUMNS, EVENT_PARTITIONS
from playtally.sources.inputs import read_input
from playtally.sources.table import event_table
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    list_data_files,
    day,
    make_event,
    make_df,
    collect_dicts,
    collect_tuples,
)

ROWS = 30_000


@pytest.fixture(autouse=True)
def every_write_is_bulk(monkeypatch):
    monkeypatch.setattr("playtally.sources.table.BULK_BYTES", 0)


@pytest.fixture
def rows(spark):
    """Return synthetic events: 4/6 on one day, 1/6 on the next and 1/6 with a null date."""
    row_id = col("id")
    event_date = when(row_id % 6 < 4, lit(day(0))).when(row_id % 6 == 4, lit(day(1)))
    event_time = timestamp_add(
        "SECOND", row_id * 7919 % 86400, event_date.cast("timestamp")
    )
    events_df = spark.range(ROWS, numPartitions=3).select(
        md5(row_id.cast("string")).alias("event_id"),
        lit("ad_watched").alias("event_type"),
        event_time.alias("event_timestamp"),
        event_date.alias("event_date"),
        md5((row_id % 97).cast("string")).alias("user_id"),
    )
    return conform_to_schema(events_df, EVENT_COLUMNS)


@pytest.fixture
def events(spark, tmp_path):
    return event_table(spark, f"{tmp_path}/game_events")


def measure_shuffle_bytes(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteBytes() for stage_id in stage_ids
    )


def get_table_size_bytes(table):
    return sum(file.stat().st_size for file in list_data_files(table.path))


def test_pack_unpack_round_trip_preserves_values(spark, odd_dir, settings, monkeypatch):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(packing, "BUFFER_BYTES", 40_000)
    # The invalid UTF-8 string is synthetic test data.
    edge_case_exprs = {
        "broken": "cast(unhex('61FF00C3') AS string)",
        "numbers": "array(double('NaN'), 0.0D, double('-0.0'), double('-Infinity'), NULL)",
        "times": "array(timestamp'0001-01-01', timestamp'9999-12-31 23:59:59.999999')",
    }
    input_df = read_input(spark, odd_dir, "game_events")
    input_df = input_df.withColumns(
        {name: F.expr(expr) for name, expr in edge_case_exprs.items()}
    )
    unpacked_df = packing.unpack(
        packing.pack(input_df, EVENT_PARTITIONS), input_df.schema
    )
    hex_columns = {name: F.hex(col(name).cast("string")) for name in edge_case_exprs}
    assert_same_rows(
        unpacked_df.withColumns(hex_columns), input_df.withColumns(hex_columns)
    )
    assert packing.should_pack(input_df)
    assert not packing.should_pack(input_df.withColumn("untyped", lit(None)))


def test_load_and_rewrite_shuffle_bytes_are_close_to_table_size(spark, events, rows):
    load_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: events.stage(rows).append()
    )
    assert 0 < load_shuffle_bytes < 1.5 * get_table_size_bytes(events)
    assert len(list_data_files(events.path)) == 3
    rewrite_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: layout.optimize_events(events)
    )
    assert 0 < rewrite_shuffle_bytes < 2.2 * get_table_size_bytes(events)
    assert len(list_data_files(events.path)) == 3
    assert_same_rows(events.read(), rows)


def test_large_packed_partition_is_split_across_tasks(events, rows, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"})
    events.stage(rows).append()
    assert len(list_data_files(f"{events.path}/event_date={day(0)}")) == 3


def test_rewrite_zorders_both_packed_and_large_partitions(events, rows):
    events.stage(rows).append()
    file_counts = dict(
        collect_tuples(
            layout.optimize_events(events, 256 * 1024), "event_date", "files_after"
        )
    )
    assert file_counts[None] == file_counts[day(1)] == 1 < file_counts[day(0)]

    position_columns = "event_date", "_metadata.file_name", "_metadata.row_index"
    stored_df = events.read().select(*position_columns, "user_id", "event_timestamp")
    zorder_columns = {
        "user": col("user_id"),
        "time": unix_seconds("event_timestamp") % 86400,
    }
    rows_in_file_order = collect_dicts(
        with_zorder_key(stored_df, zorder_columns), *stored_df.columns[:3]
    )
    keys = [(row["event_date"] or day(-1), row["z_key"]) for row in rows_in_file_order]
    assert len(keys) == ROWS and keys == sorted(keys)


def test_poll_after_rewrite_does_not_shuffle_events(
    spark, events, rows, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    consumer = deliveries.consumer_table(spark, f"{tmp_path}/consumer")
    events.stage(rows).append()
    deliveries.deliver(events, consumer)
    events.stage(
        make_df(
            spark, [make_event(event_id="late", time=timestamp_at(0))], EVENT_COLUMNS
        )
    ).append()
    layout.optimize_events(events)

    assert (
        measure_shuffle_bytes(spark, lambda: deliveries.deliver(events, consumer))
        < ROWS
    )
    assert collect_tuples(consumer.read().filter("poll = 2"), "event_id") == [("late",)]
    assert_same_rows(consumer.read().drop("poll"), events.read())
    footers = map(
        pq.read_metadata,
        [*list_data_files(events.path), *list_data_files(consumer.path)],
    )
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
