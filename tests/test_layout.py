"""Tests that compaction and clustering preserve rows and layout reports match the files on disk."""

import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    pmod,
    timestamp_add,
    unix_seconds,
    when,
    xxhash64,
)

from playtally.operators.conform import conform_to_schema
from playtally.operators.zorder import with_zorder_key
from playtally.plans import layout, layout_reports
from playtally.schema import EVENT_COLUMNS
from playtally.sources.inputs import read_input
from playtally.sources.landing import landing_area
from playtally.sources.table import Change, event_table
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

SMALL_TARGET_BYTES = 64 * 1024


def append_in_batches(table, df, num_batches):
    for batch in range(num_batches):
        table.stage(
            df.filter(pmod(xxhash64("event_id"), lit(num_batches)) == batch)
        ).append()
    return table


@pytest.fixture
def events(spark, tmp_path):
    """Create a table with three small partitions of two files each, one with a null date."""
    rows = [
        make_event(time=time, user=f"u{n % 5}")
        for time in (timestamp_at(0), timestamp_at(1), None)
        for n in range(30)
    ]
    table = event_table(spark, f"{tmp_path}/game_events")
    return append_in_batches(table, make_df(spark, rows, EVENT_COLUMNS), 2)


@pytest.fixture
def busy_day(spark, tmp_path):
    """Create one skewed partition that needs many files; a guest user has a third of the rows."""
    row_id = col("id")
    user_id = when(row_id % 3 == 0, "guest").otherwise(
        md5((row_id % 997).cast("string"))
    )
    df = spark.range(24_000).select(
        md5(row_id.cast("string")).alias("event_id"),
        lit("ad_watched").alias("event_type"),
        timestamp_add("SECOND", row_id * 7919 % 86400, lit(timestamp_at(0))).alias(
            "event_timestamp"
        ),
        lit(day(0)).alias("event_date"),
        user_id.alias("user_id"),
    )
    table = event_table(spark, f"{tmp_path}/game_events")
    return append_in_batches(table, conform_to_schema(df, EVENT_COLUMNS), 2)


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    raw_df = read_input(spark, odd_dir, "landing_events").withColumnRenamed(
        "landing_date", "date"
    )
    table = landing_area(spark, f"{tmp_path}/events")
    append_in_batches(table, raw_df.filter(col("date") == day(27)), 1)
    append_in_batches(table, raw_df.filter(col("date") != day(27)), 3)
    unaffected_file = list_data_files(table.path)[0]

    assert collect_tuples(
        layout.compact(table), "date", "files_before", "files_after", "rewritten"
    ) == [
        (day(27), 1, 1, False),
        (day(28), 3, 1, True),
        (day(30), 3, 1, True),
    ]
    assert_same_rows(table.read(), raw_df)
    files = list_data_files(table.path)
    assert files[0] == unaffected_file
    assert layout.compact(table).filter("rewritten").isEmpty()
    assert list_data_files(table.path) == files


def test_interrupted_compaction_preserves_schemas_in_each_partition(
    spark, tmp_path, stopping
):
    drifted_columns = {"score": [2**60 + 1], "undeclared": ["kept"]}
    partitions = [
        [drifted_columns] * 2,
        [{"score": [1.5]}] * 2,
        [drifted_columns, {"score": [1.5]}] * 2,
    ]
    for day_offset, files in enumerate(partitions):
        partition_dir = tmp_path / f"events/date={day(day_offset)}"
        partition_dir.mkdir(parents=True)
        for file_index, columns in enumerate(files):
            pq.write_table(pa.table(columns), partition_dir / f"{file_index}.parquet")

    with stopping(3):
        layout.compact_landing(spark, f"{tmp_path}/events")
    report_df = layout.compact_landing(spark, f"{tmp_path}/events")
    assert collect_tuples(report_df, "date", "files_after") == [
        (day(0), 1),
        (day(1), 1),
        (day(2), 2),
    ]
    file_contents = [
        pq.ParquetFile(file).read().to_pydict()
        for file in list_data_files(tmp_path / "events")
    ]
    expected = [
        {"score": [2**60 + 1] * 2, "undeclared": ["kept"] * 2},
        {"score": [1.5] * 2},
    ]
    assert file_contents == expected * 2
    assert (
        layout.compact_landing(spark, f"{tmp_path}/events")
        .filter("rewritten")
        .isEmpty()
    )


@pytest.mark.parametrize("rewrite", [layout.compact, layout.optimize_events])
def test_rewrite_applies_new_target_file_size_and_is_idempotent(busy_day, rewrite):
    for target_bytes in (SMALL_TARGET_BYTES, layout.TARGET_FILE_BYTES):
        ((file_count, rewritten),) = collect_tuples(
            rewrite(busy_day, target_bytes), "files_after", "rewritten"
        )
        assert rewritten and (
            file_count > 10 if target_bytes == SMALL_TARGET_BYTES else file_count == 1
        )
        assert collect_tuples(
            rewrite(busy_day, target_bytes), "files_after", "rewritten"
        ) == [(file_count, False)]
    ids_df = busy_day.read().select("event_id")
    assert ids_df.distinct().count() == ids_df.count() == 24_000


def test_concurrent_append_aborts_rewrite_without_data_loss(events, monkeypatch):
    original_expect_rows = Change.expect_rows
    file = list_data_files(events.path)[0]

    def append_file_then_validate(change, expected):
        shutil.copy(file, file.with_name("late.parquet"))
        return original_expect_rows(change, expected)

    monkeypatch.setattr(Change, "expect_rows", append_file_then_validate)
    with pytest.raises(layout.ConcurrentModificationError):
        layout.optimize_events(events)
    assert events.read().count() == 90 + pq.read_metadata(file).num_rows


def test_optimize_resumes_from_interrupted_batch(events, stopping, monkeypatch):
    monkeypatch.setattr(layout, "FILES_PER_WAVE", 0)
    expected = events.read().toArrow()
    with stopping(2, into=f"{events.path}/event_date="):
        layout.optimize_events(events)
    report_df = layout.optimize_events(events)
    assert collect_tuples(report_df, "event_date", "files_after", "rewritten") == [
        (None, 1, True),
        (day(0), 1, False),
        (day(1), 1, False),
    ]
    assert_same_rows(events.read(), expected)


def test_optimize_rewrites_only_partitions_with_new_data(spark, events):
    layout.optimize_events(events)
    events.stage(
        make_df(spark, [make_event(time=timestamp_at(1))], EVENT_COLUMNS)
    ).append()
    rewritten_df = layout.optimize_events(events).filter("rewritten")
    assert collect_tuples(
        rewritten_df, "event_date", "files_before", "files_after"
    ) == [(day(1), 2, 1)]


def test_zorder_enables_data_skipping_for_user_and_time_filters(busy_day):
    df = busy_day.read().select("event_id", "user_id", "event_timestamp")
    expected = df.toArrow()
    report_df = layout_reports.optimize_and_measure(busy_day, SMALL_TARGET_BYTES)
    byte_shares = (
        report_df.groupBy("filter_kind")
        .avg("byte_share_before", "byte_share_after")
        .collect()
    )
    assert {
        kind: (before > 0.99, after < 0.5)
        for kind, before, after in byte_shares
        if kind != "event_type"
    } == {
        "user": (True, True),
        "hour": (True, True),
    }
    sizes = [file.stat().st_size for file in list_data_files(busy_day.path)]
    assert len(sizes) > 10 and max(sizes) < 2 * SMALL_TARGET_BYTES
    assert_same_rows(busy_day.read().select(*df.columns), expected)


def test_rows_are_zordered_in_small_and_large_partitions(spark, busy_day):
    small_partition_rows = [
        make_event(time=timestamp_at(1, n * 7919 % 86400), user=f"{n % 16:x}")
        for n in range(100)
    ]
    append_in_batches(busy_day, make_df(spark, small_partition_rows, EVENT_COLUMNS), 2)
    files_after = collect_tuples(
        layout.optimize_events(busy_day, SMALL_TARGET_BYTES), "files_after"
    )
    assert files_after[0] == (1,) and files_after[1] > (10,)

    position_columns = "event_date", "_metadata.file_name", "_metadata.row_index"
    optimized_df = busy_day.read().select(
        *position_columns, "user_id", "event_timestamp"
    )
    zorder_columns = {
        "user": col("user_id"),
        "time": unix_seconds("event_timestamp") % 86400,
    }
    rows_in_file_order = collect_dicts(
        with_zorder_key(optimized_df, zorder_columns), *optimized_df.columns[:3]
    )
    keys = [(row["event_date"], row["z_key"]) for row in rows_in_file_order]
    assert len(keys) == 24_100 and keys == sorted(keys)


def test_layout_report_matches_files_on_disk(events):
    report_rows = collect_dicts(
        layout_reports.table_layout(events, small_file_bytes=2**20)
    )
    assert len(report_rows) == 3
    for row in report_rows:
        partition_dir = events.partition_folder(
            [row.pop("event_date"), row.pop("event_type")]
        )
        sizes = [
            file.stat().st_size
            for file in list_data_files(f"{events.path}/{partition_dir}")
        ]
        assert row == {
            "row_count": 30,
            "row_share": 1 / 3,
            "file_count": 2,
            "small_files": 2,
            "total_bytes": sum(sizes),
            "smallest_file_bytes": min(sizes),
            "largest_file_bytes": max(sizes),
        }


def test_clustered_table_is_sorted_across_evenly_sized_files(spark, odd_dir, tmp_path):
    events_df = read_input(spark, odd_dir, "game_events")
    clustered_table = layout.cluster_by(events_df, f"{tmp_path}/by_user")
    assert_same_rows(clustered_table.read(), events_df)

    rows_by_file = [
        pq.read_table(file).to_pylist()
        for file in list_data_files(clustered_table.path)
    ]
    sort_keys = [
        (row["user_id"], row["event_timestamp"] or timestamp_at(-1))
        for rows in rows_by_file
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert len(rows_by_file) > 1 and max(map(len, rows_by_file)) < 2 * min(
        map(len, rows_by_file)
    )
    file_counts = Counter(
        user for rows in rows_by_file for user in {row["user_id"] for row in rows}
    )
    assert (
        dict(
            collect_tuples(
                layout_reports.files_per_user(clustered_table), "user_id", "file_count"
            )
        )
        == file_counts
    )
    assert file_counts["guest"] > 1
