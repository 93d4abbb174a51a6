"""Tests for publishing, exporting and reading landing data."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playtally.plans.validation import cast_to_event_schema
from playtally.sources import landing
from playtally.sources.inputs import read_input
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    list_data_files,
    day,
    make_landing_df,
    raw_event,
    collect_tuples,
)


def test_published_rows_round_trip_through_snappy_parquet(spark, odd_dir, tmp_path):
    raw_df = read_input(spark, odd_dir, "landing_events")
    landing.publish_dates(raw_df, f"{tmp_path}/events")
    assert_same_rows(landing.read_landing(spark, f"{tmp_path}/events"), raw_df)
    footers = [pq.read_metadata(file) for file in list_data_files(tmp_path / "events")]
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "SNAPPY"
    ] * 3


def test_publish_overwrites_only_selected_date_partitions(spark, tmp_path):
    root = f"{tmp_path}/events"

    def publish(version, *dates):
        landing_df = make_landing_df(
            spark, [raw_event(version, day_offset) for day_offset in range(4)]
        )
        landing.publish_dates(landing_df, root, *dates)

    publish("all")
    publish("range", day(1), day(2))
    publish("one", day(2))
    assert collect_tuples(
        landing.read_landing(spark, root), "landing_date", "event_id"
    ) == [
        (day(0), "all"),
        (day(1), "range"),
        (day(2), "one"),
        (day(3), "all"),
    ]


def test_json_export_is_lossless_and_overwrites_previous_export(
    spark, odd_dir, tmp_path
):
    landing.export_json(
        make_landing_df(spark, [raw_event("stale")]), f"{tmp_path}/export"
    )
    raw_df = read_input(spark, odd_dir, "landing_events")
    assert_same_rows(landing.export_json(raw_df, f"{tmp_path}/export"), raw_df)


@pytest.fixture
def drifting_root(tmp_path):
    """Create a landing area with schema drift from producer type inference and non-data paths."""
    files = {
        f"date={day(0)}/a.parquet": {
            "event_timestamp": [f"{day(0)}T00:00:09Z"],
            "score": [3.9],
            "price_usd": [4.99],
            "promo_id": ["spring"],
            "boosters_used": [["bomb"]],
        },
        f"date={day(1)}/b.parquet": {
            "event_timestamp": [timestamp_at(1, 9)],
            "score": [2**40],
            "price_usd": pa.array([4.99], pa.float32()),
            "promo_id": [None],
            "boosters_used": [None],
            "undeclared": ["x"],
        },
        f"date={day(2)}/c.parquet": {
            "event_timestamp": [datetime(2026, 1, 7)],
            "score": [7],
        },
        f"date={day(2)}/nested/d.parquet": {"score": [8.0]},
        f"date={day(1)}/hour=05/date=2020-01-01/e.parquet": {"score": [9]},
        "date=2026-02-30/e.parquet": {},
    }
    for name, columns in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({"event_id": [path.stem], **columns}), path)
    (tmp_path / f"date={day(3)}").mkdir()
    (tmp_path / f"date={day(3)}/_SUCCESS").touch()
    return str(tmp_path)


def test_read_landing_handles_schema_drift_across_partitions_and_files(
    spark, drifting_root
):
    def read_rows(dates):
        typed_df = cast_to_event_schema(
            landing.read_landing(spark, drifting_root, dates)
        )
        columns = ("event_timestamp", "score", "price_usd", "promo_id", "boosters_used")
        return collect_tuples(typed_df, "event_id", "landing_date", *columns)

    expected = [
        ("a", day(0), timestamp_at(0, 9), 3, 4.99, "spring", ["bomb"]),
        ("b", day(1), timestamp_at(1, 9), None, 4.99, None, None),
        ("c", day(2), timestamp_at(2), 7, None, None, None),
        ("d", day(2), None, 8, None, None, None),
        ("e", day(1), None, 9, None, None, None),
    ]
    assert read_rows(None) == expected
    assert read_rows([day(1)]) == expected[1::3]
    assert read_rows([day(3), day(4)]) == []


def test_folder_sizes_include_empty_marker_files(spark, drifting_root, tmp_path):
    sizes_df = landing.folder_sizes(spark, drifting_root, [day(2), day(3), day(4)])
    expected_bytes = sum(
        file.stat().st_size for file in list_data_files(tmp_path / f"date={day(2)}")
    )
    assert collect_tuples(sizes_df, *sizes_df.columns) == [
        (day(2), 2, expected_bytes),
        (day(3), 1, 0),
    ]
