"""Helpers for building small test inputs and comparing results."""

import io
import itertools
import math
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from playtally.models.staging import stage_events
from playtally.schema import EVENT_COLUMNS
from playtally.sources.inputs import INPUT_COLUMNS, input_path
from playtally.specs import spec_sql

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

# A Monday.
DAY_ZERO = date(2026, 1, 5)
_ids = itertools.count()


def day(offset):
    return DAY_ZERO + timedelta(days=offset)


def timestamp_at(day_offset, seconds=0):
    midnight = datetime.combine(day(day_offset), datetime.min.time(), timezone.utc)
    return midnight + timedelta(seconds=seconds)


def make_event(
    event_type="session_start", time=timestamp_at(0), user="u", session="s", **values
):
    """Build an event table record. Event IDs increase in creation order."""
    return {
        "event_id": f"e{next(_ids):08d}",
        "event_type": event_type,
        "event_timestamp": time,
        "ingestion_timestamp": time,
        "event_date": time and time.date(),
        "user_id": user,
        "session_id": session,
        **values,
    }


def make_purchase(price, time=timestamp_at(0), user="u", session="s", **values):
    return make_event("purchase_made", time, user, session, price_usd=price, **values)


def raw_event(event_id, landed=0, **values):
    """Build a valid raw record for the landing area."""
    return {
        "event_id": event_id,
        "event_type": "session_start",
        "event_timestamp": f"{day(landed)}T10:00:00Z",
        "ingestion_timestamp": f"{day(landed)}T10:05:00Z",
        "user_id": "u",
        "session_id": "s",
        "landing_date": day(landed),
        **values,
    }


def make_arrow_table(records, columns):
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
    return pa.Table.from_pylist(list(records), schema)


def make_df(spark, records, columns):
    return spark.createDataFrame(make_arrow_table(records, columns))


def make_staged_df(spark, records):
    return stage_events(make_df(spark, records, EVENT_COLUMNS))


def make_landing_df(spark, records):
    return make_df(spark, records, INPUT_COLUMNS["landing_events"])


def write_data_dir(data_dir, **tables):
    """Write all input tables to a data directory. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, columns in INPUT_COLUMNS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), columns), input_path(data_dir, name)
        )
    return str(data_dir)


def collect_dicts(df, *order_by):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns of a DataFrame as sorted tuples."""
    return [tuple(row.values()) for row in collect_dicts(df.select(*columns), *columns)]


def collect_single_row(df):
    """Collect the only row of a DataFrame as a dict."""
    (row,) = collect_dicts(df)
    return row


def list_data_files(directory):
    """Recursively list the Parquet files in a local directory, sorted by path."""
    return sorted(Path(str(directory).removeprefix("file:")).rglob("[!.]*.parquet"))


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_spec(name, data_dir):
    """Run the named SQL spec and return its rows as dicts."""
    return run_sql(spec_sql(name), data_dir).to_pylist()


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for name in INPUT_COLUMNS:
            connection.read_parquet(input_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def _normalize_table(table):
    """Normalize the Arrow types that Spark and DuckDB represent differently."""

    def normalize_type(arrow_type):
        if pa.types.is_timestamp(arrow_type):
            return pa.timestamp("us")
        if pa.types.is_list(arrow_type) or pa.types.is_large_list(arrow_type):
            return pa.list_(normalize_type(arrow_type.value_type))
        return pa.string() if pa.types.is_large_string(arrow_type) else arrow_type

    return table.cast(
        pa.schema({field.name: normalize_type(field.type) for field in table.schema})
    )


def _sorted_rows(table):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have equal schemas and rows, ignoring row order."""
    actual, expected = (
        _normalize_table(data if isinstance(data, pa.Table) else data.toArrow())
        for data in (actual, expected)
    )
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
