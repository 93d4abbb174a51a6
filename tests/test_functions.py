"""Tests for date functions, monetary arithmetic and type conversion."""

from bisect import bisect_right
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, lit

from playtally.functions import dates
from playtally.functions.arrays import array_literal, count_at_most
from playtally.functions.numbers import (
    money,
    ratio,
    round_to_double,
    rounded_ratio,
    total_usd,
)
from playtally.operators.conform import conform_to_schema
from tests.helpers import timestamp_at, day, make_df, collect_single_row, collect_dicts

VALUE = "value"


def evaluate(spark, column_fn, values, sql_type):
    df = make_df(spark, [{VALUE: value} for value in values], {VALUE: sql_type})
    return [
        row["result"]
        for row in collect_dicts(df.select(column_fn(col(VALUE)).alias("result")))
    ]


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def any_zone(request, settings):
    settings({"spark.sql.session.timeZone": request.param})


def test_parses_only_valid_timestamps_in_exact_format(spark, any_zone):
    # The first timestamp falls in the daylight saving time gap in Los Angeles.
    valid = ["2026-03-08T02:30:00Z", "2024-02-29T23:59:59Z"]
    # Intentionally malformed.
    invalid = [
        "2026-02-29T00:00:00Z",
        "2026-03-14T24:00:00Z",
        "2026-03-14T23:59:60Z",
        "2026-03-14T09:05:00",
        "2026-03-14 09:05:00Z",
        "2026-03-14T09:05:00.0Z",
        "2026-03-14T09:05:00Z\n",
        "2026-3-14T09:05:00Z",
        "",
        None,
    ]
    assert evaluate(spark, dates.parse_utc_timestamp, valid + invalid, "string") == [
        datetime(2026, 3, 8, 2, 30, tzinfo=timezone.utc),
        datetime(2024, 2, 29, 23, 59, 59, tzinfo=timezone.utc),
        *[None] * len(invalid),
    ]


def test_parses_only_valid_dates_in_exact_format(spark):
    inputs = [
        "2026-01-09",
        "2026-1-9",
        "2026-01-09 ",
        "2026-01-09T00",
        "2026-13-01",
        "0000-01-01",
    ]
    assert evaluate(spark, dates.parse_date, inputs, "string") == [
        date(2026, 1, 9),
        *[None] * 5,
    ]


def test_timestamp_truncation_and_formatting_use_utc(spark, any_zone):
    timestamps = [
        timestamp_at(0),
        timestamp_at(0, 86399),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
    ]
    assert evaluate(spark, dates.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(spark, dates.utc_hour, timestamps[:2], "timestamp") == [
        timestamp_at(0),
        timestamp_at(0, 23 * 3600),
    ]
    assert evaluate(spark, dates.format_utc_timestamp, timestamps, "timestamp") == [
        f"{ts:%Y-%m-%dT%H:%M:%SZ}" for ts in timestamps
    ]


def test_weeks_start_on_monday(spark):
    days = [day(-1), day(0), day(6)]
    assert evaluate(spark, dates.week_start, days, "date") == [day(-7), day(0), day(0)]


def test_half_cents_round_away_from_zero(spark):
    amounts = [0.285, 1.005, 2.675, -4.995, None]
    rounded = evaluate(
        spark, lambda amount: round_to_double(money(amount), 2), amounts, "double"
    )
    assert rounded == [0.29, 1.01, 2.68, -5.0, None]


def test_monetary_sums_are_exact(spark):
    amounts_df = make_df(spark, [{VALUE: 0.1}] * 3, {VALUE: "double"})
    assert collect_single_row(
        amounts_df.agg(total_usd(money(VALUE)).alias("total"))
    ) == {"total": 0.3}


def test_money_raises_on_overflow(spark):
    with pytest.raises(Exception, match="too large"):
        evaluate(spark, money, [1e28], "double")


def test_rounded_ratio_avoids_double_rounding_at_any_magnitude(spark):
    def divide_by_ten(amount):
        return rounded_ratio(money(amount), lit(10), 2)

    def round_just_below_half(count):
        return rounded_ratio(count, 2 * count + 1, 0)

    assert evaluate(spark, divide_by_ten, [-0.05, 2e25, 0.049999], "double") == [
        -0.01,
        2e24,
        0.0,
    ]
    assert evaluate(spark, round_just_below_half, [10**11], "bigint") == [0.0]


def test_division_by_zero_returns_null(spark):
    assert evaluate(spark, lambda divisor: ratio(lit(1), divisor), [8, 0], "int") == [
        0.125,
        None,
    ]
    assert evaluate(
        spark, lambda divisor: rounded_ratio(lit(1), divisor, 2), [8, 0], "int"
    ) == [0.13, None]


@pytest.mark.parametrize("cuts", [[], [3], [1, 3, 3, 3, 7], list(range(8))])
def test_count_at_most_matches_bisect_right(spark, cuts):
    def find_insertion_index(value):
        return count_at_most(array_literal(cuts, "int"), len(cuts), value)

    values = list(range(-1, 10))
    expected = [bisect_right(cuts, value) for value in values]
    assert evaluate(spark, find_insertion_index, [*values, None], "int") == [
        *expected,
        0,
    ]


def test_conform_to_schema_casts_adds_and_drops_columns(spark):
    numbers = [3.0, 2.9, -2.9, 2147483647.9, -2147483648.9, 2147483648.0, 1e300, None]
    source_df = make_df(
        spark, [{"n": n, "extra": 1} for n in numbers], {"extra": "int", "n": "double"}
    )
    conformed_df = conform_to_schema(source_df, {"n": "int", "absent": "array<string>"})
    assert conformed_df.dtypes == [("n", "int"), ("absent", "array<string>")]
    assert [row["n"] for row in collect_dicts(conformed_df)] == [
        3,
        2,
        -2,
        2**31 - 1,
        -(2**31),
        None,
        None,
        None,
    ]
