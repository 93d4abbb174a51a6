"""Tests for data quality checks and monitors, using injected violations and boundary values."""

from collections import Counter

import pytest

from playtally.models.activity import daily_active_users
from playtally.models.graph import build_models
from playtally.models.sessions import session_facts
from playtally.models.staging import read_staged
from playtally.quality import columns, consistency, delivery, rules, suite, volume
from playtally.quality.declarations import ColumnTests
from playtally.schema import EVENT_COLUMNS, EVENT_TYPES
from playtally.sources.inputs import read_input
from tests.helpers import (
    timestamp_at,
    day,
    make_event,
    make_df,
    make_landing_df,
    make_purchase,
    raw_event,
    collect_dicts,
    make_staged_df,
    collect_tuples,
)
from tests.odd_data import generate_edge_case_tables


@pytest.fixture(scope="module")
def currencies(spark, odd_dir):
    return read_input(spark, odd_dir, "country_currencies")


def test_clean_events_pass_all_44_tests(spark, currencies):
    user_fields = {
        "segment_id": "whale",
        "ab_test_group": "control",
        "country_code": "DE",
    }
    purchase_fields = {
        "local_currency_code": "EUR",
        "price_local_currency": 0.5,
        "is_first_purchase": True,
    }
    events_df = make_df(
        spark,
        [
            make_event(**user_fields),
            make_purchase(1.0, **user_fields, **purchase_fields),
        ],
        EVENT_COLUMNS,
    )
    summary = suite.summarize_suite(
        suite.run_suite(build_models(events_df), currencies)
    )
    assert (summary.tests_run, summary.passed) == (44, True)


def test_column_tests_can_be_declared_for_any_table(spark):
    values = ["a", "a", "a", "A", "A", "", None, None]
    df = make_df(spark, [{"code": value} for value in values], {"code": "string"})
    results = suite.run_column_tests(
        "t", df, ColumnTests(["code"], ["code"], {"code": ["a"]})
    )
    assert {result.test_name: result.violations for result in results} == {
        "not_null": 2,
        "unique": 2,
        "accepted_values": 2,
    }
    assert columns.not_null(df, "code").count() == 2
    assert collect_tuples(columns.accepted_values(df, "code", ["a"]), "code") == [
        ("",),
        ("A",),
        ("A",),
    ]


def test_null_country_or_currency_matches_any_lookup_entry(spark, currencies):
    valid_pairs = [("DE", "EUR"), ("DE", None), (None, "JPY"), (None, None)]
    invalid_pairs = [(None, "XXX"), ("DE", "USD"), ("ZZ", None), ("de", "EUR")]
    events = [
        make_purchase(1.0, country_code=country, local_currency_code=currency)
        for country, currency in valid_pairs + invalid_pairs
    ]
    violations_df = rules.check_currency_country(
        make_staged_df(spark, events), currencies
    )
    assert (
        collect_tuples(violations_df, "country_code", "local_currency_code")
        == invalid_pairs
    )


def test_session_length_check_allows_exactly_one_day(spark):
    events = [
        make_event(session="one day"),
        make_event(time=timestamp_at(1), session="one day"),
        make_event(session="longer"),
        make_event(time=timestamp_at(1, 18), session="longer", platform="web"),
    ]
    violations_df = rules.check_session_length(
        session_facts(make_staged_df(spark, events))
    )
    assert collect_tuples(
        violations_df, "session_id", "duration_hours", "total_events"
    ) == [("longer", 24.01, 2)]


def test_first_purchase_check_reports_missing_and_duplicate_flags(spark):
    flags = {
        "fine": [True, False],
        "unknown": [None],
        "late": [False, True],
        "twice": [True] * 2,
    }
    events = [
        make_purchase(1.0, user=user, is_first_purchase=flag)
        for user in flags
        for flag in flags[user]
    ]
    violations_df = rules.check_first_purchase_flag(make_staged_df(spark, events))
    assert collect_tuples(
        violations_df, "user_id", "purchase_rank", "violation_type"
    ) == [
        ("late", 1, "first_purchase_not_flagged"),
        ("twice", 1, "multiple_first_purchase_flags"),
        ("twice", 2, "multiple_first_purchase_flags"),
    ]


def test_session_before_install_check_uses_earliest_date_of_shared_session(spark):
    events_df = make_staged_df(
        spark,
        [
            make_event(user="owner", install_date=str(day(0))),
            make_event(time=timestamp_at(2), user="heir", install_date=str(day(2))),
        ],
    )
    violations_df = rules.check_session_before_install(
        session_facts(events_df), events_df
    )
    assert collect_tuples(violations_df, "user_id", "days_before_install") == [
        ("heir", 2)
    ]


def test_volume_drop_equal_to_threshold_passes(spark, odd_dir):
    daily_volume_df = volume.volume_drop_bytes(
        read_input(spark, odd_dir, "landing_objects")
    )
    assert collect_tuples(daily_volume_df, "landing_date", "drop_ratio", "status") == [
        (day(25), None, "skipped"),
        (day(26), 0.3, "pass"),
        (day(27), 1.0, "alert"),
        (day(29), None, "skipped"),
        (day(30), 1.0, "alert"),
    ]


def test_redelivery_version_count_ignores_only_ingestion_metadata(spark):
    duplicates = {
        "arrival": [{}, {"ingestion_timestamp": None, "landing_date": day(1)}],
        "empty": [{"promo_id": ""}, {"promo_id": None}],
        "moved": [{"promo_id": "x"}, {"ad_id": "x"}],
        "order": [{"boosters_used": ["a", None]}, {"boosters_used": [None, "a"]}],
        "zero": [{"price_usd": 0.0}, {"price_usd": -0.0}],
    }
    raw_events = [
        raw_event(event_id, **overrides)
        for event_id in duplicates
        for overrides in duplicates[event_id]
    ]
    report_df = delivery.redelivery_report(
        make_landing_df(spark, raw_events), make_staged_df(spark, [])
    )
    versions = dict(collect_tuples(report_df, "event_id", "versions"))
    assert versions == {"arrival": 1, "empty": 2, "moved": 2, "order": 2, "zero": 1}


def test_fill_rates_match_non_null_counts(spark, odd_dir):
    non_null_counts = Counter(
        (row["event_type"], name)
        for row in generate_edge_case_tables()["game_events"]
        for name, value in row.items()
        if value is not None
    )
    actual = {
        (row["event_type"], row["column_name"]): row
        for row in collect_dicts(
            consistency.column_fill_rates(read_input(spark, odd_dir, "game_events"))
        )
    }
    assert len(actual) == len(EVENT_TYPES) * len(EVENT_COLUMNS)
    for (event_type, name), row in actual.items():
        assert (
            row["fill_rate"]
            == non_null_counts[event_type, name]
            / non_null_counts[event_type, "event_id"]
        )
    types_with_level_id = [
        type_name
        for type_name in EVENT_TYPES
        if actual[type_name, "level_id"]["belongs"]
    ]
    assert types_with_level_id == ["level_complete", "powerup_used"]


def test_revenue_reconciliation_matches_active_user_mart(spark, odd_dir):
    events_df = read_staged(spark, odd_dir)
    mart_df = daily_active_users(session_facts(events_df), by=())
    revenue_by_session_date = dict(collect_tuples(mart_df, "date", "total_revenue_usd"))
    reconciliation_rows = collect_dicts(consistency.revenue_reconciliation(events_df))
    assert any(row["on_later_days_usd"] for row in reconciliation_rows)
    for row in reconciliation_rows:
        adjustment = row["on_later_days_usd"] - row["from_earlier_sessions_usd"]
        assert row["by_purchase_day_usd"] + adjustment == pytest.approx(
            revenue_by_session_date[row["date"]]
        )
