"""Unit tests for the models, using small inputs with hand-computed expected results."""

import pytest

from playtally.models.activity import daily_active_users
from playtally.models.experiments import ab_test_results, experiment_assignments
from playtally.models.levels import level_funnel
from playtally.models.retention import cohort_retention, retention_curve
from playtally.models.revenue import daily_revenue
from playtally.models.sessions import (
    session_facts,
    session_total_columns,
    session_totals,
)
from playtally.models.users import user_dimension
from tests.helpers import (
    timestamp_at,
    day,
    make_event,
    collect_single_row,
    make_purchase,
    make_staged_df,
    collect_tuples,
)


def test_staging_drops_events_with_null_required_fields(spark):
    invalid_events = [
        make_event(time=None),
        make_event(user=None),
        make_event(session=None),
        make_event(event_id=None),
    ]
    valid_event = make_event(
        time=timestamp_at(3, 86399), event_date=None, install_date=str(day(1))
    )
    staged_df = make_staged_df(spark, [*invalid_events, valid_event])
    assert collect_tuples(staged_df, "event_date", "install_date") == [(day(3), day(1))]


def test_session_splits_on_attribute_change_but_not_at_midnight(spark):
    events = [
        make_event(time=timestamp_at(0, 86000)),
        make_purchase(None, timestamp_at(1, 100)),
        make_event("ad_watched", timestamp_at(1, 200), revenue_usd=0.02, price_usd=9.0),
        make_purchase(-1.5, timestamp_at(1, 300), country_code="DE"),
    ]
    columns = (
        "session_duration_seconds",
        "session_revenue_usd",
        "ad_revenue_usd",
        "had_purchase",
    )
    assert collect_tuples(
        session_facts(make_staged_df(spark, events)),
        "event_date",
        "total_events",
        *columns,
    ) == [
        (day(0), 3, 600, 0.0, 0.02, True),
        (day(1), 1, 0, -1.5, 0.0, True),
    ]


def test_session_totals_match_declared_schema(spark):
    assert session_totals(make_staged_df(spark, [])).dtypes == list(
        session_total_columns().items()
    )


def test_daily_active_users_counts_distinct_users_and_sessions(spark):
    events = [
        make_event(platform="iOS"),
        make_purchase(2.0, timestamp_at(0, 1), platform="iOS"),
        make_purchase(3.0, timestamp_at(0, 5), platform="web"),
        make_event(user="other"),
    ]
    assert collect_single_row(
        daily_active_users(session_facts(make_staged_df(spark, events)))
    ) == {
        "date": day(0),
        "country_code": None,
        "dau": 2,
        "total_sessions": 1,
        "paid_users": 1,
        "avg_session_duration_seconds": 0.33,
        "total_revenue_usd": 5.0,
        "total_ad_revenue_usd": 0.0,
    }


@pytest.fixture(scope="module")
def one_cohort(spark):
    active_days = {"loyal": (0, 1, 7), "off by one": (0, 2, 6), "young": (6,)}
    events = [
        make_event(time=timestamp_at(n), user=user, session=f"s{n}")
        for user in active_days
        for n in active_days[user]
    ]
    return session_facts(make_staged_df(spark, events))


@pytest.mark.parametrize(
    ("mature_only", "day_seven"), [(False, (3, 33.33)), (True, (2, 50.0))]
)
def test_retention_counts_activity_on_exact_day(one_cohort, mature_only, day_seven):
    mart_df = cohort_retention(one_cohort, mature_only=mature_only)
    columns = ("cohort_week", "days_since_install", "cohort_size", "retention_rate_pct")
    expected = [
        (timestamp_at(0), 0, 3, 100.0),
        (timestamp_at(0), 1, 3, 33.33),
        (timestamp_at(0), 7, *day_seven),
    ]
    assert collect_tuples(mart_df, *columns) == expected


def test_retention_curve_includes_days_without_mature_users(one_cohort):
    curve_df = retention_curve(one_cohort, days=(7, 30))
    columns = ("days_since_install", "total_users", "mature_users", "mature_rate_pct")
    assert collect_tuples(curve_df, *columns) == [(7, 3, 2, 50.0), (30, 3, 0, None)]


def test_arpu_uses_total_revenue_rounded_to_cents(spark):
    events_df = make_staged_df(
        spark,
        [
            make_purchase(1.005, user="once"),
            make_purchase(0.0, user="free"),
            make_event(user="browsing"),
            make_purchase(None, timestamp_at(1), user="once"),
        ],
    )
    mart_df = daily_revenue(events_df, daily_active_users(session_facts(events_df)))
    assert collect_tuples(
        mart_df, "date", "total_revenue_usd", "arppu", "new_payers", "arpu"
    ) == [
        (day(0), 1.01, 0.5025, 1, 0.3367),
        (day(1), None, None, 0, None),
    ]


def test_level_funnel_counts_replays_and_ignores_nulls_in_averages(spark):
    plays = [(1, True), (2, None), (None, False)]
    events = [
        make_event(
            "level_complete",
            attempt_number=attempt,
            boosters_purchased_mid_level=purchased,
        )
        for attempt, purchased in plays
    ]
    columns = (
        "unique_players",
        "avg_attempts_to_complete",
        "avg_stars",
        "booster_purchase_rate_pct",
    )
    mart_df = level_funnel(make_staged_df(spark, events))
    assert collect_tuples(mart_df, "total_attempts", *columns) == [
        (3, 1, 1.5, None, 33.33)
    ]


@pytest.mark.parametrize(("dedupe_users", "revenue"), [(False, 10.0), (True, 5.0)])
def test_ab_test_results_exclude_users_in_multiple_groups(spark, dedupe_users, revenue):
    events_df = make_staged_df(
        spark,
        [
            make_event(
                user="two segments", ab_test_group="control", segment_id="casual"
            ),
            make_event(user="two segments", ab_test_group="control"),
            make_purchase(5.0, user="two segments"),
            make_event(user="free", ab_test_group="control"),
            make_event(user="leaked", ab_test_group="control"),
            make_purchase(99.0, user="leaked", ab_test_group="Control"),
        ],
    )
    assert collect_single_row(
        ab_test_results(experiment_assignments(events_df), events_df, dedupe_users)
    ) == {
        "ab_test_group": "control",
        "total_users": 2,
        "converted_users": 1,
        "conversion_rate_pct": 50.0,
        "avg_revenue_per_user": revenue / 2,
        "total_revenue_usd": revenue,
        "leakage_users": 1,
    }


def test_acquisition_and_first_purchase_are_consistent_across_user_rows(spark):
    events_df = make_staged_df(
        spark,
        [
            make_event(
                time=timestamp_at(0),
                install_date="yesterday",
                acquisition_source="unreadable",
            ),
            make_event(
                time=timestamp_at(1),
                install_date=str(day(-1)),
                acquisition_source="first of a tie",
            ),
            make_event(
                time=timestamp_at(1),
                install_date=str(day(-9)),
                acquisition_source="second of a tie",
            ),
            make_purchase(2.675, timestamp_at(2), platform="web"),
        ],
    )
    mart_df = user_dimension(session_facts(events_df), events_df)
    columns = (
        "lifetime_spend_usd",
        "install_date",
        "acquisition_source",
        "first_purchase_date",
    )
    assert collect_tuples(mart_df, "is_payer", *columns) == [
        (False, 0.0, day(-1), "first of a tie", day(2)),
        (True, 2.68, day(-1), "first of a tie", day(2)),
    ]
