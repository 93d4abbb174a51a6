"""Tests that check reports against hand-calculated results on small inputs at window boundaries."""

import math

import pytest

from playtally.catalog import QUERIES
from tests.helpers import (
    timestamp_at,
    day,
    make_event,
    make_purchase,
    collect_tuples,
    write_data_dir,
)

LAST_SECOND = 86399


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, events, *columns, **lookups):
        result_df = QUERIES[name](
            spark, write_data_dir(tmp_path, game_events=events, **lookups)
        )
        return collect_tuples(result_df, *(columns or result_df.columns))

    return run_query


def make_visit_events(**days_by_user):
    return [
        make_event(time=timestamp_at(n), user=user)
        for user, days in days_by_user.items()
        for n in days
    ]


def test_user_is_weekly_active_for_seven_days_and_monthly_for_thirty(run):
    rows = run("rolling_active_users", make_visit_events(a=[0], b=[0, 1], c=[32]))
    assert [rows[n][1:] for n in (0, 1, 6, 7, 8, 29, 30, 31, 32)] == [
        (2, 2, 2, 1.0),
        (1, 2, 2, 0.5),
        (0, 2, 2, 0.0),
        (0, 1, 2, 0.0),
        (0, 0, 2, 0.0),
        (0, 0, 2, 0.0),
        (0, 0, 1, 0.0),
        (0, 0, 0, None),
        (1, 1, 1, 1.0),
    ]


def test_weekly_player_flow_uses_weeks_starting_on_monday(run):
    assert run(
        "weekly_player_flow",
        make_visit_events(stays=[6, 7], returns=[0, 21], joins=[13]),
    ) == [
        (day(0), 2, 2, 0, 0, 0),
        (day(7), 2, 1, 1, 0, 1),
        (day(14), 0, 0, 0, 0, 2),
        (day(21), 1, 0, 0, 1, 0),
    ]


def test_lifetime_value_stops_at_horizon_and_counts_only_mature_users(run):
    events = [
        *make_visit_events(free=[0], young=[1]),
        make_purchase(1.0, timestamp_at(0)),
        make_purchase(2.0, timestamp_at(1, LAST_SECOND)),
        make_purchase(4.0, timestamp_at(2)),
        make_event("ad_watched", timestamp_at(7, LAST_SECOND), revenue_usd=0.5),
    ]
    assert run("cohort_lifetime_value", events) == [
        (day(0), 0, 3, 1.0, 0.0, pytest.approx(1 / 3)),
        (day(0), 1, 3, 3.0, 0.0, 1.0),
        (day(0), 7, 2, 7.0, 0.5, 3.75),
    ]


def test_payer_counts_as_new_for_entire_first_purchase_day(run):
    events = [
        *make_visit_events(u=[0]),
        make_purchase(1.0, timestamp_at(3)),
        make_purchase(2.0, timestamp_at(3, LAST_SECOND)),
        make_purchase(4.0, timestamp_at(4), is_first_purchase=True),
        make_purchase(None, timestamp_at(3), user="at once"),
    ]
    assert run("first_time_payers", events) == [
        (day(3), 2, 0, 3.0, 0.0, 1.5),
        (day(4), 0, 1, 0.0, 4.0, None),
    ]


def test_users_are_attributed_to_source_of_first_session_start(run):
    events = [
        *(make_event(user=user, acquisition_source="ads") for user in ("a", "b")),
        make_event(time=timestamp_at(1), user="a", acquisition_source="later"),
        make_purchase(3.0, timestamp_at(7, LAST_SECOND), user="a"),
        *make_visit_events(b=[2, 6, 8]),
        make_purchase(9.0, user="never started"),
    ]
    assert run("acquisition_performance", events) == [
        ("ads", None, 2, 1, 1, 1, 3.0, 1.5)
    ]


EXPERIMENT_EVENTS = [
    *(
        make_event(
            time=timestamp_at(1), user=u, ab_test_group="control", segment_id="casual"
        )
        for u in "abcd"
    ),
    *(
        make_event(time=timestamp_at(1), user=u, ab_test_group="treatment")
        for u in "def"
    ),
    make_purchase(8.0, timestamp_at(1, -1), user="a"),
    make_purchase(
        2.0, timestamp_at(1), user="e", ab_test_group="treatment", segment_id="whale"
    ),
    make_purchase(6.0, timestamp_at(2), user="f"),
]


def test_lift_excludes_users_exposed_to_both_variants(run):
    z_score = (1 - 1 / 3) / math.sqrt(0.6 * 0.4 * (1 / 3 + 1 / 2))
    assert run("ab_conversion_lift", EXPERIMENT_EVENTS) == [
        pytest.approx((3, 2, 1, 2, 2.0, z_score, 0.2))
    ]


def test_segment_results_count_purchases_at_or_after_exposure(run):
    assert run("ab_segment_results", EXPERIMENT_EVENTS) == [
        ("control", "casual", 3, 0, 0.0, 0.0, 0.0),
        ("treatment", None, 2, 2, 8.0, 4.0, pytest.approx(2.0)),
    ]


def test_small_sample_bootstrap_interval_spans_min_to_max_spend(run):
    assert run("ab_revenue_bootstrap", EXPERIMENT_EVENTS) == [
        ("control", 3, pytest.approx(8 / 3), 0.0, 8.0),
        ("treatment", 2, 4.0, 2.0, 6.0),
    ]


def test_reverting_to_earlier_attributes_creates_new_version(run):
    countries = [(0, "US"), (1, "US"), (2, None), (2, "US")]
    events = [
        make_event(time=timestamp_at(n), country_code=country)
        for n, country in countries
    ]
    columns = (
        "version",
        "country_code",
        "valid_from",
        "valid_to",
        "is_current",
        "event_count",
    )
    assert run("user_attribute_history", events, *columns) == [
        (1, "US", timestamp_at(0), timestamp_at(2), False, 2),
        (2, None, timestamp_at(2), timestamp_at(2), False, 1),
        (3, "US", timestamp_at(2), None, True, 1),
    ]


def test_price_conversion_handles_any_magnitude_and_rounds_half_away_from_zero(run):
    prices = [(-0.01, 0.0), (2e12, 1e12 + 0.25), (1e300, 5e299), (None, 1.0)]
    events = [
        *(
            make_purchase(
                usd,
                country_code="DE",
                local_currency_code="EUR",
                price_local_currency=local,
            )
            for usd, local in prices
        ),
        make_purchase(
            1.005,
            country_code="de",
            local_currency_code="EUR",
            price_local_currency=1.0,
        ),
    ]
    rates = [{"country_code": "DE", "currency_code": "EUR", "fx_rate": 0.5}]
    assert [
        row[1:] for row in run("localise_prices", events, country_currencies=rates)
    ] == [
        ("EUR", 0.5, -0.01, 0.01),
        ("EUR", 0.5, 1e12, 0.25),
        ("EUR", 0.5, 5e299, 0.0),
        ("EUR", 0.5, None, None),
        ("USD", 1.0, 1.01, None),
    ]


def test_discounts_are_applied_without_clamping(run):
    discounts = (0.5, None, 1.5, -2e12)
    events = [
        make_purchase(1.0, product_id="gems", discount_percentage=discount)
        for discount in discounts
    ]
    catalog = [{"product_id": "gems", "list_price_usd": 0.99}]
    rows = run("net_prices", [*events, make_purchase(1.0)], product_catalog=catalog)
    assert [row[-2:] for row in rows] == [
        (0.5, 0.5),
        (0.99, 0.01),
        (-0.5, 1.5),
        (1_980_000_000_000.99, -1_979_999_999_999.99),
        (None, None),
    ]


def test_very_large_price_is_included_in_session_and_daily_revenue(run):
    assert run("session_facts", [make_purchase(2e18)], "session_revenue_usd") == [
        (2e18,)
    ]
    assert run("daily_active_users", [make_purchase(2e18)], "total_revenue_usd") == [
        (2e18,)
    ]


# The data ends on day 40, so the cutoff is day 26 and the lookback window covers days 13 to 26.
HISTORY_EVENTS = [
    make_purchase(1.0, timestamp_at(12, LAST_SECOND), user="too early"),
    make_purchase(2.0, timestamp_at(12, LAST_SECOND), user="leaves"),
    make_purchase(4.0, timestamp_at(13), user="leaves"),
    make_purchase(8.0, timestamp_at(26, LAST_SECOND), user="pays"),
    make_purchase(16.0, timestamp_at(27), user="pays"),
    make_purchase(-3.0, timestamp_at(20), user="plays"),
    *make_visit_events(plays=[40], newcomer=[27]),
]


@pytest.mark.parametrize(
    ("name", "columns", "leaves", "pays", "plays"),
    [
        (
            "churn_prediction",
            ("days_idle", "churned"),
            (13, True),
            (0, False),
            (6, False),
        ),
        (
            "payer_propensity",
            ("past_purchases", "purchased"),
            (2, False),
            (1, True),
            (1, False),
        ),
        (
            "spend_prediction",
            ("recent_spend_usd", "actual_spend_usd"),
            (4, 0),
            (8, 16),
            (0, 0),
        ),
    ],
)
def test_forecasts_split_features_and_labels_at_cutoff(
    run, name, columns, leaves, pays, plays
):
    expected = [("leaves", *leaves), ("pays", *pays), ("plays", *plays)]
    assert run(name, HISTORY_EVENTS, "user_id", *columns) == expected


def test_zorder_key_takes_highest_bit_from_user_and_next_from_timestamp(run):
    events = [
        make_event(time=timestamp_at(0, n * 77 % 1024), user=f"{n:04d}")
        for n in range(1024)
    ]
    for user_id, timestamp, z_key in run(
        "zorder_key", events, "user_id", "event_timestamp", "z_key"
    ):
        midpoint_offsets = (
            int(user_id) - 512,
            (timestamp - timestamp_at(0)).seconds - 512,
        )
        if min(map(abs, midpoint_offsets)) > 12:
            assert z_key >> 14 == 2 * (midpoint_offsets[0] > 0) + (
                midpoint_offsets[1] > 0
            )
