"""Tests for report boundary conditions and the accuracy of approximate aggregates."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, date_add, lit

from playtally.analytics import engagement, estimates, journeys, queries
from playtally.enrichment import audits
from playtally.models.staging import read_staged
from tests.helpers import (
    timestamp_at,
    day,
    make_event,
    make_purchase,
    collect_dicts,
    run_sql,
    run_spec,
    make_staged_df,
    collect_tuples,
)


def test_inactivity_equal_to_gap_threshold_does_not_split_visit(spark):
    offsets = {"a": (0, 1799, 3599, 5400), "b": (5,)}
    events = [
        make_event(time=timestamp_at(0, second), session=session_id)
        for session_id in offsets
        for second in offsets[session_id]
    ]
    visits_df = journeys.gap_sessions(make_staged_df(spark, events))
    assert collect_tuples(
        visits_df, "visit_start", "visit_end", "event_count", "session_ids"
    ) == [
        (timestamp_at(0), timestamp_at(0, 3599), 4, 2),
        (timestamp_at(0, 5400), timestamp_at(0, 5400), 1, 1),
    ]


def test_purchase_is_attributed_to_last_completed_ad_within_30_minutes(spark):
    ads = [("loses the tie", 0, True), ("wins", 0, True), ("skipped", 9, False)]
    events = [
        *(
            make_purchase(float(second), timestamp_at(0, second))
            for second in (-1, 0, 1800, 1801)
        ),
        *(
            make_event(
                "ad_watched",
                timestamp_at(0, offset),
                ad_network=network,
                completed=completed,
            )
            for network, offset, completed in ads
        ),
    ]
    attributed_df = journeys.purchase_ad_attribution(make_staged_df(spark, events))
    assert collect_tuples(
        attributed_df, "price_usd", "ad_network", "seconds_since_ad"
    ) == [
        (-1, None, None),
        (0, "wins", 0),
        (1800, "wins", 1800),
        (1801, None, None),
    ]


def test_funnel_steps_count_only_in_order(spark):
    event_types = {
        "s": "session_start",
        "l": "level_complete",
        "a": "ad_watched",
        "p": "purchase_made",
    }
    events = [
        make_event(event_types[step], timestamp_at(0, second), session=steps)
        for steps in ("slap", "spalap", "slpa", "salp", "lsap", "lap")
        for second, step in enumerate(steps)
    ]
    funnel_df = journeys.session_purchase_funnel(make_staged_df(spark, events))
    assert collect_tuples(
        funnel_df, "started", "completed_level", "watched_ad", "purchased"
    ) == [(5, 4, 3, 2)]


def test_peak_concurrency_counts_open_sessions_on_days_without_events(spark):
    event_times = {
        "long": (timestamp_at(0, 10), timestamp_at(2, 5)),
        "instant": (timestamp_at(2, 5),),
    }
    events = [
        make_event(time=time, session=session_id)
        for session_id in event_times
        for time in event_times[session_id]
    ]
    peaks_df = engagement.peak_concurrency(make_staged_df(spark, events))
    assert collect_tuples(peaks_df, "date", "peak_sessions", "peak_time") == [
        (day(0), 1, timestamp_at(0, 10)),
        (day(1), 1, timestamp_at(1)),
        (day(2), 2, timestamp_at(2, 5)),
    ]


def test_balance_audit_computes_coins_without_floating_point_error(spark):
    events = [
        make_purchase(1.15, in_game_currency_before=0, in_game_currency_after=coins)
        for coins in (114, 115)
    ]
    mismatches_df = audits.balance_audit(make_staged_df(spark, events))
    assert collect_tuples(mismatches_df, "reported_after", "expected_after") == [
        (114, 115)
    ]


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_users_are_close_to_exact_counts(spark, data_dir):
    users_by_group = defaultdict(list)
    for row in run_spec("stage_events", data_dir):
        users_by_group[row["event_date"].toordinal(), row["country_code"]].append(
            row["user_id"]
        )
    actual = collect_dicts(queries.approx_active_users(spark, data_dir))
    assert len(actual) == len(users_by_group)
    for row in actual:
        daily_users = [
            users_by_group[row["date"].toordinal() - days_ago, row["country_code"]]
            for days_ago in range(30)
        ]
        assert row["event_count"] == len(daily_users[0])
        for metric, window_days in engagement.ACTIVITY_WINDOW_DAYS.items():
            assert row[metric] == pytest.approx(
                len(set().union(*daily_users[:window_days])), rel=0.05, abs=2
            )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark, tmp_path):
    events_df = spark.range(300_000).select(
        date_add(lit(day(0)), (col("id") / 150_000).cast("int")).alias("event_date"),
        lit("US").alias("country_code"),
        (col("id") % 200_000).cast("string").alias("user_id"),
    )
    table = estimates.summary_table(spark, f"{tmp_path}/summaries")
    estimates.store_daily_summaries(events_df, table)
    assert all(len(row["users_sketch"]) < 20_000 for row in collect_dicts(table.read()))
    *_, (_, dau, wau) = collect_tuples(
        estimates.approx_active_users(table.read()), "date", "dau", "wau"
    )
    assert (dau, wau) == pytest.approx((150_000, 200_000), rel=0.03)


def test_duplicate_summaries_do_not_change_estimates(spark, odd_dir, tmp_path):
    events_df = read_staged(spark, odd_dir)
    table = estimates.summary_table(spark, f"{tmp_path}/summaries")
    estimates.store_daily_summaries(events_df, table)
    expected = collect_dicts(
        estimates.approx_active_users(table.read()), "date", "country_code"
    )
    estimates.store_daily_summaries(
        events_df.filter(col("event_date") == day(1)), table
    )
    duplicated_df = table.read().union(table.read())
    assert (
        collect_dicts(
            estimates.approx_active_users(duplicated_df), "date", "country_code"
        )
        == expected
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    durations_by_group = defaultdict(list)
    for row in run_spec("session_facts", data_dir):
        durations_by_group[row["platform"], row["segment_id"]].append(
            row["session_duration_seconds"]
        )
    actual = collect_dicts(queries.approx_session_percentiles(spark, data_dir))
    assert len(actual) == len(durations_by_group)
    for row in actual:
        durations = sorted(durations_by_group[row["platform"], row["segment_id"]])
        assert row["sessions"] == len(durations)
        tolerance = 0.001 * len(durations) + 1
        for metric, quantile in estimates.SESSION_QUANTILES.items():
            min_rank = bisect_left(durations, row[metric]) + 1
            max_rank = bisect_right(durations, row[metric])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(durations)
                <= max_rank + tolerance
            )


def test_approx_heavy_keys_match_exact_counts(spark, data_dir):
    events = run_sql("FROM game_events", data_dir)
    expected = []
    for column in estimates.KEY_COLUMNS:
        counts = Counter(events[column].drop_null().to_pylist())
        total = counts.total()
        expected += [
            (column, key, n, total) for key, n in counts.items() if 100 * n >= total
        ]
    result_df = queries.approx_heavy_keys(spark, data_dir)
    assert collect_tuples(result_df, *result_df.columns) == sorted(expected)
