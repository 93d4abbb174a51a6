"""Engagement reports: active player counts and their trends over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from playtally.functions.dates import utc_date, utc_midnight, week_start
from playtally.functions.numbers import coalesce_zero, ratio
from playtally.models.activity import daily_active_users
from playtally.operators.calendar import (
    date_ordered_window,
    fill_date_gaps,
    full_series_window,
)

# Rolling window length, in days, for each active-user metric.
ACTIVITY_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}
TREND_DAYS = 7


def operations_dashboard(sessions: DataFrame) -> DataFrame:
    """Return users, sessions, revenue, paid-user ratio and trends for every calendar day."""
    date_window = date_ordered_window("date")
    return fill_date_gaps(daily_active_users(sessions, by=()), "date").select(
        "date",
        "dau",
        "total_sessions",
        "paid_users",
        col("total_revenue_usd").alias("purchase_revenue_usd"),
        col("total_ad_revenue_usd").alias("ad_revenue_usd"),
        ratio("paid_users", "dau").alias("paid_user_ratio"),
        (ratio("total_sessions", lag("total_sessions").over(date_window)) - 1).alias(
            "session_change"
        ),
        avg("dau").over(date_window.rowsBetween(1 - TREND_DAYS, 0)).alias("dau_7d_avg"),
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness (DAU / MAU) for every day.

    Each of a user's active dates covers the days until their next one, so they are never counted
    twice on a date. This turns distinct counts into sums, and only the pre-aggregated (date, gap)
    totals are exploded across later dates.
    """
    max_days = max(ACTIVITY_WINDOW_DAYS.values())
    next_date = lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    days_left = (
        date_diff(F.max("event_date").over(full_series_window()), "event_date") + 1
    )
    counts = [
        coalesce_zero(F.sum(when(col("days_ago") < window_days, col("users")))).alias(
            name
        )
        for name, window_days in ACTIVITY_WINDOW_DAYS.items()
    ]
    active_users = (
        events.select("user_id", "event_date")
        .distinct()
        .withColumn(
            "stands_for", least(date_diff(next_date, "event_date"), lit(max_days))
        )
        .groupBy("event_date", "stands_for")
        .agg(count("*").alias("users"))
        .withColumn("stands_for", least("stands_for", days_left))
        .withColumn("days_ago", explode(sequence(lit(0), col("stands_for") - 1)))
        .groupBy(date_add("event_date", "days_ago").alias("date"))
        .agg(*counts)
    )
    return fill_date_gaps(active_users, "date").withColumn(
        "stickiness", ratio("dau", "mau")
    )


def weekly_player_flow(events: DataFrame) -> DataFrame:
    """Count new, retained and returned users per week, and those churned since the prior week."""
    last_active = lag("week_start").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    days_since_active = col("days_away")
    weekly_counts = (
        events.select("user_id", week_start("event_date").alias("week_start"))
        .distinct()
        .withColumn("days_away", date_diff("week_start", last_active))
        .groupBy("week_start")
        .agg(
            count("*").alias("active_users"),
            count_if(days_since_active.isNull()).alias("new_users"),
            count_if(days_since_active == 7).alias("retained_users"),
            count_if(days_since_active > 7).alias("returned_users"),
        )
    )
    prev_wau = coalesce_zero(
        lag("active_users").over(date_ordered_window("week_start"))
    )
    return fill_date_gaps(weekly_counts, "week_start", step_days=7).withColumn(
        "lost_users", prev_wau - col("retained_users")
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each day's peak concurrent sessions and the first second that peak was reached.

    Session starts and ends are aggregated per second, so each daily window partition has at most
    86,400 rows. Sessions still open from earlier days are added afterwards.
    """
    second = timestamp_seconds(unix_seconds("event_timestamp"))
    changes = (
        events.groupBy("session_id")
        .agg(F.min(second).alias("opened"), F.max(second).alias("closed"))
        .unpivot([], ["opened", "closed"], "change", "second")
        .groupBy("second")
        .agg(
            count_if(col("change") == "opened").alias("opened"),
            count_if(col("change") == "closed").alias("closed"),
        )
    )
    net_change = F.sum(col("opened") - col("closed"))
    running_window = (
        Window.partitionBy("date")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    daily_peaks = (
        changes.withColumn("date", utc_date("second"))
        # A session still counts as open during the second of its last event.
        .withColumn("rise", net_change.over(running_window) + col("closed"))
        .groupBy("date")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("closed").alias("closed"),
            F.max("rise").alias("rise"),
            min_by("second", struct(-col("rise"), "second")).alias("risen_at"),
        )
    )
    prior_days_window = date_ordered_window("date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    peak_time = when(col("rise") > 0, col("risen_at")).otherwise(utc_midnight("date"))
    return (
        fill_date_gaps(daily_peaks, "date")
        .withColumn("carried", coalesce_zero(net_change.over(prior_days_window)))
        .select(
            "date",
            (col("carried") + col("opened")).alias("open_sessions"),
            (col("carried") + col("rise")).alias("peak_sessions"),
            peak_time.alias("peak_time"),
        )
        .filter(col("open_sessions") > 0)
    )
