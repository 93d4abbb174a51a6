"""Point-in-time player features, with labels covering the following two weeks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from playtally.functions.events import is_type, purchase_amount
from playtally.functions.numbers import coalesce_zero, round_to_double
from playtally.schema import PURCHASE, SEGMENTS, TREATMENT

# Length of both the recent-activity lookback window and the forecast horizon.
HORIZON_DAYS = 14


def one_hot(column: str, categories: Sequence[str]) -> dict[str, Column]:
    """One-hot encode a string column as one boolean feature per listed category."""
    return {
        f"{column}_{value}".replace("-", "_"): col(column) == value
        for value in categories
    }


def _event_indicators() -> dict[str, Column]:
    """Return per-event player flags. The share of a player's events with each flag is a feature."""
    return {
        **one_hot("segment_id", SEGMENTS),
        "treated": col("ab_test_group") == TREATMENT,
        "reported_payer": col("is_payer"),
    }


def aggregate_player_days(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per user and active day, with all metrics the forecasts need."""
    return events.groupBy("user_id", "event_date").agg(
        count("*").alias("events"),
        count_if(is_type(PURCHASE)).alias("purchases"),
        F.sum(purchase_amount()).alias("spend"),
        *(
            count_if(condition).alias(name)
            for name, condition in _event_indicators().items()
        ),
    )


def build_player_snapshots(
    player_days: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Build one row per as-of date and player who was recently active as of that date.

    The labels `churned`, `purchased` and `actual_spend_usd` cover the horizon after that date. All
    other columns, and therefore all `player_features`, use only data up to and including it.
    """
    days_ago = col("days_ago")
    is_past = days_ago >= 0
    is_recent = days_ago.between(0, HORIZON_DAYS - 1)
    is_future = days_ago < 0

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col(column))))

    def sum_spend(condition: Column) -> Column:
        return greatest(round_to_double(sum_if("spend", condition), 2), lit(0.0))

    return (
        player_days.withColumn("as_of", explode(lit(list(as_of_dates))))
        .withColumn("days_ago", date_diff("as_of", "event_date"))
        .filter(days_ago >= -HORIZON_DAYS)
        .groupBy("user_id", "as_of")
        .agg(
            F.min(when(is_past, days_ago)).alias("days_idle"),
            F.max(days_ago).alias("days_known"),
            count_if(is_past).alias("active_days"),
            *(
                count_if(is_past & (days_ago < n)).alias(f"active_of_{n}")
                for n in (7, 14, 28)
            ),
            sum_if("events", is_past).alias("past_events"),
            sum_if("events", is_recent).alias("recent_events"),
            sum_if("purchases", is_past).alias("past_purchases"),
            sum_if("purchases", is_recent).alias("recent_purchases"),
            sum_spend(is_past).alias("past_spend_usd"),
            sum_spend(is_recent).alias("recent_spend_usd"),
            *(sum_if(name, is_past).alias(name) for name in _event_indicators()),
            (count_if(is_future) == 0).alias("churned"),
            (sum_if("purchases", is_future) > 0).alias("purchased"),
            sum_spend(is_future).alias("actual_spend_usd"),
        )
        .filter(col("days_idle") < HORIZON_DAYS)
    )


def player_features() -> dict[str, Column]:
    """Return feature expressions over the columns of `build_player_snapshots`.

    Rates are smoothed for short histories by adding a few days or events to the denominator.
    """
    days_idle = col("days_idle")
    days_known = col("days_known")
    past_events = col("past_events")
    play_rate = col("active_days") / (days_known - days_idle + 3)
    # Expected active days missed during the current idle period, at the player's usual rate.
    missed_days = days_idle * play_rate
    spend_rate = log1p(HORIZON_DAYS * col("past_spend_usd") / (days_known + 4))
    log_columns = (
        "days_idle",
        "active_of_7",
        "active_of_14",
        "active_of_28",
        "recent_events",
        "recent_purchases",
        "past_purchases",
        "recent_spend_usd",
    )
    return {
        **{f"log_{name}": log1p(name) for name in log_columns},
        "days_idle": days_idle,
        "log_days_known": log1p(least(days_known, lit(2 * HORIZON_DAYS))),
        "play_rate": play_rate,
        "missed_days": missed_days,
        "log_events_per_day": log(past_events / col("active_days")),
        "log_purchase_rate": log((col("past_purchases") + 0.3) / (past_events + 10)),
        "spend_rate": spend_rate,
        "spend_rate_if_active": spend_rate * exp(-missed_days / 2),
        **{f"share_{name}": col(name) / past_events for name in _event_indicators()},
    }
