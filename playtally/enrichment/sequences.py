"""Per-user sequence numbers and running totals, recomputed from event order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_diff, when

from playtally.functions.events import EVENT_ORDER, is_type
from playtally.functions.numbers import money, coalesce_zero, round_to_double
from playtally.operators.ordered import (
    with_window_columns,
    lag,
    row_number,
    running_sum,
)
from playtally.schema import PURCHASE, SESSION_START


def session_sequence(events: DataFrame) -> DataFrame:
    """Number each user's session starts and compute days since the previous session and install."""
    days_since_install = date_diff("event_date", "install_date")
    return with_window_columns(
        events.filter(is_type(SESSION_START)),
        ["user_id"],
        EVENT_ORDER,
        nth_session=row_number(),
        previous_day=lag(col("event_date")),
    ).select(
        "event_id",
        "user_id",
        col("nth_session").alias("session_number"),
        coalesce_zero(date_diff("event_date", "previous_day")).alias(
            "days_since_last_session"
        ),
        when(days_since_install < 0, 0)
        .otherwise(days_since_install)
        .alias("days_since_install"),
    )


def purchase_sequence(events: DataFrame) -> DataFrame:
    """Number each user's purchases and compute cumulative spend, including the current row."""
    return with_window_columns(
        events.filter(is_type(PURCHASE)),
        ["user_id"],
        EVENT_ORDER,
        nth_purchase=row_number(),
        spend=running_sum(coalesce_zero(money("price_usd"))),
    ).select(
        "event_id",
        "user_id",
        col("nth_purchase").alias("lifetime_purchase_count"),
        (col("nth_purchase") == 1).alias("is_first_purchase"),
        round_to_double("spend", 2).alias("lifetime_spend_usd"),
    )
