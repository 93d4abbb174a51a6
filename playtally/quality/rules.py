"""Business rule tests for staged events and the sessions aggregated from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_diff, explode, lit, when

from playtally.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, seconds_between
from playtally.functions.events import EVENT_ORDER, is_type
from playtally.functions.numbers import rounded_ratio
from playtally.models.sessions import PLAYER_SESSION_KEYS
from playtally.operators.joins import lookup_join, salted_join
from playtally.operators.ordered import with_window_columns, group_aggregate, row_number
from playtally.runtime import snapshot
from playtally.schema import AD, PURCHASE, SESSION_START


def check_purchase_prices(events: DataFrame) -> DataFrame:
    """Return purchases whose local price is zero or negative."""
    return events.filter(is_type(PURCHASE) & (col("price_local_currency") <= 0)).select(
        "transaction_id",
        "price_local_currency",
        "local_currency_code",
        "discount_percentage",
    )


def check_currency_country(events: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return purchases that match no allowed country/currency pair. Nulls act as wildcards."""
    # Expand each pair with its null variants so the wildcard match becomes an equi-join.
    allowed_pairs_df = (
        currencies.withColumn("country_code", explode(array("country_code", lit(None))))
        .withColumn("local_currency_code", explode(array("currency_code", lit(None))))
        .select("country_code", "local_currency_code")
    )
    purchases = events.filter(is_type(PURCHASE))
    return lookup_join(
        purchases, allowed_pairs_df, allowed_pairs_df.columns, "event_id", "left_anti"
    ).select("transaction_id", "country_code", "local_currency_code")


def check_ad_reward_balance(events: DataFrame) -> DataFrame:
    """Return completed, rewarded ads after which the player's coin balance decreased."""
    is_rewarded = is_type(AD) & col("completed") & col("reward_granted")
    return events.filter(
        is_rewarded & (col("currency_after") < col("currency_before"))
    ).select(
        "event_id",
        "user_id",
        "currency_before",
        "currency_after",
        "reward_value",
        "reward_granted",
    )


def check_session_length(
    sessions: DataFrame, max_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Return user sessions longer than `max_seconds`, after merging rows split by an attribute."""
    return (
        sessions.groupBy(*PLAYER_SESSION_KEYS)
        .agg(
            F.min("session_start_time").alias("session_start"),
            F.max("session_end_time").alias("session_end"),
            F.sum("total_events").alias("total_events"),
        )
        .withColumn("duration_seconds", seconds_between("session_start", "session_end"))
        .filter(col("duration_seconds") > max_seconds)
        .select(
            "session_id",
            "user_id",
            "session_start",
            "session_end",
            "duration_seconds",
            rounded_ratio("duration_seconds", lit(SECONDS_PER_HOUR), 2).alias(
                "duration_hours"
            ),
            "total_events",
        )
    )


def check_first_purchase_flag(events: DataFrame) -> DataFrame:
    """Return unflagged first purchases and all purchases of users flagged more than once."""
    is_first_purchase = col("is_first_purchase")
    purchases = with_window_columns(
        events.filter(is_type(PURCHASE)).select(
            "event_id",
            "user_id",
            "transaction_id",
            "event_timestamp",
            "is_first_purchase",
        ),
        ["user_id"],
        EVENT_ORDER,
        purchase_rank=row_number(),
        total_purchases=group_aggregate(F.sum, lit(1)),
        first_purchase_flag_count=group_aggregate(
            F.sum, when(is_first_purchase, 1).otherwise(0)
        ),
    )
    violation_type = when(
        col("first_purchase_flag_count") > 1, "multiple_first_purchase_flags"
    ).when(
        (col("purchase_rank") == 1) & ~is_first_purchase, "first_purchase_not_flagged"
    )
    return purchases.withColumns(
        {
            "purchase_rank": col("purchase_rank").cast("int"),
            "violation_type": violation_type,
        }
    ).filter(col("violation_type").isNotNull())


def check_session_before_install(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return session/user pairs where the session predates the user's earliest install date.

    A session's date is the earliest date across all of its users.
    """
    installs = (
        events.filter(is_type(SESSION_START))
        .groupBy("user_id")
        .agg(F.min("install_date").alias("install_date"))
    )
    session_users_df = sessions.groupBy(*PLAYER_SESSION_KEYS).agg(
        F.min("event_date").alias("joined_date")
    )
    # Either key may be skewed: one session shared by many users, or one user with most sessions.
    session_dates_df = with_window_columns(
        snapshot(session_users_df, "session-users"),
        ["session_id"],
        ["user_id"],
        session_date=group_aggregate(F.min, col("joined_date")),
    )
    return (
        salted_join(session_dates_df, installs, ["user_id"], spread_by="session_id")
        .filter(col("session_date") < col("install_date"))
        .select(
            "session_id",
            "user_id",
            "session_date",
            "install_date",
            date_diff("install_date", "session_date")
            .cast("bigint")
            .alias("days_before_install"),
        )
    )
