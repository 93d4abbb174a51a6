"""User dimension and install attribution models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from playtally.functions.events import first_event_where, is_type
from playtally.functions.numbers import money, round_to_double
from playtally.schema import PURCHASE, SESSION_START, USER_ATTRIBUTES

INSTALL_COLUMNS = ("install_date", "acquisition_source", "acquisition_campaign_id")


def _user_milestones(events: DataFrame) -> DataFrame:
    """Compute each user's install attributes and first purchase date in a single pass."""
    has_install_info = is_type(SESSION_START) & col("install_date").isNotNull()
    return (
        events.filter(has_install_info | is_type(PURCHASE))
        .groupBy("user_id")
        .agg(
            first_event_where(is_type(SESSION_START), *INSTALL_COLUMNS).alias("start"),
            F.min(when(is_type(PURCHASE), col("event_date"))).alias(
                "first_purchase_date"
            ),
        )
        .select(
            "user_id",
            *(f"start.{name}" for name in INSTALL_COLUMNS),
            "first_purchase_date",
        )
    )


def user_installs(events: DataFrame) -> DataFrame:
    """Return install attributes from each user's first session start with a valid install date."""
    return _user_milestones(events.filter(is_type(SESSION_START))).drop(
        "first_purchase_date"
    )


def user_dimension(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return activity, spend and acquisition data, one row per user and attribute combination.

    Both sides are pre-aggregated to a few rows per user before the join.
    """
    profiles = sessions.groupBy("user_id", *USER_ATTRIBUTES).agg(
        F.min("event_date").alias("first_seen_date"),
        F.max("event_date").alias("last_seen_date"),
        count("*").alias("total_sessions"),
        F.sum("session_duration_seconds").alias("total_time_seconds"),
        round_to_double(F.sum(money("session_revenue_usd")), 2).alias(
            "lifetime_spend_usd"
        ),
        bool_or("had_purchase").alias("is_payer"),
    )
    return profiles.join(_user_milestones(events), "user_id", "left").select(
        "user_id",
        *USER_ATTRIBUTES,
        *INSTALL_COLUMNS,
        "first_seen_date",
        "last_seen_date",
        "total_sessions",
        "total_time_seconds",
        "lifetime_spend_usd",
        "is_payer",
        "first_purchase_date",
    )
