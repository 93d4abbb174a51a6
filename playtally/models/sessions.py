"""Play sessions, aggregated from events by session id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from playtally.functions.dates import seconds_between, utc_date
from playtally.functions.events import ad_amount, is_type, purchase_amount
from playtally.functions.numbers import MONEY_SUM_TYPE, coalesce_zero
from playtally.schema import (
    AD,
    EVENT_COLUMNS,
    EVENT_TYPES,
    LEVEL_COMPLETE,
    PURCHASE,
    USER_ATTRIBUTES,
)

# The grain used by the marts: a change in any user attribute splits the session.
SESSION_KEYS = ("session_id", "user_id", *USER_ATTRIBUTES)
# One row per user and session, regardless of mid-session attribute changes.
PLAYER_SESSION_KEYS = ("session_id", "user_id")

# Each total's SQL type and the aggregate function that merges a session's partial results.
_TOTALS = {
    "event_date": ("date", F.min),
    "session_start_time": ("timestamp", F.min),
    "session_end_time": ("timestamp", F.max),
    "total_events": ("bigint", F.sum),
    "levels_completed": ("bigint", F.sum),
    "purchases_in_session": ("bigint", F.sum),
    "session_revenue_usd": (MONEY_SUM_TYPE, F.sum),
    "ad_revenue_usd": (MONEY_SUM_TYPE, F.sum),
    "ads_watched": ("bigint", F.sum),
}
SESSION_TOTAL_AGGREGATES = {name: merge_fn for name, (_, merge_fn) in _TOTALS.items()}


def session_total_columns(keys: Sequence[str] = SESSION_KEYS) -> dict[str, str]:
    """Return the column names and SQL types for tables that store `session_totals` output."""
    total_types = {name: sql_type for name, (sql_type, _) in _TOTALS.items()}
    return {name: EVENT_COLUMNS[name] for name in keys} | total_types


def session_totals(events: DataFrame, keys: Sequence[str] = SESSION_KEYS) -> DataFrame:
    """Compute per-session totals that can be merged incrementally; amounts remain decimal."""
    start_time = F.min("event_timestamp")
    return (
        events.filter(is_type(*EVENT_TYPES))
        .groupBy(*keys)
        .agg(
            utc_date(start_time).alias("event_date"),
            start_time.alias("session_start_time"),
            F.max("event_timestamp").alias("session_end_time"),
            count("*").alias("total_events"),
            count_if(is_type(LEVEL_COMPLETE)).alias("levels_completed"),
            count_if(is_type(PURCHASE)).alias("purchases_in_session"),
            F.sum(purchase_amount()).alias("session_revenue_usd"),
            F.sum(ad_amount()).alias("ad_revenue_usd"),
            count_if(is_type(AD)).alias("ads_watched"),
        )
    )


def derive_session_metrics(totals: DataFrame) -> DataFrame:
    """Convert session totals to the reporting schema, adding duration and a purchase flag."""
    return totals.select(
        *(name for name in totals.columns if name not in SESSION_TOTAL_AGGREGATES),
        "event_date",
        "session_start_time",
        "session_end_time",
        seconds_between("session_start_time", "session_end_time").alias(
            "session_duration_seconds"
        ),
        "total_events",
        "levels_completed",
        "purchases_in_session",
        coalesce_zero("session_revenue_usd")
        .cast("double")
        .alias("session_revenue_usd"),
        coalesce_zero("ad_revenue_usd").cast("double").alias("ad_revenue_usd"),
        "ads_watched",
        (col("purchases_in_session") > 0).alias("had_purchase"),
    )


def session_facts(events: DataFrame, keys: Sequence[str] = SESSION_KEYS) -> DataFrame:
    """Return one row per session, dated by its first event so it is not split at midnight."""
    return derive_session_metrics(session_totals(events, keys))
