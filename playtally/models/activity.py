"""Daily active user and session metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from playtally.functions.numbers import money, rounded_ratio, total_usd


def daily_active_users(
    sessions: DataFrame, by: Sequence[str] = ("country_code",)
) -> DataFrame:
    """Aggregate users, sessions, payers, average duration and revenue per session date and `by`.

    Spark computes distinct counts by first shuffling on the ids themselves, so large countries
    and highly active users do not cause partition skew.
    """
    total_seconds = F.sum("session_duration_seconds")
    return sessions.groupBy(col("event_date").alias("date"), *by).agg(
        count_distinct("user_id").alias("dau"),
        count_distinct("session_id").alias("total_sessions"),
        count_distinct(when(col("had_purchase"), col("user_id"))).alias("paid_users"),
        rounded_ratio(total_seconds, count("*"), 2).alias(
            "avg_session_duration_seconds"
        ),
        total_usd(money("session_revenue_usd")).alias("total_revenue_usd"),
        total_usd(money("ad_revenue_usd")).alias("total_ad_revenue_usd"),
    )
