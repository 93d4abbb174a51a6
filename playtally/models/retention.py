"""Day-N retention: users with a session exactly N days after their first session."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_diff,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from playtally.functions.dates import utc_midnight
from playtally.functions.numbers import coalesce_zero, ratio, rounded_ratio
from playtally.operators.calendar import full_series_window

RETENTION_DAYS = (0, 1, 7, 14, 30)


def _retention_counts_by_cohort(sessions: DataFrame, days: Sequence[int]) -> DataFrame:
    """Return cohort size and retained users for each first session date and offset in `days`.

    The window input has one row per user and day, so partition size is bounded by the date range
    even for the most active user.
    """
    first_day = F.min("event_date").over(Window.partitionBy("user_id"))
    day_offset = date_diff("event_date", "first_day")
    retention_structs = [
        struct(
            lit(day).alias("days_since_install"),
            count_if(day_offset == day).alias("retained"),
        )
        for day in days
    ]
    return (
        sessions.select("user_id", "event_date")
        .distinct()
        .withColumn("first_day", first_day)
        .groupBy("first_day")
        .agg(
            count_if(day_offset == 0).alias("users"),
            F.max("event_date").alias("last_day"),
            array(*retention_structs).alias("returns"),
        )
        .withColumn("last_day", F.max("last_day").over(full_series_window()))
        .select("first_day", "last_day", "users", inline("returns"))
        .withColumn(
            "mature", date_diff("last_day", "first_day") >= col("days_since_install")
        )
    )


def cohort_retention(
    sessions: DataFrame,
    days: Sequence[int] = RETENTION_DAYS,
    cohort: str = "week",
    mature_only: bool = False,
) -> DataFrame:
    """Compute day-N retention per cohort, omitting rows with no retained users.

    A cohort is the `week` (starting Monday), `month`, `quarter` or `year` of the first session. Its
    size includes users too recent to have reached day N, unless `mature_only` is set.
    """
    if cohort not in ("week", "month", "quarter", "year"):
        raise ValueError(f"Unknown cohort period: {cohort}")
    retention_counts = _retention_counts_by_cohort(sessions, days)
    if mature_only:
        retention_counts = retention_counts.filter("mature")
    return (
        retention_counts.groupBy(
            utc_midnight(trunc("first_day", cohort)).alias(f"cohort_{cohort}"),
            col("days_since_install").cast("bigint").alias("days_since_install"),
        )
        .agg(
            F.sum("users").alias("cohort_size"),
            F.sum("retained").alias("retained_users"),
        )
        .filter(col("retained_users") > 0)
        .withColumn(
            "retention_rate_pct",
            rounded_ratio(100 * col("retained_users"), "cohort_size", 2),
        )
    )


def retention_curve(
    sessions: DataFrame, days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Return one row per offset in `days`, with retention among all users and mature users.

    A user is mature if their first session is at least N days before the latest session date.
    """

    def aggregate_day(day: int):
        is_day = col("days_since_install") == day
        is_mature = is_day & col("mature")
        return struct(
            lit(day).alias("days_since_install"),
            coalesce_zero(F.sum(when(is_day, col("users")))).alias("total_users"),
            coalesce_zero(F.sum(when(is_mature, col("users")))).alias("mature_users"),
            coalesce_zero(F.sum(when(is_day, col("retained")))).alias("retained_users"),
        )

    pct_numerator = 100 * col("retained_users")
    return (
        _retention_counts_by_cohort(sessions, days)
        .agg(array(*map(aggregate_day, days)).alias("curve"))
        .select(inline("curve"))
        .withColumns(
            {
                "retention_rate_pct": ratio(pct_numerator, "total_users"),
                "mature_rate_pct": ratio(pct_numerator, "mature_users"),
            }
        )
    )
