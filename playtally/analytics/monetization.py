"""Revenue reports by payer, cohort, campaign, product and ad."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    desc,
    explode,
    grouping_id,
    least,
    lit,
    row_number,
    when,
)

from playtally.functions.dates import utc_date, week_start
from playtally.functions.events import (
    ad_amount,
    first_event_where,
    is_type,
    purchase_amount,
)
from playtally.functions.numbers import money, ratio, total_usd
from playtally.models.retention import RETENTION_DAYS
from playtally.operators.calendar import full_series_window
from playtally.operators.joins import join_null_safe
from playtally.schema import AD, PURCHASE, SESSION_START

TOP_SPENDERS = 10


def _aggregate_daily_user_revenue(events: DataFrame) -> DataFrame:
    """Aggregate revenue by user and active date, and add each user's first active date.

    Each user has at most one row per date, which bounds the window partition size.
    """
    return (
        events.groupBy("user_id", "event_date")
        .agg(
            bool_or(is_type(PURCHASE)).alias("bought"),
            F.sum(purchase_amount()).alias("purchase_revenue"),
            F.sum(ad_amount()).alias("ad_revenue"),
        )
        .withColumn(
            "first_day", F.min("event_date").over(Window.partitionBy("user_id"))
        )
        .withColumn("age", date_diff("event_date", "first_day"))
    )


def first_time_payers(events: DataFrame) -> DataFrame:
    """Split daily payers and revenue into first-time and returning, by first purchase date."""
    first_purchase_day = F.min("event_date").over(Window.partitionBy("user_id"))
    is_first = col("is_first")
    revenue = col("purchase_revenue")
    return (
        _aggregate_daily_user_revenue(events)
        .filter("bought")
        .withColumn("is_first", col("event_date") == first_purchase_day)
        .groupBy(col("event_date").alias("date"))
        .agg(
            count_if(is_first).alias("first_time_payers"),
            count_if(~is_first).alias("returning_payers"),
            total_usd(when(is_first, revenue)).alias("first_time_revenue_usd"),
            total_usd(when(~is_first, revenue)).alias("returning_revenue_usd"),
            avg(when(is_first, col("age"))).alias("avg_days_to_convert"),
        )
    )


def cohort_lifetime_value(
    events: DataFrame, horizons: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Compute cumulative revenue per user (LTV) for each weekly cohort and horizon.

    Each horizon includes only users first seen at least that many days before the last event date.
    """
    horizon = col("horizon_days")
    revenue = col("purchase_revenue_usd") + col("ad_revenue_usd")
    return (
        _aggregate_daily_user_revenue(events)
        .groupBy("first_day", least("age", lit(max(horizons) + 1)).alias("age"))
        .agg(
            count("*").alias("user_days"),
            F.sum("purchase_revenue").alias("purchase_revenue"),
            F.sum("ad_revenue").alias("ad_revenue"),
            F.max("event_date").alias("last_day"),
        )
        .withColumn("last_day", F.max("last_day").over(full_series_window()))
        .withColumn("horizon_days", explode(lit(list(horizons))))
        .filter(horizon.between(col("age"), date_diff("last_day", "first_day")))
        .groupBy(week_start("first_day").alias("cohort_week"), horizon)
        .agg(
            F.sum(when(col("age") == 0, col("user_days"))).alias("users"),
            total_usd("purchase_revenue").alias("purchase_revenue_usd"),
            total_usd("ad_revenue").alias("ad_revenue_usd"),
        )
        .withColumn("value_per_user", ratio(revenue, "users"))
    )


def acquisition_performance(events: DataFrame) -> DataFrame:
    """Compute users, D1/D7 retention, payers and revenue by first-session source and campaign."""
    channel_columns = ("acquisition_source", "acquisition_campaign_id")
    users = events.groupBy("user_id").agg(
        first_event_where(is_type(SESSION_START), *channel_columns).alias("entry"),
        # The set size is bounded by the number of distinct dates.
        collect_set("event_date").alias("active_days"),
        bool_or(is_type(PURCHASE)).alias("bought"),
        F.sum(purchase_amount()).alias("spend"),
    )
    cohort_date = utc_date("entry.event_timestamp")
    retention_counts = [
        count_if(array_contains("active_days", date_add(cohort_date, day))).alias(name)
        for name, day in {"day1_users": 1, "day7_users": 7}.items()
    ]
    return (
        users.filter(col("entry").isNotNull())
        .groupBy(*(col("entry")[name].alias(name) for name in channel_columns))
        .agg(
            count("*").alias("users"),
            *retention_counts,
            count_if("bought").alias("payers"),
            total_usd("spend").alias("revenue_usd"),
        )
        .withColumn("revenue_per_user", ratio("revenue_usd", "users"))
    )


def revenue_rollup(events: DataFrame) -> DataFrame:
    """Aggregate purchases into a cube over week, country and product category.

    `rolled_up` is the grouping ID, with one bit per aggregated dimension (4, 2 and 1 respectively).
    It distinguishes subtotal rows from null dimension values.
    """
    dimensions = ("week_start", "country_code", "product_category")
    cube = (
        events.filter(is_type(PURCHASE))
        .withColumns(
            {"week_start": week_start("event_date"), "price": money("price_usd")}
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count("*").alias("purchases"),
            count_if("discount_applied").alias("discounted_purchases"),
            count_distinct("user_id").alias("payers"),
            total_usd("price").alias("revenue_usd"),
        )
    )
    return cube.select(
        "rolled_up", *(name for name in cube.columns if name != "rolled_up")
    )


def ad_monetization(events: DataFrame) -> DataFrame:
    """Compute reach, completion rate, revenue and eCPM by date, ad network and format."""
    return (
        events.filter(is_type(AD))
        .groupBy(col("event_date").alias("date"), "ad_network", "ad_format")
        .agg(
            count("*").alias("impressions"),
            count_distinct("user_id").alias("viewers"),
            ratio(count_if("completed"), count("*")).alias("completion_rate"),
            total_usd(money("revenue_usd")).alias("revenue_usd"),
        )
        .withColumn("ecpm_usd", ratio(1000 * col("revenue_usd"), "impressions"))
    )


def top_spenders(events: DataFrame, top_n: int = TOP_SPENDERS) -> DataFrame:
    """Return each country's top spenders and their share of its total positive user spend.

    Spark limits each task to `top_n` users per country before the shuffle, so a large country
    does not become a hot key.
    """
    spenders = (
        events.filter(is_type(PURCHASE))
        .groupBy("country_code", "user_id")
        .agg(
            count("*").alias("purchases"),
            F.round(F.sum(money("price_usd")), 2).alias("spend"),
        )
        .filter(col("spend") > 0)
    )
    rank_window = Window.partitionBy("country_code").orderBy(desc("spend"), "user_id")
    top_users = spenders.withColumn(
        "spend_rank", row_number().over(rank_window)
    ).filter(col("spend_rank") <= top_n)
    country_totals = spenders.groupBy("country_code").agg(
        F.sum("spend").alias("country_spend")
    )
    return join_null_safe(top_users, country_totals, ["country_code"]).select(
        "country_code",
        "spend_rank",
        "user_id",
        "purchases",
        col("spend").cast("double").alias("spend_usd"),
        ratio("spend", "country_spend").alias("country_share"),
    )
