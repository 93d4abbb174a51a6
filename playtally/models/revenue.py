"""Daily purchase revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from playtally.functions.events import is_type
from playtally.functions.numbers import money, round_to_double, rounded_ratio
from playtally.schema import PURCHASE


def daily_revenue(events: DataFrame, active_users: DataFrame) -> DataFrame:
    """Compute revenue, payer counts, ARPPU and ARPU per purchase date.

    `active_users` has a `dau` per `date` and country, so a user seen in two countries counts
    twice in `arpu`. `new_payers` counts users with exactly one purchase that day, priced above 0;
    for true first purchases see `playtally.analytics.monetization.first_time_payers`.
    """
    has_single_purchase = (col("purchases") == 1) & (col("spend") > 0)
    daily_totals = (
        events.filter(is_type(PURCHASE))
        .groupBy(col("event_date").alias("date"), "user_id")
        .agg(count("*").alias("purchases"), F.sum(money("price_usd")).alias("spend"))
        .groupBy("date")
        .agg(
            count("*").alias("paying_users"),
            F.sum("purchases").alias("transaction_count"),
            F.sum("spend").alias("revenue"),
            count_if(has_single_purchase).alias("new_payers"),
        )
    )
    dau_by_date = active_users.groupBy("date").agg(F.sum("dau").alias("audience"))
    return daily_totals.join(dau_by_date, "date", "left").select(
        "date",
        "paying_users",
        "transaction_count",
        round_to_double("revenue", 2).alias("total_revenue_usd"),
        rounded_ratio("revenue", "paying_users", 4).alias("arppu"),
        "new_payers",
        rounded_ratio(F.round("revenue", 2), "audience", 4).alias("arpu"),
    )
