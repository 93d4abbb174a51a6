"""Experiment assignments and per-variant A/B test results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from playtally.functions.events import is_type
from playtally.functions.numbers import (
    money,
    coalesce_zero,
    round_to_double,
    rounded_ratio,
)
from playtally.schema import PURCHASE


def experiment_assignments(
    events: DataFrame,
    variant: str = "ab_test_group",
    by: Sequence[str] = ("segment_id",),
) -> DataFrame:
    """Return one row per user, variant and `by`; `has_leakage` flags users in multiple variants."""
    # The window runs after the aggregation, so each user's partition has only a few rows.
    user_window = Window.partitionBy("user_id")
    return (
        events.filter(col(variant).isNotNull())
        .groupBy("user_id", variant, *by)
        .agg(F.min("event_date").alias("first_seen_in_experiment"))
        .withColumn(
            "has_leakage",
            F.min(variant).over(user_window) != F.max(variant).over(user_window),
        )
    )


def ab_test_results(
    assignments: DataFrame, events: DataFrame, dedupe_users: bool = False
) -> DataFrame:
    """Compute conversion and revenue per variant, excluding users seen in multiple variants.

    Any purchase counts as a conversion. A user has one assignment per segment, and their spend is
    counted once per assignment. Set `dedupe_users` to count it once per user.
    """
    users = assignments.groupBy("user_id").agg(
        F.min("ab_test_group").alias("ab_test_group"),
        bool_or("has_leakage").alias("has_leakage"),
        count("*").cast("int").alias("assignments"),
    )
    payers = (
        events.filter(is_type(PURCHASE))
        .groupBy("user_id")
        .agg(money(coalesce_zero(F.sum(money("price_usd")))).alias("spend"))
    )
    attributed_spend = (
        col("spend") if dedupe_users else col("spend") * col("assignments")
    )
    # Group leaked users under a null variant, then copy their count to the other rows with a
    # window over the small aggregated result. This avoids scanning the assignments twice.
    variant_totals = (
        users.join(payers, "user_id", "left")
        .groupBy(when(~col("has_leakage"), col("ab_test_group")).alias("ab_test_group"))
        .agg(
            count("*").alias("total_users"),
            count("spend").alias("converted_users"),
            coalesce_zero(F.sum(attributed_spend)).alias("revenue"),
        )
    )
    is_leaked = col("ab_test_group").isNull()
    leaked_user_count = F.sum(when(is_leaked, col("total_users"))).over(
        Window.partitionBy()
    )
    return variant_totals.select(
        "ab_test_group",
        "total_users",
        "converted_users",
        rounded_ratio(100 * col("converted_users"), "total_users", 4).alias(
            "conversion_rate_pct"
        ),
        rounded_ratio("revenue", "total_users", 4).alias("avg_revenue_per_user"),
        round_to_double("revenue", 2).alias("total_revenue_usd"),
        coalesce_zero(leaked_user_count).alias("leakage_users"),
    ).filter(~is_leaked)
