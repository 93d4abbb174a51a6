"""Consistency audits that compare reported values with those derived from other event fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, count_distinct, floor, lit, when

from playtally.functions.events import is_type
from playtally.functions.numbers import money
from playtally.schema import AD, LEVEL_COMPLETE, POWERUP, PURCHASE

# Game economy and level layout constants.
COINS_PER_USD = 100
LEVELS_PER_WORLD = 10


def standard_level_id(level_number: Column) -> Column:
    """Return the canonical ID for a level number, e.g. world_2_level_17."""
    world = floor(level_number / LEVELS_PER_WORLD) + 1
    return concat(lit("world_"), world, lit("_level_"), level_number)


def coin_balance(suffix: str) -> Column:
    """Return the coin balance reported by a purchase or ad; `suffix` is "before" or "after"."""
    purchase_balance = col(f"in_game_currency_{suffix}")
    ad_balance = col(f"currency_{suffix}")
    return when(is_type(PURCHASE), purchase_balance).when(is_type(AD), ad_balance)


def coins_credited() -> Column:
    """Return the coins credited by a purchase or ad, or null for other event types."""
    purchased_coins = (money("price_usd") * COINS_PER_USD).try_cast("bigint")
    reward_coins = when(col("completed"), col("reward_value")).otherwise(0)
    return when(is_type(PURCHASE), purchased_coins).when(is_type(AD), reward_coins)


def stock_after_use(inventory: Column) -> Column:
    """Return the power-up inventory after one use, floored at 0."""
    return when(inventory <= 0, 0).otherwise(inventory - 1)


def level_id_audit(events: DataFrame) -> DataFrame:
    """Count completions and users for each reported level ID that differs from the canonical ID."""
    return (
        events.filter(is_type(LEVEL_COMPLETE) & col("level_number").isNotNull())
        .withColumn("expected_level_id", standard_level_id(col("level_number")))
        .filter(~col("level_id").eqNullSafe(col("expected_level_id")))
        .groupBy("level_number", "level_id", "expected_level_id")
        .agg(count("*").alias("event_count"), count_distinct("user_id").alias("users"))
    )


def balance_audit(events: DataFrame) -> DataFrame:
    """Return purchases and ads whose reported balance is not the prior balance plus the credit."""
    expected = col("expected_after")
    return (
        events.filter(is_type(PURCHASE, AD))
        .select(
            "event_id",
            "user_id",
            "event_type",
            coin_balance("before").alias("balance_before"),
            coin_balance("after").alias("reported_after"),
            (coin_balance("before") + coins_credited()).alias("expected_after"),
        )
        .filter(expected.isNotNull() & ~expected.eqNullSafe(col("reported_after")))
    )


def inventory_audit(events: DataFrame) -> DataFrame:
    """Return power-up events whose reported inventory was not decremented correctly."""
    return (
        events.filter(is_type(POWERUP) & col("inventory_before").isNotNull())
        .select(
            "event_id",
            "user_id",
            "powerup_id",
            "inventory_before",
            "inventory_after",
            stock_after_use(col("inventory_before")).alias("expected_after"),
        )
        .filter(~col("inventory_after").eqNullSafe(col("expected_after")))
    )
