"""Gameplay reports: level progression, power-up outcomes and booster usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    posexplode,
    when,
)

from playtally.functions.events import is_type
from playtally.functions.numbers import coalesce_zero, ratio
from playtally.operators.joins import join_null_safe
from playtally.operators.ordered import (
    with_window_columns,
    group_aggregate,
    running_sum,
)
from playtally.runtime import snapshot
from playtally.schema import LEVEL_COMPLETE, POWERUP

# Values of `outcome_after_use` that end the level.
WON, FAILED = "level_complete", "level_fail"


def level_drop_off(events: DataFrame) -> DataFrame:
    """Count the players who completed each level, progressed at least that far, and stopped there."""
    completed_levels = (
        events.filter(is_type(LEVEL_COMPLETE) & col("level_number").isNotNull())
        .select("user_id", "level_number")
        .distinct()
    )
    player_counts = completed_levels.groupBy("level_number").agg(
        count("*").alias("players")
    )
    drop_offs = (
        completed_levels.groupBy("user_id")
        .agg(F.max("level_number").alias("level_number"))
        .groupBy("level_number")
        .agg(count("*").alias("stopped"))
    )
    levels = snapshot(
        player_counts.join(drop_offs, "level_number", "left").fillna(0), "levels"
    )
    return with_window_columns(
        levels.withColumn("from_the_top", -col("level_number").cast("bigint")),
        keys=[],
        order_by=["from_the_top"],
        reached=running_sum(col("stopped")),
        everybody=group_aggregate(F.sum, col("stopped")),
    ).select(
        "level_number",
        "players",
        "reached",
        "stopped",
        ratio("stopped", "reached").alias("drop_off_rate"),
        ratio("reached", "everybody").alias("reached_share"),
    )


def powerup_outcomes(events: DataFrame) -> DataFrame:
    """Compute usage, coin spend and win rate (wins / (wins + fails)) by power-up and source."""
    outcome = col("outcome_after_use")
    return (
        events.filter(is_type(POWERUP))
        .groupBy("powerup_id", "powerup_source")
        .agg(
            count("*").alias("uses"),
            count_distinct("user_id").alias("users"),
            coalesce_zero(F.sum("powerup_cost_coins")).alias("coins_spent"),
            count_if(outcome == WON).alias("wins"),
            count_if(outcome == FAILED).alias("fails"),
        )
        .withColumn("win_rate", ratio("wins", col("wins") + col("fails")))
    )


def booster_usage(events: DataFrame) -> DataFrame:
    """Compute uses, level completions and average stars by booster and difficulty."""
    completions = events.filter(is_type(LEVEL_COMPLETE))
    # Append each array's distinct values before exploding: the original entries count uses, and
    # the deduplicated entries count completions.
    is_use = col("position") < col("listed")
    booster_stats = (
        completions.select(
            "difficulty_modifier",
            "stars_earned",
            array_size("boosters_used").alias("listed"),
            posexplode(concat("boosters_used", array_distinct("boosters_used"))).alias(
                "position", "booster"
            ),
        )
        .filter(col("booster").isNotNull())
        .groupBy("booster", "difficulty_modifier")
        .agg(
            count_if(is_use).alias("uses"),
            count_if(~is_use).alias("completions"),
            avg(when(~is_use, col("stars_earned"))).alias("avg_stars"),
        )
    )
    difficulty_totals = completions.groupBy("difficulty_modifier").agg(
        count("*").alias("in_all")
    )
    return join_null_safe(
        booster_stats, difficulty_totals, ["difficulty_modifier"]
    ).select(
        "booster",
        "difficulty_modifier",
        "uses",
        "completions",
        ratio("completions", "in_all").alias("completion_share"),
        "avg_stars",
    )
