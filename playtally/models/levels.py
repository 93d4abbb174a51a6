"""Level progression metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from playtally.functions.events import is_type
from playtally.functions.numbers import rounded_ratio
from playtally.schema import LEVEL_COMPLETE


def _rounded_mean(column: str) -> Column:
    return rounded_ratio(F.sum(column), count(column), 2)


def level_funnel(
    events: DataFrame, by: Sequence[str] = ("level_number", "level_id")
) -> DataFrame:
    """Aggregate completions, players, attempts, time, stars and booster purchases per level.

    Note that `total_attempts` counts completions.
    """
    completions = count("*")
    booster_purchases = count_if("boosters_purchased_mid_level")
    return (
        events.filter(is_type(LEVEL_COMPLETE))
        .groupBy(*by)
        .agg(
            completions.alias("total_attempts"),
            count_distinct("user_id").alias("unique_players"),
            _rounded_mean("attempt_number").alias("avg_attempts_to_complete"),
            _rounded_mean("time_to_complete_seconds").alias("avg_time_seconds"),
            _rounded_mean("stars_earned").alias("avg_stars"),
            booster_purchases.alias("mid_level_purchases"),
            rounded_ratio(100 * booster_purchases, completions, 2).alias(
                "booster_purchase_rate_pct"
            ),
        )
    )
