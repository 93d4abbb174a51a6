"""Approximate reports built on bounded-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    trunc,
    when,
    xxhash64,
)

from playtally.analytics.engagement import ACTIVITY_WINDOW_DAYS
from playtally.operators.heavy_hitters import heavy_hitters
from playtally.operators.merge import upsert
from playtally.sources.table import Table

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
SUMMARY_COLUMNS = {
    "date": "date",
    "country_code": "string",
    "event_count": "bigint",
    "users_sketch": "binary",
    "month": "date",
}

SESSION_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

KEY_COLUMNS = ("user_id", "session_id", "level_id", "ad_id", "product_id")
HEAVY_KEY_MIN_SHARE = 0.01


def summary_table(spark: SparkSession, path: str) -> Table:
    """Return the table of daily user sketches, partitioned by month."""
    return Table(spark, path, SUMMARY_COLUMNS, partition_by=["month"])


def store_daily_summaries(events: DataFrame, table: Table) -> None:
    """Upsert a HyperLogLog sketch of user IDs for each date and country.

    `events` must contain complete days because matching rows are replaced. Summaries for other
    dates are unchanged.
    """
    summaries = events.groupBy(col("event_date").alias("date"), "country_code").agg(
        count("*").alias("event_count"),
        # Hash the ID first because the sketch ignores empty strings.
        hll_sketch_agg(xxhash64("user_id"), HLL_LG_CONFIG_K).alias("users_sketch"),
    )
    upsert(
        table,
        summaries.withColumn("month", trunc("date", "month")),
        ["date", "country_code"],
    )


def approx_active_users(summaries: DataFrame) -> DataFrame:
    """Estimate DAU, WAU and MAU per country. Duplicate summary rows do not affect the result."""
    days_ago = col("days_ago")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(days_ago < window_days, col("users_sketch")))
        ).alias(name)
        for name, window_days in ACTIVITY_WINDOW_DAYS.items()
    ]
    day_offsets = sequence(lit(0), lit(max(ACTIVITY_WINDOW_DAYS.values()) - 1))
    # Repartition by country before exploding so each daily sketch is shuffled only once.
    return (
        summaries.repartition("country_code")
        .withColumn("days_ago", explode(day_offsets))
        .groupBy(date_add("date", days_ago).alias("date"), "country_code")
        .agg(
            F.max(when(days_ago == 0, col("event_count"))).alias("event_count"),
            *estimates,
        )
        .filter(col("event_count").isNotNull())
    )


def approx_session_percentiles(
    sessions: DataFrame, by: Sequence[str] = ("platform", "segment_id")
) -> DataFrame:
    """Estimate median and tail session durations, since a few outliers can distort the mean."""
    percentiles = percentile_approx(
        "session_duration_seconds", list(SESSION_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return sessions.groupBy(*by).agg(
        count("*").alias("sessions"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(SESSION_QUANTILES)
        ),
    )


def approx_heavy_keys(
    events: DataFrame,
    columns: Sequence[str] = KEY_COLUMNS,
    min_share: float = HEAVY_KEY_MIN_SHARE,
) -> DataFrame:
    """Find heavy hitters: IDs with a large share of events, such as shared or bot accounts."""
    return heavy_hitters(events, columns, min_share).withColumnRenamed(
        "rows", "estimated_rows"
    )
