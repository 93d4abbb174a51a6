"""Event delivery monitors for table coverage, ingestion lag and duplicate deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from playtally.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, seconds_between
from playtally.functions.events import EVENT_ORDER, is_type
from playtally.functions.numbers import money, coalesce_zero
from playtally.operators.joins import bloom_prefilter
from playtally.schema import PURCHASE, RAW_COLUMNS


def verify_event_table(events: DataFrame) -> DataFrame:
    """Return row counts and date coverage per event type and overall, including undated rows.

    On the partitioned event table, this reads only partition values and row counts.
    """
    partition_counts_df = events.groupBy("event_type", "event_date").agg(
        count("*").alias("rows")
    )
    coverage_exprs = [
        coalesce_zero(F.sum("rows")).alias("row_count"),
        coalesce_zero(F.sum(when(col("event_date").isNull(), col("rows")))).alias(
            "undated_rows"
        ),
        F.min("event_date").alias("earliest_date"),
        F.max("event_date").alias("latest_date"),
        count_distinct("event_date").alias("total_days"),
    ]
    # Unlike a rollup, the union yields a total even for an empty table. Both sides share a shuffle.
    per_type_df = partition_counts_df.groupBy(
        lit(False).alias("is_total"), "event_type"
    ).agg(*coverage_exprs)
    total_df = partition_counts_df.agg(lit(True).alias("is_total"), *coverage_exprs)
    return per_type_df.unionByName(total_df, allowMissingColumns=True)


def arrival_lag_profile(events: DataFrame) -> DataFrame:
    """Profile ingestion lag per event date to show the lookback window that refreshes need."""
    lag = col("lag")
    return (
        events.withColumn(
            "lag", seconds_between("event_timestamp", "ingestion_timestamp")
        )
        .groupBy("event_date")
        .agg(
            count("*").alias("event_count"),
            count_if(lag.isNull()).alias("unstamped"),
            count_if(lag < 0).alias("early"),
            count_if(lag.between(0, SECONDS_PER_HOUR)).alias("within_hour"),
            count_if(lag.between(SECONDS_PER_HOUR + 1, SECONDS_PER_DAY)).alias(
                "within_day"
            ),
            count_if(lag > SECONDS_PER_DAY).alias("later"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def redelivery_report(landing_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Report duplicate or already stored raw events, with their number of distinct payloads.

    Identical payloads are aggregated before the shuffle, so frequent redeliveries cause no skew.
    """
    payload_columns = [
        column
        for column in RAW_COLUMNS
        if column not in ("event_id", "ingestion_timestamp")
    ]
    deliveries_df = (
        landing_df.filter(col("event_id").isNotNull())
        .groupBy("event_id", struct(*payload_columns))
        .agg(
            count("*").alias("copies"),
            F.min("landing_date").alias("first_landing_date"),
            F.max("landing_date").alias("last_landing_date"),
        )
        .groupBy("event_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("first_landing_date").alias("first_landing_date"),
            F.max("last_landing_date").alias("last_landing_date"),
        )
    )
    stored_ids_df = bloom_prefilter(
        stored_df.select("event_id"), landing_df, ["event_id"]
    )
    return (
        deliveries_df.join(
            stored_ids_df.withColumn("already_stored", lit(True)), "event_id", "left"
        )
        .withColumn("already_stored", col("already_stored").isNotNull())
        .filter((col("copies") > 1) | col("already_stored"))
    )


def repeated_transactions(events: DataFrame) -> DataFrame:
    """Return transaction IDs shared by multiple purchase events, with the overcounted revenue."""
    return (
        events.filter(is_type(PURCHASE) & col("transaction_id").isNotNull())
        .withColumn("price", coalesce_zero(money("price_usd")))
        .groupBy("transaction_id")
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("users"),
            F.min(struct(*EVENT_ORDER, "user_id", "price")).alias("original"),
            F.sum("price").alias("total"),
        )
        .filter(col("event_count") > 1)
        .select(
            "transaction_id",
            "event_count",
            "users",
            col("original.event_id").alias("first_event_id"),
            col("original.user_id").alias("first_user_id"),
            (col("total") - col("original.price"))
            .cast("double")
            .alias("overcounted_usd"),
        )
    )
