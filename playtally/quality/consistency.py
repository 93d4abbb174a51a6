"""Column completeness of the wide event table and revenue reconciliation between marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, when

from playtally.functions.events import is_type, purchase_amount
from playtally.functions.numbers import ratio, total_usd
from playtally.models.sessions import SESSION_KEYS
from playtally.schema import COLUMNS_BY_TYPE, EVENT_COLUMNS, EVENT_TYPES, SHARED_COLUMNS


def column_fill_rates(events: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute each column's non-null rate per event type and `group_by` key in a single scan.

    `belongs` marks the columns expected for the event type. An expected column with a low fill
    rate indicates that a client stopped sending it; a populated unexpected column indicates that
    a client is mixing up event types.
    """
    column_name = col("column_name")
    is_expected = column_name.isin(*SHARED_COLUMNS)
    for event_type, columns in COLUMNS_BY_TYPE.items():
        is_expected |= is_type(event_type) & column_name.isin(*columns)
    counts_sql = ", ".join(f"'{column}', count({column})" for column in EVENT_COLUMNS)
    return (
        events.groupBy("event_type", *group_by)
        .agg(count("*").alias("row_count"), expr(f"map({counts_sql})").alias("filled"))
        .select("*", explode("filled").alias("column_name", "filled_rows"))
        .select(
            "event_type",
            *group_by,
            column_name,
            is_expected.alias("belongs"),
            "row_count",
            "filled_rows",
            ratio("filled_rows", "row_count").alias("fill_rate"),
        )
    )


def revenue_reconciliation(events: DataFrame) -> DataFrame:
    """Reconcile daily revenue between the revenue mart and the daily active users mart.

    The former attributes revenue to the purchase date, the latter to the session start date, so
    `by_purchase_day_usd - from_earlier_sessions_usd + on_later_days_usd = by_session_day_usd`.
    """
    # Pre-aggregating to one row per session and day bounds each window partition by the number of
    # days, even for a session that never ends.
    session_day = F.min("purchase_day").over(Window.partitionBy(*SESSION_KEYS))
    revenue = col("revenue")
    is_cross_day = col("moved")
    is_purchase_day = col("dated_by") == "purchase_day"
    return (
        events.filter(is_type(*EVENT_TYPES))
        .groupBy(*SESSION_KEYS, col("event_date").alias("purchase_day"))
        .agg(F.sum(purchase_amount()).alias("revenue"))
        .withColumn("session_day", session_day)
        .filter(revenue.isNotNull())
        .withColumn("moved", col("purchase_day") != col("session_day"))
        .unpivot(
            ["revenue", "moved"], ["purchase_day", "session_day"], "dated_by", "date"
        )
        .groupBy("date")
        .agg(
            total_usd(when(is_purchase_day, revenue)).alias("by_purchase_day_usd"),
            total_usd(when(is_purchase_day & is_cross_day, revenue)).alias(
                "from_earlier_sessions_usd"
            ),
            total_usd(when(~is_purchase_day & is_cross_day, revenue)).alias(
                "on_later_days_usd"
            ),
            total_usd(when(~is_purchase_day, revenue)).alias("by_session_day_usd"),
        )
    )
