"""Identify accounts linked by shared sessions or store receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit, when

from playtally.functions.events import is_type
from playtally.operators.components import connected_components
from playtally.operators.ordered import with_window_columns, group_aggregate
from playtally.runtime import snapshot
from playtally.schema import PURCHASE


def build_account_links(events: DataFrame) -> DataFrame:
    """Link each user of a session or receipt to its lowest user ID, giving n edges for n users."""
    session_key = concat(lit("session "), "session_id")
    receipt_key = when(is_type(PURCHASE), concat(lit("receipt "), "transaction_id"))
    user_keys = (
        events.select(
            explode(array(session_key, receipt_key)).alias("shared"), "user_id"
        )
        .filter(col("shared").isNotNull())
        .distinct()
    )
    return with_window_columns(
        snapshot(user_keys, "holders"),
        ["shared"],
        ["user_id"],
        least_user=group_aggregate(F.min, col("user_id")),
    )


def linked_accounts(events: DataFrame) -> DataFrame:
    """Assign each user to a group of linked accounts and flag groups that mix A/B variants."""
    components = connected_components(
        build_account_links(events), "user_id", "least_user"
    )
    members = (
        events.select("user_id", "ab_test_group")
        .distinct()
        .groupBy("user_id")
        .agg(F.min("ab_test_group").alias("low"), F.max("ab_test_group").alias("high"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select(
            "user_id", coalesce("component", "user_id").alias("group_id"), "low", "high"
        )
    )
    return with_window_columns(
        snapshot(members, "members"),
        ["group_id"],
        ["user_id"],
        group_size=group_aggregate(F.sum, lit(1)),
        lowest=group_aggregate(F.min, col("low")),
        highest=group_aggregate(F.max, col("high")),
    ).select(
        "user_id",
        "group_id",
        "group_size",
        (~col("lowest").eqNullSafe(col("highest"))).alias("mixed_variants"),
    )
