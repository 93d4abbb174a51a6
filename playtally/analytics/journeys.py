"""Reports that depend on the order of a player's events.

Window calculations use `playtally.operators.ordered`, so skewed keys such as a shared guest
account or a very long session are split across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnotnull,
    lit,
    struct,
    unix_seconds,
    when,
)

from playtally.functions.dates import seconds_between, utc_date
from playtally.functions.events import EVENT_ORDER, is_type
from playtally.operators.joins import salted_join
from playtally.operators.ordered import (
    OrderedGroups,
    with_window_columns,
    lead,
    preceding_max,
    last_non_null,
    group_aggregate,
    lag,
    row_number,
)
from playtally.runtime import snapshot
from playtally.runtime import snapshot
from playtally.schema import (
    AD,
    LEVEL_COMPLETE,
    PURCHASE,
    SESSION_START,
    USER_ATTRIBUTES,
)

VISIT_GAP_SECONDS = 1800
ATTRIBUTION_WINDOW_SECONDS = 1800


def gap_sessions(events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Sessionize each user's events into visits, splitting on gaps longer than `gap_seconds`.

    Events in the same `gap_seconds` time bucket cannot exceed the gap, so they are pre-aggregated
    into one interval per session and bucket before any shuffle. Only the intervals are sorted.
    """
    ts = col("event_timestamp")
    first = col("first")
    last = col("last")
    intervals = snapshot(
        events.groupBy("user_id", "session_id", floor(unix_seconds(ts) / gap_seconds))
        .agg(
            F.min(ts).alias("first"),
            F.max(ts).alias("last"),
            count("*").alias("events"),
        )
        .select("user_id", "session_id", first, last, "events"),
        "stretches",
    )
    timelines = OrderedGroups(intervals, ["user_id"], ["first", "session_id"])
    df = timelines.calculate(intervals, last_seen=preceding_max(last))
    is_same_visit = seconds_between("last_seen", first) <= gap_seconds
    df = timelines.calculate(
        df, visit_start=last_non_null(when(is_same_visit, None).otherwise(first))
    )
    return df.groupBy("user_id", "visit_start").agg(
        F.max(last).alias("visit_end"),
        F.sum("events").alias("event_count"),
        count_distinct("session_id").alias("session_ids"),
    )


def purchase_ad_attribution(
    events: DataFrame, lookback_seconds: int = ATTRIBUTION_WINDOW_SECONDS
) -> DataFrame:
    """Attribute each purchase to the user's last completed ad within `lookback_seconds`, if any.

    Ads and purchases are ordered in a single timeline per user to avoid a many-to-many join.
    """
    ad = when(~col("is_purchase"), struct("event_id", "event_timestamp", "ad_network"))
    timeline = with_window_columns(
        events.filter(is_type(PURCHASE) | (is_type(AD) & col("completed"))).withColumn(
            "is_purchase", is_type(PURCHASE)
        ),
        ["user_id"],
        ["event_timestamp", "is_purchase", "event_id"],
        ad=last_non_null(ad),
    )
    elapsed = seconds_between("ad.event_timestamp", "event_timestamp")
    return (
        timeline.filter("is_purchase")
        .withColumn("ad", when(elapsed <= lookback_seconds, col("ad")))
        .select(
            "event_id",
            "user_id",
            "price_usd",
            col("ad.event_id").alias("ad_event_id"),
            col("ad.ad_network").alias("ad_network"),
            elapsed.alias("seconds_since_ad"),
        )
    )


def session_purchase_funnel(events: DataFrame) -> DataFrame:
    """Count daily sessions at each step of the ordered funnel: start, level complete, ad, purchase.

    Given a session's first start and last purchase, a single aggregation evaluates every step. The
    purchase step is reached if any ad falls between the first level completion and that purchase.
    """
    ts = col("event_timestamp")
    join_keys = ["session_id", "user_id"]
    session_bounds = (
        events.filter(is_type(SESSION_START, PURCHASE))
        .groupBy(*join_keys)
        .agg(
            F.min(when(is_type(SESSION_START), ts)).alias("start"),
            F.max(when(is_type(PURCHASE), ts)).alias("last_purchase"),
        )
        .filter(isnotnull("start"))
    )
    funnel_events = events.filter(is_type(SESSION_START, LEVEL_COMPLETE, AD))
    funnel_events = salted_join(
        funnel_events, session_bounds, join_keys, spread_by="event_id"
    )
    first_level_ts = col("first_level")
    return (
        funnel_events.filter(ts >= col("start"))
        .groupBy("session_id", "user_id", "start")
        .agg(
            F.min(when(is_type(LEVEL_COMPLETE), ts)).alias("first_level"),
            F.max(when(is_type(AD), ts)).alias("last_ad"),
            F.max(when(is_type(AD) & (ts <= col("last_purchase")), ts)).alias(
                "selling_ad"
            ),
        )
        .groupBy(utc_date("start").alias("date"))
        .agg(
            count("*").alias("started"),
            count(first_level_ts).alias("completed_level"),
            count_if(col("last_ad") >= first_level_ts).alias("watched_ad"),
            count_if(col("selling_ad") >= first_level_ts).alias("purchased"),
        )
    )


def user_attribute_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with a new version each time a user's attributes change."""
    attributes = struct(*USER_ATTRIBUTES)
    user_events = events.select("user_id", *EVENT_ORDER, *USER_ATTRIBUTES)
    timelines = OrderedGroups(user_events, ["user_id"], EVENT_ORDER)
    changes = timelines.calculate(
        user_events,
        position=row_number(),
        user_events=group_aggregate(F.sum, lit(1)),
        before=lag(attributes),
    ).filter(~attributes.eqNullSafe(col("before")))
    if timelines.large:
        # Materialize the small change set: each calculation on split groups reads its input twice.
        changes = snapshot(changes.drop("before"), "attribute-changes")
    versions = timelines.calculate(
        changes,
        version=row_number(),
        successor=lead(struct("event_timestamp", "position")),
    )
    end_position = coalesce("successor.position", col("user_events") + 1)
    return versions.select(
        "user_id",
        "version",
        *USER_ATTRIBUTES,
        col("event_timestamp").alias("valid_from"),
        col("successor.event_timestamp").alias("valid_to"),
        col("successor").isNull().alias("is_current"),
        (end_position - col("position")).alias("event_count"),
    )
