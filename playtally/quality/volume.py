"""Partition readiness and day-over-day data volume checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    lag,
    lit,
    regexp_extract,
    when,
)

from playtally.functions.dates import parse_date
from playtally.functions.numbers import coalesce_zero, ratio, rounded_ratio
from playtally.operators.calendar import date_ordered_window, fill_date_gaps

# Alert when volume drops by more than this fraction from the previous calendar day.
MAX_DROP_RATIO = 0.30
ALERT, PASS, SKIPPED = "alert", "pass", "skipped"


def landing_folder_sizes(objects: DataFrame, prefix: str = "events") -> DataFrame:
    """Aggregate a landing area listing into file counts and bytes per date partition.

    An object belongs to a date if its key starts with `<prefix>/date=YYYY-MM-DD/`.
    """
    date_str = regexp_extract("object_key", rf"\A\Q{prefix}\E/date=([^/]*)/", 1)
    return (
        objects.withColumn("landing_date", parse_date(date_str))
        .filter(col("landing_date").isNotNull())
        .groupBy("landing_date")
        .agg(
            count("*").alias("file_count"),
            count_if(col("size_bytes") == 0).alias("empty_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def partition_readiness(objects: DataFrame, prefix: str = "events") -> DataFrame:
    """Flag each calendar day as ready if its partition has any object, even an empty one."""
    return fill_date_gaps(landing_folder_sizes(objects, prefix), "landing_date").select(
        "landing_date",
        (col("file_count") > 0).alias("ready"),
        "file_count",
        "empty_files",
        "total_bytes",
        "last_modified",
    )


def _drop_status(current: Column, previous: Column, max_drop: float) -> Column:
    # Use decimal arithmetic so that a drop exactly at the threshold passes at any volume.
    threshold = previous * lit(str(max_drop)).cast("decimal(10,8)")
    return (
        when(previous == 0, SKIPPED)
        .when(previous - current > threshold, ALERT)
        .otherwise(PASS)
    )


def volume_drop_bytes(
    objects: DataFrame, prefix: str = "events", max_drop: float = MAX_DROP_RATIO
) -> DataFrame:
    """Run `folder_volume_drops` on the partition sizes from a landing area listing."""
    return folder_volume_drops(landing_folder_sizes(objects, prefix), max_drop)


def folder_volume_drops(
    sizes: DataFrame, max_drop: float = MAX_DROP_RATIO
) -> DataFrame:
    """Compare each landing partition's size in bytes with the previous calendar day's."""
    window = date_ordered_window("landing_date")
    is_consecutive = date_diff("landing_date", lag("landing_date").over(window)) == 1
    current = col("total_bytes")
    previous = col("previous_bytes")
    return sizes.withColumn(
        "previous_bytes", coalesce_zero(when(is_consecutive, lag(current).over(window)))
    ).select(
        "landing_date",
        "file_count",
        "total_bytes",
        "previous_bytes",
        rounded_ratio(previous - current, previous, 4).alias("drop_ratio"),
        _drop_status(current, previous, max_drop).alias("status"),
    )


def volume_drop_rows(events: DataFrame, max_drop: float = MAX_DROP_RATIO) -> DataFrame:
    """Compare event counts per type day over day, including days with no events."""
    counts = events.groupBy("event_date", "event_type").agg(
        count("*").alias("event_count")
    )
    window = Window.partitionBy("event_type").orderBy("event_date")
    current = col("event_count")
    previous = col("previous_count")
    return (
        fill_date_gaps(counts, "event_date", by=["event_type"])
        .withColumn("previous_count", coalesce_zero(lag(current).over(window)))
        .withColumns(
            {
                "drop_ratio": ratio(previous - current, previous),
                "status": _drop_status(current, previous, max_drop),
            }
        )
    )
