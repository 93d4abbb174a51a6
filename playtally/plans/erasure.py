"""Delete all events for selected users from the event table, for deletion requests or retention.

This library never physically deletes data. Files replaced by an erasure are moved out of the table
and listed by `find_orphaned_folders`. An erasure is complete only after you delete those folders.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, date_diff, lit

from playtally.functions.dates import utc_date
from playtally.functions.numbers import coalesce_zero
from playtally.operators.calendar import latest_day
from playtally.operators.joins import join_null_safe, lookup_join
from playtally.runtime import snapshot
from playtally.sources.table import ERASED, Table

log = logging.getLogger(__name__)


def find_inactive_users(events: DataFrame, idle_days: int) -> DataFrame:
    """Return users last active more than `idle_days` before the latest date in `events`."""
    event_date = utc_date("event_timestamp")
    last_active_dates = events.groupBy("user_id").agg(
        F.max(event_date).alias("last_day")
    )
    days_inactive = date_diff(lit(latest_day(events, event_date)), "last_day")
    return last_active_dates.filter(days_inactive > idle_days).select("user_id")


def find_orphaned_folders(table: Table) -> list[str]:
    """List folders of replaced or unpublished files. They are safe to delete between jobs."""
    table.require_settled()
    folders = table.fs.glob(table.changes_path, "[0-9]*/{old,new}")
    return [f"{table.changes_path}/{folder}" for folder in folders]


def erase_users(events: Table, users: DataFrame) -> DataFrame:
    """Remove the events of every `user_id` in `users` by rewriting the affected partitions.

    Returns the before, erased and after row counts per partition. Unaffected partitions are not
    rewritten, so the operation is idempotent. Tables derived from the events are not updated.
    """
    events.recover()
    keys = events.partition_by
    users_to_erase = (
        users.select("user_id").dropna().distinct().withColumn("erased", lit(True))
    )
    users_to_erase = snapshot(users_to_erase, "erased-users")

    def flag_erased(df: DataFrame) -> DataFrame:
        return lookup_join(df, users_to_erase, ["user_id"], spread_by="event_id")

    counts = count("*").alias("rows_before"), count("erased").alias("rows_erased")
    before = snapshot(flag_erased(events.read()).groupBy(*keys).agg(*counts), "erasure")
    if affected := before.filter("rows_erased > 0").collect():
        partitions = [row[: len(keys)] for row in affected]
        stored = events.read_partitions(partitions, origins=events.keeps_origins)
        change = events.stage(
            flag_erased(stored).filter("erased IS NULL").drop("erased"), ERASED
        )
        change.expect_rows(sum(row.rows_before - row.rows_erased for row in affected))
        change.replace_partitions(also=partitions)
        log.warning(
            "Erased rows remain under %s until you delete them.", events.changes_path
        )

    counts = count("*").alias("rows_after"), count_distinct("user_id").alias(
        "users_after"
    )
    return join_null_safe(
        before, events.read().groupBy(*keys).agg(*counts), keys, "left"
    ).select(
        *before.columns,
        coalesce_zero("rows_after").alias("rows_after"),
        coalesce_zero("users_after").alias("users_after"),
        (col("rows_erased") > 0).alias("rewritten"),
    )
