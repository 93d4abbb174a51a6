"""Cast, validate and deduplicate raw events, and report rejected rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, lit, when

from playtally.functions.dates import parse_utc_timestamp, utc_date
from playtally.functions.events import is_type
from playtally.functions.numbers import coalesce_zero
from playtally.operators.conform import conform_to_schema
from playtally.operators.dedup import dedup_first
from playtally.schema import EVENT_COLUMNS, EVENT_TYPES, IDENTITY_COLUMNS

LANDED_COLUMNS = {**EVENT_COLUMNS, "landing_date": "date"}


def cast_to_event_schema(landing_df: DataFrame) -> DataFrame:
    """Conform raw rows to the event table schema, keeping `landing_date`."""
    return conform_to_schema(landing_df, LANDED_COLUMNS).withColumn(
        "event_date", utc_date("event_timestamp")
    )


def _has_known_type() -> Column:
    return coalesce(is_type(*EVENT_TYPES), lit(False))


def is_valid() -> Column:
    """Return a predicate that is true for loadable rows and is never null.

    Apply it after casting, so that unparseable timestamps are rejected rather than stored as null.
    """
    return reduce(
        and_,
        (col(column).isNotNull() for column in IDENTITY_COLUMNS),
        _has_known_type(),
    )


def valid_events(landing_df: DataFrame) -> DataFrame:
    """Cast raw rows to the event schema and return the valid ones, including duplicates."""
    return cast_to_event_schema(landing_df).filter(is_valid())


def deduplicate_events(
    valid_df: DataFrame, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Keep the earliest record per `event_id`, ordered by landing date, then ingestion time.

    Ties are resolved in ascending order of the `tiebreakers` columns, then the remaining columns,
    so the result is deterministic regardless of file or task order.
    """
    sort_columns = dict.fromkeys(
        ["landing_date", "ingestion_timestamp", *tiebreakers, *EVENT_COLUMNS]
    )
    return dedup_first(
        valid_df,
        ["event_id"],
        [column for column in sort_columns if column != "event_id"],
    )


def count_deliveries(typed_df: DataFrame) -> DataFrame:
    """Count `copies` of each valid event per landing date, grouping invalid rows under a null ID.

    Only the five columns needed for validation are read.
    """
    valid_id = when(is_valid(), col("event_id")).alias("event_id")
    return typed_df.groupBy("landing_date", valid_id).agg(count("*").alias("copies"))


def compute_load_counts(
    deliveries_df: DataFrame, inserted_df: DataFrame | None = None
) -> DataFrame:
    """Count the read, valid, dropped, duplicate and added rows within each landing partition.

    An event counts as added on the first date it has a valid record. If `inserted_df` is given,
    only its events count as added.
    """
    event_id = col("event_id")
    copies = col("copies")
    first_date = F.min("landing_date").over(Window.partitionBy(event_id))
    is_added = event_id.isNotNull() & first_date.eqNullSafe(col("landing_date"))
    if inserted_df is not None:
        inserted_ids_df = inserted_df.select(event_id, lit(True).alias("inserted"))
        deliveries_df = deliveries_df.join(inserted_ids_df, "event_id", "left")
        is_added &= col("inserted")
    valid_count = coalesce_zero(F.sum(when(event_id.isNotNull(), copies)))
    return (
        deliveries_df.withColumn("added", is_added)
        .groupBy("landing_date")
        .agg(
            F.sum(copies).alias("rows_read"),
            valid_count.alias("rows_valid"),
            (F.sum(copies) - valid_count).alias("rows_dropped"),
            (valid_count - count(event_id)).alias("duplicates_removed"),
            count_if("added").alias("rows_added"),
        )
    )


def rejected_rows(landing_df: DataFrame) -> DataFrame:
    """Return the original raw rows that fail `is_valid`, with comma-separated `reasons`."""
    raw_timestamp = col("event_timestamp")
    rejection_rules = {
        f"missing_{column}": col(column).isNull() for column in IDENTITY_COLUMNS
    }
    rejection_rules["bad_event_timestamp"] = (
        raw_timestamp.isNotNull() & parse_utc_timestamp(raw_timestamp).isNull()
    )
    rejection_rules["bad_event_type"] = ~_has_known_type()
    reasons = concat_ws(
        ",", *(when(condition, reason) for reason, condition in rejection_rules.items())
    )
    return landing_df.withColumn("reasons", reasons).filter(col("reasons") != "")
