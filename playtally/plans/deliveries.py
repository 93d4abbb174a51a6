"""Exactly-once delivery of stored events to downstream consumers."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from playtally.operators.frames import empty_frame
from playtally.schema import EVENT_COLUMNS
from playtally.sources.feed import read_new_rows
from playtally.sources.table import EVENT_COMPRESSION, Table
from playtally.sources.totals import batch_name, last_batch


def consumer_table(spark: SparkSession, path: str) -> Table:
    """Return the table of full event records delivered to a consumer, partitioned by poll."""
    columns = EVENT_COLUMNS | {"poll": "int"}
    return Table(spark, path, columns, ["poll"], bulk_compression=EVENT_COMPRESSION)


def deliver(events: Table, consumer: Table) -> int:
    """Write the events not yet delivered to the consumer and return the poll number.

    The partition and the consumer's checkpoint are committed together. Loads and rewrites between
    polls never duplicate or skip an event, and each consumer tracks its progress independently.
    """
    poll_number = last_batch(consumer) + 1
    increment = read_new_rows(events, consumer)
    new_events = (
        increment.rows if increment else empty_frame(events.spark, EVENT_COLUMNS)
    )
    staged_write = consumer.stage(
        new_events.withColumn("poll", lit(poll_number)), arranged=True
    )
    staged_write.log(batch_name(poll_number), []).receipts(
        increment and increment.receipts
    ).replace_partitions()
    return poll_number
