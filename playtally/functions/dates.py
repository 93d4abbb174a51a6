"""UTC date arithmetic and strict parsing, independent of session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    translate,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Spark's casts also accept "2026-1-9", whitespace and offsets, so validate the format first.
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    epoch_hours = floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, truncated toward zero."""
    return ((unix_micros(end) - unix_micros(start)) / 1_000_000).cast("bigint")


def parse_date(text: Column) -> Column:
    """Parse a date in the exact format 2026-03-14; return null if invalid."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_utc_timestamp(text: Column) -> Column:
    """A real instant written exactly as 2026-03-14T09:05:00Z; null for any other text."""
    return when(text.rlike(TIME_PATTERN), text.try_cast("timestamp"))


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as the whole-second ISO 8601 string that `parse_utc_timestamp` accepts."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    timestamp_ntz = timestamp_add("SECOND", unix_seconds(timestamp), epoch)
    return format_wall_clock(timestamp_ntz)


def format_wall_clock(timestamp_ntz: Column) -> Column:
    """Format a TIMESTAMP_NTZ, assumed to be UTC, as a whole-second ISO 8601 string."""
    truncated = substring_index(timestamp_ntz.cast("string"), ".", 1)
    return concat(translate(truncated, " ", "T"), lit("Z"))
