"""Column expressions for event types, ordering and revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from playtally.functions.numbers import money
from playtally.schema import AD, PURCHASE

# Device timestamps are not unique, so event_id is always the tiebreaker.
EVENT_ORDER = ("event_timestamp", "event_id")


def is_type(*event_types: str) -> Column:
    """Return a predicate for the given types; enables partition pruning on the event table."""
    return col("event_type").isin(*event_types)


def purchase_amount() -> Column:
    """Return the purchase price as a decimal; null for other event types, even if populated."""
    return when(is_type(PURCHASE), money("price_usd"))


def ad_amount() -> Column:
    """Return the ad revenue as a decimal; null for other event types."""
    return when(is_type(AD), money("revenue_usd"))


def first_event_where(condition: Column, *columns: str) -> Column:
    """Aggregate to a struct of the timestamp, ID and `columns` of the earliest matching event."""
    return F.min(when(condition, struct(*EVENT_ORDER, *columns)))
