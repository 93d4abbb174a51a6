"""Expected purchase prices, based on the current product catalog and exchange rates."""

from collections.abc import Callable
from operator import mul, sub

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when

from playtally.functions.events import is_type
from playtally.functions.numbers import coalesce_zero
from playtally.operators.joins import lookup_join
from playtally.schema import PURCHASE

BASE_CURRENCY = "USD"


def _compute_rounded_price(
    formula: Callable[[Column, Column], Column], left: str, right: str
) -> Column:
    """Apply `formula` to two columns and round half away from zero to two decimal places.

    Operands may have up to four decimal places. The arithmetic is exact when they fit the decimal
    types; larger values fall back to doubles.
    """
    operands = F.col(left), F.col(right)

    def apply_as_decimal(*precisions: int) -> Column:
        return formula(
            *(col.try_cast(f"decimal({p},4)") for col, p in zip(operands, precisions))
        )

    # Spark only keeps a decimal product exact if the operands' combined precision is at most 37.
    candidates = apply_as_decimal(24, 13), apply_as_decimal(19, 18), formula(*operands)
    return coalesce(*(F.round(candidate, 2).cast("double") for candidate in candidates))


def localise_prices(events: DataFrame, currencies: DataFrame) -> DataFrame:
    """Convert each purchase to its country's currency and compare with the reported local price.

    Countries missing from the lookup table default to USD.
    """
    same_currency = F.col("local_currency_code") == F.col("currency_code")
    difference = when(
        same_currency,
        _compute_rounded_price(sub, "price_local_currency", "local_price"),
    )
    return (
        lookup_join(
            events.filter(is_type(PURCHASE)), currencies, ["country_code"], "event_id"
        )
        .fillna({"currency_code": BASE_CURRENCY, "fx_rate": 1.0})
        .withColumn("local_price", _compute_rounded_price(mul, "price_usd", "fx_rate"))
        .select(
            "event_id",
            "currency_code",
            "fx_rate",
            "local_price",
            difference.alias("reported_difference"),
        )
    )


def net_prices(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each purchase's discounted list price and compare with the price paid."""
    list_prices = catalog.select("product_id", "list_price_usd")
    net_price = _compute_rounded_price(
        lambda price, discount: price * (1 - discount), "list_price_usd", "discount"
    )
    return (
        lookup_join(
            events.filter(is_type(PURCHASE)), list_prices, ["product_id"], "event_id"
        )
        .withColumn("discount", coalesce_zero("discount_percentage"))
        .withColumn("net_price_usd", net_price)
        .select(
            "event_id",
            "product_id",
            F.col("list_price_usd").isNotNull().alias("in_catalog"),
            "list_price_usd",
            "net_price_usd",
            _compute_rounded_price(sub, "price_usd", "net_price_usd").alias(
                "paid_difference_usd"
            ),
        )
    )
