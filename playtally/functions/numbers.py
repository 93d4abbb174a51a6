"""Exact monetary arithmetic and safe division.

Amounts are stored as doubles but summed as decimals. This makes totals independent of row order,
keeps incremental and full refreshes identical, and represents half cents exactly for rounding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    raise_error,
    try_divide,
    try_mod,
    when,
)

MONEY_TYPE = "decimal(34,6)"
MONEY_SUM_TYPE = "decimal(38,6)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def money(amount: Column | str) -> Column:
    """Cast an amount to decimal. Overflow (1e28 or more) fails the job instead of yielding null."""
    amount = _to_column(amount)
    overflow_error = when(
        amount.isNotNull(), raise_error("An amount is too large to add exactly.")
    )
    return coalesce(amount.try_cast(MONEY_TYPE), overflow_error)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total_usd(amount: Column | str) -> Column:
    """Sum decimal amounts exactly and cast to double; return 0 if there are none."""
    return coalesce_zero(F.sum(amount)).cast("double")


def round_to_double(value: Column | str, scale: int) -> Column:
    """Round a decimal half away from zero and cast to double."""
    return F.round(value, scale).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding; return null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Divide exactly by an integer and round half away from zero; null on division by zero."""
    # Dividing high-precision decimals loses scale, so divide the remainder separately.
    dividend = _to_column(numerator).cast(MONEY_SUM_TYPE)
    remainder = try_mod(dividend, denominator)
    integer_part = try_divide(dividend - remainder, denominator)
    return (integer_part + F.round(try_divide(remainder, denominator), scale)).cast(
        "double"
    )
