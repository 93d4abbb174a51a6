"""Helpers for building and searching small array literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call (`lit` makes one call per element)."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def count_at_most(boundaries: Column, max_length: int, value: Column) -> Column:
    """Count the elements <= `value` in the ascending array `boundaries` using binary search.

    `max_length` is an upper bound on the array's length. Returns 0 for a null value.
    """
    strides = [1 << bit for bit in reversed(range(max_length.bit_length()))]
    return aggregate(
        array_literal(strides, "int"),
        lit(0),
        lambda acc, stride: when(
            get(boundaries, acc + stride - 1) <= value, acc + stride
        ).otherwise(acc),
    )
