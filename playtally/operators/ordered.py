"""Skew-tolerant window calculations over ordered groups.

A standard window sorts each group in a single task. Here, skewed groups are split into contiguous
slices that are windowed independently. Cross-slice state, such as the sum of preceding slices,
comes from a summary with one row per slice. Results match those of a standard window, and the plan
falls back to one when no group is skewed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from playtally.operators.joins import fits_broadcast, join_null_safe
from playtally.operators.skew import find_skewed_groups
from playtally.runtime import snapshot

_SLICE_COLUMN = "_slice"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowCalculation:
    """A window function decomposed into within-slice and cross-slice steps."""

    # Computes the partial result within the row's own slice.
    within: Callable[[WindowSpec], Column]
    # Aggregates a slice to a single value, given each row's sort key.
    summary: Callable[[Column], Column]
    # Computes the other slices' contribution, given the summary column and a window over slices.
    across: Callable[[str, WindowSpec], Column]
    # Merges `within` and `across` into the result for the whole group.
    combine: Callable[[Column, Column], Column]
    # Extracts the final value from any intermediate wrapper.
    unwrap: Callable[[Column], Column] = lambda result: result


def _add_null_safe(own: Column, others: Column) -> Column:
    return coalesce(own + others, own, others)


def running_sum(value: Column) -> WindowCalculation:
    """Compute the cumulative sum up to and including the current row."""
    return WindowCalculation(
        within=lambda rows: F.sum(value).over(rows.rowsBetween(_FIRST, 0)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary_col, window: F.sum(summary_col).over(
            window.rowsBetween(_FIRST, -1)
        ),
        combine=_add_null_safe,
    )


def row_number() -> WindowCalculation:
    """Compute the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def preceding_max(value: Column) -> WindowCalculation:
    """Compute the maximum over all preceding rows, or null for a group's first row."""
    return WindowCalculation(
        within=lambda rows: F.max(value).over(rows.rowsBetween(_FIRST, -1)),
        summary=lambda sort_key: F.max(value),
        across=lambda summary_col, window: F.max(summary_col).over(
            window.rowsBetween(_FIRST, -1)
        ),
        combine=greatest,
    )


def last_non_null(value: Column) -> WindowCalculation:
    """Get the last non-null value up to the current row, for as-of lookups and forward fills."""
    return WindowCalculation(
        within=lambda rows: last(value, True).over(rows.rowsBetween(_FIRST, 0)),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda summary_col, window: last(summary_col, True).over(
            window.rowsBetween(_FIRST, -1)
        ),
        combine=coalesce,
    )


def _offset_calculation(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> WindowCalculation:
    # Wrap the value in a struct to distinguish a null in the adjacent row from a missing row.
    wrapped = struct(value.alias("value"))
    return WindowCalculation(
        within=lambda rows: offset_fn(wrapped).over(rows),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        across=lambda summary_col, window: offset_fn(summary_col).over(window),
        combine=coalesce,
        unwrap=lambda result: result["value"],
    )


def lag(value: Column) -> WindowCalculation:
    """Get the previous row's value, or null for a group's first row."""
    return _offset_calculation(value, F.lag, max_by)


def lead(value: Column) -> WindowCalculation:
    """Get the next row's value, or null for a group's last row."""
    return _offset_calculation(value, F.lead, min_by)


def group_aggregate(
    agg_fn: Callable[[Column | str], Column], value: Column
) -> WindowCalculation:
    """Apply `F.sum`, `F.min` or `F.max` to the value over the row's entire group."""
    return WindowCalculation(
        within=lambda rows: agg_fn(value).over(rows.rowsBetween(_FIRST, _LAST)),
        summary=lambda sort_key: agg_fn(value),
        across=lambda summary_col, window: agg_fn(summary_col).over(
            window.rowsBetween(_FIRST, _LAST)
        ),
        combine=lambda own, group_result: coalesce(group_result, own),
    )


class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order_by` (ascending, nulls first).

    The constructor counts and samples `rows` to choose slice boundaries. `calculate` accepts that
    DataFrame or any derived from it, so consecutive calculations share a single shuffle.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self.keys = list(keys)
        self.order_by = list(order_by)
        self.large = find_skewed_groups(rows, keys, order_by)

    def calculate(
        self, rows: DataFrame, **calculations: WindowCalculation
    ) -> DataFrame:
        """Add one column per named calculation. Helper columns are prefixed with an underscore."""
        if self.large is None:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order_by)
            return rows.withColumns(
                {
                    name: calc.unwrap(calc.within(group_window))
                    for name, calc in calculations.items()
                }
            )

        if _SLICE_COLUMN not in rows.columns:
            rows = rows.withColumn(_SLICE_COLUMN, self.large.slice_number)
        across_aliases = {name: f"_across_{name}" for name in calculations}
        sort_key = struct(*self.order_by)
        across_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        across_df = (
            rows.filter(self.large.contains)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *(
                    calc.summary(sort_key).alias(name)
                    for name, calc in calculations.items()
                )
            )
            .select(
                *self.keys,
                _SLICE_COLUMN,
                *(
                    calc.across(name, across_window).alias(across_aliases[name])
                    for name, calc in calculations.items()
                ),
            )
        )
        within_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *self.order_by
        )
        within_df = rows.withColumns(
            {name: calc.within(within_window) for name, calc in calculations.items()}
        )
        # Check the size before broadcasting: slices are few, but summaries may hold long strings.
        across_df = snapshot(across_df, "slices")
        across_df = broadcast(across_df) if fits_broadcast(across_df) else across_df
        return (
            join_null_safe(within_df, across_df, [*self.keys, _SLICE_COLUMN], "left")
            .withColumns(
                {
                    name: calc.unwrap(
                        calc.combine(col(name), col(across_aliases[name]))
                    )
                    for name, calc in calculations.items()
                }
            )
            .drop(*across_aliases.values())
        )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **calculations: WindowCalculation,
) -> DataFrame:
    """Add one column per named calculation, partitioned by `keys` and ordered by `order_by`."""
    return (
        OrderedGroups(rows, keys, order_by)
        .calculate(rows, **calculations)
        .drop(_SLICE_COLUMN)
    )
