"""Gap filling and window helpers for daily and weekly time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.types import NumericType


def latest_day(df: DataFrame, date_col: Column | str) -> date:
    """Return the maximum date, falling back to today so that jobs can run on empty input."""
    return df.agg(F.max(date_col)).first()[0] or date.today()


def date_ordered_window(date_col: str) -> WindowSpec:
    """Return an unpartitioned window ordered by date.

    It runs in a single task, so use it only after aggregating to a few rows per day, when its
    size is bounded by the date range rather than the data volume.
    """
    return Window.orderBy(date_col)


def full_series_window() -> WindowSpec:
    """Return an unpartitioned, unordered window. See the size caveat on `date_ordered_window`."""
    return Window.partitionBy()


def fill_date_gaps(
    df: DataFrame, date_col: str, by: Sequence[str] = (), step_days: int = 1
) -> DataFrame:
    """Fill in each `by` group's missing dates between the overall minimum and maximum date.

    `df` must have at most one row per date and group. Added rows have 0 in numeric columns and
    null in all others.
    """
    group_window = Window.partitionBy(*by).orderBy(date_col)
    range_start = when(
        lag(date_col).over(group_window).isNull(),
        F.min(date_col).over(full_series_window()),
    )
    range_end = date_sub(lead(date_col).over(group_window), step_days)
    date_range = sequence(
        unix_date(coalesce(range_start, date_col)),
        unix_date(coalesce(range_end, F.max(date_col).over(full_series_window()))),
        lit(step_days),
    )
    is_original_row = col("_day") == unix_date(date_col)
    measures = {
        field.name: when(is_original_row, col(field.name)).otherwise(
            0 if isinstance(field.dataType, NumericType) else None
        )
        for field in df.schema
        if field.name not in (date_col, *by)
    }
    return (
        df.withColumn("_covered", date_range)
        .withColumn("_day", explode("_covered"))
        .withColumns({**measures, date_col: date_from_unix_date("_day")})
        .select(*df.columns)
    )
