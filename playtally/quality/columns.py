"""Generic column-level data quality tests."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return df.filter(col(column).isNull())


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return the rows where `column` is not in `values`. Nulls pass the test."""
    return df.filter(~col(column).isin(*values))


def unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values, cast to string, with their `occurrences`."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(col(column).cast("string").alias("value"))
        .agg(F.count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
        .select(lit(column).alias("column_name"), "value", "occurrences")
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count `not_null` violations per column in a single scan."""
    count_structs = [
        struct(
            lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            count_if(col(column).isNull()).alias("null_rows"),
        )
        for column in columns
    ]
    return df.agg(array(*count_structs).alias("counts")).select(inline("counts"))


def _unaccepted_value_columns(
    accepted_by_column: Mapping[str, Sequence],
) -> list[Column]:
    """Build one expression per column that yields unaccepted values as strings, otherwise null."""
    return [
        when(~col(column).isin(*values), col(column).cast("string")).alias(column)
        for column, values in accepted_by_column.items()
    ]


def unaccepted_counts(
    df: DataFrame, accepted_by_column: Mapping[str, Sequence]
) -> DataFrame:
    """Count `accepted_values` violations per column and value in a single scan."""
    return (
        df.select(*_unaccepted_value_columns(accepted_by_column))
        .dropna(how="all")
        .unpivot([], list(accepted_by_column), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("occurrences"))
    )


def count_violations(
    df: DataFrame,
    required_columns: Sequence[str],
    accepted_by_column: Mapping[str, Sequence],
) -> dict[tuple[str, str], int]:
    """Count nulls and distinct unaccepted values in a single scan, keyed by (column, test)."""
    agg_exprs = {
        (column, "not_null"): F.sum(f"_nulls_{column}") for column in required_columns
    }
    agg_exprs |= {
        (column, "accepted_values"): count_distinct(column)
        for column in accepted_by_column
    }
    if not agg_exprs:
        return {}
    null_count_exprs = [
        count_if(col(column).isNull()).alias(f"_nulls_{column}")
        for column in required_columns
    ]
    grouped_df = df.groupBy(*_unaccepted_value_columns(accepted_by_column)).agg(
        F.count("*"), *null_count_exprs
    )
    return {
        test_key: count or 0
        for test_key, count in zip(
            agg_exprs, grouped_df.agg(*agg_exprs.values()).first()
        )
    }
