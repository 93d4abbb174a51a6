"""Helpers to create and union DataFrames without starting a Python worker."""

from collections.abc import Iterable, Mapping
from dataclasses import asdict, fields
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from playtally.functions.arrays import array_literal
from playtally.schema import to_ddl

_SQL_TYPES = {
    bool: "boolean",
    int: "bigint",
    float: "double",
    str: "string",
    date: "date",
}


def literal_frame(
    spark: SparkSession, records: Iterable[Mapping], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a small number of records, such as a run report."""
    rows = array_literal(list(records), f"struct<{to_ddl(columns)}>")
    return spark.range(0, 1, 1, 1).select(inline(rows))


def empty_frame(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return literal_frame(spark, [], columns).limit(0)


def report_columns(report_class: type) -> dict[str, str]:
    """Map a dataclass's field names to Spark SQL types."""
    return {field.name: _SQL_TYPES[field.type] for field in fields(report_class)}


def report_frame(
    spark: SparkSession, report_class: type, reports: Iterable
) -> DataFrame:
    """Create a DataFrame from a small number of dataclass instances."""
    return literal_frame(spark, map(asdict, reports), report_columns(report_class))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
