"""Schema enforcement that casts any source schema to a target without failing on invalid values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from playtally.functions.dates import (
    format_utc_timestamp,
    format_wall_clock,
    parse_utc_timestamp,
)

_NESTED_TYPES = ("array", "map", "struct")


def _cast_column(name: str, source_type: str | None, target_type: str) -> Column | str:
    if source_type == target_type:
        return name
    match source_type, target_type:
        case "string", "timestamp":
            return parse_utc_timestamp(col(name)).alias(name)
        case "timestamp", "string":
            return format_utc_timestamp(col(name)).alias(name)
        case "timestamp_ntz", "string":
            return format_wall_clock(col(name)).alias(name)
        case "string", "int":
            source_expr = f"try_cast(`{name}` AS double)"
        case "float", "double":
            # Cast via string so that 4.99 does not become 4.989999771.
            source_expr = f"cast(`{name}` AS string)"
        case None, _:
            source_expr = "NULL"
        case _ if source_type.startswith(_NESTED_TYPES) != target_type.startswith(
            _NESTED_TYPES
        ):
            # Writers store an all-null array column as an integer column.
            source_expr = "NULL"
        case _:
            source_expr = f"`{name}`"
    return expr(f"try_cast({source_expr} AS {target_type}) AS `{name}`")


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the given columns in a single projection.

    Missing columns are filled with null and extra columns are dropped. Integer casts truncate
    toward zero, timestamps are parsed strictly, and values that cannot be cast become null.
    """
    source_types = dict(df.dtypes)
    if list(source_types.items()) == list(columns.items()):
        return df
    return df.select(
        *(
            _cast_column(name, source_types.get(name), dtype)
            for name, dtype in columns.items()
        )
    )
