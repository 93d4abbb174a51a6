"""Staging model that all other models and reports are built on.

Columns are defined as SQL expressions so the DataFrame and the catalog view share one definition.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from playtally.functions.dates import DATE_PATTERN, SECONDS_PER_DAY
from playtally.schema import EVENT_COLUMNS, IDENTITY_COLUMNS
from playtally.sources.inputs import read_input

_DERIVED_COLUMN_EXPRS = {
    "event_date": (
        f"date_from_unix_date(int(floor(unix_seconds(event_timestamp) / {SECONDS_PER_DAY})))"
    ),
    "install_date": (
        f"if(string(install_date) RLIKE r'{DATE_PATTERN}', try_cast(install_date AS date), NULL)"
    ),
}

# Ingestion already keeps null IDs out of the event table. Skipping that check here lets most
# queries prune the table's three widest columns.
_REQUIRED_AFTER_LOAD = ("event_timestamp",)


def _build_select_exprs(derived_columns: Collection[str]) -> list[str]:
    return [
        f"{_DERIVED_COLUMN_EXPRS[name]} AS {name}" if name in derived_columns else name
        for name in EVENT_COLUMNS
    ]


def _not_null_predicate(columns: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)


def stage_events(
    events: DataFrame, required_columns: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Drop events with a null in any of `required_columns` and select the event schema's columns.

    `event_date` is derived from the event timestamp in UTC, and `install_date` is cast to a date.
    """
    return events.filter(_not_null_predicate(required_columns)).selectExpr(
        *_build_select_exprs(_DERIVED_COLUMN_EXPRS)
    )


def stage_loaded_events(events: DataFrame) -> DataFrame:
    """Apply `stage_events` to the event table, whose IDs are already known to be non-null."""
    return stage_events(events, _REQUIRED_AFTER_LOAD)


def staging_query(event_table: str) -> str:
    """Return the SQL equivalent of `stage_loaded_events` for a view over the given catalog table.

    A stored `event_date` is used as is, so date filters benefit from partition pruning.
    """
    from_clause = (
        f"FROM {event_table} WHERE {_not_null_predicate(_REQUIRED_AFTER_LOAD)}"
    )
    return (
        f"SELECT {', '.join(_build_select_exprs(['install_date']))} {from_clause} AND event_date IS NOT NULL"
        f" UNION ALL SELECT {', '.join(_build_select_exprs(_DERIVED_COLUMN_EXPRS))} {from_clause} AND event_date IS NULL"
    )


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the game events in `data_dir`."""
    return stage_loaded_events(read_input(spark, data_dir, "game_events"))
