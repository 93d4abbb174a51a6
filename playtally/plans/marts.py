"""Rebuild the warehouse from the event table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from playtally.functions.numbers import coalesce_zero
from playtally.models.graph import MODELS, STAGING, Model, build_models
from playtally.models.staging import staging_query
from playtally.operators.frames import union_all
from playtally.runtime import map_concurrently
from playtally.sources.table import Table
from playtally.sources.warehouse import TableDraft, Warehouse

CONTROL_COLUMNS = {
    "daily_active_users": "dau",
    "cohort_retention": "retained_users",
    "daily_revenue": "transaction_count",
    "level_funnel": "total_attempts",
    "ab_test_results": "total_users",
    "user_dimension": "total_sessions",
}


def write_model_drafts(event_table: str, warehouse: Warehouse) -> list[TableDraft]:
    """Write all non-staging models in dependency order, as drafts not yet visible to readers."""
    drafts = []

    def write_draft(model: Model, df: DataFrame) -> DataFrame:
        if model.layer == STAGING:
            return df
        drafts.append(draft := warehouse.draft(model.name, df))
        return draft.read()

    build_models(warehouse.spark.table(event_table), write_draft)
    return drafts


def build_marts(events: Table | str, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Refresh all models in dependency order, and return them as read back from the catalog.

    `events` is either a catalog table name or a `Table`, which is registered in the warehouse as
    `game_events`. Staging remains a view, so predicate pushdown and column pruning reach the event
    table. Intermediate models are materialized like the marts, so events are aggregated only once.
    No table is published until all are written, and each table is swapped atomically. Rerunning
    after an interruption brings all tables up to date.
    """
    warehouse.create()
    source = (
        events if isinstance(events, str) else warehouse.register("game_events", events)
    )
    map_concurrently(
        warehouse.spark, warehouse.publish, write_model_drafts(source, warehouse)
    )
    for model in MODELS:
        if model.layer == STAGING:
            warehouse.publish_view(model.name, staging_query(source))
    return {model.name: warehouse.read(model.name) for model in MODELS}


def read_models(events: Table, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the models from the latest build, whether or not they are registered in the catalog."""

    def read_model(model: Model) -> DataFrame:
        if model.layer == STAGING:
            return model.build(events.read())
        return warehouse.table(model.name).read()

    return {model.name: read_model(model) for model in MODELS}


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control column sum for each currently published mart."""
    return union_all(
        warehouse.read(name).select(
            lit(name).alias("model"),
            count("*").alias("row_count"),
            coalesce_zero(F.sum(column)).alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )


def model_row_counts(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the layer and row count of each model."""
    return union_all(
        models[model.name].select(
            lit(model.name).alias("model"),
            lit(model.layer).alias("layer"),
            count("*").alias("row_count"),
        )
        for model in MODELS
    )
