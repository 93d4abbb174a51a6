"""The dependency graph (DAG) of the warehouse models."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playtally.models.activity import daily_active_users
from playtally.models.experiments import ab_test_results, experiment_assignments
from playtally.models.levels import level_funnel
from playtally.models.retention import cohort_retention
from playtally.models.revenue import daily_revenue
from playtally.models.sessions import session_facts
from playtally.models.staging import stage_loaded_events
from playtally.models.users import user_dimension
from playtally.runtime import map_concurrently, snapshot

STAGING = "staging"
INTERMEDIATE = "intermediate"
MART = "mart"


@dataclass(frozen=True)
class Model:
    """A node in the DAG. `build` receives the upstream models listed in `needs`, in order."""

    name: str
    layer: str
    build: Callable[..., DataFrame]
    needs: tuple[str, ...]


MODELS = (
    Model("stage_events", STAGING, stage_loaded_events, ("events",)),
    Model("session_facts", INTERMEDIATE, session_facts, ("stage_events",)),
    Model(
        "experiment_assignments",
        INTERMEDIATE,
        experiment_assignments,
        ("stage_events",),
    ),
    Model("daily_active_users", MART, daily_active_users, ("session_facts",)),
    Model("cohort_retention", MART, cohort_retention, ("session_facts",)),
    Model("daily_revenue", MART, daily_revenue, ("stage_events", "daily_active_users")),
    Model("level_funnel", MART, level_funnel, ("stage_events",)),
    Model(
        "ab_test_results",
        MART,
        ab_test_results,
        ("experiment_assignments", "stage_events"),
    ),
    Model("user_dimension", MART, user_dimension, ("session_facts", "stage_events")),
)


def keep_lazy(model: Model, rows: DataFrame) -> DataFrame:
    """Skip materialization, so each consumer computes only the columns it selects."""
    return rows


def snapshot_intermediate(model: Model, rows: DataFrame) -> DataFrame:
    """Materialize intermediate models to avoid recomputing them when reading multiple marts."""
    return snapshot(rows, model.name) if model.layer == INTERMEDIATE else rows


def build_models(
    events: DataFrame, materialize: Callable[[Model, DataFrame], DataFrame] = keep_lazy
) -> dict[str, DataFrame]:
    """Build all models from an event table and return them keyed by name.

    Each model is passed to `materialize`, and downstream models read its result. Models whose
    dependencies are ready are built concurrently.
    """
    built = {"events": events}

    def build_model(model: Model) -> tuple[str, DataFrame]:
        return model.name, materialize(
            model, model.build(*(built[name] for name in model.needs))
        )

    def is_ready(model: Model) -> bool:
        return model.name not in built and all(name in built for name in model.needs)

    while ready := list(filter(is_ready, MODELS)):
        built.update(map_concurrently(events.sparkSession, build_model, ready))
    return {model.name: built[model.name] for model in MODELS}
