"""Column test declarations for each model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from playtally.models.retention import RETENTION_DAYS
from playtally.schema import EVENT_TYPES, PLATFORMS, SEGMENTS, VARIANTS


@dataclass(frozen=True)
class ColumnTests:
    """Column tests for a model. Each listed column defines one test."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence] = field(default_factory=dict)


COLUMN_TESTS = {
    "stage_events": ColumnTests(
        not_null=(
            "event_id",
            "event_type",
            "user_id",
            "session_id",
            "event_timestamp",
            "segment_id",
            "ab_test_group",
            "country_code",
        ),
        unique=("event_id",),
        accepted_values={
            "event_type": EVENT_TYPES,
            "segment_id": SEGMENTS,
            "ab_test_group": VARIANTS,
            "platform": PLATFORMS,
        },
    ),
    "session_facts": ColumnTests(
        not_null=("session_id", "user_id", "event_date", "session_duration_seconds"),
        unique=("session_id",),
    ),
    "experiment_assignments": ColumnTests(
        not_null=("user_id", "ab_test_group", "has_leakage"),
        accepted_values={"ab_test_group": VARIANTS},
    ),
    "daily_active_users": ColumnTests(not_null=("date", "country_code", "dau")),
    "cohort_retention": ColumnTests(
        not_null=("cohort_week", "days_since_install", "retention_rate_pct"),
        accepted_values={"days_since_install": RETENTION_DAYS},
    ),
    "daily_revenue": ColumnTests(not_null=("date", "total_revenue_usd")),
    "level_funnel": ColumnTests(not_null=("level_number",), unique=("level_number",)),
    "ab_test_results": ColumnTests(
        not_null=("ab_test_group",),
        unique=("ab_test_group",),
        accepted_values={"ab_test_group": VARIANTS},
    ),
    "user_dimension": ColumnTests(not_null=("user_id",), unique=("user_id",)),
}
