"""Entry points that build a single model from the tables in a data directory.

Each mart overwrites `out_dir/NAME` and is then read back and returned. If `out_dir` is omitted,
the mart is written to a new work directory.
"""

from pyspark.sql import DataFrame, SparkSession

from playtally.models import (
    activity,
    experiments,
    levels,
    retention,
    revenue,
    sessions,
    staging,
    users,
)
from playtally.models.staging import read_staged
from playtally.sources.inputs import read_input
from playtally.sources.table import write_table


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events used by the models, with their UTC date and a parsed install date."""
    return staging.stage_events(read_input(spark, data_dir, "game_events"))


def session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play sessions with their duration, activity counts and revenue."""
    return sessions.session_facts(read_staged(spark, data_dir))


def experiment_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's variant assignments, flagging users seen in multiple variants."""
    return experiments.experiment_assignments(read_staged(spark, data_dir))


def user_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's install date, source and campaign."""
    return users.user_installs(read_staged(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall retention across all cohorts."""
    return retention.retention_curve(session_facts(spark, data_dir))


def daily_active_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish active users, sessions, payers and revenue per day and country."""
    mart = activity.daily_active_users(session_facts(spark, data_dir))
    return write_table(mart, "daily_active_users", out_dir)


def cohort_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish weekly cohort retention."""
    mart = retention.cohort_retention(session_facts(spark, data_dir))
    return write_table(mart, "cohort_retention", out_dir)


def daily_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish daily revenue, ARPPU and ARPU."""
    events = read_staged(spark, data_dir)
    active_users = activity.daily_active_users(sessions.session_facts(events))
    return write_table(
        revenue.daily_revenue(events, active_users), "daily_revenue", out_dir
    )


def level_funnel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish completions, average attempts and time, and booster purchases per level."""
    return write_table(
        levels.level_funnel(read_staged(spark, data_dir)), "level_funnel", out_dir
    )


def ab_test_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish conversion and revenue per variant."""
    events = read_staged(spark, data_dir)
    mart = experiments.ab_test_results(
        experiments.experiment_assignments(events), events
    )
    return write_table(mart, "ab_test_results", out_dir)


def user_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish player profiles."""
    events = read_staged(spark, data_dir)
    mart = users.user_dimension(sessions.session_facts(events), events)
    return write_table(mart, "user_dimension", out_dir)
