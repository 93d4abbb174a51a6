"""Standalone entry points that run each report on the tables in a data directory.

Reports that persist a table write it under `out_dir`, which defaults to a new work directory.
"""

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import (
    accounts,
    engagement,
    estimates,
    experiments,
    gameplay,
    journeys,
    monetization,
)
from playtally.models.sessions import session_facts
from playtally.models.staging import read_staged
from playtally.runtime import new_work_path
from playtally.sources.inputs import read_input
from playtally.sources.table import write_table


def operations_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report DAU and its trend, revenue, paid-user ratio and session volume."""
    return engagement.operations_dashboard(session_facts(read_staged(spark, data_dir)))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, weekly and monthly active users and stickiness."""
    return engagement.rolling_active_users(read_staged(spark, data_dir))


def weekly_player_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and churned players per week."""
    return engagement.weekly_player_flow(read_staged(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per day."""
    return engagement.peak_concurrency(read_staged(spark, data_dir))


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits by inactivity gap."""
    return journeys.gap_sessions(read_staged(spark, data_dir))


def purchase_ad_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the last completed ad in the attribution window."""
    return journeys.purchase_ad_attribution(read_staged(spark, data_dir))


def session_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each funnel step: start, level complete, ad and purchase."""
    return journeys.session_purchase_funnel(read_staged(spark, data_dir))


def first_time_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time and returning payers per day."""
    return monetization.first_time_payers(read_staged(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per user by weekly cohort."""
    return monetization.cohort_lifetime_value(read_staged(spark, data_dir))


def acquisition_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users, retention and revenue by acquisition source and campaign."""
    return monetization.acquisition_performance(read_staged(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by week, country and product category, with all subtotals."""
    return monetization.revenue_rollup(read_staged(spark, data_dir))


def ad_monetization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ad reach, completion rate and revenue."""
    return monetization.ad_monetization(read_staged(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten spenders in each country."""
    return monetization.top_spenders(read_staged(spark, data_dir))


def level_drop_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players who reach and drop off at each level."""
    return gameplay.level_drop_off(read_staged(spark, data_dir))


def powerup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report power-up usage, coin spend and win rate."""
    return gameplay.powerup_outcomes(read_staged(spark, data_dir))


def booster_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report booster usage in completed levels by difficulty."""
    return gameplay.booster_usage(read_staged(spark, data_dir))


def ab_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the treatment's conversion lift and statistical significance."""
    return experiments.ab_conversion_lift(read_staged(spark, data_dir))


def ab_segment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare A/B variants within each segment."""
    return experiments.ab_segment_results(read_staged(spark, data_dir))


def ab_revenue_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for each variant's revenue per user."""
    return experiments.ab_revenue_bootstrap(read_staged(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share sessions or receipts."""
    return accounts.linked_accounts(read_staged(spark, data_dir))


def approx_session_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session duration percentiles by platform and segment."""
    return estimates.approx_session_percentiles(
        session_facts(read_staged(spark, data_dir))
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IDs that account for at least 1% of events."""
    return estimates.approx_heavy_keys(read_input(spark, data_dir, "game_events"))


def approx_active_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a sketch per day and country, and estimate active users from the sketches alone."""
    out_dir = out_dir or new_work_path(spark, "summaries")
    table = estimates.summary_table(spark, f"{out_dir}/daily_user_summaries")
    estimates.store_daily_summaries(read_staged(spark, data_dir), table)
    return estimates.approx_active_users(table.read())


def user_attribute_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each user's attributes."""
    history = journeys.user_attribute_history(read_staged(spark, data_dir))
    return write_table(history, "user_attribute_history", out_dir)
