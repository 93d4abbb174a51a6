"""Entry points for running each data quality test and monitor against a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playtally.models.graph import build_models, snapshot_intermediate
from playtally.models.sessions import PLAYER_SESSION_KEYS, session_facts
from playtally.models.staging import read_staged
from playtally.quality import consistency, delivery, rules, suite, volume
from playtally.sources.inputs import read_input

log = logging.getLogger(__name__)


def _build_input_models(spark: SparkSession, data_dir: str) -> suite.Models:
    return build_models(
        read_input(spark, data_dir, "game_events"), snapshot_intermediate
    )


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every declared test. See `suite.summarize_suite` for overall status."""
    currencies = read_input(spark, data_dir, "country_currencies")
    results_df = suite.run_suite(_build_input_models(spark, data_dir), currencies)
    log.info("All data tests passed: %s", suite.summarize_suite(results_df).passed)
    return results_df


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required model column."""
    return suite.count_missing_values(_build_input_models(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values in model columns declared unique."""
    return suite.find_duplicate_values(
        build_models(read_input(spark, data_dir, "game_events"))
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values outside each model column's accepted set."""
    return suite.find_unaccepted_values(
        build_models(read_input(spark, data_dir, "game_events"))
    )


def check_purchase_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose local price is zero or negative."""
    return rules.check_purchase_prices(read_staged(spark, data_dir))


def check_currency_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose currency does not match their country."""
    currencies = read_input(spark, data_dir, "country_currencies")
    return rules.check_currency_country(read_staged(spark, data_dir), currencies)


def check_ad_reward_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rewarded ads after which the player's coin balance decreased."""
    return rules.check_ad_reward_balance(read_staged(spark, data_dir))


def check_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions longer than 24 hours."""
    events = read_staged(spark, data_dir)
    return rules.check_session_length(session_facts(events, PLAYER_SESSION_KEYS))


def check_first_purchase_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose first-purchase flag is inconsistent with the purchase order."""
    return rules.check_first_purchase_flag(read_staged(spark, data_dir))


def check_session_before_install(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that started before the user's install date."""
    events = read_staged(spark, data_dir)
    return rules.check_session_before_install(
        session_facts(events, PLAYER_SESSION_KEYS), events
    )


def partition_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dates have a landing partition and summarize its contents."""
    return volume.partition_readiness(read_input(spark, data_dir, "landing_objects"))


def volume_drop_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare landing partition sizes day over day. Alerts are logged, never raised."""
    daily_volume_df = volume.volume_drop_bytes(
        read_input(spark, data_dir, "landing_objects")
    )
    alerts_df = daily_volume_df.filter(col("status") == volume.ALERT)
    alert_count, latest_alert_date = alerts_df.agg(
        count("*"), F.max("landing_date")
    ).first()
    if alert_count:
        log.warning(
            "Landing volume fell sharply on %d days, most recently on %s.",
            alert_count,
            latest_alert_date,
        )
    return daily_volume_df.drop("file_count")


def volume_drop_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event counts per type day over day."""
    return volume.volume_drop_rows(read_staged(spark, data_dir))


def verify_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and date coverage per event type."""
    return delivery.verify_event_table(read_input(spark, data_dir, "game_events"))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion lag per event date."""
    return delivery.arrival_lag_profile(read_staged(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events that were delivered more than once."""
    return delivery.redelivery_report(
        read_input(spark, data_dir, "landing_events"),
        read_input(spark, data_dir, "game_events"),
    )


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that the marts count more than once."""
    return delivery.repeated_transactions(read_staged(spark, data_dir))


def column_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null rate of each event table column per event type."""
    return consistency.column_fill_rates(read_input(spark, data_dir, "game_events"))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily revenue between the revenue mart and the daily active users mart."""
    return consistency.revenue_reconciliation(read_staged(spark, data_dir))
