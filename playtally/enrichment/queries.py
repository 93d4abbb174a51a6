"""Standalone enrichment and audit queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.enrichment import audits, prices, sequences
from playtally.models.staging import read_staged
from playtally.sources.inputs import read_input


def localise_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert purchases to local currency at the current exchange rate."""
    currencies = read_input(spark, data_dir, "country_currencies")
    return prices.localise_prices(read_staged(spark, data_dir), currencies)


def net_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net purchase prices from catalog list prices and discounts."""
    catalog = read_input(spark, data_dir, "product_catalog")
    return prices.net_prices(read_staged(spark, data_dir), catalog)


def session_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's session starts and compute the days between them."""
    return sequences.session_sequence(read_staged(spark, data_dir))


def purchase_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's purchases and compute cumulative spend."""
    return sequences.purchase_sequence(read_staged(spark, data_dir))


def level_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported level IDs that do not match their level number."""
    return audits.level_id_audit(read_staged(spark, data_dir))


def balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events with an inconsistent coin balance."""
    return audits.balance_audit(read_staged(spark, data_dir))


def inventory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events with an inconsistent power-up inventory."""
    return audits.inventory_audit(read_staged(spark, data_dir))
