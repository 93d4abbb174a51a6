"""Queries that train and apply each model on the tables in a data directory.

Models, scores and quality reports are written to `out_dir`, which defaults to a new work directory.
"""

from pyspark.sql import DataFrame, SparkSession

from playtally.learning import (
    anomalies,
    clusters,
    difficulty,
    forecasts,
    recommendations,
    uplift,
)
from playtally.models.staging import read_staged
from playtally.runtime import snapshot, new_work_path
from playtally.sources.inputs import read_input
from playtally.sources.table import write_table


def churn_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each recently active player's churn probability for the last two weeks of data."""
    out_dir = out_dir or new_work_path(spark, "churn")
    return forecasts.backtest(forecasts.CHURN, read_staged(spark, data_dir), out_dir)


def payer_propensity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each recently active player's purchase probability for the last two weeks of data."""
    out_dir = out_dir or new_work_path(spark, "propensity")
    return forecasts.backtest(forecasts.PURCHASE, read_staged(spark, data_dir), out_dir)


def spend_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each recently active player's spend for the last two weeks of data."""
    out_dir = out_dir or new_work_path(spark, "spend")
    return forecasts.backtest(forecasts.SPEND, read_staged(spark, data_dir), out_dir)


def player_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each user's behavioural features and assigned cluster."""
    behaviour = snapshot(
        clusters.player_behaviour(read_staged(spark, data_dir)), "behaviour"
    )
    model = write_table(clusters.fit_clusters(behaviour), "cluster_model", out_dir)
    return clusters.assign_clusters(behaviour, model)


def level_difficulty_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the attempts required per level, adjusted for player skill."""
    return difficulty.level_difficulty_rating(read_staged(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend five products that each buyer has not yet purchased."""
    catalog = read_input(spark, data_dir, "product_catalog")
    out_dir = out_dir or new_work_path(spark, "recommendations")
    return recommendations.backtest(read_staged(spark, data_dir), catalog, out_dir)


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's anomaly score and report what makes it anomalous."""
    return anomalies.session_anomaly_scores(read_staged(spark, data_dir))


def treatment_uplift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the treatment effect on each player's purchase probability."""
    out_dir = out_dir or new_work_path(spark, "uplift")
    return uplift.treatment_uplift(read_staged(spark, data_dir), out_dir)
