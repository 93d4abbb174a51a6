"""Uplift modelling: estimate the treatment effect on each player's purchase probability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_diff,
    lit,
    pmod,
    when,
    xxhash64,
)

from playtally.analytics.experiments import exclusive_variant
from playtally.functions.events import first_event_where, is_type
from playtally.learning.features import HORIZON_DAYS, one_hot
from playtally.learning.linear import PROBABILITY, LinearModel, fit_linear
from playtally.operators.calendar import latest_day
from playtally.runtime import map_concurrently, snapshot
from playtally.schema import CONTROL, PLATFORMS, PURCHASE, SEGMENTS, TREATMENT
from playtally.sources.table import write_table

NUM_FOLDS = 2
# Minimum increase in purchase probability required to recommend the treatment.
MIN_UPLIFT = 0.02


def _get_pretreatment_players(events: DataFrame) -> DataFrame:
    """Return one row per user, with pre-treatment covariates taken from their first event."""
    first_event = first_event_where(
        lit(True), "segment_id", "platform", "is_payer", "player_level"
    )
    first_day = F.min("event_date")
    first_purchase_day = F.min(when(is_type(PURCHASE), col("event_date")))
    converted_in_horizon = date_diff(first_purchase_day, first_day) < HORIZON_DAYS
    return (
        events.groupBy("user_id")
        .agg(
            exclusive_variant().alias("ab_test_group"),
            first_event.alias("first"),
            first_day.alias("first_day"),
            F.max("event_date").alias("last_day"),
            coalesce(converted_in_horizon, lit(False)).alias("converted"),
        )
        .select("*", "first.*", pmod(xxhash64("user_id"), lit(NUM_FOLDS)).alias("fold"))
        .drop("first", "event_id", "event_timestamp")
    )


def _build_features(treated: Column) -> dict[str, Column]:
    """Build the player covariates, the treatment indicator and their interaction terms."""
    covariates = {
        **one_hot("segment_id", SEGMENTS),
        **one_hot("platform", PLATFORMS),
        "payer": col("is_payer"),
        "experienced": col("player_level") > 1,
    }
    interactions = {
        f"treated_{name}": treated & column for name, column in covariates.items()
    }
    return {**covariates, "treated": treated, **interactions}


def evaluate_uplift(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed uplift, grouped by whether treatment is recommended."""

    def conversion_rate(variant: str) -> Column:
        return avg(when(col("ab_test_group") == variant, col("converted").cast("int")))

    return (
        scored.dropna(subset=["ab_test_group", "converted"])
        .groupBy("should_treat")
        .agg(
            count("*").alias("users"),
            avg("uplift").alias("predicted_uplift"),
            (conversion_rate(TREATMENT) - conversion_rate(CONTROL)).alias(
                "observed_uplift"
            ),
        )
    )


def treatment_uplift(
    events: DataFrame, out_dir: str, min_uplift: float = MIN_UPLIFT
) -> DataFrame:
    """Predict conversion in each user's first two weeks under both control and treatment.

    Trains on users who were in exactly one variant and have a complete two-week window; other users
    have a null `converted` or `ab_test_group`. Writes the `scores` and `quality` tables to
    `out_dir`. Predictions are out-of-fold, so `quality` reports held-out performance.
    """
    players = snapshot(_get_pretreatment_players(events), "players")
    observed_days = date_diff(lit(latest_day(players, "last_day")), "first_day") + 1
    players = players.withColumn(
        "converted", when(observed_days >= HORIZON_DAYS, col("converted"))
    )
    examples = players.dropna(subset=["ab_test_group", "converted"])
    observed_features = _build_features(col("ab_test_group") == TREATMENT)

    def fit_excluding_fold(fold: int) -> LinearModel:
        training_data = examples.filter(col("fold") != fold)
        return fit_linear(
            training_data, observed_features, col("converted"), PROBABILITY
        )

    models = map_concurrently(events.sparkSession, fit_excluding_fold, range(NUM_FOLDS))

    def predict_proba(treated: bool) -> Column:
        features = _build_features(lit(treated))
        return F.round(
            array(*(model.predict(features) for model in models))[col("fold")], 6
        )

    uplift = F.round(col("treatment_probability") - col("control_probability"), 6)
    scored = players.withColumns(
        {
            "control_probability": predict_proba(False),
            "treatment_probability": predict_proba(True),
        }
    ).select(
        "user_id",
        "segment_id",
        "ab_test_group",
        "converted",
        "control_probability",
        "treatment_probability",
        uplift.alias("uplift"),
        (uplift >= min_uplift).alias("should_treat"),
    )
    scored = write_table(scored, "scores", out_dir)
    write_table(evaluate_uplift(scored), "quality", out_dir)
    return scored
