"""Two-week forecasts of player churn, purchase propensity and spend."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expm1, greatest, lit, log1p, var_pop

from playtally.learning.features import (
    HORIZON_DAYS,
    aggregate_player_days,
    player_features,
    build_player_snapshots,
)
from playtally.learning.linear import AMOUNT, PROBABILITY, LinearModel, fit_linear
from playtally.operators.calendar import latest_day
from playtally.operators.frames import report_frame
from playtally.runtime import run_concurrently, snapshot
from playtally.sources.table import Table, write_table

log = logging.getLogger(__name__)

# Training snapshots are taken this many days before the cutoff, so their labels are fully observed.
SNAPSHOT_OFFSET_DAYS = (HORIZON_DAYS, HORIZON_DAYS + 7, HORIZON_DAYS + 14)


@dataclass(frozen=True)
class Forecast:
    """A forecast definition: its outcome, prediction and baseline columns, and model family."""

    outcome: str
    prediction: str
    baseline: str
    family: str

    def scaled(self, column: str) -> Column:
        """Convert a column to the model's scale, using log1p on amounts to dampen outliers."""
        return log1p(column) if self.family == AMOUNT else col(column).cast("double")


CHURN = Forecast("churned", "churn_probability", "days_idle", PROBABILITY)
PURCHASE = Forecast("purchased", "purchase_probability", "past_purchases", PROBABILITY)
SPEND = Forecast("actual_spend_usd", "predicted_spend_usd", "recent_spend_usd", AMOUNT)
FORECASTS = {"churn": CHURN, "purchase": PURCHASE, "spend": SPEND}


@dataclass(frozen=True)
class EvaluationMetric:
    """A holdout metric for a model and the baseline it is compared against."""

    measure: str
    model: float
    rival_name: str
    rival: float


def train(forecast: Forecast, player_days: DataFrame, cutoff: date) -> LinearModel:
    """Fit the forecast model on the output of `aggregate_player_days` up to the cutoff."""
    examples = build_player_snapshots(
        player_days.filter(col("event_date") <= cutoff),
        [cutoff - timedelta(days=offset) for offset in SNAPSHOT_OFFSET_DAYS],
    )
    label = forecast.scaled(forecast.outcome)
    return fit_linear(examples, player_features(), label, forecast.family)


def score(
    forecast: Forecast, model: LinearModel, player_days: DataFrame, as_of: date
) -> DataFrame:
    """Score each player recently active on `as_of`, including the outcome observed so far."""
    value = model.predict(player_features())
    if forecast.family == AMOUNT:
        value = expm1(greatest(value, lit(0.0)))
    return build_player_snapshots(player_days, [as_of]).select(
        "user_id",
        forecast.baseline,
        forecast.outcome,
        F.round(value, 6).alias(forecast.prediction),
    )


def predict(
    forecast: Forecast, events: DataFrame, model_dir: str, as_of: date
) -> DataFrame:
    """Forecast the two weeks after `as_of` with the model that `backtest` saved in `model_dir`."""
    model = LinearModel.from_frame(
        Table(events.sparkSession, f"{model_dir}/model").read()
    )
    player_days = aggregate_player_days(events.filter(col("event_date") <= as_of))
    return score(forecast, model, player_days, as_of).drop(forecast.outcome)


def evaluate(forecast: Forecast, scored: DataFrame) -> list[EvaluationMetric]:
    """Evaluate the forecast against the best constant predictor and its baseline column."""
    actual = forecast.scaled(forecast.outcome)

    def mean_squared_error(column: str) -> Column:
        return avg(F.pow(forecast.scaled(column) - actual, 2))

    def compute_roc_auc(column: str) -> float:
        predictions = scored.select(
            forecast.scaled(column).alias("score"), actual.alias("label")
        )
        return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            predictions
        )

    model_mse, baseline_mse, constant_mse = scored.agg(
        mean_squared_error(forecast.prediction),
        mean_squared_error(forecast.baseline),
        var_pop(actual),
    ).first()
    metrics = [
        EvaluationMetric("mean_squared_error", model_mse, "constant", constant_mse)
    ]
    if forecast.family == AMOUNT:
        metrics.append(
            EvaluationMetric(
                "mean_squared_error", model_mse, forecast.baseline, baseline_mse
            )
        )
    elif constant_mse:
        model_auc, baseline_auc = run_concurrently(
            scored.sparkSession,
            lambda: compute_roc_auc(forecast.prediction),
            lambda: compute_roc_auc(forecast.baseline),
        )
        metrics.append(
            EvaluationMetric(
                "area_under_roc", model_auc, forecast.baseline, baseline_auc
            )
        )
    return metrics


def backtest(forecast: Forecast, events: DataFrame, out_dir: str) -> DataFrame:
    """Train on all but the last two weeks, then forecast that holdout period.

    Writes the `model`, `scores` and `quality` tables to `out_dir` and returns the scores.
    """
    spark = events.sparkSession
    player_days = snapshot(aggregate_player_days(events), "player-days")
    cutoff = latest_day(player_days, "event_date") - timedelta(days=HORIZON_DAYS)
    model = train(forecast, player_days, cutoff)
    scored, _ = run_concurrently(
        spark,
        lambda: write_table(
            score(forecast, model, player_days, cutoff), "scores", out_dir
        ),
        lambda: write_table(model.to_frame(spark), "model", out_dir),
    )
    metrics = evaluate(forecast, scored)
    log.info("%s after %s: %s", forecast.prediction, cutoff, metrics)
    write_table(report_frame(spark, EvaluationMetric, metrics), "quality", out_dir)
    return scored
