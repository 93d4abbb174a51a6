"""Session anomaly scoring to detect bots, cheaters and faulty clients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from playtally.enrichment.audits import coin_balance, coins_credited
from playtally.functions.dates import seconds_between
from playtally.functions.events import is_type, purchase_amount
from playtally.functions.numbers import coalesce_zero, total_usd
from playtally.runtime import snapshot
from playtally.schema import LEVEL_COMPLETE, PURCHASE

# For every signal, higher values are more suspicious.
SIGNALS = (
    "events_per_minute",
    "duration_seconds",
    "best_score",
    "score_per_second",
    "unexplained_coins",
    "purchases",
    "spend_usd",
)
OUTLIER_THRESHOLD = 5.0
# Z-score of the 95th percentile of a normal distribution.
_P95_Z_SCORE = 1.645


def session_signals(events: DataFrame) -> DataFrame:
    """Compute event rate, duration, scores, coin discrepancies and purchases per user session."""
    duration = seconds_between(F.min("event_timestamp"), F.max("event_timestamp"))
    score = when(is_type(LEVEL_COMPLETE), col("score"))
    level_seconds = col("time_to_complete_seconds")
    discrepancy = coin_balance("after") - (coin_balance("before") + coins_credited())
    return events.groupBy("session_id", "user_id").agg(
        count("*").alias("event_count"),
        # Add one minute of smoothing so very short sessions do not get an inflated rate.
        (count("*") / (duration / 60 + 1)).alias("events_per_minute"),
        duration.alias("duration_seconds"),
        F.max(score).alias("best_score"),
        F.max(score / when(level_seconds < 1, 1).otherwise(level_seconds)).alias(
            "score_per_second"
        ),
        coalesce_zero(F.max(F.abs(discrepancy))).alias("unexplained_coins"),
        count_if(is_type(PURCHASE)).alias("purchases"),
        total_usd(purchase_amount()).alias("spend_usd"),
    )


def _log_magnitude(signal: str) -> Column:
    return log1p(F.abs(col(signal).cast("double")))


def session_anomaly_scores(
    events: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return each session's signals, `anomaly_score`, top contributing signal and outlier flag.

    Each signal is log-transformed and converted to a median-centred z-score, floored at 0. The
    scale is estimated from the 95th percentile for robustness to outliers; only near-constant
    signals fall back to the standard deviation. The anomaly score is the Euclidean norm of
    these z-scores.
    """
    sessions = snapshot(session_signals(events), "session-signals")

    def compute_baseline(signal: str) -> Column:
        median, p95 = (
            percentile_approx(_log_magnitude(signal), [0.5, 0.95])[i] for i in range(2)
        )
        scale = when(p95 > median, (p95 - median) / _P95_Z_SCORE)
        return array(median, scale.otherwise(stddev_pop(_log_magnitude(signal))))

    baselines = sessions.agg(*map(compute_baseline, SIGNALS)).first()
    z_scores = {
        signal: (
            greatest((_log_magnitude(signal) - median) / scale, lit(0.0))
            if scale
            else lit(0.0)
        )
        for signal, (median, scale) in zip(SIGNALS, baselines)
    }
    score = col("anomaly_score")
    top_signal = greatest(
        *(
            struct(z.alias("size"), lit(name).alias("name"))
            for name, z in z_scores.items()
        )
    )
    return sessions.withColumn(
        "anomaly_score", F.round(sqrt(sum(F.pow(z, 2) for z in z_scores.values())), 6)
    ).withColumns(
        {
            "main_signal": when(score > 0, top_signal["name"]),
            "is_outlier": score >= threshold,
        }
    )
