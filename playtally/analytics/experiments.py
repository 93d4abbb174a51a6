"""A/B test statistics for users assigned exclusively to control or treatment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    sqrt,
    stddev_samp,
    when,
)

from playtally.functions.events import first_event_where, is_type, purchase_amount
from playtally.functions.numbers import money, coalesce_zero, ratio, total_usd
from playtally.operators.bootstrap import bootstrap_mean
from playtally.operators.joins import salted_join
from playtally.runtime import snapshot
from playtally.schema import CONTROL, PURCHASE, TREATMENT


def exclusive_variant() -> Column:
    """Aggregate to control or treatment if that is the only variant in the events, else null."""
    variant = col("ab_test_group")
    # Use one bit per variant and one for all others; a numeric buffer allows hash aggregation.
    bit = (
        when(variant == CONTROL, 1)
        .when(variant == TREATMENT, 2)
        .when(variant.isNotNull(), 4)
    )
    bitmask = bit_or(bit)
    return when(bitmask == 1, CONTROL).when(bitmask == 2, TREATMENT)


def experiment_subjects(events: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return one row per user who has an `exclusive_variant`, with the given event aggregates."""
    users = events.groupBy("user_id").agg(
        exclusive_variant().alias("ab_test_group"), *agg_exprs
    )
    return users.filter(col("ab_test_group").isNotNull())


def ab_conversion_lift(events: DataFrame) -> DataFrame:
    """Compute conversion lift, its pooled z-score and a chi-square for sample ratio mismatch."""
    treated = col("ab_test_group") == TREATMENT
    converted = col("converted")
    counts = experiment_subjects(
        events, bool_or(is_type(PURCHASE)).alias("converted")
    ).agg(
        count_if(~treated).alias("control_users"),
        count_if(treated).alias("treatment_users"),
        count_if(~treated & converted).alias("control_converted"),
        count_if(treated & converted).alias("treatment_converted"),
    )
    n_control = col("control_users")
    n_treatment = col("treatment_users")
    control_rate = ratio("control_converted", n_control)
    treatment_rate = ratio("treatment_converted", n_treatment)
    pooled = ratio(
        col("control_converted") + col("treatment_converted"), n_control + n_treatment
    )
    variance = ratio(pooled * (1 - pooled), n_control) + ratio(
        pooled * (1 - pooled), n_treatment
    )
    return counts.withColumns(
        {
            "relative_lift": ratio(treatment_rate, control_rate) - 1,
            "z_score": ratio(treatment_rate - control_rate, sqrt(variance)),
            "split_chi_square": ratio(
                F.pow(n_treatment - n_control, 2), n_treatment + n_control
            ),
        }
    )


def ab_segment_results(events: DataFrame) -> DataFrame:
    """Compute conversion and spend from exposure onward, by variant and segment at exposure."""
    exposure = first_event_where(col("ab_test_group").isNotNull(), "segment_id")
    subjects = snapshot(
        experiment_subjects(events, exposure.alias("exposure")).select(
            "user_id",
            "ab_test_group",
            "exposure.segment_id",
            col("exposure.event_timestamp").alias("exposed_at"),
        ),
        "subjects",
    )
    purchases = events.filter(is_type(PURCHASE))
    user_spend = (
        salted_join(
            purchases, subjects.select("user_id", "exposed_at"), ["user_id"], "event_id"
        )
        .filter(col("event_timestamp") >= col("exposed_at"))
        .groupBy("user_id")
        .agg(coalesce_zero(F.sum(money("price_usd"))).alias("spend"))
    )
    user_count = count("*")
    return (
        subjects.join(user_spend, "user_id", "left")
        .groupBy("ab_test_group", "segment_id")
        .agg(
            user_count.alias("users"),
            count("spend").alias("converted_users"),
            total_usd("spend").alias("revenue_usd"),
            ratio(total_usd("spend"), user_count).alias("mean_spend_usd"),
            (stddev_samp(coalesce_zero("spend")) / sqrt(user_count)).alias(
                "spend_std_error"
            ),
        )
    )


def ab_revenue_bootstrap(events: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute mean spend per user by variant, with a bootstrap interval to account for skew."""
    subjects = experiment_subjects(events, total_usd(purchase_amount()).alias("spend"))
    return bootstrap_mean(
        subjects, "ab_test_group", "spend", confidence
    ).withColumnsRenamed(
        {
            "rows": "users",
            "mean": "mean_spend_usd",
            "lower": "lower_usd",
            "upper": "upper_usd",
        }
    )
