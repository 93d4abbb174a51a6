"""Level difficulty estimates, adjusted for the skill of the players who reach each level.

The model is `attempts = mean + difficulty(level) - skill(user)`, with a ridge penalty on both
effects. Given the difficulties, each skill has a closed form, so user terms can be eliminated. The
reduced system has one unknown per level and is solved by conjugate gradient, with one Spark pass
per iteration. Solver vectors are columns of a per-level DataFrame; only scalars are collected.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from playtally.functions.events import is_type
from playtally.operators.joins import fits_broadcast, join_null_safe, salted_join
from playtally.runtime import snapshot
from playtally.schema import LEVEL_COMPLETE

RIDGE_PENALTY = 10.0
# Maximum absolute error of any difficulty versus the exact solution, measured in attempts.
TOLERANCE = 1e-5
MAX_ITERATIONS = 500
_LEVEL_KEY = ["level_number"]


def _with_matvec_product(
    levels: DataFrame, plays: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Add `image`, the product of the system matrix and the `direction` vector."""
    vector = levels.select(*_LEVEL_KEY, "direction")
    if can_broadcast:
        plays = join_null_safe(plays, broadcast(vector), _LEVEL_KEY)
    else:
        plays = salted_join(plays, vector, _LEVEL_KEY, spread_by="user_id")
    user_dot_product = F.sum(col("count") * col("direction")).over(
        Window.partitionBy("user_id")
    )
    skill_effects = (
        plays.withColumn("skill", user_dot_product / col("weight"))
        .groupBy(*_LEVEL_KEY)
        .agg(F.sum(col("count") * col("skill")).alias("explained"))
    )
    matvec = col("stiffness") * col("direction") - col("explained")
    return (
        levels.join(skill_effects, _LEVEL_KEY)
        .withColumn("image", matvec)
        .drop("explained")
    )


def _solve_conjugate_gradient(levels: DataFrame, plays: DataFrame) -> DataFrame:
    """Solve for each level's `difficulty` using Jacobi-preconditioned conjugate gradient."""
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    diagonal = col("diagonal")
    levels = levels.withColumns(
        {"difficulty": lit(0.0), "direction": residual / diagonal}
    )
    can_broadcast = fits_broadcast(levels.select(*_LEVEL_KEY, "direction"))
    for _ in range(MAX_ITERATIONS):
        levels = snapshot(_with_matvec_product(levels, plays, can_broadcast), "levels")
        # The matrix has a non-negative inverse, so max(|residual| / row_sum) bounds the error.
        error_bound, residual_norm_sq, curvature, cross_term, matvec_norm_sq = (
            levels.agg(
                F.max(F.abs(residual) / col("row_sum")),
                F.sum(residual * residual / diagonal),
                F.sum(direction * matvec),
                F.sum(residual * matvec / diagonal),
                F.sum(matvec * matvec / diagonal),
            ).first()
        )
        if (error_bound or 0) <= TOLERANCE:
            return levels
        alpha = residual_norm_sq / curvature
        beta = (
            residual_norm_sq - 2 * alpha * cross_term + alpha**2 * matvec_norm_sq
        ) / residual_norm_sq
        levels = (
            levels.withColumn("difficulty", col("difficulty") + alpha * direction)
            .withColumn("residual", residual - alpha * matvec)
            .withColumn("direction", residual / diagonal + beta * direction)
        )
    raise ArithmeticError(f"The difficulties did not settle in {MAX_ITERATIONS} steps.")


def level_difficulty_rating(
    events: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Return each level's raw mean attempts and the expected attempts for an average player."""
    count, weight = col("count"), col("weight")
    # Aggregate to one row per user and level, regardless of how often the level was played.
    user_window = Window.partitionBy("user_id")
    plays = snapshot(
        events.filter(is_type(LEVEL_COMPLETE))
        .dropna(subset=["level_number", "attempt_number"])
        .groupBy("user_id", "level_number")
        .agg(F.count("*").alias("count"), F.sum("attempt_number").alias("attempts"))
        .withColumn("weight", F.sum(count).over(user_window) + penalty)
        .withColumn("user_attempts", F.sum("attempts").over(user_window)),
        "plays",
    )
    mean_attempts = F.sum("attempts") / F.sum(count)
    global_mean = plays.agg(mean_attempts).first()[0] or 0.0
    user_effect = (col("user_attempts") - global_mean * (weight - penalty)) / weight
    levels = plays.groupBy(*_LEVEL_KEY).agg(
        F.sum(count).alias("completions"),
        mean_attempts.alias("mean_attempts"),
        F.sum(col("attempts") - count * (global_mean + user_effect)).alias("residual"),
        (F.sum(count) + penalty).alias("stiffness"),
        (F.sum(count - count / weight * count) + penalty).alias("diagonal"),
        (penalty * (1 + F.sum(count / weight))).alias("row_sum"),
    )
    adjusted_attempts = (global_mean + col("difficulty")).alias("adjusted_attempts")
    solution = _solve_conjugate_gradient(snapshot(levels, "levels"), plays)
    return solution.select(
        *_LEVEL_KEY, "completions", "mean_attempts", adjusted_attempts
    )
