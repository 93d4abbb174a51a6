"""Poisson bootstrap confidence intervals for a mean; weights replace sampling with replacement."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

# Must be prime so that any stride visits each stratum exactly once across the resamples.
RESAMPLES = 2003
_UNITS_PER_BLOCK = 4096


def _poisson_weight(stratum: Column) -> Column:
    """Evaluate the Poisson(1) inverse CDF at the midpoint of a stratum."""
    weight, cdf, result = 0, math.exp(-1), lit(0)
    while (threshold := cdf * RESAMPLES - 0.5) < RESAMPLES - 1:
        result += (stratum >= threshold).cast("int")
        weight += 1
        cdf += math.exp(-1) / math.factorial(weight)
    return result


def bootstrap_mean(
    df: DataFrame,
    group_col: str,
    value_col: str,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each group's count (`rows`), `mean` and percentile interval (`lower`, `upper`).

    Each row gets its own weights, which cover every stratum of the Poisson distribution once. This
    keeps the interval stable when one row dominates the mean. Weights are derived from a hash of
    the value and the row's index among its ties, so partitioning and retries do not affect results.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tie_count = col("ties")
    block_start = col("first")
    block_end = least(block_start + _UNITS_PER_BLOCK - 1, tie_count)
    units = (
        df.filter(col(value_col).isNotNull())
        .groupBy(group_col, col(value_col).cast("double").alias("value"))
        .agg(count("*").alias("ties"))
        # Most values may be zero, so split ties into blocks and repartition them to avoid skew.
        .withColumn(
            "first", explode(sequence(lit(1), tie_count, lit(_UNITS_PER_BLOCK)))
        )
        .repartition(num_partitions, group_col, "value", "first")
        .withColumn("unit", explode(sequence(block_start, block_end)))
    )

    def seeded_hash(salt: str, modulus: int) -> Column:
        return pmod(
            xxhash64(lit(f"{salt} {seed}"), group_col, "value", "unit"), lit(modulus)
        )

    stratum = (col("stride") * col("resample") + col("offset")) % RESAMPLES
    resamples = (
        units.withColumn("stride", seeded_hash("stride", RESAMPLES - 1) + 1)
        .withColumn("offset", seeded_hash("offset", RESAMPLES))
        .withColumn("resample", explode(sequence(lit(0), lit(RESAMPLES - 1))))
        .withColumn("weight", _poisson_weight(stratum))
        .groupBy(group_col, "resample")
        .agg(
            count("*").alias("rows"),
            avg("value").alias("mean"),
            try_divide(F.sum(col("weight") * col("value")), F.sum("weight")).alias(
                "drawn"
            ),
        )
    )
    tail_prob = (1 - confidence) / 2
    return resamples.groupBy(group_col).agg(
        F.max("rows").alias("rows"),
        F.max("mean").alias("mean"),
        # Round to nine decimal places to remove noise from floating-point summation order.
        F.round(percentile("drawn", tail_prob), 9).alias("lower"),
        F.round(percentile("drawn", 1 - tail_prob), 9).alias("upper"),
    )
