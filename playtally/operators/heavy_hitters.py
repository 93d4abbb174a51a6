"""Heavy hitter detection that finds frequent column values without shuffling the rare ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

# Use enough buckets per potential heavy hitter that few infrequent values collide with one.
BUCKETS_PER_HEAVY_VALUE = 40
MIN_SUPPORTED_SHARE = 1e-4


def heavy_hitters(df: DataFrame, columns: Sequence[str], min_share: float) -> DataFrame:
    """Return the values that make up at least `min_share` of each string column's non-null rows.

    The first pass counts rows per hash bucket, using fixed-size state per task. A heavy hitter must
    fall in a heavy bucket, so the second pass counts only the values in those buckets. There are no
    false negatives and the counts are exact.
    """
    if not MIN_SUPPORTED_SHARE <= min_share <= 1:
        raise ValueError(f"min_share must be between {MIN_SUPPORTED_SHARE} and 1")
    num_buckets = round(BUCKETS_PER_HEAVY_VALUE / min_share)
    bucketed_values = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
        .withColumn("bucket", pmod(xxhash64("value"), lit(num_buckets)))
    )
    threshold = col("non_null_rows") * lit(str(min_share)).cast("decimal(10,8)")
    # Each column has at most 1 / min_share heavy buckets, which bounds the broadcast size.
    heavy_buckets = (
        bucketed_values.groupBy("column_name", "bucket")
        .agg(count("*").alias("rows"))
        .withColumn(
            "non_null_rows", F.sum("rows").over(Window.partitionBy("column_name"))
        )
        .filter(col("rows") >= threshold)
        .drop("rows")
    )
    return (
        bucketed_values.join(broadcast(heavy_buckets), ["column_name", "bucket"])
        .groupBy("column_name", "value")
        .agg(count("*").alias("rows"), F.max("non_null_rows").alias("non_null_rows"))
        .filter(col("rows") >= threshold)
    )
