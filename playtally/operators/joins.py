"""Join strategies for skewed keys and very large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from playtally.operators.skew import find_skewed_groups, max_slices

# Session config: maximum broadcast size in bytes.
MAX_BROADCAST_SETTING = "spark.playtally.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 2**20

# The Bloom filter is a table of indexed 64-bit words. Each key sets four bits in a single word.
_BYTES_PER_WORD = 16
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))" for n in range(4)
)
# These load factors give false positive rates of about 0.5% and 17%, respectively.
_USUAL_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run `join_null_safe`, salting hot keys to distribute their fact rows across tasks.

    The salt is derived from `spread_by`, a column of `facts` that varies within a key. Only the
    `lookup` rows for hot keys are replicated.
    """
    skewed_groups = find_skewed_groups(facts, keys)
    if skewed_groups is None:
        return join_null_safe(facts, lookup, keys, how)
    num_salts = when(skewed_groups.contains, max_slices(facts.sparkSession)).otherwise(
        1
    )
    return join_null_safe(
        facts.withColumn("_salt", pmod(xxhash64(spread_by), num_salts).cast("int")),
        lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the JSON-serialized size of `df` and return whether it fits the broadcast limit."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return size_bytes <= _broadcast_limit(df.sparkSession)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Broadcast join a lookup table if it is small enough, otherwise use `salted_join`."""
    if fits_broadcast(lookup):
        return join_null_safe(facts, broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, spread_by, how)


def bloom_prefilter(
    large_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table before a join to the keys in `keys_df`, plus some false positives.

    The Bloom filter never exceeds the broadcast limit and is applied without shuffling the table.
    If there are too many keys for the filter to be selective, the table is returned unfiltered.
    """
    key_count = keys_df.count()
    max_words = _broadcast_limit(large_df.sparkSession) // _BYTES_PER_WORD
    if key_count >= max_words * _MOST_KEYS_PER_WORD:
        return large_df
    num_words = min(key_count // _USUAL_KEYS_PER_WORD + 1, max_words)

    def with_bloom_columns(df: DataFrame) -> DataFrame:
        bloom_columns = {
            "_word": pmod(shiftright("_hash", 24), num_words),
            "_bits": expr(_BLOOM_MASK_EXPR),
        }
        return df.withColumn("_hash", xxhash64(*keys)).withColumns(bloom_columns)

    bloom_filter = (
        with_bloom_columns(keys_df).groupBy("_word").agg(bit_or("_bits").alias("_set"))
    )
    return (
        with_bloom_columns(large_df)
        .join(broadcast(bloom_filter), "_word")
        .filter("_set & _bits = _bits")
        .drop("_hash", "_word", "_bits", "_set")
    )


def filter_by_keys(
    large_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table whose keys are in `keys_df`, using a null-safe semi join."""
    keys_df = keys_df.select(*keys)
    return join_null_safe(
        bloom_prefilter(large_df, keys_df, keys), keys_df, keys, "left_semi"
    )
