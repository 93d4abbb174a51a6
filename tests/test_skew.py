"""Tests that skew-aware windows and joins match the standard ones while keeping tasks small."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lead, lit, nullif, row_number

from playtally.operators import ordered
from playtally.operators.joins import (
    MAX_BROADCAST_SETTING,
    join_null_safe,
    lookup_join,
    bloom_prefilter,
    salted_join,
)
from playtally.operators.skew import find_skewed_groups
from tests.helpers import assert_same_rows, make_df, get_physical_plan

COLUMNS = {"id": "int", "key": "string", "time": "int", "value": "int"}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with two hot keys (one null), tied and null times, and long runs of null values."""
    rng = random.Random(1)
    records = [
        {
            "id": row_id,
            "key": rng.choice(["hot", None, f"cold {rng.randrange(200)}"]),
            "time": rng.choice([None, 5, 5, rng.randrange(50)]),
            "value": rng.randrange(-9, 10) if rng.random() < 0.03 else None,
        }
        for row_id in range(1500)
    ]
    return make_df(spark, records, COLUMNS)


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_windows(rows, split_small_groups, keys):
    value = col("value")
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("time", "id")
    expr_pairs = {
        "number": (
            ordered.row_number(),
            row_number().over(ordered_window).cast("bigint"),
        ),
        "so_far": (ordered.running_sum(value), F.sum(value).over(ordered_window)),
        "latest": (
            ordered.last_non_null(value),
            last(value, True).over(ordered_window),
        ),
        "previous": (ordered.lag(value), lag(value).over(ordered_window)),
        "following": (ordered.lead(value), lead(value).over(ordered_window)),
        "least": (
            ordered.group_aggregate(F.min, value),
            F.min(value).over(group_window),
        ),
        "total": (
            ordered.group_aggregate(F.sum, value),
            F.sum(value).over(group_window),
        ),
        "record": (
            ordered.preceding_max(value),
            F.max(value).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        ),
    }
    sliced_df = ordered.with_window_columns(
        rows,
        keys,
        ["time", "id"],
        **{name: pair[0] for name, pair in expr_pairs.items()},
    )
    assert "_slice" in get_physical_plan(sliced_df)
    assert_same_rows(
        sliced_df,
        rows.withColumns({name: pair[1] for name, pair in expr_pairs.items()}),
    )


def test_skewed_groups_are_split_into_small_slices(rows, split_small_groups):
    skewed_groups = find_skewed_groups(rows, ["key"], ["time", "id"])
    max_slice_rows = (
        rows.groupBy("key", skewed_groups.slice_number)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < rows.count() / 12


def test_small_groups_are_not_split(rows):
    assert find_skewed_groups(rows, ["key"], ["time"]) is None


@pytest.fixture(scope="module")
def labels(spark):
    records = [
        {"key": key, "label": str(key)} for key in ("hot", None, "cold 1", "unused")
    ]
    return make_df(spark, records, {"key": "string", "label": "string"})


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, labels, split_small_groups, how):
    salted_df = salted_join(rows, labels, ["key"], "id", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, join_null_safe(rows, labels, ["key"], how))


@pytest.mark.parametrize(("limit", "broadcast"), [("1000", True), ("10", False)])
def test_lookup_join_broadcasts_only_within_size_limit(
    rows, labels, settings, limit, broadcast
):
    settings(
        {MAX_BROADCAST_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    joined_df = lookup_join(rows, labels, ["key"], "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
    assert joined_df.count() == rows.count()


@pytest.mark.parametrize(
    ("limit", "most_kept"), [("100000", 1400), ("1600", 4000), ("160", 40000)]
)
def test_bloom_prefilter_has_no_false_negatives(spark, settings, limit, most_kept):
    settings({MAX_BROADCAST_SETTING: limit})
    key = nullif(col("id"), lit(0)).cast("string").alias("key")
    stored_df = spark.range(40_000).select("id", key)
    keys_df = spark.range(1000).select(key)
    filtered_df = bloom_prefilter(stored_df, keys_df, ["key"])
    assert filtered_df.columns == stored_df.columns
    assert filtered_df.filter("id < 1000").count() == 1000
    assert filtered_df.count() <= most_kept
