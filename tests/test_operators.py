"""Tests for the generic operators against brute-force reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from playtally.operators.bootstrap import bootstrap_mean
from playtally.operators.calendar import fill_date_gaps
from playtally.operators.components import connected_components
from playtally.operators.dedup import dedup_any, dedup_first
from playtally.operators.heavy_hitters import heavy_hitters
from playtally.operators.zorder import interleave_bits, with_zorder_key
from tests.helpers import day, make_df, collect_dicts, collect_tuples


def test_dedup_first_and_dedup_any_keep_one_intact_row_per_key(spark):
    rows = [
        ("a", 2, "x"),
        ("a", None, "y"),
        ("a", 1, None),
        ("A", 3, "z"),
        ("A", 3, "z"),
    ]
    columns = {"key": "string", "order": "int", "text": "string"}
    df = make_df(spark, [dict(zip(columns, row)) for row in rows], columns)
    assert collect_tuples(dedup_first(df, ["key"], ["order"]), *columns) == [
        rows[3],
        rows[1],
    ]
    deduped_rows = collect_tuples(dedup_any(df, ["key"]), *columns)
    assert [row[0] for row in deduped_rows] == ["A", "a"]
    assert set(deduped_rows) <= set(rows)
    assert collect_tuples(dedup_any(df, ["key"], stable=["text"]), *columns) == [
        rows[3],
        rows[2],
    ]


def test_fill_date_gaps_covers_date_range_of_all_series(spark):
    columns = {"day": "date", "kind": "string", "count": "bigint"}
    rows = [(day(0), "a", 4), (day(2), "a", 5), (day(1), "b", 6)]
    series_df = make_df(spark, [dict(zip(columns, row)) for row in rows], columns)
    gap_rows = [(day(1), "a", 0), (day(0), "b", 0), (day(2), "b", 0)]
    assert collect_tuples(
        fill_date_gaps(series_df, "day", ["kind"]), *columns
    ) == sorted(rows + gap_rows)


def test_connected_components_match_min_label_propagation(spark, split_small_groups):
    rng = random.Random(2)
    chain = rng.sample(range(100, 120), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        *((rng.randrange(60), rng.randrange(60)) for _ in range(40)),
        (500, 500),
    ]
    labels = {node: node for edge in edges for node in edge}
    for _ in labels:
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])

    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges], {"a": "int", "b": "int"}
    )
    actual = collect_tuples(
        connected_components(edges_df, "a", "b"), "node", "component"
    )
    assert actual == sorted(pair for pair in labels.items() if pair[0] != pair[1])


def test_heavy_hitters_returns_exactly_the_values_at_or_above_threshold(spark):
    values = (
        ["hot"] * 330 + [""] * 10 + ["just under"] * 9 + [str(n) for n in range(651)]
    )
    rows = [{"full": value, "empty": None} for value in [*values, *[None] * 500]]
    df = make_df(spark, rows, {"full": "string", "empty": "string"})
    result_df = heavy_hitters(df, ["full", "empty"], 0.01)
    assert collect_tuples(
        result_df, "column_name", "value", "rows", "non_null_rows"
    ) == [
        ("full", "", 10, 1000),
        ("full", "hot", 330, 1000),
    ]


def test_bootstrap_intervals_match_sampling_with_replacement(spark):
    rng = np.random.default_rng(3)
    groups = {
        "smooth": rng.normal(10, 2, 150),
        "mostly free": np.concatenate(
            [np.zeros(900), rng.choice([0.99, 4.99, 99.99], 100)]
        ),
        "one whale": np.concatenate([np.zeros(150), rng.exponential(5, 49), [5000.0]]),
        "constant": np.full(100, 2.5),
    }
    rows = [
        {"group": name, "value": value} for name in groups for value in groups[name]
    ]
    df = make_df(spark, rows, {"group": "string", "value": "double"})
    actual = collect_dicts(bootstrap_mean(df, "group", "value"), "group")
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row["group"]]
        means = rng.choice(values, (10_000, len(values))).mean(axis=1)
        std_error = values.std(ddof=1) / np.sqrt(len(values))
        expected = np.percentile(means, [2.5, 97.5])
        assert (row["rows"], row["mean"]) == (len(values), pytest.approx(values.mean()))
        assert [row["lower"], row["upper"]] == pytest.approx(
            expected, abs=0.3 * std_error + 1e-9
        )

    repartitioned_result_df = bootstrap_mean(df.repartition(5), "group", "value")
    bounds = [(row["group"], row["lower"], row["upper"]) for row in actual]
    assert collect_tuples(repartitioned_result_df, "group", "lower", "upper") == bounds


def test_zorder_key_interleaves_bits_of_rank_based_buckets(spark):
    row_count = 100_000
    text = when(col("id") % 3 == 0, "guest").otherwise(F.hex(xxhash64("id")))
    df = spark.range(row_count).select(
        text.alias("text"), F.pow("id", 2).alias("number")
    )
    result_pdf = with_zorder_key(
        df, {"high": col("text"), "low": col("number")}
    ).toPandas()

    for value_col, bucket_col in (("text", "high"), ("number", "low")):
        lower_rank = result_pdf[value_col].rank(method="min") - 1
        upper_rank = result_pdf[value_col].rank(method="max")
        assert (
            result_pdf[bucket_col]
            .between(256 * lower_rank / row_count - 3, 256 * upper_rank / row_count + 3)
            .all()
        )
        assert result_pdf.sort_values(value_col)[bucket_col].is_monotonic_increasing
        assert result_pdf.groupby(value_col)[bucket_col].nunique().max() == 1
    for high, low, z_key in Counter(
        zip(result_pdf.high, result_pdf.low, result_pdf.z_key)
    ):
        assert f"{z_key:016b}" == "".join(
            a + b for a, b in zip(f"{high:08b}", f"{low:08b}")
        )


def test_interleave_bits_raises_on_key_overflow(spark):
    with pytest.raises(ValueError, match="do not fit"):
        interleave_bits([lit(0)] * 4)
