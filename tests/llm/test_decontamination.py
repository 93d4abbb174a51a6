"""Test that decontamination flags exact and edited benchmark items and preserves clean documents."""

import numpy as np
import pytest

from playtally.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    smith_waterman,
)
from playtally.operators.joins import MAX_BROADCAST_SETTING
from tests.helpers import collect_dicts, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    make_benchmark_table,
    documents,
    apply_random_edits,
    make_edge_case_documents_df,
    prose,
    with_clashing_columns,
    words,
)


def make_benchmark_df(spark, texts):
    return spark.createDataFrame(make_benchmark_table(texts))


def test_smith_waterman_matches_reference_implementation():
    rng = np.random.default_rng(0)
    items = rng.integers(0, 4, (200, 9))
    passages = rng.integers(0, 4, (200, 25))
    for item, passage, score, start, end in zip(
        items, passages, *smith_waterman(items, passages)
    ):
        assert score == brute_force.local_alignment(item, passage)
        assert score == brute_force.local_alignment(item, passage[start:end])
        assert score > brute_force.local_alignment(item, passage[start + 1 : end])


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_find_contamination_matches_all_pairs_alignment(spark, settings, may_broadcast):
    settings({} if may_broadcast else {MAX_BROADCAST_SETTING: "-1"})
    items = [words(f"item {n}", 15 + 10 * n) for n in range(4)]
    texts = [
        words(n, n % 3 * 40)
        + apply_random_edits(items[n % 4], n, n // 3)
        + words(-n, 30)
        for n in range(48)
    ] + [words(n, 100) for n in range(100, 130)]
    expected = [
        (doc_id, item_id, pytest.approx(score / (2 * len(item))))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := brute_force.local_alignment(item, text)) >= len(item)
    ]
    result_df = find_contamination(
        documents(spark, list(map(" ".join, texts))),
        make_benchmark_df(spark, list(map(" ".join, items))),
    )
    result_df = result_df.selectExpr("doc_id", "inline(matches)")
    assert 30 < len(expected) < 48
    assert collect_tuples(result_df, "doc_id", "item_id", "similarity") == expected


@pytest.mark.parametrize(
    ("n_items", "other_words", "may_broadcast"),
    [
        pytest.param(9, 5000, True, id="rare words"),
        pytest.param(40, 0, False, id="common words"),
    ],
)
def test_shared_passage_matches_every_item_containing_it(
    spark, settings, n_items, other_words, may_broadcast
):
    settings({} if may_broadcast else {MAX_BROADCAST_SETTING: "-1"})
    # The passage, its questions and the edits are synthetic test data.
    passage = words("passage", 59)
    items = [passage + words(f"question {n}", 10, "bb") for n in range(n_items)]
    copies = [
        passage,
        apply_random_edits(passage, 0, 5),
        passage[20:55],
        passage[:20],
        items[3],
    ]
    texts = [words(n, 10, "cc") + copy for n, copy in enumerate(copies)]
    expected = [
        (doc_id, item_id, pytest.approx(score / (2 * len(item))))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := brute_force.local_alignment(item, text)) >= len(item)
    ]
    docs_df = documents(
        spark, list(map(" ".join, [*texts, words("other", other_words, "cc")]))
    )
    items = make_benchmark_df(spark, list(map(" ".join, items)))
    result_df = find_contamination(docs_df, items).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert len(expected) == 4 * n_items
    assert collect_tuples(result_df, "doc_id", "item_id", "similarity") == expected
    assert collect_tuples(drop_contaminated(docs_df, items), "doc_id") == [(3,), (5,)]


def test_detects_frequent_item_ignoring_case_and_punctuation(spark):
    item = words("item", 20, "bb")
    texts = [f"{prose(n, 10)} “{' | '.join(item).upper()}”" for n in range(30)] + [
        prose(0)
    ]
    result_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, [" ".join(item)])
    )
    full_match = {"similarity": 1.0, "item_id": 0, "start": 10, "end": 30}
    assert [row["matches"] for row in collect_dicts(result_df, "doc_id")] == [
        [full_match]
    ] * 30 + [[]]


def test_detects_excerpt_at_any_offset_in_long_item(spark):
    item = words("book", 20_000)
    texts = [item, item[360:410], item[-50:], item[5000:5030]]
    docs_df = documents(spark, [f"{prose(0)} {' '.join(text)}" for text in texts])
    result_df = find_contamination(docs_df, make_benchmark_df(spark, [" ".join(item)]))
    assert [len(row["matches"]) for row in collect_dicts(result_df, "doc_id")] == [
        1,
        1,
        1,
        0,
    ]


def test_flags_only_true_matches_with_edge_case_rows_and_items(spark):
    items_df = make_benchmark_df(
        spark, [None, "", "12 3", LONG_TEXT[-300:], prose("twice"), prose("unnamed")]
    )
    docs_df = make_edge_case_documents_df(spark)
    items_df = with_clashing_columns(items_df.union(items_df))
    contaminated_df = find_contamination(docs_df, items_df).filter("contaminated")
    assert collect_tuples(
        contaminated_df.select("doc_id", "matches.item_id"), "doc_id", "item_id"
    ) == [
        (None, [5]),
        (5, [3]),
        (7, [4]),
        (7, [4]),
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_tuples(clean_df, "doc_id")] == [
        1,
        2,
        3,
        4,
        6,
        8,
        8,
    ]


@pytest.mark.parametrize(("texts", "items"), [([], [prose(0)]), ([prose(0)], [])])
def test_empty_input_produces_no_matches(spark, texts, items):
    result_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, items)
    )
    assert collect_tuples(result_df, "contaminated") == [(False,)] * len(texts)
