"""Tests for exact line and substring deduplication against brute-force references."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally.llm import prefix_free
from playtally.llm.line_dedup import remove_repeated_units
from playtally.llm.suffix_dedup import remove_repeated_substrings
from playtally.llm.text import Texts
from tests.helpers import collect_dicts, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    make_edge_case_documents_df,
    prose,
    words,
)


def spans(row):
    return [tuple(span.values()) for span in row["removed"]]


def test_keeps_only_first_occurrence_of_each_line(spark):
    rng, seen, expected = random.Random(0), set(), []
    texts = [
        "".join(f"line {rng.randrange(150)}\n" for _ in range(8)) for _ in range(40)
    ]
    for text in texts:
        lines = [
            line for line in dict.fromkeys(text.splitlines(True)) if line not in seen
        ]
        seen.update(lines)
        expected.append("".join(lines))
    actual = collect_dicts(remove_repeated_units(documents(spark, texts)), "doc_id")
    assert [row["text"] for row in actual] == expected
    assert [row["n_removed"] for row in actual] == [
        len(a) - len(b) for a, b in zip(texts, expected)
    ]


def test_units_are_normalised_and_offsets_refer_to_original_text(spark):
    docs_df = documents(spark, ["Große ﬁsche\nown", "é😀\nGROSSE   fische \n\nlast"])
    second_doc = collect_dicts(remove_repeated_units(docs_df), "doc_id")[1]
    assert (second_doc["text"], spans(second_doc), second_doc["n_units"]) == (
        "é😀\nlast",
        [(3, 21)],
        3,
    )
    ranked_df = remove_repeated_units(docs_df, rank=-F.length("text"))
    assert collect_tuples(ranked_df, "doc_id", "text")[0] == (0, "own")


def test_deduplicates_paragraphs_and_sentence_runs(spark):
    paragraphs_df = documents(spark, ["a\nb\n\nc", "a\n\na\nb"])
    result_df = remove_repeated_units(paragraphs_df, "paragraph")
    assert collect_tuples(result_df, "doc_id", "text")[1] == (1, "a\n\n")
    sentences = ["Yes. One two. Pi is 3.14! End.", "Yes. New. One two. Pi is 3.14! So."]
    result_df = remove_repeated_units(
        documents(spark, sentences), "sentence", min_chars=20
    )
    assert collect_tuples(result_df, "doc_id", "text")[1] == (1, "Yes. New. So.")


def test_sentence_dedup_removes_duplicate_lines_shorter_than_min_chars(spark):
    texts = [
        "Yes. One two. Three four.\nMenu",
        "Yes.\n  MENU\nOwn\nYes.",
        "New. One two. Three four.\n  Menu\nLast",
    ]
    result_df = remove_repeated_units(documents(spark, texts), "sentence", min_chars=20)
    assert [
        (row["text"], spans(row)) for row in collect_dicts(result_df, "doc_id")
    ] == [
        (texts[0], []),
        ("Yes.\nOwn\n", [(5, 12), (16, 20)]),
        ("New. Last", [(5, 33)]),
    ]


def test_removes_only_duplicate_lines_from_edge_case_rows(spark):
    last_line = LONG_TEXT.rpartition("\n")[2]
    extra_rows = [
        {"doc_id": 9, "text": last_line},
        {"doc_id": None, "text": prose("twice")},
    ]
    docs_df = make_edge_case_documents_df(spark).unionByName(
        documents(spark, extra_rows), allowMissingColumns=True
    )
    result_df = remove_repeated_units(docs_df)
    expected = [(row["doc_id"], row["text"]) for row in EDGE_CASE_ROWS] + [
        (9, ""),
        (None, ""),
    ]
    assert sorted(collect_tuples(result_df, "doc_id", "text"), key=str) == sorted(
        expected, key=str
    )
    assert sorted(result_df.columns) == sorted(docs_df.columns)


def test_each_window_starts_in_one_phrase_and_contains_its_trigger():
    texts = Texts.of(pa.array([prose(0, 500), "ab" * 300, "short"]))
    parser = prefix_free.Parser(200)
    (phrases,) = parser.phrases(texts)
    starts = [
        offset for run in map(range, phrases.first, phrases.last + 1) for offset in run
    ]
    bounds = zip(texts.offsets, texts.offsets[1:])
    assert starts == [
        offset for start, end in bounds for offset in range(start, end - 199)
    ]
    assert (phrases.trigger + parser.core <= phrases.first + 200).all()


def test_dictionary_and_parse_suffix_arrays_combine_into_full_suffix_order():
    rng = random.Random(0)
    groups = np.arange(300) // 100
    heads, tails = (
        [bytes(rng.choices(b"\0\xff", k=rng.randrange(6))) for _ in groups]
        for _ in range(2)
    )
    parse_order, _ = prefix_free._parse_suffix_array(
        groups, Texts.of(pa.array(tails)), gap=6
    )
    phrases = Texts.of(pa.array(heads).take(parse_order))
    matrix = prefix_free._as_matrix(phrases, 5, right_aligned=True)
    orders = prefix_free._dictionary_suffix_array(
        groups[parse_order], matrix, phrases.sizes
    )
    for length, (order, _) in enumerate(orders):
        suffixes = list(
            zip((head[len(head) - length :] for head in heads), groups, tails)
        )
        expected = sorted(
            suffix for suffix, head in zip(suffixes, heads) if len(head) >= length
        )
        assert [suffixes[row] for row in parse_order[order]] == expected


def assert_dedup_matches_brute_force(docs_df, min_bytes, **options):
    docs_df = docs_df.withColumn("given", col("text"))
    actual = remove_repeated_substrings(docs_df, min_bytes, **options)
    actual = collect_dicts(actual.select("given", "text", "removed", "kept"))
    expected = brute_force.repeated_substrings(
        [row["given"] for row in actual], min_bytes
    )
    assert len(actual) == docs_df.count()
    assert [(spans(row), row["kept"]) for row in actual] == expected
    return actual


@pytest.mark.parametrize(
    ("min_bytes", "hot_phrases"), [(2, None), (13, None), (16, 3), (31, 1)]
)
def test_short_repeats_over_small_alphabet_match_brute_force(
    spark, min_bytes, hot_phrases
):
    rng = random.Random(min_bytes)
    fragments = ["a", "b", "\0", "é", "abab", "aaaaaaa"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(150)]
    assert_dedup_matches_brute_force(
        documents(spark, texts), min_bytes, hot_phrases=hot_phrases
    )


@pytest.mark.parametrize("hot_phrases", [None, 5])
def test_near_duplicates_shared_passages_and_periodic_texts_match_brute_force(
    spark, hot_phrases
):
    texts = [
        *(" ".join(apply_random_edits(words(0, 200), n, n % 7)) for n in range(40)),
        *(f"{prose(n)} {prose('shared')} {prose(-n)}" for n in range(1, 30)),
        *(
            unit * (n // len(unit))
            for unit in ("x", "Der ", prose(99, 20))
            for n in (200, 900)
        ),
        "y" * 200,
        "w" * 201,
    ]
    assert_dedup_matches_brute_force(
        documents(spark, texts), 200, hot_phrases=hot_phrases
    )


def test_match_requires_min_bytes_within_one_document(spark):
    shared = prose(0)[:200]
    texts = [f"<{shared}>", f"[{shared[:199]}]", shared[:100], shared[100:]]
    assert (
        remove_repeated_substrings(documents(spark, texts))
        .filter("size(removed) > 0")
        .isEmpty()
    )


def test_drops_partial_utf8_characters_from_text(spark):
    actual = assert_dedup_matches_brute_force(
        documents(spark, ["1 sharedé 2", "3 sharedè 4"]), 8
    )
    assert sorted((row["kept"], row["text"]) for row in actual)[0] == (
        b"1\xa9 2",
        "1 2",
    )


def test_edge_case_rows_match_brute_force(spark):
    slice_boundary_text = LONG_TEXT[2**20 - 50 : 2**20 + 30]
    docs_df = make_edge_case_documents_df(spark).unionByName(
        documents(spark, [slice_boundary_text]), True
    )
    actual = assert_dedup_matches_brute_force(docs_df, 60)
    assert [row["text"] for row in actual if row["given"] is None] == [None]


@pytest.mark.parametrize("remove", [remove_repeated_units, remove_repeated_substrings])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []
