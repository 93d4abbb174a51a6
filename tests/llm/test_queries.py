"""Tests for the named queries and the corpus pipeline, using sample data and handcrafted cases."""

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from playtally.llm import queries
from playtally.llm.__main__ import main
from playtally.sources.inputs import input_path
from playtally.specs import spec_sql
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    make_benchmark_table,
    make_document_table,
    documents,
    make_edge_case_documents_df,
    prose,
)


@pytest.mark.parametrize("name", ["near_duplicates", "repeated_substrings"])
def test_query_matches_sql_spec(spark, tiny_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(input_path(tiny_dir, "documents")).create_view(
            "documents"
        )
        expected = pa.table(connection.sql(spec_sql(name)))
    assert_same_rows(getattr(queries, name)(spark, tiny_dir), expected)


@pytest.mark.parametrize(
    ("query", "predicted", "table", "actual", "least_accuracy"),
    [
        (queries.document_languages, "lang_pred", "documents", "lang", 0.99),
        (queries.toxicity_scores, "predicted", "labels", "toxic", 0.97),
        (queries.quality_scores, "predicted", "labels", "quality", 0.98),
    ],
)
def test_classifiers_meet_min_accuracy_on_held_out_documents(
    spark, medium_dir, query, predicted, table, actual, least_accuracy
):
    result_pdf = query(spark, medium_dir).toPandas()
    assert (
        result_pdf.doc_id.is_unique
        and len(result_pdf) == 10_000
        and result_pdf.score.between(0, 1).all()
    )
    held_out_pdf = result_pdf[result_pdf.held_out].merge(
        pd.read_parquet(input_path(medium_dir, table))
    )
    assert (held_out_pdf[predicted] == held_out_pdf[actual]).mean() >= least_accuracy


def test_trigram_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, small_dir
):
    result_pdf = queries.language_model_scores(spark, small_dir).toPandas()
    assert set(result_pdf.train_tokens) == {
        result_pdf.n_tokens[~result_pdf.held_out].sum()
    }
    assert (
        result_pdf.score[result_pdf.held_out].sum()
        > result_pdf.base_score[result_pdf.held_out].sum()
    )


@pytest.mark.parametrize(
    "query", [queries.repeated_lines, queries.benchmark_leaks, queries.source_mix]
)
def test_query_returns_one_row_per_document(spark, tiny_dir, query):
    assert sorted(query(spark, tiny_dir).toPandas().doc_id) == list(range(200))


def test_short_repeated_line_is_kept_only_in_first_document(spark, tmp_path):
    shared_line = "Share this. Read more!\n"
    texts = [f"Yes. Page {n}.\n{shared_line}End of {n}" for n in range(30)]
    pq.write_table(make_document_table(texts), input_path(tmp_path, "documents"))
    expected = [texts[0], *(text.replace(shared_line, "") for text in texts[1:])]
    result_df = queries.repeated_lines(spark, str(tmp_path))
    assert collect_tuples(result_df, "doc_id", "text") == list(enumerate(expected))


def test_every_twentieth_vector_gets_twenty_neighbours(spark, tiny_dir):
    actual = collect_tuples(
        queries.nearest_neighbours(spark, tiny_dir), "query_id", "rank"
    )
    assert actual == [
        (query_id, rank) for query_id in range(0, 500, 20) for rank in range(1, 21)
    ]


def test_cli_writes_query_result(spark, tiny_dir, tmp_path):
    main(["repeated_lines", "--data-dir", tiny_dir, "--out-dir", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/repeated_lines").count() == 200


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        make_benchmark_table([prose("item", 20)]), input_path(tmp_path, "benchmark")
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, data_dir):
    clean_texts = [prose(n, 200) for n in range(10)]
    dirty_texts = [
        "1234 5678",
        f"{clean_texts[0]} Kaki.",
        f"{prose('a')}[{prose('shared')}]",
        f"{prose('b')}({prose('shared')})",
        f"{prose('c')} {prose('item', 20)}",
    ]
    rows = [
        {"text": text, "lang": "aa", "source": "web"}
        for text in clean_texts + dirty_texts
    ]
    rows += [{"text": prose(0, lang="bb"), "lang": "bb", "source": "books"}]
    pq.write_table(make_document_table(rows), input_path(data_dir, "documents"))

    mix_pdf = corpus_pipeline.run(spark, data_dir).toPandas()
    deduplicated_texts = {12: f"{prose('a')}[]", 13: f"{prose('b')}()"}
    expected_texts = (
        dict(enumerate(clean_texts)) | deduplicated_texts | {15: rows[15]["text"]}
    )
    assert (
        set(zip(mix_pdf.doc_id, mix_pdf.text)) <= expected_texts.items()
        and mix_pdf.doc_id.nunique() >= 10
    )
    assert sorted(mix_pdf["copy"][mix_pdf.source == "books"]) == [1, 2, 3]
    assert (mix_pdf.n_chars == mix_pdf.text.str.len()).all()


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 5, 6, 7, 7, 8, 8]),
        ("near_dedup", [None, 1, 2, 3, 4, 5, 6, 7, 8, 8]),
        ("suffix_dedup", [None, 1, 2, 3, 4, 5, 8, 8]),
        ("decontamination", [None, 1, 2, 3, 4, 5, 6, 7, 7, 8, 8]),
        ("mixing", [*[None] * 3, *[4] * 3, 5, *[6] * 3, *[7] * 6, *[8] * 6]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, make_edge_case_documents_df(spark), data_dir)
    assert tuple(result_df.drop("copy").columns) == corpus_pipeline.DOCUMENT_COLUMNS
    assert [doc_id for (doc_id,) in collect_tuples(result_df, "doc_id")] == kept
    assert stage(spark, documents(spark, []), data_dir).collect() == []
