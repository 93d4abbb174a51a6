"""Tests that mix targets respect weights and caps, and rounding preserves probabilities and totals."""

import re

import pytest

from playtally.llm.mixing import draw_mix, plan_mix
from tests.helpers import get_physical_plan, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents_df


def make_sized_documents(source, *sizes):
    return [{"source": source, "text": "w " * size} for size in sizes]


@pytest.mark.parametrize("many_sources", [False, True])
def test_redistributes_excess_budget_from_capped_sources(spark, request, many_sources):
    if many_sources:
        request.getfixturevalue("split_small_groups")
    rows = [
        *make_sized_documents("B", 10),
        *make_sized_documents("a", 90),
        *make_sized_documents("é", 700),
        *make_sized_documents(None, 200),
    ]
    plan_df = plan_mix(documents(spark, rows), (5, 2, 1))
    # Source B is capped at 30 and the null source at 600. The other two share the remaining 370.
    assert collect_tuples(plan_df, "source", "target") == [
        (None, 600),
        ("B", 30),
        ("a", pytest.approx(370 * 2 / 3)),
        ("é", pytest.approx(370 / 3)),
    ]


def test_source_totals_are_within_one_document_of_target_without_size_bias(spark):
    docs_df = documents(
        spark,
        make_sized_documents("large", *[1, 5, 40] * 1500)
        + make_sized_documents("small", *[2, 30] * 400),
    )
    plan_df = plan_mix(docs_df, {"large": 2, "small": 1}, fan_in=8)
    plan_pdf = plan_df.toPandas()
    sources_pdf = plan_pdf.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert (abs(sources_pdf.taken - sources_pdf.target) < sources_pdf["size"]).all()

    plan_pdf["excess"] = plan_pdf.copies - plan_pdf.target / plan_pdf.source_size
    assert (plan_pdf.excess.abs() < 1).all()
    assert (plan_pdf.groupby("size").excess.mean().abs() < 0.05).all()
    repartitioned_plan_df = plan_mix(
        docs_df.repartition(5), {"large": 2, "small": 1}, fan_in=8
    )
    assert collect_tuples(repartitioned_plan_df, "doc_id", "copies") == collect_tuples(
        plan_df, "doc_id", "copies"
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(plan_df))


def test_single_document_sources_are_sampled_at_expected_rate(spark):
    rows = [
        row for source in range(1000) for row in make_sized_documents(str(source), 10)
    ]
    mix_df = draw_mix(documents(spark, rows), [1], budget_share=0.3)
    assert mix_df.count() == pytest.approx(300, abs=45)


def test_edge_case_rows_are_planned_once_and_sampled_as_planned(spark):
    docs_df = make_edge_case_documents_df(spark)
    weights = {"web": 1, None: 1}
    plan = collect_tuples(plan_mix(docs_df, weights), "doc_id", "copies")
    assert len(plan) == len(EDGE_CASE_ROWS)
    assert dict(plan) == {None: 3, 1: 0, 2: 0, 3: 0, 4: 3, 5: 0, 6: 3, 7: 3, 8: 3}
    mix_df = draw_mix(docs_df, weights)
    assert sorted(mix_df.columns) == sorted(docs_df.columns)
    assert collect_tuples(mix_df, "doc_id") == [
        (doc_id,) for doc_id, copies in plan for _ in range(copies)
    ]


def test_empty_input_returns_empty_mix_and_invalid_weights_raise(spark):
    assert draw_mix(documents(spark, []), (5, 2, 1)).collect() == []
    with pytest.raises(ValueError, match="weights"):
        plan_mix(documents(spark, []), [-1])
