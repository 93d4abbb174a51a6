"""Tests that the sharded trie matches a count-based reference model, up to quantisation error."""

import random

import pytest
from pyspark.sql.functions import col

from playtally.llm.language_model import fit_ngram_model
from tests.helpers import collect_dicts, collect_tuples
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents_df


def chatter(seed):
    """Generate text from a small vocabulary, skewed towards one unigram and one bigram."""
    rng = random.Random(seed)
    choices = ["the", "of The", *(f"w{int(rng.paretovariate(0.5))}" for _ in range(4))]
    return " ".join(rng.choices(choices, k=rng.randrange(40)))


def test_reference_model_probabilities_sum_to_one_for_any_context():
    model = brute_force.NgramModel(map(chatter, range(50)), order=3)
    outcomes = (model.followers[()] - {"start"}) | {b"unknown"}
    for context in [("start",), ("start", b"the"), (b"of", b"the"), (b"never", b"w1")]:
        assert sum(
            model.probability(context, word) for word in outcomes
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "shard_tokens", "code_bits", "error_per_token"),
    [(1, 500, 16, 1e-4), (3, 10**6, 8, 0.02), (3, 60, 16, 2e-4), (5, 150, 16, 3e-4)],
)
def test_scores_match_reference_model(
    spark, order, shard_tokens, code_bits, error_per_token
):
    texts = list(map(chatter, range(200)))
    docs_df = documents(spark, texts)
    model = fit_ngram_model(
        docs_df.filter(col("doc_id") < 120), order, code_bits, shard_tokens
    )
    reference = brute_force.NgramModel(texts[:120], order)
    assert model.vocabulary.outcomes == reference.outcomes
    actual = collect_dicts(model.score(docs_df, passes=1), "doc_id")
    for row, text in zip(actual, texts, strict=True):
        tokens = reference.tokens(text)[1:]
        assert row["n_tokens"] == len(tokens)
        assert row["n_known"] == sum(reference.counts[token,] > 0 for token in tokens)
        assert row["base_score"] == pytest.approx(reference.score(text, order=1))
        assert row["score"] == pytest.approx(
            reference.score(text), abs=error_per_token * len(tokens)
        )


def test_scores_full_text_of_each_edge_case_row(spark):
    docs_df = make_edge_case_documents_df(spark)
    scored_df = fit_ngram_model(docs_df, code_bits=16, shard_tokens=100_000).score(
        docs_df
    )
    reference = brute_force.NgramModel([row["text"] for row in EDGE_CASE_ROWS], order=3)
    sorted_docs = [
        (row["doc_id"], row["text"])
        for row in [EDGE_CASE_ROWS[-1], *EDGE_CASE_ROWS[:-1]]
    ]
    assert collect_tuples(scored_df, "doc_id", "n_tokens", "score") == [
        (
            doc_id,
            len(reference.tokens(text)) - 1,
            pytest.approx(reference.score(text), 1e-3),
        )
        for doc_id, text in sorted_docs
    ]


def test_fit_and_score_handle_empty_input(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, ["a b"])
    scored_df = fit_ngram_model(empty_df).score(docs_df, passes=1)
    assert collect_tuples(scored_df, *scored_df.columns) == [(0, 3, 0, 0.0, 0.0)]
    assert fit_ngram_model(docs_df).score(empty_df, passes=1).collect() == []
