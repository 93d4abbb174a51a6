"""Test the language, toxicity and quality classifiers: numerics, held-out accuracy and edge cases."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from playtally.llm import gru, toxicity
from playtally.llm.language_id import fit_language_identifier
from playtally.llm.quality import fit_quality, forward_backward
from playtally.llm.training import collect_labelled_sample
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    labels,
    make_edge_case_documents_df,
    prose,
    words,
)

# Synthetic placeholders for insults.
INSULTS = ["grobnik", "zwerpl", "flurgh"]


def rude(seed, count=60):
    tokens = words(seed, count)
    rng = random.Random(seed)
    for offset in range(0, count, 30):
        tokens[offset + rng.randrange(30)] = rng.choice(INSULTS)
    return " ".join(tokens)


def junk(seed):
    """Generate low-quality text using one of three corruption patterns."""
    tokens = words(seed, 40)
    return [" | ".join(tokens), "!! ".join(tokens).upper(), f"{tokens[0]} " * 40][
        seed % 3
    ]


def evaluate_column(spark, column, texts):
    result_df = documents(spark, texts).select("doc_id", column.alias("result"))
    return [result for _, result in collect_tuples(result_df, "doc_id", "result")]


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = gru.initial_parameters(hidden=3, classes=2, random=rng)
    weights = {name: np.float64(value) for name, value in initial_weights.items()}
    symbols = rng.integers(0, 4, (6, 3))
    classes = rng.integers(0, 2, (6, 3))
    symbols[:2, 0] = symbols[4:, 1] = gru.PADDING

    def compute_loss(name, step):
        probs = gru.predict_probabilities(
            weights | {name: weights[name] + step}, symbols
        )
        true_class_probs = np.where(classes, probs[:, 1], probs[:, 0])
        return -np.log(true_class_probs)[symbols != gru.PADDING].mean()

    for name, gradient in gru.compute_gradients(weights, symbols, classes).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        if name == "inputs":
            step[:, :, gru.PADDING] = 0
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), 1e-5)


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        {"text": prose(n, 40, lang), "lang": lang}
        for n in range(15)
        for lang in SYLLABLES
    ]
    return fit_language_identifier(documents(spark, rows), steps=60)


def test_identifies_language_of_held_out_texts(spark, languages):
    texts = [prose(f"unseen {n}", 10, lang) for n in range(10) for lang in SYLLABLES]
    predictions = evaluate_column(spark, languages.predict(), texts)
    assert [pred["lang"] for pred in predictions] == [*SYLLABLES] * 10
    assert all(0.8 < pred["score"] <= 1 for pred in predictions)


def test_language_score_and_spans_cover_entire_text(spark, languages):
    prefix, body = prose(0, 300, "bb"), prose(0, 1500)
    (prediction,) = evaluate_column(spark, languages.predict(), [prefix + body])
    body_fraction = len(body) / len((prefix + body).encode())
    assert prediction == {"lang": "aa", "score": pytest.approx(body_fraction, abs=0.02)}

    spans, null_text_spans = evaluate_column(
        spark, languages.spans(), [prefix + body, None]
    )
    assert (spans[0]["lang"], spans[-1]["lang"], null_text_spans) == ("bb", "aa", [])
    assert spans[0]["end"] == pytest.approx(len(prefix.encode()), abs=20)
    assert spans[-1]["end"] == len((prefix + body).encode())


def test_language_identifier_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents_df(spark)
    model = fit_language_identifier(docs_df, steps=40)
    predictions = collect_tuples(
        docs_df.select("doc_id", model.predict().alias("found")), "doc_id", "found"
    )
    assert [pred["lang"] for _, pred in predictions] == [
        "aa",
        *["und"] * 4,
        *["aa"] * 4,
        "bb",
        "bb",
    ]
    assert {pred["score"] for _, pred in predictions if pred["lang"] == "und"} == {0}


def test_kneser_ney_probabilities_sum_to_one_for_any_context():
    texts = ["a b c", "a b b", "c a", "d d d a", "", "b d"] * 3
    counts = toxicity._NgramCounts(
        pa.array(texts), np.array(["d" in text for text in texts]), order=3
    )
    levels = counts.estimate(np.ones(len(texts), bool))
    for context in ("", "a", "a b", "d d", "never seen"):
        continuations = [
            f"{context} {word}" for word in ("a", "b", "c", "d", "unknown", "")
        ]
        tokens, sizes = toxicity._tokenize(pa.array(continuations))
        level_indices = [
            (level.ngrams.get_indexer(ngrams), level.contexts.get_indexer(contexts))
            for level, (ngrams, contexts) in zip(
                levels, toxicity._hash_ngrams(tokens, sizes)
            )
        ]
        next_token_indices = sizes.cumsum() - sizes + len(context.split())
        probs = toxicity.token_probabilities(levels, level_indices)[
            :, next_token_indices
        ]
        assert probs.sum(axis=1) == pytest.approx([1, 1], abs=1e-5)


def test_detects_toxicity_in_held_out_texts_of_any_length(spark):
    texts = [rude(n) if n % 4 == 0 else prose(n) for n in range(200)]
    labels_df = labels(spark, toxic=[int(n % 4 == 0) for n in range(200)])
    score = toxicity.fit_toxicity(documents(spark, texts), labels_df).score()
    toxic_with_clean_prefix = f"{prose(1, 300)} {rude(1, 900)}"
    toxic = [
        *map(rude, range(1000, 1020)),
        rude(7, 30_000).upper(),
        toxic_with_clean_prefix,
    ]
    non_toxic = [
        *map(prose, range(1000, 1020)),
        LONG_TEXT,
        prose(0, lang="cc"),
        "",
        None,
    ]
    assert (
        min(evaluate_column(spark, score, toxic))
        > 0.3
        > max(evaluate_column(spark, score, non_toxic))
    )


def test_forward_backward_matches_brute_force_marginals():
    evidence = np.random.default_rng(0).normal(size=7)
    coupling = 0.8
    good_probs, same_label_probs = forward_backward(
        evidence, coupling, np.array([1, 0, 6])
    )
    labellings = np.array(list(itertools.product([0, 1], repeat=7)))
    same_as_previous = (labellings == np.roll(labellings, 1, axis=1)) * [
        0,
        0,
        1,
        1,
        1,
        1,
        1,
    ]
    weights = np.exp(labellings @ evidence + coupling * same_as_previous.sum(axis=1))
    assert good_probs == pytest.approx(weights @ labellings / weights.sum())
    assert same_label_probs == pytest.approx(weights @ same_as_previous / weights.sum())


def test_quality_score_is_fraction_of_bytes_in_good_lines(spark):
    texts = [prose(n, 90) if n % 2 else f"{junk(n)}\n{junk(n + 3)}" for n in range(120)]
    model = fit_quality(
        documents(spark, texts), labels(spark, quality=[n % 2 for n in range(120)])
    )
    held_out_seeds = range(1000, 1012)
    assert (
        min(evaluate_column(spark, model.score(), list(map(prose, held_out_seeds))))
        > 0.9
    )
    assert (
        max(evaluate_column(spark, model.score(), list(map(junk, held_out_seeds))))
        < 0.1
    )

    good_text, bad_text = prose(0, 90), junk(0)
    (score,) = evaluate_column(spark, model.score(), [f"{good_text}\n\n{bad_text}"])
    (lines,) = evaluate_column(spark, model.lines(), [f"{good_text}\n\n{bad_text}"])
    assert score == pytest.approx(len(good_text) / len(good_text + bad_text), abs=0.05)
    assert [line["good"] > 0.5 for line in lines] == [True, True, True, False]
    assert lines[-1]["start"] == len(good_text) + 2


@pytest.mark.parametrize(
    ("fit", "label"), [(toxicity.fit_toxicity, "toxic"), (fit_quality, "quality")]
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, fit, label):
    docs_df = make_edge_case_documents_df(spark)
    labels_df = labels(spark, **{label: [1, 0, 1, 0, 0, 1, 0, 1, None]})
    scored_df = docs_df.select(
        "doc_id", fit(docs_df, labels_df.union(labels_df)).score().alias("score")
    )
    scores = collect_tuples(scored_df, "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len({score for doc_id, score in scores if doc_id in (1, 2, 3)}) == 1
    assert label == "toxic" or dict(scores)[1] == 0


def test_models_handle_empty_or_single_class_training_data(spark):
    empty_df = documents(spark, [])
    labels_df = labels(spark, toxic=[0], quality=[1])
    assert evaluate_column(
        spark, fit_language_identifier(empty_df).predict(), ["a"]
    ) == [{"lang": "und", "score": 0}]
    assert evaluate_column(spark, fit_quality(empty_df, labels_df).score(), ["a"]) == [
        0.5
    ]
    single_class_model = toxicity.fit_toxicity(documents(spark, ["a"]), labels_df)
    assert evaluate_column(spark, single_class_model.score(), ["a"]) == [
        pytest.approx(0.05)
    ]
    assert (
        evaluate_column(spark, toxicity.fit_toxicity(empty_df, labels_df).score(), [])
        == []
    )


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs_df = documents(spark, [prose(n, 20) for n in range(300)])
    labels_df = labels(spark, label=[int(n < 30) for n in range(300)])
    row_limited = collect_labelled_sample(
        docs_df, labels_df, max_rows=40, max_bytes=10**6
    )
    assert len(row_limited.texts) == 40 and 10 < row_limited.labels.sum() < 30
    assert row_limited.weights() @ row_limited.labels == pytest.approx(4)
    byte_limited = [
        collect_labelled_sample(docs_df.repartition(n), labels_df, 40, 2000).texts
        for n in (1, 7)
    ]
    assert (
        byte_limited[0] == byte_limited[1]
        and 1500 < len("".join(byte_limited[0].to_pylist())) <= 2000
    )
