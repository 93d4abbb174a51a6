"""Toxicity classifier built from two Kneser-Ney language models, toxic and non-toxic.

A text's raw score is based on its per-token log-likelihood ratio. Independently estimated models
would differ by chance on every rare word, and that noise would outweigh the few informative words.
Both models therefore use the same discounted and backoff counts, and differ only in each class's
share of them. An n-gram inherits the class shares of its backoff n-gram unless its own counts
provide strong evidence against them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playtally.llm.arrays import sizes_to_offsets, element_row_indices
from playtally.llm.hashing import combine
from playtally.llm.text import apply_to_texts, tokenize_alphanumeric, text_slices
from playtally.llm.training import collect_labelled_sample, minimize_with_adam, sigmoid

DISCOUNT = 0.75
# Prior probability that an n-gram is a class marker, and the odds multiplier for that class.
MARKER_SHARE, MARKER_ODDS = 1e-4, 200.0
_CALIBRATION_FOLDS = 5
_START, _END = np.uint64(1), np.uint64(2)
_ORDINARY, _TOXIC = 0, 1


@dataclass(frozen=True)
class NgramLevel:
    """Parameters of both models for one n-gram order. Arrays have one row per class.

    `P(word | context) = discounted[n-gram] + backoff[context] * P(word | shorter context)`.
    The last column is the fallback for unseen n-grams and contexts.
    """

    ngrams: pd.Index
    discounted: np.ndarray
    contexts: pd.Index
    backoff: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the linear calibration from raw scores to log-odds."""

    levels: tuple[NgramLevel, ...]
    slope: float
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text as a whole is toxic.

        A null or empty text is scored as a single end token. If the training data had fewer
        than two classes, every text gets the smoothed fraction of toxic labels.
        """

        def score_batch(column: pa.Array) -> pa.Array:
            tokens, lengths = _tokenize(column)
            indices = [
                (level.ngrams.get_indexer(ngrams), level.contexts.get_indexer(contexts))
                for level, (ngrams, contexts) in zip(
                    self.levels, _hash_ngrams(tokens, lengths)
                )
            ]
            raw_scores = _likelihood_ratio_scores(self.levels, indices, lengths)
            return pa.array(sigmoid(self.slope * raw_scores + self.intercept))

        return apply_to_texts(score_batch, "double", text)


def _tokenize(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes with an end token after each text, and the token count per text."""
    words = tokenize_alphanumeric(column)
    return np.insert(words.hashes, words.offsets[1:], _END), words.counts + 1


def _hash_ngrams(
    tokens: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes of the n-gram ending at each token and of its context, for n = 1, 2, ..."""
    contexts = np.zeros_like(tokens)
    while True:
        ngrams = combine(contexts, tokens)
        yield ngrams, contexts
        contexts = np.roll(ngrams, 1)
        contexts[sizes_to_offsets(lengths)[:-1]] = _START


def token_probabilities(
    levels: tuple[NgramLevel, ...], indices: list[tuple]
) -> np.ndarray:
    """Return token probabilities under both models, given per-level n-gram and context indices."""
    probs = 1 / levels[0].discounted.shape[1]
    for level, (ngram_idx, context_idx) in zip(levels, indices):
        probs = level.discounted[:, ngram_idx] + level.backoff[:, context_idx] * probs
    return probs


def _likelihood_ratio_scores(
    levels: tuple[NgramLevel, ...], indices: list[tuple], lengths: np.ndarray
) -> np.ndarray:
    """Return the tanh of each text's per-token log-likelihood ratio, toxic over non-toxic."""
    if not levels:
        return np.zeros(len(lengths))
    probs = token_probabilities(levels, indices)
    log_ratios = np.log(probs[_TOXIC] / probs[_ORDINARY])
    return np.tanh(
        np.bincount(element_row_indices(lengths), log_ratios, len(lengths)) / lengths
    )


class _NgramCounts:
    """An n-gram index of a sample, built once and reused to estimate models on any subset."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray, order: int):
        chunks = [_tokenize(texts[row_slice]) for row_slice in text_slices(texts)]
        tokens, self.sizes = map(np.concatenate, zip(*chunks))
        self.toxic = toxic
        self.keys, self.places = [], []
        for _, hashes in zip(range(order), _hash_ngrams(tokens, self.sizes)):
            indices, keys = zip(*map(pd.factorize, hashes))
            self.keys.append(tuple(map(pd.Index, keys)))
            self.places.append(tuple(idx.astype(np.int32) for idx in indices))
        # Deduplicate n-grams within each text, so that a line repeated in spam counts once.
        text_idx = element_row_indices(self.sizes)
        self.occurrences = []
        for ngram_idx, _ in self.places:
            pairs = pd.unique(ngram_idx * np.int64(len(toxic)) + text_idx)
            self.occurrences.append(np.int32(np.divmod(pairs, len(toxic))))

    def _per_ngram(self, level: int, token_values: np.ndarray) -> np.ndarray:
        values = np.zeros(len(self.keys[level][0]), token_values.dtype)
        values[self.places[level][0]] = token_values
        return values

    def _shorter(self, level: int) -> np.ndarray:
        return self._per_ngram(level, self.places[level - 1][0])

    def _tally(self, level: int, indices_by_class: Iterator[np.ndarray]) -> np.ndarray:
        size = len(self.keys[level][0])
        return np.array(
            [np.bincount(idx, minlength=size) for idx in indices_by_class], np.float32
        )

    def _texts_with(self, level: int, train_mask: np.ndarray) -> np.ndarray:
        """Return the document frequency of each n-gram per class."""
        ngram_idx, text_idx = self.occurrences[level]
        return self._tally(
            level,
            (
                ngram_idx[(train_mask & (self.toxic == label))[text_idx]]
                for label in (0, 1)
            ),
        )

    def _class_counts(self, train_mask: np.ndarray) -> list[np.ndarray]:
        """Return per-class counts for the highest order and continuation counts for the rest."""
        counts = [self._texts_with(-1, train_mask)]
        for level in range(len(self.keys) - 1, 0, -1):
            backoff_idx = self._shorter(level)
            counts.insert(
                0, self._tally(level - 1, (backoff_idx[row > 0] for row in counts[0]))
            )
        return counts

    def estimate(self, train_mask: np.ndarray) -> tuple[NgramLevel, ...]:
        """Estimate both language models from the texts selected by `train_mask`."""
        levels, shift = [], np.zeros(1, np.float32)
        for level, counts in enumerate(self._class_counts(train_mask)):
            ngrams, contexts = self.keys[level]
            context_idx = self._per_ngram(level, self.places[level][1])
            pooled = counts.sum(axis=0)
            prior_log_odds = _toxic_log_odds(counts)
            # Cap the counts: neither one long text nor duplicate texts are independent evidence.
            capped_counts = np.minimum(counts, self._texts_with(level, train_mask))
            shift = _posterior_log_odds_shift(
                capped_counts, shift[self._shorter(level)] if level else shift
            )

            discounted_counts = _class_probabilities(
                prior_log_odds + shift
            ) * np.maximum(pooled - DISCOUNT, 0)
            backoff_mass = (
                _class_probabilities(prior_log_odds)
                * DISCOUNT
                * np.bincount(context_idx, pooled > 0, len(contexts))
            )
            backoff_mass[backoff_mass == 0] = 1
            totals = backoff_mass + [
                np.bincount(context_idx, row, len(contexts))
                for row in discounted_counts
            ]
            discounted = np.pad(
                discounted_counts / totals[:, context_idx], [(0, 0), (0, 1)]
            )
            backoff = np.pad(backoff_mass / totals, [(0, 0), (0, 1)], constant_values=1)
            levels.append(
                NgramLevel(
                    ngrams,
                    discounted.astype(np.float32),
                    contexts,
                    backoff.astype(np.float32),
                )
            )
        return tuple(levels)


def _toxic_log_odds(counts: np.ndarray) -> float:
    return np.log((counts[_TOXIC].sum() + 1) / (counts[_ORDINARY].sum() + 1))


def _class_probabilities(toxic_log_odds: np.ndarray) -> np.ndarray:
    return sigmoid(np.array([[-1], [1]], np.float32) * toxic_log_odds)


def _posterior_log_odds_shift(
    counts: np.ndarray, backoff_shift: np.ndarray
) -> np.ndarray:
    """Return the posterior mean of each n-gram's shift from the prior toxic log-odds.

    An n-gram either inherits the shift of its backoff n-gram or is a marker of one of the classes.
    """
    marker_shift = np.float32(np.log(MARKER_ODDS))
    shifts = np.stack(np.broadcast_arrays(backoff_shift, marker_shift, -marker_shift))
    log_odds = _toxic_log_odds(counts) + shifts
    posterior = counts[_TOXIC] * log_odds - counts.sum(axis=0) * np.logaddexp(
        0, log_odds
    )
    posterior[1:] += np.log(MARKER_SHARE)
    posterior = np.exp(posterior - posterior.max(axis=0))
    return (posterior * shifts).sum(axis=0) / posterior.sum(axis=0)


def _calibrate(
    raw_scores: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a positive slope and an intercept by Platt scaling (Platt, 1999)."""
    targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))

    def compute_gradients(params: dict) -> dict:
        scaled = np.exp(params["log_slope"]) * raw_scores
        errors = weights * (sigmoid(scaled + params["intercept"]) - targets)
        return {"log_slope": (errors * scaled).mean(), "intercept": errors.mean()}

    params = minimize_with_adam(
        {"log_slope": np.ones(1), "intercept": np.zeros(1)},
        compute_gradients,
        1000,
        rate=0.1,
    )
    return float(np.exp(params["log_slope"][0])), float(params["intercept"][0])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    order: int = 2,
    max_rows: int = 20_000,
    max_bytes: int = 8 * 2**20,
) -> ToxicityModel:
    """Fit a toxicity model on at most `max_rows` labelled documents and `max_bytes` of text.

    `labels` has `doc_id` and `toxic` (0 or 1). The byte limit also bounds the size of the model
    sent to executors. Scores are calibrated on out-of-fold predictions. Rows with a null id,
    label or text are ignored, and duplicate rows count once.
    """
    labels = labels.select("doc_id", col("toxic").cast("boolean").alias("label"))
    sample = collect_labelled_sample(docs, labels, max_rows, max_bytes)
    toxic = sample.labels.astype(bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(
            (), 0.0, float(np.log((toxic.sum() + 0.1) / ((~toxic).sum() + 0.9)))
        )

    counts = _NgramCounts(sample.texts, toxic, order)
    folds = np.argsort(np.argsort(toxic, kind="stable")) % _CALIBRATION_FOLDS
    raw_scores = np.zeros(len(toxic))
    for fold in range(_CALIBRATION_FOLDS):
        held_out = folds == fold
        raw_scores[held_out] = _likelihood_ratio_scores(
            counts.estimate(~held_out), counts.places, counts.sizes
        )[held_out]
    levels = counts.estimate(np.ones(len(toxic), bool))
    return ToxicityModel(levels, *_calibrate(raw_scores, toxic, sample.weights()))
