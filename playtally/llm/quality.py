"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

The CRF (Lafferty et al., 2001) labels each line good or bad based on its own features and on the
features and labels of adjacent lines. A document's score is the length-weighted mean probability
that its lines are good. Inference requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playtally.llm.arrays import (
    list_array,
    sizes_to_offsets,
    concat_ranges,
    element_row_indices,
)
from playtally.llm.hashing import combine
from playtally.llm.text import (
    Texts,
    Words,
    apply_to_texts,
    between,
    is_whitespace,
    text_slices,
)
from playtally.llm.training import (
    Parameters,
    collect_labelled_sample,
    minimize_with_adam,
    sigmoid,
)

# Labelled documents are concatenated and split into chains of this many lines, so that labels
# change within a chain, as they do on pages that mix prose with low-quality text.
_TRAINING_CHAIN_LINES = 32
_MAX_REPEATS = 8
_WEIGHT_DECAY = 1e-3
_LINES_SCHEMA = "array<struct<start: bigint, end: bigint, good: double>>"


@dataclass(frozen=True)
class Lines:
    """Non-blank lines of a batch of texts: byte spans, features, and line counts per text."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Lines":
        """Extract language-independent surface features for each line."""
        data = texts.data
        is_space = is_whitespace(data)
        words = Words.of(texts, ~is_space)
        starts, ends = texts.runs(data != ord("\n"))
        first_word, end_word = np.searchsorted(words.starts, [starts, ends])
        has_words = end_word > first_word
        starts, ends, first_word, end_word = (
            values[has_words] for values in (starts, ends, first_word, end_word)
        )
        sizes = ends - starts
        word_counts = end_word - first_word
        text_idx = texts.text_at(starts)

        def compute_byte_ratio(mask: np.ndarray) -> np.ndarray:
            low, high = np.searchsorted(np.flatnonzero(mask), [starts, ends])
            return (high - low) / sizes

        def is_one_of(characters: bytes) -> np.ndarray:
            return np.logical_or.reduce([data == character for character in characters])

        is_upper = between(data, "A", "Z")
        is_digit = between(data, "0", "9")
        is_end_punct = is_one_of(b".!?")
        is_other_punct = is_one_of(b",;:'\"()-")
        is_letter = is_upper | between(data, "a", "z") | (data >= 0x80)
        is_symbol = ~(is_letter | is_digit | is_end_punct | is_other_punct | is_space)

        line_idx = element_row_indices(word_counts)
        is_duplicate_word = pd.Index(
            combine(words.hashes, line_idx.view(np.uint64))
        ).duplicated()
        line_hashes = combine(
            np.add.reduceat(words.hashes, first_word), text_idx.view(np.uint64)
        )
        ratios = [
            *map(
                compute_byte_ratio,
                (is_upper, is_digit, is_end_punct, is_other_punct, is_symbol),
            ),
            np.bincount(line_idx, is_duplicate_word, len(sizes)) / word_counts,
        ]
        features = [
            *ratios,
            *np.sqrt(ratios),
            np.log(word_counts),
            np.log(sizes / word_counts),
            is_upper[words.starts[first_word]],
            data[words.ends[end_word - 1] - 1] == ord("."),
            pd.Index(line_hashes).duplicated(keep=False),
        ]
        return cls(
            starts,
            ends,
            np.stack(features, axis=1),
            np.bincount(text_idx, None, len(texts)),
        )


def _with_neighbours(features: np.ndarray, line_counts: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, plus a bias term, to each line's features.

    At text boundaries, the missing neighbour is padded with the line's own features.
    """
    line_idx = np.arange(len(features))
    offsets = sizes_to_offsets(line_counts)
    prev_features = features[
        np.maximum(line_idx - 1, np.repeat(offsets[:-1], line_counts))
    ]
    next_features = features[
        np.minimum(line_idx + 1, np.repeat(offsets[1:] - 1, line_counts))
    ]
    return np.hstack(
        [features, prev_features, next_features, np.ones((len(features), 1))]
    )


def forward_backward(
    emissions: np.ndarray, coupling: float, chain_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's marginal probabilities of being good and of matching the previous label.

    A label sequence scores the sum of `emissions` over its good lines, plus `coupling` per pair of
    equal adjacent labels. With binary labels, each message is a scalar: log-odds of good vs. bad.
    """

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + coupling, 0) - np.logaddexp(log_odds, coupling)

    offsets = sizes_to_offsets(chain_sizes)
    forward = emissions.copy()
    backward = emissions.copy()
    chains = np.arange(len(chain_sizes))
    for step in range(1, chain_sizes.max(initial=0)):
        chains = chains[chain_sizes[chains] > step]
        forward_idx = offsets[chains] + step
        backward_idx = offsets[chains + 1] - 1 - step
        forward[forward_idx] += compute_message(forward[forward_idx - 1])
        backward[backward_idx] += compute_message(backward[backward_idx + 1])

    prev_forward = np.roll(forward, 1)
    equal = np.logaddexp(prev_forward + backward, 0)
    unequal = np.logaddexp(prev_forward, backward)
    p_same = sigmoid(coupling + equal - unequal)
    p_same[offsets[:-1][chain_sizes > 0]] = 0
    return sigmoid(forward + backward - emissions), p_same


@dataclass(frozen=True)
class QualityModel:
    """CRF weights for features standardized by subtracting `mean` and dividing by `spread`."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    coupling: float

    def _good(self, lines: Lines) -> np.ndarray:
        # Apply the weights first, so only three values per line are copied instead of all features.
        scores = (lines.features - self.mean) @ (
            self.weights[:-1].reshape(3, -1) / self.spread
        ).T
        score_weights = np.append(np.eye(3), self.weights[-1])
        emissions = _with_neighbours(scores, lines.counts) @ score_weights
        return forward_backward(emissions, self.coupling, lines.counts)[0]

    def score(self, text: Column | str = "text") -> Column:
        """Return the expected fraction of bytes in good lines, or 0 for null or blank text."""

        def score_batch(column: pa.Array) -> pa.Array:
            lines = Lines.of(Texts.of(column))
            text_idx = element_row_indices(lines.counts)
            sizes = lines.ends - lines.starts
            good_bytes = np.bincount(text_idx, sizes * self._good(lines), len(column))
            return pa.array(
                good_bytes / np.maximum(np.bincount(text_idx, sizes, len(column)), 1)
            )

        return apply_to_texts(score_batch, "double", text)

    def lines(self, text: Column | str = "text") -> Column:
        """Return each non-blank line's byte span (`start`, `end`) and probability of `good`."""

        def score_lines(column: pa.Array) -> pa.Array:
            texts = Texts.of(column)
            lines = Lines.of(texts)
            text_offsets = np.repeat(texts.offsets[:-1], lines.counts)
            spans = pa.StructArray.from_arrays(
                [
                    lines.starts - text_offsets,
                    lines.ends - text_offsets,
                    self._good(lines),
                ],
                ["start", "end", "good"],
            )
            return list_array(sizes_to_offsets(lines.counts), spans)

        return apply_to_texts(score_lines, _LINES_SCHEMA, text)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 8 * 2**20,
    steps: int = 200,
) -> QualityModel:
    """Fit the CRF by conditional likelihood on up to `max_rows` documents and `max_bytes` in total.

    `labels` has columns `doc_id` and `quality` (0 or 1); each line inherits its document's label.
    Rows with a null id, label or text are ignored, and duplicate rows count once. If there are no
    labelled lines, the model predicts 0.5 for every line.
    """
    labels = labels.select("doc_id", col("quality").cast("boolean").alias("label"))
    sample = collect_labelled_sample(docs, labels, max_rows, max_bytes)
    texts = sample.texts
    batches = [
        Lines.of(Texts.of(texts[rows])) for rows in [*text_slices(texts), slice(0)]
    ]
    features = np.concatenate([batch.features for batch in batches])
    line_counts = np.concatenate([batch.counts for batch in batches])
    targets = np.repeat(sample.labels.astype(float), line_counts)
    n_features = features.shape[1]
    if not len(targets):
        return QualityModel(
            np.zeros(n_features), np.ones(n_features), np.zeros(3 * n_features + 1), 0.0
        )

    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    # The sample is class-balanced, so oversample the original majority class to compensate.
    repeats = np.minimum(np.ceil(2 * sample.weights()), _MAX_REPEATS).astype(int)
    text_idx = np.random.default_rng(0).permutation(element_row_indices(repeats))
    line_idx = concat_ranges(
        sizes_to_offsets(line_counts)[text_idx], line_counts[text_idx]
    )
    targets, chain_ids = (
        targets[line_idx],
        np.arange(len(line_idx)) // _TRAINING_CHAIN_LINES,
    )
    chain_sizes = np.bincount(chain_ids)
    inputs = _with_neighbours((features[line_idx] - mean) / scale, chain_sizes)
    n_same_pairs = (
        (targets[1:] == targets[:-1]) & (chain_ids[1:] == chain_ids[:-1])
    ).sum()

    def compute_gradient(params: Parameters) -> Parameters:
        emissions = inputs @ params["weights"]
        p_good, p_same = forward_backward(emissions, params["coupling"], chain_sizes)
        grads = {
            "weights": (p_good - targets) @ inputs,
            "coupling": p_same.sum() - n_same_pairs,
        }
        return {
            name: grads[name] / len(targets) + _WEIGHT_DECAY * params[name]
            for name in params
        }

    initial_params = {"weights": np.zeros(inputs.shape[1]), "coupling": np.zeros(1)}
    params = minimize_with_adam(initial_params, compute_gradient, steps, rate=0.1)
    return QualityModel(mean, scale, params["weights"], float(params["coupling"][0]))
