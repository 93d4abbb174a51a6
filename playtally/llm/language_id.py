"""Language identification with a byte-level bidirectional recurrent network.

The network predicts language probabilities for each byte, which are averaged per document. Texts
are processed in full using overlapping windows, so the cost per byte does not depend on text
length. Inference requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from playtally.llm.arrays import (
    list_array,
    concat_ranges,
    element_row_indices,
    run_start_mask,
)
from playtally.llm.gru import (
    PADDING,
    compute_gradients,
    initial_parameters,
    predict_probabilities,
)
from playtally.llm.text import Texts, apply_to_texts
from playtally.llm.training import (
    Parameters,
    collect_labelled_sample,
    minimize_with_adam,
)

UNDETERMINED = "und"
WINDOW_BYTES = 256
# Extra bytes read on each side of a window, so that bytes at its edges also have context.
CONTEXT_BYTES = 12
_WINDOW_BATCH_SIZE = 1024
_TRAINING_WINDOWS, _TRAINING_WINDOW_BYTES = 64, 64
_PREDICTION_SCHEMA = "struct<lang: string, score: double>"
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, lang: string>>"


def _extract_windows(
    texts: Texts, text_indices: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Extract windows of `size` symbols as columns, padding positions outside the source text."""
    positions = starts + np.arange(size)[:, None]
    symbols = texts.data.take(positions, mode="clip").astype(np.intp)
    out_of_bounds = (positions < texts.offsets[text_indices]) | (
        positions >= texts.offsets[text_indices + 1]
    )
    symbols[out_of_bounds] = PADDING
    return symbols


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier and its language labels."""

    languages: tuple[str, ...]
    parameters: Parameters

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely `lang` and its mean probability, `score`.

        Returns `und` with score 0 if the text is null or has no letters, or if the model had no
        training data. Ties go to the language that sorts first.
        """
        return apply_to_texts(
            lambda texts: _predict(self, texts), _PREDICTION_SCHEMA, text
        )

    def spans(self, text: Column | str = "text") -> Column:
        """Return (`start`, `end`, `lang`) for each run of bytes with the same predicted language."""
        return apply_to_texts(
            lambda texts: _predict_spans(self, texts), _SPANS_SCHEMA, text
        )


def _classify_windows(model: LanguageIdentifier, texts: Texts) -> Iterator[tuple]:
    """Yield text indices, start offsets, a non-padding mask and probabilities per window batch."""
    window_counts = -(-texts.sizes // WINDOW_BYTES) * bool(model.languages)
    text_indices = element_row_indices(window_counts)
    starts = (
        texts.offsets[text_indices] + concat_ranges(0, window_counts) * WINDOW_BYTES
    )
    sizes = np.minimum(texts.offsets[text_indices + 1] - starts, WINDOW_BYTES)
    longest_first = np.argsort(-sizes, kind="stable")
    for batch_start in range(0, len(sizes), _WINDOW_BATCH_SIZE):
        batch = longest_first[batch_start : batch_start + _WINDOW_BATCH_SIZE]
        size = sizes[batch[0]]
        core = slice(CONTEXT_BYTES, CONTEXT_BYTES + size)
        symbols = _extract_windows(
            texts,
            text_indices[batch],
            starts[batch] - CONTEXT_BYTES,
            core.stop + core.start,
        )
        probs = predict_probabilities(model.parameters, symbols)[core]
        yield text_indices[batch], starts[batch], symbols[core] != PADDING, probs


def _predict(model: LanguageIdentifier, column: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    # Column 0 represents UNDETERMINED, which argmax selects when all sums are zero.
    prob_sums = np.zeros((len(texts), 1 + len(model.languages)))
    for text_indices, _, valid_mask, probs in _classify_windows(model, texts):
        probs *= valid_mask[:, None]
        np.add.at(prob_sums[:, 1:], text_indices, probs.sum(axis=0).T)
    has_letter = pc.match_substring_regex(column, r"\pL").fill_null(False)
    prob_sums[~has_letter.to_numpy(zero_copy_only=False)] = 0
    scores = np.minimum(prob_sums.max(axis=1) / np.maximum(texts.sizes, 1), 1.0)
    predictions = pa.array([UNDETERMINED, *model.languages]).take(
        prob_sums.argmax(axis=1)
    )
    return pa.StructArray.from_arrays(
        [predictions, pa.array(scores)], ["lang", "score"]
    )


def _predict_spans(model: LanguageIdentifier, column: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    labels = np.zeros(len(texts.data), np.int16)
    for _, starts, valid_mask, probs in _classify_windows(model, texts):
        positions = starts + np.arange(len(valid_mask))[:, None]
        labels[positions[valid_mask]] = 1 + probs.argmax(axis=1)[valid_mask]
    is_span_start = run_start_mask(labels)
    is_span_start[texts.offsets[:-1][texts.sizes > 0]] = True
    starts = np.flatnonzero(is_span_start)
    text_offsets = texts.offsets[texts.text_at(starts)]
    span_languages = pa.array([UNDETERMINED, *model.languages]).take(labels[starts])
    spans = pa.StructArray.from_arrays(
        [
            starts - text_offsets,
            np.append(starts, len(labels))[1:] - text_offsets,
            span_languages,
        ],
        ["start", "end", "lang"],
    )
    return list_array(np.searchsorted(starts, texts.offsets), spans)


def fit_language_identifier(
    docs: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 8 * 2**20,
    hidden: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on `text` and `lang` from at most `max_rows` documents and `max_bytes` total bytes.

    Each step samples windows at random offsets, balanced across languages. A third of the windows
    are spliced from two texts, so the network learns to detect language switches. Rows with a null
    id, language or text are ignored, and duplicate rows count once. The defaults suit a few
    languages; increase `hidden` and `steps` for more.
    """
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = collect_labelled_sample(docs, labels, max_rows, max_bytes, seed)
    languages, classes, counts = np.unique(
        sample.labels, return_inverse=True, return_counts=True
    )
    if not len(languages):
        return LanguageIdentifier((), {})

    texts = Texts.of(sample.texts)
    rng = np.random.default_rng(seed)
    sampling_probs = 1 / (counts[classes] * len(languages))
    size = _TRAINING_WINDOW_BYTES

    def sample_windows() -> tuple[np.ndarray, np.ndarray]:
        text_indices = rng.choice(len(texts), _TRAINING_WINDOWS, p=sampling_probs)
        midpoints = rng.integers(
            texts.offsets[text_indices], texts.offsets[text_indices + 1]
        )
        return (
            _extract_windows(texts, text_indices, midpoints - size // 2, size),
            classes[text_indices],
        )

    def compute_batch_gradients(parameters: Parameters) -> Parameters:
        before_switch = np.arange(size)[:, None] < rng.integers(
            0, 3 * size, _TRAINING_WINDOWS
        )
        spliced = (
            np.where(before_switch, *pair)
            for pair in zip(sample_windows(), sample_windows())
        )
        return compute_gradients(parameters, *spliced)

    initial_weights = initial_parameters(hidden, len(languages), rng)
    return LanguageIdentifier(
        tuple(languages),
        minimize_with_adam(initial_weights, compute_batch_gradients, steps, rate=0.05),
    )
