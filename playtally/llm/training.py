"""Shared classifier training utilities: bounded stratified sampling and an Adam optimizer."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from playtally.llm.arrays import to_contiguous_array
from playtally.llm.tables import materialize
from playtally.llm.text import sanitize_utf8

MAX_CLASSES = 1000

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class LabelledSample:
    """A sample of untruncated texts and labels, with each label's row count before sampling."""

    texts: pa.Array
    labels: np.ndarray
    population: dict

    def weights(self) -> np.ndarray:
        """Return sample weights with a mean of 1 that restore the original label distribution."""
        classes, class_idx, sample_counts = np.unique(
            self.labels, return_inverse=True, return_counts=True
        )
        weights = (
            np.array([self.population[label] for label in classes]) / sample_counts
        )[class_idx]
        return weights * len(weights) / max(weights.sum(), 1)


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int = 0
) -> LabelledSample:
    """Collect at most `max_rows` texts and `max_bytes` in total, sampling evenly across labels.

    `labels` has `doc_id` and `label`. Rows are sampled by a hash of their id, so the result is
    independent of partitioning and only sampled texts are shuffled. Rows are skipped if they have
    a null id or label, no text, or a text larger than a quarter of the per-label byte budget.
    Exact duplicates count once.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = dict(
        labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    )
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"A classifier takes at most {MAX_CLASSES} different labels.")
    if not label_counts:
        return LabelledSample(pa.array([], pa.string()), np.zeros(0), {})

    count_map = create_map(
        *(lit(part) for entry in label_counts.items() for part in entry)
    )
    # Approximate rank of the row within its label, in pseudorandom order.
    rank = pmod(xxhash64("doc_id", lit(seed)), 2**53) / 2**53 * count_map[col("label")]
    sampled_labels = (
        labels.withColumn("turn", rank)
        .where(col("turn") < max_rows)
        .distinct()
        .orderBy("turn", "label")
        .limit(max_rows)
    )
    bytes_per_label = max_bytes // len(label_counts)
    size = octet_length("text")
    texts = materialize(
        docs.select("doc_id", sanitize_utf8())
        .join(broadcast(sampled_labels), "doc_id")
        .where(size.between(1, bytes_per_label // 4))
        .groupBy("label", "text")
        .agg(F.min("turn").alias("turn"))
        .withColumns({"size": size, "digest": xxhash64("label", "text")}),
        "sample",
    )
    sizes = (
        texts.drop("text")
        .orderBy("turn", "digest")
        .limit(max_rows)
        .toArrow()
        .to_pandas()
    )
    selected_digests = sizes.digest[
        sizes.groupby("label")["size"].cumsum() <= bytes_per_label
    ]
    selected_digests = docs.sparkSession.createDataFrame(
        pa.table({"digest": selected_digests.to_numpy()})
    )
    sample = texts.join(broadcast(selected_digests), "digest").toArrow()
    sample = sample.sort_by([("turn", "ascending"), ("digest", "ascending")])
    return LabelledSample(
        to_contiguous_array(sample["text"]), sample["label"].to_numpy(), label_counts
    )


def minimize_with_adam(
    params: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    steps: int,
    rate: float,
) -> Parameters:
    """Run Adam (Kingma and Ba, 2015) with a learning rate that decays linearly to zero."""
    params = {name: value.copy() for name, value in params.items()}
    first_moment = {name: np.zeros_like(value) for name, value in params.items()}
    second_moment = {name: np.zeros_like(value) for name, value in params.items()}
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(params).items():
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.01 * (grad**2 - second_moment[name])
            params[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return params


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
