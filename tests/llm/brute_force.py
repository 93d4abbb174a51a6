"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def words(text):
    return (text or "").encode().lower().split()


def shingles(text, size=5):
    tokens = words(text)
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def near_duplicate_classes(texts, threshold):
    """Map each document ID to its shingle count and the smallest ID in its connected component."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    threshold, labels = Fraction(str(threshold)), {
        doc_id: doc_id for doc_id in shingle_sets
    }
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if not left or min(len(left), len(right)) < 0.5 * max(len(left), len(right)):
            continue
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return {
        doc_id: (len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    }


def repeated_substrings(texts, size):
    """Remove repeated substrings, returning the removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + size] for i in range(len(data) - size + 1)] for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for data, doc_windows in zip(encoded, windows):
        repeat_mask = bytearray(len(data))
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                repeat_mask[i : i + size] = b"\1" * size
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def local_alignment(item, passage, match=2, mismatch=-1, gap=-1):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            diagonal_score = prev_row[i] + (
                match if item_word == passage_word else mismatch
            )
            row.append(max(0, diagonal_score, prev_row[i + 1] + gap, row[i] + gap))
        best_score, prev_row = max(best_score, *row), row
    return best_score


class NgramModel:
    """Dictionary-based n-gram language model with interpolated absolute discounting."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        self.followers = defaultdict(set)
        for text in texts:
            tokens = self.tokens(text)
            padded = tokens + ("beyond",) * order
            for i in range(len(tokens)):
                for size in range(1, order + 1):
                    self.counts[padded[i : i + size]] += 1
                    self.followers[padded[i : i + size - 1]].add(padded[i + size - 1])
        unigram_counts = [self.counts[word,] for word in self.followers[()] - {"start"}]
        self.outcomes = sum(unigram_counts) + len(unigram_counts) + 1
        count_of_counts = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        self.discounts = {
            size: (count_of_counts[size, 1] + 1)
            / (count_of_counts[size, 1] + 1 + 2 * (count_of_counts[size, 2] + 1))
            for size in range(2, order + 1)
        }

    @staticmethod
    def tokens(text):
        return ("start", *words(text), "end")

    def probability(self, context, word):
        if not context:
            return (self.counts[word,] + 1) / self.outcomes
        lower_order_prob = self.probability(context[1:], word)
        if not self.counts[context]:
            return lower_order_prob
        discount = self.discounts[len(context) + 1]
        discounted_count = max(self.counts[(*context, word)] - discount, 0)
        return (
            discounted_count
            + discount * len(self.followers[context]) * lower_order_prob
        ) / self.counts[context]

    def score(self, text, order=None):
        tokens, order = self.tokens(text), order or self.order
        return sum(
            math.log10(self.probability(tokens[max(i - order + 1, 0) : i], tokens[i]))
            for i in range(1, len(tokens))
        )
