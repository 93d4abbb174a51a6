"""Test the NumPy primitives against pure Python reference implementations."""

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import elias_fano
from playtally.llm.arrays import bounded_slices, rebatch_by_key
from playtally.llm.packets import pack, unpack, min_byte_width
from playtally.llm.text import tokenize_whitespace, tokenize_alphanumeric
from tests.llm import brute_force

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
texts = st.lists(
    st.none() | st.text("aAbÄä.“\xa0 \n\x0b\x1c\x00", max_size=30), max_size=6
)


def assert_same_words(actual, expected):
    assert actual.counts.tolist() == list(map(len, expected))
    pairs = set(
        zip(actual.hashes.tolist(), (word for text in expected for word in text))
    )
    assert (
        len(pairs)
        == len({pair[0] for pair in pairs})
        == len({pair[1] for pair in pairs})
    )


@hypothesis_settings
@given(texts)
def test_token_hashes_match_only_for_equal_tokens(column):
    column += ["a" * 600 + " " + "A" * 600 + " " + "a" * 599 + "b"]
    sliced = pa.array(["skipped", *column])[1:]
    assert_same_words(tokenize_whitespace(sliced), list(map(brute_force.words, column)))
    assert_same_words(
        tokenize_alphanumeric(sliced),
        [re.findall(r"\w+", (t or "").lower()) for t in column],
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**40), min_size=1, max_size=200))
def test_elias_fano_round_trips_and_finds_successors(gaps):
    values = list(accumulate(gaps))
    sequence = elias_fano.EliasFano(elias_fano.encode(np.array(values)))
    assert sequence[np.arange(len(values))].tolist() == values
    targets = [0, *values, *(value + 1 for value in values), 2**50]
    expected = [bisect_left(values, target) for target in targets]
    assert sequence.successor(np.array(targets)).tolist() == expected


def test_elias_fano_encoding_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 2**10 * 100_000, 100_000))
    assert 8 * len(elias_fano.encode(values)) < 12.1 * len(values)


@hypothesis_settings
@given(st.lists(st.integers(0, 2**63 - 1), min_size=1))
def test_packed_integers_round_trip(values):
    width = min_byte_width(max(values))
    assert (
        unpack(pack(np.array(values), width, [0, 1, len(values)]), width).tolist()
        == values
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 9)), st.integers(1, 5), st.integers(1, 8))
def test_rebatch_by_key_never_splits_a_group(keys, batch_size, min_rows):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = rebatch_by_key(table.to_batches(batch_size), "key", min_rows)
    keys_per_batch = [batch["key"].to_pylist() for batch in batches]
    assert sum(keys_per_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))


def test_bounded_slices_isolates_oversized_row():
    slices = bounded_slices(np.array([2, 3, 9, 1]), limit=5)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 4)]
