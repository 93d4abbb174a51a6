"""A set of hashes as a Bloom filter of bounded size, for use inside tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

# 16 MiB. More keys than fit only let more others pass.
MAX_WORDS = 2**21
_WORDS_PER_KEY = 8
# A key sets four bits in one 64-bit word, chosen by these parts of it.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12, 18), 24


@dataclass(frozen=True)
class KeyFilter:
    """Passes every key of a set and a few others, the same ones in every task."""

    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "KeyFilter":
        """The filter of a column of 64-bit hashes."""
        size = min(2 ** (_WORDS_PER_KEY * rows.count()).bit_length(), MAX_WORDS)
        bits = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {n}) & 63))" for n in _BIT_SHIFTS
        )
        filled = (
            rows.groupBy(
                shiftright(key, _WORD_SHIFT).bitwiseAND(size - 1).alias("place")
            )
            .agg(bit_or(expr(bits)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(size, np.int64)
        words[filled["place"].to_numpy()] = filled["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Marks the unsigned hashes that may be in the set."""
        words = self.words[
            ((hashes >> _WORD_SHIFT) & (len(self.words) - 1)).view(np.int64)
        ]
        passing = words != 0
        open_cases = np.flatnonzero(passing)
        words, hashes = words[open_cases], hashes[open_cases]
        bits = [words >> ((hashes >> shift) & 63) for shift in _BIT_SHIFTS]
        passing[open_cases] = np.bitwise_and.reduce(bits) & 1
        return passing
