"""64-bit hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a block of texts: where each starts and ends, its text and its hash.

    A word is a run of bytes that ``separators`` doesn't mark. Words end where
    their text ends.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, separators: np.ndarray, lower: bool = True) -> None:
        self.data = data = _LOWER[data] if lower else data
        first = np.zeros(len(data) + 1, bool)
        first[bounds] = True
        inside = ~separators[data]
        before = np.concatenate(([False], inside[:-1])) if len(data) else inside
        after = np.concatenate((inside[1:], [False])) if len(data) else inside
        self.starts = np.flatnonzero(inside & (~before | first[:-1]))
        self.ends = np.flatnonzero(inside & (~after | first[1:])) + 1
        self.texts = np.searchsorted(bounds, self.starts, "right") - 1
        self.first_of_text = np.searchsorted(self.starts, bounds)
        lengths = self.ends - self.starts
        self._sums = np.zeros(int(lengths.sum()) + 1, np.uint64)
        self._at = np.concatenate(([0], np.cumsum(lengths)))
        if len(lengths):
            place = np.arange(self._at[-1]) - np.repeat(self._at[:-1], lengths)
            powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
            np.cumsum((data[inside].astype(np.uint64) + np.uint64(1)) * powers[place], out=self._sums[1:])

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash per word, or of its first ``prefix`` bytes (of the whole word if shorter)."""
        ends = self._at[1:] if prefix is None else np.minimum(self._at[1:], self._at[:-1] + prefix)
        return mix(self._sums[ends] - self._sums[self._at[:-1]])
