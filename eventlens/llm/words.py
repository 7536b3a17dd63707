"""Words of a text as numbers, for fast work on runs of words."""

from __future__ import annotations

import numpy as np
import xxhash

REMEMBERED = 100_000
_FACTOR, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)


class WordNumbers:
    """Gives each word (bytes) a 64-bit number; remembers words it has seen."""

    def __init__(self):
        self._seen: dict[bytes, int] = {}

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if len(self._seen) > REMEMBERED:
            self._seen.clear()
        for word in set(words).difference(self._seen):
            self._seen[word] = xxhash.xxh3_64_intdigest(word)
        return np.fromiter(map(self._seen.__getitem__, words), dtype=np.uint64, count=len(words))


def runs(numbers: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit number for each run of ``length`` numbers; equal runs have equal numbers."""
    out = np.full(max(len(numbers) - length + 1, 0), length, dtype=np.uint64)
    for place in range(length if len(out) else 0):
        out = (out ^ numbers[place:place + len(out)]) * _FACTOR
        out ^= out >> _SHIFT
    return out
