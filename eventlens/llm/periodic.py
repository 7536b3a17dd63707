"""Runs of words that repeat with a fixed period, as left by generators stuck in a loop.

A run is a stretch of words in which words ``period`` apart are equal, as long as it can be made, and long
enough to count: ``LEAST`` words and three periods.  Each word of such a run occurs in it at least three
times.  So a text is first split at every word that occurs less often, each part again by its own
counts, until nothing changes; ordinary prose falls apart at once.  Only what is left is searched lag by lag.

The search compares neighbouring blocks: with blocks of ``lag`` words laid over the text, a run of three
periods holds two whole ones, which are equal.  All blocks of all lags are only about ``n log n``, and
digests of a text's beginnings tell in one step whether two blocks are equal and how far the run around them reaches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventlens.llm.batches import bound_batches

#: Least length of a run in words, and in periods.
LEAST, PERIODS = 24, 3
#: Blocks that are compared in one step.
BLOCKS = 2 ** 20
ADDED = T.StructType().add("n_runs", "long").add("start", "long").add("length", "long").add("period", "long") \
    .add("exponent_milli", "long").add("runs_sha256", "string")


def frequent_parts(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the parts in which every word occurs at least ``PERIODS`` times, and that are long enough for a run."""
    waiting = [(0, len(words))]
    while waiting:
        start, end = waiting.pop()
        if end - start < LEAST:
            continue
        _, names, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[names] < PERIODS) + start
        if not len(rare):
            yield start, end
            continue
        starts, ends = np.append(start, rare + 1), np.append(rare, end)
        long_enough = ends - starts >= LEAST
        waiting += zip(starts[long_enough].tolist(), ends[long_enough].tolist())


class Digests:
    """Tells whether two stretches of a text are equal, from digests of its beginnings."""

    _FACTOR = 0x9E3779B97F4A7C15

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, self._FACTOR, dtype=np.uint64)
        powers[0] = 1
        self._powers = np.multiply.accumulate(powers)
        # Small numbers are spread over all bits, so that sums of different words do not meet.
        spread = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95)
        spread ^= spread >> np.uint64(32)
        spread *= np.uint64(0xDA942042E4DD58B5)
        spread ^= spread >> np.uint64(29)
        self._sums = np.append(np.uint64(0), np.cumsum(spread * self._powers[:-1], dtype=np.uint64))

    def equal(self, one: np.ndarray, lag: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``one`` equal those ``lag`` further on."""
        first = self._sums[one + length] - self._sums[one]
        return first * self._powers[lag] == self._sums[one + lag + length] - self._sums[one + lag]

    def reach(self, one: np.ndarray, lag: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """The most words, up to ``most``, that keep the lag after (or before) ``one``."""
        known, unknown = np.zeros_like(most), most + 1
        while (open_ := unknown - known > 1).any():
            middle = np.where(open_, (known + unknown) // 2, known)
            holds = self.equal(one - middle if back else one, lag, middle)
            known, unknown = np.where(holds, middle, known), np.where(holds, unknown, middle)
        return known


def _blocks(size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lags up to a third of ``size``, with the start of every block that has a neighbour; many lags at a time."""
    lags = np.arange(1, size // PERIODS + 1)
    blocks = size // lags - 1
    step = np.cumsum(blocks) // BLOCKS
    for group in range(int(step[-1]) + 1 if len(step) else 0):
        lag, count = lags[step == group], blocks[step == group]
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        lag = np.repeat(lag, count)
        yield lag, number * lag


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of a text given as word numbers, by start, then period."""
    found: dict[tuple[int, int], int] = {}
    for first, last in frequent_parts(words):
        part = words[first:last]
        size, digests = len(part), Digests(part)
        for lag, at in _blocks(size):
            same = digests.equal(at, lag, lag)
            lag, at = lag[same], at[same]
            start = at - digests.reach(at, lag, at, back=True)
            end = at + lag + digests.reach(at, lag, size - at - lag, back=False)
            runs = np.flatnonzero(end - start >= np.maximum(LEAST, PERIODS * lag))
            # A stretch also keeps all multiples of its period; lags ascend, so its own period comes first.
            _, own = np.unique(start[runs] * (size + 1) + end[runs], return_index=True)
            for s, e, q in zip(*(a[runs[own]].tolist() for a in (start, end, lag))):
                found.setdefault((first + s, first + e), q)
    return sorted((s, e - s, q) for (s, e), q in found.items())


def collapse_text(text: str | None) -> tuple:
    """The figures of ``collapse_runs`` for one text, then what is left of it."""
    words = (text or "").encode().split()  # bytes are split at exactly the six ASCII white-space characters
    names: dict[bytes, int] = {}
    numbers = np.fromiter((names.setdefault(word, len(names)) for word in words), np.int64, len(words))
    runs = periodic_runs(numbers)
    listed = hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
    if not runs:
        return 0, None, None, None, None, listed, b" ".join(words).decode()
    start, length, period = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]))
    kept = np.ones(len(words), dtype=bool)
    for first, size, lag in runs:
        kept[first + lag:first + size] = False
    return (len(runs), start, length, period, 1000 * length // period, listed,
            b" ".join(words[i] for i in np.flatnonzero(kept)).decode())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document with its periodic runs, each cut down to its first period.

    ``docs`` needs ``text``; its other columns are kept, and columns of the added names are replaced.  Words are
    separated by ASCII white space and compared exactly.  ``text`` becomes the words left, joined by one space.
    Added are ``n_runs``; ``start`` (word number), ``length``, ``period`` and ``exponent_milli`` (a thousand times
    length by period, rounded down) of the run that repeats most often, null without runs; and
    ``runs_sha256``, a digest of the list of runs.  Null and empty texts have no words and become empty.  Repeated rows
    are all returned.
    """
    bound_batches(docs.sparkSession)
    carried = [field for field in docs.schema.fields if field.name not in (*ADDED.names, "text")]
    schema = T.StructType([*carried, *ADDED.fields, T.StructField("text", T.StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 5 + [pa.string()] * 2
        for batch in batches:
            found = zip(*map(collapse_text, batch.column("text").to_pylist())) if batch.num_rows else [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(field.name) for field in carried] + [pa.array(c, k) for c, k in zip(found, kinds)],
                names=schema.names)

    return docs.select(*[field.name for field in carried], "text").mapInArrow(collapse, schema)
