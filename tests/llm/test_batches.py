"""Memory of the Python workers that handle batches."""

import re

import pyarrow as pa

from eventlens.llm.batches import released


def held_mb():
    with open("/proc/self/smaps_rollup") as file:
        return int(re.search(r"\nAnonymous:\s+(\d+)", file.read())[1]) / 1024


def batches():
    """A large batch and two small ones."""
    yield pa.chunked_array([pa.array([b"x" * 1000] * 200) for _ in range(300)])
    yield pa.array([b"x"])
    yield pa.array([b"x"])


def test_memory_of_a_large_batch_is_given_back():
    for _ in batches():
        pass
    kept = held_mb()
    for _ in released(batches()):
        pass
    assert held_mb() < kept - 30
