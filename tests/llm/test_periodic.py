"""Periodic runs against a search of all periods at all places."""

import hashlib
import random

import numpy as np

from eventlens.llm import periodic


def brute_force(words):
    runs, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                runs.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, q) for (s, e), q in runs.items())


def made_up_texts():
    rng = random.Random(6)
    for number in range(150):
        words = []
        for _ in range(rng.randrange(1, 7)):
            block = [rng.randrange(rng.choice([1, 2, 3, 30, 500])) for _ in range(rng.randrange(1, 30))]
            words += (block * rng.randrange(1, 20))[:rng.randrange(5, 160)]
        yield words
    yield [0] * 5_000
    yield [0, 1] * 40 + [0, 0, 1] * 30 + [1, 0] * 12


def test_runs_equal_a_search_of_all_periods(monkeypatch):
    monkeypatch.setattr(periodic, "BLOCKS", 300)
    texts = list(made_up_texts())
    assert sum(len(brute_force(words)) for words in texts[:-2]) > 150
    for words in texts:
        expected = [(0, 5_000, 1)] if len(words) == 5_000 else brute_force(words)
        assert periodic.periodic_runs(np.array(words)) == expected


def test_documents_keep_one_period_of_each_run(spark):
    loop = "so it goes on "  # a made-up loop of a text generator
    rows = [(1, "Once " + loop * 9 + "then stop", 5), (2, None, 5), (3, "", 5), (4, "a b  c\n", 5), (5, "x " * 30_000, 5),
            (5, "x " * 30_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_runs int")
    got = periodic.collapse_runs(docs).collect()
    assert [(r.doc_id, r.text, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in got] == [
        (1, "Once so it goes on then stop", 1, 1, 36, 4, 9000), (2, "", 0, *[None] * 4), (3, "", 0, *[None] * 4),
        (4, "a b c", 0, *[None] * 4), *[(5, "x", 1, 0, 30_000, 1, 30_000_000)] * 2]
    assert got[0].runs_sha256 == hashlib.sha256(b"1,36,4\n").hexdigest()
    assert periodic.collapse_runs(docs.limit(0)).count() == 0
